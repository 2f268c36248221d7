"""Compare skew-resistant operators with plain Python, using small blocks so every key spans many of them."""

from collections import defaultdict
from datetime import datetime, timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from attribution_audit.operators.nearest import join_nearest_in_time
from attribution_audit.operators.running import arrival_block, running_total
from attribution_audit.operators.streaks import assign_streak_numbers
from tests.compare import assert_rows

KEYS = ["hot"] * 6 + [None, "", "cold"]


def make_random_rows(values):
    rng = Random(3)
    return [
        (rng.choice(KEYS), seq, rng.choice(values))
        for seq in rng.sample(range(-300, 700), 400)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups.values()


@pytest.mark.parametrize(
    ("block_width", "up_to"), [(1, None), (16, None), (16, 100), (10**6, 100)]
)
def test_running_totals_accumulate_across_blocks(spark, block_width, up_to):
    rows = make_random_rows([1, 2, 5])
    expected = [
        (*row, sum(row[2] for row in group), running_sum)
        for group in group_by_key(rows)
        for row, running_sum in zip(
            group, accumulate(row[2] for row in group), strict=True
        )
        if up_to is None or running_sum <= up_to
    ]
    df = spark.createDataFrame(rows, "key string, ingest_seq long, weight long")
    totals = running_total(
        df, ["key"], arrival_block(block_width), ["ingest_seq"], F.col("weight"), up_to
    )
    assert_rows(totals, expected)


@pytest.mark.parametrize("block_width", [1, 7, 10**6])
def test_streaks_continue_across_blocks(spark, block_width):
    rows = make_random_rows(["a", "a", "a", "a", "", None, None])
    expected = []
    for group in group_by_key(rows):
        next_seqs = iter([row[1] for row in group[1:]] + [None])
        for streak_no, (_, streak) in enumerate(
            groupby(group, key=lambda row: row[2]), 1
        ):
            expected += [(*row, streak_no, next(next_seqs)) for row in streak]
    df = spark.createDataFrame(rows, "key string, ingest_seq long, value string")
    assert_rows(assign_streak_numbers(df, ["key"], ["value"], block_width), expected)


@pytest.mark.parametrize("slot_seconds", [1, 10, 3600])
def test_nearest_join_matches_across_time_buckets(spark, slot_seconds):
    timestamps = [
        None,
        *(
            datetime(1969, 12, 31, 23, 55) + timedelta(seconds=i / 2)
            for i in range(0, 1200, 3)
        ),
    ]
    rows = make_random_rows(timestamps)
    probes, candidates = rows[:250], rows[250:]

    def find_nearest_seq(key, probe_ts):
        gaps = [
            (abs(ts - probe_ts), seq)
            for other_key, seq, ts in candidates
            if other_key == key and ts and probe_ts
        ]
        return min(
            (pair for pair in gaps if pair[0] <= timedelta(seconds=12)),
            default=(None, None),
        )[1]

    schema = "key string, ingest_seq long, at timestamp_ntz"
    dfs = spark.createDataFrame(probes, schema), spark.createDataFrame(
        candidates, schema
    )
    matched_df = join_nearest_in_time(
        *dfs, ["key"], "at", [], tolerance_seconds=12, slot_seconds=slot_seconds
    )
    expected = [(seq, find_nearest_seq(key, probe_ts)) for key, seq, probe_ts in probes]
    assert_rows(
        matched_df.select("ingest_seq", F.col("nearest.ingest_seq").alias("match")),
        expected,
    )
