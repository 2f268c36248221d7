"""Tests for the physical plan properties that jobs need in order to scale."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from attribution_audit.analytics.trends import top_fraud_sites
from attribution_audit.audits.downloads import export_file_audit
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.operators import firsts
from attribution_audit.operators.lookup import lookup_join
from attribution_audit.plans.conversions import deduplicate_events
from attribution_audit.plans.stages import join_fraud, partner_summary
from attribution_audit.session import session_options
from attribution_audit.settings import Period
from attribution_audit.sketches.sampling import audit_sample
from attribution_audit.sources.tables import EVENTS, read_events, table_path
from tests.builders import build_arrow_table, event
from tests.compare import get_physical_plan, rows
from tests.work import stages_of


def test_all_variants_share_one_scan_per_source_and_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(join_fraud(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (2, 1)
    assert "partial_min_by" in plan and "Join" not in plan


def test_summary_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    scans = re.findall(
        r"PushedFilters: (.*), ReadSchema: (.*)",
        get_physical_plan(partner_summary(spark, sample_dir)),
    )
    assert scans
    for pushed_filters, read_schema in scans:
        assert "In(event_name" in pushed_filters
        assert "campaign" not in read_schema and "cost_value" not in read_schema


@pytest.mark.parametrize(
    "as_of, served",
    [
        (
            date(2024, 4, 1),
            [
                "20240301",
                "20240305v2",
                "20240332",
                "20240401",
                "fix_a_20240401",
                "reload_20240305",
            ],
        ),
        (
            date(2024, 1, 1),
            [
                "20231231",
                "20240101",
                "reload_20231201",
                "reload_20231301",
                "reload_20240101",
            ],
        ),
    ],
)
def test_month_filter_skips_row_groups_of_other_shards(spark, tmp_path, as_of, served):
    excluded = [
        "20220601",
        "20231130",
        "20240229",
        "20240402",
        "20240601",
        "reload_20220601",
        "tmp",
        "20240305_bak",
    ]
    events = [
        event(shard_suffix=suffix)
        for suffix in sorted(served + excluded)
        for _ in range(50)
    ]
    pq.write_table(
        build_arrow_table(EVENTS, events),
        table_path(str(tmp_path), EVENTS),
        row_group_size=50,
    )
    month_df = read_events(spark, str(tmp_path)).filter(
        PeriodBounds.of(Period.month_before(as_of)).hold_shard()
    )
    assert sorted({row.shard_suffix for row in month_df.collect()}) == served

    scan = month_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 50 * (len(served) + 1)


@pytest.mark.parametrize("job", [top_fraud_sites, audit_sample])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, job):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(job(spark, sample_dir))
    )


@pytest.mark.parametrize("devices", [2_000, 6_000])
def test_deduplication_bounds_rows_per_task(spark, make, monkeypatch, devices):
    monkeypatch.setattr(firsts, "ROWS_PER_TASK", 200, raising=False)
    events = make.events(*[event(f"d{i}") for i in range(devices)] * 2)
    deduplicated_rows = rows(
        deduplicate_events(events).select("ingest_seq", F.spark_partition_id())
    )
    assert sorted(seq for seq, _ in deduplicated_rows) == list(range(1, devices + 1))
    assert (
        max(Counter(partition_id for _, partition_id in deduplicated_rows).values())
        <= 200
    )


def test_duplicates_are_combined_before_shuffle(spark, make):
    near_duplicates = [
        event(None, cost_value=value) for value in (0.0, -0.0, float("nan"), None)
    ]
    events = make.events(
        *near_duplicates * 2_000, event(cost_value=0.0), event(cost_value=-0.0)
    )
    deduplicated_df = deduplicate_events(events.coalesce(4))
    with stages_of(spark) as stages:
        assert rows(deduplicated_df, "ingest_seq") == [(1,), (3,), (4,), (8_001,)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 4 * 3 + 2


def test_downloads_are_read_once(spark, sample_dir):
    plan = get_physical_plan(export_file_audit(spark, sample_dir))
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark):
    events = spark.range(0, 300_000, numPartitions=16).select(
        F.expr("if(id % 3 = 0, 0, id) AS key"), F.rand(1)
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "200k",
    }
    with session_options(spark, skew_join_conf):
        joined_df = lookup_join(events, events.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 300_000
    assert "skew=true" in get_physical_plan(joined_df)
