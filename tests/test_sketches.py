"""Test sketch estimates, the Bloom filter and stratified sampling against exact results."""

from collections import Counter
from math import ceil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from attribution_audit.settings import DEFAULT_SETTINGS
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sketches.heavy import find_heavy_hitters
from attribution_audit.sketches.lags import PERCENTILES, approx_conversion_lag
from attribution_audit.sketches.reach import (
    approx_partner_reach,
    approx_rolling_reach,
    build_daily_sketches,
)
from attribution_audit.sketches.sampling import audit_sample, draw_stratified_sample
from attribution_audit.sketches.screen import (
    apply_bloom_filter,
    build_bloom_filter,
    fraud_device_screen,
)
from attribution_audit.sources.tables import read_events, read_fraud
from tests.compare import run_sql_definition, rows


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates(estimated_rows, exact_rows, estimates):
    """Assert that the last ``estimates`` columns match within 5% or +/-2, and all other columns match exactly."""
    exact_by_key = {row[:-estimates]: row[-estimates:] for row in exact_rows}
    assert len(estimated_rows) == len(exact_by_key)
    for row in estimated_rows:
        assert row[-estimates:] == pytest.approx(
            exact_by_key[row[:-estimates]], rel=0.05, abs=2
        )


def test_partner_reach_and_subtotals_are_within_tolerance(spark, data_dir):
    exact_sql = """
        SELECT ['partner_month', 'partner', 'month', 'all'][grouping(partner, month) + 1], partner, month,
            count(*), count(DISTINCT [os, device_id])
        FROM (SELECT *, date_trunc('month', event_time)::DATE AS month FROM result)
        WHERE device_id IS NOT NULL AND month IS NOT NULL AND partner IS NOT NULL
        GROUP BY CUBE (partner, month)
    """
    estimated_rows = rows(approx_partner_reach(spark, data_dir))
    assert_estimates(
        estimated_rows,
        run_sql_definition(data_dir, "credited_conversions", exact_sql),
        estimates=1,
    )


def test_rolling_reach_counts_a_returning_device_once(spark, data_dir):
    exact_sql = """
        SELECT os, media_source, day, count(DISTINCT event_time::DATE),
            count(DISTINCT device_id) FILTER (event_time::DATE = day), count(DISTINCT device_id)
        FROM (SELECT DISTINCT os, media_source, event_time::DATE AS day FROM result WHERE device_id IS NOT NULL)
        JOIN result USING (os, media_source)
        WHERE device_id IS NOT NULL AND day - event_time::DATE BETWEEN 0 AND 29
        GROUP BY ALL
    """
    estimated_rows = rows(approx_rolling_reach(spark, data_dir))
    assert_estimates(
        estimated_rows,
        run_sql_definition(data_dir, "credited_conversions", exact_sql),
        estimates=2,
    )


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark):
    events = spark.range(300_000).selectExpr(
        "'iOS' AS os",
        "string(id) AS device_id",
        "'n' AS media_source",
        "'ftd1' AS event_name",
        "now() AS event_time",
    )
    size, cardinality = (
        build_daily_sketches(events)
        .select(F.length("sketch"), F.hll_sketch_estimate("sketch"))
        .first()
    )
    assert size < 17_000
    assert cardinality == pytest.approx(300_000, rel=0.03)


def test_lag_estimates_are_within_one_percentile_rank(spark, data_dir):
    exact_sql = """
        SELECT os, event_name, partner, list_sort(list((epoch_us(event_time) - epoch_us(install_time)) / 1e6))
        FROM result WHERE event_time IS NOT NULL AND install_time IS NOT NULL GROUP BY ALL
    """
    lags_by_group = {
        row[:3]: row[3]
        for row in run_sql_definition(data_dir, "credited_conversions", exact_sql)
    }
    estimated_rows = rows(approx_conversion_lag(spark, data_dir))
    assert len(estimated_rows) == len(lags_by_group)
    for row in estimated_rows:
        lags = lags_by_group[row[:3]]
        assert row[3:6] == (len(lags), lags[0], lags[-1])
        for percentile, estimate in zip(PERCENTILES, row[6:], strict=True):
            low, high = (
                lags[ceil(len(lags) * bound / 100) - 1]
                for bound in (percentile - 1, percentile + 1)
            )
            assert low <= estimate <= high


def test_heavy_hitter_threshold_is_inclusive(spark):
    value = "CASE WHEN id < 500 THEN '' WHEN id < 999 THEN 'almost' WHEN id < 100000 THEN string(id) END AS value"
    assert rows(
        find_heavy_hitters(spark.range(150_000).selectExpr(value), ["value"])
    ) == [("value", "", 500, 100_000)]


def test_bloom_filter_has_no_false_negatives(spark, data_dir):
    exact_sql = """
        SELECT os, device_id, count(*), bool_or(is_flagged IS NOT NULL)
        FROM inapp_events LEFT JOIN result USING (os, device_id) WHERE device_id IS NOT NULL GROUP BY ALL
    """
    ground_truth = {
        row[:3]: row[3]
        for row in run_sql_definition(data_dir, "flagged_devices", exact_sql)
    }
    predictions = rows(fraud_device_screen(spark, data_dir))
    confusion_matrix = Counter((ground_truth[row[:3]], row[3]) for row in predictions)
    assert len(predictions) == len(ground_truth)
    assert confusion_matrix[True, True] == sum(ground_truth.values())
    assert confusion_matrix[False, False] >= 0.99 * (
        len(ground_truth) - sum(ground_truth.values())
    )


def test_large_bloom_filter_is_compact_with_low_false_positive_rate(spark, output):
    devices = spark.range(600_000).selectExpr(
        "id", "concat('device-', id) AS device_id", "'iOS' AS os"
    )
    bloom_table = StoredTable(spark, output)
    bloom_table.replace(build_bloom_filter(devices.filter("id < 400000")))
    stored_bytes = b"".join(
        file.read_bytes() for file in Path(output).rglob("*") if file.is_file()
    )
    assert len(stored_bytes) <= 4 * 400_000 and b"device-" not in stored_bytes

    suspects = apply_bloom_filter(devices, bloom_table.read()).filter("suspect")
    true_pos, false_pos = suspects.agg(
        F.count_if(F.col("id") < 400_000), F.count_if(F.col("id") >= 400_000)
    ).first()
    assert true_pos == 400_000 and false_pos < 200


def test_sample_is_uniform_within_strata_and_weighted(spark, sample_dir):
    exact_sql = """
        SELECT region, model, os, event_name, device_id, ingest_seq, partner,
            if(fraud_reason IS NULL, 'Clean', 'Fraud') AS segment,
            count(*) OVER stratum, percent_rank() OVER (stratum ORDER BY ingest_seq)
        FROM result WINDOW stratum AS (PARTITION BY region, model, os, partner, fraud_reason IS NULL)
    """
    percent_ranks = {
        row[:-1]: row[-1]
        for row in run_sql_definition(sample_dir, "segment_all", exact_sql)
    }
    sample = rows(audit_sample(spark, sample_dir))
    assert len(set(sample)) == len(sample)
    counts_by_stratum = Counter((*row[:3], *row[6:9]) for row in sample)
    assert counts_by_stratum == {
        (*row[:3], *row[6:9]): min(row[8], 20) for row in percent_ranks
    }
    assert all(
        row[:-1] in percent_ranks and row[9] == row[8] / min(row[8], 20)
        for row in sample
    )
    in_first_half = [percent_ranks[row[:-1]] < 0.5 for row in sample if row[8] >= 40]
    assert sum(in_first_half) / len(in_first_half) == pytest.approx(0.5, abs=0.06)


def test_sample_depends_on_seed_but_not_on_partitioning(spark, messy_dir):
    events = read_events(spark, messy_dir)
    fraud = read_fraud(spark, messy_dir)
    sample = rows(
        draw_stratified_sample(events, fraud, DEFAULT_SETTINGS, size=3, seed=1)
    )
    assert (
        rows(
            draw_stratified_sample(
                events.repartition(5), fraud, DEFAULT_SETTINGS, size=3, seed=1
            )
        )
        == sample
    )
    assert (
        rows(draw_stratified_sample(events, fraud, DEFAULT_SETTINGS, size=3, seed=2))
        != sample
    )
