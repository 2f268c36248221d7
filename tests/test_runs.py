"""Tests for published reports: storage layout, cross-report consistency and recovery from interrupted runs."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from attribution_audit.plans import backfill as backfill_module
from attribution_audit.plans import monthly, outputs, reports
from attribution_audit.plans.backfill import backfill
from attribution_audit.plans.handover import partner_handover_packs
from attribution_audit.plans.partners import to_chart_series, to_pivot
from attribution_audit.settings import CONVERSIONS, DEFAULT_SETTINGS, Period
from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sinks.parts import read_parts
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import get_checkpoint_folder
from tests.builders import download, event, build_export_csv, verdict, write_tables
from tests.compare import (
    assert_matches_sql_definition,
    assert_rows,
    run_sql_definition,
    get_physical_plan,
    rows,
)
from tests.work import stages_of

MARCH = DEFAULT_SETTINGS.period
FEBRUARY = Period.month_before(MARCH.start)
JANUARY = Period.month_before(FEBRUARY.start)


def stop(*_):
    raise InterruptedError


def test_rerun_completes_interrupted_monthly_run(spark, make, output, monkeypatch):
    initial_staging_dirs = FileSystemClient(spark).glob(
        f"{get_checkpoint_folder(spark)}/staging-*"
    )
    downloads = make.downloads(
        download(
            build_export_csv(
                [verdict("d1"), verdict("d2", fraud_reason=None), verdict("d2")]
            )
        ),
        download(build_export_csv([verdict("d2")]), period_start="2024-02-01"),
        download("Quota used up", export_region="ru"),  # synthetic error response
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(monthly, "write_parts", stop)
        monthly.publish_month(
            make.events(event(partner="stale")), downloads, DEFAULT_SETTINGS, output
        )
    events = make.events(event("d1"), event("d2"))
    summary = monthly.publish_month(
        events, downloads, DEFAULT_SETTINGS, output, max_part_bytes=900
    )

    period_dir = monthly.period_folder(output, MARCH)
    summary = summary.drop("period_start", "period_end")

    def read_table(table):
        return monthly.read_published(spark, output, MARCH, table)

    assert set(
        rows(summary.filter("total > 0"), "region", "partner", "fraud", "total")
    ) == {
        ("ALL", "A", 1, 2),
        ("RU", "A", 0, 2),
    }
    assert rows(read_table(outputs.USER_EVENTS), "partner") == [("A",)] * 8
    assert rows(read_table(outputs.PARTNER_LIST), "partner") == [("A",)] * 4
    assert rows(read_table(outputs.SEGMENTS).groupBy("segment").count()) == [
        ("All", 8),
        ("Clean", 6),
        ("Fraud", 2),
    ]
    assert rows(read_table(outputs.CHARTS)) == rows(to_chart_series(summary))
    assert rows(read_table(outputs.PIVOT)) == rows(to_pivot(summary, CONVERSIONS))
    assert {"FTD1 Clean", "REG Fraud %", "Dep300 Organic Fraud"} < set(
        read_table(outputs.PIVOT).columns
    )
    for name, table in outputs.TABLES.items():
        delivered_rows = rows(read_parts(spark, f"{period_dir}/delivery", name))
        assert_rows(read_table(table), [row[:-2] for row in delivered_rows])
        assert max(part_bytes for *_, part_bytes in delivered_rows) <= 900
    invalid_df = StoredTable(spark, f"{period_dir}/unusable_downloads").read()
    assert (
        rows(invalid_df, "file_id", "problem") == [(3, "not_an_export")]
        and "csv_text" not in invalid_df.columns
    )
    assert (
        FileSystemClient(spark).glob(f"{get_checkpoint_folder(spark)}/staging-*")
        == initial_staging_dirs
    )


def test_device_and_segment_writes_share_one_shuffle(spark, make, output):
    events = make.events(*(event(f"d{i}", partner="AB"[i % 2]) for i in range(2_000)))
    with stages_of(spark) as stages:
        monthly.publish_month(
            events, make.downloads(), DEFAULT_SETTINGS, output, deliver=()
        )
    shuffle_record_counts = sorted(stage.shuffleWriteRecords() for stage in stages)
    assert [count for count in shuffle_record_counts if count >= 1_000] == [
        2_000,
        8_000,
    ]
    for partner in "AB":
        segments = outputs.read_partner_segments(
            spark, monthly.period_folder(output, MARCH), partner
        )
        assert rows(segments.groupBy("segment").count()) == [
            ("All", 4_000),
            ("Clean", 4_000),
        ]


def test_segment_reads_are_pruned_and_rerun_removes_stale_segments(
    spark, tmp_path, output
):
    partners = [
        "",
        "007",
        "7",
        "a/b=%",
        "A/B=%",
        "zé",
        "ze\N{COMBINING ACUTE ACCENT}",
        "x" * 500,
    ]
    events = [
        event(f"d{i}", partner=partner, country_code="KZ")
        for i, partner in enumerate(partners)
    ]
    reports.partner_segments_report(
        spark, write_tables(tmp_path, events, [verdict("d0")]), output=output
    )
    fraud = outputs.read_partner_segments(spark, output, "").filter(
        "segment = 'Fraud' AND model = 'NEW'"
    )
    assert rows(fraud, "partner", "device_id") == [("", "d0")]
    pruning, _, pushdown = (
        get_physical_plan(fraud)
        .partition("PartitionFilters")[2]
        .partition("PushedFilters")
    )
    assert "partner_folder" in pruning
    assert "EqualTo(segment,Fraud)" in pushdown and "EqualTo(model,NEW)" in pushdown

    segments = reports.partner_segments_report(
        spark, write_tables(tmp_path, events), output=output
    )
    assert set(rows(segments, "partner", "segment")) == {
        (p, segment) for p in partners for segment in ("All", "Clean")
    }
    assert len(
        {path.lower().rpartition("/")[0] for path in segments.inputFiles()}
    ) == len(partners)


def test_delivery_inventory_counts_all_six_tables_from_part_files(spark, messy_dir):
    inventory = monthly.monthly_report_delivery(spark, messy_dir, max_bytes=20_000)
    assert_matches_sql_definition(
        inventory.drop("parts", "largest_part_bytes"), messy_dir, "delivery_contents"
    )
    min_parts, max_parts, max_bytes = inventory.agg(
        F.min("parts"), F.max("parts"), F.max("largest_part_bytes")
    ).first()
    assert min_parts == 1 and max_parts > 1 and max_bytes <= 20_000


def test_handover_pack_contains_all_rows_for_exactly_one_partner(
    spark, messy_dir, output
):
    inventory = partner_handover_packs(spark, messy_dir, output=output)
    assert_matches_sql_definition(inventory.drop("pack"), messy_dir, "pack_contents")
    for partner, pack, device_count in rows(
        inventory.groupBy("partner", "pack").sum("devices")
    ):
        pack_partners = (
            pq.read_table(f"{output}/{pack}", partitioning=None)["partner"].to_pylist()
            if pack
            else []
        )
        assert pack_partners == [partner] * device_count


def test_each_summary_table_is_one_file_sorted_by_rank(spark, messy_dir):
    summary = reports.partner_summary_report(spark, messy_dir)
    stored_df = spark.read.parquet(
        *(path.replace("%25", "%") for path in summary.inputFiles())
    )
    assert stored_df.count() == summary.count()
    assert stored_df.filter(
        F.col("position") != F.col("_metadata.row_index") + 1
    ).isEmpty()


def test_delivery_parts_contain_full_device_report(spark, messy_dir, output):
    parts_df = reports.report_delivery_parts(
        spark, messy_dir, output=output, max_bytes=8_000
    )
    max_parts, max_bytes = parts_df.agg(F.max("part_no"), F.max("part_bytes")).first()
    assert max_parts > 1 and max_bytes <= 8_000
    delivered_df = read_parts(spark, f"{output}/delivery", "user_events").drop(
        "part_no", "part_bytes"
    )
    assert_rows(delivered_df, run_sql_definition(messy_dir, "user_events"))


def test_backfill_resumes_and_rewrites_single_months(spark, make, output, monkeypatch):
    def run_backfill(partner, **options):
        feb_event = event(
            partner=partner,
            shard_suffix="20240301",
            install_time="2024-02-20",
            event_time="2024-02-29",
        )
        events = make.events(feb_event, event(partner=partner))
        summary = backfill(
            events,
            make.fraud(),
            [JANUARY, FEBRUARY, MARCH],
            output,
            months_per_pass=2,
            **options,
        )
        return set(rows(summary, "period_start", "partner"))

    summarize = backfill_module.summarize_months
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            backfill_module,
            "summarize_months",
            lambda *a: stop() if MARCH in a[2] else summarize(*a),
        )
        run_backfill("first")
    assert run_backfill("second") == {
        (date(2024, 2, 1), "first"),
        (date(2024, 3, 1), "second"),
    }
    assert run_backfill("third", rewrite=[FEBRUARY]) == {
        (date(2024, 2, 1), "third"),
        (date(2024, 3, 1), "second"),
    }
    assert [
        path.name for path in Path(monthly.period_folder(output, JANUARY)).iterdir()
    ] == ["version=1"]


def test_backfill_recomputes_month_when_settings_change(spark, make, output):
    events = make.events(event(), event("d2", country_code="KZ"))
    for country in ("RU", "KZ"):
        summary = backfill(
            events,
            make.fraud(),
            [MARCH],
            output,
            replace(DEFAULT_SETTINGS, country=country),
        )
        assert set(rows(summary, "region")) == {("ALL",), (country,)}
