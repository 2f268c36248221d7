"""Test the CLI using the shared test Spark session."""

import pyarrow.parquet as pq
import pytest

from attribution_audit.cli import find_jobs, main
from attribution_audit.loads.shards import LandedEvents
from attribution_audit.plans.monthly import read_published
from attribution_audit.plans.outputs import PARTNER_LIST
from attribution_audit.settings import DEFAULT_SETTINGS
from attribution_audit.sinks.parts import read_parts
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sources.tables import EVENTS
from tests.builders import (
    build_arrow_table,
    event,
    build_export_csv,
    verdict,
    write_tables,
)
from tests.compare import rows


def test_every_job_is_listed_with_a_description(capsys):
    main(["list"])
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == find_jobs().keys()
    assert "monthly_fraud_report" in listed_jobs and "read_events" not in listed_jobs


def test_monthly_publishes_from_shard_directories_and_csv_files(
    spark, tmp_path, output
):
    for directory in ("ios_20240312", "downloads"):
        (tmp_path / directory).mkdir()
    pq.write_table(
        build_arrow_table(EVENTS, [event(country_code="KZ")]),
        tmp_path / "ios_20240312/rows.parquet",
    )
    (tmp_path / "downloads/1_iOS_kz_2024-03-01_2024-03-31.csv").write_text(
        build_export_csv([verdict()]).replace("Device Id", "Tracker ID")
    )
    input_args = [
        "--shards",
        "iOS",
        f"{tmp_path}/ios_",
        "--downloads",
        f"{tmp_path}/downloads",
    ]
    input_args += ["--rename", "Tracker ID", "device_id"]
    main(["admit", *input_args, "--strict", "--output", f"{tmp_path}/admitted"])
    output_args = ["--deliver", "partner_summary", "partner_pivot", "--output", output]
    main(
        [
            "monthly",
            "--as-of",
            "2024-04-02",
            "--country",
            "KZ",
            *input_args,
            *output_args,
        ]
    )

    delivery_dir = f"{output}/2024-03-01_2024-03-31/delivery"
    assert (
        read_parts(spark, delivery_dir, "partner_pivot")
        .filter("is_total AND `FTD1 Fraud %` = 99.99")
        .count()
        == 2
    )
    summary = read_parts(spark, delivery_dir, "partner_summary")
    assert set(rows(summary.filter("total > 0"), "region", "os", "fraud")) == {
        ("ALL", "iOS", 0),
        ("KZ", "iOS", 1),
    }


def test_run_passes_as_of_date_to_job_and_writes_result(spark, tmp_path, output):
    february_event = event(
        partner="February", shard_suffix="20240210", install_time="2024-02-10"
    )
    data_dir = write_tables(tmp_path, [february_event, event(partner="March")])
    main(
        [
            "run",
            "partner_list_report",
            "--data",
            data_dir,
            "--as-of",
            "2024-03-01",
            "--output",
            output,
        ]
    )
    assert set(rows(StoredTable(spark, f"{output}/result").read(), "partner")) == {
        ("February",)
    }


@pytest.mark.parametrize(
    "job", ["monthly_fraud_report", "report_backfill", "partner_month_over_month"]
)
def test_run_passes_country_to_job(spark, tmp_path, output, job):
    data_dir = write_tables(
        tmp_path,
        [event(country_code="KZ")],
        runs=[{"as_of": "2024-03-01"}, {"as_of": "2024-04-01"}],
    )
    as_of_args = ["--as-of", "2024-04-02"] if job == "monthly_fraud_report" else []
    main(
        [
            "run",
            job,
            "--data",
            data_dir,
            "--country",
            "KZ",
            *as_of_args,
            "--output",
            output,
        ]
    )
    assert set(rows(StoredTable(spark, f"{output}/result").read(), "region")) == {
        ("ALL",),
        ("KZ",),
    }


def test_run_rejects_option_unsupported_by_job(spark, tmp_path, output):
    with pytest.raises(SystemExit, match="top_fraud_sites cannot honour --country"):
        main(
            [
                "run",
                "top_fraud_sites",
                "--data",
                write_tables(tmp_path),
                "--country",
                "KZ",
                "--output",
                output,
            ]
        )


def test_monthly_publishes_from_landed_events(spark, make, tmp_path, output):
    LandedEvents(spark, f"{tmp_path}/landed").load(make.events(event(partner="landed")))
    input_args = ["--landed", f"{tmp_path}/landed", "--data", write_tables(tmp_path)]
    main(
        [
            "monthly",
            "--as-of",
            "2024-04-02",
            *input_args,
            "--deliver",
            "--output",
            output,
        ]
    )
    partners = read_published(spark, output, DEFAULT_SETTINGS.period, PARTNER_LIST)
    assert rows(partners, "partner") == [("landed",)] * 4


def test_backfill_applies_fraud_row_cap_per_month(spark, tmp_path, output):
    february_times = {"install_time": "2024-02-10", "event_time": "2024-02-10"}
    events = [
        event("d0", shard_suffix="20240210", **february_times),
        event("d1"),
        event("d2"),
    ]
    fraud = [verdict("d0", **february_times), verdict("d1"), verdict("d2")]
    data_dir = write_tables(
        tmp_path, events, fraud, runs=[{"as_of": "2024-03-01"}, {"as_of": "2024-04-01"}]
    )
    main(["backfill", "--data", data_dir, "--output", output, "--fraud-row-cap", "1"])
    for month, counts in {
        "2024-02-01_2024-02-29": (1, 0),
        "2024-03-01_2024-03-31": (1, 1),
    }.items():
        summary = StoredTable(spark, f"{output}/{month}").read()
        assert rows(summary.filter("total > 0"), "fraud", "clean") == [counts] * 4


def test_backfill_rejects_rewrite_of_month_without_report_run(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, runs=[{"as_of": "2024-04-02"}])
    with pytest.raises(SystemExit, match="2024-03"):
        main(
            ["backfill", "--data", data_dir, "--output", output, "--rewrite", "2024-04"]
        )


def test_monthly_requires_event_and_fraud_inputs(output):
    with pytest.raises(SystemExit):
        main(["monthly", "--downloads", "somewhere", "--output", output])
