"""Test each audit job on small inputs with hand-computed results, covering both sides of every boundary."""

from datetime import date, datetime, timedelta

from tests.builders import (
    SINGLE_VARIANT_FILTER,
    download,
    event,
    build_export_csv,
    verdict,
)
from tests.compare import assert_rows, rows


def test_row_cap_is_inclusive_and_counts_duplicates(run_job):
    fraud = [verdict("filler", fraud_reason=None)] * 99 + [
        verdict("x", event_name="other"),
        verdict("x", os="iOS"),
    ]
    fraud += [verdict("100th"), verdict("101st"), verdict("102nd")]
    events = [
        event("100th"),
        event("101st"),
        event("102nd", partner="B"),
        event("filler"),
    ]
    impact = (
        run_job("fraud_cap_impact", events, fraud)
        .filter(SINGLE_VARIANT_FILTER)
        .drop("region", "model", "os", "event_name")
    )
    assert_rows(
        impact, [(100, 4, 3, 1, 2, 2), (1_000, 4, 3, 3, 0, 0), (10_000, 4, 3, 3, 0, 0)]
    )


def test_counts_at_close_include_only_verdicts_detected_by_period_end(run_job):
    fraud = [
        verdict("on time", detection_date="2024-03-31"),
        verdict("late", detection_date="2024-04-01"),
        verdict("undated"),
        verdict("cleared", detection_date="2024-04-01", fraud_reason=None),
        verdict("cleared", detection_date="2024-03-20"),
        verdict("unchanged", detection_date="2024-03-20"),
    ]
    events = [
        *map(event, ["on time", "late", "undated", "cleared", "clean"]),
        event("unchanged", partner="B"),
    ]
    restated = run_job("report_restatement", events, fraud).filter(
        SINGLE_VARIANT_FILTER
    )
    assert rows(restated.drop("region", "model", "os", "event_name")) == [
        ("A", 5, 2, 3, 2, 1)
    ]


def test_unmatched_verdicts_report_most_specific_cause(run_job):
    events = [
        event("counted"),
        *[event("filtered", shard_suffix="20240402")] * 2,
        event("other", event_name="std1"),
    ]
    fraud = [
        *map(verdict, ["counted", "filtered", "other", "counted "]),
        verdict("no reason", fraud_reason=None),
    ]
    assert rows(
        run_job("unmatched_fraud", events, fraud).filter(SINGLE_VARIANT_FILTER),
        "ingest_seq",
        "cause",
    ) == [
        (2, "filtered_out"),
        (3, "event_missing"),
        (4, "device_unknown"),
    ]


def test_cross_event_fraud_matches_on_valid_device_id_regardless_of_partner(run_job):
    events = [event(device) for device in ("d1", "0-0")] + [event(os="iOS")]
    flagged = [
        ("d1", "std1", None),
        ("d1", "dep300", "2024-03-20"),
        ("0-0", "std1", None),
    ]
    events += [
        event(device, event_name=name, partner=None) for device, name, _ in flagged
    ]
    fraud = [
        verdict(device, event_name=name, detection_date=day)
        for device, name, day in flagged
    ]
    matches = (
        run_job("cross_event_fraud", events, fraud)
        .filter(SINGLE_VARIANT_FILTER)
        .drop("region", "model")
    )
    assert rows(matches) == [
        ("Android", "ftd1", "d1", "A", "dep300,std1", date(2024, 3, 20), False)
    ]


def test_period_readiness_requires_next_day_shard_and_fraud_records(run_job):
    days = [f"{date(2024, 2, 1) + timedelta(days=n):%Y%m%d}" for n in range(30)]
    events = [event(shard_suffix=day) for day in days] + [
        event(shard_suffix="20240302")
    ]
    events += [event(shard_suffix=day, os="iOS") for day in [*days[:-1], "20240301v2"]]
    fraud = [
        verdict(event_time="2024-02-29 23:59:59", fraud_reason=None),
        verdict(event_time="2024-03-01", os="iOS"),
    ]
    readiness = run_job(
        "period_readiness", events, fraud, runs=[{"as_of": "2024-03-01"}]
    )
    assert rows(readiness.drop("run_id", "period_start")) == [
        ("Android", date(2024, 2, 29), 30, 0, None, 30, 1, True),
        ("iOS", date(2024, 2, 29), 30, 1, date(2024, 3, 1), 29, 0, False),
    ]


def test_duplicate_header_column_uses_first_position(run_job):
    downloads = [
        download("Device ID,IP,IP\n"),
        download("\nIP,Device ID", fetched_at="2024-04-03"),
        download("Device ID"),
        download("IP, Device ID"),
    ]
    first_seen = datetime(2024, 4, 2)
    last_seen = datetime(2024, 4, 3)
    assert rows(run_job("export_header_drift", downloads=downloads).drop("os")) == [
        ("device_id", 3, 0, 1, 2, first_seen, last_seen),
        ("ip", 2, 1, 1, 2, first_seen, last_seen),
    ]


def test_row_misses_period_close_only_if_delivered_after_first_of_next_month(run_job):
    shards = {
        "prompt": "20240312",
        "just in": "20240401",
        "missed": "20240402",
        "undated": "tmp",
    }
    events = [event(device, shard_suffix=suffix) for device, suffix in shards.items()]
    events += [
        event("prompt", shard_suffix="20240402"),
        event("visit", shard_suffix="20240402", event_name="visit"),
    ]
    assert_rows(
        run_job("shard_delivery_profile", events).drop("os"),
        [
            (date(2024, 3, 12), 1, 0, 0, 0, 0),
            (date(2024, 4, 1), 1, 0, 1, 20, 0),
            (date(2024, 4, 2), 3, 1, 2, 21, 1),
            (None, 1, 0, 0, 0, 0),
        ],
    )


def test_waterfall_classifies_rows_by_first_failed_check(run_job):
    events = [
        event(shard_suffix="20240402", event_name=None),
        event(event_name=None, country_code="KZ"),
        event(country_code=None, install_time=None),
        event(install_time="2024-02-11"),
        event("no partner", partner=None),
        event("no partner"),
        event("fraud"),
        event("clean"),
    ]
    waterfall = run_job(
        "attribution_waterfall", events, [verdict("fraud"), verdict("no partner")]
    )
    outcomes = "outside_shards not_conversion other_country not_attributed no_partner repeat_device fraud clean"
    assert_rows(
        waterfall.filter("region = 'RU' AND model = 'NEW'").select(
            "outcome", "row_count"
        ),
        [(outcome, 1) for outcome in outcomes.split()],
    )


def test_nearest_event_includes_24_hour_boundary_and_breaks_ties_by_ingest_order(
    run_job,
):
    events = [
        event("tie", event_time="2024-03-12 01:00", partner=None),
        event("tie", event_time="2024-03-11 23:00"),
        event("edge", event_time="2024-03-11"),
        event("beyond", event_time="2024-03-13 00:00:00.000001"),
    ]
    nearest = run_job(
        "fraud_nearest_event", events, map(verdict, ["tie", "edge", "beyond"])
    )
    assert rows(nearest) == [
        (1, 1, -3_600.0, True),
        (2, 3, 86_400.0, False),
        (3, None, None, None),
    ]


def test_reverting_to_previous_verdict_creates_new_version(run_job):
    fraud = [
        verdict(),
        verdict(detection_date="2024-03-20"),
        verdict(fraud_reason=None),
        verdict(),
    ]
    history = run_job("fraud_verdict_history", fraud=fraud)
    assert rows(
        history.drop("os", "event_name", "device_id", "rejected_reason_value")
    ) == [
        (1, "bots", 1, 3, False, 2, date(2024, 3, 20)),
        (2, None, 3, 4, False, 1, None),
        (3, "bots", 4, None, True, 1, None),
    ]


def test_equal_timestamps_pass_quality_checks(run_job):
    timestamp = "2024-03-12 23:59:59"
    events = [
        event(
            attributed_touch_time=timestamp,
            install_time=timestamp,
            event_time=timestamp,
        ),
        event(attributed_touch_time="2024-03-05 00:00:01", event_time="2024-03-13"),
        event(event_time="2024-03-04 23:59:59"),
    ]
    checks = run_job("event_quality_checks", events)
    assert rows(checks, "checked_rows") == [(3,)] * 8
    assert rows(
        checks.filter("failed_rows > 0"), "rule_name", "failed_rows", "first_seq"
    ) == [
        ("event_after_shard", 1, 2),
        ("event_before_install", 1, 3),
        ("install_before_touch", 1, 2),
    ]


def test_fraud_counts_are_split_by_source_feed(run_job):
    events = map(event, ["both", "landed", "raw", "raw too", "clean"])
    downloads = [download(build_export_csv(map(verdict, ["both", "raw", "raw too"])))]
    comparison = run_job(
        "fraud_source_comparison", events, map(verdict, ["both", "landed"]), downloads
    )
    assert rows(
        comparison.filter(SINGLE_VARIANT_FILTER).drop(
            "region", "model", "os", "event_name"
        )
    ) == [("A", 5, 1, 1, 2)]


def test_regional_export_mismatches_are_classified(run_job):
    home = [
        verdict("same"),
        verdict("differs"),
        verdict("home only"),
        verdict("abroad", country_code="KZ"),
    ]
    all_regions = [
        verdict("same", country_code="ru"),
        verdict("differs", fraud_reason=None),
        verdict("all only"),
    ]
    all_regions.append(verdict("ignored", country_code="KZ"))
    downloads = [
        download(build_export_csv(home), export_region="ru"),
        download(build_export_csv(all_regions)),
    ]
    findings = [
        "agrees",
        "different_reason",
        "foreign",
        "missing_from_all",
        "missing_from_home",
    ]
    consistency = run_job("export_region_consistency", downloads=downloads)
    assert rows(consistency, "finding", "devices") == [
        (finding, 1) for finding in findings
    ]


def test_partner_name_variants_map_to_most_frequent_spelling(run_job):
    events = [
        event(partner=name)
        for name in ("Zeta", "Zeta", "zeta ", "Zéta", "Ze ta", "007", "7")
    ]
    assert rows(run_job("partner_name_variants", events)) == [
        ("Zéta", 1, "Zeta", 2),
        ("zeta ", 1, "Zeta", 2),
    ]


def test_only_first_install_is_counted_per_placeholder_id(run_job):
    installs = [
        ("A", "2024-03-05"),
        ("A", "2024-03-05"),
        ("A", "2024-03-06"),
        ("B", "2024-03-07"),
    ]
    events = [
        event("0-0", partner=partner, install_time=time) for partner, time in installs
    ] + [event("real")]
    impact = run_job("placeholder_id_impact", events).filter(SINGLE_VARIANT_FILTER)
    assert rows(impact, "partner", "installs", "counted", "hidden") == [
        ("A", 2, 1, 1),
        ("B", 1, 0, 1),
    ]
