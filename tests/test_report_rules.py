"""Test the report's business rules against hand-calculated results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.plans.devices import build_device_report, partner_segments
from attribution_audit.plans.partners import summarize, to_pivot
from attribution_audit.plans.verdicts import build_capped_export
from attribution_audit.settings import DEFAULT_SETTINGS, Period, ReportSettings
from tests.builders import event, verdict
from tests.compare import assert_rows, rows

JANUARY = ReportSettings(Period(date(2024, 1, 1), date(2024, 1, 31)))


def make_deposit_event(device_id, install_time, event_time, **overrides):
    shard = {"shard_suffix": event_time.replace("-", "")}
    return event(
        device_id,
        install_time=install_time,
        event_time=event_time,
        **{**shard, **overrides}
    )


@pytest.fixture(scope="module")
def january_summary(make):
    events = make.events(
        make_deposit_event("u1", "2024-01-05", "2024-01-10"),
        make_deposit_event("u1", "2024-01-05", "2024-01-10"),
        make_deposit_event(
            "u1", "2024-01-05", "2024-01-09", partner="B"
        ),  # earlier event time, ingested later
        make_deposit_event(
            "u2", "2023-12-20", "2024-01-12", partner=None, media_source="x_int"
        ),  # NEW only
        make_deposit_event(
            "u3", "2024-01-01", "2024-01-31"
        ),  # exactly 30 days: OLD only
        make_deposit_event(
            "u4", "2024-01-31 23:59:59", "2024-02-01"
        ),  # extra shard after period end: OLD only
        make_deposit_event("u5", "2024-01-20", "2024-02-02"),  # beyond the extra shard
        make_deposit_event(
            "u6", "2024-01-14", "2024-01-15", partner=None, media_source="sprint"
        ),
        make_deposit_event(None, "2024-01-14", "2024-01-16"),
        make_deposit_event(None, "2024-01-14", "2024-01-17"),
        make_deposit_event(
            "u7", "2024-01-20", "2024-01-18", country_code="KZ"
        ),  # event precedes install
        make_deposit_event(
            "u1", "2024-01-05", "2024-01-19", event_name="ftd2", media_source="y_int"
        ),
        make_deposit_event(
            "u8", "2024-01-05", "2024-01-19", event_name="app_open", partner="C"
        ),
        make_deposit_event("u1", "2024-01-05", "2024-01-20", os="iOS"),
    )
    fraud = make.fraud(
        verdict("u1", event_time="2024-01-10", rejected_reason_value="organic"),
        verdict("u1", event_time="2024-01-10", fraud_reason="click_flood"),
        verdict("u2", event_time="2024-01-12"),
        verdict(None, event_time="2024-01-16", rejected_reason_value="Organic"),
        verdict(
            "u7",
            event_time="2024-01-18",
            country_code="KZ",
            fraud_reason=None,
            rejected_reason_value="organic",
        ),
        verdict("u9", event_time="2024-01-18"),
        verdict("u4", event_time="2024-02-01"),
    )
    return summarize(events, fraud, JANUARY).cache()


def test_first_deposit_metrics_for_all_four_variants(january_summary):
    first_deposits = january_summary.filter(
        "os = 'Android' AND event_name = 'ftd1'"
    ).drop("os", "event_name")
    assert_rows(
        first_deposits,
        [
            ("ALL", "NEW", "A", 2, 2, 1, 3, 66.66, 66.66, 1),
            ("ALL", "NEW", "x_int", 1, 0, 0, 1, 99.99, 0.0, 2),
            ("ALL", "NEW", "B", 0, 0, 0, 0, 0.0, 0.0, 3),
            ("ALL", "OLD", "A", 2, 2, 3, 5, 40.0, 40.0, 1),
            ("ALL", "OLD", "B", 0, 0, 0, 0, 0.0, 0.0, 2),
            ("RU", "NEW", "A", 2, 1, 0, 2, 100.0, 50.0, 1),
            ("RU", "NEW", "x_int", 1, 0, 0, 1, 99.99, 0.0, 2),
            ("RU", "NEW", "B", 0, 0, 0, 0, 0.0, 0.0, 3),
            ("RU", "OLD", "A", 2, 1, 2, 4, 50.0, 25.0, 1),
            ("RU", "OLD", "B", 0, 0, 0, 0, 0.0, 0.0, 2),
        ],
    )


def test_fraud_verdicts_match_only_same_event_and_platform(january_summary):
    other_conversions = january_summary.filter(
        "total > 0 AND (os = 'iOS' OR event_name <> 'ftd1')"
    )
    assert set(
        rows(other_conversions, "os", "event_name", "partner", "fraud", "total")
    ) == {
        ("Android", "ftd2", "A", 0, 1),
        ("iOS", "ftd1", "A", 0, 1),
    }
    assert january_summary.count() == 70


@pytest.mark.parametrize(
    ("recompute", "rates"), [(False, (166.65, 66.66)), (True, (75.0, 50.0))]
)
def test_total_row_sums_or_recomputes_rates(january_summary, recompute, rates):
    pivot = to_pivot(
        january_summary, JANUARY.conversions, recompute_total_rates=recompute
    )
    total = pivot.filter(
        "is_total AND region = 'ALL' AND model = 'NEW' AND os = 'Android'"
    )
    assert_rows(
        total.select("partner", total.colRegex("`ftd1_.*`")),
        [("Total", 3, 2, 1, 4, *rates)],
    )


def test_device_can_be_in_both_clean_and_organic_fraud_segments(make):
    fraud = make.fraud(
        verdict(fraud_reason=None, rejected_reason_value="organic"), verdict()
    )
    segments = partner_segments(
        build_device_report(make.events(event()), fraud, DEFAULT_SETTINGS)
    )
    assert set(rows(segments, "segment")) == {("All",), ("Clean",), ("OrganicFraud",)}


def test_settings_override_country_window_suffix_and_conversions(make):
    settings = replace(
        DEFAULT_SETTINGS,
        country="KZ",
        window_days=7,
        network_suffix="_net",
        conversions={"buy": "Buy"},
    )
    kz_fields = {
        "event_name": "buy",
        "country_code": "KZ",
        "partner": None,
        "media_source": "k_net",
    }
    events = make.events(
        event("late", **kz_fields),
        event("soon", event_time="2024-03-06", **kz_fields),
        event(),
    )
    fraud = make.fraud(verdict("soon", event_name="buy", country_code="kZ"))
    pivot = to_pivot(summarize(events, fraud, settings), settings.conversions).filter(
        "region = 'KZ' AND NOT is_total"
    )
    assert rows(pivot, "model", "partner", "buy_fraud", "buy_total") == [
        ("NEW", "k_net", 1, 1),
        ("OLD", "k_net", 1, 2),
    ]


def test_fraud_beyond_the_row_cap_counts_as_clean(make):
    events = make.events(event("d1"), event("d2"))
    fraud = make.fraud(verdict("d1"), verdict("d1", country_code="KZ"), verdict("d2"))
    summary = summarize(
        events, fraud, replace(DEFAULT_SETTINGS, fraud_row_cap=2)
    ).filter("total > 0 AND model = 'NEW'")
    assert rows(summary, "region", "fraud", "clean") == [("ALL", 1, 1), ("RU", 2, 0)]


@pytest.mark.parametrize(
    ("cap", "kept", "truncated"), [(2, 2, True), (3, 3, False), (None, 3, False)]
)
def test_export_cap_keeps_earliest_ingested_rows(make, cap, kept, truncated):
    ingest_seqs = [-5, 7, 10**12]
    fraud = make.fraud(
        *(verdict(ingest_seq=seq, country_code="KZ") for seq in reversed(ingest_seqs))
    )
    export = build_capped_export(fraud, DEFAULT_SETTINGS, cap).select(
        "ingest_seq", "position", "available", "truncated"
    )
    assert_rows(
        export,
        [
            (seq, position, 3, truncated)
            for position, seq in enumerate(ingest_seqs[:kept], 1)
        ],
    )


def test_summary_is_empty_when_events_have_no_partner(make):
    assert summarize(
        make.events(event(partner=None)), make.fraud(), DEFAULT_SETTINGS
    ).isEmpty()


@pytest.mark.parametrize(
    ("as_of", "month"),
    [
        (date(2024, 3, 31), Period(date(2024, 2, 1), date(2024, 2, 29))),
        (date(2024, 1, 1), Period(date(2023, 12, 1), date(2023, 12, 31))),
    ],
)
def test_reporting_period_is_previous_calendar_month(spark, as_of, month):
    assert Period.month_before(as_of) == month
    bounds = PeriodBounds.month_before(F.lit(as_of))
    assert rows(spark.range(1).select(bounds.start, bounds.end)) == [
        (month.start, month.end)
    ]


def test_invalid_settings_raise_value_error():
    with pytest.raises(ValueError, match="before its start"):
        Period(date(2024, 2, 1), date(2024, 1, 31))
    with pytest.raises(ValueError, match="not a country"):
        replace(DEFAULT_SETTINGS, country="ALL")
    with pytest.raises(ValueError, match="at least one"):
        replace(DEFAULT_SETTINGS, conversions={})
