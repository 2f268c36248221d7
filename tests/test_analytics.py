"""Test each analytics job on small inputs with hand-computed results, covering both sides of every boundary."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from attribution_audit.settings import REGISTRATION
from tests.builders import SINGLE_VARIANT_FILTER, event, in_month, verdict
from tests.compare import assert_rows, rows

THREE_MONTH_RUNS = [
    {"as_of": day} for day in ("2024-02-01", "2024-03-31", "2024-04-15", "2024-04-16")
]


def test_imei_reset_window_excludes_24_hour_boundary(run_job):
    def build_installs(imei, *times):
        return [
            event(f"{imei}/{index}", imei=imei, install_time=time)
            for index, time in enumerate(times)
        ]

    events = [
        *build_installs("07", "2024-03-01", "2024-03-01 12:00", "2024-03-02"),
        *build_installs(
            "7",
            "2024-02-01",
            "2024-03-01",
            "2024-03-01 12:00",
            "2024-03-01 23:59:59.999999",
            "2024-03-02",
        ),
        event("07/0", imei="07", install_time="2024-03-01 13:00"),
        event("0-0", imei="07", install_time="2024-03-01 13:00"),
    ]
    suspects = run_job(
        "imei_reset_suspects",
        events,
        [verdict("7/0"), verdict("7/1", fraud_reason=None)],
    )
    assert rows(suspects) == [("7", 5, 1, 3, datetime(2024, 3, 1))]


def test_funnel_allows_equal_timestamps_but_excludes_out_of_order_and_day_30_steps(
    run_job,
):
    def build_funnel_events(device, first_deposit, second_deposit):
        steps = {
            REGISTRATION: "2024-03-01",
            "ftd1": first_deposit,
            "std1": second_deposit,
        }
        return [
            event(device, event_name=name, event_time=time)
            for name, time in steps.items()
        ]

    events = [
        *build_funnel_events("tied", "2024-03-01", "2024-03-01"),
        event(
            "tied",
            event_name=REGISTRATION,
            event_time="2024-03-01",
            partner="arrived later",
        ),
        *build_funnel_events(
            "second too early", "2024-03-01 06:00", "2024-03-01 05:59"
        ),
        *build_funnel_events("second too late", "2024-03-30 18:00", "2024-03-31"),
        *build_funnel_events("first too late", "2024-03-31", "2024-03-31"),
        *build_funnel_events("flagged", "2024-02-29", "2024-03-02"),
    ]
    assert_rows(
        run_job("conversion_funnel", events, [verdict("flagged")]),
        [
            ("Android", "A", False, 4, 3, 1, (0 + 6 + 714) / 3),
            ("Android", "A", True, 1, 0, 0, None),
        ],
    )


def test_spike_requires_five_fraud_events_and_over_twice_the_trailing_28_day_rate(
    run_job,
):
    daily_counts = {
        "twice": [("03-01", 1, 4), ("03-29", 5, 10)],
        "over": [
            ("02-29", 9, 9),
            ("03-01", 1, 2),
            ("03-22", 0, 1),
            ("03-23", 0, 1),
            ("03-29", 5, 9),
        ],
        "few": [("03-28", 0, 1), ("03-29", 4, 4)],
        "new": [("03-29", 5, 5)],
    }
    events, fraud = [], []
    for partner, counts in daily_counts.items():
        for day, fraud_count, total in counts:
            events += [
                event(f"{partner}{day}/{n}", partner=partner, event_time=f"2024-{day}")
                for n in range(total)
            ]
            fraud += [verdict(f"{partner}{day}/{n}") for n in range(fraud_count)]
    trend = (
        run_job("daily_fraud_trend", events, fraud)
        .filter("event_day = '2024-03-29'")
        .drop("os", "event_day")
    )
    assert rows(trend) == [
        ("few", 4, 4, 5, 4, 1, 0, False),
        ("new", 5, 5, 5, 5, 0, 0, False),
        ("over", 9, 5, 10, 5, 4, 1, True),
        ("twice", 10, 5, 10, 5, 4, 1, False),
    ]


def test_sites_rank_by_fraud_then_fewest_rows_with_share_of_total_fraud(run_job):
    sites = ["z", "z", "", *"abcdefghi"]
    events = [event(f"d{n}", site_id=site) for n, site in enumerate([*sites, None])] + [
        event("clean", site_id="a")
    ]
    top_sites = run_job(
        "top_fraud_sites", events, [verdict(f"d{n}") for n in range(13)]
    )
    expected = [
        (site, rank, (rank + 1) / 12)
        for rank, site in enumerate(["z", "", *"bcdefghi"], 1)
    ]
    assert_rows(top_sites.select("site_id", "position", "cumulative_share"), expected)


def test_cohorts_start_on_monday_and_horizons_are_exclusive(run_job):
    times = ["2024-03-09", "2024-03-11", "2024-03-17", "2024-04-09", None]
    events = [
        event(f"d{n}", install_time="2024-03-10", event_time=time)
        for n, time in enumerate(times)
    ]
    cohorts = run_job(
        "install_cohort_conversion",
        [*events, event("next week", install_time="2024-03-11")],
    )
    assert cohorts.count() == 10
    assert_rows(
        cohorts.filter("event_name = 'ftd1'").drop("os", "partner", "event_name"),
        [(date(2024, 3, 4), 5, 1, 2, 3, 4), (date(2024, 3, 11), 1, 0, 1, 1, 1)],
    )


def test_click_to_install_times_are_bucketed_with_exact_percentiles(run_job):
    install_times = [
        "03-04 23:59:59",
        "03-05",
        "03-05 00:00:10",
        "03-06",
        "03-06 00:00:01",
        "03-07",
    ]
    click_fields = {
        "attributed_touch_type": "click",
        "attributed_touch_time": "2024-03-05",
    }
    events = [
        event(install_time=f"2024-{time}", **click_fields) for time in install_times
    ] * 2
    profile = run_job(
        "touch_to_install_profile",
        [*events, event("seen", attributed_touch_time="2024-03-05")],
    )
    assert rows(profile) == [("Android", "net", 6, 1, 1, 2, -1.0, 10.0, 172_800.0)]


def test_survival_counts_censored_devices_as_at_risk_on_their_last_day(run_job):
    events = [
        event("early", install_time="2024-04-01", event_time="2024-03-30"),
        event("day two", install_time="2024-04-01", event_time="2024-04-03 23:59:59"),
        event("at the end", install_time="2024-04-09", event_time="2024-04-11"),
        event("waiting", install_time="2024-04-01", event_name="std1"),
        event("unobserved", install_time="2024-04-11"),
    ]
    curve = run_job("time_to_deposit_survival", events).drop("os", "media_source")
    assert_rows(curve, [(0, 4, 1, 0, 0.75), (2, 3, 1, 1, 0.5), (10, 1, 0, 1, 0.5)])


def test_subnet_ranking_requires_three_devices_and_breaks_ties_by_numeric_address(
    run_job,
):
    fraud = [
        verdict(f"d{n}", ip=f"10.0.10.{n}", fraud_reason=reason)
        for n, reason in enumerate("bba")
    ]
    fraud += [
        verdict(f"d{n}", ip="10.0.9.255", fraud_reason=reason, site_id="s")
        for n, reason in enumerate("cba")
    ]
    fraud += [
        verdict(f"d{n}", ip=f"10.0.8.{octet}")
        for n, octet in enumerate(["1", "2", "03", "256", "4 "])
    ]
    assert_rows(
        run_job("fraud_subnet_ranking", fraud=fraud + [fraud[2]] * 3),
        [("10.0.9.0/24", 3, 1, 1, "a", 1), ("10.0.10.0/24", 3, 3, 0, "b", 2)],
    )


def test_rejected_payments_are_deduplicated_keeping_first_row(run_job):
    amounts = [
        ("a", "10.5"),
        ("a", "99"),
        ("b", "-0.25"),
        ("c", "1.234"),
        ("d", "1" * 13),
        ("e", None),
        ("f", "7"),
    ]
    fraud = [
        verdict(device, event_revenue=amount, event_revenue_currency="usd")
        for device, amount in amounts
    ]
    revenue = run_job(
        "rejected_revenue",
        fraud=[verdict("f", fraud_reason=None, event_revenue="7"), *fraud],
    )
    assert rows(revenue) == [
        (date(2024, 3, 1), "Android", None, "USD", 4, 2, Decimal("10.25"))
    ]


def test_detection_lag_is_marked_at_exactly_95_percent_cumulative_share(run_job):
    days = ["2024-03-11"] + ["2024-03-12"] * 17 + ["2024-03-14", "2024-03-22", None]
    fraud = [verdict(f"d{n}", detection_date=day) for n, day in enumerate(days)]
    curve = run_job(
        "detection_lag_curve",
        fraud=[*fraud, verdict("d20", detection_date="2024-03-30")],
    )
    assert_rows(
        curve.drop("os", "fraud_reason"),
        [(0, 18, 0.9, False), (2, 1, 0.95, True), (10, 1, 1.0, False)],
    )


def test_device_counts_as_switched_when_attribution_models_disagree(run_job):
    events = [
        event("both"),
        event("moved", install_time="2024-02-20"),
        event("moved", partner="B"),
    ]
    events.append(event("new only", install_time="2024-02-29 23:59:59"))
    comparison = run_job("model_comparison", events, [verdict("moved")]).filter(
        "region = 'ALL'"
    )
    assert rows(comparison.drop("region", "os", "event_name")) == [
        ("A", 1, 2, 0, 1, 1, 0),
        ("B", 0, 0, 1, 0, 0, 1),
    ]


def test_uncredited_partner_counts_as_earlier_only_with_strictly_earlier_event_time(
    run_job,
):
    events = [
        event(device, event_name=name)
        for device, name in [(None, "ftd1"), (None, "std1"), ("d", "ftd1")]
    ]
    events += [
        event(None, partner="B"),
        event(None, partner="B", event_name="std1", event_time="2024-03-11"),
    ] * 2
    events += [
        event("d", partner="B", event_time="2024-03-13"),
        event("d", partner=None),
    ]
    conflicts = run_job("partner_credit_conflicts", events).filter(
        SINGLE_VARIANT_FILTER
    )
    assert rows(conflicts.drop("region", "model", "os")) == [("A", "B", 3, 2, 1)]


def test_credit_rules_can_select_different_partners(run_job):
    events = [
        event(partner="first"),
        event(
            partner="earliest",
            event_time="2024-03-10",
            attributed_touch_time="2024-03-01",
        ),
        event(
            partner="touched",
            event_time="2024-03-10",
            attributed_touch_time="2024-03-02",
        ),
        event(partner=None, attributed_touch_time="2024-03-02"),
        event(partner="first", event_time="2024-03-13"),
    ]
    assert_rows(
        run_job("credit_rule_comparison", events)
        .filter(SINGLE_VARIANT_FILTER)
        .drop("region", "model", "os", "event_name"),
        [
            ("first", 1, 0, 0, 0.25),
            ("earliest", 0, 1, 0, 0.25),
            ("touched", 0, 0, 1, 0.25),
            (None, 0, 0, 0, 0.25),
        ],
    )


def test_conversion_window_is_applied_before_deduplication(run_job):
    events = [event(partner="day 7"), event(partner="day 1", event_time="2024-03-06")]
    counts = run_job("conversion_window_sensitivity", events, [verdict()]).filter(
        "region = 'RU'"
    )
    expected = [
        (3, "day 1", 1, 1),
        (7, "day 1", 1, 1),
        *((days, "day 7", 1, 1) for days in (14, 30, 60, 90)),
    ]
    assert_rows(counts.select("window_days", "partner", "total", "fraud"), expected)


def test_devices_are_counted_and_matched_to_verdicts_per_country(run_job):
    events = [event(country_code=code) for code in ("RU", "KZ", "kz", "KZ ", None)]
    fraud = [verdict(country_code="kZ", rejected_reason_value="organic")]
    summary = run_job("country_partner_summary", events, fraud).filter("model = 'NEW'")
    expected = [("KZ", 1, 1, 0, 1, 99.99), ("RU", 0, 0, 1, 1, 0.0)]
    assert_rows(summary.drop("model", "os", "event_name", "partner"), expected)


def test_reason_ranking_breaks_ties_by_code_point_and_includes_empty_string(run_job):
    reasons = ["bots", "bots", "a", "B", "", None]
    fraud = [verdict(f"d{n}", fraud_reason=reason) for n, reason in enumerate(reasons)]
    fraud[0]["rejected_reason_value"], fraud[1]["rejected_reason_value"] = (
        "organic",
        "Organic",
    )
    breakdown = run_job(
        "fraud_reason_breakdown", [event(f"d{n}") for n in range(6)], fraud
    ).filter(SINGLE_VARIANT_FILTER)
    assert_rows(
        breakdown.select(
            "position", "fraud_reason", "devices", "organic_devices", "share"
        ),
        [
            (1, "bots", 2, 1, 0.4),
            (2, "", 1, 0, 0.2),
            (3, "B", 1, 0, 0.2),
            (4, "a", 1, 0, 0.2),
        ],
    )


def test_device_is_charged_once_using_first_row_cost(run_job):
    costs = {
        "twice": 2.0,
        "free": 0.0,
        "clean": 3.0,
        "negative": -1.0,
        "infinite": float("inf"),
        "unknown": None,
    }
    events = [
        event(device, cost_value=cost, cost_currency="usd")
        for device, cost in costs.items()
    ]
    events.append(
        event("twice", event_name="std1", cost_value=50.0, cost_currency="EUR")
    )
    claims = run_job(
        "fraud_refund_claims",
        events,
        [verdict("twice", event_name="std1"), verdict("negative")],
    )
    assert rows(claims.filter(SINGLE_VARIANT_FILTER).drop("region", "model", "os")) == [
        ("A", "USD", 6, 2, 3, 5.0, 2.0)
    ]


def test_rollup_depth_distinguishes_null_keys_from_subtotals(run_job):
    events = [event("d1"), event("d2", campaign_id="07"), event("d3", partner=None)]
    rollup = run_job("campaign_fraud_rollup", events, [verdict("d1")]).filter(
        SINGLE_VARIANT_FILTER
    )
    expected = [(depth, None, 2, 50.0) for depth in (0, 1, 2)]
    expected += [
        (depth, *leaf)
        for depth in (3, 4, 5)
        for leaf in [(None, 1, 99.99), ("07", 1, 0.0)]
    ]
    assert_rows(rollup.select("depth", "campaign_id", "total", "fraud_pct"), expected)


def test_partner_status_is_relative_to_previous_month(run_job):
    events = [
        event(f"f{n}", partner=partner, **in_month(2))
        for n, partner in enumerate(["gone", "gone", "kept"])
    ]
    events += [
        event(f"m{n}", partner=partner)
        for n, partner in enumerate(["kept", "kept", "new"])
    ]
    comparison = run_job(
        "partner_month_over_month", events, [verdict("m0")], runs=THREE_MONTH_RUNS[1:]
    ).filter(SINGLE_VARIANT_FILTER)
    assert rows(comparison.drop("region", "model", "os", "event_name")) == [
        (date(2024, 3, 1), "gone", 0, 0, 2, 0, "gone", None),
        (date(2024, 3, 1), "kept", 2, 1, 1, 0, "kept", 1),
        (date(2024, 3, 1), "new", 1, 0, 0, 0, "new", None),
    ]


def test_partner_fraud_rate_is_inconclusive_for_small_samples(run_job):
    counts = {"bad": (9, 10), "good": (0, 40), "small": (1, 2)}
    events = [
        event(f"{name}{n}", partner=name)
        for name, (_, total) in counts.items()
        for n in range(total)
    ]
    fraud = [
        verdict(f"{name}{n}")
        for name, (fraud_count, _) in counts.items()
        for n in range(fraud_count)
    ]
    intervals = run_job("partner_fraud_confidence", events, fraud).filter(
        SINGLE_VARIANT_FILTER
    )
    bad, good, small = rows(
        intervals, "partner", "standing", "share_low", "share_high", "others_share"
    )
    assert (bad[1], good[1], small[1]) == ("worse", "better", "unclear")
    assert bad[2:] == pytest.approx((0.5958, 0.9821, 1 / 42), abs=1e-4)


def test_repeat_credits_span_month_gaps_and_exclude_prior_fraud_and_placeholder_ids(
    run_job,
):
    device_months = {
        "thrice": (1, 2, 3),
        "gap": (1, 3),
        "was fraud": (2, 3),
        "0-0": (1, 2),
    }
    events = [
        event(device, partner=f"P{n}", **in_month(n))
        for device, months in device_months.items()
        for n in months
    ]
    fraud = [verdict("was fraud", event_time="2024-02-10")]
    repeats = run_job(
        "cross_month_repeat_credits", events, fraud, runs=THREE_MONTH_RUNS
    ).filter(SINGLE_VARIANT_FILTER)
    assert rows(repeats.drop("region", "model", "os", "event_name")) == [
        (date(2024, 2, 1), "thrice", 2, "P2", 1, date(2024, 1, 1), 1, "P1"),
        (date(2024, 3, 1), "gap", 5, "P3", 1, date(2024, 1, 1), 4, "P1"),
        (date(2024, 3, 1), "thrice", 3, "P3", 2, date(2024, 1, 1), 1, "P1"),
    ]


def test_site_is_blocked_when_detected_fraud_rate_equals_threshold(run_job):
    install_times = ["2024-03-05"] * 19 + ["2024-03-15 23:59"] + ["2024-03-16"] * 3
    events = [
        event(f"d{n}", site_id="s", install_time=time, event_time=time)
        for n, time in enumerate(install_times)
    ]
    detected = {
        0: "2024-03-01",
        1: "2024-03-06",
        2: "2024-03-06",
        3: "2024-03-07",
        4: "2024-03-15",
        5: None,
        22: None,
    }
    fraud = [verdict(f"d{n}", detection_date=day) for n, day in detected.items()]
    blocked_sites = run_job("site_blocklist_backtest", events, fraud)
    assert rows(blocked_sites) == [
        (percent, "s", date(2024, 3, 15), 5, 20, 1, 2) for percent in (10, 25)
    ]
