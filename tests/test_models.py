"""Tests for model quality on held-out data and for the absence of target leakage."""

from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from attribution_audit.models.forecast import (
    SHARE_DECAY,
    forecast_next_week,
    partner_volume_forecast,
)
from attribution_audit.models.novelty import (
    count_behaviours,
    find_unexplained_behaviours,
)
from attribution_audit.models.patterns import mine_patterns
from attribution_audit.models.scores import (
    DEFAULT_SCORED_FROM,
    deposit_propensity_model,
    score_conversions,
)
from attribution_audit.models.site_clusters import (
    TIMING_FEATURES,
    cluster_sites,
    site_behaviour_clusters,
)
from attribution_audit.settings import DEFAULT_SETTINGS, REGISTRATION
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sources.tables import read_events, read_fraud
from tests.builders import event, verdict
from tests.compare import assert_rows, run_sql_definition, rows


def labels_and_scores(scored_df, label_col):
    return map(np.array, zip(*rows(scored_df, label_col, "score"), strict=True))


def roc_area(labels, scores):
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_fraud_scores_rank_held_out_fraud_without_label_leakage(
    spark, sample_dir, output
):
    events = read_events(spark, sample_dir)
    fraud = read_fraud(spark, sample_dir)
    scored_df = score_conversions(events, fraud, DEFAULT_SCORED_FROM, output)
    holdout_sql = "SELECT ingest_seq, os, device_id, event_name, is_fraud FROM result WHERE event_time >= '2024-03-15'"
    assert_rows(
        scored_df.drop("score"),
        run_sql_definition(sample_dir, "judged_conversions", holdout_sql),
    )

    labels, scores = labels_and_scores(scored_df, "is_fraud")
    assert roc_area(labels, scores) >= 0.8
    assert ((scores - labels) ** 2).mean() < labels.var()
    metrics = StoredTable(spark, f"{output}/held_out_quality").read().first()
    assert metrics.roc_area == pytest.approx(roc_area(labels, scores), abs=0.01)

    training_verdicts = fraud.join(
        scored_df, ["os", "device_id", "event_name"], "left_anti"
    )
    rescored_df = score_conversions(
        events, training_verdicts, DEFAULT_SCORED_FROM, output
    )
    assert_rows(
        rescored_df.select("ingest_seq", "score"),
        rows(scored_df, "ingest_seq", "score"),
    )


@pytest.mark.parametrize("past_devices", [0, 1, 2])
def test_scores_are_probabilities_with_sparse_history_and_unseen_categories(
    make, output, past_devices
):
    unseen_event = event(
        None,
        event_time="2024-03-20",
        install_time=None,
        media_source="unseen",
        os="iOS",
    )
    events = make.events(unseen_event, *(event(f"d{i}") for i in range(past_devices)))
    ((score,),) = rows(
        score_conversions(
            events, make.fraud(verdict("d1")), DEFAULT_SCORED_FROM, output
        ),
        "score",
    )
    assert 0 < score < 1


def test_deposit_scores_meet_auc_and_calibration_thresholds(spark, sample_dir):
    expected_sql = f"""
        SELECT os, device_id, EXISTS (
            FROM result AS d WHERE d.os = r.os AND d.device_id = r.device_id AND d.event_name = 'ftd1'
                AND d.event_time >= registered AND d.event_time < registered + INTERVAL 7 DAY
        )
        FROM (
            SELECT os, device_id, min(event_time) AS registered FROM result
            WHERE event_name = '{REGISTRATION}' AND device_id IS NOT NULL GROUP BY ALL
        ) AS r
        WHERE registered >= '2024-03-15' AND registered < '2024-04-01'
    """
    scored_df = deposit_propensity_model(spark, sample_dir)
    assert_rows(
        scored_df.drop("score"),
        run_sql_definition(sample_dir, "filter_conversions", expected_sql),
    )
    labels, scores = labels_and_scores(scored_df, "deposited")
    assert roc_area(labels, scores) >= 0.6
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.07)


def test_site_clusters_are_compact_and_centroids_are_stored(spark, sample_dir, output):
    expected_sql = f"""
        SELECT site_id, count(*),
            avg((install_time < attributed_touch_time + INTERVAL 10 SECOND)::INT),
            avg((install_time > attributed_touch_time + INTERVAL 1 HOUR)::INT),
            avg((event_time < install_time + INTERVAL 60 SECOND)::INT)
        FROM result
        WHERE event_name = '{REGISTRATION}' AND COLUMNS('_time$|^site_id$') IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 10
    """
    clustered_df = site_behaviour_clusters(spark, sample_dir, output)
    assert_rows(
        clustered_df.drop("cluster_no"),
        run_sql_definition(sample_dir, "filter_conversions", expected_sql),
    )

    sites = np.array(rows(clustered_df, "cluster_no", *TIMING_FEATURES))
    centroids = np.array(
        rows(StoredTable(spark, output).read(), "cluster_no", *TIMING_FEATURES)
    )
    assert set(centroids[:, 0]) <= set(range(5))
    squared_distances = ((sites[:, None, 1:] - centroids[:, 1:]) ** 2).sum(axis=2)
    assert (centroids[squared_distances.argmin(axis=1), 0] == sites[:, 0]).all()
    assert squared_distances.min(axis=1).mean() <= 0.4 * sites[:, 1:].var(axis=0).sum()


@pytest.mark.parametrize("sites", [0, 1, 3])
def test_sites_with_identical_features_share_a_cluster(make, sites):
    registration = {"event_name": REGISTRATION, "attributed_touch_time": "2024-03-01"}
    events = make.events(
        *(
            event(site_id=f"s{site}", **registration)
            for site in range(sites)
            for _ in range(10)
        )
    )
    assert rows(cluster_sites(events), "cluster_no") == [(0,)] * sites


def test_forecast_beats_previous_week_baseline_without_leakage(spark, sample_dir):
    expected_sql = """
        SELECT os, partner, day, count_if(event_time::DATE = day), count_if(event_time::DATE = day - 7)
        FROM (SELECT *, DATE '2024-04-01' + unnest(range(7))::INT AS day FROM result WHERE partner IS NOT NULL)
        GROUP BY ALL HAVING bool_or(date_trunc('month', event_time) = '2024-03-01')
    """
    forecast = partner_volume_forecast(spark, sample_dir)
    assert_rows(
        forecast.drop("forecast"),
        run_sql_definition(sample_dir, "credited_conversions", expected_sql),
    )
    actual, baseline, predicted = np.array(
        rows(forecast, "actual", "week_before", "forecast")
    ).T
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() < abs(baseline - actual).sum()

    history_df = read_events(spark, sample_dir).filter(
        F.to_date("event_time") < date(2024, 4, 1)
    )
    assert_rows(
        forecast_next_week(history_df, DEFAULT_SETTINGS.period).drop("actual"),
        rows(forecast.drop("actual")),
    )


def test_forecast_uses_full_history_with_weekly_decay(make):
    def forecast_weekly_totals(*older_events):
        recent = [
            event(partner=partner, event_time=day)
            for partner, day in [("A", "2024-03-01"), ("B", "2024-03-31")]
        ]
        forecast = forecast_next_week(
            make.events(*recent, *older_events), DEFAULT_SETTINGS.period
        )
        return dict(rows(forecast.groupBy("partner").sum("forecast")))

    baseline = forecast_weekly_totals()
    assert baseline["A"] == pytest.approx(baseline["B"] * SHARE_DECAY**4)
    assert (
        forecast_weekly_totals(event(event_time="2024-01-15"))["A"] > baseline["A"] > 0
    )
    assert forecast_weekly_totals(
        *[event(event_time="1970-01-01")] * 50
    ) == pytest.approx(baseline, rel=0.02)


def test_repeated_touch_delay_or_carrier_raises_alert(make):
    rng, events = Random(6), []
    for site in ("metronome", "one carrier", *(f"honest {i}" for i in range(12))):
        for i in range(40):
            delay = 137 if site == "metronome" and i < 15 else rng.randrange(20, 900)
            carrier = "c0" if site == "one carrier" else f"c{rng.randrange(5)}"
            touch_time = datetime(2024, 3, 5) - timedelta(seconds=delay)
            events.append(
                event(
                    f"{site}/{i}",
                    site_id=site,
                    attributed_touch_time=touch_time,
                    carrier=carrier,
                )
            )
    alerts = find_unexplained_behaviours(make.events(*events), make.fraud()).filter(
        "is_alert"
    )
    assert rows(alerts, "source_id", "habit") == [
        ("metronome", "touch_delay=137"),
        ("one carrier", "carrier=c0"),
    ]


def test_multi_country_check_normalizes_codes_and_ignores_missing_values(make):
    countries = {"dirty": ["RU", "ru", "RU ", "", None], "travelling": ["RU", "kz"]}
    events = [
        event(site, site_id=site, country_code=code)
        for site, codes in countries.items()
        for code in codes
    ]
    counts = count_behaviours(make.events(*events), make.fraud()).filter(
        "habit = 'several_countries'"
    )
    assert rows(counts, "source_id", "habit_devices") == [
        ("dirty", 0),
        ("travelling", 1),
    ]


def test_pattern_thresholds_are_inclusive(make):
    site_counts = {"on": (5, 15), "diluted": (5, 16), "rare": (4, 4), "clean": (0, 49)}
    events = [
        event(f"{s}{n}", site_id=s)
        for s, (_, total) in site_counts.items()
        for n in range(total)
    ]
    fraud = [
        verdict(f"{s}{n}")
        for s, (rejected, _) in site_counts.items()
        for n in range(rejected)
    ]
    patterns = mine_patterns(make.events(*events), make.fraud(*fraud))
    assert_rows(
        patterns.select("site_id", "width", "lift"),
        [("on", width, 2.0) for width in (1, 2, 2, 3)],
    )


def test_alerts_only_on_behaviour_not_flagged_by_tracker(make):
    rng, events, fraud = Random(5), [], []
    for site in ("night shift", "known bots", *(f"honest {i}" for i in range(12))):
        for i in range(60):
            hour = 3 if site == "night shift" and i < 45 else rng.randrange(3, 24)
            install_time = datetime(2024, 3, 5, hour)
            is_bot = site == "known bots" and i < 45
            registration_time = install_time + timedelta(
                seconds=5 if is_bot else rng.randrange(30, 900)
            )
            timestamps = {"install_time": install_time, "event_time": registration_time}
            events.append(
                event(
                    f"{site}/{i}", site_id=site, event_name=REGISTRATION, **timestamps
                )
            )
            if rng.random() < (0.8 if is_bot else 0.03):
                fraud.append(verdict(f"{site}/{i}"))
    behaviours = find_unexplained_behaviours(make.events(*events), make.fraud(*fraud))
    assert rows(behaviours.filter("is_alert"), "source_id", "habit") == [
        ("night shift", "night_install")
    ]
