"""Predict whether the tracker will reject a conversion and whether a registration will lead to a deposit."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.analytics.journeys import advance_funnel_step
from attribution_audit.functions.events import all_not_null, has_event_name
from attribution_audit.functions.periods import PeriodBounds
from attribution_audit.functions.times import days, start_of_day
from attribution_audit.models.classifier import (
    NUM_HASHED_FEATURES,
    Classifier,
    delay_bucket,
    evaluate_predictions,
)
from attribution_audit.operators.firsts import earliest, keep_first
from attribution_audit.plans.history import judged_conversions
from attribution_audit.schemas import DEVICE_KEYS, TIME_COLUMNS
from attribution_audit.settings import FIRST_DEPOSIT, REGISTRATION, Period
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import materialize, new_temp_folder
from attribution_audit.sources.tables import read_events, read_fraud

# Default scoring window. Models are trained only on earlier data.
DEFAULT_SCORED_FROM = date(2024, 3, 15)
DEFAULT_SCORED_PERIOD = Period(DEFAULT_SCORED_FROM, date(2024, 3, 31))

DEPOSIT_HORIZON_DAYS = 7

FRAUD_FEATURES = (
    "site_id",
    "media_source",
    "carrier",
    "match_type",
    "attributed_touch_type",
)
DEPOSIT_FEATURES = ("media_source", "country_code", "attributed_touch_type")


def _build_features(columns: tuple[str, ...]) -> dict[str, Column]:
    return {
        **{name: F.col(name) for name in ("os", *columns)},
        "touch_to_install": delay_bucket("attributed_touch_time", "install_time"),
        "install_to_event": delay_bucket("install_time", "event_time"),
    }


def build_fraud_classifier(
    spark: SparkSession, output: str, num_features: int = NUM_HASHED_FEATURES
) -> Classifier:
    """Build the fraud classifier with a wide prior, as site fraud rates differ by orders of magnitude."""
    return Classifier(
        spark,
        f"{output}/fraud_model",
        _build_features(FRAUD_FEATURES),
        prior_variance=1.0,
        weights=num_features,
    )


def build_deposit_classifier(
    spark: SparkSession, output: str, num_features: int = NUM_HASHED_FEATURES
) -> Classifier:
    """Build the deposit classifier with a narrow prior, as deposit rates differ only moderately between sources."""
    return Classifier(
        spark,
        f"{output}/deposit_model",
        _build_features(DEPOSIT_FEATURES),
        prior_variance=0.2,
        weights=num_features,
    )


def score_conversions(
    events: DataFrame,
    fraud: DataFrame,
    scored_from: date,
    output: str,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Train on first conversions before ``scored_from``, and score the later ones with the saved model.

    Holdout verdicts are used only for ``is_fraud`` and the ``held_out_quality`` table under ``output``.
    """
    spark = events.sparkSession
    conversions = materialize(
        judged_conversions(
            events, fraud, ["ingest_seq", *TIME_COLUMNS, *FRAUD_FEATURES]
        ),
        "judged",
    )
    is_training_row = F.col("event_time") < start_of_day(scored_from)
    classifier = build_fraud_classifier(spark, output, num_features)
    classifier.train(conversions.filter(is_training_row), "is_fraud")
    predictions = classifier.score(conversions.filter(~is_training_row))
    scored = materialize(
        predictions.select(
            "ingest_seq", "os", "device_id", "event_name", "is_fraud", "score"
        ),
        "scored",
    )
    StoredTable(spark, f"{output}/held_out_quality").replace(
        evaluate_predictions(scored, "is_fraud")
    )
    return scored


def label_registrations(events: DataFrame) -> DataFrame:
    """Return each device's earliest registration, labelled with whether it ``deposited`` within the horizon."""
    registrations = keep_first(
        events.filter(
            has_event_name(REGISTRATION) & all_not_null("device_id", "event_time")
        ),
        DEVICE_KEYS,
        [*TIME_COLUMNS, *DEPOSIT_FEATURES],
        order=earliest("event_time"),
    )
    registered_at = F.col("event_time")
    deposit_windows = registrations.select(
        *DEVICE_KEYS,
        registered_at.alias("reached_at"),
        (registered_at + days(DEPOSIT_HORIZON_DAYS)).alias("deadline"),
    )
    depositors = advance_funnel_step(deposit_windows, events, FIRST_DEPOSIT).select(
        *DEVICE_KEYS, F.lit(True).alias("deposited")
    )
    return registrations.join(depositors, list(DEVICE_KEYS), "left").fillna(
        False, ["deposited"]
    )


def score_registrations(
    events: DataFrame,
    period: Period,
    output: str,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Score the devices that registered in ``period``, training on those whose outcome was known at its start."""
    registrations = materialize(label_registrations(events), "registrations")
    training_cutoff = period.start - timedelta(days=DEPOSIT_HORIZON_DAYS)
    classifier = build_deposit_classifier(events.sparkSession, output, num_features)
    classifier.train(
        registrations.filter(F.col("event_time") < start_of_day(training_cutoff)),
        "deposited",
    )
    scored = classifier.score(
        registrations.filter(PeriodBounds.of(period).hold("event_time"))
    )
    return scored.select("os", "device_id", "deposited", "score")


def fraud_score_model(
    spark: SparkSession,
    data_dir: str,
    scored_from: date = DEFAULT_SCORED_FROM,
    output: str | None = None,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Train on historical verdicts to score new conversions before their verdicts arrive."""
    events = read_events(spark, data_dir)
    fraud = read_fraud(spark, data_dir)
    return score_conversions(
        events,
        fraud,
        scored_from,
        output or new_temp_folder(spark, "models"),
        num_features,
    )


def deposit_propensity_model(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_SCORED_PERIOD,
    output: str | None = None,
    num_features: int = NUM_HASHED_FEATURES,
) -> DataFrame:
    """Predict at registration which devices will make a first deposit within a week."""
    return score_registrations(
        read_events(spark, data_dir),
        period,
        output or new_temp_folder(spark, "models"),
        num_features,
    )
