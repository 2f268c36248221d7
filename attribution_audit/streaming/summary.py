"""Incrementally maintain the monthly partner summary from the event and fraud verdict streams."""

from collections.abc import Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from attribution_audit.operators.firsts import ARRIVAL_COLUMN, first_value_where
from attribution_audit.operators.reconcile import reconcile
from attribution_audit.operators.scopes import Scope, ScopedRows
from attribution_audit.plans.conversions import scope_conversions
from attribution_audit.plans.devices import OUTCOME_COLUMNS
from attribution_audit.plans.partners import (
    COUNT_COLUMNS,
    count_devices,
    list_partners,
    rank_partners,
)
from attribution_audit.plans.verdicts import scope_period_verdicts
from attribution_audit.schemas import DEVICE_EVENT_KEYS, SLICE_KEYS
from attribution_audit.settings import DEFAULT_SETTINGS, ReportSettings
from attribution_audit.sinks.tables import KeyedTable, StoredTable
from attribution_audit.sinks.workspace import StagingArea
from attribution_audit.sources.tables import EVENTS, FRAUD
from attribution_audit.streaming.job import StreamJob
from attribution_audit.streaming.replay import replay


class LivePartnerSummary(StreamJob):
    """Updates ``summary`` after each micro-batch to match the batch report over all rows seen so far.

    Each micro-batch is reduced to narrow candidate rows. Per device and event, the ``claims`` table keeps
    only the candidates that rank first in at least one variant. Affected devices are reconciled with and
    without the micro-batch, and the delta is added to the stored counts. This retracts earlier attribution
    when a row with a lower ingest sequence is delivered out of order.
    """

    inputs = {
        EVENTS: (
            ARRIVAL_COLUMN,
            *DEVICE_EVENT_KEYS,
            "shard_suffix",
            "install_time",
            "event_time",
            "country_code",
            "partner",
            "media_source",
        ),
        FRAUD: (
            ARRIVAL_COLUMN,
            *DEVICE_EVENT_KEYS,
            "event_time",
            "country_code",
            *OUTCOME_COLUMNS,
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        settings: ReportSettings = DEFAULT_SETTINGS,
    ):
        if settings.fraud_row_cap is not None:
            raise ValueError(
                "a live summary takes the whole fraud feed and cannot cap it"
            )
        super().__init__(spark, path)
        self.settings = settings
        self.claims = KeyedTable(spark, f"{self.path}/claims", DEVICE_EVENT_KEYS)
        self.summary = StoredTable(spark, f"{self.path}/summary")

    def rules(self) -> dict[str, Any]:
        return asdict(self.settings)

    def writer(self, events: DataFrame, fraud: DataFrame) -> DataStreamWriter:
        conversions = scope_conversions(events, self.settings)
        verdicts = scope_period_verdicts(fraud, self.settings)
        candidates = _encode_candidates(
            conversions, ["partner"], is_event=True
        ).unionByName(
            _encode_candidates(verdicts, OUTCOME_COLUMNS, is_event=False),
            allowMissingColumns=True,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with StagingArea(self.spark) as staging:
                affected_df = self._with_standing_claims(batch_df, staging)
                # Update the summary first: it needs the pre-batch candidates, and their upsert is idempotent.
                if not self.summary.holds_batch(batch_id):
                    self._update_summary(
                        affected_df, batch_id, conversions.scopes, verdicts.scopes
                    )
                self.claims.upsert(
                    _select_first_candidates(
                        affected_df, len(conversions.scopes), len(verdicts.scopes)
                    )
                )

        return candidates.writeStream.foreachBatch(process_batch)

    def read(self) -> DataFrame:
        return self.summary.read()

    def _with_standing_claims(
        self, batch_df: DataFrame, staging: StagingArea
    ) -> DataFrame:
        """Union the batch's candidates, flagged ``is_new``, with those stored for the same devices and events."""
        deduped_df = batch_df.groupBy(*batch_df.drop(ARRIVAL_COLUMN).columns).agg(
            F.min(ARRIVAL_COLUMN).alias(ARRIVAL_COLUMN)
        )
        new_df = staging.save(deduped_df.withColumn("is_new", F.lit(True)))
        if not self.claims.exists():
            return new_df
        existing_df = self.claims.read_matching(new_df.select(*DEVICE_EVENT_KEYS))
        exploded_df = existing_df.select(
            *DEVICE_EVENT_KEYS, F.inline("winners"), F.lit(False).alias("is_new")
        )
        return new_df.unionByName(staging.save(exploded_df))

    def _update_summary(
        self,
        affected_df: DataFrame,
        batch_id: int,
        event_scopes: Sequence[Scope],
        verdict_scopes: Sequence[Scope],
    ) -> None:
        sign_filters = {-1: ~F.col("is_new"), 1: F.lit(True)}
        conversions = _decode_candidates(
            affected_df.filter("is_event"), event_scopes
        ).split("sign", sign_filters)
        verdicts = _decode_candidates(
            affected_df.filter("NOT is_event"), verdict_scopes
        ).split("sign", sign_filters)
        devices = reconcile(conversions, verdicts, ["partner"], OUTCOME_COLUMNS)
        partners = list_partners(
            _decode_candidates(affected_df.filter("is_event"), event_scopes)
        ).withColumn("sign", F.lit(1))

        counts = count_devices(
            devices, partners, self.settings.conversions, by=["sign"]
        )
        if self.summary.exists():
            counts = counts.unionByName(
                self.summary.read().withColumn("sign", F.lit(1)).select(*counts.columns)
            )
        totals = counts.groupBy(*SLICE_KEYS, "partner").agg(
            *(
                F.sum(F.col("sign") * F.col(column)).alias(column)
                for column in COUNT_COLUMNS
            )
        )
        self.summary.replace(rank_partners(totals), progress=batch_id)


def _encode_candidates(
    feed: ScopedRows, columns: Sequence[str], is_event: bool
) -> DataFrame:
    """Return the feed's in-scope rows, replacing the columns used by scope predicates with a scope bitmask."""
    bitmask = sum(
        F.when(scope.holds, 1 << index).otherwise(0)
        for index, scope in enumerate(feed.scopes)
    )
    event_flag = F.lit(is_event).alias("is_event")
    return feed.in_any_scope().select(
        *DEVICE_EVENT_KEYS,
        ARRIVAL_COLUMN,
        event_flag,
        bitmask.alias("scope_bits"),
        *columns,
    )


def _select_first_candidates(
    candidates: DataFrame, num_event_scopes: int, num_verdict_scopes: int
) -> DataFrame:
    """Per device and event, collect the earliest candidate of each feed and scope into ``winners``."""
    candidate = F.struct(*candidates.drop(*DEVICE_EVENT_KEYS, "is_new").columns)
    first_per_scope = (
        first_value_where(
            candidate,
            (F.col("is_event") == is_event)
            & (F.bit_get("scope_bits", F.lit(index)) == 1),
        )
        for is_event, num_scopes in {
            True: num_event_scopes,
            False: num_verdict_scopes,
        }.items()
        for index in range(num_scopes)
    )
    return candidates.groupBy(*DEVICE_EVENT_KEYS).agg(
        F.array_distinct(F.array_compact(F.array(*first_per_scope))).alias("winners")
    )


def _decode_candidates(candidates: DataFrame, scopes: Sequence[Scope]) -> ScopedRows:
    predicates = (
        F.bit_get("scope_bits", F.lit(index)) == 1 for index in range(len(scopes))
    )
    return ScopedRows(
        candidates,
        [
            Scope(scope.labels, predicate)
            for scope, predicate in zip(scopes, predicates, strict=True)
        ],
    )


def stream_partner_summary(
    spark: SparkSession,
    data_dir: str,
    settings: ReportSettings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Stream events and fraud verdicts into a partner summary table that is up to date after each micro-batch."""
    return replay(LivePartnerSummary(spark, output, settings), data_dir)
