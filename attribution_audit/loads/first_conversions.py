"""Incrementally maintain a table of each device's first conversions without reprocessing old shards."""

import logging
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import credited_partner, is_conversion
from attribution_audit.functions.shards import shard_token
from attribution_audit.operators.firsts import keep_first
from attribution_audit.schemas import DEVICE_EVENT_KEYS
from attribution_audit.sinks.tables import KeyedTable
from attribution_audit.sinks.workspace import new_temp_folder
from attribution_audit.sources.tables import read_events

log = logging.getLogger(__name__)

# Default shard tokens at which the event history is split into incremental loads.
DEFAULT_LOAD_BOUNDARIES = ("20240301", "20240401")

FIRST_ROW_COLUMNS = ("ingest_seq", "event_time", "partner")

# A (platform, shard suffix) pair.
Shard = tuple[str, str]


class FirstConversions:
    """The table of first conversions stored at ``path``, with a high watermark per shard."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(spark, path, DEVICE_EVENT_KEYS)

    def last_merged(self) -> dict[Shard, int]:
        """Return the highest merged ``ingest_seq`` per shard. There are only a few shards per day at any volume."""
        return {
            (platform, suffix): seq
            for platform, suffix, seq in self.table.progress(default=[])
        }

    def shards_done(self) -> set[Shard]:
        return set(self.last_merged())

    def merge(self, events: DataFrame) -> None:
        """Merge new shards from ``events``, along with late-arriving rows in previously merged shards.

        Shards may arrive in any order, but each must include all rows added since its last load.
        Watermarks are committed atomically with the data, so an interrupted run cannot lose or double-count rows.
        """
        watermarks = self.last_merged()
        max_seq_rows = events.groupBy("os", "shard_suffix").max("ingest_seq").collect()
        latest = {(platform, suffix): seq for platform, suffix, seq in max_seq_rows}
        pending = {
            shard: seq
            for shard, seq in latest.items()
            if shard not in watermarks or seq > watermarks[shard]
        }
        log.info("%d shards have new rows", len(pending))
        if not pending and self.table.exists():
            return
        updates = _reduce_by_key(
            events.filter(
                is_conversion() & _is_unmerged(pending, watermarks)
            ).withColumns(
                {
                    "partner": credited_partner(),
                    "deliveries": F.lit(1),
                    "last_event_time": F.col("event_time"),
                }
            )
        )
        if watermarks:
            updates = _reduce_by_key(
                updates.unionByName(
                    self.table.read_matching(updates.select(*DEVICE_EVENT_KEYS))
                )
            )
        self.table.upsert(
            updates,
            progress=sorted(
                (*shard, seq) for shard, seq in (watermarks | pending).items()
            ),
        )

    def read(self) -> DataFrame:
        columns = (
            "os",
            "event_name",
            "device_id",
            *FIRST_ROW_COLUMNS,
            "deliveries",
            "last_event_time",
        )
        return self.table.read().select(*columns)


def _is_unmerged(pending: Collection[Shard], watermarks: Mapping[Shard, int]) -> Column:
    """Build a filter for rows in ``pending`` shards above their watermark, in a form that allows predicate pushdown."""
    suffix, predicates = F.col("shard_suffix"), []
    for platform, shards in groupby(sorted(pending), itemgetter(0)):
        watermark_by_suffix = {
            name: watermarks.get((platform, name)) for _, name in shards
        }
        predicate = (F.col("os") == platform) & suffix.isin(list(watermark_by_suffix))
        if existing := {
            name: seq for name, seq in watermark_by_suffix.items() if seq is not None
        }:
            watermark = F.map_from_arrays(
                F.lit(list(existing)), F.lit(list(existing.values()))
            )[suffix]
            predicate &= F.coalesce(F.col("ingest_seq") > watermark, F.lit(True))
        predicates.append(predicate)
    return reduce(or_, predicates, F.lit(False))


def _reduce_by_key(df: DataFrame) -> DataFrame:
    """Reduce to one row per key. The result does not depend on how the rows were split into loads."""
    return keep_first(
        df,
        DEVICE_EVENT_KEYS,
        FIRST_ROW_COLUMNS,
        F.sum("deliveries").alias("deliveries"),
        F.max("last_event_time").alias("last_event_time"),
    )


def split_into_loads(events: DataFrame, boundaries: Sequence[str]) -> list[DataFrame]:
    """Split all events into consecutive loads, using the shard tokens in ``boundaries`` as exclusive upper bounds."""
    loads = []
    for lower, upper in pairwise(["", *sorted(boundaries), None]):
        from_lower = events.filter(shard_token() >= lower)
        loads.append(
            from_lower if upper is None else from_lower.filter(shard_token() < upper)
        )
    return loads


def incremental_first_conversions(
    spark: SparkSession,
    data_dir: str,
    boundaries: Sequence[str] = DEFAULT_LOAD_BOUNDARIES,
    output: str | None = None,
) -> DataFrame:
    """Merge unprocessed events into the first conversions table, one load at a time.

    The last closed load is then replayed to simulate a scheduler retry, which is a no-op.
    """
    first_conversions = FirstConversions(
        spark, output or new_temp_folder(spark, "first-conversions")
    )
    loads = split_into_loads(read_events(spark, data_dir), boundaries)
    for events in [*loads, *loads[-2:-1]]:
        first_conversions.merge(events)
    return first_conversions.read()
