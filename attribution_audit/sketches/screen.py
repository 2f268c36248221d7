"""A compact Bloom filter of flagged devices that can be shared because it contains no raw IDs.

The split-block Bloom filter is stored as a table. Each device hashes to one row and sets one bit in each
of its words. The filter is built with an aggregation and probed with a join, so it never has to fit in one
process. It uses about 3 bytes per device, with no false negatives and a false positive rate of about 1 in 5,000.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null
from attribution_audit.plans.history import flagged_devices
from attribution_audit.schemas import DEVICE_KEYS
from attribution_audit.sinks.tables import StoredTable
from attribution_audit.sinks.workspace import new_temp_folder
from attribution_audit.sources.tables import read_events, read_fraud

WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
DEVICES_PER_BLOCK = 24


def _block(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(*DEVICE_KEYS), num_blocks).alias("block")


def _device_bit_mask(word: str) -> Column:
    """Return a 64-bit mask with only the device's bit set for the given word column."""
    bit_index = F.pmod(F.xxhash64(F.lit(word), *DEVICE_KEYS), 64).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def build_bloom_filter(devices: DataFrame) -> DataFrame:
    """Build a self-contained Bloom filter from distinct ``devices``. Each row stores the block count in ``blocks``."""
    num_blocks = devices.count() // DEVICES_PER_BLOCK + 1
    blocks = devices.groupBy(_block(num_blocks)).agg(
        *(F.bit_or(_device_bit_mask(word)).alias(word) for word in WORD_COLUMNS)
    )
    return blocks.withColumn("blocks", F.lit(num_blocks).cast("bigint")).hint(
        "rebalance"
    )


def apply_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``suspect`` column that is true if the Bloom filter might contain the row's device."""
    first_row = bloom_filter.select("blocks").first()
    num_blocks = first_row.blocks if first_row else 1
    all_bits_set = F.least(
        *(
            F.zeroifnull(word).bitwiseAND(_device_bit_mask(word)) != 0
            for word in WORD_COLUMNS
        )
    )
    joined = df.select("*", _block(num_blocks)).join(bloom_filter, "block", "left")
    return joined.select(*df.columns, all_bits_set.alias("suspect"))


def fraud_device_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all flagged devices, then test every active device against the stored filter."""
    filter_table = StoredTable(spark, output or new_temp_folder(spark, "screen"))
    filter_table.replace(
        build_bloom_filter(flagged_devices(read_fraud(spark, data_dir)))
    )
    events = read_events(spark, data_dir).filter(all_not_null("device_id"))
    return apply_bloom_filter(
        events.groupBy("os", "device_id").agg(F.count("*").alias("event_count")),
        filter_table.read(),
    )
