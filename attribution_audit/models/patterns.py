"""Mine combinations of traffic attributes that are frequent in fraud and have a high fraud-rate lift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attribution_audit.functions.events import all_not_null
from attribution_audit.functions.measures import exact_product
from attribution_audit.plans.history import judged_conversions
from attribution_audit.sinks.workspace import materialize
from attribution_audit.sources.tables import read_events, read_fraud

PATTERN_ATTRIBUTES = (
    "media_source",
    "site_id",
    "country_code",
    "carrier",
    "match_type",
    "attributed_touch_type",
    "ad_type",
)

# A pattern's minimum fraud count, support (1 / denominator of all fraud rows) and lift over the overall fraud rate.
MIN_FRAUD_COUNT = 5
MIN_SUPPORT_DENOMINATOR = 100
MIN_LIFT = 2


def mine_patterns(events: DataFrame, fraud: DataFrame) -> DataFrame:
    """Return every pattern that meets the thresholds. A null attribute is a wildcard.

    A value that is rare in fraud cannot be part of a frequent pattern. Such values are set to null first,
    which collapses the long tail of sites before combinations are expanded into their subsets.
    """
    count_aggs = F.sum("total").alias("total"), F.sum("fraud").alias("fraud")
    combinations = materialize(
        judged_conversions(events, fraud, PATTERN_ATTRIBUTES)
        .groupBy(*PATTERN_ATTRIBUTES)
        .agg(F.count("*").alias("total"), F.count_if("is_fraud").alias("fraud")),
        "attribute-combinations",
    )
    total_conversions, total_fraud = combinations.agg(*count_aggs).fillna(0).first()
    is_frequent = (F.col("fraud") >= MIN_FRAUD_COUNT) & (
        F.col("fraud") * MIN_SUPPORT_DENOMINATOR >= total_fraud
    )

    # Safe to collect: each attribute has at most MIN_SUPPORT_DENOMINATOR frequent values, regardless of the data.
    frequent_items = (
        combinations.unpivot(
            ["total", "fraud"], list(PATTERN_ATTRIBUTES), "attribute", "value"
        )
        .filter(all_not_null("value"))
        .groupBy("attribute", "value")
        .agg(*count_aggs)
        .filter(is_frequent)
        .collect()
    )
    frequent_values = {
        name: [row.value for row in frequent_items if row.attribute == name]
        for name in PATTERN_ATTRIBUTES
    }
    subsets = combinations.groupBy(
        *(
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in frequent_values.items()
        )
    ).agg(*count_aggs)
    for name in PATTERN_ATTRIBUTES:
        subsets = subsets.withColumn(
            name, F.explode(F.array_distinct(F.array(name, F.lit(None))))
        )

    pattern_length = sum(
        F.col(name).isNotNull().cast("bigint") for name in PATTERN_ATTRIBUTES
    )
    lift = (F.col("fraud") / F.col("total")) / (F.col("all_fraud") / F.col("all_total"))
    return (
        subsets.groupBy(*PATTERN_ATTRIBUTES)
        .agg(*count_aggs)
        .withColumns(
            {
                "width": pattern_length,
                "all_total": F.lit(total_conversions or None),
                "all_fraud": F.lit(total_fraud or None),
            }
        )
        .filter((F.col("width") > 0) & is_frequent)
        .filter(
            exact_product("fraud", "all_total")
            >= exact_product("total", "all_fraud") * MIN_LIFT
        )
        .select(*PATTERN_ATTRIBUTES, "width", "total", "fraud", lift.alias("lift"))
    )


def fraud_pattern_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate blocking rules among the attributes of fraudulent traffic."""
    return mine_patterns(read_events(spark, data_dir), read_fraud(spark, data_dir))
