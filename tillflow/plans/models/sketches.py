"""Approximate distinct counts and quantiles using mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import amount, is_finite
from tillflow.functions.time import utc_day
from tillflow.operators.resolve import get_live_sales
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import resolve_output_folder

# A sketch keeps the 2**13 lowest hashes: at most 64 KB, for a standard error of 1.1%.
SKETCH_BITS = 13
# The quantile rank error is at most 1/2000 of the group size.
QUANTILE_ACCURACY = 2_000


def sketch_transactions(feed: DataFrame) -> DataFrame:
    """Compute the event count and a theta sketch of transaction IDs per store and UTC day.

    Unlike with HyperLogLog, the estimate depends only on the set of IDs, so it is unaffected by
    duplicates or row order.
    """
    # Hash the IDs first: the sketch ignores empty strings, which are valid IDs.
    sketch = F.theta_sketch_agg(F.xxhash64("transaction_id"), SKETCH_BITS)
    return (
        feed.filter(
            "transaction_id IS NOT NULL AND store_id IS NOT NULL AND event_ts IS NOT NULL"
        )
        .groupBy("store_id", utc_day("event_ts").alias("event_day"))
        .agg(F.count("*").alias("event_count"), sketch.alias("transactions"))
    )


def estimate_distinct_transactions(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct transactions by store, by day, by both and overall."""
    merged = F.theta_union_agg("transactions", SKETCH_BITS)
    return sketches.cube("store_id", "event_day").agg(
        F.sum("event_count").alias("event_count"),
        F.theta_sketch_estimate(merged).alias("approx_transactions"),
    )


def approx_distinct_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``sketches`` table and use it to estimate distinct transactions at every grain."""
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    sketches = tables.write("sketches", sketch_transactions(read_feed(spark, data_dir)))
    return estimate_distinct_transactions(sketches)


def estimate_value_quantiles(sales: DataFrame) -> DataFrame:
    """Estimate percentiles of the finite sale amounts, per store and across all stores."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        sales.select("store_id", amount().alias("amount"))
        .filter(is_finite("amount"))
        .rollup("store_id")
        .agg(
            (F.grouping("store_id") == 1).alias("all_stores"),
            F.count("*").alias("sale_count"),
            quantiles.alias("quantiles"),
        )
        .select(
            "all_stores",
            "store_id",
            "sale_count",
            *(
                F.col("quantiles")[index].alias(f"p{p}")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_sale_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of live sale amounts, per store and across all stores."""
    return estimate_value_quantiles(get_live_sales(read_feed(spark, data_dir)))
