"""Audits of event ordering, duplicates and field values."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_void
from tillflow.functions.money import is_finite
from tillflow.functions.time import to_micros, micros_between
from tillflow.operators.percentiles import exact_percentiles
from tillflow.operators.resolve import get_live_sales
from tillflow.operators.skew import filter_by_keys, split_hot_keys
from tillflow.operators.validation import accepted
from tillflow.operators.versions import CHUNK_BITS
from tillflow.schema import (
    DELETE,
    EVENT_COLUMNS,
    INSERT,
    PAYMENT_TYPES,
    UPDATE,
    VOID_PAYMENT_TYPE,
)
from tillflow.sources.tables import read_feed, read_table
from tillflow.storage.scratch import materialize

MAX_PLAUSIBLE_DELAY = timedelta(hours=720)


def _merge_sequence_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge the summaries of adjacent ``op_seq`` ranges into one row per group of ``keys``."""
    previous_arrival = F.lag("last_arrival").over(
        Window.partitionBy(*keys).orderBy("lowest_seq")
    )
    is_out_of_order = F.coalesce(
        F.col("first_arrival") < previous_arrival, F.lit(False)
    )
    sum_cols = ("event_count", "versions")
    min_cols = ("lowest_seq", "first_arrival", "lowest_void_seq")
    max_cols = (
        "highest_seq",
        "last_arrival",
        "has_insert",
        "seq_conflict",
        "out_of_order",
    )
    return (
        ranges.withColumn("out_of_order", F.col("out_of_order") | is_out_of_order)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in sum_cols),
            *(F.min(name).alias(name) for name in min_cols),
            *(F.max(name).alias(name) for name in max_cols),
        )
    )


def _summarize_versions(events: DataFrame) -> DataFrame:
    """Return one summary row per transaction and ``op_seq``."""
    return (
        events.groupBy("transaction_id", "op_seq")
        .agg(
            F.count("*").alias("event_count"),
            F.min("arrival_no").alias("first_arrival"),
            F.min(F.when(is_void(), F.col("op_seq"))).alias("lowest_void_seq"),
            F.bool_or(F.col("op") == INSERT).alias("has_insert"),
            (~F.equal_null(F.min("event_id"), F.max("event_id"))).alias("seq_conflict"),
        )
        .withColumnRenamed("op_seq", "lowest_seq")
        .withColumns(
            {
                "versions": F.lit(1),
                "highest_seq": F.col("lowest_seq"),
                "last_arrival": F.col("first_arrival"),
                "out_of_order": F.lit(False),
            }
        )
    )


def audit_sequences(feed: DataFrame) -> DataFrame:
    """Return transactions with anomalies in their history, with one flag per anomaly type.

    Hot transactions are pre-aggregated per chunk of versions, so no task sorts all their rows.
    """
    regular_df, hot_df = split_hot_keys(accepted(feed), "transaction_id")
    histories = _merge_sequence_ranges(
        _summarize_versions(regular_df), "transaction_id"
    )
    if hot_df is not None:
        chunk = F.shiftright("lowest_seq", CHUNK_BITS)
        versions = _summarize_versions(hot_df).withColumn("chunk", chunk)
        chunks = _merge_sequence_ranges(versions, "transaction_id", "chunk")
        histories = histories.unionByName(
            _merge_sequence_ranges(chunks, "transaction_id")
        )
    flags = {
        "missing_insert": ~F.col("has_insert"),
        "bad_sequence": (F.col("lowest_seq") != 1)
        | (F.col("highest_seq") != F.col("versions")),
        "seq_conflict": F.col("seq_conflict"),
        "changed_after_void": (
            F.col("highest_seq") > F.col("lowest_void_seq")
        ).eqNullSafe(True),
        "out_of_order": F.col("out_of_order"),
    }
    anomalies = histories.withColumns(flags).filter(F.greatest(*flags))
    return anomalies.select("transaction_id", "event_count", *flags)


def sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions whose change history is incomplete, conflicting or out of order."""
    return audit_sequences(read_feed(spark, data_dir))


def audit_duplicates(feed: DataFrame) -> DataFrame:
    """Count the copies, distinct contents and batches of each duplicated event id.

    Duplicate ids are found from the id column alone, so only their rows are compared in
    full.
    """
    id_counts = feed.filter(F.isnotnull("event_id")).groupBy("event_id").count()
    return (
        filter_by_keys(feed, id_counts.filter(F.col("count") > 1).select("event_id"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct(*EVENT_COLUMNS)).alias("variants"),
            F.count_distinct("batch_no").alias("batch_count"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish harmless redeliveries from duplicate event ids with conflicting contents."""
    return audit_duplicates(read_feed(spark, data_dir))


def _validity_rules() -> dict[str, Column]:
    delay = micros_between("event_ts", "arrived_at")
    return {
        "event_id": F.col("event_id") != "",
        "transaction_id": F.col("transaction_id") != "",
        "op": F.col("op").isin(INSERT, UPDATE, DELETE),
        "op_seq": F.col("op_seq") >= 1,
        "event_ts": delay.between(0, to_micros(MAX_PLAUSIBLE_DELAY)),
        "store_id": F.isnotnull("store_listed"),
        "product_id": F.isnotnull("product_listed"),
        "quantity": F.col("quantity") >= 1,
        "unit_price": is_finite("unit_price") & (F.col("unit_price") > 0),
        "payment_type": F.col("payment_type").isin(*PAYMENT_TYPES, VOID_PAYMENT_TYPE),
    }


def measure_field_quality(
    feed: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Count null and invalid values per batch and field in a single pass."""
    field_stats = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(F.isnotnull(name) & ~is_valid).alias("invalid_count"),
        )
        for name, is_valid in _validity_rules().items()
    )
    store_lookup = stores.select("store_id", F.lit(True).alias("store_listed"))
    product_lookup = products.select("product_id", F.lit(True).alias("product_listed"))
    bad_count = F.col("null_count") + F.col("invalid_count")
    return (
        feed.join(store_lookup, "store_id", "left")
        .join(product_lookup, "product_id", "left")
        .groupBy("batch_no")
        .agg(F.array(*field_stats).alias("findings"))
        .select("batch_no", F.inline("findings"))
        .withColumn("bad_share", bad_count / F.col("row_count"))
    )


def feed_quality_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of null and invalid values per batch and event field."""
    return measure_field_quality(
        read_feed(spark, data_dir),
        read_table(spark, data_dir, "stores"),
        read_table(spark, data_dir, "products"),
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 5, min_sales: int = 5
) -> DataFrame:
    """Return sales priced more than ``factor`` times above or below the product's exact median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    valid_sales = materialize(
        sales.filter(F.isnotnull("product_id") & is_finite(price) & (price > 0)).select(
            "transaction_id", "store_id", "product_id", "unit_price"
        )
    )
    medians = exact_percentiles(
        valid_sales,
        ["product_id"],
        "unit_price",
        {"median_price": 50},
        [F.count("*").alias("sales")],
    )
    baseline_prices = materialize(
        medians.filter(F.col("sales") >= min_sales).drop("sales")
    )
    direction = F.when(price > median * factor, "high").when(
        median > price * factor, "low"
    )
    return (
        valid_sales.join(baseline_prices, "product_id")
        .select(*valid_sales.columns, median, direction.alias("direction"))
        .filter(F.isnotnull("direction"))
    )


def unit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live sales with outlier prices that are likely data entry errors."""
    return find_price_outliers(get_live_sales(read_feed(spark, data_dir)))
