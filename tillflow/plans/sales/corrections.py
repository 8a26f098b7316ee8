"""Impact of corrections and voids on originally recorded sales."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.events import is_live, is_void
from tillflow.functions.money import amount, amount_or_zero, round_to_cents
from tillflow.functions.time import floor_time, utc_day, window_number
from tillflow.operators.metrics import DEFAULT_WINDOW
from tillflow.operators.resolve import get_first_and_latest_events
from tillflow.operators.versions import PREVIOUS, get_versions_with_neighbour
from tillflow.schema import METRICS_FIELDS, SALE_FIELDS, UPDATE
from tillflow.sources.tables import read_feed


def find_moved_sales(feed: DataFrame, window: timedelta = DEFAULT_WINDOW) -> DataFrame:
    """Return live sales whose window or store differs between their first and latest events."""
    window_offset = window_number("latest.event_ts", window) - window_number(
        "first.event_ts", window
    )
    store_changed = ~F.equal_null("first.store_id", "latest.store_id")
    return (
        get_first_and_latest_events(feed, *METRICS_FIELDS)
        .filter(is_live("latest") & ((window_offset != 0) | store_changed))
        .select(
            "transaction_id",
            floor_time("first.event_ts", window).alias("from_window_start"),
            F.col("first.store_id").alias("from_store_id"),
            floor_time("latest.event_ts", window).alias("to_window_start"),
            F.col("latest.store_id").alias("to_store_id"),
            window_offset.alias("windows_moved"),
            amount("latest").alias("revenue"),
        )
    )


def sales_moved_between_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that a correction moved to another window or store."""
    return find_moved_sales(read_feed(spark, data_dir))


def reconcile_gross_to_net(feed: DataFrame) -> DataFrame:
    """Aggregate gross revenue, corrections, voids and net revenue by original day and store."""
    first_amount = amount_or_zero("first")
    latest_amount = amount_or_zero("latest")

    def sum_if(value: Column, condition: Column) -> Column:
        return round_to_cents(F.sum(F.when(condition, value).otherwise(0.0)))

    return (
        get_first_and_latest_events(feed, *METRICS_FIELDS)
        .groupBy(
            utc_day("first.event_ts").alias("sale_day"),
            F.col("first.store_id").alias("store_id"),
        )
        .agg(
            F.count("*").alias("transaction_count"),
            round_to_cents(F.sum(first_amount)).alias("gross_revenue"),
            sum_if(latest_amount - first_amount, is_live("latest")).alias(
                "correction_change"
            ),
            sum_if(first_amount, is_void("latest")).alias("voided_revenue"),
            sum_if(latest_amount, is_live("latest")).alias("net_revenue"),
        )
    )


def gross_to_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily gross-to-net revenue reconciliation for each store."""
    return reconcile_gross_to_net(read_feed(spark, data_dir))


def count_corrected_fields(feed: DataFrame) -> DataFrame:
    """Count corrections by the set of fields that changed from the previous version."""
    versions = get_versions_with_neighbour(
        feed, PREVIOUS, F.struct(*SALE_FIELDS), "previous"
    )
    changed_fields = (
        F.when(~F.equal_null(name, f"previous.{name}"), name) for name in SALE_FIELDS
    )

    def units(prefix: str) -> Column:
        return F.zeroifnull(f"{prefix}quantity").cast("bigint")

    def revenue(prefix: str) -> Column:
        return units(prefix) * F.zeroifnull(f"{prefix}unit_price")

    return (
        versions.filter((F.col("op") == UPDATE) & F.isnotnull("previous"))
        .groupBy(F.concat_ws(",", *changed_fields).alias("changed_fields"))
        .agg(
            F.count("*").alias("correction_count"),
            F.sum(units("") - units("previous.")).alias("units_change"),
            round_to_cents(F.sum(revenue("") - revenue("previous."))).alias(
                "revenue_change"
            ),
        )
    )


def corrected_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which fields corrections change and their effect on units and revenue."""
    return count_corrected_fields(read_feed(spark, data_dir))
