"""Per-store sales trends against historical baselines.

Sales are pre-aggregated to one row per store and day or hour. Window partition sizes are therefore
bounded by the date range, regardless of data skew across stores.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.money import amount, amount_or_zero, is_finite, round_to_cents
from tillflow.functions.time import (
    DAY,
    HOUR,
    floor_time,
    utc_day,
    utc_hour,
    window_number,
)
from tillflow.operators.resolve import get_live_sales
from tillflow.sources.tables import read_feed


def compare_with_prior_week(sales: DataFrame) -> DataFrame:
    """Compare daily revenue with revenue seven days earlier and the trailing seven-day total."""
    by_day = Window.partitionBy("store_id").orderBy(F.unix_date("sale_day"))
    prior_revenue = F.col("prior_revenue")
    return (
        sales.groupBy("store_id", utc_day("event_ts").alias("sale_day"))
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(amount_or_zero()).alias("amounts"),
        )
        .withColumns(
            {
                "revenue": round_to_cents("amounts"),
                "prior_revenue": round_to_cents(
                    F.sum("amounts").over(by_day.rangeBetween(-7, -7))
                ),
                "trailing_revenue": round_to_cents(
                    F.sum("amounts").over(by_day.rangeBetween(-6, 0))
                ),
            }
        )
        .withColumn(
            "revenue_ratio", F.when(prior_revenue > 0, F.col("revenue") / prior_revenue)
        )
        .drop("amounts")
    )


def week_over_week_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales per store with the week-over-week ratio and trailing seven-day revenue."""
    return compare_with_prior_week(get_live_sales(read_feed(spark, data_dir)))


def find_surges(
    sales: DataFrame, factor: int = 3, min_sales: int = 5, lookback_days: int = 7
) -> DataFrame:
    """Find hourly sale counts above ``factor`` times the same-hour mean over ``lookback_days``."""
    baseline_window = (
        Window.partitionBy("store_id", utc_hour("hour_start"))
        .orderBy(window_number("hour_start", DAY))
        .rangeBetween(-lookback_days, -1)
    )
    count = F.col("transaction_count")
    baseline_days = F.col("baseline_days")
    return (
        sales.where(F.isnotnull("store_id"))
        .groupBy("store_id", floor_time("event_ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("transaction_count"))
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window).cast("int"),
                "baseline_sales": F.sum(count).over(baseline_window),
            }
        )
        # Use integer arithmetic so that a count exactly at the threshold is not flagged.
        .where(
            (count >= min_sales)
            & (count * baseline_days > F.col("baseline_sales") * factor)
        )
        .withColumn("baseline_mean", F.col("baseline_sales") / baseline_days)
        .drop("baseline_sales")
    )


def store_sales_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a store's sales far exceeded its baseline for that hour of day."""
    return find_surges(get_live_sales(read_feed(spark, data_dir)))


def smooth_hourly_revenue(
    sales: DataFrame, alpha: float = 0.2, cap_factor: float = 3.0
) -> DataFrame:
    """Compute an exponential moving average (EMA) of hourly revenue per store.

    Each input is capped at ``cap_factor`` times the previous EMA, a recurrence that window
    functions cannot express. The hourly rows are therefore sorted by Spark and streamed through
    pandas batch by batch, keeping only the previous value as state.
    """
    hourly = (
        sales.where(F.isnotnull("store_id") & is_finite(amount()) & (amount() > 0))
        .groupBy(
            "store_id", F.unix_micros(floor_time("event_ts", HOUR)).alias("hour_start")
        )
        .agg(F.sum(amount()).alias("revenue"))
    )

    def compute_capped_ema(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_store, ema = None, 0.0
        for batch in batches:
            ema_values = []
            for store, revenue in zip(batch["store_id"], batch["revenue"], strict=True):
                if store == current_store:
                    ema = (1 - alpha) * ema + alpha * min(revenue, cap_factor * ema)
                else:
                    current_store, ema = store, revenue
                ema_values.append(ema)
            yield batch.assign(smoothed_revenue=ema_values)

    schema = (
        "store_id string, hour_start bigint, revenue double, smoothed_revenue double"
    )
    return (
        hourly.repartition("store_id")
        .sortWithinPartitions("store_id", "hour_start")
        .mapInPandas(compute_capped_ema, schema)
        .withColumn("hour_start", F.timestamp_micros("hour_start"))
    )


def smoothed_store_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's hourly revenue with an outlier-resistant moving average."""
    return smooth_hourly_revenue(get_live_sales(read_feed(spark, data_dir)))
