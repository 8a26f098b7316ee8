"""Forecast next week's sale counts per store and day.

A store's weekday means are noisy because each has few observations. The model shrinks them towards
a pooled estimate based on the chain's weekly seasonality. A James-Stein shrinkage factor is fitted
per store: the smaller its deviation from the chain relative to its noise, the more it is shrunk.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.time import utc_day
from tillflow.operators.resolve import get_live_sales
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)


def _weekday_statistics(sales: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Compute each store's training mean, variance and holdout count for all seven weekdays."""
    day = F.col("day")
    daily_counts = (
        sales.withColumn("day", F.datediff(utc_day("event_ts"), F.lit(first_day)))
        .filter(F.isnotnull("store_id") & day.between(0, 7 * weeks + 6))
        .groupBy("store_id", "day")
        .count()
    )
    train_count = F.when(day < 7 * weeks, F.col("count").cast("double"))
    holdout_count = F.when(day >= 7 * weeks, F.col("count"))

    def weekday_sum(value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(day % 7 == F.col("weekday"), value)))

    mean = weekday_sum(train_count) / weeks
    return (
        daily_counts.withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("store_id", "weekday")
        .agg(
            mean.alias("baseline_count"),
            (
                (weekday_sum(train_count * train_count) - weeks * mean * mean)
                / (weeks - 1)
            ).alias("variance"),
            weekday_sum(holdout_count).alias("actual_count"),
        )
    )


def forecast_next_week(sales: DataFrame, first_day: date, weeks: int) -> DataFrame:
    """Train on ``weeks`` weeks starting at ``first_day`` and forecast the following week.

    The result also includes the baseline and actual counts.
    """
    if weeks < 2:
        raise ValueError("telling rhythm from noise takes at least two weeks")
    weekday_stats = materialize(_weekday_statistics(sales, first_day, weeks))
    chain_totals = weekday_stats.groupBy("weekday").agg(
        F.sum("baseline_count").alias("chain_count")
    )
    store_window = Window.partitionBy("store_id")
    baseline = F.col("baseline_count")
    pooled = F.col("pooled_count")
    seasonal_index = F.try_divide(
        "chain_count", F.avg("chain_count").over(store_window)
    )
    noise_var = F.avg("variance").over(store_window) / weeks
    # Seven weekdays minus one fitted level leave six degrees of freedom; James-Stein subtracts two.
    shrinkage = F.try_divide(
        noise_var * (6 - 2), F.sum((baseline - pooled) ** 2).over(store_window)
    )
    return (
        weekday_stats.join(chain_totals, "weekday")
        .withColumn("level", F.avg(baseline).over(store_window))
        .withColumn("pooled_count", F.col("level") * seasonal_index)
        .withColumn("pull", F.greatest(F.least(shrinkage, F.lit(1.0)), F.lit(0.0)))
        .filter(F.col("level") > 0)
        .select(
            "store_id",
            F.date_add(F.lit(first_day), F.col("weekday") + 7 * weeks).alias(
                "sale_day"
            ),
            "actual_count",
            "baseline_count",
            F.round(baseline + F.col("pull") * (pooled - baseline), 6).alias(
                "forecast_count"
            ),
        )
    )


def measure_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the model and the baseline."""
    actual = F.col("actual_count")
    return forecast.agg(
        F.sum(F.abs(F.col("forecast_count") - actual)).alias("model_error"),
        F.sum(F.abs(F.col("baseline_count") - actual)).alias("baseline_error"),
    )


def forecast_store_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2026, 3, 2),
    weeks: int = 3,
) -> DataFrame:
    """Write each store's ``forecast`` for next week, plus the model and baseline ``errors``."""
    sales = get_live_sales(read_feed(spark, data_dir))
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    forecast = tables.write("forecast", forecast_next_week(sales, first_day, weeks))
    errors = tables.write("errors", measure_forecast_errors(forecast))
    log.info("daily sales forecast: %s", errors.first().asDict())
    return forecast
