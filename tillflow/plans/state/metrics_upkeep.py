"""Metrics table maintenance: full refresh, incremental update by window and backfill by day."""

import logging
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.events import is_live
from tillflow.functions.money import amount_or_zero, round_to_cents
from tillflow.functions.time import DAY, floor_time, utc_day
from tillflow.operators.changes import SIGN, explode_update_changes
from tillflow.operators.metrics import DEFAULT_WINDOW, combine_sales_totals
from tillflow.operators.resolve import get_live_sales, get_as_of_and_latest_events
from tillflow.operators.skew import filter_by_keys
from tillflow.schema import METRICS_COLUMNS, METRICS_FIELDS, METRICS_KEY, to_ddl
from tillflow.sinks.tables import ParquetTable, ResultTables
from tillflow.sources.tables import read_feed, read_table
from tillflow.storage.scratch import resolve_output_folder
from tillflow.streaming.metrics import METRICS, WindowMetricsJob, current_metrics

log = logging.getLogger(__name__)

METRICS_BY_DAY = "metrics_by_day"

_PUBLISHED_AT = datetime(2026, 3, 16, tzinfo=UTC)


def recompute_metrics_from_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all metrics from a stored table of live sales and overwrite the metrics table."""
    metrics = combine_sales_totals(read_table(spark, data_dir, "opening_state"))
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    observation = Observation()
    stored_metrics = tables.write(
        METRICS, metrics.observe(observation, F.count("*").alias("rows"))
    )
    log.info("recomputed %d metrics rows", observation.get["rows"])
    return stored_metrics


def incremental_window_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the opening state's metrics, recomputing only the affected windows."""
    job = WindowMetricsJob(
        spark, resolve_output_folder(spark, output_dir), days_per_period=1
    )
    job.adopt(read_table(spark, data_dir, "opening_state"))
    job.process_history(read_feed(spark, data_dir))
    return current_metrics(job.tables.snapshot())


class MetricsByDay:
    """A Parquet metrics table partitioned by UTC day, so days can be rebuilt independently."""

    def __init__(
        self, spark: SparkSession, path: str, window: timedelta = DEFAULT_WINDOW
    ) -> None:
        self.table = ParquetTable(spark, f"{path}/{METRICS_BY_DAY}")
        self.window = window

    def publish(self, feed: DataFrame) -> None:
        """Overwrite all partitions with the metrics computed from ``feed``."""
        self.table.swap(self.table.files(), self._compute(feed), ["sale_day"])

    def backfill(self, feed: DataFrame, first_day: date, last_day: date) -> None:
        """Rebuild only the partitions ``first_day`` to ``last_day`` (inclusive) from ``feed``.

        Only transactions with an event in one of those days' windows are resolved.
        """
        start, end = (
            datetime.combine(day, time(), UTC) for day in (first_day, last_day + DAY)
        )
        events_in_range = feed.filter(
            F.col("event_ts").between(start, end + self.window)
        )
        affected = filter_by_keys(
            feed, events_in_range.select("transaction_id").distinct()
        )
        rebuilt = self._compute(affected).filter(
            F.col("sale_day").between(first_day, last_day)
        )
        partitions = {
            f"sale_day={first_day + n * DAY}" for n in range((end - start).days)
        }
        stale_files = [
            file for file in self.table.files() if file.partition("/")[0] in partitions
        ]
        self.table.swap(stale_files, rebuilt, ["sale_day"])

    def read(self) -> DataFrame:
        """Read the metrics from all partitions."""
        reader = self.table.spark.read.schema(
            to_ddl(METRICS_COLUMNS | {"sale_day": "string"})
        )
        return reader.parquet(self.table.path).drop("sale_day")

    def _compute(self, feed: DataFrame) -> DataFrame:
        metrics = combine_sales_totals(get_live_sales(feed), self.window)
        return metrics.withColumn("sale_day", utc_day("window_start"))


def backfill_metrics_for_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    published_at: datetime = _PUBLISHED_AT,
    first_day: date = date(2026, 3, 9),
    last_day: date = date(2026, 3, 13),
) -> DataFrame:
    """Publish the metrics as of ``published_at``, then backfill a date range from the full feed."""
    feed = read_feed(spark, data_dir)
    metrics = MetricsByDay(spark, resolve_output_folder(spark, output_dir))
    metrics.publish(feed.filter(F.col("arrived_at") < published_at))
    metrics.backfill(feed, first_day, last_day)
    return metrics.read()


def find_stale_days(
    feed: DataFrame, published_at: datetime, window: timedelta = DEFAULT_WINDOW
) -> DataFrame:
    """Return the days that had ended by ``published_at`` but whose sales have changed since.

    A correction counts as a removal of the old version and an addition of the new one.
    """
    sign = F.col(SIGN)
    return (
        get_as_of_and_latest_events(feed, published_at, METRICS_FIELDS, METRICS_FIELDS)
        .filter(~F.equal_null("past.arrival_no", "present.arrival_no"))
        .select(explode_update_changes("past", "present", METRICS_FIELDS))
        .withColumn("window_start", floor_time("event_ts", window))
        .withColumn("sale_day", utc_day("window_start"))
        .filter(is_live() & (F.col("sale_day") < utc_day(F.lit(published_at))))
        .groupBy("sale_day")
        .agg(
            F.count_distinct(F.struct(*METRICS_KEY)).alias("touched_windows"),
            F.count_if(sign > 0).alias("sales_added"),
            F.count_if(sign < 0).alias("sales_removed"),
            round_to_cents(F.sum(sign * amount_or_zero())).alias("revenue_change"),
        )
    )


def days_needing_backfill(
    spark: SparkSession, data_dir: str, published_at: datetime = _PUBLISHED_AT
) -> DataFrame:
    """Summarize the impact of late events on published days to identify backfill candidates."""
    return find_stale_days(read_feed(spark, data_dir), published_at)
