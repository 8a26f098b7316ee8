"""Audits of store equipment faults that distort the metrics: clock skew and network outages."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.time import DAY, MINUTE, seconds_between, utc_day, window_number
from tillflow.plans.audits.events import MAX_PLAUSIBLE_DELAY
from tillflow.plans.audits.timing import LATE_AFTER_SECONDS
from tillflow.sources.tables import read_feed


def find_clock_faults(feed: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Count events timestamped too far ``ahead`` or ``behind``, per store and arrival day.

    The offset is the till's time minus the receiver's. A slightly slow clock is indistinguishable
    from late delivery, so ``behind`` applies only beyond the maximum plausible delay.
    """
    offset = seconds_between("arrived_at", "event_ts")
    is_ahead = offset > tolerance.total_seconds()
    is_behind = offset < -MAX_PLAUSIBLE_DELAY.total_seconds()
    return (
        feed.filter(is_ahead | is_behind)
        .groupBy(
            "store_id",
            utc_day("arrived_at").alias("arrival_day"),
            F.when(is_ahead, "ahead").otherwise("behind").alias("fault"),
        )
        .agg(
            F.count("*").alias("event_count"),
            F.min(offset).alias("least_offset_seconds"),
            F.max(offset).alias("greatest_offset_seconds"),
        )
    )


def store_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stores and days where till clock skew put sales into the wrong windows."""
    return find_clock_faults(read_feed(spark, data_dir))


def _find_arrival_gaps(feed: DataFrame, gap_threshold: timedelta) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive arrivals from a store.

    No such gap fits inside a time bucket of that length, so each bucket is first reduced to its
    first and last arrival. The sort size is thus bounded by the time span, not the event volume.
    """
    previous_arrival = F.lag("last_arrival").over(
        Window.partitionBy("store_id").orderBy("heard_again_at")
    )
    return (
        feed.groupBy("store_id", window_number("arrived_at", gap_threshold))
        .agg(
            F.min("arrived_at").alias("heard_again_at"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .select("store_id", previous_arrival.alias("last_heard_at"), "heard_again_at")
        .filter(
            seconds_between("last_heard_at", "heard_again_at")
            > gap_threshold.total_seconds()
        )
    )


def find_outages(
    feed: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=30),
    min_backlog: int = 3,
) -> DataFrame:
    """Find arrival gaps during which a store's tills produced events that were delivered late.

    Late events are joined to gaps on store and day. Gaps do not overlap, so the join fan-out is
    bounded by the number of gaps that fit into a day.
    """
    gap_keys = ["store_id", "last_heard_at", "heard_again_at"]
    days = F.sequence(
        window_number("last_heard_at", DAY), window_number("heard_again_at", DAY)
    )
    gaps = _find_arrival_gaps(feed, gap_threshold).withColumn("day", F.explode(days))
    event_ts = F.col("event_ts")
    delay = seconds_between("event_ts", "arrived_at")
    return (
        feed.filter(delay > LATE_AFTER_SECONDS)
        .withColumn("day", window_number(event_ts, DAY))
        .join(gaps, ["store_id", "day"])
        .filter(
            (event_ts > F.col("last_heard_at")) & (event_ts < F.col("heard_again_at"))
        )
        .groupBy(*gap_keys)
        .agg(F.count("*").alias("backlog_events"))
        .filter(F.col("backlog_events") >= min_backlog)
    )


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a store kept selling but none of its events reached the receiver."""
    return find_outages(read_feed(spark, data_dir))
