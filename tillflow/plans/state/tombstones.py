"""Tombstone retention analysis and expiry for voided transactions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.events import is_live, is_void, latest_event
from tillflow.functions.time import HOUR, to_micros, micros_between, shift_time
from tillflow.operators.validation import accepted
from tillflow.sources.feed import to_source_events
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import resolve_output_folder
from tillflow.streaming.state import StateJob, read_current_state

TOMBSTONE_RETENTION = timedelta(hours=168)
TRIED_RETENTION_HOURS = (1, 6, 24, 72, 168, 336)


def expire_tombstones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention: timedelta = TOMBSTONE_RETENTION,
) -> DataFrame:
    """Bootstrap the state, drop tombstones older than ``retention`` and return the result."""
    feed = read_feed(spark, data_dir)
    job = StateJob(spark, resolve_output_folder(spark, output_dir))
    job.bootstrap(to_source_events(feed))
    job.drop_tombstones(feed.agg(shift_time(F.max("arrived_at"), -retention)).scalar())
    state = read_current_state(job.tables.snapshot())
    return state.select(
        "transaction_id", "op_seq", "arrived_at", is_void().alias("is_tombstone")
    )


def evaluate_retention_periods(
    feed: DataFrame, retention_hours: Sequence[int]
) -> DataFrame:
    """Count retained tombstones and at-risk voids for each retention period.

    A void is at risk if a stale sale or correction for its transaction arrived after the tombstone
    could have expired. ``kept_tombstones`` is as of the feed's latest arrival time.
    """
    voids = (
        accepted(feed)
        .groupBy("transaction_id")
        .agg(
            latest_event("op", "arrived_at").alias("latest"),
            F.max(F.when(is_live(), F.col("arrived_at"))).alias("last_stale_arrival"),
        )
        .filter(is_void("latest"))
        .withColumn("now", feed.agg(F.max("arrived_at")).scalar())
    )
    tombstone_age = micros_between("latest.arrived_at", "now")
    required_retention = micros_between("latest.arrived_at", "last_stale_arrival")

    def build_retention_stats(hours: int) -> Column:
        return F.struct(
            F.lit(hours).alias("retention_hours"),
            F.count("*").alias("voided_transactions"),
            F.count_if(tombstone_age <= to_micros(hours * HOUR)).alias(
                "kept_tombstones"
            ),
            F.count_if(required_retention > to_micros(hours * HOUR)).alias(
                "voids_at_risk"
            ),
        )

    stats = voids.agg(
        F.array(*map(build_retention_stats, retention_hours)).alias("figures")
    )
    return stats.select(F.inline("figures"))


def tombstone_retention_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tombstone retention periods by state size and risk of resurrecting voided sales."""
    return evaluate_retention_periods(read_feed(spark, data_dir), TRIED_RETENTION_HOURS)
