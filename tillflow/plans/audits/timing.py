"""Audits of event and change latency, and of the impact of dropping late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_live, latest_event
from tillflow.functions.money import amount_or_zero, is_finite
from tillflow.functions.time import MINUTE, to_micros, micros_between, seconds_between
from tillflow.operators.percentiles import exact_percentiles
from tillflow.operators.validation import accepted
from tillflow.operators.versions import FIRST, get_versions_with_neighbour
from tillflow.schema import DELETE, UPDATE
from tillflow.sources.tables import read_feed

LATE_AFTER_SECONDS = 300
ALLOWED_DELAY_MINUTES = (1, 10, 60, 1440, 10080)
DELAY_BUCKET_SECONDS = (0, 30, 60, 120, 180, 300, 3600, 86400, 604800)


def measure_lateness(feed: DataFrame) -> DataFrame:
    """Compute the exact distribution of seconds from event time to arrival, per store."""
    delay = F.col("delay")
    delays = feed.filter(F.isnotnull("event_ts")).select(
        "store_id", seconds_between("event_ts", "arrived_at").alias("delay")
    )
    percentiles = {"p50_seconds": 50, "p95_seconds": 95, "p99_seconds": 99}
    extra_aggs = [
        F.count("*").alias("event_count"),
        F.count_if(delay < 0).alias("early_count"),
        F.count_if(delay > LATE_AFTER_SECONDS).alias("late_count"),
        F.max(delay).alias("max_seconds"),
    ]
    return exact_percentiles(
        delays, ["store_id"], "delay", percentiles, extra_aggs
    ).select(
        "store_id",
        "event_count",
        "early_count",
        "late_count",
        *percentiles,
        "max_seconds",
    )


def arrival_lateness_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event arrival delays for each store."""
    return measure_lateness(read_feed(spark, data_dir))


def estimate_cutoff_losses(
    feed: DataFrame, allowed_minutes: Sequence[int]
) -> DataFrame:
    """For each allowed delay, compute how live sales would differ if later events were dropped.

    The feed is shuffled once regardless of the number of cutoffs. The cutoffs divide the events
    into delay bands, each transaction is resolved within every band, and each cutoff then takes
    the latest event across the bands within its limit.
    """
    cutoffs = sorted(allowed_minutes)
    delay = micros_between("event_ts", "arrived_at")
    bands = range(len(cutoffs) + 1)
    band = F.col("band")
    events = accepted(feed).withColumns(
        {
            "band": sum(
                (delay > to_micros(minutes * MINUTE)).cast("int") for minutes in cutoffs
            ),
            "live_amount": F.when(is_live(), amount_or_zero()),
        }
    )
    affected = (
        events.groupBy("transaction_id").agg(
            *(
                latest_event("live_amount", among=band == n).alias(f"in_{n}")
                for n in bands
            ),
            *(F.count_if(band > n).alias(f"beyond_{n}") for n in bands),
        )
        # A non-finite amount propagates to the revenue error even if no events are dropped.
        .filter((F.col("beyond_0") > 0) | ~is_finite("in_0.live_amount"))
    )

    def get_latest_up_to(max_band: int) -> Column:
        return F.array_min(F.array(*(f"in_{n}" for n in range(max_band + 1))))

    outcomes = (
        F.struct(
            F.lit(minutes).alias("allowed_minutes"),
            F.col(f"beyond_{n}").alias("dropped"),
            get_latest_up_to(n).alias("kept"),
        )
        for n, minutes in enumerate(cutoffs)
    )
    # Emit a row of zeros even for a cutoff that drops no events.
    all_cutoffs = feed.sparkSession.tvf.explode(F.lit(cutoffs)).toDF("allowed_minutes")
    baseline_amount = F.col("whole.live_amount")
    cutoff_amount = F.col("kept.live_amount")
    is_different_event = F.col("whole.arrival_no") != F.col("kept.arrival_no")
    return (
        affected.withColumn("whole", get_latest_up_to(bands[-1]))
        .select("whole", F.inline(F.array(*outcomes)))
        .unionByName(all_cutoffs, allowMissingColumns=True)
        .groupBy("allowed_minutes")
        .agg(
            F.zeroifnull(F.sum("dropped")).alias("dropped_events"),
            F.count_if(baseline_amount.isNotNull() & cutoff_amount.isNull()).alias(
                "missing_sales"
            ),
            F.count_if(baseline_amount.isNull() & cutoff_amount.isNotNull()).alias(
                "phantom_sales"
            ),
            F.count_if(
                baseline_amount.isNotNull()
                & cutoff_amount.isNotNull()
                & is_different_event
            ).alias("altered_sales"),
            F.sum(
                F.abs(F.zeroifnull(baseline_amount) - F.zeroifnull(cutoff_amount))
            ).alias("revenue_error"),
        )
    )


def lateness_cutoff_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of dropping late events on the metrics, for several allowed delays."""
    return estimate_cutoff_losses(read_feed(spark, data_dir), ALLOWED_DELAY_MINUTES)


def bucket_change_delays(feed: DataFrame, bucket_seconds: Sequence[int]) -> DataFrame:
    """Bucket corrections and voids by time since the first version; null is the overflow bucket."""
    versions = get_versions_with_neighbour(
        feed, FIRST, F.struct("op_seq", "event_ts"), "first"
    )
    delay = seconds_between("first.event_ts", "event_ts")
    bucket = F.coalesce(
        *(F.when(delay <= limit, limit) for limit in sorted(bucket_seconds))
    )
    op_window = Window.partitionBy("op")
    cumulative_count = F.sum("change_count").over(
        op_window.orderBy(F.asc_nulls_last("up_to_seconds"))
    )
    return (
        versions.filter(
            F.col("op").isin(UPDATE, DELETE) & (F.col("op_seq") > F.col("first.op_seq"))
        )
        .groupBy("op", bucket.alias("up_to_seconds"))
        .agg(F.count("*").alias("change_count"))
        .withColumn(
            "cumulative_share", cumulative_count / F.sum("change_count").over(op_window)
        )
    )


def change_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays from sales to their corrections and voids, to show when metrics stabilize."""
    return bucket_change_delays(read_feed(spark, data_dir), DELAY_BUCKET_SECONDS)
