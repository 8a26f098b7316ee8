"""Auxiliary streaming jobs. Each replays the received feed into its own output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.partitions import ID_RANGE
from tillflow.sources.replay import BatchLimits, assign_replay_batch
from tillflow.sources.tables import read_feed, read_table
from tillflow.storage.scratch import resolve_output_folder
from tillflow.streaming import activity, arrivals, frequent, metrics, outputs, voids
from tillflow.streaming.replay import replay_feed


def archive_events_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive each batch of the raw feed by event day and return per-day archive statistics."""
    job = outputs.ArchiveJob(spark, resolve_output_folder(spark, output_dir))
    archive = replay_feed(job, read_feed(spark, data_dir)).read(outputs.ARCHIVE)
    return archive.groupBy("event_day").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("batch_no").alias("batch_count"),
        F.min("arrival_no").alias("first_arrival_no"),
        F.max("arrival_no").alias("last_arrival_no"),
    )


def stream_drop_redeliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the at-least-once feed so that each event appears once."""
    job = outputs.RedeliveryFilterJob(spark, resolve_output_folder(spark, output_dir))
    deduplicated = replay_feed(job, read_feed(spark, data_dir)).read(
        outputs.PASSED_EVENTS
    )
    return deduplicated.drop("arrived_at", ID_RANGE)


def stream_finalized_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limits: BatchLimits = BatchLimits(),
) -> DataFrame:
    """Emit each window's metrics once, ten minutes after it ends, with no later updates."""
    feed = read_feed(spark, data_dir)
    job = outputs.FinalizedWindowsJob(spark, resolve_output_folder(spark, output_dir))
    batched_by_arrival = feed.withColumn(
        "batch_no", assign_replay_batch(feed, "arrived_at", limits)
    )
    return replay_feed(job, batched_by_arrival).read(outputs.FINAL_METRICS)


def stream_rolling_hour_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate sales per store over a 60-minute window that slides every 5 minutes."""
    job = metrics.RollingSalesJob(spark, resolve_output_folder(spark, output_dir))
    return metrics.current_metrics(replay_feed(job, read_feed(spark, data_dir)))


def stream_running_store_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each store's running totals after every batch, net of corrections and voids."""
    job = metrics.RunningTotalsJob(spark, resolve_output_folder(spark, output_dir))
    return replay_feed(job, read_feed(spark, data_dir)).read(metrics.RUNNING_TOTALS)


def stream_category_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the current top three product categories per hour across all stores."""
    products = read_table(spark, data_dir, "products")
    job = metrics.CategoryLeaderboardJob(
        spark, resolve_output_folder(spark, output_dir), products=products
    )
    return metrics.get_top_categories(replay_feed(job, read_feed(spark, data_dir)))


def stream_match_voids_to_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each void to its sale from the preceding three minutes, if there is one."""
    job = voids.VoidMatchJob(spark, resolve_output_folder(spark, output_dir))
    return voids.current_void_matches(replay_feed(job, read_feed(spark, data_dir)))


def stream_void_rate_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return alerts for the hours in which a store had an unusually high void rate."""
    job = voids.VoidAlertJob(spark, resolve_output_folder(spark, output_dir))
    return voids.read_current_alerts(replay_feed(job, read_feed(spark, data_dir)))


def stream_store_activity_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each store's till activity to show trading hours and outages."""
    job = activity.ActivitySessionJob(spark, resolve_output_folder(spark, output_dir))
    return replay_feed(job, read_feed(spark, data_dir)).read(activity.SESSIONS)


def stream_store_freshness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report when each store was last seen, to distinguish missing data from zero sales."""
    stores = read_table(spark, data_dir, "stores")
    job = activity.FreshnessJob(
        spark, resolve_output_folder(spark, output_dir), stores=stores
    )
    return replay_feed(job, read_feed(spark, data_dir)).read(activity.FRESHNESS)


def approx_frequent_store_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the most frequent (store, product) pairs in the stream using bounded memory."""
    job = frequent.FrequentPairsJob(spark, resolve_output_folder(spark, output_dir))
    replay_feed(job, read_feed(spark, data_dir))
    return job.frequent_pairs()


def stream_arrival_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count events per store and completed arrival hour, to size the job and detect backlogs."""
    job = arrivals.ArrivalRateJob(spark, resolve_output_folder(spark, output_dir))
    replay_feed(job, read_feed(spark, data_dir))
    return job.completed_windows()
