"""Run the sales job on each source and simulate operational scenarios such as restarts."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import UTC, datetime
from itertools import islice

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.profiles import load_profile
from tillflow.sinks.tables import open_mutable_table
from tillflow.sources.replay import Deliveries, assign_replay_batch
from tillflow.sources.tables import read_feed, read_table
from tillflow.storage.scratch import resolve_output_folder
from tillflow.storage.warehouse import Snapshot
from tillflow.streaming.existing import TABLE_TOTALS, ExistingTablesJob
from tillflow.streaming.metrics import current_metrics
from tillflow.streaming.replay import (
    replay_feed,
    replay_files,
    replay_records,
    run_with_arrivals,
)
from tillflow.streaming.sales import PROGRESS, SalesJob
from tillflow.streaming.state import current_sales


class PlannedFailure(Exception):
    """Raised deliberately to fail a batch during a restart simulation."""


def _run_on_files(spark: SparkSession, data_dir: str, root: str) -> Snapshot:
    lines = read_table(spark, data_dir, "till_file_lines")
    return replay_files(load_profile("local-files", root), lines)


def _run_on_topic(spark: SparkSession, data_dir: str, root: str) -> Snapshot:
    records = read_table(spark, data_dir, "till_topic_records")
    profile = load_profile("topic-dump", root)
    return replay_records(profile, records, "broker_ts")


def file_stream_sales_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landing folder's files in order and return the metrics table."""
    return current_metrics(
        _run_on_files(spark, data_dir, resolve_output_folder(spark, output_dir))
    )


def topic_stream_sales_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the change topic's records and return the metrics table."""
    return current_metrics(
        _run_on_topic(spark, data_dir, resolve_output_folder(spark, output_dir))
    )


def shard_stream_current_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay records from a sharded cloud stream and return the live sales."""
    records = read_table(spark, data_dir, "till_shard_records")
    profile = load_profile("shard-dump", resolve_output_folder(spark, output_dir))
    return current_sales(replay_records(profile, records, "arrived_at"))


def source_switch_shared_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the files and then the topic into the same tables, and return the live sales."""
    root = resolve_output_folder(spark, output_dir)
    _run_on_files(spark, data_dir, root)
    return current_sales(_run_on_topic(spark, data_dir, root))


def stream_batch_progress_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the progress log of raw events, upserts, voids and metrics rows per micro-batch."""
    job = SalesJob(spark, resolve_output_folder(spark, output_dir))
    tables = replay_feed(job, read_feed(spark, data_dir))
    return tables.read(PROGRESS).drop("stream_id", "batch_id")


def simulate_restart(
    feed: DataFrame, root: str, failing_batch: int | None = None
) -> Snapshot:
    """Stream a feed, fail once between a batch's table commit and its checkpoint, and restart.

    ``failing_batch`` is zero-based and defaults to the middle batch.
    """
    spark = feed.sparkSession
    profile = load_profile("received-feed", root)
    source = profile.source
    checkpoint = profile.checkpoint_path
    with Deliveries(feed, F.col("batch_no"), source.path) as deliveries:
        arrivals = iter(deliveries)
        if deliveries.numbers:
            middle_batch = len(deliveries.numbers) // 2
            failing_arrivals = _inject_failure(
                middle_batch if failing_batch is None else failing_batch, arrivals
            )
            try:
                run_with_arrivals(
                    SalesJob.for_profile(spark, profile),
                    source,
                    checkpoint,
                    failing_arrivals,
                )
            except StreamingQueryException as error:
                if PlannedFailure.__name__ not in str(error):
                    raise
        restarted_job = SalesJob.for_profile(spark, profile)
        run_with_arrivals(restarted_job, source, checkpoint, arrivals, interrupted=True)
    return restarted_job.tables.snapshot()


def _inject_failure(batch_id: int, arrivals: Iterator[int]) -> Iterator[int]:
    yield from islice(arrivals, batch_id + 1)
    raise PlannedFailure(f"restart drill in batch {batch_id}")


def stream_restart_current_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return live sales after a mid-batch failure and restart, with no data loss or duplicates."""
    root = resolve_output_folder(spark, output_dir)
    return current_sales(simulate_restart(read_feed(spark, data_dir), root))


def topic_stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_started_at: datetime = datetime(2026, 3, 9, tzinfo=UTC),
) -> DataFrame:
    """Start the job at the topic's latest offsets, stop and resume it, and return live sales."""
    records = read_table(spark, data_dir, "till_topic_records")
    profile = load_profile("topic-dump", resolve_output_folder(spark, output_dir))
    source = replace(profile.source, starting_offsets="latest")
    job = SalesJob.for_profile(spark, profile)
    is_backlog = F.col("broker_ts") < first_started_at
    new_records = records.filter(~is_backlog)
    batch_no = assign_replay_batch(new_records, "broker_ts", profile.replay_batch)
    with (
        Deliveries(records.filter(is_backlog), F.lit(0), source.path) as backlog,
        Deliveries(new_records, batch_no, source.path) as deliveries,
    ):
        backlog.release_all()
        job.run(source, profile.checkpoint_path)
        run_with_arrivals(job, source, profile.checkpoint_path, iter(deliveries))
    return current_sales(job.tables.snapshot())


def merge_with_added_field(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_changed_at: datetime = datetime(2026, 3, 21, tzinfo=UTC),
) -> DataFrame:
    """Return live sales after stopping the job, adding ``lane_no`` to its schema and resuming."""
    records = read_table(spark, data_dir, "till_topic_records")
    profile = load_profile("topic-dump", resolve_output_folder(spark, output_dir))
    evolved_profile = replace(profile, columns={**profile.columns, "lane_no": "int"})
    is_before_change = F.col("broker_ts") < schema_changed_at
    for settings, time_filter in (profile, is_before_change), (
        evolved_profile,
        ~is_before_change,
    ):
        job = SalesJob.for_profile(spark, settings)
        period_records = records.filter(time_filter)
        batch_no = assign_replay_batch(
            period_records, "broker_ts", settings.replay_batch
        )
        with Deliveries(period_records, batch_no, settings.source.path) as deliveries:
            run_with_arrivals(
                job, settings.source, settings.checkpoint_path, iter(deliveries)
            )
    return current_sales(job.tables.snapshot())


def stream_into_existing_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_path: str | None = None,
    metrics_path: str | None = None,
    state_format: str = "parquet",
) -> DataFrame:
    """Update another job's state and metrics tables in place and return their totals per batch.

    Totals reflect what readers see after each batch. Missing tables are first seeded with the
    opening state and the published metrics. The job's internal tables go to ``output_dir``.
    """
    root = resolve_output_folder(spark, output_dir)
    sales = open_mutable_table(spark, state_path or f"{root}/sales", state_format)
    metrics = open_mutable_table(spark, metrics_path or f"{root}/metrics")
    read_table(spark, data_dir, "opening_state").write.save(
        sales.path, state_format, "ignore"
    )
    read_table(spark, data_dir, "published_metrics").write.parquet(
        metrics.path, "ignore"
    )
    job = ExistingTablesJob(spark, f"{root}/tables", sales=sales, metrics=metrics)
    return replay_feed(job, read_feed(spark, data_dir)).read(TABLE_TOTALS)
