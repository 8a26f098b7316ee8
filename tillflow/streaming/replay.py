"""Replay archived records through streaming jobs to rebuild their tables or test a change."""

from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.profiles import Profile
from tillflow.sources.base import EventSource
from tillflow.sources.feed import ReceivedFeed
from tillflow.sources.replay import (
    Deliveries,
    restore_files_incrementally,
    assign_replay_batch,
)
from tillflow.storage.filesystem import Folder
from tillflow.storage.scratch import create_scratch_folder
from tillflow.storage.warehouse import Snapshot
from tillflow.streaming.job import StreamingJob
from tillflow.streaming.sales import SalesJob


def run_with_arrivals(
    job: StreamingJob,
    source: EventSource,
    checkpoint_path: str,
    arrivals: Iterator[int],
    interrupted: bool = False,
) -> None:
    """Run the job until ``arrivals`` is exhausted. Each iteration delivers one batch of input.

    The iterator advances between micro-batches, so each delivery gets its own micro-batch. An
    ``interrupted`` job first retries its unfinished batch, which needs no new input.
    """
    if not interrupted:
        next(arrivals, None)
    query = job.start(
        source, checkpoint_path, timedelta(0), lambda batch_id: next(arrivals, None)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _run_with_a_stop(
    job: StreamingJob, source: EventSource, checkpoint_path: str, deliveries: Deliveries
) -> Snapshot:
    """Process all but the last delivery, then restart from the checkpoint to process the last."""
    arrivals = iter(deliveries)
    num_before_restart = max(len(deliveries.numbers) - 1, 0)
    run_with_arrivals(
        job, source, checkpoint_path, islice(arrivals, num_before_restart)
    )
    run_with_arrivals(job, source, checkpoint_path, arrivals)
    return job.tables.snapshot()


def replay_feed(job: StreamingJob, feed: DataFrame) -> Snapshot:
    """Stream a received feed into ``job``, one micro-batch per ``batch_no``."""
    input_df = feed.select("arrival_no", "batch_no", "arrived_at", *job.columns)
    with create_scratch_folder(job.spark, "replay") as scratch:
        source = ReceivedFeed(f"{scratch.path}/received")
        deliveries = Deliveries(input_df, F.col("batch_no"), source.path)
        return _run_with_a_stop(job, source, f"{scratch.path}/checkpoint", deliveries)


def replay_records(profile: Profile, records: DataFrame, clock: str) -> Snapshot:
    """Run the sales job, delivering ``records`` to the profile's source in batches by ``clock``."""
    job = SalesJob.for_profile(records.sparkSession, profile)
    batch_no = assign_replay_batch(records, clock, profile.replay_batch)
    with Deliveries(records, batch_no, profile.source.path) as deliveries:
        return _run_with_a_stop(
            job, profile.source, profile.checkpoint_path, deliveries
        )


def replay_files(profile: Profile, lines: DataFrame) -> Snapshot:
    """Restore archived ``lines`` as files in the profile's source folder and run the sales job.

    The chunks of a large file count as one file per trigger, so they cause no extra state lookups.
    """
    job = SalesJob.for_profile(lines.sparkSession, profile)
    source = profile.source
    num_chunks = 0
    with Folder(job.spark, source.path).subfolder("replay-") as replay_folder:
        for num_chunks in restore_files_incrementally(lines, replay_folder.path):
            replay_source = replace(
                source, files_per_trigger=source.files_per_trigger * num_chunks
            )
            job.run(replay_source, profile.checkpoint_path)
        if not num_chunks:
            job.run(source, profile.checkpoint_path)
    return job.tables.snapshot()
