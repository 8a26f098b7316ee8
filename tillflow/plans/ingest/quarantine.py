"""Quarantine incomplete events and replay those that can be repaired."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.functions.position import arrival_no
from tillflow.operators.validation import accepted, get_rejected_events
from tillflow.schema import EVENT_COLUMNS
from tillflow.sinks.tables import ResultTables
from tillflow.sources.feed import to_source_events
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import resolve_output_folder
from tillflow.streaming.sales import SalesJob


def quarantine_bad_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the feed into ``accepted`` and ``quarantine`` tables and return quarantined events."""
    feed = read_feed(spark, data_dir)
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    tables.write_all(
        accepted=accepted(feed), quarantine=get_rejected_events(feed).hint("rebalance")
    )
    metadata_cols = ["arrival_no", "batch_no", "missing_fields"]
    return tables.read("quarantine").select(*metadata_cols, *EVENT_COLUMNS)


def repair_and_replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair quarantined events, merge them into the state, and return those now current."""
    job = SalesJob(spark, resolve_output_folder(spark, output_dir))
    job.bootstrap(to_source_events(read_feed(spark, data_dir)))
    return job.replay_quarantine().select(
        arrival_no().alias("arrival_no"),
        *EVENT_COLUMNS,
        arrival_no("held").alias("replaced_arrival_no"),
    )
