"""Publish a feed to files or a topic, and backfill a topic's missing events from files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.decode import decode_events
from tillflow.operators.resolve import first_per_key
from tillflow.operators.skew import ensure_parallelism
from tillflow.schema import CHANGE_TOPIC, EVENT_COLUMNS
from tillflow.sinks.files import write_event_files
from tillflow.sinks.tables import ResultTables
from tillflow.sinks.topic import (
    OUTBOX,
    TOPIC_PARTITIONS,
    assign_topic_partitions,
    write_outbox,
)
from tillflow.sources.files import filter_event_lines, read_event_files
from tillflow.sources.tables import read_change_records, read_feed, read_table
from tillflow.storage.scratch import resolve_output_folder

SINKS = ("files", "topic")


def publish_events(
    events: DataFrame,
    sink: str,
    path: str,
    topic: str = CHANGE_TOPIC,
    num_partitions: int = TOPIC_PARTITIONS,
) -> DataFrame:
    """Publish all events to ``path`` in arrival order and return the published records.

    The ``files`` sink writes JSON Lines; the ``topic`` sink writes keyed records to an outbox
    table.
    """
    if sink == "files":
        write_event_files(events, path)
        return read_event_files(events.sparkSession, path).select(*EVENT_COLUMNS)
    if sink == "topic":
        return write_outbox(
            assign_topic_partitions(events, topic, num_partitions), path
        )
    raise ValueError(f"unknown sink {sink!r}; choose from {', '.join(SINKS)}")


def publish_events_to_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed losslessly to JSON Lines files and read them back."""
    return publish_events(
        read_feed(spark, data_dir), "files", resolve_output_folder(spark, output_dir)
    )


def publish_events_to_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feed as broker records, keeping each transaction in order within one partition."""
    return publish_events(
        read_feed(spark, data_dir), "topic", resolve_output_folder(spark, output_dir)
    )


def build_unpublished_records(
    lines: DataFrame, records: DataFrame, topic: str = CHANGE_TOPIC
) -> DataFrame:
    """Build a record from the first line of each event ID missing from the topic's ``records``.

    The payload is the unmodified line. The partition is left unset: the broker derives it from the
    key, so the record lands in the same partition as the rest of its transaction.
    """
    order_cols = ["file_name", "line_no"]
    id_schema = {"event_id": "string", "transaction_id": "string"}
    file_events = decode_events(
        ensure_parallelism(lines, *order_cols), "line_text", lines.columns, id_schema
    )
    deduped = first_per_key(
        file_events.filter(F.isnotnull("event_id")), ["event_id"], order_cols
    )
    published_ids = decode_events(records, "msg_value", columns={"event_id": "string"})
    return deduped.join(published_ids.distinct(), "event_id", "left_anti").select(
        "event_id",
        *order_cols,
        F.lit(topic).alias("topic"),
        F.col("transaction_id").cast("binary").alias("msg_key"),
        F.col("line_text").cast("binary").alias("msg_value"),
    )


def fill_topic_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the topic's outbox with events found only in the files, in file and line order."""
    lines = filter_event_lines(read_table(spark, data_dir, "till_file_lines"))
    records = ensure_parallelism(
        read_change_records(spark, data_dir), "partition_no", "offset_no"
    )
    unpublished = build_unpublished_records(lines, records).orderBy(
        "file_name", "line_no"
    )
    return ResultTables(spark, resolve_output_folder(spark, output_dir)).write(
        OUTBOX, unpublished
    )
