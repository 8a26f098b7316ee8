"""Read typed events from archived files and broker records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.decode import decode_events
from tillflow.operators.resolve import first_per_key
from tillflow.operators.skew import ensure_parallelism
from tillflow.schema import EVENT_COLUMNS
from tillflow.sinks.tables import ResultTables
from tillflow.sources.files import filter_event_lines, read_event_files
from tillflow.sources.replay import restore_files
from tillflow.sources.tables import read_change_records, read_table
from tillflow.storage.filesystem import OwnPath
from tillflow.storage.scratch import resolve_output_folder, create_scratch_folder


def restore_landing_folder(spark: SparkSession, data_dir: str) -> OwnPath:
    """Restore the archived ``.jsonl`` files to a scratch folder."""
    landing = create_scratch_folder(spark, "landing")
    restore_files(
        filter_event_lines(read_table(spark, data_dir, "till_file_lines")), landing.path
    )
    return landing


def scan_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each non-blank line of the landing folder's ``.jsonl`` files into a typed event."""
    events = read_event_files(spark, restore_landing_folder(spark, data_dir).path)
    return events.select("file_name", *EVENT_COLUMNS)


def decode_topic_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each change topic record into a typed event, keeping its partition and offset."""
    position_cols = ["partition_no", "offset_no"]
    records = ensure_parallelism(read_change_records(spark, data_dir), *position_cols)
    return decode_events(records, "msg_value", keep=position_cols)


def compact_records(records: DataFrame) -> DataFrame:
    """Keep the latest record per key and topic partition, unless it is a tombstone (null value)."""
    keyed = records.filter(F.isnotnull("msg_key"))
    latest = first_per_key(
        keyed, ["msg_key", "partition_no", "topic"], [F.desc("offset_no")]
    )
    return latest.filter(F.isnotnull("msg_value"))


def compact_topic_by_key(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the topic dump into a ``snapshot`` table, partitioned by topic, for new consumers."""
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    compacted = compact_records(read_table(spark, data_dir, "till_topic_records"))
    # Empty partition values are read back as null. Topics are never null, so restore them to "".
    return tables.write("snapshot", compacted, partition_by="topic").fillna(
        {"topic": ""}
    )
