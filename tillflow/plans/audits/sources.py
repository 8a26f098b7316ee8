"""Audits of the file and topic sources."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.payload import field_types, outline
from tillflow.operators.decode import decode_events
from tillflow.operators.resolve import first_per_key
from tillflow.operators.skew import ensure_parallelism
from tillflow.schema import EVENT_COLUMNS
from tillflow.sinks.tables import ResultTables
from tillflow.sources.files import filter_event_lines
from tillflow.sources.tables import read_change_records, read_table
from tillflow.storage.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)

COMPARISON_OUTCOMES = ("only_files", "only_topic", "matching", "differing")

# A block holds at most 2**18 bitmap words of 64 offsets each.
_OFFSET_BLOCK_BITS = 24


def _merge_offset_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    """Merge the summaries of adjacent offset ranges, including the gaps between them."""
    previous_end = F.lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    return (
        ranges.withColumn("gap", F.col("first_offset") - previous_end - 1)
        .groupBy(*keys)
        .agg(
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            F.sum("record_count").alias("record_count"),
            F.sum("repeated_rows").alias("repeated_rows"),
            (F.sum("gap_count") + F.count_if(F.col("gap") > 0)).alias("gap_count"),
            F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
        )
    )


def _summarize_offset_bitmaps(records: DataFrame, *keys: str) -> DataFrame:
    """Summarize each range of 64 consecutive offsets using a 64-bit bitmap."""
    bitmap = F.bit_or(F.expr("shiftleft(1L, CAST(offset_no & 63 AS int))"))
    gaps = F.regexp_extract_all(F.bin(bitmap), F.lit("(0+)1"))
    return records.groupBy(*keys, F.shiftright("offset_no", 6).alias("word")).agg(
        F.min("offset_no").alias("first_offset"),
        F.max("offset_no").alias("last_offset"),
        F.bit_count(bitmap).alias("record_count"),
        (F.count("*") - F.bit_count(bitmap)).alias("repeated_rows"),
        F.size(gaps).alias("gap_count"),
        F.zeroifnull(F.length(F.array_max(gaps))).alias("longest_gap"),
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Compute the offset range, duplicates and gaps for each topic partition.

    Only one row per 64 offsets is shuffled. These rows are merged per block and then per
    partition, so no task sorts a whole partition.
    """
    partition_keys = ["topic", "partition_no"]
    block = F.shiftright("first_offset", _OFFSET_BLOCK_BITS)
    ranges = _summarize_offset_bitmaps(records, *partition_keys).withColumn(
        "block", block
    )
    totals = _merge_offset_ranges(
        _merge_offset_ranges(ranges, *partition_keys, "block"), *partition_keys
    )
    missing_count = (
        F.col("last_offset") - F.col("first_offset") - F.col("record_count") + 1
    )
    return totals.select(
        *totals.columns[:-1], missing_count.alias("missing_offsets"), "longest_gap"
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate offsets for each topic partition."""
    return audit_offsets(read_table(spark, data_dir, "till_topic_records"))


def audit_keys(records: DataFrame) -> DataFrame:
    """Compute the load share and count incorrectly keyed records per partition of one topic.

    A transaction is split if its records span multiple partitions. The broker does not guarantee
    ordering across partitions, so only the order-safe merge resolves it reliably.
    """
    message_key = F.col("msg_key")
    transaction_id = F.col("transaction_id")
    deduplicated = first_per_key(records, ["partition_no", "offset_no"], ["broker_ts"])
    decoded = decode_events(
        deduplicated,
        "msg_value",
        ["partition_no", "msg_key"],
        {"transaction_id": "string"},
    )
    counts = {
        "record_count": F.count("*"),
        "missing_keys": F.count_if(message_key.isNull()),
        "wrong_keys": F.count_if(message_key != transaction_id.cast("binary")),
    }
    partition_count = F.count(transaction_id).over(Window.partitionBy(transaction_id))
    partition_stats = (
        decoded.groupBy(transaction_id, "partition_no")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("is_split", partition_count > 1)
        .groupBy("partition_no")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count_if("is_split").alias("split_transactions"),
        )
    )
    # An unpartitioned window is safe here: only one row per topic partition remains.
    total_records = F.sum("record_count").over(Window.partitionBy())
    return partition_stats.withColumn(
        "load_share", F.col("record_count") / total_records
    )


def topic_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that producers key records by transaction id, and report partition skew."""
    return audit_keys(read_change_records(spark, data_dir))


def _first_record_per_event(
    records: DataFrame, payload_col: str, order_by: list[str], output_col: str
) -> DataFrame:
    events = decode_events(
        ensure_parallelism(records, *order_by), payload_col, keep=order_by
    )
    deduplicated = first_per_key(
        events.filter(F.isnotnull("event_id")), ["event_id"], order_by
    )
    return deduplicated.select("event_id", F.struct(*EVENT_COLUMNS).alias(output_col))


def compare_sources(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Join the first file copy and first topic copy of each event id, and add the ``outcome``."""
    file_events = _first_record_per_event(
        filter_event_lines(lines), "line_text", ["file_name", "line_no"], "file_copy"
    )
    topic_events = _first_record_per_event(
        records, "msg_value", ["partition_no", "offset_no"], "topic_copy"
    )
    outcome = (
        F.when(F.isnull("topic_copy"), "only_files")
        .when(F.isnull("file_copy"), "only_topic")
        .when(F.col("file_copy") == F.col("topic_copy"), "matching")
        .otherwise("differing")
    )
    return file_events.join(topic_events, "event_id", "full").withColumns(
        {
            "store_id": F.coalesce("file_copy", "topic_copy")["store_id"],
            "outcome": outcome,
        }
    )


def reconcile_files_and_topic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the events in the topic against those in the files, per store.

    Writes the counts to ``summary``, and both copies of each mismatch to ``differing_events``.
    """
    compared = compare_sources(
        read_table(spark, data_dir, "till_file_lines"),
        read_change_records(spark, data_dir),
    )
    outcome = F.col("outcome")
    copies = F.when(
        outcome == "differing", F.struct("event_id", "file_copy", "topic_copy")
    )
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    with create_scratch_folder(spark, "findings") as scratch_dir:
        findings = compared.select("store_id", "outcome", copies.alias("copies"))
        findings = materialize(findings, into=scratch_dir)
        counts = (
            F.count_if(outcome == name).alias(name) for name in COMPARISON_OUTCOMES
        )
        mismatches = findings.filter(F.isnotnull("copies")).select(
            "store_id", "copies.*"
        )
        tables.write("differing_events", mismatches.hint("rebalance"))
        return tables.write("summary", findings.groupBy("store_id").agg(*counts))


def _combine_field_stats() -> list[Column]:
    return [
        F.sum("record_count").alias("record_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def count_payload_fields(records: DataFrame) -> DataFrame:
    """Count the records of one topic by top-level field and JSON type.

    Records are first grouped by payload structure, so only the few distinct structures are parsed.
    """
    schema_stats = (
        first_per_key(records, ["partition_no", "offset_no"], ["broker_ts"])
        .groupBy(outline("msg_value").alias("outline"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
        .groupBy(field_types("outline").alias("fields"))
        .agg(*_combine_field_stats())
    )
    fields = schema_stats.select(
        "*", F.posexplode(F.reverse("fields")).alias("from_end", "field")
    )
    last_occurrence = F.array_position(
        F.reverse("fields.field_name"), F.col("field.field_name")
    )
    return (
        fields.filter(last_occurrence == F.col("from_end") + 1)
        .groupBy("field.field_name", "field.json_type")
        .agg(*_combine_field_stats())
        .withColumn("is_declared", F.col("field_name").isin(*EVENT_COLUMNS))
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload fields and their types, flagging those the declared schema would drop."""
    return count_payload_fields(read_change_records(spark, data_dir))
