"""Tests for the file, Kafka and Kinesis connectors. Broker addresses are placeholders."""

import json
from collections import Counter
from itertools import chain
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests import brute_force
from tests.building import (
    at,
    make_edge_case_feed,
    event,
    feed,
    create_dataframe,
    payload,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tillflow.functions.position import POSITION
from tillflow.operators.decode import decode_events
from tillflow.operators.resolve import get_live_sales
from tillflow.plans.catalog import all_queries, sql_definition
from tillflow.plans.ingest.publishing import publish_events, publish_events_to_topic
from tillflow.schema import EVENT_COLUMNS, FILE_LINE_COLUMNS
from tillflow.sinks.topic import send_to_kafka
from tillflow.sources.files import read_event_files
from tillflow.sources.replay import BatchLimits, restore_files, assign_replay_batch
from tillflow.sources.shards import KinesisSource
from tillflow.sources.topic import KafkaSource


@pytest.fixture
def small_tasks(spark):
    """Return a session that produces many input splits and output files, even for small data."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def test_positions_preserve_file_and_line_order_across_splits_and_chunks(
    small_tasks, tmp_path
):
    positions = [
        (name, line) for name in ("a+ %.jsonl", "b.jsonl") for line in range(1, 14)
    ]
    lines = [
        (*position, payload(event("T1", quantity=n)))
        for n, position in enumerate(positions)
    ]
    ignored = [
        ("c.jsonl.tmp", 1, lines[0][2]),
        ("d.jsonl", 1, " \t"),
        ("d.jsonl", 2, ""),
    ]
    archived_df = create_dataframe(
        small_tasks, reversed(lines + ignored), **FILE_LINE_COLUMNS
    )
    restore_files(archived_df, str(tmp_path), lines_per_piece=8)
    events_df = read_event_files(small_tasks, str(tmp_path)).orderBy(POSITION)
    assert collect_rows(events_df, "file_name", "quantity") == [
        (p[0], n) for n, p in enumerate(positions)
    ]


@pytest.mark.parametrize(
    "name",
    [
        "file_stream_sales_metrics",
        "source_switch_shared_state",
        "scan_event_files",
        "sales_report_from_files",
    ],
)
def test_reads_files_with_hidden_or_special_names(spark, tmp_path, name):
    files = "b.jsonl._COPYING_ b.gz _SUCCESS .b.tmp 2026-03-02T09:00.jsonl _é+%/.jsonl a.jsonl"
    lines = [
        (file, line_no, payload(event(transaction_id, quantity=index)))
        for index, file in enumerate(files.split())
        for line_no, transaction_id in ((1, f"T{index}"), (2, "tied"))
    ]
    data_dir = write_tables(tmp_path, till_file_lines=lines)
    query = all_queries()[name]
    assert_matches_sql(query(spark, data_dir), data_dir, sql_definition(query))


def test_replay_batch_size_is_bounded_despite_outlier_and_skewed_timestamps(spark):
    timestamps = [at(days=-20_000), *map(at, range(1000)), *[at(500)] * 1000]
    records_df = create_dataframe(
        spark, enumerate(timestamps), number="int", clock="timestamp"
    )
    batch_col = assign_replay_batch(records_df, "clock", BatchLimits(rows=200))
    assignments = sorted(collect_rows(records_df.select(batch_col, "clock")))
    assert [ts for _, ts in assignments] == sorted(timestamps)
    assert max(Counter(batch_no for batch_no, _ in assignments).values()) < 400


def test_publish_preserves_arrival_order_and_replaces_files_on_rerun(
    small_tasks, tmp_path
):
    (tmp_path / "notes.txt").write_text("not ours")
    publish_events(feed(small_tasks, [event("old")] * 50), "files", str(tmp_path))
    rows = make_edge_case_feed(per_batch=10)
    result_df = publish_events(
        feed(small_tasks, reversed(rows)), "files", str(tmp_path)
    )
    files = sorted(tmp_path.glob("*.jsonl"))
    published = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(files) > 1
    assert [record["event_id"] for record in published] == [
        row["event_id"] for row in rows
    ]
    assert_same_rows(result_df, brute_force.fields(rows))
    assert (tmp_path / "notes.txt").read_text() == "not ours"


def test_topic_records_round_trip_and_are_partitioned_by_key(
    spark, awkward_dir, tmp_path
):
    rows = make_edge_case_feed()
    records_df = publish_events_to_topic(spark, awkward_dir, str(tmp_path))
    keys = (
        None if r["transaction_id"] is None else r["transaction_id"].encode()
        for r in rows
    )
    expected = [
        (row["arrival_no"], "till-changes", key, *fields)
        for row, key, fields in zip(rows, keys, brute_force.fields(rows), strict=True)
    ]
    decoded_df = decode_events(
        records_df, "msg_value", ["arrival_no", "topic", "msg_key"]
    )
    assert_same_rows(decoded_df, expected)

    key_partitions = set(
        collect_rows(
            records_df.filter("msg_key IS NOT NULL"), "msg_key", "partition_no"
        )
    )
    assert len(key_partitions) == len(dict(key_partitions))
    assert set(dict(key_partitions).values()) <= set(range(12))
    parts = (
        pq.ParquetFile(part).read() for part in sorted(tmp_path.rglob("part-*.parquet"))
    )
    order = [
        (row["partition_no"], row["arrival_no"])
        for part in parts
        for row in part.to_pylist()
    ]
    assert order == sorted(order)


def test_unknown_sink_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown sink"):
        publish_events(feed(spark, []), "printer", str(tmp_path))


def mock_connector(monkeypatch, records_df):
    """Patch ``readStream.load`` to return ``records_df`` and capture the options passed to it."""
    options = {}

    def mock_load(reader, **kwargs):
        options.update(kwargs)
        return records_df

    monkeypatch.setattr(DataStreamReader, "load", mock_load)
    return options


def resolved_quantity(source, spark, checkpoint: Path):
    events_df = source.decode(source.stream(spark, str(checkpoint)), EVENT_COLUMNS)
    return get_live_sales(events_df, POSITION).first().quantity


def test_kafka_source_subscribes_and_breaks_ties_by_offset(
    spark, tmp_path, monkeypatch
):
    positions = [(1, 3), (0, 10), (0, 9)]
    records = [
        (*p, at(), payload(event("T1", quantity=p[1])).encode()) for p in positions
    ]
    columns = {
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "value": "binary",
    }
    options = mock_connector(monkeypatch, create_dataframe(spark, records, **columns))
    source = KafkaSource("broker.example:9092", options={"maxOffsetsPerTrigger": "5"})
    assert resolved_quantity(source, spark, tmp_path) == 9
    assert options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "till-changes",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "5",
    }


def test_kinesis_source_passes_options_and_breaks_ties_by_arrival(
    spark, tmp_path, monkeypatch
):
    records = [
        (str(n), at(-n), payload(event("T1", quantity=n)).encode()) for n in (1, 2)
    ]
    columns = {"sequenceNumber": "string", "approximateArrivalTimestamp": "timestamp"}
    options = mock_connector(
        monkeypatch, create_dataframe(spark, records, **columns, data="binary")
    )
    assert (
        resolved_quantity(KinesisSource({"streamName": "tills"}), spark, tmp_path) == 2
    )
    assert options == {"format": "kinesis", "streamName": "tills"}


@pytest.mark.parametrize(("wave_size", "wave_count"), [(40, 1), (14, 3)])
def test_kafka_sink_sends_each_key_in_order_from_one_task_per_batch(
    small_tasks, monkeypatch, wave_size, wave_count
):
    batches = []

    def mock_save(writer, **options):
        assert (options["format"], options["kafka.acks"]) == ("kafka", "all")
        assert writer._df.columns == ["topic", "key", "value"]
        batches.append(
            collect_rows(writer._df.selectExpr("key", "spark_partition_id()", "value"))
        )

    monkeypatch.setattr(DataFrameWriter, "save", mock_save)
    events = [event(f"T{n % 5}", op_seq=n, arrival_no=n) for n in reversed(range(40))]
    send_to_kafka(feed(small_tasks, events), "broker.example:9092", wave_size=wave_size)
    assert len(batches) == wave_count
    for batch in batches:
        assert len({(key, task) for key, task, _ in batch}) == len(
            {key for key, *_ in batch}
        )
    by_key = brute_force.group_rows_by_key(
        chain(*batches), lambda message: message[0].decode()
    )
    op_seqs = {
        key: [json.loads(value)["op_seq"] for *_, value in by_key[key]]
        for key in by_key
    }
    assert op_seqs == {f"T{n}": list(range(n, 40, 5)) for n in range(5)}
