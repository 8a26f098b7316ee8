"""Tests that shuffle volume in the streaming jobs scales with batch size, not table size."""

from pyspark.sql import functions as F

from tests.building import batch, event
from tests.comparing import collect_rows
from tests.measuring import count_shuffled_rows
from tillflow.functions.events import is_void
from tillflow.schema import EVENT_COLUMNS
from tillflow.sinks.tables import ParquetTable
from tillflow.streaming.job import Batch
from tillflow.streaming.outputs import ChangeFeedJob
from tillflow.streaming.state import StateJob, current_sales

STORED_ROW_COUNT = 20_000


def events(spark, count, *event_args, **fields):
    """Build one event for each of the first ``count`` transaction IDs from a shared template."""
    ids_df = spark.range(count).selectExpr("concat('T', id) AS transaction_id")
    template_df = batch(spark, [event("T", *event_args, **fields)]).drop(
        "transaction_id"
    )
    return ids_df.crossJoin(F.broadcast(template_df))


def test_in_place_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path / "sales"))
    events(spark, STORED_ROW_COUNT).select(*EVENT_COLUMNS).coalesce(1).write.parquet(
        table.path
    )
    changes_df = events(spark, 10, "UPDATE", 2, quantity=2).select(*EVENT_COLUMNS)
    assert (
        count_shuffled_rows(
            spark, lambda: table.merge(changes_df, "transaction_id", is_void)
        )
        < 100
    )
    assert collect_rows(table.read().selectExpr("count(*)", "sum(quantity)")) == [
        (STORED_ROW_COUNT, STORED_ROW_COUNT + 10)
    ]


def test_state_merge_shuffles_batch_once(spark, tmp_path):
    job = StateJob(spark, str(tmp_path))
    sales_df = events(spark, STORED_ROW_COUNT)
    assert (
        STORED_ROW_COUNT
        <= count_shuffled_rows(spark, lambda: job.process(sales_df, "stream", 0))
        < STORED_ROW_COUNT + 100
    )
    assert current_sales(job.tables.snapshot()).count() == STORED_ROW_COUNT


def test_batch_writes_one_file_per_id_range(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = StateJob(session, str(tmp_path), ids_per_range=10)
    job.process(events(session, 400), "stream", 0)
    assert len(list(tmp_path.rglob("part-*.parquet"))) == 40


def test_large_batch_lookup_does_not_shuffle_state(spark, tmp_path):
    job = ChangeFeedJob(spark, str(tmp_path))
    job.bootstrap(events(spark, STORED_ROW_COUNT))
    large_batch = Batch(
        events(spark, 10, "DELETE", 2), {"raw_events": 3_000_000, "id_ranges": [0]}
    )
    with job.tables.transaction() as txn:
        existing_df = job.held_rows(txn, large_batch)
        assert count_shuffled_rows(spark, existing_df.collect) < 100
        assert sorted(collect_rows(existing_df, "transaction_id")) == [
            (f"T{n}",) for n in range(10)
        ]


def test_state_read_shuffles_only_changed_transactions(spark, tmp_path):
    job = StateJob(spark, str(tmp_path))
    job.bootstrap(events(spark, 5))
    job.process(events(spark, STORED_ROW_COUNT), "stream", 0)
    job.process(events(spark, 10, "UPDATE", 2, quantity=2), "stream", 1)
    job.process(events(spark, 2, "DELETE", 3), "stream", 2)
    totals_df = current_sales(job.tables.snapshot()).selectExpr(
        "count(*)", "sum(quantity)"
    )
    assert count_shuffled_rows(spark, totals_df.collect) < 100
    assert collect_rows(totals_df) == [(STORED_ROW_COUNT - 2, STORED_ROW_COUNT + 6)]
