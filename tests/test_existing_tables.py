"""Tests for in-place updates to tables that consumers read without this library."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.building import batch, event, feed, create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tillflow.functions.events import is_void
from tillflow.schema import EVENT_COLUMNS, METRICS_COLUMNS
from tillflow.sinks import tables
from tillflow.sinks.tables import ParquetTable, open_mutable_table
from tillflow.streaming.existing import TABLE_TOTALS, ExistingTablesJob


def sales(spark, *events):
    return feed(spark, events).select(*EVENT_COLUMNS)


def test_merge_rewrites_only_files_with_matching_keys_and_preserves_partitions(
    spark, tmp_path
):
    table = ParquetTable(spark, str(tmp_path / "sales"))
    existing_rows = [
        event("T1", store_id="a b:c"),
        event("T2", store_id="a b:c"),
        event("T3"),
    ]
    sales(spark, *existing_rows).coalesce(1).write.parquet(
        table.path, partitionBy="store_id"
    )
    (untouched_file,) = Path(table.path).glob("store_id=north/*.parquet")
    changes = event("T1", quantity=5), event("T4", store_id=None), event("T5", "DELETE")
    for _ in range(2):
        table.merge(sales(spark, *changes), "transaction_id", is_void)
    expected = [
        ("T1", "north", 5),
        ("T2", "a b:c", 1),
        ("T3", "north", 1),
        ("T4", None, 1),
    ]
    assert_same_rows(
        table.read().select("transaction_id", "store_id", "quantity"), expected
    )
    assert untouched_file.exists()
    assert len(list(Path(table.path).rglob("part-*.superseded"))) == 1


@pytest.mark.parametrize("failing_step", ["publish", "retire"])
def test_restart_recovers_from_failure_during_file_swap(
    spark, tmp_path, monkeypatch, failing_step
):
    state, metrics = (
        ParquetTable(spark, str(tmp_path / name)) for name in ("sales", "metrics")
    )
    sales(spark, event("T1"), event("T2"), event("T3")).coalesce(1).write.parquet(
        state.path
    )
    create_dataframe(spark, [], **METRICS_COLUMNS).write.parquet(metrics.path)
    events = batch(
        spark, [event("T1", "UPDATE", 2, quantity=5), event("T2", "DELETE", 2)]
    )

    def run_job():
        job = ExistingTablesJob(
            spark, str(tmp_path / "own"), sales=state, metrics=metrics
        )
        job.process(events, "stream", 0)
        return job

    def fail(*args):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(tables, failing_step, fail)
        run_job()
    for _ in range(2):
        assert collect_rows(run_job().tables.read(TABLE_TOTALS)) == [
            (0, 2, 6, 1, 2, 6, 24.0)
        ]
    assert sorted(pq.read_table(state.path)["event_id"].to_pylist()) == ["T1-2", "T3-1"]
    assert pq.read_table(metrics.path).column_names == list(METRICS_COLUMNS)


def test_format_with_native_merge_generates_parsable_sql(spark, monkeypatch):
    parser = spark._jsparkSession.sessionState().sqlParser()
    parsed_plans = []

    def parse_sql(statement, **dataframes):
        sql = statement.format(**{name: name for name in dataframes})
        parsed_plans.append(parser.parsePlan(sql).toString())

    changes_df = sales(spark, event("T1"))
    monkeypatch.setattr(spark, "sql", parse_sql)
    table = open_mutable_table(spark, "/lake/{sales}", "lakeformat")
    table.merge(changes_df, "transaction_id", is_void)
    table.replace(changes_df)
    merge_plan, overwrite_plan = parsed_plans
    assert all(
        action in merge_plan
        for action in ("deleteaction", "updateaction", "insertaction")
    )
    assert (
        "[lakeformat, /lake/{sales}]" in merge_plan and "InsertInto" in overwrite_plan
    )
