"""Tests for atomic table transactions, partitioning and scratch storage."""

import random
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.building import create_dataframe
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tillflow.operators import partitions
from tillflow.storage.commits import TableDefinition, read_latest_commit
from tillflow.storage.scratch import (
    materialize,
    create_scratch_folder,
    temporary_scratch,
)
from tillflow.storage.warehouse import TableExistsError, Warehouse
from tillflow.streaming.upkeep import find_expired_paths

COLUMNS = {"id": "string", "value": "int"}
ITEMS = {"items": TableDefinition(COLUMNS, partition_by="value")}
ZERO_RETENTION = timedelta(0)


@pytest.fixture
def tables(spark, tmp_path):
    return Warehouse(spark, str(tmp_path), ITEMS)


@pytest.fixture
def items(spark):
    return lambda *rows: create_dataframe(spark, rows, **COLUMNS)


def publish(tables, df):
    with tables.transaction() as txn:
        txn.replace("items", df)
    return tables.snapshot()


def test_declared_table_starts_empty_and_unknown_table_raises(tables):
    assert collect_rows(tables.read("items")) == []
    with pytest.raises(LookupError, match="no table 'other'"):
        tables.read("other")


def test_failed_transaction_is_not_visible_to_readers(tables, items):
    publish(tables, items(("a", 1)))
    with pytest.raises(RuntimeError, match="halfway"), tables.transaction() as txn:
        txn.replace("items", items(("b", 2)))
        txn.marks["done"] = True
        assert collect_rows(txn.read("items")) == [("b", 2)]
        assert collect_rows(tables.read("items")) == [("a", 1)]
        raise RuntimeError("halfway")
    assert collect_rows(tables.read("items")) == [("a", 1)]
    assert tables.snapshot().marks == {}
    assert len(find_expired_paths(tables.folder, ZERO_RETENTION)) == 1


def test_old_snapshot_stays_readable_during_retention_period(
    tables, items, monkeypatch
):
    old_snapshot_df = publish(tables, items(("a", 1))).read("items")
    publish(tables, items())
    for i in range(120):
        with tables.transaction() as txn:
            txn.marks["number"] = i
    assert collect_rows(old_snapshot_df) == [("a", 1)]
    assert collect_rows(tables.read("items")) == [] == find_expired_paths(tables.folder)
    expires_at = time.time() + tables.retention.total_seconds()
    monkeypatch.setattr(
        "tillflow.storage.warehouse.time", SimpleNamespace(time=lambda: expires_at)
    )
    publish(tables, items(("b", 2)))
    assert len(tables.folder.names("items")) == 1


def test_create_raises_for_existing_empty_table(tables, items):
    publish(tables, items())
    with pytest.raises(TableExistsError), tables.transaction() as txn:
        txn.create("items", items(("a", 1)))


def test_second_concurrent_commit_fails(spark, tables, items):
    with pytest.raises(FileExistsError), tables.transaction() as txn:
        txn.replace("items", items(("slow", 1)))
        publish(Warehouse(spark, tables.folder.path, ITEMS), items(("quick", 2)))
    assert collect_rows(tables.read("items")) == [("quick", 2)]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(
    spark, tables, items
):
    publish(tables, items(("a", 1)))
    evolved_definitions = {"items": TableDefinition(COLUMNS | {"note": "string"})}
    with Warehouse(spark, tables.folder.path, evolved_definitions).transaction() as txn:
        txn.append("items", items(("b", 2)).withColumn("note", F.lit("new")))
    assert_same_rows(tables.read("items"), [("a", 1, None), ("b", 2, "new")])
    with pytest.raises(ValueError, match="stored as int"):
        Warehouse(
            spark, tables.folder.path, {"items": TableDefinition({"value": "string"})}
        ).snapshot()


def test_rewrite_sees_earlier_replace_in_same_transaction(tables, items):
    with tables.transaction() as txn:
        txn.append("items", items(("a", 1)))
        txn.append("items", items(("b", 3)))
    with tables.transaction() as txn:
        txn.replace("items", items(("c", 3)))
        txn.rewrite("items", lambda df: df.withColumn("id", F.upper("id")), [3])
    assert collect_rows(tables.read("items")) == [("C", 3)]


def test_partition_rewrites_match_reference_dict(tables, items):
    rng, expected = random.Random(3), {99: "never touched"}
    publish(tables, items(("never touched", 99)))
    initial_folders = read_latest_commit(tables.folder).folders()
    for step in map(str, range(8)):
        partition_values = rng.sample([None, *range(-2, 5)], 5)
        expected = {
            key: name for key, name in expected.items() if key not in partition_values
        }
        expected |= dict.fromkeys(partition_values[:3], step)
        updated_df = items(*((step, key) for key in partition_values[:3]))
        with tables.transaction() as txn:
            txn.rewrite(
                "items", lambda df, updated_df=updated_df: updated_df, partition_values
            )
        assert_same_rows(tables.read("items").select("value", "id"), expected.items())
    assert initial_folders <= read_latest_commit(tables.folder).folders()


def test_run_cleans_up_only_its_own_expired_files(spark, tables, items):
    publish(tables, items(("earlier run", 0)))
    (previous_run_folder,) = read_latest_commit(tables.folder).folders()
    current_run = Warehouse(spark, tables.folder.path, ITEMS, retention=ZERO_RETENTION)
    publish(current_run, items(("a", 1)))
    publish(current_run, items(("a", 2)))
    assert tables.folder.names("_commits") == ["000000000001.json", "000000000003.json"]
    expired_paths = ["_commits/000000000001.json", previous_run_folder]
    assert find_expired_paths(tables.folder, ZERO_RETENTION) == [
        tables.folder / name for name in expired_paths
    ]


@pytest.mark.parametrize(
    ("limit", "join"), [(6, "BroadcastHashJoin"), (5, "SortMergeJoin")]
)
def test_keys_are_broadcast_only_within_threshold(items, monkeypatch, limit, join):
    monkeypatch.setattr(partitions, "BROADCAST_KEYS", limit)
    stored_df = items(("", 0), *((f"T{n}", n) for n in range(1, 8)))
    changes_df = items(("T3", 0), ("T3", 0), ("T5", 0), ("", 0), ("T9", 0), (None, 0))
    matched_df = partitions.prefilter_by_keys(stored_df, changes_df.select("id"), 6)
    assert join in get_physical_plan(matched_df)
    assert_same_rows(matched_df, [("", 0), ("T3", 3), ("T5", 5)])


def test_id_range_handles_any_id_and_bounds_partition_count(items):
    ranges = {
        "T0": 0,
        "T0019": 1,
        "20": 2,
        "T655210": 0,
        "9" * 30: None,
        "a1b2": None,
        "": None,
    }
    ids_df = items(*ranges.items(), (None, None))
    assert_same_rows(ids_df.select("id", partitions.id_range("id", 10)), ids_df)


def test_scratch_data_is_written_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in name for name in files
    )
    with create_scratch_folder(spark, "trial") as folder:
        Path(folder.path).mkdir()
    assert not Path(folder.path).exists()


def test_temporary_scratch_removes_only_files_created_in_its_scope(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)

    outer_file = write_scratch_file()
    with temporary_scratch(spark):
        inner_file = write_scratch_file()
        assert inner_file.exists()
    assert (
        outer_file.exists(),
        inner_file.exists(),
        write_scratch_file().exists(),
    ) == (True, False, True)


def test_failed_transaction_cleans_up_scratch_data(tables, items):
    with pytest.raises(RuntimeError, match="halfway"), tables.transaction() as txn:
        scratch_file = Path(
            urlparse(txn.materialized(items(("a", 1))).inputFiles()[0]).path
        )
        assert scratch_file.exists()
        raise RuntimeError("halfway")
    assert not scratch_file.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        create_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "trial")
