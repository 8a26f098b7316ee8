"""Tests for profile loading and CLI commands."""

import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.building import at, event, received, write_tables
from tests.comparing import collect_rows
from tillflow import cli
from tillflow.operators.merge import LAST_BATCH_WINS
from tillflow.plans.catalog import sql_definition
from tillflow.profiles import load_profile
from tillflow.sources.topic import KafkaSource
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.metrics import current_metrics
from tillflow.streaming.sales import SalesJob

CUSTOM_PROFILE = """
[own]
source = { kind = "files", path = "hdfs://lake/landing", files_per_trigger = 50 }
tables_path = "tables"
checkpoint_path = "/checkpoints/own"
"""


def load_custom_profile(tmp_path, extra_settings):
    (tmp_path / "profiles.toml").write_text(CUSTOM_PROFILE + extra_settings)
    return load_profile("own", "/data", str(tmp_path / "profiles.toml"))


def test_packaged_profiles_share_tables_but_not_checkpoints():
    local = load_profile("local-files", "/data")
    production = load_profile("production", "/data")
    assert local.tables_path == production.tables_path == "/data/tables"
    assert local.checkpoint_path != production.checkpoint_path
    assert (local.trigger_interval.seconds, production.trigger_interval.seconds) == (
        10,
        30,
    )
    assert isinstance(production.source, KafkaSource)


def test_custom_profile_overrides_window_merge_mode_and_schema(tmp_path):
    overrides = 'window = "1 hour"\nmerge_mode = "last_batch_wins"\nadded_fields = { lane_no = "int" }'
    profile = load_custom_profile(tmp_path, overrides)
    assert profile.source.path == "hdfs://lake/landing"
    assert profile.checkpoint_path == "/checkpoints/own"
    assert (profile.window, profile.merge_mode) == (timedelta(hours=1), LAST_BATCH_WINS)
    assert list(profile.columns)[-2:] == ["payment_type", "lane_no"]


@pytest.mark.parametrize(
    ("setting", "message"),
    [
        ('window = "1 month"', "no positive number"),
        ('window = "0 minutes"', "no positive number"),
        ('merge_mode = "random"', "unknown merge mode"),
        ('windows = "1 hour"', "unknown settings: windows"),
    ],
)
def test_invalid_profile_is_rejected(tmp_path, setting, message):
    with pytest.raises(ValueError, match=message):
        load_custom_profile(tmp_path, setting)


@pytest.mark.parametrize(
    ("right", "misspelt", "message"),
    [
        ("tables_path", "table_path", "lacks 'tables_path'"),
        ("files_per", "file_per", "file_per"),
    ],
)
def test_misspelt_setting_is_reported_in_error(tmp_path, right, misspelt, message):
    (tmp_path / "profiles.toml").write_text(CUSTOM_PROFILE.replace(right, misspelt))
    with pytest.raises(ValueError, match=message):
        load_profile("own", "/data", str(tmp_path / "profiles.toml"))


def test_unknown_profile_is_rejected_before_spark_starts(capsys, monkeypatch):
    monkeypatch.delattr(cli, "build_session")
    with pytest.raises(SystemExit):
        cli.main(["stream", "--profile", "staging", "--root", "/data"])
    assert "unknown profile 'staging'" in capsys.readouterr().err


@pytest.fixture
def run(spark, tmp_path, monkeypatch, capsys):
    """Run a CLI command and return its stdout. ``@`` expands to a directory with a small feed."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    events = [
        event("T1"),
        event("T1", "UPDATE", 2, quantity=3),
        event("T2", "DELETE", 2),
        event("T3", op_seq=None, quantity=10),
    ]
    write_tables(tmp_path, till_events=received(events))

    def run_command(command_line):
        cli.main([arg.replace("@", str(tmp_path)) for arg in command_line.split()])
        return capsys.readouterr().out

    return run_command


def test_published_files_can_be_streamed_and_reported_on(run):
    run("publish --data @ --to @/landing")
    run("stream --root @ --drain")
    assert "|north   |12.0 " in run("show --tables @/tables metrics")
    assert "$12.00" in run("report --input @/landing --output @/report")


def test_tables_can_be_bootstrapped_and_maintained(run):
    run("bootstrap --root @ --data @")
    run("replay-quarantine --root @")
    assert (
        run("expire-tombstones --root @ --retention 1day") == "1 tombstones dropped\n"
    )
    assert run("recompute --root @") == "1 metrics rows\n"
    assert "|north   |52.0 " in run("show --tables @/tables metrics")
    run("compact --root @")
    assert run("unused --tables @/tables") == ""
    time.sleep(1)
    assert "/tables/state/write=" in run("unused --tables @/tables --retention 1second")


def test_exported_sales_can_be_adopted_by_another_job(spark, tmp_path, run):
    run("bootstrap --root @ --data @")
    run("export sales --root @ --to @/sales --format orc")
    run("adopt --root @/other --state @/sales --format orc")
    run("export metrics --root @/other --to @/metrics")
    exported_df = spark.read.parquet(str(tmp_path / "metrics"))
    assert collect_rows(exported_df) == [(at(), at(300), "north", 12.0, 3, 1)]


@pytest.mark.parametrize(
    ("table", "message"),
    [("till_events", "transaction_id 'T1'"), ("stores", "lacks event_id")],
)
def test_adopt_rejects_duplicate_keys_and_missing_columns(run, table, message):
    with pytest.raises(ValueError, match=message):
        run(f"adopt --root @ --state @/{table}.parquet")


def test_verify_fails_on_corrupt_metrics_until_recomputed(spark, tmp_path, run):
    run("bootstrap --root @ --data @")
    tables = SalesJob(spark, str(tmp_path / "tables")).tables
    with tables.transaction() as txn:
        txn.rewrite("metrics", lambda df: df.withColumn("total_revenue", F.lit(12.01)))
    with pytest.raises(SystemExit, match="1 windows differ"):
        run("verify --root @")
    run("recompute --root @")
    assert run("verify --root @") == "the metrics agree with the state\n"


def test_command_cleans_up_scratch_directory(spark, run):
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("tillflow/*"))
    assert "|2         |T1            |UPDATE|" in run("history T1 --data @")
    assert set(scratch_dir.glob("tillflow/*")) == paths_before


def test_tables_option_requires_query_that_writes_tables(run):
    run("query quarantine_bad_events --data @ --tables @/split")
    assert "T3-None" in run("show --tables @/split quarantine")
    with pytest.raises(SystemExit, match="writes no tables"):
        run("query event_counts_by_op --data @ --tables @/counts")


def test_queries_backfills_and_auxiliary_jobs_write_to_given_paths(
    spark, tmp_path, run
):
    run("query event_counts_by_op --data @ --output @/counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 3
    run("backfill --data @ --tables @/daily 2026-03-01 2026-03-02")
    assert "|north   |12.0 " in run("show --tables @/daily metrics_by_day")
    (tmp_path / "received").mkdir()
    (tmp_path / "received" / "0.parquet").hardlink_to(tmp_path / "till_events.parquet")
    run("side-job archive --feed @/received --root @ --drain")
    run("side-job running-totals --feed @/received --root @ --drain")
    totals_df = Warehouse(spark, str(tmp_path / "running-totals" / "tables")).read(
        "running_totals"
    )
    assert collect_rows(totals_df) == [(0, "north", 12.0, 3, 1)]


@pytest.mark.parametrize("job", cli.AUXILIARY_JOBS)
def test_auxiliary_job_starts_before_feed_exists(tmp_path, run, job):
    run(f"side-job {job} --feed @/received --root @ --data @ --drain")
    assert (tmp_path / job / "checkpoint" / "metadata").exists()
