"""Tests for sales job merges, restart recovery and table maintenance."""

import os
import random
import re
import threading
import time
from dataclasses import replace
from datetime import UTC, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import (
    at,
    make_edge_case_feed,
    batch,
    event,
    feed,
    create_dataframe,
    payload,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tillflow.operators.merge import HIGHEST_SEQUENCE_WINS, LAST_BATCH_WINS
from tillflow.plans.streams.sales_job import simulate_restart
from tillflow.profiles import load_profile
from tillflow.schema import FILE_LINE_COLUMNS
from tillflow.sinks.files import write_event_files
from tillflow.storage.warehouse import TableExistsError
from tillflow.streaming import job as frame_of_jobs
from tillflow.streaming.metrics import (
    RollingSalesJob,
    WindowMetricsJob,
    current_metrics,
    metrics_rows,
)
from tillflow.streaming.replay import replay_files
from tillflow.streaming.sales import PROGRESS, QUARANTINE, SalesJob, run_sales_job
from tillflow.streaming.state import STATE, StateJob, current_sales


def assert_tables_match_reference(tables, rows, window=timedelta(minutes=5)):
    sales = brute_force.live(rows)
    assert_same_rows(current_sales(tables), brute_force.fields(sales))
    assert_same_rows(current_metrics(tables), brute_force.metrics(sales, window))


def get_current_quantities(job):
    return dict(
        collect_rows(current_sales(job.tables.snapshot()), "transaction_id", "quantity")
    )


def write_landing_file(profile, name, *lines):
    """Atomically write a file to the landing folder."""
    folder = Path(profile.source.path)
    folder.mkdir(exist_ok=True)
    (folder / f".{name}").write_text("\n".join(lines))
    (folder / f".{name}").rename(folder / name)


@pytest.mark.parametrize("ids_per_range", [20, 1_000], ids=["many ranges", "one range"])
def test_tables_match_full_recompute_after_each_batch(spark, tmp_path, ids_per_range):
    rows = make_edge_case_feed(31)
    random.Random(ids_per_range).shuffle(rows)
    job = WindowMetricsJob(spark, str(tmp_path), ids_per_range=ids_per_range)
    for batch_id, (start, end) in enumerate(
        [(0, 90), (60, 250), (60, 250), (250, 400)]
    ):
        job.process_decoded(batch(spark, rows[start:end]), "stream", batch_id)
        assert_tables_match_reference(job.tables.snapshot(), rows[:end])
        assert metrics_rows(job.tables.snapshot()) == job.tables.read("metrics").count()


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (HIGHEST_SEQUENCE_WINS, {"corrected": 5}),
        (LAST_BATCH_WINS, {"corrected": 1, "voided": 1}),
    ],
)
def test_only_highest_sequence_mode_ignores_stale_events(
    spark, tmp_path, mode, expected
):
    job = StateJob(spark, str(tmp_path), merge_mode=mode)
    newer_events = [
        event("corrected", "UPDATE", 2, quantity=5),
        event("voided", "DELETE", 2),
        event("gone"),
    ]
    late_events = [event("corrected"), event("voided"), event("gone", "DELETE", 2)]
    job.process(batch(spark, newer_events), "stream", 0)
    for batch_id in (1, 2):
        job.process(batch(spark, late_events, first_no=10), "stream", batch_id)
        assert get_current_quantities(job) == expected


def test_batch_writes_only_changed_rows_and_metric_partitions(spark, tmp_path):
    job = WindowMetricsJob(spark, str(tmp_path))
    job.bootstrap(
        batch(spark, [event(f"T{n}", event_ts=at(weeks=n)) for n in range(10)])
    )
    before = job.tables.snapshot()
    changes = [event("T3", "UPDATE", 2, event_ts=at(weeks=4)), event("T7", quantity=9)]
    job.process(batch(spark, changes, first_no=100), "stream", 0)
    after = job.tables.snapshot()
    state_df, metrics_df = (
        after.read_parts(name, sorted(set(after.parts(name)) - set(before.parts(name))))
        for name in (STATE, "metrics")
    )
    assert collect_rows(state_df, "event_id", "held.op_seq") == [("T3-2", 1)]
    assert collect_rows(metrics_df, "window_start", "transaction_count") == [
        (at(weeks=4), 2)
    ]
    assert after.read("metrics").count() == 9


def test_state_lookup_prunes_partitions_and_columns(spark, tmp_path):
    job = SalesJob(spark, str(tmp_path), ids_per_range=10)
    job.bootstrap(batch(spark, [event(f"T{n}") for n in (*range(100), 500_000)]))
    restarted_job = SalesJob(spark, str(tmp_path))
    plans = []

    def spy_merge(txn, matched_df):
        plans.append((matched_df.inputFiles(), get_physical_plan(matched_df)))
        return SalesJob.merge(restarted_job, txn, matched_df)

    restarted_job.merge = spy_merge
    delete_events = [event(f"T{n}", "DELETE", 2) for n in (3, 95, 99, 101, 400_000)]
    restarted_job.process(batch(spark, delete_events, first_no=200), "stream", 0)
    ((files, plan),) = plans
    assert {re.search(r"id_range=(\d+)", file)[1] for file in files} == {"0", "9"}
    (read_schema,) = re.findall("ReadSchema: .*", plan)
    assert not re.search(
        "event_id|product_id|payment_type|arrived_at|held", read_schema
    )
    assert len(get_current_quantities(restarted_job)) == 98


def test_batch_triggers_at_most_ten_spark_jobs(spark, tmp_path):
    job = SalesJob(spark, str(tmp_path))
    sc = spark.sparkContext
    job.bootstrap(batch(spark, [event("T1")]))
    sc.setJobGroup("one batch", "")
    try:
        job.process_decoded(
            batch(spark, [event("T1", "UPDATE", 2), event(None)]), "stream", 0
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("one batch")) <= 10


def test_process_history_applies_out_of_order_batches(spark, tmp_path):
    job = SalesJob(spark, str(tmp_path))
    events = {
        batch_no: event(f"T{batch_no}", batch_no=batch_no) for batch_no in (5, 3, 4, 6)
    }
    for batch_numbers in ([5], [3], [3, 4, 5, 6]):
        job.process_history(feed(spark, map(events.get, batch_numbers)))
    assert sorted(get_current_quantities(job)) == ["T3", "T4", "T5", "T6"]
    assert sorted(collect_rows(job.tables.read(PROGRESS), "batch_no")) == [
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_compaction_leaves_one_part_per_range_and_one_row_per_transaction(
    spark, tmp_path
):
    job = SalesJob(spark, str(tmp_path), ids_per_range=10)
    job.bootstrap(batch(spark, [event("T1"), event("T2"), event("T50")]))
    untouched_parts = job.tables.snapshot().parts(STATE, [5])
    changes = [event("T1", "UPDATE", 2, quantity=7), event("T2", "DELETE", 2)]
    job.process(batch(spark, changes, first_no=10), "stream", 0)
    job.compact()
    tables = job.tables.snapshot()
    assert (len(tables.parts(STATE)), tables.read(STATE).count()) == (2, 3)
    assert tables.parts(STATE, [5]) == untouched_parts
    job.process(batch(spark, [event("T1"), event("T2")], first_no=20), "stream", 1)
    assert get_current_quantities(job) == {"T1": 7, "T50": 1}


def test_empty_and_replayed_batches_commit_nothing(spark, tmp_path):
    job = SalesJob(spark, str(tmp_path))
    events_df = batch(spark, [event("T1"), event(None)])
    job.process(events_df, "stream", 0)
    job.process(events_df, "stream", 0)
    job.process(batch(spark, []), "stream", 1)
    tables = job.tables.snapshot()
    assert (
        tables.version
        == tables.read(QUARANTINE).count()
        == tables.read(PROGRESS).count()
        == 1
    )


def test_failed_batch_is_not_committed_and_can_be_retried(spark, tmp_path, monkeypatch):
    def raise_executor_lost(*args):
        raise OSError("executor lost")

    rows = make_edge_case_feed(32, per_batch=20)
    job = SalesJob(spark, str(tmp_path))
    job.process(batch(spark, rows[:40]), "stream", 0)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="executor lost"):
        patch.setattr(job, "book", raise_executor_lost)
        job.process(batch(spark, rows[40:]), "stream", 1)
    assert_tables_match_reference(job.tables.snapshot(), rows[:40])
    SalesJob(spark, str(tmp_path)).process(batch(spark, rows[40:]), "stream", 1)
    assert_tables_match_reference(job.tables.snapshot(), rows)


@pytest.mark.parametrize("failing_batch", [0, 1])
def test_restart_after_commit_applies_batches_exactly_once(
    spark, tmp_path, caplog, failing_batch
):
    rows = make_edge_case_feed(33, per_batch=30)[:60]
    with caplog.at_level("INFO", "tillflow"):
        tables = simulate_restart(feed(spark, rows), str(tmp_path), failing_batch)
    replay_logs = [
        message for message in caplog.messages if "applied before" in message
    ]
    assert replay_logs == [f"batch {failing_batch} was applied before"]
    assert_tables_match_reference(tables, rows)
    assert_same_rows(
        tables.read(PROGRESS).select("batch_no", "raw_events"), [(0, 30), (1, 30)]
    )


def test_ingests_one_file_per_batch_and_checkpoint_reset_adds_no_sales(spark, tmp_path):
    profile = load_profile("local-files", str(tmp_path))
    job = SalesJob.for_profile(spark, profile)
    # The malformed line is synthetic test data.
    write_landing_file(
        profile,
        "1.jsonl",
        payload(event("T1", quantity=2)),
        "oops",
        payload(event("T1")),
    )
    run_sales_job(spark, profile, drain=True)
    write_landing_file(profile, "2.jsonl", "", "  ")
    write_landing_file(profile, "3.txt", payload(event("T2", "DELETE", 2)))
    run_sales_job(spark, profile, drain=True)
    columns = ["raw_events", "skipped_rows", "upserted", "voided", "metrics_rows"]
    assert_same_rows(
        job.tables.read(PROGRESS).select(columns), [(3, 1, 1, 0, 1), (1, 0, 0, 1, 1)]
    )
    quarantined = collect_rows(job.tables.read(QUARANTINE), "payload", "missing_fields")
    assert quarantined == [(b"oops", "transaction_id,op,op_seq,event_ts")]

    run_sales_job(
        spark, replace(profile, checkpoint_path=str(tmp_path / "anew")), drain=True
    )
    assert job.tables.read(PROGRESS).count() == 4
    assert collect_rows(current_metrics(job.tables.snapshot()), "total_units") == [(2,)]


def test_ingests_late_file_with_old_modification_time(spark, tmp_path):
    profile = load_profile("local-files", str(tmp_path))
    write_landing_file(profile, "today.jsonl", payload(event("T1")))
    run_sales_job(spark, profile, drain=True)
    write_landing_file(profile, "from-an-offline-store.jsonl", payload(event("T2")))
    last_month = time.time() - timedelta(days=30).total_seconds()
    os.utime(
        Path(profile.source.path, "from-an-offline-store.jsonl"),
        (last_month, last_month),
    )
    run_sales_job(spark, profile, drain=True)
    assert get_current_quantities(SalesJob.for_profile(spark, profile)) == {
        "T1": 1,
        "T2": 1,
    }


def test_replay_reads_one_file_per_trigger_regardless_of_file_count(spark, tmp_path):
    lines = [
        (f"{n:02d}.jsonl", 1, payload(event("T1", quantity=n))) for n in range(1, 14)
    ]
    archived_df = create_dataframe(spark, lines, **FILE_LINE_COLUMNS)
    tables = replay_files(load_profile("local-files", str(tmp_path)), archived_df)
    progress_df = tables.read(PROGRESS).select("batch_no", "raw_events")
    assert_same_rows(progress_df, [(batch_no, 1) for batch_no in range(13)])
    assert collect_rows(current_sales(tables), "quantity") == [(1,)]


def test_replay_reads_all_chunks_of_large_file_in_one_trigger(spark, tmp_path):
    lengths = {"a.jsonl": 3, "b.jsonl": 3, "c.jsonl": 1, "d.jsonl": 2}
    positions = [
        (name, 1 + n * 5_000_000) for name in lengths for n in range(lengths[name])
    ]
    lines = [
        (*position, payload(event("T1", quantity=n)))
        for n, position in enumerate(positions)
    ]
    archived_df = create_dataframe(spark, reversed(lines), **FILE_LINE_COLUMNS)
    tables = replay_files(load_profile("local-files", str(tmp_path)), archived_df)
    progress_df = tables.read(PROGRESS).select("batch_no", "raw_events")
    assert_same_rows(progress_df, list(enumerate(lengths.values())))
    assert collect_rows(current_sales(tables), "quantity") == [(0,)]


def test_resumed_stream_ingests_republished_files(spark, tmp_path):
    profile = replace(load_profile("local-files", str(tmp_path)), compact_every=2)
    for events in ([event("T1")], [event("T1"), event("T2")]):
        write_event_files(feed(spark, events), profile.source.path)
        run_sales_job(spark, profile, drain=True)
    job = SalesJob.for_profile(spark, profile)
    assert get_current_quantities(job) == {"T1": 1, "T2": 1}
    assert len(list(Path(profile.source.path).rglob("events-*"))) == 1
    assert len(job.tables.snapshot().parts(PROGRESS)) == 1


def test_running_job_ingests_new_files_on_trigger(spark, tmp_path):
    profile = load_profile("local-files", str(tmp_path))
    committed = threading.Event()
    job = SalesJob.for_profile(spark, profile)
    interval = timedelta(seconds=1)
    query = job.start(
        profile.source, profile.checkpoint_path, interval, lambda _: committed.set()
    )
    try:
        write_landing_file(profile, "1.jsonl", payload(event("T1")))
        assert committed.wait(timeout=120) and query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    assert get_current_quantities(job) == {"T1": 1}


def test_long_history_is_partitioned_by_batch_and_resumable(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frame_of_jobs, "FEW_BATCHES", 2)
    rows = make_edge_case_feed(34, per_batch=20)
    job = SalesJob(spark, str(tmp_path))
    job.process_history(feed(spark, rows[:20]))
    job.process_history(feed(spark, rows[:60]))
    assert_tables_match_reference(job.tables.snapshot(), rows[:60])
    assert_same_rows(job.tables.read(PROGRESS).select("batch_no"), [(0,), (1,), (3,)])


def test_changing_window_duration_recomputes_all_metrics(spark, tmp_path):
    rows = make_edge_case_feed(35)
    hour = timedelta(hours=1)
    WindowMetricsJob(spark, str(tmp_path)).bootstrap(batch(spark, rows[:390]))
    job = WindowMetricsJob(spark, str(tmp_path), window=hour)
    job.process(batch(spark, rows[390:]), "stream", 0)
    assert_tables_match_reference(job.tables.snapshot(), rows, hour)
    assert job.recompute() == len(brute_force.metrics(brute_force.live(rows), hour))


def test_changing_slide_duration_recomputes_rolling_metrics(spark, tmp_path):
    RollingSalesJob(spark, str(tmp_path)).bootstrap(batch(spark, [event("T1")]))
    job = RollingSalesJob(spark, str(tmp_path), slide=timedelta(minutes=30))
    job.process(batch(spark, [event("T2")], first_no=2), "stream", 0)
    windows_df = current_metrics(job.tables.snapshot()).select(
        "window_start", "transaction_count"
    )
    assert_same_rows(windows_df, [(at(minutes=-30), 2), (at(), 2)])


def test_bootstrap_and_adopt_raise_if_state_exists(spark, tmp_path):
    job = StateJob(spark, str(tmp_path))
    job.bootstrap(batch(spark, [event("T1", "DELETE")]))
    with pytest.raises(TableExistsError):
        job.bootstrap(batch(spark, [event("T2")]))
    with pytest.raises(TableExistsError):
        job.adopt(feed(spark, [event("T2")]))
    assert get_current_quantities(job) == {}


def test_stale_event_is_applied_only_after_tombstone_expires(spark, tmp_path):
    job = StateJob(spark, str(tmp_path))
    voids = [event("old", "DELETE", 2), event("recent", "DELETE", 2, arrived_at=at(60))]
    job.bootstrap(batch(spark, [*voids, event("live")]))
    assert job.drop_tombstones(F.lit(at(60).replace(tzinfo=UTC))) == 1
    job.process(batch(spark, [event("old"), event("recent")], first_no=10), "stream", 0)
    assert get_current_quantities(job) == {"live": 1, "old": 1}


def test_quarantine_replay_is_idempotent(spark, tmp_path):
    job = SalesJob(spark, str(tmp_path))
    repairable = event("T1", "UPDATE", 2, event_ts=None, quantity=6)
    job.bootstrap(batch(spark, [event("T1"), repairable, event("T2", "UPDATE", None)]))
    assert [job.replay_quarantine().count() for _ in range(2)] == [1, 0]
    assert collect_rows(current_metrics(job.tables.snapshot()), "total_units") == [(6,)]
    assert collect_rows(job.tables.read(QUARANTINE), "transaction_id") == [("T2",)]


def test_repaired_event_does_not_overwrite_newer_event_in_last_batch_mode(
    spark, tmp_path
):
    job = SalesJob(spark, str(tmp_path), merge_mode=LAST_BATCH_WINS)
    job.bootstrap(
        batch(spark, [event("T1", event_ts=None), event("T1", "UPDATE", 2, quantity=6)])
    )
    job.replay_quarantine()
    assert get_current_quantities(job) == {"T1": 6}
