"""Tests for the tables written by batch and auxiliary streaming jobs, including on reruns."""

from datetime import date

from tests.building import at, batch, event, feed, payload
from tests.comparing import assert_same_rows, collect_rows
from tillflow.plans.audits.sources import reconcile_files_and_topic
from tillflow.plans.ingest.quarantine import quarantine_bad_events
from tillflow.plans.ingest.reading import compact_records, compact_topic_by_key
from tillflow.plans.sales.report import write_sales_report
from tillflow.plans.state.metrics_upkeep import MetricsByDay
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed
from tillflow.streaming import activity, arrivals, outputs, voids


def test_rerun_overwrites_all_report_sections(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    report_dir = str(tmp_path / "report")
    landing_dir.mkdir()
    (landing_dir / "a.jsonl").write_text(payload(event("T1", quantity=2)))
    write_sales_report(spark, str(landing_dir), report_dir)
    new_events = [
        event("T1", "UPDATE", 2, quantity=300, event_ts=at(400)),
        event("T2"),
        event("T3", "DELETE", 2),
    ]
    # The truncated line is synthetic test data.
    (landing_dir / "b.jsonl").write_text(
        "\n".join([*map(payload, new_events), "", '{"op":'])
    )
    read_section = write_sales_report(spark, str(landing_dir), report_dir).read

    assert collect_rows(read_section("summary")) == [(1, 4, 1, 3, 2, 1, 2, 1204.0, 301)]
    expected_counts = [("INSERT", 2, 4), ("UPDATE", 1, 4), ("DELETE", 1, 4)]
    assert_same_rows(read_section("event_counts"), expected_counts)
    example_df = read_section("correction_example").select(
        "history_no", "quantity", "resolved_quantity"
    )
    assert_same_rows(example_df, [(1, 2, 300), (2, 300, 300)])
    first_windows_df = read_section("first_windows").select("row_no", "window_text")
    assert_same_rows(
        first_windows_df, [(1, "2026-03-02T09:00:00"), (2, "2026-03-02T09:05:00")]
    )
    top_windows_df = read_section("top_windows").select("row_no", "revenue_text")
    assert_same_rows(top_windows_df, [(1, "$1,200.00"), (2, "$4.00")])
    assert collect_rows(read_section("quarantine"), "file_name", "payload") == [
        ("b.jsonl", '{"op":')
    ]


def test_each_row_is_accepted_or_quarantined_exactly_once_after_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        quarantine_bad_events(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    accepted_df = spark.read.parquet(str(tmp_path / "accepted"))
    all_rows = collect_rows(accepted_df, "arrival_no") + collect_rows(
        quarantined_df, "arrival_no"
    )
    assert_same_rows(all_rows, read_feed(spark, awkward_dir).select("arrival_no"))


def test_topic_compaction_is_idempotent_and_partitions_by_topic(
    spark, awkward_dir, tmp_path
):
    snapshot_df = compact_topic_by_key(spark, awkward_dir, str(tmp_path))
    assert_same_rows(compact_records(snapshot_df), snapshot_df)
    assert "topic=till-changes" in {path.name for path in tmp_path.rglob("topic=*")}


def test_reconciliation_writes_both_copies_of_mismatched_events(
    spark, awkward_dir, tmp_path
):
    summary = reconcile_files_and_topic(spark, awkward_dir, str(tmp_path)).collect()
    mismatches = spark.read.parquet(str(tmp_path / "differing_events")).collect()
    assert len(mismatches) == sum(store.differing for store in summary) > 0
    assert all(row.file_copy.event_id == row.topic_copy.event_id for row in mismatches)


def test_backfill_is_idempotent_and_overwrites_only_its_date_range(spark, tmp_path):
    sales = [event(f"T{day}", event_ts=at(days=day)) for day in range(3)]
    late_events = [
        event("T0", "DELETE", 2),
        event("T1", "DELETE", 2),
        event("T9", event_ts=at(days=2)),
    ]
    metrics = MetricsByDay(spark, str(tmp_path))
    metrics.publish(feed(spark, sales))
    for _ in range(2):
        metrics.backfill(
            feed(spark, sales + late_events), date(2026, 3, 3), date(2026, 3, 4)
        )
        counts_df = metrics.read().select("window_start", "transaction_count")
        assert_same_rows(counts_df, [(at(), 1), (at(days=2), 2)])


def test_replayed_batch_adds_no_rows_to_archive(spark, tmp_path):
    job = outputs.ArchiveJob(spark, str(tmp_path))
    for _ in range(2):
        job.process(
            batch(spark, [event("T1"), event("T1"), event(None, event_ts=None)]), "s", 0
        )
    days_df = job.tables.read(outputs.ARCHIVE).select("event_day")
    assert_same_rows(days_df, [(date(2026, 3, 2),), (date(2026, 3, 2),), (None,)])
    assert list(tmp_path.rglob("event_day=2026-03-02"))


def test_late_events_are_stored_without_updating_finalized_window(spark, tmp_path):
    job = outputs.FinalizedWindowsJob(spark, str(tmp_path))
    future_event = event("fast clock", event_ts=at(days=300), arrived_at=at(1))
    job.process(batch(spark, [future_event, event("T1", arrived_at=at(899))]), "s", 0)
    assert collect_rows(job.tables.read(outputs.FINAL_METRICS)) == []
    job.process(batch(spark, [event("T2", arrived_at=at(900))], first_no=10), "s", 1)
    job.process(
        batch(spark, [event("T1", "DELETE", 2, arrived_at=at(901))], first_no=20),
        "s",
        2,
    )
    assert collect_rows(job.tables.read(outputs.FINAL_METRICS)) == [
        (at(), at(300), "north", 4.0, 1, 1)
    ]
    late_df = job.tables.read(outputs.LATE_EVENTS)
    assert_same_rows(late_df.select("event_id"), [("T2-1",), ("T1-2",)])


def test_alert_is_retracted_when_late_sales_lower_void_rate(spark, tmp_path):
    job = voids.VoidAlertJob(spark, str(tmp_path))
    events = [event(f"T{n}", "DELETE" if n < 3 else "INSERT") for n in range(16)]
    job.process(batch(spark, events[:15]), "s", 0)
    assert collect_rows(voids.read_current_alerts(job.tables.snapshot())) == [
        ("north", at(), 15, 3, 0.2)
    ]
    job.process(batch(spark, events, first_no=100), "s", 1)
    assert collect_rows(voids.read_current_alerts(job.tables.snapshot())) == []


def test_late_event_merges_two_sessions(spark, tmp_path):
    job = activity.ActivitySessionJob(spark, str(tmp_path))
    job.process(
        batch(spark, [event("T", event_ts=at(minutes=m)) for m in (0, 60, 91)]), "s", 0
    )
    job.process(
        batch(spark, [event(None, "DELETE", event_ts=at(minutes=30))], 10), "s", 1
    )
    expected = [
        ("north", at(), at(minutes=60), 3, 1),
        ("north", *[at(minutes=91)] * 2, 1, 0),
    ]
    assert_same_rows(job.tables.read(activity.SESSIONS), expected)


def test_late_sale_rewrites_only_voids_within_match_window(spark, tmp_path):
    job = voids.VoidMatchJob(spark, str(tmp_path))
    void_times = [at(179 + 180), at(hours=5)]
    job.process(
        batch(spark, [event("T1", "DELETE", event_ts=ts) for ts in void_times]), "s", 0
    )
    job.process(batch(spark, [event("T1", event_ts=at(179))], first_no=10), "s", 1)
    matches_df = voids.current_void_matches(job.tables.snapshot())
    assert_same_rows(
        matches_df.select("arrival_no", "sale_arrival_no"), [(1, 10), (2, None)]
    )
    assert_same_rows(
        job.tables.read(voids.VOID_MATCHES).select("arrival_no"), [(1,), (1,), (2,)]
    )


def test_out_of_order_arrival_is_counted(spark, tmp_path):
    job = arrivals.ArrivalRateJob(spark, str(tmp_path))
    job.process(
        batch(spark, [event("T1"), event("T2", arrived_at=at(minutes=63))]), "s", 0
    )
    job.process(
        batch(spark, [event(None, arrived_at=at(minutes=59))], first_no=10), "s", 1
    )
    assert collect_rows(job.completed_windows()) == [(at(), "north", 2, 1, 3540.0)]


def test_overwrite_backs_up_other_runs_output_and_deletes_own_output(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers"))
    for count in (2, 3):
        ResultTables(spark, str(tmp_path)).write("numbers", spark.range(count))
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 3
    (backup_dir,) = tmp_path.glob("_superseded/*/*")
    assert spark.read.parquet(str(backup_dir)).count() == 1
