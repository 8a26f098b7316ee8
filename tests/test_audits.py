"""Example-based tests for the audits that guide table maintenance."""

from datetime import UTC, date

from tests.building import (
    at,
    event,
    feed,
    create_dataframe,
    payload,
    received,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tillflow.plans.audits.sources import audit_keys, audit_offsets
from tillflow.plans.audits.stores import find_clock_faults, find_outages
from tillflow.plans.state.metrics_upkeep import find_stale_days
from tillflow.plans.state.tombstones import evaluate_retention_periods
from tillflow.plans.streams.side_jobs import stream_arrival_rates
from tillflow.schema import TOPIC_RECORD_COLUMNS


def test_sale_date_change_after_publication_marks_both_days_stale(spark):
    late_arrival = {"arrived_at": at(days=5)}
    events = [
        event("settled"),
        event("moved"),
        event("moved", "UPDATE", 2, event_ts=at(days=1), quantity=2, **late_arrival),
        event("settled", **late_arrival),
        event("not yet published", event_ts=at(days=3), **late_arrival),
    ]
    stale_days_df = find_stale_days(feed(spark, events), at(days=3).replace(tzinfo=UTC))
    assert_same_rows(
        stale_days_df,
        [(date(2026, 3, 2), 1, 0, 1, -4.0), (date(2026, 3, 3), 1, 1, 0, 8.0)],
    )


def test_void_is_at_risk_only_if_stale_sale_arrives_after_tombstone_expires(spark):
    events = [
        event("T1", "DELETE", 2),
        event("T1", arrived_at=at(hours=2)),
        event("T2", "DELETE", 2, arrived_at=at(hours=1)),
        event("T2", "DELETE", 2, arrived_at=at(hours=3)),
    ]
    retention_df = evaluate_retention_periods(feed(spark, events), [1, 2, 3])
    assert_same_rows(retention_df, [(1, 2, 0, 1), (2, 2, 1, 0), (3, 2, 2, 0)])


def test_arrival_gap_is_outage_only_if_sales_occurred_during_it(spark):
    on_time = [event("T", event_ts=at(hours=hour)) for hour in (0, 30, 40)]
    backlog = [
        event("T", event_ts=at(hours=hour), arrived_at=at(hours=30))
        for hour in (1, 20, 29)
    ]
    outages_df = find_outages(feed(spark, on_time + backlog))
    assert collect_rows(outages_df) == [("north", at(), at(hours=30), 3)]


def test_late_arrival_is_not_flagged_as_clock_fault(spark):
    offsets = [60, 61, 600, -30 * 86_400, -31 * 86_400]
    events = [event("T", event_ts=at(offset), arrived_at=at()) for offset in offsets]
    faults_df = find_clock_faults(feed(spark, events)).drop("store_id", "arrival_day")
    assert_same_rows(
        faults_df,
        [("ahead", 2, 61.0, 600.0), ("behind", 1, -2_678_400.0, -2_678_400.0)],
    )


def test_mismatched_key_splits_transaction_across_partitions(spark):
    sale = payload(event("T1")).encode()
    records = [(0, 1, b"T1", sale), (0, 1, b"T1", sale), (1, 1, b"T9", sale)]
    records += [(0, 2, None, None), (1, 2, b"T2", None)]
    rows = [
        ("till-changes", partition, offset, at(), *rest)
        for partition, offset, *rest in records
    ]
    audit_df = audit_keys(create_dataframe(spark, rows, **TOPIC_RECORD_COLUMNS))
    assert_same_rows(audit_df, [(0, 2, 1, 0, 1, 0.5), (1, 2, 0, 1, 1, 0.5)])


def test_finds_offset_gaps_within_and_across_bitmap_words(spark):
    offsets = [-2, -1, 0, 2, 2, 63, 64, *range(128, 192), 2**24 - 1, 2**24]
    rows = [("till-changes", 0, offset, at(), None, None) for offset in offsets]
    (audit,) = audit_offsets(
        create_dataframe(spark, rows, **TOPIC_RECORD_COLUMNS)
    ).collect()
    gaps = [1, 60, 63, 2**24 - 193]
    assert (audit.record_count, audit.repeated_rows) == (72, 1)
    assert (audit.gap_count, audit.missing_offsets, audit.longest_gap) == (
        4,
        sum(gaps),
        max(gaps),
    )


def test_hourly_arrival_count_survives_restart_and_is_emitted_on_window_close(
    spark, tmp_path
):
    events = [event("T1", arrived_at=at(minutes=m)) for m in (0, 59, 61)] + [
        event(None)
    ]
    rates_df = stream_arrival_rates(
        spark, write_tables(tmp_path, till_events=received(events))
    )
    assert collect_rows(rates_df) == [(at(), "north", 3, 1, 59 * 60.0)]
