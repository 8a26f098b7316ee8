"""Tests for resolving the latest event per transaction and computing window metrics."""

from datetime import timedelta

import pytest

from tests import brute_force
from tests.building import at, make_edge_case_feed, event, feed
from tests.comparing import assert_same_rows, collect_rows
from tillflow.operators.metrics import combine_sales_totals
from tillflow.operators.resolve import get_live_sales
from tillflow.operators.validation import (
    accepted,
    beyond_repair,
    get_rejected_events,
    repair_events,
)
from tillflow.plans.sales.report import transaction_history
from tillflow.schema import EVENT_COLUMNS

# Each case has (op, op_seq, quantity) events in arrival order and the expected resolved quantity.
HISTORIES = {
    "a lone sale stands": ([("INSERT", 1, 7)], 7),
    "a correction replaces the sale": ([("INSERT", 1, 7), ("UPDATE", 2, 4)], 4),
    "a void removes the sale": ([("INSERT", 1, 7), ("DELETE", 2, 7)], None),
    "the order of arrival is ignored": ([("UPDATE", 2, 4), ("INSERT", 1, 7)], 4),
    "a void beats its late sale": ([("DELETE", 2, 7), ("INSERT", 1, 7)], None),
    "a later change revives": (
        [("INSERT", 1, 7), ("DELETE", 2, 7), ("UPDATE", 3, 9)],
        9,
    ),
    "the first seen wins a tie": ([("UPDATE", 2, 4), ("DELETE", 2, 7)], 4),
    "only DELETE voids": ([("INSERT", 1, 7), ("delete", 2, 8)], 8),
    "an incomplete event hides nothing": ([("INSERT", 1, 7), (None, 2, 4)], 7),
}


@pytest.mark.parametrize(("history", "quantity"), HISTORIES.values(), ids=HISTORIES)
def test_transaction_resolves_to_latest_event(spark, history, quantity):
    events = [event("T1", op, op_seq, quantity=units) for op, op_seq, units in history]
    sales_df = get_live_sales(feed(spark, [*events, event("other", quantity=2)]))
    expected = [("other", 2)] + ([("T1", quantity)] if quantity else [])
    assert_same_rows(sales_df.select("transaction_id", "quantity"), expected)


def test_update_replaces_full_row_and_moves_sale_to_new_window(spark):
    events = [
        event("T1", quantity=3),
        event("T2", quantity=2, event_ts=at(299)),
        event("T3", quantity=5, event_ts=at(10)),
        event("T3", "UPDATE", 2, event_ts=at(300), store_id=None, unit_price=None),
    ]
    expected = [
        (at(), at(300), "north", 20.0, 5, 2),
        (at(300), at(600), None, None, 1, 1),
    ]
    assert_same_rows(
        combine_sales_totals(get_live_sales(feed(spark, events))), expected
    )


@pytest.mark.parametrize(("seed", "minutes"), [(11, 5), (12, 7), (13, 1440)])
def test_sales_and_metrics_match_brute_force(spark, seed, minutes):
    rows = make_edge_case_feed(seed)
    length = timedelta(minutes=minutes)
    sales_df = get_live_sales(feed(spark, reversed(rows)))
    expected = brute_force.live(rows)
    assert_same_rows(sales_df.select(*EVENT_COLUMNS), brute_force.fields(expected))
    assert_same_rows(
        combine_sales_totals(sales_df, length), brute_force.metrics(expected, length)
    )


def test_incomplete_events_report_missing_fields_and_are_repaired_when_possible(spark):
    df = feed(
        spark,
        [
            event("", "", store_id=None),
            event("T2", "INSERT", None, event_ts=None, arrived_at=at(5)),
            event("T3", "UPDATE", None, event_ts=None),
            event(None, None),
        ],
    )
    assert collect_rows(accepted(df), "arrival_no") == [(1,)]
    reasons = [(2, "op_seq,event_ts"), (3, "op_seq,event_ts"), (4, "transaction_id,op")]
    assert (
        collect_rows(get_rejected_events(df), "arrival_no", "missing_fields") == reasons
    )
    assert collect_rows(
        accepted(repair_events(get_rejected_events(df))), "op_seq", "event_ts"
    ) == [(1, at(5))]
    assert collect_rows(beyond_repair(df), "arrival_no", "event_ts") == [
        (3, None),
        (4, at()),
    ]


def test_voided_transaction_history_has_null_resolved_quantity(spark):
    df = feed(spark, [event("T1", "DELETE", 3), event("T2"), event("T1"), event("T1")])
    history_df = transaction_history(df, "T1").select(
        "history_no", "op", "resolved_quantity"
    )
    assert_same_rows(
        history_df, [(1, "INSERT", None), (2, "INSERT", None), (3, "DELETE", None)]
    )
