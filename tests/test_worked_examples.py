"""Query edge-case tests using small inputs and hand-calculated expected results."""

import math
from datetime import date

import pytest

from tests.building import at, event, payload, received, write_tables
from tests.comparing import assert_same_rows
from tillflow.plans.catalog import all_queries

MONDAY = date(2026, 3, 2)
STORES = [("north", "North", "coast", "UTC")]
PRODUCTS = [("tea", "Tea", "drinks", 4.0), ("jam", "Jam", "pantry", 4.0)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, events=(), **tables):
        dimension_tables = {"stores": STORES, "products": PRODUCTS}
        data_dir = write_tables(
            tmp_path, till_events=received(events), **dimension_tables, **tables
        )
        return all_queries()[name](spark, data_dir)

    return run_query


def sales(*overrides):
    return [event(f"T{index}", **fields) for index, fields in enumerate(overrides)]


def test_gross_revenue_is_attributed_to_day_and_store_of_first_event(run):
    moved = event("T1", "UPDATE", 2, quantity=3, store_id="south", event_ts=at(days=1))
    voided = [
        event("T2", quantity=2),
        event("T2", "UPDATE", 2),
        event("T2", "DELETE", 3),
    ]
    result_df = run(
        "gross_to_net_revenue",
        [event("T1"), moved, *voided, event("T3", quantity=None)],
    )
    assert_same_rows(result_df, [(MONDAY, "north", 3, 12.0, 8.0, 8.0, 12.0)])


def test_intraday_series_fills_gaps_and_resets_at_midnight(run):
    timestamps = at(hours=15, minutes=-15), at(hours=15, microseconds=-1), at(hours=15)
    expected = [
        ("north", at(hours=15, minutes=-15), 1, 4.0, 1, 4.0),
        ("north", at(hours=15, minutes=-10), 0, 0.0, 1, 4.0),
        ("north", at(hours=15, minutes=-5), 1, 4.0, 2, 8.0),
        ("north", at(hours=15), 1, 4.0, 1, 4.0),
    ]
    events = sales(*({"event_ts": ts} for ts in timestamps))
    assert_same_rows(run("intraday_running_sales", events), expected)


def test_week_over_week_comparison_day_is_excluded_from_trailing_window(run):
    events = sales(
        *({"event_ts": at(days=day), "quantity": day + 1} for day in (0, 1, 7))
    )
    expected = [
        ("north", MONDAY, 1, 4.0, None, 4.0, None),
        ("north", date(2026, 3, 3), 1, 8.0, None, 12.0, None),
        ("north", date(2026, 3, 9), 1, 32.0, 4.0, 40.0, 8.0),
    ]
    assert_same_rows(run("week_over_week_store_sales", events), expected)


def test_surge_must_exceed_three_times_trailing_week_baseline(run):
    counts = {
        "at": {0: 2, 1: 6},
        "above": {0: 2, 7: 7},
        "old": {0: 1, 8: 9},
        "few": {0: 1, 1: 4},
    }
    fields = (
        {"store_id": store, "event_ts": at(days=day)}
        for store, daily_counts in counts.items()
        for day, count in daily_counts.items()
        for _ in range(count)
    )
    assert_same_rows(
        run("store_sales_surges", sales(*fields)), [("above", at(days=7), 7, 1, 2.0)]
    )


def test_smoothing_caps_outliers_and_skips_empty_hours(run):
    prices = {0: 10.0, 1: 1000.0, 2: 0.0, 30: 4.0}
    events = sales(
        *({"event_ts": at(hours=h), "unit_price": p} for h, p in prices.items())
    )
    expected = [
        (at(), 10.0, 10.0),
        (at(hours=1), 1000.0, 14.0),
        (at(hours=30), 4.0, 12.0),
    ]
    assert_same_rows(run("smoothed_store_revenue", events).drop("store_id"), expected)


def test_unknown_store_has_null_region_distinct_from_subtotals(run):
    expected = [
        ("region_category", "coast", "drinks", 4.0, 1, 1),
        ("region_category", None, "drinks", None, 2, 1),
        ("region", "coast", None, 4.0, 1, 1),
        ("region", None, None, None, 2, 1),
        ("category", None, "drinks", 4.0, 3, 2),
        ("total", None, None, 4.0, 3, 2),
    ]
    events = sales({}, {"store_id": "North", "quantity": 2, "unit_price": None})
    assert_same_rows(run("region_category_sales", events), expected)


def test_price_response_includes_only_half_to_double_list_price(run):
    points = [(2.0, 4), (8.0, 1), (1.99, 50), (8.01, 50), (4.0, 0)]
    events = sales(
        *({"unit_price": p, "quantity": q} for p, q in points), {"product_id": "jam"}
    )
    expected = [("drinks", 2, -1.0, round(math.log(2), 9)), ("pantry", 1, None, None)]
    assert_same_rows(run("category_price_response", events), expected)


def test_quality_checks_distinguish_null_from_invalid_and_allow_thirty_day_delay(run):
    events = sales(
        {"arrived_at": at(hours=720), "quantity": 1},
        {"arrived_at": at(hours=720, microseconds=1), "quantity": 0},
        {"arrived_at": at(microseconds=-1), "quantity": None},
        {"payment_type": "card "},
    )
    result_df = run("feed_quality_by_batch", events)
    expected = [("event_ts", 4, 0, 2, 0.5), ("quantity", 4, 1, 1, 0.5)]
    expected.append(("payment_type", 4, 0, 1, 0.25))
    assert result_df.count() == 10
    assert_same_rows(result_df.filter("bad_share > 0").drop("batch_no"), expected)


def test_top_products_break_rounded_revenue_ties_by_code_point_order(run):
    prices = {"a": 4.004, "B": 4.0, "c": 5.0, "b": 4.0, None: 99.0}
    events = sales(
        *({"product_id": name, "unit_price": p} for name, p in prices.items())
    )
    result_df = run("top_products_per_store_day", events).drop("store_id", "sale_day")
    assert_same_rows(result_df, [(1, "c", 5.0, 1), (2, "B", 4.0, 1), (3, "a", 4.0, 1)])


def test_lateness_cutoff_keeps_event_exactly_at_boundary(run):
    events = [
        event("missing", arrived_at=at(minutes=10)),
        event("phantom", quantity=2),
        event("phantom", "DELETE", 2, arrived_at=at(minutes=10, microseconds=1)),
        event("altered"),
        event("altered", "UPDATE", 2, quantity=5, arrived_at=at(days=1)),
    ]
    expected = [(1, 3, 1, 1, 1, 28.0), (10, 2, 0, 1, 1, 24.0), (60, 1, 0, 0, 1, 16.0)]
    expected += [(minutes, 0, 0, 0, 0, 0.0) for minutes in (1440, 10080)]
    assert_same_rows(run("lateness_cutoff_losses", events), expected)


def test_audit_sums_published_rows_and_flags_one_cent_and_window_mismatches(run):
    state = sales({}, {}, {"store_id": None}, {"store_id": "south"})
    published = [(at(), at(300), "north", 4.0, 1, 1)] * 2
    published += [
        (at(), at(300), None, 4.01, 1, 1),
        (at(), at(600), "south", None, None, None),
    ]
    expected = [
        (at(), at(300), None, "stale", 4.0, 4.01, 1, 1, 1, 1),
        (at(), at(300), "south", "missing", 4.0, None, 1, None, 1, None),
        (at(), at(600), "south", "surplus", *[None] * 6),
    ]
    result_df = run(
        "audit_published_metrics", opening_state=state, published_metrics=published
    )
    assert_same_rows(result_df, expected)


def test_topic_backfill_deduplicates_unsent_events_and_is_idempotent(run):
    def make_records(*values):
        return [
            ("till-changes", 0, n, at(), None, value.encode())
            for n, value in enumerate(values)
        ]

    sent = payload(event("T1"))
    unsent = ' {"event_id": 7, "extra": true} '
    lines = [
        ("a.jsonl", 1, sent),
        ("a.jsonl", 10, '{"event_id": "7"}'),
        ("a.jsonl", 9, unsent),
    ]
    lines += [
        ("a.jsonl", 11, '{"transaction_id": "T2"}'),
        ("b.txt", 1, payload(event("T3"))),
    ]
    outbox_df = run(
        "fill_topic_from_files",
        till_file_lines=lines,
        till_topic_records=make_records(sent),
    )
    assert_same_rows(
        outbox_df, [("7", "a.jsonl", 9, "till-changes", None, unsent.encode())]
    )
    backfilled = make_records(sent, unsent)
    assert run(
        "fill_topic_from_files", till_file_lines=lines, till_topic_records=backfilled
    ).isEmpty()
