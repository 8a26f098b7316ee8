"""Tests comparing sketches and samples with exact counts."""

import math
import random
from collections import Counter

import pytest

from tests import brute_force
from tests.building import at, make_edge_case_feed, event, received, write_tables
from tests.comparing import assert_same_rows, collect_rows
from tillflow.plans.audits.voids import sample_transactions_for_audit
from tillflow.plans.models.sketches import (
    approx_distinct_transactions,
    approx_sale_value_quantiles,
)
from tillflow.plans.streams.side_jobs import approx_frequent_store_products
from tillflow.sinks.tables import ResultTables
from tillflow.streaming.frequent import FrequentPairsJob


@pytest.fixture(scope="module")
def rows():
    """Return the edge-case feed plus enough regular events to saturate every sketch."""
    rng = random.Random(5)
    regular_events = (
        event(
            f"X{rng.randrange(50_000):05d}",
            "DELETE" if rng.random() < 0.05 else "INSERT",
            batch_no=5 + i // 20_000,
            event_ts=at(days=rng.randrange(2)),
            store_id=rng.choice(["north", "north", "north", "south"]),
            product_id=f"P{int(200_000 ** rng.random())}",
            unit_price=round(rng.lognormvariate(3, 1), 2),
        )
        for i in range(60_000)
    )
    return make_edge_case_feed() + received(regular_events)


@pytest.fixture(scope="module")
def data_dir(rows, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("estimates"), till_events=rows)


def test_distinct_estimates_are_accurate_and_ignore_duplicates(
    spark, rows, data_dir, tmp_path
):
    keyed_ids = [
        ((store, day), row["transaction_id"])
        for row in rows
        if None not in (row["transaction_id"], row["store_id"], row["event_ts"])
        for store in (row["store_id"], None)
        for day in (row["event_ts"].date(), None)
    ]
    exact = brute_force.group_rows_by_key(keyed_ids, lambda pair: pair[0])
    actual = collect_rows(approx_distinct_transactions(spark, data_dir))
    assert {(store, day) for store, day, *_ in actual} == set(exact)
    for store, day, event_count, estimate in actual:
        assert event_count == len(exact[store, day])
        assert estimate == pytest.approx(len(set(exact[store, day])), rel=0.05)

    duplicates = [row | {"arrival_no": -row["arrival_no"]} for row in reversed(rows)]
    doubled_dir = write_tables(tmp_path, till_events=duplicates + rows)
    doubled_df = approx_distinct_transactions(spark, doubled_dir)
    assert_same_rows(
        doubled_df,
        [(store, day, 2 * n, estimate) for store, day, n, estimate in actual],
    )


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(
    spark, rows, data_dir
):
    sales = brute_force.live(rows)
    groups = brute_force.group_rows_by_key(
        sales, lambda sale: (False, sale["store_id"])
    )
    groups[True, None] = sales
    finite = {
        key: list(filter(math.isfinite, brute_force.amounts(g)))
        for key, g in groups.items()
    }
    actual = collect_rows(approx_sale_value_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        key for key, amounts in finite.items() if amounts
    }
    for all_stores, store, sale_count, *quantiles in actual:
        amounts = finite[all_stores, store]
        assert sale_count == len(amounts)
        for percent, value in zip((50, 90, 99), quantiles, strict=True):
            assert value in amounts
            assert 100 * sum(a < value for a in amounts) <= (percent + 0.5) * len(
                amounts
            )
            assert 100 * sum(a <= value for a in amounts) >= (percent - 0.5) * len(
                amounts
            )


def test_frequent_pairs_are_found_when_cardinality_exceeds_counters(
    spark, rows, data_dir
):
    pairs = (
        (row["store_id"], row["product_id"]) for row in rows if row["op"] == "INSERT"
    )
    exact = Counter(pair for pair in pairs if None not in pair)
    assert len(exact) > 3 * FrequentPairsJob.counters
    actual = collect_rows(approx_frequent_store_products(spark, data_dir))
    total = exact.total()
    assert {pair for pair, n in exact.items() if n > total / 1_000} <= {
        row[:2] for row in actual
    }
    for store, product, approx_count, total_events in actual:
        assert total_events == total
        assert exact[store, product] >= total / 2_000
        assert abs(approx_count - exact[store, product]) <= total / 2_000


def test_audit_sample_has_exact_sizes_and_complete_transactions(
    spark, rows, data_dir, tmp_path
):
    histories = brute_force.events_by_transaction(rows)
    strata = brute_force.group_rows_by_key(
        sorted(histories),
        lambda t: (histories[t][0]["store_id"], histories[t][0]["op"] == "DELETE"),
    )
    sample = collect_rows(sample_transactions_for_audit(spark, data_dir, str(tmp_path)))
    sample_by_stratum = brute_force.group_rows_by_key(sample, lambda row: row[1:3])
    assert set(sample_by_stratum) == set(strata)
    for (store, voided), members in strata.items():
        ids = {row[0] for row in sample_by_stratum[store, voided]}
        assert ids <= set(members) and len(ids) == math.ceil(
            len(members) / (5 if voided else 50)
        )
        expected = [(t, store, voided, len(members), len(histories[t])) for t in ids]
        assert_same_rows(sample_by_stratum[store, voided], expected)
        if len(ids) >= 100:
            assert (
                0.35
                < len(ids.intersection(members[: len(members) // 2])) / len(ids)
                < 0.65
            )
    events_df = (
        ResultTables(spark, str(tmp_path)).read("audit_events").select("arrival_no")
    )
    assert_same_rows(
        events_df, [(e["arrival_no"],) for row in sample for e in histories[row[0]]]
    )


def test_audit_sample_depends_on_seed_not_row_order(spark, rows, data_dir, tmp_path):
    sample = set(collect_rows(sample_transactions_for_audit(spark, data_dir)))
    reordered_dir = write_tables(tmp_path, till_events=rows[::-1])
    assert (
        set(collect_rows(sample_transactions_for_audit(spark, reordered_dir))) == sample
    )
    assert (
        set(collect_rows(sample_transactions_for_audit(spark, data_dir, seed=2)))
        != sample
    )
