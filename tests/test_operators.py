"""Tests comparing the general-purpose operators with brute-force implementations."""

import math
import random
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import (
    INFINITY,
    NAN,
    at,
    make_edge_case_feed,
    feed,
    create_dataframe,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tillflow.operators import skew
from tillflow.operators.ancestry import resolve_roots
from tillflow.operators.closing import live_at_closing
from tillflow.operators.kmeans import fit_centres
from tillflow.operators.ledger import compute_balances, to_ledger_entries
from tillflow.operators.lookback import min_match_within, asof_join_before
from tillflow.operators.numbering import number_rows
from tillflow.operators.percentiles import exact_percentiles
from tillflow.plans.catalog import all_queries, sql_definition
from tillflow.schema import TOTALS_COLUMNS

HORIZON = timedelta(seconds=10)


def test_split_hot_keys_isolates_hot_keys_without_losing_rows(spark):
    df = spark.range(1_500_000).select(F.expr("IF(id % 3 = 0, -1, id % 1000) AS key"))
    regular_df, hot_df = skew.split_hot_keys(df, "key")
    assert collect_rows(hot_df.groupBy("key").count()) == [(-1, 500_000)]
    assert regular_df.count() == 1_000_000
    assert skew.split_hot_keys(df.filter("key >= 0"), "key")[1] is None


@pytest.mark.parametrize(
    "key", ["id", "IF(id % 4 = 0, -1, id)"], ids=["even", "one hot key"]
)
def test_split_hot_keys_bounds_partition_size_for_regular_keys(spark, key):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    df = session.range(3_000_000).selectExpr(f"{key} AS key")
    regular_df, _ = skew.split_hot_keys(df, "key")
    partition_sizes_df = regular_df.groupBy(F.spark_partition_id()).count()
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 550_000


@pytest.mark.parametrize(
    "name",
    [
        "transaction_version_history",
        "corrected_field_counts",
        "change_delay_histogram",
        "sequence_audit",
        "metrics_restatements",
    ],
)
def test_hot_key_path_matches_sql_definition(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 6)
    query = all_queries()[name]
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql_definition(query))


def test_retracted_sales_cancel_out_exactly_in_ledger(spark):
    prices = [NAN, INFINITY, -INFINITY, 1e300, 1e9 + 0.07, 0.1, None]
    columns = {"key": "int", "sign": "int", "quantity": "int", "unit_price": "double"}

    def to_entries(rows):
        return to_ledger_entries(create_dataframe(spark, rows, **columns), ["key"])

    live = [(key, 1, 3, 0.25) for key in range(len(prices))] + [(-1, 1, None, None)]
    retracted = [*enumerate(prices), (-1, 2.0), (-2, 2.0)]
    initial_df = compute_balances(
        ["key"], to_entries(live + [(k, 1, 7, p) for k, p in retracted])
    )
    ledger_df = compute_balances(
        ["key"], initial_df, to_entries((k, -1, 7, p) for k, p in retracted)
    )
    expected = [(-1, None, None, 1)] + [(key, 0.75, 3, 1) for key in range(len(prices))]
    assert collect_rows(ledger_df.orderBy("key"), "key", *TOTALS_COLUMNS) == expected


def test_percentiles_are_exact_for_groups_larger_than_sketch(spark):
    rng = random.Random(1)
    percents = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(60_000)],
        "tied": [float(rng.randrange(-2, 3)) for _ in range(20_000)],
        "pair": [2.0, 1.0],
        None: [-5.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = create_dataframe(spark, rows, key="string", value="double")
    expected = [
        (key, *(sorted(v)[math.ceil(len(v) * p / 100) - 1] for p in percents.values()))
        for key, v in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["key"], "value", percents), expected)


@pytest.fixture
def timeline(spark):
    """Build probes and candidates on whole seconds so that many fall exactly on a boundary."""
    rng = random.Random(2)
    probes = [(rng.choice("ab"), at(rng.randrange(400))) for _ in range(300)]
    offsets = (rng.randrange(400) for _ in range(120))
    candidates = [
        (rng.choice("ab"), at(t), at(t + rng.randrange(-8, 8)), n)
        for n, t in enumerate(offsets)
    ]
    columns = {"candidate_ts": "timestamp", "usable_after": "timestamp", "match": "int"}
    dfs = (
        create_dataframe(spark, probes, key="string", probe_ts="timestamp"),
        create_dataframe(spark, candidates, key="string", **columns),
    )
    return probes, candidates, dfs


def test_min_match_within_matches_brute_force(timeline):
    probes, candidates, dfs = timeline

    def lookup(key, probe_ts):
        matches = (
            n
            for k, ts, _, n in candidates
            if k == key and ts <= probe_ts <= ts + HORIZON
        )
        return min(matches, default=None)

    assert_same_rows(
        min_match_within(*dfs, ["key"], HORIZON), [(*p, lookup(*p)) for p in probes]
    )


def test_asof_join_before_matches_brute_force(timeline):
    probes, candidates, dfs = timeline

    def lookup(key, probe_ts):
        matches = (
            (probe_ts - ts, n)
            for k, ts, usable_after, n in candidates
            if k == key and max(ts, usable_after) < probe_ts <= ts + HORIZON
        )
        return min(matches, default=(None, None))[1]

    assert_same_rows(
        asof_join_before(*dfs, ["key"], HORIZON), [(*p, lookup(*p)) for p in probes]
    )


def test_resolve_roots_handles_long_chains_and_wide_trees(spark):
    chain = [(child, parent, 0, child) for parent, child in pairwise(range(70))]
    siblings = [(child, 5, 0, 6) for child in range(100, 130)]
    expected = [*chain, *siblings, (201, 200, 200, 1)]
    edges_df = create_dataframe(
        spark, [row[:2] for row in expected], id="int", parent_id="int"
    )
    assert_same_rows(resolve_roots(edges_df, "id"), expected)


def test_resolve_roots_rejects_cycles(spark):
    with pytest.raises(ValueError, match="cycle"):
        resolve_roots(
            create_dataframe(spark, [(1, 2), (2, 1)], id="int", parent_id="int"), "id"
        )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(600_000).select(
        "id", F.sha1(F.col("id").cast("string")).alias("filler")
    )
    numbered_df = number_rows(df, ["id"], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert numbered_df.filter("number = id + 1").count() == 600_000


def test_live_at_closing_matches_snapshot_at_each_window_close(spark):
    rows = make_edge_case_feed(21)
    length = timedelta(minutes=5)
    grace = timedelta(minutes=2)
    window_ends = {
        end for _, end, *_ in brute_force.metrics(r for r in rows if r["event_ts"])
    }
    expected = [
        (sale["arrival_no"],)
        for end in window_ends
        for sale in brute_force.live(
            row for row in rows if row["arrived_at"] < end + grace
        )
        if end - length <= sale["event_ts"] < end
    ]
    valid = [
        row
        for events in brute_force.events_by_transaction(rows).values()
        for row in events
    ]
    live_df = live_at_closing(feed(spark, valid), length, grace)
    assert_same_rows(live_df.select("arrival_no"), expected)


@pytest.mark.parametrize(
    ("places", "k", "expected"),
    [([0, 1, 2, 10, 12, 50], 3, [1, 11, 50]), ([4, 4, 9], 4, [4, 9]), ([], 2, [])],
)
def test_kmeans_finds_separated_clusters_and_caps_k_at_distinct_points(
    spark, places, k, expected
):
    df = create_dataframe(spark, enumerate(places), id="int", x="double").withColumn(
        "at", F.array("x")
    )
    assert sorted(fit_centres(df, "id", "at", k)) == [[x] for x in expected]
