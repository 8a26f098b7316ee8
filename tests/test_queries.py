"""Tests comparing catalog queries with their SQL on sample, edge-case and empty tables."""

from itertools import product
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from tests.overlapping import submit_cases
from tillflow.plans.catalog import all_queries, sql_definition

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
# These queries are sensitive to batch order or arrival times disagreeing with ingestion order.
ORDER_SENSITIVE_QUERIES = [
    "days_needing_backfill",
    "incremental_window_metrics",
    "lateness_cutoff_losses",
    "metrics_restatements",
    "state_as_of_arrival",
    "state_change_feed",
    "stream_arrival_rates",
    "stream_drop_redeliveries",
    "stream_finalized_windows",
    "stream_into_existing_tables",
    "stream_match_voids_to_sales",
    "stream_store_freshness",
]
SQL_CASES = [
    *product(["sample", "awkward", "empty"], QUERIES_WITH_SQL),
    *product(["scrambled"], ORDER_SENSITIVE_QUERIES),
]


@pytest.fixture(scope="module")
def sql_comparisons(request, spark, sample_data, awkward_dir, scrambled_dir, empty_dir):
    data_dirs = {
        "sample": str(sample_data / "sf0.001"),
        "awkward": awkward_dir,
        "scrambled": scrambled_dir,
        "empty": empty_dir,
    }

    def check_case(case):
        data_dir = data_dirs[case[0]]
        query = QUERIES[case[1]]
        assert_matches_sql(query(spark, data_dir), data_dir, sql_definition(query))

    yield from submit_cases(request, check_case)


@pytest.mark.parametrize("case", SQL_CASES, ids="-".join)
def test_query_matches_sql_definition(sql_comparisons, case):
    sql_comparisons[case].result()


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    yield from submit_cases(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("case", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(empty_runs, case):
    assert empty_runs[case].result() == []


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in docs_text] == []
