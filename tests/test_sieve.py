"""Tests for filtering a large table by a large set of keys."""

import pytest

from tests.building import create_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tillflow.operators.sieve import SMALL_KEY_SET_THRESHOLD, KeyFilter


@pytest.mark.parametrize(
    "key_count",
    [SMALL_KEY_SET_THRESHOLD, SMALL_KEY_SET_THRESHOLD + 1],
    ids=["hashes", "filter"],
)
def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, key_count):
    df = spark.range(2 * key_count)
    key_filter = KeyFilter(spark.range(key_count), key_count)
    counts = dict(
        collect_rows(key_filter.candidates(df).groupBy(df.id < key_count).count())
    )
    assert counts[True] == key_count and counts.get(False, 0) < key_count / 100
    assert key_filter.others(df).count() == 2 * key_count - sum(counts.values())
    unmatched_stats_df = key_filter.without_keys(df).selectExpr("count(*)", "min(id)")
    assert collect_rows(unmatched_stats_df) == [(key_count, key_count)]


@pytest.mark.parametrize(
    "key_count", [4, SMALL_KEY_SET_THRESHOLD + 1], ids=["hashes", "filter"]
)
def test_null_and_duplicate_keys_follow_anti_join_semantics(spark, key_count):
    keys_df = create_dataframe(spark, [("a",), ("a",), ("",), (None,)], id="string")
    df = create_dataframe(
        spark, enumerate(["a", "a", "", None, "b", "b"]), value="int", id="string"
    )
    unmatched_df = KeyFilter(keys_df, key_count).without_keys(df)
    assert_same_rows(unmatched_df, [(3, None), (4, "b"), (5, "b")])
