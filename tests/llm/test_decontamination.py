"""Test the suffix array search against a brute-force comparison of all position pairs."""

import hashlib
import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpora import (
    documents,
    plain_words,
    generate_prose,
    table,
    generate_near_duplicate_texts,
    windows,
    with_clashing_columns,
)
from tillflow.llm import queries
from tillflow.llm.decontamination import drop_contaminated, find_benchmark_matches
from tillflow.llm.suffix_arrays import SuffixArray


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def brute_force(text, items, window):
    words = plain_words(text)
    hits = set()
    matches = []
    for item_id, item_text in items:
        item_words, item_matches = plain_words(item_text), []
        for start in range(len(words)):
            for item_start in range(len(item_words)):
                is_equal = [
                    a == b for a, b in zip(words[start:], item_words[item_start:])
                ]
                length = [*is_equal, False].index(False)
                if length >= min(window, len(item_words)):
                    hits.update(range(start, start + length))
                    item_matches.append(
                        {"start": start, "item_start": item_start, "length": length}
                    )
        if item_matches:
            matches.append(
                {
                    "item_id": item_id,
                    **max(item_matches, key=lambda match: match["length"]),
                }
            )
    return len(words), sorted(hits), matches


@pytest.mark.parametrize("window, part_bytes", [(10, 1 << 20), (3, 1 << 20), (4, 700)])
def test_hits_and_longest_matches_equal_brute_force(spark, window, part_bytes):
    texts = generate_near_duplicate_texts(window, 90, longest=30)
    items = list(enumerate([*texts[::6], "é b", "😀", None, "!?", "a " * 12]))
    docs = with_clashing_columns(documents(spark, enumerate([*texts, "A, " * 30])))
    matches_df = find_benchmark_matches(
        docs, benchmark(spark, items), window, part_bytes=part_bytes
    )
    for text, *result in collect_rows(
        matches_df, "text", "n_words", "hit_words", "matches"
    ):
        assert tuple(result) == brute_force(text, items, window)


def test_suffix_array_is_sorted():
    tokens = np.append(np.random.default_rng(1).integers(1, 3, 400), 0)
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:].tolist())
    assert SuffixArray(tokens).suffixes.tolist() == expected


def test_finds_long_item_at_end_of_large_document(spark):
    rng = random.Random(5)
    item = generate_prose(rng, 3000)
    docs = documents(spark, [(1, f"{generate_prose(rng, 700_000)} x {item}")])
    ((matches,),) = collect_rows(
        find_benchmark_matches(docs, benchmark(spark, [(8, item)])), "matches"
    )
    assert matches == [
        {"item_id": 8, "start": 700_001, "item_start": 0, "length": 3000}
    ]


def test_handles_null_and_duplicate_ids_in_documents_and_benchmark(spark):
    items = benchmark(spark, [(1, "x y"), (1, "x y"), (1, "y z"), (None, "q")])
    docs = documents(spark, [(None, "x y z"), (4, "q"), (5, "x"), (5, "x"), (6, "y")])
    matches_df = find_benchmark_matches(docs, items).select("doc_id", "matches.item_id")
    assert_same_rows(matches_df, [(None, [1]), (4, [None]), (5, []), (5, []), (6, [])])
    clean_df = drop_contaminated(with_clashing_columns(docs), items)
    assert_same_rows(
        clean_df.select("doc_id", "matches"), [(5, "own"), (5, "own"), (6, "own")]
    )


def test_empty_tables(spark):
    assert (
        collect_rows(
            drop_contaminated(documents(spark, []), benchmark(spark, [(1, "a")]))
        )
        == []
    )
    clean_df = drop_contaminated(documents(spark, [(1, "a")]), benchmark(spark, []))
    assert collect_rows(clean_df) == [(1, "a")]


def test_searches_corpus_once_without_shuffle(spark, sample_data):
    docs = spark.read.parquet(str(sample_data / "sf0.001/documents.parquet"))
    plan = get_physical_plan(drop_contaminated(docs, benchmark(spark, [(1, "a")])))
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1


def test_query_matches_brute_force_ngram_lookup(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    item_ids_by_ngram = {}
    for item in pq.read_table(data_dir / "benchmark.parquet").to_pylist():
        words = plain_words(item["text"])
        for ngram in windows(words, min(10, len(words))):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item["item_id"]))
    expected = []
    for doc in pq.read_table(data_dir / "documents.parquet").to_pylist():
        words = plain_words(doc["text"])
        hits = set()
        item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hits.update(range(start, start + size))
                    item_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (doc["doc_id"], len(words), len(hits), len(item_ids), digest, bool(hits))
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, str(data_dir)).drop("longest_match"), expected
    )
