"""Tests for repeated span removal against a brute-force sliding window implementation."""

import random

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    split_on_whitespace,
    generate_near_duplicate_texts,
    windows,
    with_clashing_columns,
)
from tillflow.llm import queries
from tillflow.llm.repeated_spans import find_repeated_spans, remove_repeated_spans
from tillflow.llm.words import Words

RESULT_COLUMNS = "doc_id", "n_words", "n_removed", "kept_text"


def brute_force(rows, k):
    seen = set()
    for doc_id, text in sorted(rows):
        words = split_on_whitespace(text)
        kmers = windows(words, k)
        removed = {
            start + i
            for start, kmer in enumerate(kmers)
            if kmer in seen
            for i in range(k)
        }
        seen.update(kmers)
        kept_text = " ".join(
            word for index, word in enumerate(words) if index not in removed
        )
        yield doc_id, len(words), len(removed), kept_text


@pytest.mark.parametrize("k", [1, 4, 13])
def test_matches_brute_force_on_near_duplicates(spark, k):
    texts = generate_near_duplicate_texts(k, 150)
    ids = random.Random(k).sample(range(-(2**62), 2**62, 2**52), len(texts))
    rows = list(zip(ids, texts))
    result_df = remove_repeated_spans(with_clashing_columns(documents(spark, rows)), k)
    assert_same_rows(result_df.select(*RESULT_COLUMNS), brute_force(rows, k))


def test_fingerprint_collisions_cause_no_false_positives(spark, monkeypatch):
    original_windows = Words.windows

    def windows_with_collisions(words, size):
        starts, fingerprints = original_windows(words, size)
        return starts, fingerprints % 509

    monkeypatch.setattr(Words, "windows", windows_with_collisions)
    rows = list(enumerate(generate_near_duplicate_texts(7, 100)))
    result_df = remove_repeated_spans(documents(spark, rows), 5)
    assert_same_rows(result_df.select(*RESULT_COLUMNS), brute_force(rows, 5))


def test_long_passage_is_merged_into_one_span_with_its_source(spark):
    passage = generate_prose(random.Random(1), 150_000)
    rows = [(9, f"one two {passage} end"), (4, f"intro {passage}")]
    assert collect_rows(find_repeated_spans(documents(spark, rows))) == [
        (9, 2, 150_000, 4, 1)
    ]


def test_handles_duplicate_ids_null_ids_and_repeats_within_document(spark):
    rows = [
        (1, "a b a b"),
        (1, "a b a b"),
        (2, "a b c"),
        (2, None),
        (None, "a b x y"),
        (3, "x y"),
    ]
    result_df = remove_repeated_spans(documents(spark, rows), 2).select(*RESULT_COLUMNS)
    expected = [
        (1, 4, 0, "a b a b"),
        (2, 3, 2, "c"),
        (None, 4, 0, "a b x y"),
        (3, 2, 0, "x y"),
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(remove_repeated_spans(documents(spark, []))) == []


def test_query_matches_sql_definition(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    query = queries.repeated_span_removal
    assert_matches_sql(query(spark, data_dir), data_dir, queries.sql_definition(query))
