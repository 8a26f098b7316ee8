"""Tests that skewed buckets are processed in bounded chunks without changing the results."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, generate_near_duplicate_texts
from tillflow.llm import parcels
from tillflow.llm.class_model import word_neighbours
from tillflow.llm.exchange_clustering import NEIGHBOUR
from tillflow.llm.jaccard import find_similar_pairs
from tillflow.llm.parcels import (
    PACKED_BUCKET_FIELDS,
    estimate_bucket_count,
    map_buckets,
    pack,
    settle_repeats,
)
from tillflow.llm.repeated_spans import find_repeated_kmers
from tillflow.llm.tasks import map_blocks

BATCH_ROWS = 4
SKEW_THRESHOLD = 10
TEXTS = list(enumerate(filter(None, generate_near_duplicate_texts(5, 60))))


@pytest.fixture
def cramped(spark, monkeypatch):
    """Return a session with small Arrow batches and lower the bucket skew threshold."""
    monkeypatch.setattr(parcels, "CROWDED_RECORDS", SKEW_THRESHOLD)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return session


def test_hot_key_is_processed_in_bounded_chunks(cramped):
    record_dtype = np.dtype([("key", "i8"), ("row", "i8"), ("repeated", "?")])

    def pack_records(keys, rows):
        zeros = np.zeros(len(keys), np.int64)
        return pack(zeros, (keys.to_numpy(), rows.to_numpy(), zeros), record_dtype)

    def flag_duplicates(keys, rows, repeated):
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return rows, repeated | (counts[inverse] > 1), np.full(len(rows), len(rows))

    key_expr = "CASE WHEN id IN (0, 999) THEN 1 WHEN id = 500 THEN 2 ELSE 0 END"
    packed_df = map_blocks(
        cramped.range(0, 1000, 1, 1).selectExpr(key_expr, "id"),
        pack_records,
        PACKED_BUCKET_FIELDS,
    )
    schema = "row long, repeated boolean, held long"
    actual = collect_rows(
        map_buckets(packed_df, record_dtype, flag_duplicates, schema, settle_repeats)
    )
    assert sorted(row[:2] for row in actual) == [
        (row, row != 500) for row in range(1000)
    ]
    assert (
        max(chunk_size for _, _, chunk_size in actual) <= SKEW_THRESHOLD + BATCH_ROWS**2
    )


def test_skew_handling_preserves_repeated_kmers(spark, cramped, monkeypatch):
    chunked_rows = collect_rows(find_repeated_kmers(documents(cramped, TEXTS), 3))
    monkeypatch.undo()
    assert chunked_rows
    assert_same_rows(find_repeated_kmers(documents(spark, TEXTS), 3), chunked_rows)


def test_skew_handling_preserves_similar_pairs(cramped):
    def make_text(doc_id):
        return " ".join(
            [
                "common",
                f"own{doc_id}",
                *(f"{doc_id // 2}{suffix}" for suffix in "abcdefg"),
            ]
        )

    docs_df = documents(cramped, [(doc_id, make_text(doc_id)) for doc_id in range(200)])
    expected = [(doc_id, doc_id + 1, 0.8) for doc_id in range(0, 200, 2)]
    assert_same_rows(
        find_similar_pairs(docs_df, shingle_words=1, threshold=0.8), expected
    )


def test_skew_handling_preserves_bigram_counts(spark, cramped, monkeypatch):
    def count_bigrams(session):
        texts_df = documents(session, TEXTS).select("text")
        neighbours_df = word_neighbours(
            texts_df, pa.array(["a", "b", "é"]), estimate_bucket_count(texts_df)
        )
        return {
            word: [sorted(np.frombuffer(side, NEIGHBOUR).tolist()) for side in sides]
            for word, *sides in neighbours_df.collect()
        }

    chunked_counts = count_bigrams(cramped)
    monkeypatch.undo()
    assert len(chunked_counts) == 5 and chunked_counts == count_bigrams(spark)
