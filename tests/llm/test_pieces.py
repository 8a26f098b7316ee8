"""Tests that backtracking BPE encoding and decoding match the SentencePiece library."""

import hashlib
import os
import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, generate_prose, with_clashing_columns
from tillflow.llm import queries
from tillflow.llm.backtracking import BacktrackingEncoder
from tillflow.llm.pieces import DEFAULT_MODEL, PieceCodec, decode_ids, encode_texts


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def codec():
    return PieceCodec()


def assert_matches_library(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    expected = library.encode(texts)
    assert ids.to_pylist() == expected
    assert codec.decode(ids) == [library.decode(token_ids) for token_ids in expected]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁ab\n\r=-é"), min_size=1, max_size=5))
def test_codec_matches_library_on_arbitrary_text(codec, library, texts):
    assert_matches_library(codec, library, texts)


def test_codec_matches_library_on_concatenated_pieces_and_tied_merges(codec, library):
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(len(library))))
    concatenated = [
        "".join(rng.choices(pieces, k=6)).replace("▁", rng.choice(" ▁x"))
        for _ in range(3000)
    ]
    runs = [f"x{char * length}y" for char in " =-.a*_" for length in range(70)]
    assert_matches_library(
        codec, library, concatenated + runs + ["<s>", "<0x41>", "\x00\U0010ffff"]
    )


def test_decode_matches_library_on_arbitrary_ids(codec, library):
    rng = random.Random(2)
    candidate_ids = [
        *range(262),
        *[0, 1, 2, 35, 259, library.piece_to_id("▁"), 272, 1000] * 30,
    ]
    id_lists = [rng.choices(candidate_ids, k=rng.randrange(6)) for _ in range(4000)]
    decoded = codec.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert decoded == [library.decode(ids) for ids in id_lists]


def reference_bpe_merge(text, scores):
    symbols = list(text)
    while positions := [
        i for i in range(1, len(symbols)) if symbols[i - 1] + symbols[i] in scores
    ]:
        best = max(positions, key=lambda i: (scores[symbols[i - 1] + symbols[i]], -i))
        symbols[best - 1 : best + 1] = [symbols[best - 1] + symbols[best]]
    return symbols


def test_backtracking_matches_reference_bpe_for_arbitrary_vocabularies():
    rng = random.Random(3)
    strings = [
        "".join(letters)
        for size in range(1, 6)
        for letters in product("ab", repeat=size)
    ]
    for _ in range(100):
        scores = {piece: rng.randrange(6) for piece in rng.sample(strings, 30)}
        encoder = BacktrackingEncoder(scores)
        for _ in range(10):
            text = "".join(rng.choices("aaabbbc", k=25))
            assert encoder.split(text) == reference_bpe_merge(text, scores)


def test_round_trips_edge_case_rows_and_long_texts_on_spark(spark, codec, library):
    long_text = generate_prose(random.Random(4), 40_000)
    texts = [None, "", " ", "twice", "twice", long_text, long_text.replace(" ", "")]
    docs_df = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    result_df = decode_ids(encode_texts(docs_df, codec), codec).select(
        "token_ids", "decoded_text"
    )
    assert_same_rows(
        result_df, [(library.encode(text or ""), text or "") for text in texts]
    )


def test_handles_null_ids_and_empty_input(spark, codec, library):
    ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(NULL, 272)) AS lists(token_ids)"
    )
    assert collect_rows(decode_ids(ids_df, codec), "decoded_text") == [
        ("",),
        (library.decode([272]),),
    ]
    assert collect_rows(encode_texts(documents(spark, []), codec)) == []


def test_query_digests_match_library(spark, sample_data, library):
    expected = []
    for doc in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist():
        ids = library.encode(doc["text"])
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs)
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(
        queries.piece_round_trip(spark, str(sample_data / "sf0.01")), expected
    )
