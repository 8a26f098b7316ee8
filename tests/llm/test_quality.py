"""Tests for quality metrics against brute force, and for filtering prose, repetition and noise."""

import base64
import random
from collections import Counter

import pyarrow.parquet as pq

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    generate_prose,
    split_on_whitespace,
    generate_near_duplicate_texts,
    windows,
    with_clashing_columns,
)
from tillflow.llm import queries
from tillflow.llm.quality import QualityRules, fit_bands, evaluate_quality

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = windows(words, 3)
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + i
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for i in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def generate_noise(rng, n_words):
    return " ".join(
        base64.b85encode(rng.randbytes(16)).decode() for _ in range(n_words)
    )


def test_counts_match_brute_force_including_at_thresholds(spark):
    unique_words = [f"w{number}" for number in range(50)]
    half_repeated = " ".join(unique_words[:13] * 2 + unique_words[20:46])
    texts = [
        *generate_near_duplicate_texts(1, 120, longest=90),
        "#a <b>\n#a <b>\n \n \n\x1c\n\x1c",
    ]
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[1:]),
        half_repeated,
        half_repeated[:-4],
    ]
    quality_df = evaluate_quality(
        with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    )
    assert_same_rows(
        quality_df.select("text", *COUNT_COLUMNS),
        [(text, *brute_force(text)) for text in texts],
    )


def test_each_rule_rejects_with_expected_reason(spark):
    rng = random.Random(2)
    listing = " ".join(
        f"entry-number-{number:06d}-of-the-list" for number in range(300)
    )
    cases = [
        (generate_prose(rng, 60), None),
        (generate_prose(rng, 2000), None),
        (generate_prose(rng, 250_000), None),
        (None, "too_short"),
        ("again and again " * 40, "repeated_words"),
        (listing, "repetitive"),
        (generate_noise(rng, 200), "incompressible"),
        (f"{listing} {generate_noise(rng, 400)}", "outlying_chunks"),
    ]
    quality_df = evaluate_quality(
        documents(spark, enumerate(text for text, _ in cases))
    )
    expected = [
        (doc_id, reason, reason is None) for doc_id, (_, reason) in enumerate(cases)
    ]
    assert_same_rows(quality_df.select("doc_id", "rejection", "kept"), expected)


def test_duplicates_do_not_affect_fitted_bands(spark):
    rng = random.Random(3)
    texts = [generate_prose(rng, rng.randint(200, 300)) for _ in range(200)] + [
        generate_prose(rng, 100) * 3
    ]
    bands = fit_bands(documents(spark, enumerate(texts)))
    assert fit_bands(documents(spark, enumerate(texts + texts[-1:] * 500))) == bands
    assert bands != fit_bands(documents(spark, []))


def test_empty_input_returns_no_rows(spark):
    docs_df = documents(spark, [])
    assert (
        collect_rows(evaluate_quality(docs_df, QualityRules(bands=fit_bands(docs_df))))
        == []
    )


def test_query_keeps_good_documents_and_improves_on_base_rules(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    labels = pq.read_table(data_dir / "labels.parquet").to_pylist()
    rows = collect_rows(
        queries.quality_verdicts(spark, str(data_dir)), "doc_id", "base_failed", "kept"
    )
    kept_by_id = {
        doc_id: is_kept for doc_id, base_failed, is_kept in rows if not base_failed
    }
    confusion_matrix = Counter(
        (row["quality"], kept_by_id.get(row["doc_id"])) for row in labels
    )
    assert confusion_matrix[1, False] < 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, False] > 0.1 * confusion_matrix[0, True]
