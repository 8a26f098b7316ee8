"""Test license detection against a brute-force comparison of every block with every template."""

import random
from fractions import Fraction

import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, plain_words, with_clashing_columns
from tillflow.llm import queries
from tillflow.llm.license_texts import PHRASES
from tillflow.llm.licenses import find_matching_blocks, scan_licenses


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(1)

    def generate_words(max_words):
        return [f"w{int(30 ** rng.random())}" for _ in range(rng.randint(1, max_words))]

    templates = [set(generate_words(14)) for _ in range(25)]
    docs = [[generate_words(25) for _ in range(rng.randint(1, 4))] for _ in range(120)]
    expected = [
        (
            doc_id,
            block_no,
            template_id,
            "label",
            len(template & set(block)) / len(template),
        )
        for doc_id, blocks in enumerate(docs)
        for block_no, block in enumerate(blocks)
        for template_id, template in enumerate(templates)
        if len(template & set(block)) >= Fraction(str(threshold)) * len(template)
    ]
    texts = [
        rng.choice([".\n", "\n \n", "! \r\n"]).join(map(" ".join, blocks))
        for blocks in docs
    ]
    labelled_templates = [("label", " ".join(template)) for template in templates]
    matches_df = find_matching_blocks(
        documents(spark, enumerate(texts)), labelled_templates, threshold
    )
    assert_same_rows(matches_df, expected)


def test_labels_license_notices_and_preserves_edge_case_rows(spark):
    wrapped_and_reworded = """ * Redistribution and use in source and binary form, with or without
     * changes, are permitted provided that the following conditions are met:"""
    cases = [
        (1, "Licensed under CC BY-NC 4.0.", ["cc-by-nc"], 1.0),
        (
            2,
            "Licensed under CC BY 4.0.\nALL RIGHTS RESERVED",
            ["all-rights-reserved", "cc-by"],
            1,
        ),
        (3, wrapped_and_reworded, ["bsd"], 17 / 19),
        (4, "filler " * 300_000 + "mit-license", ["mit"], 1.0),
        (5, "Submit licenses under the counter.\nAll seats are reserved.", [], 0.0),
        (6, None, [], 0.0),
        (6, "", [], 0.0),
        (None, "Released under the MIT License.", ["mit"], 1.0),
        (None, "Released under the MIT License.", ["mit"], 1.0),
        (7, "Released under the Apache License.", ["apache"], 1.0),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    result_df = scan_licenses(docs).select("doc_id", "labels", "score")
    assert_same_rows(
        result_df, [(doc_id, labels, score) for doc_id, _, labels, score in cases]
    )


def test_query_returns_phrase_counts_and_positions(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = (
        "MIT mit Apache license License, general public é \n .\n - mİt licenseé".split(
            " "
        )
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(150)]
    texts += [None, "General\n\nPublic_License"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, words in enumerate(map(plain_words, texts)):
        label_by_position = {
            start: label
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start:][: len(phrase.split())] == plain_words(phrase)
        }
        span = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append((doc_id, len(words), len(label_by_position), *span, labels))
    assert_same_rows(
        queries.license_labels(spark, str(tmp_path)).drop("labels", "score"), expected
    )


def test_empty_table(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []
