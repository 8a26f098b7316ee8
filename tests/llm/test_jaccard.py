"""Test the Jaccard similarity join and connected components against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    generate_prose,
    split_on_whitespace,
    table,
    generate_near_duplicate_texts,
    windows,
    with_clashing_columns,
)
from tillflow.llm import queries
from tillflow.llm.components import connected_components
from tillflow.llm.jaccard import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from tillflow.llm.tiles import count_overlaps
from tillflow.storage.scratch import create_scratch_folder


def shingle_sets(rows, n):
    words_by_id = {
        doc_id: split_on_whitespace(lower_ascii(text)) for doc_id, text in rows
    }
    return {
        doc_id: set(windows(words, min(n, len(words) or 1)))
        for doc_id, words in words_by_id.items()
    }


def brute_force_similar_pairs(sets, threshold):
    return [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]


def brute_force(rows, n, threshold):
    sets = shingle_sets(rows, n)
    edges = brute_force_similar_pairs(sets, threshold)
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b, _ in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    for doc_id, shingles in sets.items():
        canonical_id = min(
            other
            for other in sets
            if other == doc_id or shingles and sets[other] == shingles
        )
        degree = sum(doc_id in edge[:2] for edge in edges)
        yield doc_id, len(shingles), min(components[doc_id]), canonical_id, degree


@pytest.mark.parametrize(
    "n, threshold, block_rows", [(3, 0.9, 1024), (2, 0.5, 4), (1, 0.8, 16)]
)
def test_clusters_match_brute_force(spark, n, threshold, block_rows):
    texts = generate_near_duplicate_texts(n, 200, longest=70)
    rows = list(zip(random.Random(n).sample(range(-500, 500), len(texts)), texts))
    docs = with_clashing_columns(documents(spark, rows))
    clusters_df = cluster_near_duplicates(
        docs, n, threshold, block_rows=block_rows, count_links=True
    )
    assert_same_rows(clusters_df, brute_force(rows, n, threshold))


def test_skipping_intra_cluster_tiles_preserves_clusters(spark):
    rng = random.Random(4)
    texts = generate_near_duplicate_texts(4, 60)
    for original in (generate_prose(rng, 60).split() for _ in range(2)):
        for _ in range(120):
            keep_probability = rng.uniform(0.75, 1)
            texts.append(
                " ".join(word for word in original if rng.random() < keep_probability)
            )
    rows = list(enumerate(rng.sample(texts, len(texts))))
    clusters_df = cluster_near_duplicates(documents(spark, rows), 2, 0.75, block_rows=8)
    assert_same_rows(clusters_df, [row[:-1] for row in brute_force(rows, 2, 0.75)])


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = list(enumerate(generate_near_duplicate_texts(11, 120)))
    canonical_ids = {}
    for doc_id, shingles in shingle_sets(rows, 2).items():
        canonical_ids.setdefault(frozenset(shingles), doc_id)
    expected = brute_force_similar_pairs(
        {doc_id: shingles for shingles, doc_id in canonical_ids.items()}, 0.6
    )
    assert_same_rows(
        find_similar_pairs(documents(spark, rows), 2, 0.6, block_rows=3), expected
    )


def test_deduplicates_at_exact_threshold_with_edge_case_ids_and_long_texts(spark):
    long_text = generate_prose(random.Random(2), 100_000)
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A B C D E F G H I"),
        (3, "c d e f g h i j"),
    ]
    rows += [(1, "a b c d e f g h i j"), (2, None), (None, "c d e f g h i j")]
    rows += [(7, long_text), (8, f"{long_text} more"), (10, None), (11, None)]
    deduped_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows)), 1, 0.9
    )
    assert_same_rows(
        deduped_df.select("doc_id", "size"),
        [(n, "own") for n in (1, 3, None, 7, 10, 11)],
    )


def test_empty_table(spark):
    assert collect_rows(cluster_near_duplicates(documents(spark, []))) == []


@pytest.mark.parametrize(
    "rows, columns, size", [(3, 10, 5), (400, 40_000, 30), (60, 3000, 1500)]
)
def test_overlap_counts_are_exact_for_sparse_and_dense_tiles(rows, columns, size):
    rng = np.random.default_rng(rows)
    left, right = (
        [rng.choice(columns, size, replace=False) for _ in range(rows)] for _ in "lr"
    )
    right_sets = [set(row.tolist()) for row in right]
    expected = [
        [len(right_set.intersection(row.tolist())) for right_set in right_sets]
        for row in left
    ]
    assert count_overlaps(left, right).tolist() == expected


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(3).sample(range(100), 100)
    edges = table(spark, [*zip(nodes, nodes[1:]), (500, 400), (7, 7)], "a long, b long")
    with create_scratch_folder(spark, "test") as scratch_folder:
        component_by_node = dict(
            collect_rows(connected_components(edges, scratch_folder))
        )
    assert component_by_node == dict.fromkeys(range(1, 100), 0) | {500: 400}


def test_query_matches_sql_definition(spark, sample_data):
    data_dir = str(sample_data / "sf0.001")
    query = queries.jaccard_components
    assert_matches_sql(query(spark, data_dir), data_dir, queries.sql_definition(query))
