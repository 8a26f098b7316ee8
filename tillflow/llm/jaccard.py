"""An exact Jaccard self-join on word n-grams, as a blocked sparse matrix product.

For the document-by-n-gram matrix ``A``, ``A @ A.T`` holds all intersection sizes. Rows are split
into blocks, and Spark computes one tile of the product for each pair of blocks that may contain a
link (a pair that meets the threshold ``t``). These size-based filters have no false negatives:

* Overlap: a row of size ``s`` shares at least ``t * s`` columns with any match, so it is pruned if
  too many of its columns occur in no other row.
* Prefix: matching rows share one of their ``s - ceil(t * s) + 1`` rarest columns.
* Length: the smaller of two matching rows is at least ``t`` times the size of the larger.

Identical sets are deduplicated to one row. A large near-duplicate cluster spans many blocks, and a
few tiles per block connect most of it. Tiles within an already connected component cannot change
the clustering, so they are computed only when link counts are requested.

Per-document tables grow with the corpus, so they are always joined to texts and sets by sort-merge
join. A test run on a small corpus therefore has the same plan and cost per byte as a large one.
"""

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    find_duplicates,
    run_starts,
    sum_by_key,
)
from tillflow.llm.blocking import (
    BLOCK_ROWS,
    assign_candidate_tiles,
    assign_blocks,
    meets_threshold,
    row_prefixes,
    assign_spanning_tiles,
)
from tillflow.llm.components import connected_components
from tillflow.llm.parcels import (
    PACKED_BUCKET_FIELDS,
    estimate_bucket_count,
    hash_to_bucket,
    map_buckets,
    pack,
    settle_repeats,
)
from tillflow.llm.tables import join_skewed_aggregate, deduplicate_by_id, stage
from tillflow.llm.tasks import (
    arrow_schema,
    to_record_batch,
    map_blocks,
    sanitize_text,
    unique_column_name,
)
from tillflow.llm.tiles import find_connected_components, count_overlaps
from tillflow.llm.words import Words
from tillflow.storage.filesystem import OwnPath
from tillflow.storage.scratch import create_scratch_folder

_SHINGLE_RECORD = np.dtype([("shingle", "i8"), ("doc_id", "i8"), ("repeated", "?")])
_COUNT_RECORD = np.dtype([("doc_id", "i8"), ("count", "i4")])


class _TileRow(NamedTuple):
    tile: tuple[int, int]
    block: int
    doc_id: int
    copies: int
    shingles: np.ndarray


class _TileEdges(NamedTuple):
    """A tile's edge list; ``first`` and ``second`` are row indices within the tile."""

    doc_ids: np.ndarray
    copies: np.ndarray
    first: np.ndarray
    second: np.ndarray
    similarity: np.ndarray


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct n-grams in one flat array, and the count per text."""
    words = Words(pc.ascii_lower(texts))
    starts, shingles = words.windows(n, whole_if_shorter=True)
    doc_indices = words.owners[starts]
    for doc_shingles in np.split(shingles, np.flatnonzero(run_starts(doc_indices))):
        doc_shingles.sort()
    distinct = run_starts(doc_indices, shingles)
    return shingles[distinct], np.bincount(doc_indices[distinct], minlength=len(texts))


def _partition_shingles(n: int, buckets: int, doc_ids: pa.Array, texts: pa.Array):
    shingles, sizes = _shingle_sets(texts, n)
    repeated, selected = find_duplicates(shingles)
    columns = (
        shingles[selected],
        np.repeat(doc_ids.to_numpy(), sizes)[selected],
        repeated[selected],
    )
    return pack(columns[0] % buckets, columns, _SHINGLE_RECORD)


def _partition_unshared_counts(buckets: int, shingles, doc_ids, repeated):
    doc_counts = np.unique(
        doc_ids[~(repeated | find_duplicates(shingles)[0])], return_counts=True
    )
    return pack(hash_to_bucket(doc_counts[0], buckets), doc_counts, _COUNT_RECORD)


def _summarize_sets(n: int, threshold: Fraction, doc_ids, texts, unshared):
    shingles, sizes = _shingle_sets(texts, n)
    digests = [
        xxhash.xxh3_128_digest(doc_set)
        for doc_set in np.split(shingles, np.cumsum(sizes)[:-1])
    ]
    is_candidate = meets_threshold(
        sizes - unshared.fill_null(0).to_numpy(), sizes, threshold
    )
    is_candidate &= (sizes > 0) & doc_ids.is_valid().to_numpy(zero_copy_only=False)
    candidate_sets = to_list_array(
        shingles[np.repeat(is_candidate, sizes)], sizes_to_offsets(sizes * is_candidate)
    )
    return doc_ids, sizes, pa.array(digests, mask=~is_candidate), candidate_sets


def _document_sets(
    docs: DataFrame,
    n: int,
    threshold: Fraction,
    id_column: str,
    text_column: str,
    scratch_dir: OwnPath,
) -> DataFrame:
    """Return each document's set size, plus the set and its digest if enough shingles are shared."""
    if n < 1:
        raise ValueError("a shingle has at least one word")
    texts = docs.select(F.col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "doc_id", "text"
    )
    texts = deduplicate_by_id(texts, "doc_id", "text")
    buckets = estimate_bucket_count(texts)
    texts_with_id = texts.filter("doc_id IS NOT NULL")
    by_shingle = map_blocks(
        texts_with_id, partial(_partition_shingles, n, buckets), PACKED_BUCKET_FIELDS
    )
    partition_counts = partial(_partition_unshared_counts, buckets)
    by_doc = map_buckets(
        by_shingle,
        _SHINGLE_RECORD,
        partition_counts,
        PACKED_BUCKET_FIELDS,
        settle_repeats,
    )
    unshared = stage(
        map_buckets(by_doc, _COUNT_RECORD, sum_by_key, "doc_id long, unshared long"),
        scratch_dir,
    )
    fields = "doc_id long, size long, digest binary, shingles array<long>"
    summarize = partial(_summarize_sets, n, threshold)
    texts_with_counts = texts.join(unshared.hint("merge"), "doc_id", "left")
    return stage(map_blocks(texts_with_counts, summarize, fields), scratch_dir)


def _group_identical_sets(sets: DataFrame) -> DataFrame:
    """Return the minimum ``doc_id`` and the document count for each distinct candidate set."""
    candidates = sets.filter("digest IS NOT NULL").groupBy("digest")
    return candidates.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))


def _iter_tile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileRow]:
    for batch in batches:
        *keys, shingles = batch.columns
        low, high, *other_columns = (key.to_numpy().tolist() for key in keys)
        end_offsets = np.cumsum(shingles.value_lengths().to_numpy())
        sets = np.split(shingles.flatten().to_numpy(), end_offsets[:-1])
        yield from map(_TileRow, zip(low, high), *other_columns, sets)


def _compute_tile_edges(rows: Sequence[_TileRow], threshold: Fraction) -> _TileEdges:
    tiles, blocks, doc_ids, copies, sets = zip(*rows)
    left, right = (np.flatnonzero(np.array(blocks) == block) for block in tiles[0])
    sizes = np.array([len(doc_set) for doc_set in sets])
    overlaps = count_overlaps([sets[row] for row in left], [sets[row] for row in right])
    unions = sizes[left, None] + sizes[right] - overlaps
    is_match = meets_threshold(overlaps, unions, threshold)
    on_diagonal = tiles[0][0] == tiles[0][1]
    cells = np.nonzero(np.triu(is_match, 1) if on_diagonal else is_match)
    similarity = overlaps[cells] / unions[cells]
    return _TileEdges(
        np.array(doc_ids), np.array(copies), left[cells[0]], right[cells[1]], similarity
    )


def _emit_pairs(links: _TileEdges):
    endpoints = links.doc_ids[links.first], links.doc_ids[links.second]
    return np.minimum(*endpoints), np.maximum(*endpoints), links.similarity


def _emit_spanning_forest(links: _TileEdges):
    """Emit one row per linked node in the tile, instead of one per link."""
    size = len(links.doc_ids)
    degrees = np.bincount(links.first, links.copies[links.second], size).astype(
        np.int64
    )
    degrees += np.bincount(links.second, links.copies[links.first], size).astype(
        np.int64
    )
    roots = links.doc_ids[find_connected_components(size, links.first, links.second)]
    return links.doc_ids[degrees > 0], roots[degrees > 0], degrees[degrees > 0]


class _SimilaritySelfJoin:
    """A self-join of the distinct sets, computed by multiplying their matrix by its transpose."""

    def __init__(
        self,
        sets: DataFrame,
        threshold: Fraction,
        block_rows: int,
        scratch_dir: OwnPath,
    ):
        self._threshold = threshold
        self._block_rows = block_rows
        self._within = scratch_dir
        self.equal_sets = stage(_group_identical_sets(sets), scratch_dir)
        representatives = self.equal_sets.drop("digest").hint("merge")
        matrix = sets.filter("digest IS NOT NULL").join(representatives, "doc_id")
        self._matrix = stage(matrix.drop("digest"), scratch_dir)
        self._rows = row_prefixes(self._matrix, threshold, scratch_dir)
        self._blocked = self._in_blocks(
            self._rows.withColumn("family", F.lit(None).cast("long"))
        )

    def pairs(self) -> DataFrame:
        """Return all pairs that meet the similarity threshold."""
        fields = "doc_id long, other_id long, similarity double"
        return self._multiply(
            assign_candidate_tiles(self._blocked, self._threshold), _emit_pairs, fields
        )

    def counted_forest(self) -> DataFrame:
        """Return ``node``-``anchor`` edges spanning the components, with full ``links`` counts."""
        return self._forest(assign_candidate_tiles(self._blocked, self._threshold))

    def forest(self) -> DataFrame:
        """Return ``node``-``anchor`` edges spanning the components, computing fewer tiles."""
        multi_block_rows = self._blocked.filter("blocks > 1")
        if multi_block_rows.isEmpty():
            return self.counted_forest().drop("links")
        spanning_edges = self._forest(
            assign_spanning_tiles(multi_block_rows, self._threshold)
        ).drop("links")
        components = connected_components(spanning_edges, self._within)
        large_components = (
            components.groupBy("component")
            .count()
            .filter(8 * F.col("count") >= self._block_rows)
        )
        clusters = join_skewed_aggregate(
            components, large_components, "component"
        ).select("node", "component")
        rows = self._rows.join(clusters.toDF("doc_id", "family"), "doc_id", "left")
        remaining_edges = self._forest(
            assign_candidate_tiles(self._in_blocks(rows), self._threshold)
        )
        return remaining_edges.drop("links").union(components)

    def _in_blocks(self, rows: DataFrame) -> DataFrame:
        return assign_blocks(rows, self._block_rows, self._within)

    def _forest(self, assignments: DataFrame) -> DataFrame:
        fields = "node long, anchor long, links long"
        return stage(
            self._multiply(assignments, _emit_spanning_forest, fields), self._within
        )

    def _multiply(
        self,
        assignments: DataFrame,
        emit: Callable[[_TileEdges], Sequence],
        fields: str,
    ) -> DataFrame:
        """Compute the assigned tiles and apply ``emit`` to each tile's edges."""
        schema = arrow_schema(fields)
        threshold = self._threshold

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, tile_rows in groupby(_iter_tile_rows(batches), attrgetter("tile")):
                if len(rows := list(tile_rows)) > 1:
                    yield to_record_batch(
                        emit(_compute_tile_edges(rows, threshold)), schema
                    )

        tile_key = F.least("block", "other").alias("low"), F.greatest(
            "block", "other"
        ).alias("high")
        inputs = self._matrix.join(assignments.hint("merge"), "doc_id")
        inputs = inputs.select(*tile_key, "block", "doc_id", "copies", "shingles")
        by_tile = inputs.repartition("low", "high").sortWithinPartitions(
            "low", "high", "doc_id"
        )
        return by_tile.mapInArrow(process_partition, fields)


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    Returns ``doc_id``, ``other_id`` (the higher id) and ``similarity``. Each set is identified by
    its ``representative_id`` from :func:`cluster_near_duplicates`, which also documents edge cases.
    """
    min_similarity = _as_fraction(threshold)
    with create_scratch_folder(docs.sparkSession, "jaccard") as scratch_dir:
        sets = _document_sets(
            docs, shingle_words, min_similarity, id_column, text_column, scratch_dir
        )
        return stage(
            _SimilaritySelfJoin(sets, min_similarity, block_rows, scratch_dir).pairs()
        )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents whose word shingles have a Jaccard similarity of at least ``threshold``.

    Returns each document's integer ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component) and ``representative_id`` (the smallest id with an identical set).
    Text is split on ASCII whitespace, with A-Z lowercased. ``count_links`` adds ``n_links``, the
    number of other documents it matches, at a cost quadratic in the size of the largest cluster.

    A text shorter than a shingle yields one shingle. A null or empty text has no shingles or links.
    Texts are never truncated. Rows are deduplicated by id, keeping the text that sorts last. A row
    with a null id has no links and a null cluster. Other columns are ignored, and an empty input
    gives an empty result.
    """
    min_similarity = _as_fraction(threshold)
    with create_scratch_folder(docs.sparkSession, "jaccard") as scratch_dir:
        sets = _document_sets(
            docs, shingle_words, min_similarity, id_column, text_column, scratch_dir
        )
        self_join = _SimilaritySelfJoin(sets, min_similarity, block_rows, scratch_dir)
        forest = self_join.counted_forest() if count_links else self_join.forest()
        components = connected_components(forest.select("node", "anchor"), scratch_dir)
        per_set = self_join.equal_sets.withColumnRenamed("doc_id", "node")
        per_set = per_set.join(components, "node", "left")
        columns = [
            F.col("size").alias("n_shingles"),
            F.coalesce("component", "node", "doc_id").alias("component_id"),
            F.coalesce("node", "doc_id").alias("representative_id"),
        ]
        if count_links:
            degrees = forest.groupBy("node").agg(F.sum("links").alias("links"))
            per_set = per_set.join(degrees, "node", "left")
            columns.append(
                F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links")
            )
        singletons = sets.filter("digest IS NULL")
        clusters = sets.join(per_set, "digest").unionByName(
            singletons, allowMissingColumns=True
        )
        return stage(clusters.select("doc_id", *columns))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the lowest-id document of each cluster from :func:`cluster_near_duplicates`.

    All columns are preserved. Rows with a null id or no words match no others and are all kept.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, threshold, id_column, text_column
    )
    join_key = unique_column_name()
    duplicate_ids = clusters.filter("doc_id > component_id").select(
        F.col("doc_id").alias(join_key)
    )
    unique_docs = deduplicate_by_id(docs, id_column, text_column)
    return unique_docs.join(
        duplicate_ids.hint("merge"), F.col(id_column) == F.col(join_key), "left_anti"
    )
