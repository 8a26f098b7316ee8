"""Remove spans that already occur in an earlier document, using De Bruijn graph compaction.

Each sequence of ``k`` words (a k-mer) is an edge from its first ``k - 1`` words to its last
``k - 1`` words, so a document is a walk through the graph and a shared span is a path traversed by
multiple documents.

1. Filter out the k-mers that occur only once, which are the majority.
2. Group the rest into edges and keep those that occur in two or more documents.
3. Compact the nonbranching paths of these edges with joins, so that each span is one row.
4. Verify each path by reading its words back from the documents and comparing them, so that a
   k-mer hash collision can never cause a word to be removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    range_coverage_mask,
    to_flat_bytes,
    adjacent_duplicate_mask,
    find_duplicates,
    run_starts,
    segment_sums,
)
from tillflow.llm.parcels import (
    PACKED_BUCKET_FIELDS,
    estimate_bucket_count,
    map_buckets,
    pack,
    settle_repeats,
)
from tillflow.llm.tables import (
    join_skewed_aggregate,
    select_texts_with_id,
    deduplicate_by_id,
    stage,
    join_document_results,
)
from tillflow.llm.tasks import (
    with_derived_columns,
    map_blocks,
    sanitize_text,
    unique_column_name,
)
from tillflow.llm.words import Words
from tillflow.storage.scratch import create_scratch_folder

_OCCURRENCE = np.dtype(
    [("kmer", "i8"), ("doc_id", "i8"), ("start", "i4"), ("repeated", "?")]
)


def _partition_kmers(k: int, buckets: int, doc_ids: pa.Array, texts: pa.Array):
    """Hash-partition k-mers, sending only one occurrence per block to each k-mer's own bucket.

    The other occurrences are known duplicates, so their keys are salted. This prevents bucket skew
    when a span appears in a large fraction of the documents.
    """
    words = Words(texts)
    starts, kmers = words.windows(k)
    text_indices = words.owners[starts]
    repeated, is_representative = find_duplicates(kmers)
    columns = (
        kmers,
        doc_ids.to_numpy()[text_indices],
        starts - words.offsets[text_indices],
        repeated,
    )
    return pack(
        np.where(is_representative, kmers, kmers ^ starts) % buckets,
        columns,
        _OCCURRENCE,
    )


def _filter_repeated(kmers, doc_ids, starts, repeated):
    order = np.argsort(kmers)
    repeated_indices = order[
        adjacent_duplicate_mask(run_starts(kmers[order])) | repeated[order]
    ]
    return kmers[repeated_indices], doc_ids[repeated_indices], starts[repeated_indices]


def find_repeated_kmers(texts: DataFrame, k: int) -> DataFrame:
    """Return ``kmer``, ``doc_id`` and ``start`` for every occurrence of a repeated k-mer."""
    # Sort so that a retried task forms the same blocks and salts the same occurrences.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    packed_buckets = map_blocks(
        sorted_texts,
        partial(_partition_kmers, k, estimate_bucket_count(texts)),
        PACKED_BUCKET_FIELDS,
    )
    schema_ddl = "kmer long, doc_id long, start int"
    return map_buckets(
        packed_buckets, _OCCURRENCE, _filter_repeated, schema_ddl, settle_repeats
    )


def find_shared_edges(occurrences: DataFrame) -> DataFrame:
    """Return the edges shared by multiple documents, with the position of their first occurrence.

    ``from_node`` and ``to_node`` identify an edge's two (k - 1)-mers together with the set of
    positions at which the edge leaves or enters them. Two edges therefore share a node if and only
    if it is nonbranching: no walk merges, diverges, starts or ends between them.
    """
    edges = occurrences.groupBy("kmer").agg(
        F.min(F.struct("doc_id", "start")).alias("source"),
        F.max("doc_id").alias("last_doc_id"),
        F.bit_xor(F.xxhash64("doc_id", "start")).alias("from_node"),
        F.bit_xor(F.xxhash64("doc_id", F.col("start") + 1)).alias("to_node"),
    )
    shared_edges = edges.filter(F.col("source.doc_id") < F.col("last_doc_id"))
    return shared_edges.select("kmer", "source.*", "from_node", "to_node")


def find_path_endpoints(edges: DataFrame) -> DataFrame:
    """Self-join the edges on their nodes and return the nodes where a path starts or ends.

    ``kmer`` is the path's first edge for a start node and null for an end node.
    """
    outgoing = edges.select("doc_id", "start", F.col("from_node").alias("node"), "kmer")
    incoming = edges.select(
        "doc_id",
        (F.col("start") + 1).alias("start"),
        F.col("to_node").alias("node"),
        F.lit(True).alias("reached"),
    )
    nodes = outgoing.join(incoming, ["node", "doc_id", "start"], "full")
    return nodes.filter("kmer IS NULL OR reached IS NULL").select(
        "doc_id", "start", "kmer"
    )


def compact_paths(endpoints: DataFrame, k: int) -> DataFrame:
    """Return the first ``kmer`` and the ``length`` in words of each nonbranching path.

    A path's edges are contiguous in the first document that contains it, so a document's n-th start
    node pairs with its n-th end node. A single join therefore compacts paths of any length.
    """
    position_window = Window.partitionBy("doc_id").orderBy("start")

    def rank_endpoints(condition: str) -> DataFrame:
        return endpoints.filter(condition).withColumn(
            "path_no", F.row_number().over(position_window)
        )

    end_nodes = rank_endpoints("kmer IS NULL").select(
        "doc_id", "path_no", F.col("start").alias("last")
    )
    paths = rank_endpoints("kmer IS NOT NULL").join(end_nodes, ["doc_id", "path_no"])
    return paths.select(
        "kmer", (F.col("last") - F.col("start") + k - 1).alias("length")
    )


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    """Collect each document's spans into an array, which holds at most one span per word."""
    return spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )


def _word_ranges(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's text index and its start and exclusive end word offsets in the block."""
    text_indices = pc.list_parent_indices(spans).to_numpy()
    starts, lengths = (field.to_numpy() for field in spans.flatten().flatten())
    absolute_starts = words.offsets[text_indices] + starts
    return text_indices, absolute_starts, absolute_starts + lengths


def _hash_spans(doc_ids: pa.Array, texts: pa.Array, spans: pa.Array):
    words = Words(texts)
    text_indices, starts, ends = _word_ranges(words, spans)
    data, offsets = to_flat_bytes(pc.binary_join_element_wise(words.strings, "", " "))
    buffer = memoryview(data)
    byte_ranges = zip(offsets[starts].tolist(), offsets[ends].tolist())
    digests = [xxhash.xxh3_128_digest(buffer[start:end]) for start, end in byte_ranges]
    return (
        doc_ids.take(text_indices),
        starts - words.offsets[text_indices],
        ends - starts,
        digests,
    )


def _find_duplicate_spans(hashed_spans: DataFrame) -> DataFrame:
    sources = hashed_spans.groupBy("digest").agg(
        F.min(F.struct("doc_id", "start")).alias("source")
    )
    duplicates = join_skewed_aggregate(hashed_spans, sources, "digest").filter(
        F.col("doc_id") > F.col("source.doc_id")
    )
    return duplicates.select(
        "doc_id",
        "start",
        "length",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.start").alias("source_start"),
    )


def _find_verified_spans(texts: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("a span has at least one word")
    with create_scratch_folder(texts.sparkSession, "spans") as scratch_dir:
        occurrences = stage(find_repeated_kmers(texts, k), scratch_dir)
        with create_scratch_folder(texts.sparkSession, "graph") as graph_dir:
            endpoints = stage(
                find_path_endpoints(stage(find_shared_edges(occurrences), graph_dir)),
                scratch_dir,
            )
        candidate_spans = occurrences.join(compact_paths(endpoints, k), "kmer")
        spans_by_doc = stage(_group_spans_by_document(candidate_spans), scratch_dir)
        schema_ddl = "doc_id long, start int, length int, digest binary"
        hashed_spans = map_blocks(
            texts.join(spans_by_doc, "doc_id"), _hash_spans, schema_ddl
        )
        return stage(_find_duplicate_spans(stage(hashed_spans, scratch_dir)))


def find_repeated_spans(
    docs: DataFrame,
    min_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Find spans of at least ``min_words`` words that also occur in a document with a smaller id.

    Returns ``doc_id``, ``start`` and ``length`` in words, and the ``source_doc_id`` and
    ``source_start`` of the first occurrence. Spans overlap where the graph branches. Edge cases are
    handled as in :func:`remove_repeated_spans`.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    return _find_verified_spans(
        select_texts_with_id(docs, id_column, text_column), min_words
    )


def _cut(texts: pa.Array, spans: pa.Array):
    words = Words(texts)
    _, starts, ends = _word_ranges(words, spans)
    is_removed = range_coverage_mask(len(words), starts, ends)
    return (
        words.counts,
        segment_sums(is_removed, words.offsets),
        words.joined(~is_removed),
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove spans of ``min_words`` words that also occur in a document with a smaller integer id.

    Adds ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by single spaces),
    replacing columns of the same names. Words are split on ASCII whitespace and compared exactly.

    Null or empty text has no words. Texts are never truncated. Repeats within a single document are
    preserved. Rows are deduplicated by id, keeping the text that sorts last. Rows with a null id are
    retained but excluded from matching. Empty input gives an empty result.
    """
    docs = deduplicate_by_id(docs, id_column, text_column)
    spans = _find_verified_spans(
        select_texts_with_id(docs, id_column, text_column), min_words
    )
    result_column = unique_column_name()
    docs_with_spans = join_document_results(
        docs, id_column, _group_spans_by_document(spans), result_column
    )
    input_columns = sanitize_text(text_column), F.col(result_column)["spans"]
    schema_ddl = "n_words long, n_removed long, kept_text string"
    return with_derived_columns(docs_with_spans, input_columns, _cut, schema_ddl).drop(
        result_column
    )
