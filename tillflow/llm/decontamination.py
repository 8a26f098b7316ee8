"""Detect benchmark contamination with suffix arrays and drop the affected training documents.

Each block of training documents is a shard with its own suffix array, built and searched by the
task that reads it, so the corpus is never shuffled. Every suffix of every benchmark item is
binary-searched in every shard. Words are compared as strings, not as hashes.

The benchmark is broadcast to tasks. Its size is measured first; if it exceeds
``BENCHMARK_CHUNK_BYTES``, it is split into chunks, with one pass over the corpus per chunk.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_list_array,
    range_coverage_mask,
    sizes_to_offsets,
    run_starts,
    segment_sums,
)
from tillflow.llm.suffix_arrays import SEPARATOR_TOKEN, SuffixArray
from tillflow.llm.tables import stage
from tillflow.llm.tasks import with_derived_columns, sanitize_text, unique_column_name
from tillflow.llm.words import LOWER_ALPHANUMERIC, Words
from tillflow.storage.scratch import create_scratch_folder

BENCHMARK_CHUNK_BYTES = 16 << 20

_ITEM_OVERHEAD_BYTES = 32


class _Tokens:
    """Texts encoded as one sequence of token IDs, with a separator after each text.

    Out-of-vocabulary words cannot be part of a match, so they are also encoded as separators.
    """

    def __init__(self, words: Words, vocabulary: pa.Array) -> None:
        token_ids = (words.numbers_in(vocabulary) + 1).astype(
            np.min_scalar_type(len(vocabulary))
        )
        self.values = np.insert(token_ids, words.offsets[1:], SEPARATOR_TOKEN)
        self.offsets = sizes_to_offsets(words.counts + 1)

    def coordinates(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert each flat position to a text index and a word offset within that text."""
        text_indices = np.searchsorted(self.offsets, positions, "right") - 1
        return text_indices, positions - self.offsets[text_indices]


def _tokenize(texts: pa.Array) -> Words:
    return Words(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)


class _BenchmarkIndex:
    """One benchmark chunk, tokenized and encoded for searching."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = _tokenize(items["text"].combine_chunks())
        ids = pc.dictionary_encode(
            items["item_id"].combine_chunks(), null_encoding="encode"
        )
        self.item_ids = ids.dictionary
        self.item_numbers = ids.indices.to_numpy()
        self.vocabulary = pc.unique(words.strings)
        self.tokens = _Tokens(words, self.vocabulary)
        windows = np.minimum(words.counts, window).astype(np.min_scalar_type(window))
        self.min_lengths = np.repeat(windows, words.counts + 1)


def _longest_match_per_item(matches: np.ndarray) -> np.ndarray:
    doc, item, start, item_start, length = matches
    order = np.lexsort((item_start, start, -length, item, doc))
    return matches[:, order[run_starts(doc[order], item[order])]]


def _search_shard(test: _BenchmarkIndex, texts: pa.Array):
    words = _tokenize(texts)
    shard = _Tokens(words, test.vocabulary)
    match_lengths = np.zeros(len(shard.values), np.int64)
    candidates = [np.empty((5, 0), np.int64)]
    matches = SuffixArray(shard.values).maximal_matches(
        test.tokens.values, test.min_lengths
    )
    for length, benchmark_positions, positions in matches:
        match_lengths[positions] = length
        docs, starts = shard.coordinates(positions)
        rows, item_starts = test.tokens.coordinates(benchmark_positions)
        columns = (
            docs,
            test.item_numbers[rows],
            starts,
            item_starts,
            np.full_like(docs, length),
        )
        candidates.append(_longest_match_per_item(np.stack(columns)))
    docs, items, *location = _longest_match_per_item(np.concatenate(candidates, axis=1))
    longest_matches = pa.StructArray.from_arrays(
        [test.item_ids.take(items), *location],
        ["item_id", "start", "item_start", "length"],
    )
    match_starts = np.flatnonzero(match_lengths)
    is_hit = range_coverage_mask(
        len(match_lengths), match_starts, match_starts + match_lengths[match_starts]
    )
    _, hits = shard.coordinates(np.flatnonzero(is_hit))
    result = (
        words.counts,
        to_list_array(hits, sizes_to_offsets(segment_sums(is_hit, shard.offsets))),
        to_list_array(
            longest_matches, np.searchsorted(docs, np.arange(len(texts) + 1))
        ),
    )
    return [pa.StructArray.from_arrays(result, ["n_words", "hit_words", "matches"])]


def _parts(items: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Yield benchmark chunks of up to roughly ``part_bytes``, keeping each item's rows together."""
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)).first()[0] or 0
    )
    n_chunks = total_bytes // part_bytes + 1
    for chunk_id in range(n_chunks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(n_chunks)) == chunk_id
        ).toArrow()


def _with_match_results(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    text_column: str,
    part_bytes: int,
    result_col: str,
) -> DataFrame:
    """Add the struct column ``result_col`` with the merged matches from all benchmark chunks."""
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    match_type = (
        f"struct<item_id: {id_type}, start: long, item_start: long, length: long>"
    )
    result_type = (
        f"struct<n_words: long, hit_words: array<int>, matches: array<{match_type}>>"
    )

    def search_chunk(df: DataFrame, chunk: pa.Table, output_col: str) -> DataFrame:
        search = partial(_search_shard, _BenchmarkIndex(chunk, window))
        return with_derived_columns(
            df, [sanitize_text(text_column)], search, f"{output_col} {result_type}"
        )

    chunks = _parts(items, part_bytes)
    docs = search_chunk(docs, next(chunks), result_col)
    chunk_col = unique_column_name()
    previous_folder = None
    for chunk in chunks:
        # Materialize intermediate results so that tasks hold only one chunk at a time.
        folder = create_scratch_folder(docs.sparkSession, "findings")
        docs = search_chunk(stage(docs, folder), chunk, chunk_col)
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
        old = F.col(result_col)
        new = F.col(chunk_col)
        hits = F.array_sort(F.array_union(old["hit_words"], new["hit_words"]))
        merged = old.withField("hit_words", hits)
        merged = merged.withField(
            "matches", F.array_sort(F.concat(old["matches"], new["matches"]))
        )
        docs = docs.withColumn(result_col, merged).drop(chunk_col)
    return docs


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_column: str = "text",
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Find spans where a document shares at least ``window`` consecutive words with a benchmark item.

    ``benchmark`` has columns ``item_id`` and ``text``. Items shorter than ``window`` must match in
    full. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The
    following columns are added, replacing any with the same name:

    * ``n_words``: the number of words in the document.
    * ``hit_words``: the zero-based positions of all words inside a match.
    * ``matches``: the longest match for each matching item, with its ``item_id``, ``start`` in the
      document, ``item_start`` and ``length``. Ties are broken by earliest position.

    Null and empty texts on either side never match. Texts are never truncated. Each document row is
    processed independently, so duplicate rows are preserved. Items with the same ID, including a
    null ID, are treated as one item. An empty benchmark produces no matches, and an empty corpus
    returns an empty result.
    """
    result_col = unique_column_name()
    results = _with_match_results(
        docs, benchmark, window, text_column, part_bytes, result_col
    )
    fields = results.schema[result_col].dataType.names
    return results.withColumns(
        {field: F.col(result_col)[field] for field in fields}
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, text_column: str = "text"
) -> DataFrame:
    """Drop rows matched by :func:`find_benchmark_matches` and return the rest unchanged."""
    result_col = unique_column_name()
    results = _with_match_results(
        docs, benchmark, window, text_column, BENCHMARK_CHUNK_BYTES, result_col
    )
    return results.filter(F.size(F.col(result_col)["matches"]) == 0).drop(result_col)
