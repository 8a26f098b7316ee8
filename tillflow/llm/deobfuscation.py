"""Normalize leetspeak, inserted spacing and repeated letters with a noisy-channel model.

Each character of a word has a few candidates: keep it, drop it, or replace it with a lookalike
letter. The channel model assigns a cost to each candidate, a character model assigns a cost to each
resulting spelling, and the Viterbi algorithm finds the lowest-cost path through this lattice. Each
task decodes the distinct words of its block in vectorized batches. Adjacent words that score better
as one word are then decoded again together, so that the spaces between them can also be dropped.
Costs are negative natural log-probabilities.
"""

from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_list_array,
    expand_ranges,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    segment_sums,
)
from tillflow.llm.character_model import (
    BITS,
    HISTORY_BITS,
    HISTORY_MASK,
    CharacterModel,
    code_points,
    count_ngrams,
    encode_ngrams,
    to_symbols,
)
from tillflow.llm.tables import stage
from tillflow.llm.tasks import (
    block_slices,
    with_derived_columns,
    map_blocks,
    sanitize_text,
)
from tillflow.llm.words import Words
from tillflow.storage.scratch import create_scratch_folder

# Maps each leetspeak character to the letters it can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "tl",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
}
SEPARATORS = " .-_*~,/"

_LOOKALIKE_COST = 3.0
_MARK_INSIDE_WORD_COST = 5.0
_DIGIT_IN_WORD_COST = 7.0
_SEPARATOR_COST = 7.0
_SPACED_SEPARATOR_COST = 0.3
_SPACED_BOUNDARY_COST = 2.0
_DOUBLING_COST = 7.0
_STRETCHING_COST = 0.3
_TRIPLE_LETTER_COST = 4.0

# Cap on the cost of a word prefix, because gibberish is unlikely in any context.
_MAX_INITIAL_COST = 16.0

# Minimum number of consecutive single characters to treat as a possible spaced-out word.
_MIN_SPACED_RUN_LENGTH = 3
_SINGLE_CHARACTER = r"""^["'(]?[\pL0-9@$!|+][.,;:!?"')]*$"""

# Longer strings are not real words. Decode them in chunks of this length to bound the search.
_CHUNK_LENGTH = 128
# The chunk IDs of one search must fit in the bits not used by the history.
_SEARCH_CHARACTERS = 1 << (63 - HISTORY_BITS)

_REMEMBERED_SPANS = 100_000
_MAX_CACHED_SPAN_LENGTH = 32

_KEEP, _DROP, _FIRST_LOOKALIKE = range(3)
_EPSILON_SYMBOL = -1

_LOOKALIKE_CODE_POINTS = np.array(
    [
        list(map(ord, LOOKALIKES.get(chr(point), "").ljust(2, "\0")))
        for point in range(128)
    ]
)
_IS_SEPARATOR = np.array([chr(point) in SEPARATORS for point in range(128)])


class _Spans:
    """Lowercased texts, dictionary-encoded over their ``distinct`` words and spaced-out runs."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(texts)
        encoded = pc.dictionary_encode(words.strings)
        self.distinct = pc.utf8_lower(encoded.dictionary)
        self.codes = encoded.indices.to_numpy().copy()
        self.offsets = words.offsets
        is_single_char = pc.match_substring_regex(self.distinct, _SINGLE_CHARACTER)
        positions = np.flatnonzero(
            is_single_char.to_numpy(zero_copy_only=False)[self.codes]
        )
        run_ids = positions - np.arange(len(positions))
        starts = np.flatnonzero(run_starts(run_ids, words.owners[positions]))
        sizes = np.diff(starts, append=len(positions))
        self.merge(
            positions[starts][sizes >= _MIN_SPACED_RUN_LENGTH],
            sizes[sizes >= _MIN_SPACED_RUN_LENGTH],
        )

    def merge(self, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Merge each run of spans into one span and return the entries appended to ``distinct``."""
        members = self.distinct.take(self.codes[expand_ranges(starts, sizes)])
        merged = pc.binary_join(to_list_array(members, sizes_to_offsets(sizes)), " ")
        self.codes[starts] = len(self.distinct) + np.arange(len(merged))
        removed_indices = expand_ranges(starts + 1, sizes - 1)
        self.distinct = pa.concat_arrays([self.distinct, merged])
        self.codes = np.delete(self.codes, removed_indices)
        self.offsets = self.offsets - np.searchsorted(removed_indices, self.offsets)
        return merged


def _build_lattice(
    points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each character's candidates and channel costs. Invalid candidates cost infinity."""
    ascii_points = np.minimum(points, 127)
    substitutions = _LOOKALIKE_CODE_POINTS[ascii_points]
    is_lookalike = substitutions[:, 0] > 0
    in_word = (to_symbols(points) > 0) | is_lookalike
    after_word = np.roll(in_word, 1)
    before_word = np.roll(in_word, -1)
    is_isolated = in_word & ~after_word & ~before_word
    is_inner_separator = _IS_SEPARATOR[ascii_points] & after_word & before_word
    is_inner_separator[offsets[1:] - 1] = False
    is_spacing = is_inner_separator & np.roll(is_isolated, 1)
    is_spacing &= np.roll(is_isolated, -1) | np.roll(is_spacing, 2)
    is_repeat = in_word & (points == np.roll(points, 1))
    is_triple = is_repeat & np.roll(is_repeat, 1)
    is_digit = (points >= ord("0")) & (points <= ord("9"))

    costs = np.full((len(points), 4), np.inf, np.float32)
    costs[:, _KEEP] = 0
    costs[is_lookalike & before_word & ~np.roll(is_repeat, -1), _KEEP] = (
        _MARK_INSIDE_WORD_COST
    )
    costs[is_digit, _KEEP] = _DIGIT_IN_WORD_COST
    costs[is_triple & ~is_lookalike, _KEEP] = _TRIPLE_LETTER_COST
    costs[is_spacing, _KEEP] = _SPACED_BOUNDARY_COST
    costs[is_inner_separator, _DROP] = _SEPARATOR_COST
    costs[is_spacing, _DROP] = _SPACED_SEPARATOR_COST
    costs[is_repeat, _DROP] = _DOUBLING_COST
    costs[is_triple | np.roll(is_triple, -1), _DROP] = _STRETCHING_COST
    costs[:, _FIRST_LOOKALIKE:][substitutions > 0] = _LOOKALIKE_COST
    candidates = np.column_stack(
        [points, np.full_like(points, _EPSILON_SYMBOL), substitutions]
    )
    return candidates.astype(np.int32), costs


def _best_path_per_state(states: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the index of the first lowest-cost path into each state, in ascending state order."""
    order = np.argsort(states, kind="stable")
    starts = run_starts(states[order])
    min_costs = np.minimum.reduceat(costs[order], np.flatnonzero(starts))
    best_paths = order[costs[order] == min_costs[np.cumsum(starts) - 1]]
    return best_paths[run_starts(states[best_paths])]


def viterbi(
    model: CharacterModel,
    candidates: np.ndarray,
    channel_costs: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each character's candidate on the lowest-cost path through its lattice chunk."""
    chunk_ids = np.arange(len(offsets) - 1)
    histories = np.zeros(len(chunk_ids), np.int64)
    costs = np.zeros(len(chunk_ids))
    active, steps = chunk_ids, []
    while len(active):
        positions = offsets[chunk_ids[active]] + len(steps)
        rows, options = np.nonzero(np.isfinite(channel_costs[positions]))
        backpointers = active[rows]
        positions = positions[rows]
        chunk_ids = chunk_ids[backpointers]
        points = candidates[positions, options]
        symbols = to_symbols(points)
        is_dropped = points == _EPSILON_SYMBOL
        ngrams = histories[backpointers] << BITS | symbols
        model_costs = np.where(
            is_dropped | (ngrams == 0), 0, -model.log_probability(ngrams)
        )
        costs = costs[backpointers] + channel_costs[positions, options] + model_costs
        next_histories = (ngrams & HISTORY_MASK) * (symbols > 0)
        is_last = positions == offsets[chunk_ids + 1] - 1
        histories = (
            np.where(is_dropped, histories[backpointers], next_histories) * ~is_last
        )
        best = _best_path_per_state(chunk_ids << HISTORY_BITS | histories, costs)
        chunk_ids = chunk_ids[best]
        histories = histories[best]
        costs = costs[best]
        steps.append(
            (
                backpointers[best],
                positions[best],
                points[best],
                np.flatnonzero(is_last[best]),
            )
        )
        active = np.flatnonzero(~is_last[best])
    decoded = np.empty(len(candidates), np.int32)
    for backpointers, positions, points, finished in reversed(steps):
        active = np.concatenate([active, finished])
        decoded[positions[active]] = points[active]
        active = backpointers[active]
    return decoded


def _is_ambiguous(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of spans containing both a letter and a character with multiple candidates."""
    ascii_points = np.minimum(points, 127)
    is_letter = to_symbols(points) > 0
    has_alternatives = _IS_SEPARATOR[ascii_points] & np.roll(is_letter, -1)
    has_alternatives[offsets[1:] - 1] = False
    has_alternatives |= (_LOOKALIKE_CODE_POINTS[:, 0] > 0)[ascii_points] | is_letter & (
        points == np.roll(points, 1)
    )
    return (segment_sums(has_alternatives, offsets) > 0) & (
        segment_sums(is_letter, offsets) > 0
    )


def _decode(model: CharacterModel, spans: pa.Array) -> pa.Array:
    points, offsets = code_points(spans)
    candidates, channel_costs = _build_lattice(points, offsets)
    positions = np.arange(len(points)) - offsets[parent_indices(offsets)]
    bounds = np.append(np.flatnonzero(positions % _CHUNK_LENGTH == 0), len(points))
    decoded = points.copy()
    for batch in block_slices(np.diff(bounds), _SEARCH_CHARACTERS):
        char_slice = slice(bounds[batch.start], bounds[batch.stop])
        chunk_offsets = bounds[batch.start : batch.stop + 1] - char_slice.start
        decoded[char_slice] = viterbi(
            model, candidates[char_slice], channel_costs[char_slice], chunk_offsets
        )
    decoded[offsets[1:] - 1] = ord("\n")
    lines = decoded[decoded != _EPSILON_SYMBOL].tobytes().decode("utf-32-le")
    return pa.array(lines.split("\n")[:-1], pa.string())


def _decode_cached(
    model: CharacterModel, spans: pa.Array, known: dict[str, str]
) -> pa.Array:
    """Decode spans using ``known`` as a cache, running :func:`_decode` only on cache misses."""
    if len(known) > _REMEMBERED_SPANS:
        known.clear()
    raw_spans = spans.to_numpy(zero_copy_only=False)
    misses = list({span for span in raw_spans if span not in known})
    decoded = _decode(model, pa.array(misses, pa.string())).to_numpy(
        zero_copy_only=False
    )
    decoded_by_span = dict(zip(misses, decoded))
    known.update(
        (span, decoded_by_span[span])
        for span in misses
        if len(span) <= _MAX_CACHED_SPAN_LENGTH
    )
    return pa.array(
        [decoded_by_span.get(span, known.get(span)) for span in raw_spans], pa.string()
    )


def _find_split_words(
    model: CharacterModel, spans: _Spans, spellings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of each run of spans where removing any one space lowers the cost.

    Removing a space saves the left word's end-of-word cost and conditions the right word's prefix
    on the left word. The other character-model costs are unchanged.
    """
    points, offsets = code_points(spellings)
    symbols = to_symbols(points)
    starts = offsets[:-1]
    end_ngrams = encode_ngrams(points)[offsets[1:] - 1]
    limits = np.where(symbols[starts] > 0, _MAX_INITIAL_COST, -np.inf)
    prefix_costs = np.minimum(
        model.opening_costs(symbols, starts, np.zeros_like(starts), limits), limits
    )
    end_costs = np.where(end_ngrams > 0, -model.log_probability(end_ngrams), -np.inf)
    savings = (
        end_costs[spans.codes]
        + prefix_costs[np.roll(spans.codes, -1)]
        - _SEPARATOR_COST
    )
    savings[spans.offsets[spans.offsets > 0] - 1] = 0
    gaps = np.flatnonzero(savings > 0)
    left = spans.codes[gaps]
    right = spans.codes[gaps + 1]
    savings = savings[gaps]
    merged_costs = model.opening_costs(
        symbols, starts[right], end_ngrams[left] >> BITS, savings
    )
    gaps = gaps[merged_costs < savings]
    run_offsets = np.flatnonzero(run_starts(gaps - np.arange(len(gaps))))
    return gaps[run_offsets], np.diff(run_offsets, append=len(gaps)) + 1


def restore(
    model: CharacterModel, texts: pa.Array, known: dict[str, str] | None = None
) -> pa.Array:
    """Return the most likely deobfuscated form of each text, lowercased and single-spaced.

    ``known`` is a bounded cache of decoded words that can be shared by calls using the same model.
    """
    spans = _Spans(texts)
    is_ambiguous = _is_ambiguous(*code_points(spans.distinct))
    decoded = _decode_cached(
        model, spans.distinct.filter(is_ambiguous), {} if known is None else known
    )
    restored = pc.replace_with_mask(spans.distinct, is_ambiguous, decoded)
    merged = _decode(model, spans.merge(*_find_split_words(model, spans, restored)))
    restored = pa.concat_arrays([restored, merged])
    return pc.binary_join(to_list_array(restored.take(spans.codes), spans.offsets), " ")


def _count_plain_words(texts: pa.Array):
    spans = _Spans(texts)
    words = pc.ascii_trim(spans.distinct, punctuation)
    counts = np.bincount(spans.codes, minlength=len(words))
    letters = pc.replace_substring(pc.replace_substring(words, "-", ""), "'", "")
    is_plain = pc.utf8_is_alpha(letters).to_numpy(zero_copy_only=False) & (counts > 0)
    return count_ngrams(words.filter(is_plain), counts[is_plain])


def train_character_model(
    docs: DataFrame, text_column: str = "text", max_ngrams: int = 500_000
) -> CharacterModel:
    """Train a model on alphabetic words, keeping the ``max_ngrams`` most frequent n-grams.

    The size is capped because the model is broadcast to tasks. Pruned n-grams back off to the lower
    orders, which are aggregated over all n-grams and are not pruned.
    """
    texts = docs.select(sanitize_text(text_column))
    partial_counts = map_blocks(texts, _count_plain_words, "ngram long, n long")
    total = F.sum("n").alias("n")
    ngram = F.col("ngram")
    with create_scratch_folder(docs.sparkSession, "ngrams") as workspace:
        ngram_counts = stage(partial_counts.groupBy("ngram").agg(total), workspace)
        top_ngrams = ngram_counts.orderBy(F.desc("n"), "ngram").limit(max_ngrams)
        suffixes = ngram_counts.groupBy(
            ngram.bitwiseAND(HISTORY_MASK).alias("ngram")
        ).agg(total)
        by_history = ngram_counts.groupBy(F.shiftright(ngram, BITS).alias("history"))
        histories = by_history.agg(F.count("*").alias("kinds"), total)
        return CharacterModel(
            top_ngrams.toArrow(), suffixes.toArrow(), histories.toArrow()
        )


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``restored_text`` column. Null or empty texts produce ``""``."""
    input_cols = [sanitize_text(text_column)]
    restore_batch = partial(restore, model, known={})
    return with_derived_columns(
        docs, input_cols, lambda texts: [restore_batch(texts)], "restored_text string"
    )
