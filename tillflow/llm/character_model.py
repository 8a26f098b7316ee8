"""A character-level 5-gram language model of the words in a corpus.

Letters below U+1000, which covers the alphabets from Latin to Tibetan, use their code point as
their symbol. Every other character maps to 0, the word boundary. Each n-gram is encoded by
bit-packing its symbols into one integer, and the history resets at the start of each word.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillflow.llm.arrays import (
    to_flat_bytes,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    sum_by_key,
)

ORDER = 5
BITS = 12
HISTORY_BITS = BITS * (ORDER - 1)
HISTORY_MASK = (1 << HISTORY_BITS) - 1

_SYMBOLS = np.array(
    [point * chr(point).isalpha() for point in range(1 << BITS)], np.int16
)
_LOG_UNSEEN = -np.log(64)


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code points and offsets, with a space appended to each string."""
    terminated = pc.binary_join_element_wise(strings, "", " ")
    utf32_bytes = to_flat_bytes(terminated)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, np.int32), sizes_to_offsets(
        pc.utf8_length(terminated)
    )


def to_symbols(points: np.ndarray) -> np.ndarray:
    """Map code points to model symbols."""
    return _SYMBOLS.take(points, mode="clip")


def encode_ngrams(points: np.ndarray) -> np.ndarray:
    """Encode the n-gram ending at each position from :func:`code_points`, or 0 between words."""
    symbols = to_symbols(points).astype(np.int64)
    ngrams = symbols.copy()
    in_word = np.ones(len(symbols), bool)
    for lag in range(1, ORDER):
        lagged = np.roll(symbols, lag)
        in_word &= lagged > 0
        ngrams |= (lagged * in_word) << (BITS * lag)
    return ngrams


def count_ngrams(words: pa.Array, weights: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct n-grams, including end-of-word n-grams, and their weighted counts."""
    points, offsets = code_points(words)
    ngrams = encode_ngrams(points)
    return sum_by_key(ngrams[ngrams > 0], weights[parent_indices(offsets)][ngrams > 0])


class _SortedLookupTable:
    """A lookup table that uses binary search over sorted integer keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._keys = np.append(keys, np.iinfo(np.int64).max)
        self._values = np.append(values, 0).astype(np.float32)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each key (zero if missing) and a mask of the missing keys."""
        indices = np.searchsorted(self._keys, keys)
        missing = self._keys[indices] != keys
        return np.where(missing, 0, self._values[indices]), missing


class CharacterModel:
    """A Witten-Bell smoothed character model built from :func:`count_ngrams` counts.

    ``longest`` has columns ``ngram`` and ``n`` for some or all highest-order n-grams. ``suffixes``
    has the same columns for all n-grams with their first symbol removed. ``histories`` has the
    number of distinct n-grams (``kinds``) and their total count (``n``) for each ``history``.
    N-grams missing from ``longest`` back off to lower orders.
    """

    def __init__(
        self, longest: pa.Table, suffixes: pa.Table, histories: pa.Table
    ) -> None:
        self._levels: list[tuple[_SortedLookupTable, _SortedLookupTable]] = []
        for order in range(1, ORDER + 1):
            count_table = longest if order == ORDER else suffixes
            ngrams = count_table["ngram"].to_numpy()
            counts = count_table["n"].to_numpy()
            keys, inverse = np.unique(ngrams % (1 << BITS * order), return_inverse=True)
            ngram_counts = np.bincount(inverse, counts, len(keys))
            starts = run_starts(keys >> BITS)
            history_ids = np.cumsum(starts) - 1
            retained_counts = np.bincount(history_ids, ngram_counts)
            if order == ORDER:
                totals = histories.take(
                    pc.index_in(keys[starts] >> BITS, histories["history"])
                )
                normalizers = totals["n"].to_numpy() + totals["kinds"].to_numpy()
            else:
                normalizers = retained_counts + np.bincount(history_ids)
            backoff_mass = normalizers - retained_counts
            lower_probs = np.exp(self._look_up(keys, order - 1))
            probs = (
                ngram_counts + backoff_mass[history_ids] * lower_probs
            ) / normalizers[history_ids]
            backoffs = _SortedLookupTable(
                keys[starts] >> BITS, np.log(backoff_mass / normalizers)
            )
            self._levels.append((_SortedLookupTable(keys, np.log(probs)), backoffs))

    def _look_up(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        if order == 0:
            return np.full(len(ngrams), _LOG_UNSEEN)
        log_probs, backoffs = self._levels[order - 1]
        ngrams = ngrams & ((1 << BITS * order) - 1)
        result, missing = log_probs.get(ngrams)
        if missing.any():
            unseen = ngrams[missing]
            result[missing] = backoffs.get(unseen >> BITS)[0] + self._look_up(
                unseen, order - 1
            )
        return result

    def log_probability(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each n-gram's last symbol given its history."""
        encoded = pc.dictionary_encode(ngrams)
        return self._look_up(encoded.dictionary.to_numpy(), ORDER)[
            encoded.indices.to_numpy()
        ]

    def opening_costs(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        histories: np.ndarray,
        limits: np.ndarray,
    ) -> np.ndarray:
        """Return the negative log-probability of each word prefix at ``starts`` given its history.

        A prefix covers the symbols that the history can affect, at most ``ORDER - 1``. Each cost
        stops accumulating once it reaches its limit.
        """
        costs = np.zeros(len(starts))
        rows = np.flatnonzero(limits > 0)
        histories = histories[rows]
        for step in range(ORDER - 1):
            next_symbols = symbols[starts[rows] + step]
            ngrams = histories << BITS | next_symbols
            costs[rows] -= self.log_probability(ngrams)
            is_active = (next_symbols > 0) & (costs[rows] < limits[rows])
            rows = rows[is_active]
            histories = ngrams[is_active] & HISTORY_MASK
        return costs
