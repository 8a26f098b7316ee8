"""Word clustering with the distributed exchange algorithm of Uszkoreit and Brants (2008).

The objective is the log-likelihood of a class bigram model, which up to a constant is

    sum of N(c, d) * log N(c, d) over pairs of classes - 2 * sum of N(c) * log N(c) over classes.

In each pass, every task receives the class bigram counts, greedily moves each of its words to the
class with the highest gain, and returns the assignments. Tasks do not see each other's updates, so
only a subset of the words may move per pass, and the counts are recomputed afterwards.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import to_flat_bytes, parent_indices, run_starts
from tillflow.llm.tasks import map_blocks

# A word's neighbours on one side are packed into a single binary value of these records.
NEIGHBOUR = np.dtype([("word", "i4"), ("count", "i8")])
NEIGHBOUR_FIELDS = "word int, following binary, preceding binary"

_PASSES_PER_SWEEP = 2
_MIN_GAIN = 1e-6


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def likelihood(pairs: np.ndarray) -> float:
    """Compute the log-likelihood objective from a matrix of class bigram counts."""
    return float(_x_log_x(pairs).sum() - 2 * _x_log_x(pairs.sum(axis=1)).sum())


def _count_neighbours_by_class(
    classes: np.ndarray, size: int, words: np.ndarray, neighbours: pa.Array
):
    """Return each word's neighbour counts by class and its self-bigram count."""
    data, offsets = to_flat_bytes(neighbours)
    records = data.view(NEIGHBOUR)
    rows = parent_indices(offsets // NEIGHBOUR.itemsize)
    neighbour_ids = records["word"]
    counts = records["count"]
    class_counts = np.bincount(
        rows * size + classes[neighbour_ids], counts, len(words) * size
    )
    is_self = neighbour_ids == words[rows]
    return class_counts.reshape(-1, size), np.bincount(
        rows[is_self], counts[is_self], len(words)
    )


def _partial_class_bigram_counts(
    classes: np.ndarray, size: int, words: pa.Array, following: pa.Array
):
    pairs = np.zeros((size, size))
    words = words.to_numpy()
    np.add.at(
        pairs,
        classes[words],
        _count_neighbours_by_class(classes, size, words, following)[0],
    )
    cells = np.flatnonzero(pairs)
    return cells, pairs.ravel()[cells]


def count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, size: int
) -> np.ndarray:
    """Aggregate the class bigram counts into a ``size`` by ``size`` matrix."""
    count_batch = partial(_partial_class_bigram_counts, classes, size)
    cells = map_blocks(
        neighbours.select("word", "following"), count_batch, "cell long, n double"
    )
    totals = cells.groupBy("cell").sum("n").toArrow()
    pairs = np.zeros(size * size)
    pairs[totals[0].to_numpy()] = totals[1].to_numpy()
    return pairs.reshape(size, size)


def _row_gains(pairs: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    """Compute the gain from adding ``class_counts`` to each row of ``pairs``."""
    cols = np.flatnonzero(class_counts)
    cells = pairs[:, cols]
    return (_x_log_x(cells + class_counts[cols]) - _x_log_x(cells)).sum(axis=1)


def exchange_gains(
    pairs: np.ndarray, right: np.ndarray, left: np.ndarray, self_count: float
):
    """Compute the likelihood gain from adding a word, excluded from ``pairs``, to each class.

    ``right`` and ``left`` count its following and preceding neighbours by class. Both exclude
    self-bigrams, which are counted in ``self_count``.
    """
    diagonal = pairs.diagonal()
    sizes = pairs.sum(axis=1) + left
    gains = _row_gains(pairs, right) + _row_gains(pairs.T, left)
    gains += _x_log_x(diagonal + right + left + self_count) + _x_log_x(diagonal)
    gains -= _x_log_x(diagonal + right) + _x_log_x(diagonal + left)
    return gains - 2 * (_x_log_x(sizes + right.sum() + self_count) - _x_log_x(sizes))


def _side_gains(
    pairs: np.ndarray,
    old_class: int,
    side: np.ndarray,
    opposite: np.ndarray,
    self_counts,
):
    """Compute :func:`_row_gains` per row of ``side``, with its word removed from ``old_class``."""
    words, cols = np.nonzero(side)
    counts = side[words, cols]
    cells = pairs.T[cols]
    is_old_class = cols == old_class
    cells[:, old_class] -= counts + self_counts[words] * is_old_class
    cells[is_old_class] -= opposite[words[is_old_class]]
    gains = np.zeros(side.shape)
    starts = np.flatnonzero(run_starts(words))
    terms = _x_log_x(cells + counts[:, None]) - _x_log_x(cells)
    gains[words[starts]] = np.add.reduceat(terms, starts)
    return gains


def batch_exchange_gains(
    pairs: np.ndarray, old_class: int, right_counts, left_counts, self_counts
) -> np.ndarray:
    """Compute :func:`exchange_gains` for a batch of words in ``old_class``, each independently."""
    gains = _side_gains(pairs, old_class, right_counts, left_counts, self_counts)
    gains += _side_gains(pairs.T, old_class, left_counts, right_counts, self_counts)
    words, cols = np.nonzero(right_counts * left_counts + self_counts[:, None])
    right = right_counts[words, cols]
    left = left_counts[words, cols]
    self_count = self_counts[words]
    diagonal = pairs.diagonal()[cols] - (right + left + self_count) * (
        cols == old_class
    )
    gains[words, cols] += _x_log_x(diagonal + right + left + self_count) + _x_log_x(
        diagonal
    )
    gains[words, cols] -= _x_log_x(diagonal + right) + _x_log_x(diagonal + left)
    counts, inverse = np.unique(
        right_counts.sum(axis=1) + self_counts, return_inverse=True
    )
    sizes = pairs.sum(axis=1) - np.outer(counts, np.arange(len(pairs)) == old_class)
    return gains - 2 * (_x_log_x(sizes + counts[:, None]) - _x_log_x(sizes))[inverse]


def _reassign_words(
    classes: np.ndarray, pairs: np.ndarray, words, following, preceding
):
    pairs, words = pairs.copy(), words.to_numpy()
    right_counts, self_counts = _count_neighbours_by_class(
        classes, len(pairs), words, following
    )
    left_counts, _ = _count_neighbours_by_class(classes, len(pairs), words, preceding)
    assignments = classes[words]
    for row, (old_class, right, left, self_count) in enumerate(
        zip(assignments, right_counts, left_counts, self_counts)
    ):
        right[old_class] -= self_count
        left[old_class] -= self_count
        pairs[old_class] -= right
        pairs[:, old_class] -= left
        pairs[old_class, old_class] -= self_count
        gains = exchange_gains(pairs, right, left, self_count)
        new_class = (
            gains.argmax() if gains.max() > gains[old_class] + _MIN_GAIN else old_class
        )
        pairs[new_class] += right
        pairs[:, new_class] += left
        pairs[new_class, new_class] += self_count
        assignments[row] = new_class
    return words, assignments


def cluster_words(
    neighbours: DataFrame, n_words: int, n_classes: int, sweeps: int
) -> np.ndarray:
    """Return the class of each word id, from ``0`` (most frequent) to ``n_words - 1`` (rarest).

    ``neighbours`` has the schema ``NEIGHBOUR_FIELDS``. Each word may be reassigned up to ``sweeps``
    times, and the clustering with the highest likelihood seen is returned.
    """
    classes = best_classes = np.arange(n_words) % n_classes
    pairs = count_class_bigrams(neighbours, classes, n_classes)
    best_likelihood = likelihood(pairs)
    unchanged_passes = 0
    for pass_no in range(sweeps * _PASSES_PER_SWEEP):
        sweep, bucket = divmod(pass_no, _PASSES_PER_SWEEP)
        in_bucket = (
            F.pmod(F.hash("word", F.lit(sweep)), F.lit(_PASSES_PER_SWEEP)) == bucket
        )
        reassign = partial(_reassign_words, classes, pairs)
        updates = map_blocks(
            neighbours.filter(in_bucket), reassign, "word int, class int"
        ).toArrow()
        new_classes = classes.copy()
        new_classes[updates["word"].to_numpy()] = updates["class"].to_numpy()
        unchanged_passes = (
            unchanged_passes + 1 if np.array_equal(new_classes, classes) else 0
        )
        if unchanged_passes == _PASSES_PER_SWEEP:
            break
        classes = new_classes
        pairs = count_class_bigrams(neighbours, new_classes, n_classes)
        if likelihood(pairs) > best_likelihood:
            best_classes = classes
            best_likelihood = likelihood(pairs)
    return best_classes
