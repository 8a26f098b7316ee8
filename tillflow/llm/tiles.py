"""One tile of the product of a 0/1 matrix with its transpose, computed inside a task."""

from collections.abc import Sequence

import numpy as np

from tillflow.llm.arrays import expand_ranges, sizes_to_offsets

_PANEL_COLUMNS = 1024

# Adding one entry to a scattered cell costs about as much as this many dense multiplications.
_SCATTER_COST = 500


class _CscMatrix:
    """One side of a tile in compressed sparse column form."""

    def __init__(self, sizes: Sequence[int], columns: np.ndarray, width: int) -> None:
        used = columns < width
        rows = np.repeat(np.arange(len(sizes)), sizes)[used]
        order = np.argsort(columns[used])
        self.height = len(sizes)
        self._rows = rows[order]
        self._columns = columns[used][order]

    def panel(self, first: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and column of the entries in ``width`` columns, counted from the ``first``."""
        start, end = np.searchsorted(self._columns, [first, first + width])
        return self._rows[start:end], self._columns[start:end] - first


def _to_dense(
    rows: np.ndarray, columns: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    matrix = np.zeros(shape, np.float32)
    matrix[rows, columns] = 1
    return matrix


def _panel_product(
    left: _CscMatrix, right: _CscMatrix, first: int, width: int
) -> np.ndarray:
    left_rows, left_columns = left.panel(first, width)
    right_rows, right_columns = right.panel(first, width)
    right_counts = np.bincount(right_columns, minlength=width)
    partners = right_counts[left_columns]
    cells = left.height * right.height
    if partners.sum() * _SCATTER_COST < cells * width:
        matched = right_rows[
            expand_ranges(sizes_to_offsets(right_counts)[left_columns], partners)
        ]
        hits = np.repeat(left_rows, partners) * right.height + matched
        return np.bincount(hits, minlength=cells).reshape(left.height, right.height)
    left_matrix = _to_dense(left_rows, left_columns, (left.height, width))
    right_matrix = _to_dense(right_rows, right_columns, (right.height, width))
    return (left_matrix @ right_matrix.T).astype(np.int64)


def count_overlaps(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """The size of the intersection of each left set with each right set.

    Only columns that both sides use take part. They are sorted by how full they are and multiplied
    panel by panel: thin panels entry by entry, full ones as dense matrices.
    """
    left_sizes = [len(row) for row in left]
    right_sizes = [len(row) for row in right]
    distinct, columns = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    sides = np.split(columns, [sum(left_sizes)])
    products = np.multiply(
        *(np.bincount(side, minlength=len(distinct)) for side in sides)
    )
    places = np.empty(len(distinct), np.int64)
    places[np.argsort(-products)] = np.arange(len(distinct))
    width = np.count_nonzero(products)
    left_side = _CscMatrix(left_sizes, places[sides[0]], width)
    right_side = _CscMatrix(right_sizes, places[sides[1]], width)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for first in range(0, width, _PANEL_COLUMNS):
        overlaps += _panel_product(
            left_side, right_side, first, min(_PANEL_COLUMNS, width - first)
        )
    return overlaps


def find_connected_components(
    size: int, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """For each of ``size`` nodes, the lowest one that the links ``first``-``second`` lead to."""
    labels = np.arange(size)
    while (apart := labels[first] != labels[second]).any():
        first, second = first[apart], second[apart]
        ends = labels[first], labels[second]
        np.minimum.at(labels, np.maximum(*ends), np.minimum(*ends))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels
