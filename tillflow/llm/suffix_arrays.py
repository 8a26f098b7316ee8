"""Build a suffix array over one shard of training tokens and search it for test sequences.

Tokens are positive integers. ``SEPARATOR_TOKEN`` terminates every sequence and never matches any
token, including itself.
"""

from collections.abc import Iterator

import numpy as np

from tillflow.llm.arrays import expand_ranges, adjacent_duplicate_mask, run_starts

SEPARATOR_TOKEN = 0


class SuffixArray:
    """A suffix array over ``tokens``, built by prefix doubling."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.suffixes = np.argsort(tokens, kind="stable")
        ranks = np.empty(len(tokens), np.int64)
        tied_indices = np.arange(len(tokens))
        first_tokens = tokens[self.suffixes]
        is_group_start = run_starts(first_tokens) | (first_tokens == SEPARATOR_TOKEN)
        prefix_length = 1
        while len(tied_indices):
            ranks[self.suffixes[tied_indices]] = np.maximum.accumulate(
                np.where(is_group_start, tied_indices, 0)
            )
            tied_indices = tied_indices[adjacent_duplicate_mask(is_group_start)]
            suffixes = self.suffixes[tied_indices]
            sort_keys = ranks[suffixes] * len(tokens) + ranks[suffixes + prefix_length]
            order = np.argsort(sort_keys)
            self.suffixes[tied_indices] = suffixes[order]
            is_group_start = run_starts(sort_keys[order])
            prefix_length *= 2

    def _first_at_least(self, low, high, depth: int, targets) -> np.ndarray:
        """Binary-search all ranges at once for the first suffix with a token >= target at ``depth``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            below_target = self.tokens[self.suffixes[mid] + depth] < targets[active]
            low[active[below_target]] = mid[below_target] + 1
            high[active[~below_target]] = mid[~below_target]
            active = active[low[active] < high[active]]
        return low

    def _match_starts(
        self, test_tokens, test_starts, low, high
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the test and training positions of the left-maximal matches in the ranges."""
        train_starts = self.suffixes[expand_ranges(low, high - low)]
        test_starts = np.repeat(test_starts, high - low)
        prev_tokens = test_tokens[test_starts - 1]
        is_left_maximal = (prev_tokens == SEPARATOR_TOKEN) | (
            prev_tokens != self.tokens[train_starts - 1]
        )
        return test_starts[is_left_maximal], train_starts[is_left_maximal]

    def maximal_matches(
        self, test_tokens: np.ndarray, min_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Search every suffix of ``test_tokens``; yield (length, test positions, training positions).

        A match is reported if it cannot be extended in either direction and is at least as long as
        the ``min_lengths`` entry for its test position. Matches are yielded in ascending length order.
        """
        starts = np.flatnonzero(test_tokens != SEPARATOR_TOKEN)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.tokens))
        length = 0
        while len(starts):
            targets = test_tokens[starts + length].astype(np.int64)
            next_low = self._first_at_least(
                low, high, length, np.maximum(targets, SEPARATOR_TOKEN + 1)
            )
            next_high = self._first_at_least(next_low, high, length, targets + 1)
            match_counts = high - low
            next_match_counts = next_high - next_low
            is_match_end = (next_match_counts < match_counts) & (
                length >= min_lengths[starts]
            )
            if is_match_end.any():
                for range_low, range_high in ((low, next_low), (next_high, high)):
                    matches = self._match_starts(
                        test_tokens,
                        starts[is_match_end],
                        range_low[is_match_end],
                        range_high[is_match_end],
                    )
                    yield length, *matches
            # A suffix is redundant if all its matches continue those of the previous suffix.
            # Pruning these avoids quadratic search time on long matches.
            is_continuation = (starts[1:] == starts[:-1] + 1) & (
                match_counts[1:] == next_match_counts[:-1]
            )
            is_active = next_match_counts > 0
            is_active[1:] &= ~(is_continuation & (min_lengths[starts[1:]] == length))
            starts = starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length += 1
