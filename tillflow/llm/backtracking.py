"""Byte-pair encoding (BPE) by backtracking over longest matches.

Two tokens are *compatible* if applying BPE to their concatenation yields the same two tokens.
A token sequence is the encoding of its text if and only if all adjacent pairs are compatible: the
first merge across a boundary in the full text would also occur within that pair alone. The encoder
therefore scans left to right, takes the longest token compatible with the previous one, and
backtracks if there is none. Only one compatible sequence leads to any position, so a position from
which the search has failed is marked in a bitfield and never retried.
"""

from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


def _is_valid_token_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    """Return whether BPE merges (highest score first, then leftmost) reproduce both tokens."""
    symbols = list(left + right)
    while merges := [
        (-scores[first + second], index)
        for index, (first, second) in enumerate(pairwise(symbols))
        if first + second in scores
    ]:
        _, index = min(merges)
        symbols[index] += symbols.pop(index + 1)
    return symbols == ([left, right] if left else [right])


class BacktrackingEncoder:
    """BPE tokenizer over a scored vocabulary; tokens with higher scores merge first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._shorter = {
            token: self._longest_prefix(token) for token in scores if len(token) > 1
        }
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, scores)
        )
        # The automaton reports end positions, so match on reversed text to get start positions.
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            self._automaton.add_word(token[::-1], token)
        self._automaton.make_automaton()

    def _longest_prefix(self, token: str) -> str:
        prefixes = (token[:end] for end in range(len(token) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._scores), token[0])

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. Each out-of-vocabulary character becomes its own token."""
        is_compatible = self._compatible
        next_prefix = self._shorter.get
        # Positions are relative to the end of the text. The longest match is reported first.
        longest_match = dict(reversed(list(self._automaton.iter(text[::-1])))).get
        failed = bytearray(len(text) // 8 + 1)
        tokens, pos, candidate = [""], len(text), None
        while pos:
            token = candidate or longest_match(pos - 1) or text[-pos]
            next_pos = pos - len(token)
            if not failed[next_pos >> 3] >> (next_pos & 7) & 1 and is_compatible(
                tokens[-1], token
            ):
                tokens.append(token)
                pos, candidate = next_pos, None
                continue
            while not (candidate := next_prefix(token)):
                failed[pos >> 3] |= 1 << (pos & 7)
                token = tokens.pop()
                pos += len(token)
        return tokens[1:]
