"""Tokenize a block of texts on its UTF-8 bytes, without creating a Python object per word."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillflow.llm.arrays import (
    to_list_array,
    to_flat_bytes,
    from_flat_bytes,
    sizes_to_offsets,
    parent_indices,
    segment_sums,
)

# Regex classes for word characters. Both match every non-ASCII character.
NON_SPACE = r"[^\x20\x09-\x0D]"
LOWER_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of an array of texts, flattened in order.

    ``strings`` holds the words, ``offsets`` the text boundaries, ``counts`` the word count of each
    text, and ``owners`` the text index of each word.
    """

    def __init__(self, texts: pa.Array, char_pattern: str = NON_SPACE) -> None:
        data, text_offsets = to_flat_bytes(pc.binary_join_element_wise(texts, "", " "))
        is_word_char = re.compile(char_pattern).match
        lookup_table = bytes(bool(is_word_char(chr(byte))) for byte in range(256))
        word_mask = np.frombuffer(data.tobytes().translate(lookup_table), bool)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        self.strings = from_flat_bytes(
            data[word_mask], sizes_to_offsets(ends - starts), pa.string()
        )
        self.offsets = np.searchsorted(starts, text_offsets)
        self.counts = np.diff(self.offsets)
        self.owners = parent_indices(self.offsets)

    def __len__(self) -> int:
        return len(self.strings)

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in ``vocabulary``, or -1 if it is missing."""
        return pc.index_in(self.strings, vocabulary).fill_null(-1).to_numpy()

    def windows(
        self, size: int, whole_if_shorter: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit fingerprint of each n-gram of ``size`` words in a text.

        With ``whole_if_shorter``, a text with fewer words (but at least one) yields one n-gram.
        """
        encoded = pc.dictionary_encode(self.strings.cast(pa.binary()))
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        hashes = np.concatenate(
            [hashes[encoded.indices.to_numpy()], np.zeros(size, np.uint64)]
        )
        remaining_words = self.offsets[1:][self.owners] - np.arange(len(self))
        fingerprints = np.zeros(len(self), np.uint64)
        for step in range(size):
            fingerprints *= _ODD_MULTIPLIER
            shifted_hashes = hashes[step : step + len(self)]
            np.add(
                fingerprints,
                shifted_hashes,
                out=fingerprints,
                where=remaining_words > step,
            )
        min_words = (
            np.minimum(self.counts, size)[self.owners] if whole_if_shorter else size
        )
        starts = np.flatnonzero(remaining_words >= min_words)
        return starts, fingerprints[starts].view(np.int64)

    def joined(self, mask: np.ndarray | None = None) -> pa.Array:
        """Join each text's words with single spaces, optionally filtering them by ``mask``."""
        if mask is None:
            return pc.binary_join(to_list_array(self.strings, self.offsets), " ")
        offsets = sizes_to_offsets(segment_sums(mask, self.offsets))
        return pc.binary_join(to_list_array(self.strings.filter(mask), offsets), " ")
