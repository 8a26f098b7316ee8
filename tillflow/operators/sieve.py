"""Prefilter a large table against a set of keys without shuffling the table.

Small key sets are broadcast as hashes. Large ones are broadcast as a blocked Bloom filter, stored
as a small table: each key hashes to one row (block) and sets one bit in each word of that row.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to this many keys, broadcasting their hashes is cheaper than building a Bloom filter.
SMALL_KEY_SET_THRESHOLD = 200_000

# These settings give a false positive rate of about 1 in 300.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40
# Caps the broadcast at about 100 MB. Overfilling the filter only adds false positives.
_MAX_BLOCKS = 1_000_000


@dataclass(frozen=True)
class KeyFilter:
    """Membership filter on the columns of ``keys``, which has about ``key_count`` rows."""

    keys: DataFrame
    key_count: int

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus all rows of a few false positive keys."""
        return df.join(*self._matching(), "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows excluded by :meth:`candidates`."""
        return df.join(*self._matching(), "left_anti")

    def without_keys(self, df: DataFrame) -> DataFrame:
        """Return the exact anti join with the keys, joining only the candidate rows."""
        false_positives = self.candidates(df).join(
            self.keys, self.keys.columns, "left_anti"
        )
        return self.others(df).unionByName(false_positives)

    def _matching(self) -> tuple[DataFrame, Column]:
        """Build the broadcast table and the join condition that identifies candidates."""
        key_hash = f"xxhash64({', '.join(f'`{name}`' for name in self.keys.columns)})"
        if self.key_count <= SMALL_KEY_SET_THRESHOLD:
            hashes = self.keys.selectExpr(f"{key_hash} AS _wanted")
            return F.broadcast(hashes), F.expr(f"{key_hash} = _wanted")
        block_count = min(self.key_count // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        block_index = f"pmod(xxhash64({key_hash}), {block_count})"
        bit_masks = {
            f"_word{n}": f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_WORDS_PER_BLOCK)
        }
        words = (
            F.expr(f"bit_or({mask}) AS {word}") for word, mask in bit_masks.items()
        )
        bloom_filter = self.keys.groupBy(F.expr(block_index).alias("_block")).agg(
            *words
        )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0" for word, mask in bit_masks.items()
        )
        return F.broadcast(bloom_filter), F.expr(
            f"{block_index} = _block AND {all_bits_set}"
        )
