"""A keyed permutation of mixed-radix numbers, as a column expression.

A number is an array of digits, with digit ``i`` in ``[0, radices[i])``. The even and odd positions
form the two halves of a Feistel network. Each round adds a keyed SHA-256 of one half to each digit
of the other, modulo its radix. Every round is invertible, so the network permutes exactly the given
domain and needs no cycle walking.
"""

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10

# Use 60 bits of the hash: they fit in a long, and the modulo bias is negligible.
_HEX_DIGITS = 15


def permute(
    digits: Column, radices: Column, key: str, tweak: Column, inverse: bool = False
) -> Column:
    """Map the number ``digits`` through the permutation selected by ``key`` and text ``tweak``."""
    secret = F.lit(hashlib.sha256(key.encode()).hexdigest())
    sign = -1 if inverse else 1

    def apply_round(state: Column, round_no: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: index % 2 != round_no % 2)

        def shift_digit(digit: Column, index: Column) -> Column:
            parts = secret, round_no, index, fixed_half.cast("array<string>"), tweak
            digest = F.sha2(F.concat_ws("|", *parts), 256)
            shift = F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("long")
            shifted = F.pmod(digit + sign * shift, radices[index]).cast("int")
            return F.when(index % 2 == round_no % 2, shifted).otherwise(digit)

        return F.transform(state, shift_digit)

    return F.aggregate(F.lit(list(range(ROUNDS))[::sign]), digits, apply_round)
