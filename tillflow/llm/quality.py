"""Filter out repetitive and incompressible text based on its zstandard compression ratio.

Prose of a given length compresses to a narrow band of ratios. Repeated text and boilerplate fall
below it; encoded data and noise stay above it. Short texts compress worse than long ones, so the
limits depend on the length. Each document is checked both as a whole and in fixed-size chunks,
which catches a mix of repetition and noise whose overall ratio looks like prose.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    range_coverage_mask,
    to_flat_bytes,
    find_duplicates,
    segment_sums,
)
from tillflow.llm.tasks import with_derived_columns, map_blocks, sanitize_text
from tillflow.llm.words import Words

SYMBOLS = b"#*$%&|<>"

_COMPRESSION_LEVEL = 3
_REPEAT_WINDOW = 3

_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, compression_ratio double, outlying_chunk_share double,
    rejection string"""


class CompressionBand(NamedTuple):
    """The accepted range of compressed-to-uncompressed size ratios for texts of ``size`` bytes."""

    size: float
    low: float
    high: float


# Wide enough for prose in scripts that use one, two or three bytes per character.
DEFAULT_BANDS = (
    CompressionBand(16, 0.80, 2.00),
    CompressionBand(64, 0.55, 1.30),
    CompressionBand(256, 0.38, 0.92),
    CompressionBand(1024, 0.30, 0.74),
    CompressionBand(4096, 0.24, 0.65),
    CompressionBand(16384, 0.20, 0.59),
    CompressionBand(65536, 0.17, 0.56),
    CompressionBand(1048576, 0.14, 0.54),
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. ``bands`` must be sorted by size and are interpolated over log size."""

    bands: Sequence[CompressionBand] = DEFAULT_BANDS
    chunk_bytes: int = 1024
    max_outlying_chunk_share: float = 0.3
    min_words: int = 50
    max_repeat_percent: int = 50


def _interpolate_band_limits(
    bands: Sequence[CompressionBand], sizes
) -> tuple[np.ndarray, np.ndarray]:
    band_sizes, low, high = np.array(bands).T
    log_sizes = np.log(np.maximum(sizes, 1))
    return np.interp(log_sizes, np.log(band_sizes), low), np.interp(
        log_sizes, np.log(band_sizes), high
    )


def _compression_ratios(texts: Sequence[bytes]) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, write_content_size=False
    ).compress
    return np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )


def _outlier_chunk_fractions(texts: Sequence[bytes], rules: QualityRules) -> np.ndarray:
    """Return the fraction of each text's chunks whose compression ratio is outside the band.

    The last chunk is aligned to the end of the text, so chunks are equal-sized and cover every byte.
    """
    chunk_size = rules.chunk_bytes
    text_indices, chunks = [], []
    for i, text in enumerate(texts):
        if len(text) > chunk_size:
            starts = [
                *range(0, len(text) - chunk_size, chunk_size),
                len(text) - chunk_size,
            ]
            chunks += (text[start : start + chunk_size] for start in starts)
            text_indices += [i] * len(starts)
    ratios, (low, high) = _compression_ratios(chunks), _interpolate_band_limits(
        rules.bands, chunk_size
    )
    text_indices = np.array(text_indices, int)
    outlier_counts = np.bincount(
        text_indices[(ratios < low) | (ratios > high)], minlength=len(texts)
    )
    return outlier_counts / np.maximum(
        np.bincount(text_indices, minlength=len(texts)), 1
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_starts, window_hashes = words.windows(_REPEAT_WINDOW)
    is_repeated, _ = find_duplicates(window_hashes ^ words.owners[window_starts])
    starts = window_starts[is_repeated]
    return segment_sums(
        range_coverage_mask(len(words), starts, starts + _REPEAT_WINDOW), words.offsets
    )


def _evaluate_quality_block(rules: QualityRules, texts: pa.Array):
    words = Words(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    repeated_word_counts = _count_repeated_words(words)
    ratios = _compression_ratios(encoded)
    outlier_fractions = _outlier_chunk_fractions(encoded, rules)
    low, high = _interpolate_band_limits(rules.bands, np.diff(to_flat_bytes(texts)[1]))
    failures = {
        "too_short": words.counts < rules.min_words,
        "repeated_words": 100 * repeated_word_counts
        > rules.max_repeat_percent * words.counts,
        "repetitive": ratios < low,
        "incompressible": ratios > high,
        "outlying_chunks": outlier_fractions > rules.max_outlying_chunk_share,
    }
    rejection_reasons = np.select(list(failures.values()), list(failures), "")
    return (
        words.counts,
        segment_sums(pc.utf8_length(words.strings).to_numpy(), words.offsets),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded],
        [_count_duplicate_lines(text) for text in encoded],
        repeated_word_counts,
        failures["too_short"] | failures["repeated_words"],
        rejection_reasons == "",
        ratios,
        outlier_fractions,
        pa.array(rejection_reasons, mask=rejection_reasons == ""),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics and a pass/fail result to each row, replacing columns of the same names.

    * ``n_words`` and ``word_chars``: counts of words (split on ASCII whitespace) and their code points;
    * ``n_symbols``: the number of characters that are in ``SYMBOLS``;
    * ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: the number of words covered by trigrams that repeat within the text;
    * ``base_failed``: whether the text has too few words or too many repeated words;
    * ``compression_ratio`` and ``outlying_chunk_share``;
    * ``kept``: whether all rules passed; if not, ``rejection`` names the first rule that failed.

    Null or empty text has ratio 1 and is rejected as too short. Limits are inclusive. Texts are
    never truncated, and those longer than the last band use that band's limits. Rows are evaluated
    independently, so duplicate rows are preserved. Empty input gives an empty result.
    """
    return with_derived_columns(
        docs,
        [sanitize_text(text_column)],
        partial(_evaluate_quality_block, rules),
        _QUALITY_SCHEMA,
    )


def _measure_compression(texts: pa.Array):
    encoded = [text for text in texts.cast(pa.binary()).to_pylist() if text]
    digests = np.array([xxhash.xxh3_64_intdigest(text) for text in encoded], np.uint64)
    length_buckets = [len(text).bit_length() - 1 for text in encoded]
    return digests.view(np.int64), length_buckets, _compression_ratios(encoded).round(3)


def fit_bands(
    docs: DataFrame,
    text_column: str = "text",
    iqr_multiplier: float = 2.5,
    min_margin: float = 0.12,
    min_texts: int = 50,
) -> tuple[CompressionBand, ...]:
    """Narrow ``DEFAULT_BANDS`` to this corpus's typical compression ratios for each length bucket.

    In each power-of-two length bucket, the band extends ``iqr_multiplier`` interquartile ranges
    beyond the quartiles, and at least ``min_margin`` times the median on either side of the median.
    Duplicate texts count once. A bucket with fewer than ``min_texts`` texts, or whose median is
    outside the default band, falls back to the default band.
    """
    texts = docs.select(sanitize_text(text_column).alias("text"))
    ratios = map_blocks(
        texts, _measure_compression, "digest long, octave int, ratio double"
    ).distinct()
    # The ratios are rounded, so that exact quartiles need only a small histogram.
    bucket_stats = ratios.groupBy("octave").agg(
        F.percentile("ratio", [0.25, 0.5, 0.75]).alias("quartiles"),
        F.count("*").alias("texts"),
    )
    quartiles = dict(
        bucket_stats.filter(F.col("texts") >= min_texts).drop("texts").collect()
    )
    bands = []
    for length_bucket in range(31):
        size = 2 ** (length_bucket + 0.5)
        low, high = map(float, _interpolate_band_limits(DEFAULT_BANDS, size))
        if length_bucket in quartiles and low < quartiles[length_bucket][1] < high:
            q1, median, q3 = quartiles[length_bucket]
            iqr_margin = iqr_multiplier * (q3 - q1)
            low = max(low, min(q1 - iqr_margin, median * (1 - min_margin)))
            high = min(high, max(q3 + iqr_margin, median * (1 + min_margin)))
        bands.append(CompressionBand(size, low, high))
    return tuple(bands)
