"""Score texts for toxicity after normalizing spellings that are obfuscated to evade filters.

The classifier is a noisy-OR model over the deobfuscated words. Each word in a learned lexicon has a
weight, the probability that it makes a text toxic, and a small *leak* probability covers toxic
texts with no such word. An insult therefore contributes equally in long and short texts, and
benign words do not accumulate.

Stems are also features, counted once per distinct word that has the stem. They pool examples in
languages where insults have many inflected forms, each too rare to learn alone. One form may occur
in a text by chance but several rarely do, so additional forms of a stem get a separate weight.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import to_list_array, run_starts, sum_by_key
from tillflow.llm.character_model import CharacterModel
from tillflow.llm.deobfuscation import restore, train_character_model
from tillflow.llm.tables import join_skewed_aggregate, stage
from tillflow.llm.tasks import (
    with_derived_columns,
    map_blocks,
    sanitize_text,
    unique_column_name,
)
from tillflow.llm.words import LOWER_ALPHANUMERIC, Words
from tillflow.storage.filesystem import OwnPath
from tillflow.storage.scratch import create_scratch_folder

THRESHOLD = 0.5

_MAX_WORD_BYTES = 64
_EM_ITERATIONS = 100
_MIN_STRENGTH = 0.01

# A stem is a word with a suffix removed. Both lengths are in characters.
_MIN_STEM_LENGTH = 3
_MAX_SUFFIX_LENGTH = 4

# Subtracted from the expected toxic count of a word or stem that may occur by chance.
_DISCOUNT = 0.5

# MinHash LSH: examples are candidate pairs if all hashes in a band match, and near-duplicates
# if the Jaccard similarity of their word trigrams reaches the threshold.
_BANDS, _BAND_HASHES = 12, 3
_JACCARD_THRESHOLD = 0.5

# Each multiplication by this odd constant gives a new permutation of the trigram hashes.
_HASH_MULTIPLIER = 0x5851F42D4C957F2D


def _distinct_per_text(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort((text_indices << 32 | codes)[codes >= 0])
    return np.divmod(keys[run_starts(keys)], 1 << 32)


def _extract_features(
    lexicon: pa.Array, stems: pa.Array, restored: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and feature ids. Ids cover words, then stems, then additional forms."""
    words = Words(restored, LOWER_ALPHANUMERIC)
    encoded = pc.dictionary_encode(words.strings)
    lookups = [pc.index_in(encoded.dictionary, lexicon)]
    codes = encoded.indices.to_numpy()
    for suffix_length in range(1, _MAX_SUFFIX_LENGTH + 1):
        stemmed = pc.utf8_slice_codeunits(encoded.dictionary, 0, -suffix_length)
        lookups.append(pc.add(pc.index_in(stemmed, stems), len(lexicon)))
    feature_ids = np.column_stack(
        [lookup.fill_null(-1).to_numpy() for lookup in lookups]
    )
    has_feature = (feature_ids >= 0).any(axis=1)
    text_indices, codes = _distinct_per_text(
        words.owners, np.where(has_feature[codes], codes, -1)
    )
    rows, suffix_lengths = np.nonzero(feature_ids[codes] >= 0)
    keys = np.sort(text_indices[rows] << 32 | feature_ids[codes[rows], suffix_lengths])
    return np.divmod(keys + len(stems) * ~run_starts(keys), 1 << 32)


def _noisy_or(
    leak: float, weights: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    return 1 - (1 - leak) * np.exp(
        np.bincount(text_indices, np.log1p(-weights), num_texts)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR classifier. ``strengths`` has a weight per :func:`_extract_features` feature id."""

    characters: CharacterModel
    lexicon: pa.Array
    stems: pa.Array
    strengths: np.ndarray
    leak: float

    def score(
        self, texts: pa.Array, known: dict[str, str] | None = None
    ) -> list[np.ndarray]:
        """Return one column of toxicity probabilities. ``known`` is passed to ``restore``."""
        restored = restore(self.characters, texts, known)
        text_indices, feature_ids = _extract_features(
            self.lexicon, self.stems, restored
        )
        return [
            _noisy_or(self.leak, self.strengths[feature_ids], text_indices, len(texts))
        ]


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, limit: int, id_column: str, text_column: str
) -> DataFrame:
    """Sample up to ``limit`` labeled ids by hash and return ``doc_id``, ``text`` and ``toxic``."""
    texts = docs.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    doc_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    return texts.join(F.broadcast(sampled), "doc_id")


def _restore_example(
    characters: CharacterModel, known: dict[str, str], texts: pa.Array
):
    restored = restore(characters, texts, known)
    words = Words(restored)
    starts, trigram_hashes = words.windows(3, whole_if_shorter=True)
    signatures = np.full((_BANDS * _BAND_HASHES, len(texts)), np.iinfo(np.int64).max)
    text_indices = words.owners[starts]
    for min_hashes in signatures:
        trigram_hashes = trigram_hashes * _HASH_MULTIPLIER
        np.minimum.at(min_hashes, text_indices, trigram_hashes)
    return (
        restored,
        np.bitwise_xor.reduce(signatures.reshape(_BAND_HASHES, _BANDS, -1)).T.tolist(),
    )


def _trigram_sets(texts: pa.Array) -> Iterator[set[int]]:
    words = Words(texts)
    starts, trigram_hashes = words.windows(3, whole_if_shorter=True)
    split_indices = np.searchsorted(starts, words.offsets[1:-1])
    return (set(hashes.tolist()) for hashes in np.split(trigram_hashes, split_indices))


def _are_near_duplicates(texts: pa.Array, originals: pa.Array):
    pairs = zip(_trigram_sets(texts), _trigram_sets(originals))
    return [
        [
            len(left & right) >= _JACCARD_THRESHOLD * len(left | right)
            for left, right in pairs
        ]
    ]


def _drop_near_duplicates(examples: DataFrame, scratch_dir: OwnPath) -> DataFrame:
    """Drop examples that are verified near-duplicates of an earlier one with the same label.

    Otherwise every rare word in a frequently duplicated toxic text would be learned as toxic.
    """
    banded = examples.select("doc_id", "row", "toxic", F.explode("bands").alias("band"))
    earliest = F.min_by("row", F.struct("doc_id", "row")).alias("first")
    matches = join_skewed_aggregate(
        banded, banded.groupBy("toxic", "band").agg(earliest), ["toxic", "band"]
    )
    pairs = (
        matches.filter(F.col("row") != F.col("first")).select("row", "first").distinct()
    )
    pairs = F.broadcast(stage(pairs, scratch_dir))
    texts = examples.select("row", "restored")
    originals = texts.toDF("first", "original").join(pairs, "first")
    text_pairs = texts.join(pairs, "row").join(
        originals.hint("merge"), ["row", "first"]
    )
    compared = with_derived_columns(
        text_pairs,
        [F.col("restored"), F.col("original")],
        _are_near_duplicates,
        "is_copy boolean",
    )
    duplicates = stage(compared.filter("is_copy").select("row"), scratch_dir)
    return examples.join(F.broadcast(duplicates), "row", "left_anti").select(
        "restored", "toxic"
    )


def _count_examples(restored: pa.Array, toxic: pa.Array):
    words = Words(restored, LOWER_ALPHANUMERIC)
    encoded = pc.dictionary_encode(words.strings)
    text_indices, codes = _distinct_per_text(words.owners, encoded.indices.to_numpy())
    is_toxic = toxic.to_numpy(zero_copy_only=False)[text_indices]
    count = partial(np.bincount, minlength=len(encoded.dictionary))
    return encoded.dictionary, count(codes), count(codes[is_toxic])


def _select_candidate_features(
    examples: DataFrame, toxic_rate: float, llr_midpoint: float
) -> pa.Table:
    """Return the words, then stems, overrepresented in toxic examples even with one left out.

    Each has a ``ceiling`` on its weight and a ``discount``. A word's discount decays as its
    log-likelihood ratio (LLR) grows, and is halved at ``llr_midpoint``.
    """
    partial_counts = map_blocks(
        examples, _count_examples, "word string, texts long, toxic long"
    )
    sums = F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    words = (
        partial_counts.filter(F.octet_length("word") <= _MAX_WORD_BYTES)
        .groupBy("word")
        .agg(*sums)
    )
    num_texts = F.col("texts")
    num_toxic = F.col("toxic")
    is_stem = F.col("is_stem")
    exploded = words.withColumn(
        "ending", F.explode(F.lit(list(range(_MAX_SUFFIX_LENGTH + 1))))
    )
    form = F.left("word", F.length("word") - F.col("ending"))
    forms = exploded.withColumns({"form": form, "is_stem": F.col("ending") > 0})
    forms = forms.filter(~is_stem | (F.length("form") >= _MIN_STEM_LENGTH)).groupBy(
        "is_stem", "form"
    )
    # A stem needs support from more than one word, or "stupid" would raise the score of "study".
    forms = forms.agg(
        *sums, ((F.sum(num_toxic / num_texts) - 1) / (F.count("*") + 1)).alias("shared")
    )

    def llr_term(count: Column, base_rate: float) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)) / (num_texts * base_rate))

    llr = llr_term(num_toxic, toxic_rate) + llr_term(
        num_texts - num_toxic, 1 - toxic_rate
    )
    discount_scale = F.when(is_stem, 1).otherwise(1 / (1 + F.exp(llr - llr_midpoint)))
    max_weight = F.when(is_stem, F.col("shared")).otherwise(1)
    overrepresented = forms.filter(
        (num_toxic - 1 > num_texts * toxic_rate) & (max_weight > 0)
    )
    columns = max_weight.alias("ceiling"), (_DISCOUNT * discount_scale).alias(
        "discount"
    )
    candidates = overrepresented.select("is_stem", "form", *columns).toArrow()
    return candidates.sort_by([("is_stem", "ascending"), ("form", "ascending")])


def _list_features(words: pa.Array, stems: pa.Array, restored: pa.Array):
    text_indices, feature_ids = _extract_features(words, stems, restored)
    return [
        to_list_array(
            feature_ids, np.searchsorted(text_indices, np.arange(len(restored) + 1))
        )
    ]


def _count_features(
    examples: DataFrame, words: pa.Array, stems: pa.Array
) -> np.ndarray:
    def count_block(restored: pa.Array):
        return sum_by_key(_extract_features(words, stems, restored)[1])

    partial_counts = map_blocks(
        examples.select("restored"), count_block, "cause long, n long"
    )
    totals = partial_counts.groupBy("cause").sum("n").toArrow()
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), len(words) + 2 * len(stems)
    )


def _fit_noisy_or(
    toxic: pa.Array,
    candidates: pa.Table,
    candidate_ids: np.ndarray,
    feature_counts: np.ndarray,
    texts: int,
) -> tuple[np.ndarray, float]:
    """Fit the feature weights and the leak probability by expectation maximization.

    Each toxic example is attributed to its features and the leak. Non-toxic examples contribute
    only through ``feature_counts``. ``candidate_ids`` maps each feature to its candidate; the two
    features of a stem share its discount.
    """
    text_indices = pc.list_parent_indices(toxic).to_numpy()
    feature_ids = toxic.flatten().to_numpy()
    # Cap each weight at the feature's toxic rate, smoothed with one extra non-toxic example.
    toxic_rates = np.bincount(feature_ids, minlength=len(feature_counts)) / (
        feature_counts + 1
    )
    max_weights = np.minimum(
        toxic_rates, candidates["ceiling"].to_numpy()[candidate_ids]
    )
    discounts = candidates["discount"].to_numpy()
    weights, leak = max_weights, 0.01
    for _ in range(_EM_ITERATIONS):
        inverse_probs = 1 / _noisy_or(
            leak, weights[feature_ids], text_indices, len(toxic)
        )
        expected_counts = weights * np.bincount(
            feature_ids, inverse_probs[text_indices], len(feature_counts)
        )
        shrink_factors = 1 - discounts / np.maximum(
            np.bincount(candidate_ids, expected_counts), _DISCOUNT
        )
        weights = np.minimum(
            expected_counts
            * shrink_factors[candidate_ids]
            / np.maximum(feature_counts, 1),
            max_weights,
        )
        leak = (leak * inverse_probs.sum() + 0.1) / (texts + 1)
        is_active = (weights > 0)[feature_ids]
        text_indices = text_indices[is_active]
        feature_ids = feature_ids[is_active]
    return weights, float(leak)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    min_evidence: float = 5.0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Learn spelling from all documents, and the lexicon from up to ``max_examples`` labeled ones.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0 or 1). Weights of words with weak evidence are
    shrunk; the shrinkage decays once the log-likelihood ratio exceeds the log of the example count
    by ``min_evidence``. Label rows with nulls are ignored, ids with conflicting labels are treated
    as toxic, and near-duplicates count once. Without labels the lexicon is empty and no text is
    classified as toxic.
    """
    characters = train_character_model(docs, text_column)
    labeled = _sample_labeled_examples(
        docs, labels, max_examples, id_column, text_column
    )
    schema = "restored string, bands array<long>"
    restored = with_derived_columns(
        labeled, [F.col("text")], partial(_restore_example, characters, {}), schema
    )
    with create_scratch_folder(docs.sparkSession, "examples") as scratch_dir:
        numbered = restored.drop("text").withColumn(
            "row", F.monotonically_increasing_id()
        )
        examples = _drop_near_duplicates(stage(numbered, scratch_dir), scratch_dir)
        num_texts, num_toxic = examples.agg(F.count("*"), F.count_if("toxic")).first()
        llr_midpoint = min_evidence + math.log(num_texts + 1)
        candidates = _select_candidate_features(
            examples, (num_toxic + 1) / (num_texts + 2), llr_midpoint
        )
        forms = candidates["form"].combine_chunks()
        is_stem = candidates["is_stem"].to_numpy()
        words, stems = forms.filter(~is_stem), forms.filter(is_stem)
        feature_counts = _count_features(examples, words, stems)
        featurize = partial(_list_features, words, stems)
        toxic_texts = examples.filter("toxic").select("restored")
        toxic_features = map_blocks(
            toxic_texts, featurize, "causes array<int>"
        ).toArrow()["causes"]
    candidate_ids = np.append(np.arange(len(forms)), np.flatnonzero(is_stem))
    weights, leak = _fit_noisy_or(
        toxic_features.combine_chunks(),
        candidates,
        candidate_ids,
        feature_counts,
        num_texts,
    )
    is_selected = np.bincount(candidate_ids, weights >= _MIN_STRENGTH) > 0
    lexicon = forms.filter(is_selected & ~is_stem)
    stems = forms.filter(is_selected & is_stem)
    return ToxicityModel(
        characters, lexicon, stems, weights[is_selected[candidate_ids]], leak
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add each text's toxicity probability as ``score_column``, replacing it if it exists.

    The score depends only on the text. Null or empty texts get the model's leak probability, and
    long texts are not truncated. Duplicate rows are preserved, and empty input gives empty output.
    """
    score_fn = partial(model.score, known={})
    return with_derived_columns(
        docs, [sanitize_text(text_column)], score_fn, f"`{score_column}` double"
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, unchanged."""
    score_column = unique_column_name()
    scored = score_toxicity(docs, model, text_column, score_column)
    return scored.filter(F.col(score_column) < threshold).drop(score_column)
