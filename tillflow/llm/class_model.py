"""A class-based n-gram language model (Brown et al., 1992), trained and applied on Spark.

    P(word | history) = P(class of word | classes of history) * P(word | its class)

Transitions are interpolated over all shorter histories with Witten-Bell smoothing. Emissions use
add-one smoothing, with one extra entry for all out-of-vocabulary words.

Every training word has a class assignment and an exact count. Exchange clustering first sweeps over
the most frequent words, with all other words pooled into a single unit. A final exchange step then
assigns each pooled word to a class based on its own neighbours. The classes and counts of frequent
words are broadcast to tasks; the rest of the vocabulary is unbounded and is looked up with a join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import (
    to_list_array,
    to_flat_bytes,
    from_flat_bytes,
    sizes_to_offsets,
    parent_indices,
    run_starts,
    sum_by_key,
    segment_sums,
)
from tillflow.llm.exchange_clustering import (
    NEIGHBOUR,
    NEIGHBOUR_FIELDS,
    cluster_words,
    count_class_bigrams,
    batch_exchange_gains,
)
from tillflow.llm.parcels import (
    PACKED_BUCKET_FIELDS,
    estimate_bucket_count,
    map_buckets,
    pack,
)
from tillflow.llm.tables import stage
from tillflow.llm.tasks import with_derived_columns, map_blocks, sanitize_text
from tillflow.llm.words import Words
from tillflow.storage.filesystem import OwnPath
from tillflow.storage.scratch import create_scratch_folder

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

# Limits on the number of words broadcast to tasks and on the size of each word.
MAX_BROADCAST_WORDS = 400_000
_MAX_BROADCAST_WORD_BYTES = 64

# Clustering unit IDs: the end token, the pool of rare words, then the frequent words.
_END_UNIT, _POOL_UNIT, _FIRST_WORD_UNIT = range(3)

_MAX_TRANSITIONS = 1 << 22

# Number of (word, class) pairs that a task evaluates per batch.
_GAIN_BATCH_SIZE = 1 << 15

# With this seed, XXH64 matches Spark's xxhash64.
_SPARK_HASH_SEED = 42

_TOKEN_STATS_FIELDS = (
    "n_tokens long, n_known long, log_counts double, classes binary, rare array<string>"
)

_BIGRAM = np.dtype([("first", "i4"), ("second", "i4"), ("count", "i8")])
_SIDED_BIGRAM = np.dtype(
    [("word_and_side", "i4"), ("neighbour", "i4"), ("count", "i8")]
)
_CONTEXT = np.dtype([("fingerprint", "i8"), ("classes_around", "i8"), ("count", "i8")])


class _Tokens:
    """Tokenized texts, each followed by an end token. Words not in ``known`` map to the pool."""

    def __init__(self, texts: pa.Array, known: pa.Array) -> None:
        self.words = Words(pc.ascii_lower(texts))
        self.numbers = self.words.numbers_in(known)
        self.units = np.insert(
            self.numbers + _FIRST_WORD_UNIT, self.words.offsets[1:], _END_UNIT
        )
        self.offsets = sizes_to_offsets(self.words.counts + 1)


def _class_dtype(n_classes: int) -> np.dtype:
    """Return the smallest dtype that fits the class IDs and -1, which marks a pending lookup."""
    return np.min_scalar_type(-n_classes)


def _class_ngrams(
    n_classes: int, order: int, classes: pa.Array, rare_classes: pa.Array
):
    """Return each token's class n-gram ID and the offsets, left-padding texts with end tokens."""
    data, offsets = to_flat_bytes(classes)
    sequence = data.view(_class_dtype(n_classes)).copy()
    sequence[sequence < 0] = rare_classes.flatten().to_numpy()
    offsets = offsets // sequence.itemsize
    positions = np.arange(len(sequence)) - offsets[parent_indices(offsets)]
    ngram_ids = np.zeros(len(sequence), np.int64)
    end_class = sequence[-1]
    for lag in reversed(range(order)):
        ngram_ids = ngram_ids * n_classes + np.where(
            positions >= lag, np.roll(sequence, lag), end_class
        )
    return ngram_ids, offsets


@dataclass(frozen=True)
class BroadcastVocabulary:
    """The subset of the vocabulary that is broadcast to tasks.

    ``classes`` and ``counts`` have entries for the end token, the out-of-vocabulary token and then
    each of ``words``.
    """

    words: pa.Array
    classes: np.ndarray
    counts: np.ndarray

    def read(self, texts: pa.Array):
        """Return partial token statistics and classes per text, plus the words not found here."""
        tokens = _Tokens(texts, self.words)
        sequence = self.classes[tokens.units]
        sequence[tokens.units == _POOL_UNIT] = -1
        is_rare = tokens.numbers < 0
        rare_offsets = sizes_to_offsets(segment_sums(is_rare, tokens.words.offsets))
        return (
            np.diff(tokens.offsets),
            segment_sums((self.counts > 0)[tokens.units], tokens.offsets),
            segment_sums(np.log10(self.counts + 1)[tokens.units], tokens.offsets),
            from_flat_bytes(
                sequence.view(np.uint8), tokens.offsets * sequence.itemsize, pa.binary()
            ),
            to_list_array(tokens.words.strings.filter(is_rare), rare_offsets),
        )


@dataclass(frozen=True)
class ClassModel:
    """A trained class-based n-gram model.

    ``vocabulary`` has columns ``word``, ``count`` and ``class`` for all ``n_types`` distinct
    training tokens. Logarithms are base 10.
    """

    tables: BroadcastVocabulary
    vocabulary: DataFrame
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray
    n_tokens: int
    n_types: int

    def word_classes(self) -> dict[str, int]:
        """Collect each word's class to the driver. Query ``vocabulary`` instead if it is large."""
        return dict(
            self.vocabulary.filter(F.col("word") != END_TOKEN)
            .select("word", "class")
            .collect()
        )


def _count_tokens(texts: pa.Array):
    words, counts = sum_by_key(Words(pc.ascii_lower(texts)).strings)
    return pa.concat_arrays([words, pa.array([END_TOKEN])]), np.append(
        counts, len(texts)
    )


def _partition_bigrams(clustered: pa.Array, buckets: int, texts: pa.Array):
    units = _Tokens(texts, clustered).units.astype(np.int64)
    pairs, counts = np.unique(np.roll(units, 1) << 32 | units, return_counts=True)
    first, second = np.divmod(pairs, 1 << 32)
    return pack((first + second) % buckets, (first, second, counts), _BIGRAM)


def _sum_bigrams(first, second, counts):
    pairs, counts = sum_by_key(first.astype(np.int64) << 32 | second, counts)
    return *np.divmod(pairs.to_numpy(), 1 << 32), counts


def _preaggregate_bigrams(*bigrams):
    return _sum_bigrams(*bigrams), ()


def _partition_bigrams_by_word(buckets: int, *bigrams):
    """Sum bigram counts and partition by word, with one record per distinct neighbour and side."""
    first, second, counts = _sum_bigrams(*bigrams)
    sided = np.concatenate([2 * first, 2 * second + 1])
    columns = sided, np.concatenate([second, first]), np.tile(counts, 2)
    return pack(sided // 2 % buckets, columns, _SIDED_BIGRAM)


def _list_neighbours(sided, neighbours, counts):
    order = np.argsort(sided)
    sided = sided[order]
    records = np.rec.fromarrays([neighbours[order], counts[order]], dtype=NEIGHBOUR)
    words = pc.unique(sided // 2).to_numpy()
    side_columns = []
    for side in (0, 1):
        side_mask = sided % 2 == side
        offsets = np.append(
            np.searchsorted(sided[side_mask], 2 * words), side_mask.sum()
        )
        data = np.frombuffer(records[side_mask], np.uint8)
        side_columns.append(
            from_flat_bytes(data, offsets * NEIGHBOUR.itemsize, pa.binary())
        )
    return words, *side_columns


def word_neighbours(texts: DataFrame, clustered: pa.Array, buckets: int) -> DataFrame:
    """Count the left and right neighbours of the end token, the pool and each clustered word."""
    buckets = min(buckets, len(clustered) + _FIRST_WORD_UNIT)
    packed = map_blocks(
        texts, partial(_partition_bigrams, clustered, buckets), PACKED_BUCKET_FIELDS
    )
    partition_by_word = partial(_partition_bigrams_by_word, buckets)
    packed = map_buckets(
        packed, _BIGRAM, partition_by_word, PACKED_BUCKET_FIELDS, _preaggregate_bigrams
    )
    return map_buckets(packed, _SIDED_BIGRAM, _list_neighbours, NEIGHBOUR_FIELDS)


def _sum_contexts(fingerprints, context_ids, counts):
    order = np.lexsort((context_ids, fingerprints))
    fingerprints = fingerprints[order]
    context_ids = context_ids[order]
    starts = np.flatnonzero(run_starts(fingerprints, context_ids))
    return (
        fingerprints[starts],
        context_ids[starts],
        np.add.reduceat(counts[order], starts),
    )


def _preaggregate_contexts(*contexts):
    return _sum_contexts(*contexts), ()


def _partition_contexts(
    clustered: pa.Array, classes: np.ndarray, size: int, buckets: int, texts
):
    """Count the (left, right) class contexts of each pooled word and partition by word hash.

    Class ID ``size`` is a sentinel for a neighbour that is the same word.
    """
    tokens = _Tokens(texts, clustered)
    positions = np.flatnonzero(tokens.units == _POOL_UNIT)
    words = tokens.words.strings.filter(tokens.numbers < 0).cast(pa.binary())
    words = words.to_numpy(zero_copy_only=False)
    hashes = (xxhash.xxh64_intdigest(word, _SPARK_HASH_SEED) for word in words)
    fingerprints = np.fromiter(hashes, np.uint64, len(words)).view(np.int64)
    left = classes[tokens.units[positions - 1]]
    right = classes[tokens.units[positions + 1]]
    is_repeat = (np.diff(positions) == 1) & (fingerprints[1:] == fingerprints[:-1])
    left[1:][is_repeat] = right[:-1][is_repeat] = size
    contexts = _sum_contexts(
        fingerprints, left * (size + 1) + right, np.ones_like(positions)
    )
    return pack(contexts[0] % buckets, contexts, _CONTEXT)


def _classify_pooled_words(
    pairs: np.ndarray, pool: int, log_priors: np.ndarray, *contexts
):
    """Assign each pooled word to its most likely class given its neighbours."""
    fingerprints, context_ids, counts = _sum_contexts(*contexts)
    offsets = np.append(np.flatnonzero(run_starts(fingerprints)), len(counts))
    width = len(pairs) + 1
    batch_size = _GAIN_BATCH_SIZE // len(pairs) + 1
    assignments = []
    for start in range(0, len(offsets) - 1, batch_size):
        bounds = offsets[start : start + batch_size + 1]
        batch, rows, size = (
            slice(bounds[0], bounds[-1]),
            parent_indices(bounds),
            (len(bounds) - 1) * width,
        )
        left_counts, right_counts = (
            np.bincount(rows * width + side_classes, counts[batch], size).reshape(
                -1, width
            )
            for side_classes in np.divmod(context_ids[batch], width)
        )
        gains = batch_exchange_gains(
            pairs, pool, right_counts[:, :-1], left_counts[:, :-1], right_counts[:, -1]
        )
        assignments.append((gains + log_priors).argmax(axis=1))
    return fingerprints[offsets[:-1]], np.concatenate(assignments)


def _with_classes(
    texts: DataFrame,
    token_counts: DataFrame,
    clustered: pa.Array,
    n_pooled: int,
    n_classes: int,
    sweeps: int,
    workspace: OwnPath,
) -> DataFrame:
    """Add a ``class`` column to ``token_counts``.

    Class priors are weighted by the number of words in each class, so that a single spurious
    neighbour does not put a pooled word in a small class such as articles or prepositions.
    """
    buckets = estimate_bucket_count(texts)
    neighbours = stage(word_neighbours(texts, clustered, buckets), workspace)
    classes = cluster_words(
        neighbours, len(clustered) + _FIRST_WORD_UNIT, n_classes, sweeps
    )
    class_bigrams = count_class_bigrams(neighbours, classes, n_classes)
    pool_class = classes[_POOL_UNIT]
    words_per_class = np.bincount(classes, minlength=n_classes)
    words_per_class[pool_class] += n_pooled
    partition = partial(_partition_contexts, clustered, classes, n_classes, buckets)
    classify = partial(
        _classify_pooled_words, class_bigrams, pool_class, np.log1p(words_per_class)
    )
    packed = map_blocks(texts, partition, PACKED_BUCKET_FIELDS)
    pooled_classes = map_buckets(
        packed, _CONTEXT, classify, "fingerprint long, own int", _preaggregate_contexts
    )
    words = pa.concat_arrays([pa.array([END_TOKEN]), clustered])
    clustered_classes = pa.table(
        {"word": words, "swept": np.delete(classes, _POOL_UNIT).astype(np.int32)}
    )
    return (
        token_counts.join(
            F.broadcast(texts.sparkSession.createDataFrame(clustered_classes)),
            "word",
            "left",
        )
        .join(pooled_classes, F.xxhash64("word") == F.col("fingerprint"), "left")
        .select("word", "count", F.coalesce("swept", "own").alias("class"))
    )


def _classify_tokens(
    texts: DataFrame,
    broadcast_vocab: BroadcastVocabulary,
    vocabulary: DataFrame,
    workspace: OwnPath,
) -> DataFrame:
    """Replace ``text`` with aggregate token statistics, ``classes`` and ``rare_classes``."""
    stats = with_derived_columns(
        texts, [F.col("text")], broadcast_vocab.read, _TOKEN_STATS_FIELDS
    ).drop("text")
    stats = stage(stats.withColumn("row", F.monotonically_increasing_id()), workspace)
    rare_words = stats.select("row", F.posexplode("rare").alias("place", "word"))
    word_class = F.coalesce("class", F.lit(int(broadcast_vocab.classes[_POOL_UNIT])))
    sorted_classes = F.sort_array(
        F.collect_list(F.col("place").cast("long") * (1 << 32) + word_class)
    )
    rare_stats = (
        rare_words.join(vocabulary, "word", "left").repartition("row").groupBy("row")
    )
    rare_stats = rare_stats.agg(
        F.count("count").alias("n_found"),
        F.sum(F.log10(F.col("count") + 1)).alias("log_found"),
        F.transform(sorted_classes, lambda x: (x % (1 << 32)).cast("int")).alias(
            "rare_classes"
        ),
    )
    totals = {
        "n_known": F.col("n_known") + F.zeroifnull("n_found"),
        "log_counts": F.col("log_counts") + F.zeroifnull("log_found"),
    }
    joined = stats.drop("rare").join(rare_stats, "row", "left")
    return joined.withColumns(totals).drop("row", "n_found", "log_found")


def _count_ngrams(classified: DataFrame, n_classes: int, order: int) -> np.ndarray:
    def count_block(*block: pa.Array):
        counts = np.bincount(_class_ngrams(n_classes, order, *block)[0])
        return np.flatnonzero(counts), counts[counts > 0]

    partial_counts = map_blocks(
        classified.select("classes", "rare_classes"), count_block, "cell long, n long"
    )
    totals = partial_counts.groupBy("cell").sum("n").toArrow()
    ngrams = np.zeros(n_classes**order)
    ngrams[totals[0].to_numpy()] = totals[1].to_numpy()
    return ngrams.reshape((n_classes,) * order)


def _witten_bell(ngrams: np.ndarray, prior: np.ndarray) -> np.ndarray:
    lower_probs = _witten_bell(ngrams.sum(axis=0), prior) if ngrams.ndim > 1 else prior
    n_distinct = np.maximum(np.count_nonzero(ngrams, axis=-1, keepdims=True), 1)
    return (ngrams + n_distinct * lower_probs) / (
        ngrams.sum(axis=-1, keepdims=True) + n_distinct
    )


def train_class_model(
    docs: DataFrame,
    n_classes: int = 48,
    order: int = 3,
    clustered_words: int = 32_000,
    min_count: int = 10,
    sweeps: int = 4,
    text_column: str = "text",
    shipped_words: int = MAX_BROADCAST_WORDS,
) -> ClassModel:
    """Train a model on all texts, splitting on ASCII whitespace and lowercasing A-Z.

    Up to ``clustered_words`` words that occur at least ``min_count`` times are clustered in
    ``sweeps`` passes; every other word is then assigned to its best class. Out-of-vocabulary words
    belong to the class with the most words. A null or empty text yields only an end token, and
    duplicate rows are counted each time. An empty input produces a model with an empty vocabulary
    that still gives every text a finite score.
    """
    if order < 1 or not 1 <= n_classes**order <= _MAX_TRANSITIONS:
        raise ValueError(f"n_classes ** order must be between 1 and {_MAX_TRANSITIONS}")
    texts = docs.select(sanitize_text(text_column).alias("text"))
    with create_scratch_folder(docs.sparkSession, "neighbours") as workspace:
        token_counts = map_blocks(texts, _count_tokens, "word string, count long")
        token_counts = stage(
            token_counts.groupBy("word").agg(F.sum("count").alias("count")), workspace
        )
        end_count = F.sum(F.when(F.col("word") == END_TOKEN, F.col("count")))
        totals = token_counts.agg(
            F.zeroifnull(F.sum("count")), F.count("*"), F.zeroifnull(end_count)
        )
        n_tokens, n_types, n_end_tokens = totals.first()
        is_short = F.octet_length("word").between(1, _MAX_BROADCAST_WORD_BYTES)
        frequent = token_counts.filter(is_short & (F.col("count") >= min_count))
        frequent = frequent.orderBy(F.desc("count"), "word").limit(clustered_words)
        clustered = frequent.toArrow()["word"].combine_chunks()
        n_pooled = n_types - bool(n_end_tokens) - len(clustered)
        vocabulary = stage(
            _with_classes(
                texts, token_counts, clustered, n_pooled, n_classes, sweeps, workspace
            )
        )

    type_counts = np.zeros(n_classes, np.int64)
    end_class = 0
    class_stats = vocabulary.groupBy("class").agg(
        F.count("*"), F.bool_or(F.col("word") == END_TOKEN)
    )
    for class_id, n_words, has_end in class_stats.collect():
        type_counts[class_id], end_class = n_words, class_id if has_end else end_class
    oov_class = type_counts.argmax()
    type_counts[oov_class] += 1
    type_counts[end_class] += n_end_tokens == 0
    top_words = _most_frequent_words(vocabulary.filter(is_short), shipped_words)
    broadcast_vocab = BroadcastVocabulary(
        top_words["word"].combine_chunks(),
        classes=np.append([end_class, oov_class], top_words["class"].to_numpy()).astype(
            _class_dtype(n_classes)
        ),
        counts=np.append([n_end_tokens, 0], top_words["count"].to_numpy()),
    )
    with create_scratch_folder(docs.sparkSession, "classes") as workspace:
        ngrams = _count_ngrams(
            _classify_tokens(texts, broadcast_vocab, vocabulary, workspace),
            n_classes,
            order,
        )
    class_sizes = ngrams.reshape(-1, n_classes).sum(axis=0) + type_counts
    transitions = _witten_bell(
        ngrams, (type_counts > 0) / np.count_nonzero(type_counts)
    )
    log_transitions = np.log10(np.where(type_counts > 0, transitions, 1))
    log_class_sizes = np.log10(np.maximum(class_sizes, 1))
    return ClassModel(
        broadcast_vocab, vocabulary, log_transitions, log_class_sizes, n_tokens, n_types
    )


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words by descending count, excluding ties that straddle the limit.

    The histogram is safe to collect: a corpus of ``n`` tokens has fewer than ``sqrt(2 * n)``
    distinct counts.
    """
    histogram = vocabulary.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    excluded_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    top_words = vocabulary.filter(
        F.col("count") > int(excluded_counts.max(initial=0))
    ).toArrow()
    return top_words.sort_by([("count", "descending"), ("word", "ascending")])


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score each text, including its end token.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the log10
    probability), ``perplexity`` and ``unigram_score`` (an add-one unigram baseline).

    A null or empty text yields only an end token. Texts are never truncated. The ID is not used as
    a key, so rows with null or duplicate IDs are preserved. Other columns are ignored, and an empty
    input returns an empty result.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
    )
    class_terms = model.log_transitions - model.log_class_sizes

    def sum_class_terms(*block: pa.Array):
        ngram_ids, offsets = _class_ngrams(len(class_terms), class_terms.ndim, *block)
        return [segment_sums(class_terms.ravel()[ngram_ids], offsets)]

    with create_scratch_folder(docs.sparkSession, "scores") as workspace:
        classified = _classify_tokens(texts, model.tables, model.vocabulary, workspace)
        input_cols = F.col("classes"), F.col("rare_classes")
        scored = with_derived_columns(
            classified, input_cols, sum_class_terms, "class_terms double"
        )
        log_counts = F.col("log_counts")
        n_tokens = F.col("n_tokens")
        score = log_counts + F.col("class_terms")
        log_total = float(np.log10(model.n_tokens + model.n_types + 1))
        result = scored.select(
            "doc_id",
            "n_tokens",
            "n_known",
            score.alias("score"),
            F.pow(10, -score / n_tokens).alias("perplexity"),
            (log_counts - n_tokens * log_total).alias("unigram_score"),
        )
        return stage(result)
