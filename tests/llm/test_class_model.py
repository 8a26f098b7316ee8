"""Test the class-based language model against a reference implementation and a known grammar."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    split_on_whitespace,
    generate_near_duplicate_texts,
    with_clashing_columns,
)
from tillflow.llm import queries
from tillflow.llm.class_model import END_TOKEN, score_texts, train_class_model
from tillflow.llm.exchange_clustering import (
    exchange_gains,
    batch_exchange_gains,
    likelihood,
)


def tokens(text):
    return [*split_on_whitespace(lower_ascii(text)), END_TOKEN]


class ReferenceClassModel:
    """Pure-Python reference implementation that reuses a trained model's word classes."""

    def __init__(self, texts, model):
        end_class, self.pool = model.tables.classes[:2]
        self.classes = model.word_classes() | {END_TOKEN: end_class}
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.sizes = Counter({self.pool: 1})
        for token, count in self.counts.items():
            self.sizes[self.classes.get(token, self.pool)] += count + 1
        self.followers = defaultdict(Counter)
        for text in texts:
            for _, history, class_id in self.steps(text):
                for start in range(3):
                    self.followers[history[start:]][class_id] += 1

    def steps(self, text):
        classes = [
            self.classes.get(token, self.pool)
            for token in [END_TOKEN, END_TOKEN, *tokens(text)]
        ]
        return zip(tokens(text), zip(classes, classes[1:]), classes[2:])

    def transition(self, history, class_id):
        backoff = (
            self.transition(history[1:], class_id) if history else 1 / len(self.sizes)
        )
        counts = self.followers[history]
        return (
            (counts[class_id] + len(counts) * backoff) / (counts.total() + len(counts))
            if counts
            else backoff
        )

    def row(self, text):
        score = sum(
            math.log10(
                self.transition(history, class_id)
                * (self.counts[token] + 1)
                / self.sizes[class_id]
            )
            for token, history, class_id in self.steps(text)
        )
        counts = [self.counts[token] for token in tokens(text)]
        total = self.counts.total() + len(self.counts) + 1
        unigram_score = sum(math.log10((count + 1) / total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            score,
            10 ** (-score / len(counts)),
            unigram_score,
        )


@pytest.mark.parametrize("shipped_words", [4, 1000])
def test_scores_match_reference_model_regardless_of_shipped_words(spark, shipped_words):
    train_texts = [*generate_near_duplicate_texts(1, 80), "once " + "x" * 100]
    texts = [*train_texts, "unseen words É a", "b a é " * 20_000, "x" * 100]
    docs = with_clashing_columns(documents(spark, enumerate(train_texts)))
    model = train_class_model(
        docs, 4, clustered_words=4, sweeps=1, shipped_words=shipped_words
    )
    rows = [(i % 5 or None, text) for i, text in enumerate(texts)]
    reference = ReferenceClassModel(train_texts, model)
    scored_df = score_texts(with_clashing_columns(documents(spark, rows)), model)
    assert_same_rows(
        scored_df, [(doc_id, *reference.row(text)) for doc_id, text in rows]
    )


def test_exchange_gains_match_likelihood_deltas():
    rng = np.random.default_rng(2)
    sequence = rng.integers(0, 9, 500)
    classes = rng.integers(0, 4, 9)

    def count_class_bigrams(word_zero_class):
        class_sequence = np.append(word_zero_class, classes[1:])[sequence]
        counts = np.zeros((5, 5))
        np.add.at(counts, (np.roll(class_sequence, 1), class_sequence), 1)
        return counts

    bigrams = count_class_bigrams(4)
    gains = exchange_gains(
        bigrams[:4, :4], bigrams[4, :4], bigrams[:4, 4], bigrams[4, 4]
    )
    likelihoods = np.array(
        [likelihood(count_class_bigrams(class_id)) for class_id in range(4)]
    )
    assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_model_learns_parts_of_speech_and_word_order(spark):
    rng = random.Random(3)
    words_by_pos = [
        [f"{prefix}{i}" for i in range(12)] for prefix in ("the", "cat", "sees")
    ]

    def generate_sentence():
        return [rng.choice(words_by_pos[pos]) for pos in (0, 1, 2, 0, 1)]

    docs = documents(
        spark, [(doc_id, " ".join(generate_sentence())) for doc_id in range(800)]
    )
    model = train_class_model(docs, n_classes=8)
    classes = [{model.word_classes()[word] for word in words} for words in words_by_pos]
    assert sum(map(len, classes)) == len(set.union(*classes))
    test_words = generate_sentence()
    test_docs = documents(
        spark, [(1, " ".join(test_words)), (2, " ".join(reversed(test_words)))]
    )
    perplexity = dict(
        collect_rows(score_texts(test_docs, model), "doc_id", "perplexity")
    )
    assert perplexity[1] < 12 and perplexity[2] > 100


def test_batch_exchange_gains_match_likelihood_deltas():
    sequence = np.random.default_rng(4).integers(0, 12, 90)
    classes = np.arange(12) % 4
    bigrams = np.zeros((12, 12))
    membership = np.eye(4)[classes]
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)
    self_counts = bigrams.diagonal()
    words = np.flatnonzero(classes == 1)
    off_diagonal = bigrams - np.diag(self_counts)
    profiles = (
        (off_diagonal @ membership)[words],
        (off_diagonal.T @ membership)[words],
        self_counts[words],
    )
    for word, gains in zip(
        words, batch_exchange_gains(membership.T @ bigrams @ membership, 1, *profiles)
    ):
        candidates = (
            np.eye(4)[np.where(np.arange(12) == word, class_id, classes)]
            for class_id in range(4)
        )
        likelihoods = np.array(
            [likelihood(candidate.T @ bigrams @ candidate) for candidate in candidates]
        )
        assert gains - gains[0] == pytest.approx(likelihoods - likelihoods[0])


def test_rare_words_beyond_shipped_words_limit_are_classified_by_part_of_speech(spark):
    rng = random.Random(5)
    prefixes = ("the", "cat", "sees")
    texts = [
        " ".join(f"{prefix}{rng.randrange(3)}" for prefix in prefixes)
        for _ in range(900)
    ]
    long_noun = "x" * 100
    texts += ["the0 yak sees0", "the1 cat1 nudges", f"the2 {long_noun} sees2"] * 4
    docs = documents(spark, enumerate(texts))
    model = train_class_model(docs, n_classes=4, clustered_words=9, shipped_words=9)
    classes = model.word_classes()
    assert classes["yak"] == classes[long_noun] == classes["cat0"]
    assert classes["nudges"] == classes["sees0"] != classes["cat0"]
    test_docs = documents(spark, [(1, "the0 yak nudges"), (2, "the0 nudges yak")])
    scores = dict(collect_rows(score_texts(test_docs, model), "doc_id", "score"))
    assert scores[1] > scores[2] + 3


def test_empty_tables(spark):
    model = train_class_model(documents(spark, []))
    assert collect_rows(score_texts(documents(spark, []), model)) == []
    ((n_known, score, unigram_score),) = collect_rows(
        score_texts(documents(spark, [(1, "a b")]), model),
        "n_known",
        "score",
        "unigram_score",
    )
    assert n_known == 0 and -10 < score < 0 and unigram_score == 0


def test_query_outperforms_unigram_baseline_on_held_out_texts(spark, sample_data):
    rows = queries.class_model_scores(spark, str(sample_data / "sf0.01")).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    gain = sum(row.score - row.base_score for row in held_out)
    assert gain / sum(row.n_tokens for row in held_out) > 0.1
