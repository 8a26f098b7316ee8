"""Tests for deobfuscation against brute force, and toxicity on held-out and obfuscated text."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import documents, generate_prose, table, with_clashing_columns
from tillflow.llm import deobfuscation, queries
from tillflow.llm.character_model import BITS, count_ngrams
from tillflow.llm.deobfuscation import (
    restore,
    deobfuscate_texts,
    train_character_model,
    viterbi,
)
from tillflow.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model

# These insults and their obfuscated forms are synthetic test data.
INSULTS = "idiot", "stupid", "moron", "loser", "worthless"
OBFUSCATIONS = {
    "1d10t": "idiot",
    "ST*UPID": "stupid",
    "$tup1d!": "stupid!",
    "stuuuuupid": "stupid",
    "looser": "loser",
    "m o r o n": "moron",
    "a m 0 r 0 n.": "a moron.",
    "i.d.i.o.t": "idiot",
    "l000s3r": "loser",
    "w0rth1e55": "worthless",
    "worthlesssss": "worthless",
    "w o r t h l e s s": "worthless",
    "stu pid": "stupid",
    "i diot!": "idiot!",
    "wor thl ess": "worthless",
    "m0r 0n": "moron",
}
BENIGN_TEXT = "a good book, well-known to all! see 1984 or 3.5 + 2 漢字 é"


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, f"{generate_prose(rng, 60)} {BENIGN_TEXT}") for doc_id in range(600)
    ]
    rows[:150] = [
        (n, f"{text} {' '.join(rng.sample(INSULTS, 2))}") for n, text in rows[:150]
    ]
    label_rows = [(doc_id, int(doc_id < 150)) for doc_id in range(600)]
    duplicated_text = f"{generate_prose(rng, 60)} idiot harmlessrarity"
    rows += [
        (doc_id, f"{duplicated_text} {generate_prose(rng, 1)}")
        for doc_id in range(600, 640)
    ]
    label_rows += [(doc_id, 1) for doc_id in range(600, 640)]
    edge_case_labels = [(None, 1), (200, None), (3, 0), (9999, 1)]
    docs_df = with_clashing_columns(
        documents(spark, rows + rows[:5] + [(None, "x"), (300, None)])
    )
    return train_toxicity_model(docs_df, labels(spark, label_rows + edge_case_labels))


def test_lexicon_contains_exactly_the_insults(model):
    assert sorted(model.lexicon.to_pylist()) == sorted(INSULTS)


def test_stem_of_single_insult_does_not_raise_score(model):
    (scores,) = model.score(pa.array(["study", "idiom", "more", "lost", "worthy"]))
    assert scores == pytest.approx(model.leak)


def test_rare_word_forms_are_aggregated_by_stem(spark):
    rng = random.Random(5)
    # Synthetic forms of one insult; each appears in only one example.
    forms = [f"grumpf{vowel}{letter}" for vowel in "aeiou" for letter in "klmn"]
    texts = [generate_prose(rng, 40) for _ in range(200)]
    texts[:6] = [f"{texts[n]} {' '.join(forms[3 * n : 3 * n + 3])}" for n in range(6)]
    labels_df = labels(spark, [(n, int(n < 6)) for n in range(200)])
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    clean_text = generate_prose(rng, 40)
    (scores,) = model.score(
        pa.array([" ".join([clean_text, *forms[18:end]]) for end in (18, 19, 20)])
    )
    assert scores[0] < 0.1 < scores[1] < scores[2] and scores[2] > 0.5


def test_examples_sharing_only_a_phrase_are_not_deduplicated(spark):
    texts = [
        f"all rights are kept by us {n} {n + 1000} {n + 2000} {n + 3000}"
        for n in range(99)
    ]
    texts += [f"{text} too" for text in texts[:20]] + texts[:20]
    labels_df = labels(spark, [(n, 0) for n in range(len(texts))])
    model = train_toxicity_model(documents(spark, enumerate(texts)), labels_df)
    # With no toxic examples, the leak probability reveals the deduplicated example count.
    assert model.leak == pytest.approx(0.1 / (99 + 1))


def test_restores_obfuscated_text_and_preserves_benign_text(model):
    texts = [*OBFUSCATIONS, BENIGN_TEXT, "", "x1" * 400]
    *restored, _ = restore(model.characters, pa.array(texts)).to_pylist()
    assert restored == [*OBFUSCATIONS.values(), BENIGN_TEXT, ""]


def test_restores_rare_spellings_after_ngram_pruning(spark):
    docs_df = documents(spark, enumerate(["mini kiwi"] * 200 + ["zlxlq"] * 20))
    char_model = train_character_model(docs_df, max_ngrams=10)
    # These obfuscated words are synthetic test data.
    assert restore(char_model, pa.array(["z1x1q", "k1w1"])).to_pylist() == [
        "zlxlq",
        "kiwi",
    ]
    for history in (0, ord("m"), ord("z")):
        probabilities = np.exp(
            char_model.log_probability(history << BITS | np.r_[0, 97:160])
        )
        assert probabilities.sum() == pytest.approx(1, abs=1e-5)


def test_whole_words_and_adjacent_texts_are_not_merged(model):
    texts = [
        generate_prose(random.Random(4), 5_000),
        "stupid idiot loser",
        "idiot tqzx",
        "moron dkvq",
    ]
    texts += ["stu", "pid", "", "mo", "", "ron"]
    assert restore(model.characters, pa.array(texts)).to_pylist() == texts


def test_span_cache_is_bounded_and_does_not_change_results(model, monkeypatch):
    monkeypatch.setattr(deobfuscation, "_REMEMBERED_SPANS", 3)
    cache = {}
    for text in [*OBFUSCATIONS, "x1" * 400]:
        uncached = restore(model.characters, pa.array([text]))
        for _ in range(2):
            assert restore(model.characters, pa.array([text]), cache) == uncached
            assert len(cache) <= 5 and all(len(span) < 100 for span in cache)


def test_viterbi_finds_minimum_cost_path(model):
    rng = np.random.default_rng(2)
    length = 6
    count = 20
    candidates = np.array(
        [rng.choice([*map(ord, "dioste "), -1], 3, False) for _ in range(120)]
    )
    candidates[length - 1 :: length] = ord(" ")
    channel_costs = rng.uniform(0, 3, candidates.shape)
    decoded = viterbi(
        model.characters, candidates, channel_costs, np.arange(count + 1) * length
    )
    for positions in np.arange(len(candidates)).reshape(count, length):

        def compute_cost(path):
            text = "".join(
                chr(code_point)
                for code_point in candidates[positions, path]
                if code_point > 0
            )
            ngrams, counts = count_ngrams(pa.array([text]), np.ones(1))
            log_likelihood = (
                model.characters.log_probability(ngrams.to_numpy()) @ counts
            )
            return channel_costs[positions, path].sum() - log_likelihood

        best_path = min(product(range(3), repeat=length), key=compute_cost)
        assert decoded[positions].tolist() == candidates[positions, best_path].tolist()


def test_drops_obfuscated_insults_and_keeps_edge_case_rows(spark, model):
    rng = random.Random(3)
    long_text = generate_prose(rng, 200_000)
    toxic_rows = [
        (1, f"{generate_prose(rng, 30)} {obfuscated} {generate_prose(rng, 5)}")
        for obfuscated in OBFUSCATIONS
    ]
    toxic_rows.append((2, f"{long_text} 1d10t"))
    clean_rows = [
        (3, None),
        (4, ""),
        (None, BENIGN_TEXT),
        (6, "twice"),
        (6, "twice"),
        (7, long_text),
    ]
    filtered_df = drop_toxic(
        with_clashing_columns(documents(spark, toxic_rows + clean_rows)), model
    )
    assert_same_rows(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "own") for doc_id, _ in clean_rows],
    )


def test_deobfuscate_texts_adds_restored_text_column(spark, model):
    restored_df = deobfuscate_texts(
        documents(spark, [(1, "An  1D10T"), (2, None)]), model.characters
    )
    assert_same_rows(restored_df.drop("text"), [(1, "an idiot"), (2, "")])


def test_handles_empty_training_and_scoring_input(spark):
    model = train_toxicity_model(documents(spark, []), labels(spark, []))
    assert collect_rows(score_toxicity(documents(spark, []), model)) == []
    ((score,),) = collect_rows(
        score_toxicity(documents(spark, [(1, "1d10t")]), model), "score"
    )
    assert 0 < score < 0.5


def test_query_is_accurate_on_held_out_documents_in_every_language(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    scores_pdf = (
        queries.toxicity_scores(spark, str(data_dir)).where("held_out").toPandas()
    )
    eval_pdf = scores_pdf.merge(pq.read_table(data_dir / "labels.parquet").to_pandas())
    eval_pdf = eval_pdf.merge(pq.read_table(data_dir / "documents.parquet").to_pandas())
    assert eval_pdf[eval_pdf.toxic == 0].predicted.mean() < 0.01
    assert (
        eval_pdf[(eval_pdf.toxic == 1) & (eval_pdf.lang == "en")].predicted.mean()
        > 0.85
    )
    recall = eval_pdf[eval_pdf.toxic == 1].groupby("lang").predicted.mean()
    assert set(recall.index) == {"de", "en", "es", "fr"} and recall.min() > 0.8, recall
