"""Predefined queries that each apply one corpus operator to a full table in a data directory.

Each returns one row per document or page, with most long outputs replaced by digests.
"""

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.class_model import score_texts, train_class_model
from tillflow.llm.decontamination import find_benchmark_matches
from tillflow.llm.inputs import pseudonym_key, read_corpus_table, read_documents
from tillflow.llm.jaccard import cluster_near_duplicates
from tillflow.llm.licenses import scan_licenses
from tillflow.llm.page_templates import extract_main_text
from tillflow.llm.pieces import PieceCodec, encode_and_decode
from tillflow.llm.pseudonyms import pseudonymize
from tillflow.llm.quality import QualityRules, fit_bands, evaluate_quality
from tillflow.llm.repeated_spans import remove_repeated_spans
from tillflow.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model


def _join_with_commas(values: Column) -> Column:
    return F.array_join(values.cast("array<string>"), ",")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership by a deterministic hash of ``doc_id``. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with its PII pseudonymized, plus the replacement count and PII types."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pseudonymize(docs, pseudonym_key(spark)).select(
        "doc_id",
        "text",
        F.size("replaced").cast("long").alias("n_replaced"),
        _join_with_commas(F.sort_array(F.array_distinct("replaced"))).alias("kinds"),
    )


def token_digests() -> list[Column]:
    """Return token count and digest columns for comparing ``encode_and_decode`` results."""
    return [
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(_join_with_commas(F.col("token_ids")), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    ]


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SentencePiece token count and digests of its token ids and decoded text."""
    encoded = encode_and_decode(read_documents(spark, data_dir), PieceCodec())
    return encoded.select("doc_id", *token_digests())


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document by name (``base_labels``) or by name or text (``labels``)."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").cast("long").alias("first_word"),
        F.array_max("places.start").cast("long").alias("last_word"),
        _join_with_commas(F.sort_array(F.array_distinct("places.label"))).alias(
            "base_labels"
        ),
        _join_with_commas(F.col("labels")).alias("labels"),
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality using compression bands fitted to the corpus."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return evaluate_quality(docs, QualityRules(bands=fit_bands(docs))).drop("text")


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap metrics and a digest of the matched item ids."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    matches = find_benchmark_matches(
        read_documents(spark, data_dir), benchmark, window=10
    )
    item_ids = F.sort_array(F.col("matches.item_id").cast("array<string>"))
    return matches.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(_join_with_commas(item_ids), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's probability under a class trigram model trained on 6/7 of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 7)
    model = train_class_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents; return word counts and a digest of the rest."""
    deduplicated = remove_repeated_spans(read_documents(spark, data_dir), min_words=13)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity probability with a model trained on 4/5 of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.filter(~held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents into connected components at a word-trigram Jaccard threshold of 0.9."""
    clusters = cluster_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )
    return clusters.drop("representative_id")


def sql_definition(query: Callable[[SparkSession, str], DataFrame]) -> str:
    """Load the equivalent DuckDB statement over the input tables, for queries that have one."""
    return (files(__package__) / f"{query.__name__}.sql").read_text("utf-8")
