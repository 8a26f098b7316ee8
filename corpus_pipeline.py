"""Turn the documents of a data folder into token ids that are fit for training.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
Its result is written as Parquet to shared scratch storage before the next stage reads it. Every
stage except the last preserves its input columns, regardless of their names.

Null or empty texts pass every filter and produce no tokens. Texts are never truncated. Rows with
the same id are deduplicated in the second stage; rows with a null id are never treated as duplicates.
An empty input table produces an empty result.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.decontamination import drop_contaminated
from tillflow.llm.inputs import pseudonym_key, read_corpus_table, read_documents
from tillflow.llm.jaccard import drop_near_duplicates
from tillflow.llm.pieces import PieceCodec, encode_and_decode
from tillflow.llm.pseudonyms import replace_values
from tillflow.llm.queries import token_digests
from tillflow.llm.tables import stage
from tillflow.llm.toxicity import drop_toxic, train_toxicity_model
from tillflow.session import build_session
from tillflow.storage.scratch import create_scratch_folder, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return drop_toxic(docs, train_toxicity_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with an item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark"), window=10
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize PII: personal numbers, dates and email addresses."""
    pseudonymized = replace_values(F.col("text").cast("string"), pseudonym_key(spark))
    docs = docs.withColumn("text", pseudonymized["text"])
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, token count, and digests of the ids and decoded text."""
    return encode_and_decode(docs, PieceCodec()).select(
        "doc_id", *token_digests(), "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pseudonyms", replace_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents, deleting each stage's output once the next is written."""
    docs = read_documents(spark, data_dir)
    previous_folder = None
    for name, transform in STAGES:
        stage_folder = create_scratch_folder(spark, name)
        docs = stage(transform(spark, docs, data_dir), stage_folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = stage_folder
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with temporary_scratch(spark):
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
