"""Corpus table readers and shared configuration for the built-in corpus jobs."""

import warnings

from pyspark.sql import DataFrame, SparkSession

from tillflow.operators.skew import ensure_parallelism

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.tillflow.pseudonyms.secret"

_DEMO_KEY = "tillflow trial key"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet dataset ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table with enough partitions to use all cores."""
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"), "doc_id")


def pseudonym_key(spark: SparkSession) -> str:
    """Return the key set in ``PSEUDONYM_KEY_CONF``, or warn and fall back to a public demo key."""
    key = spark.conf.get(PSEUDONYM_KEY_CONF, None)
    if not key:
        warnings.warn(
            f"{PSEUDONYM_KEY_CONF} is not set, so anyone can undo the pseudonyms",
            stacklevel=2,
        )
    return key or _DEMO_KEY
