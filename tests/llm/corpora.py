"""Builders for small test corpora, and pure-Python reference word tokenizers."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    """bucket parcel kmer start length size shingle digest row word words count
    n_words score kept host template role blocks places labels matches hit_words replaced
    token_ids kept_text toxic node component_id""".split()
)


def table(spark: SparkSession, rows, schema_ddl: str) -> DataFrame:
    """Create a three-partition DataFrame through Arrow, so reading it needs no Python worker."""
    arrow_types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema(
        (name, arrow_types[dtype])
        for name, dtype in map(str.split, schema_ddl.split(","))
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return table(spark, rows, "doc_id long, text string")


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CLASHING_COLUMNS))


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def windows(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text with a Zipf-like word frequency distribution."""
    syllables = "ta ne ri so mu lek var din pol est qui bra zon hy gam".split()
    word_ids = (int(5000 ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(d, 16) % 15] for d in f"{n:x}") for n in word_ids
    )


def generate_near_duplicate_texts(
    seed: int, count: int, longest: int = 40
) -> list[str | None]:
    """Generate small-vocabulary texts with many near duplicates, irregular whitespace and null or blank rows."""
    rng = random.Random(seed)
    vocabulary = ["a", "A", "b", "c,", "é", "É", "漢", "d e", "\x00", "f-g", "😀"]
    word_lists = []
    for _ in range(count):
        words = rng.choices(vocabulary, k=rng.randrange(longest))
        if word_lists and rng.random() < 0.6:
            words = list(rng.choice(word_lists))
            for _ in range(rng.randrange(3)):
                position = rng.randint(0, len(words))
                n_inserted = rng.randrange(2)
                words[position : position + rng.randrange(2)] = rng.choices(
                    vocabulary, k=n_inserted
                )
        word_lists.append(words)
    separators = [" "] * 6 + ["\n", "\t", "  ", "\r\n", "\x0b"]
    texts = (
        "".join(word + rng.choice(separators) for word in words) for words in word_lists
    )
    return [*texts, None, "", " \n"]
