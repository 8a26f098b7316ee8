"""Detect license notices with an exact set-similarity join between text blocks and templates.

Text is split into blocks at blank lines and lines that end a sentence, so wrapped sentences stay
intact. A block matches a template if it contains at least ``threshold`` of the template's distinct
words; this minimum overlap is ``needed``. With words sorted by ascending corpus frequency, three
filters prune candidate pairs without false negatives (Xiao et al., 2008):

* length: the block contains at least ``needed`` words from the template vocabulary;
* prefix: the pair shares a word that is not among the ``needed - 1`` most frequent of either;
* position: the overlap so far, plus the maximum remaining overlap, reaches ``needed``.

The remaining candidates are verified. Everything runs in the JVM, and no text is shuffled. The
templates are a Python argument and hence small; only they and their vocabulary are broadcast or
collected.
"""

import math
import re
from collections.abc import Sequence
from fractions import Fraction
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.expressions import all_matches
from tillflow.llm.license_texts import PHRASES, TEMPLATES
from tillflow.llm.tables import stage
from tillflow.llm.tasks import sanitize_text
from tillflow.llm.words import LOWER_ALPHANUMERIC
from tillflow.operators.literal import nested_literal
from tillflow.storage.scratch import create_scratch_folder

LabelledTexts = Sequence[tuple[str, str]]

WORD = f"{LOWER_ALPHANUMERIC}+"
BLOCK_END = r"\n(?:(?<=[.!?][ \t\r]{0,8}\n)|[ \t\r]*+\n)"


class _Template(NamedTuple):
    label: str
    words: frozenset[str]
    needed: int


def _tokenize(text: str) -> list[str]:
    words = re.findall(WORD, text.encode().lower().decode())
    if not words:
        raise ValueError(f"no words in {text!r}")
    return words


def _prepare_templates(templates: LabelledTexts, threshold: float) -> list[_Template]:
    if not templates or not 0 < threshold <= 1:
        raise ValueError("a scan needs templates and a threshold above 0 and at most 1")
    min_ratio = Fraction(str(threshold))
    sets = [(label, frozenset(_tokenize(text))) for label, text in templates]
    return [
        _Template(label, words, math.ceil(min_ratio * len(words)))
        for label, words in sets
    ]


def _build_vocabulary(templates: Sequence[_Template]) -> list[str]:
    return sorted(frozenset().union(*(template.words for template in templates)))


def _find_phrase_positions(
    words: Column, text: Column, label: str, phrase: list[str]
) -> Column:
    def match_at(word: Column, index: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice(words, index + 1, len(phrase)) == F.lit(phrase)
        )
        return F.when(
            is_match, F.struct(index.alias("start"), F.lit(label).alias("label"))
        )

    positions = F.array_compact(F.transform(words, match_at))
    return F.when(text.contains(max(phrase, key=len)), positions).otherwise(F.array())


def _parse_documents(
    docs: DataFrame,
    templates: Sequence[_Template],
    phrases: LabelledTexts,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Extract phrase matches and each block's vocabulary words in a single pass over the texts."""
    lowercased = F.translate(
        sanitize_text(text_column), ascii_uppercase, ascii_lowercase
    )
    texts = docs.select(F.col(id_column).alias("doc_id"), lowercased.alias("text"))
    text = F.col("text")
    words = F.col("words")
    vocabulary = _build_vocabulary(templates)
    blocks = F.transform(F.split(text, BLOCK_END), lambda part: all_matches(part, WORD))
    tokenized = texts.withColumn("blocks", blocks).withColumn(
        "words", F.flatten("blocks")
    )

    def filter_to_vocabulary(block: Column) -> Column:
        return F.array_distinct(F.filter(block, lambda word: word.isin(vocabulary)))

    empty_positions = F.array().cast("array<struct<start: int, label: string>>")
    positions = (
        _find_phrase_positions(words, text, label, _tokenize(phrase))
        for label, phrase in phrases
    )
    return tokenized.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size(words).cast("long").alias("n_words"),
        F.concat(empty_positions, *positions).alias("places"),
        F.transform("blocks", filter_to_vocabulary).alias("blocks"),
    )


def _sort_by_frequency(blocks: DataFrame, vocabulary: Sequence[str]) -> list[str]:
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _build_prefix_index(
    blocks: DataFrame, templates: Sequence[_Template], word_order: list[str]
) -> DataFrame:
    """Build an inverted index with one row per word in each template's prefix."""
    entries = []
    for template_id, (_, words, min_overlap) in enumerate(templates):
        ranks = sorted(word_order.index(word) + 1 for word in words)
        entries += (
            {
                "rank": rank,
                "template": template_id,
                "needed": min_overlap,
                "rest": len(ranks) - pos,
            }
            for pos, rank in enumerate(ranks[: len(ranks) - min_overlap + 1], 1)
        )
    data_type = "array<struct<rank: long, template: int, needed: int, rest: int>>"
    return blocks.sparkSession.range(1).select(
        F.inline(nested_literal(entries, data_type))
    )


def _join_blocks_to_templates(
    documents: DataFrame, templates: Sequence[_Template]
) -> DataFrame:
    """Return all block-template pairs that meet the threshold, with their ``shared`` words."""
    blocks = documents.select(
        "row", "doc_id", F.posexplode("blocks").alias("block_no", "words")
    )
    word_order = _sort_by_frequency(blocks, _build_vocabulary(templates))
    size = F.size("words")
    min_overlap = F.col("needed")
    min_size = min(template.needed for template in templates)
    ranks = F.sort_array(
        F.transform("words", lambda word: F.array_position(F.lit(word_order), word))
    )
    longest_prefix = F.posexplode(F.slice(ranks, 1, size - min_size + 1))
    probes = blocks.filter(size >= min_size).select(
        "*", longest_prefix.alias("place", "rank")
    )
    hits = probes.join(
        F.broadcast(_build_prefix_index(blocks, templates, word_order)), "rank"
    )
    hits = hits.filter((size >= min_overlap) & (F.col("place") <= size - min_overlap))
    max_remaining = F.min(F.least(F.col("rest"), size - F.col("place") - 1))
    candidates = hits.groupBy(
        "row", "doc_id", "block_no", "words", "template", "needed"
    ).agg((F.count("*") + max_remaining).alias("at_most"))
    template_records = [
        {"label": label, "words": sorted(words)} for label, words, _ in templates
    ]
    data_type = "array<struct<label: string, words: array<string>>>"
    template = nested_literal(template_records, data_type)[F.col("template")]
    shared = F.array_intersect("words", template["words"])
    verified = candidates.filter(F.col("at_most") >= min_overlap).filter(
        F.size(shared) >= min_overlap
    )
    return verified.select(
        "row",
        "doc_id",
        "block_no",
        "template",
        template["label"].alias("label"),
        (F.size(shared) / F.size(template["words"])).alias("containment"),
        shared.alias("shared"),
        F.array_except(template["words"], "words").alias("missing"),
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Drop matches that omit the license name or are subsumed by a better match in the block."""
    shared = F.col("shared")
    label_words = all_matches(F.lower("label"), WORD)
    matches = matches.filter(~F.arrays_overlap(label_words, "missing"))

    def is_better(other: Column) -> Column:
        is_superset = F.size(F.array_except(shared, other["shared"])) == 0
        has_larger_overlap = F.size(other["shared"]) > F.size(shared)
        return is_superset & (
            has_larger_overlap | (other["containment"] > F.col("containment"))
        )

    block_matches = F.collect_list(F.struct("shared", "containment"))
    candidates = matches.withColumn(
        "rivals", block_matches.over(Window.partitionBy("row", "block_no"))
    )
    return candidates.filter(~F.exists("rivals", is_better))


def find_matching_blocks(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Join text blocks to the templates they match.

    Returns ``doc_id``, ``block_no``, ``template``, ``label`` and ``containment``. Block and
    template indices are zero-based. Edge cases are handled as in :func:`scan_licenses`.
    """
    prepared = _prepare_templates(templates, threshold)
    with create_scratch_folder(docs.sparkSession, "licenses") as scratch_dir:
        documents = stage(
            _parse_documents(docs, prepared, (), id_column, text_column), scratch_dir
        )
        return stage(
            _join_blocks_to_templates(documents, prepared).drop(
                "row", "shared", "missing"
            )
        )


def scan_licenses(
    docs: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Label each document with the licenses that it names or quotes.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Returns each row's ``doc_id``, ``n_words``, ``places`` (the ``start`` word index and ``label``
    of every phrase match), ``labels`` (from phrases and templates, sorted) and ``score`` (1 for a
    phrase match, else the highest containment, else 0). When related templates match the same words
    of a block, the better match determines the label; ties keep both labels.

    A null or empty text has no words or labels. Texts are never truncated. Rows are not
    deduplicated by id, so rows with null or duplicate ids are preserved. Other columns are
    ignored, and an empty input gives an empty result.
    """
    prepared = _prepare_templates(templates, threshold)
    with create_scratch_folder(docs.sparkSession, "licenses") as scratch_dir:
        documents = _parse_documents(docs, prepared, phrases, id_column, text_column)
        documents = stage(documents, scratch_dir)
        matches = _select_best_matches(_join_blocks_to_templates(documents, prepared))
        matches_by_row = matches.groupBy("row").agg(
            F.collect_set("label").alias("quoted"), F.max("containment").alias("best")
        )
        labels = F.array_union(F.col("places.label"), F.coalesce("quoted", F.array()))
        score = F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce("best", F.lit(0.0))
        )
        result = documents.join(matches_by_row, "row", "left").select(
            "doc_id",
            "n_words",
            F.sort_array("places").alias("places"),
            F.sort_array(labels).alias("labels"),
            score.alias("score"),
        )
        return stage(result)
