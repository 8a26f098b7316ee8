"""Partition a document-by-n-gram matrix into row blocks and select tiles (block pairs) to compute.

Rows with the same most frequent prefix shingle and a similar size form a *cell*, which co-locates
near-duplicates. Each cell is hash-partitioned into enough blocks to keep them small. A row is
replicated only to the tiles of cells where the length filter allows a candidate match.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tables import join_skewed_aggregate, stage
from tillflow.storage.filesystem import OwnPath

# Approximate maximum rows per block; a row counts once per ``_ROW_ENTRIES`` n-grams.
BLOCK_ROWS = 512
_ROW_ENTRIES = 512


def meets_threshold(count, total, threshold: Fraction):
    """Evaluate ``count >= threshold * total`` in integer arithmetic, on arrays or columns."""
    return count * threshold.denominator >= total * threshold.numerator


def row_prefixes(
    matrix: DataFrame, threshold: Fraction, workspace: OwnPath
) -> DataFrame:
    """Return ``doc_id`` and ``size`` for documents that share a prefix shingle with another.

    ``prefix`` lists the shared shingles, and ``home`` is the one that occurs in the most prefixes.
    """
    entries = matrix.select("doc_id", "size", F.explode("shingles").alias("shingle"))
    frequencies = entries.groupBy("shingle").agg(F.count("*").alias("frequency"))
    shared = entries.join(
        stage(frequencies.filter("frequency > 1"), workspace), "shingle"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("frequency"), F.desc("shingle")
    )
    ranked = shared.withColumn(
        "place", F.row_number().over(frequency_window).cast("long")
    )
    prefixes = ranked.filter(meets_threshold(F.col("place"), F.col("size"), threshold))
    prefixes = stage(prefixes.select("doc_id", "size", "shingle"), workspace)
    shared_prefixes = join_skewed_aggregate(
        prefixes, prefixes.groupBy("shingle").count().filter("count > 1"), "shingle"
    )
    blocking_key = F.max(F.struct("count", "shingle"))["shingle"].alias("home")
    docs = shared_prefixes.groupBy("doc_id", "size").agg(
        F.collect_list("shingle").alias("prefix"), blocking_key
    )
    return stage(docs, workspace)


def assign_blocks(docs: DataFrame, block_rows: int, workspace: OwnPath) -> DataFrame:
    """Add each row's ``cell``, the cell's number of ``blocks``, and the row's ``block_no``.

    Each ``family`` is assigned its own cells.
    """
    docs = docs.withColumn(
        "cell", F.xxhash64("home", F.floor(F.log2("size")), "family")
    )
    weighted_rows = F.sum(F.ceil(F.col("size") / _ROW_ENTRIES))
    cells = docs.groupBy("cell").agg(F.ceil(weighted_rows / block_rows).alias("blocks"))
    block_no = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return stage(
        join_skewed_aggregate(docs, cells, "cell").withColumn("block_no", block_no),
        workspace,
    )


def _assign_to_tiles(
    docs: DataFrame, other_cell: str, other_block_nos: Column
) -> DataFrame:
    """Return ``doc_id``, its ``block`` and the ``other`` block for each tile that needs the row."""
    assignments = docs.withColumn("other_no", F.explode(other_block_nos))
    block_id = F.xxhash64("cell", "block_no")
    other_block_id = F.xxhash64(other_cell, "other_no")
    return assignments.select(
        "doc_id", block_id.alias("block"), other_block_id.alias("other")
    )


def assign_candidate_tiles(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign documents to all tiles that may contain a match, except within the same ``family``."""
    entries = docs.withColumn("shingle", F.explode("prefix")).drop("prefix")
    cells = entries.groupBy(
        "shingle", F.struct("cell", "blocks", "family").alias("to")
    ).agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    size, min_size, max_size = map(F.col, ("size", "smallest", "largest"))
    length_filter = meets_threshold(max_size, size, threshold) & meets_threshold(
        size, min_size, threshold
    )
    same_family = (F.col("family") == F.col("to.family")).eqNullSafe(True)
    candidates = join_skewed_aggregate(entries, cells, "shingle").filter(
        length_filter & ~same_family
    )
    targets = candidates.select("doc_id", "cell", "block_no", "to").distinct()
    return _assign_to_tiles(targets, "to.cell", F.expr("sequence(0L, to.blocks - 1)"))


def assign_spanning_tiles(docs: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign documents to a few tiles per block, enough to connect most of a dense cell.

    Each block is paired with itself and its binary tree neighbours, and roots with each other.
    """
    neighbours = F.expr("""filter(
            array_distinct(array(block_no, block_no DIV 2, 2 * block_no, 2 * block_no + 1)),
            other -> other < blocks AND other + block_no > 0)""")
    roots = docs.filter("block_no = 0").withColumn("blocks", F.lit(1))
    return _assign_to_tiles(docs, "cell", neighbours).union(
        assign_candidate_tiles(roots, threshold)
    )
