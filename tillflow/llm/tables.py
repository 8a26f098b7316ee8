"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.tasks import sanitize_text, unique_column_name
from tillflow.storage.filesystem import Folder, OwnPath
from tillflow.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, scratch_dir: OwnPath | None = None) -> DataFrame:
    """Materialize ``df`` to shared scratch storage and clean up its shuffle files.

    Downstream steps read the written table, so losing an executor does not recompute this step.
    ``scratch_dir`` is a scratch folder that the caller deletes once it is done with the table.
    """
    spark = df.sparkSession
    target = Folder(spark, scratch_dir.path).subfolder("rows-") if scratch_dir else None
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, into=target)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)


def join_skewed_aggregate(
    df: DataFrame, aggregate_df: DataFrame, on, how: str = "inner"
) -> DataFrame:
    """Join an aggregate to a DataFrame whose join key may be heavily skewed.

    Adaptive query execution splits a hot key across tasks only if both sides of the join come
    directly from a shuffle, so the aggregate is rebalanced to discard its existing partitioning.
    """
    return df.join(aggregate_df.hint("rebalance"), on, how)


def deduplicate_by_id(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Keep one row per id, choosing the text that sorts last. All rows with a null id are kept.

    The ids are checked for duplicates first, to avoid shuffling the texts in the common case.
    """
    has_id = F.col(id_column).isNotNull()
    ids = docs.filter(has_id).select(F.col(id_column).alias("id"))
    if ids.groupBy("id").count().filter("count > 1").isEmpty():
        return docs
    rank_column = unique_column_name()
    window = Window.partitionBy(id_column).orderBy(
        F.desc(text_column), F.to_json(F.struct("*"))
    )
    ranked = docs.filter(has_id).withColumn(rank_column, F.row_number().over(window))
    return (
        ranked.filter(F.col(rank_column) == 1)
        .drop(rank_column)
        .union(docs.filter(~has_id))
    )


def select_texts_with_id(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` from the rows with a non-null id."""
    columns = F.col(id_column).cast("long").alias("doc_id"), sanitize_text(
        text_column
    ).alias("text")
    return docs.select(*columns).filter(F.col("doc_id").isNotNull())


def join_document_results(
    docs: DataFrame, id_column: str, results: DataFrame, output_column: str
) -> DataFrame:
    """Left-join ``results`` on ``doc_id`` as a struct column, which is null for unmatched documents."""
    join_key = unique_column_name()
    result_structs = results.select(
        F.col("doc_id").alias(join_key), F.struct("*").alias(output_column)
    )
    return docs.join(result_structs, F.col(id_column) == F.col(join_key), "left").drop(
        join_key
    )
