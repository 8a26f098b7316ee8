"""Find the most frequent store-product pairs (heavy hitters) in a stream using bounded memory."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.schema import INSERT
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Transaction
from tillflow.streaming.job import Batch, StreamingJob

PAIR_COUNTERS = "pair_counters"

_SALES_COUNT_KEY = "counted sales"


@dataclass(kw_only=True)
class FrequentPairsJob(StreamingJob):
    """Tracks the store-product pairs with the most sales, using a fixed number of counters.

    The counters are a Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries"
    (2012): add the batch's exact counts, subtract the count at rank ``counters + 1`` from every
    counter, and drop those that are no longer positive. Counts are never overestimated, and are
    underestimated by less than 1 / ``counters`` of all sales, regardless of batch boundaries.
    """

    counters: int = 4_000

    _pair = {"store_id": "string", "product_id": "string"}
    columns = _pair | {"op": "string"}
    declared = {PAIR_COUNTERS: TableDefinition(_pair | {"approx_count": "bigint"})}

    def figures(self) -> list[Column]:
        return [*super().figures(), F.count_if(self._is_counted()).alias("counted")]

    def apply(self, batch: Batch, txn: Transaction) -> None:
        sales_df = batch.events.filter(self._is_counted())
        merged_df = txn.materialized(
            sales_df.select("store_id", "product_id", F.lit(1).alias("approx_count"))
            .unionByName(txn.read(PAIR_COUNTERS))
            .groupBy("store_id", "product_id")
            .agg(F.sum("approx_count").alias("approx_count"))
            .orderBy(F.desc("approx_count"), "store_id", "product_id")
            .limit(self.counters + 1)
        )
        decrement = F.when(
            F.count("*") > self.counters, F.min("approx_count")
        ).otherwise(0)
        new_count = F.col("approx_count") - merged_df.agg(decrement).scalar()
        pruned_df = merged_df.withColumn("approx_count", new_count).filter(
            F.col("approx_count") > 0
        )
        txn.replace(PAIR_COUNTERS, pruned_df)
        previous_total = txn.marks.get(_SALES_COUNT_KEY, 0)
        txn.marks[_SALES_COUNT_KEY] = previous_total + batch.figures["counted"]

    def frequent_pairs(self, inverse_support: int = 1_000) -> DataFrame:
        """Return all pairs with over 1 / ``inverse_support`` of sales, and none below half that."""
        if 2 * inverse_support > self.counters:
            raise ValueError(
                f"{self.counters} counters cannot resolve a share of 1 in {inverse_support}"
            )
        snapshot = self.tables.snapshot()
        total = F.lit(snapshot.marks.get(_SALES_COUNT_KEY, 0)).cast("bigint")
        frequent_df = snapshot.read(PAIR_COUNTERS).filter(
            F.col("approx_count") * 2 * inverse_support >= total
        )
        return frequent_df.withColumn("total_events", total)

    @staticmethod
    def _is_counted() -> Column:
        return (
            (F.col("op") == INSERT)
            & F.isnotnull("store_id")
            & F.isnotnull("product_id")
        )
