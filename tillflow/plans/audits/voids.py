"""Datasets for the manual audit of voided transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.events import is_void, latest_event
from tillflow.operators.ancestry import resolve_roots
from tillflow.operators.lookback import prefilter_probes, asof_join_before
from tillflow.operators.resolve import get_first_and_latest_events
from tillflow.operators.sampling import stratified_sample
from tillflow.operators.validation import accepted
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import materialize, resolve_output_folder

RERING_HORIZON = timedelta(seconds=120)


def draw_audit_sample(
    feed: DataFrame, seed: int, voids_one_in: int = 5, others_one_in: int = 50
) -> DataFrame:
    """Sample transactions at fixed rates, stratified by store and void status."""
    transactions = (
        accepted(feed)
        .groupBy("transaction_id")
        .agg(
            latest_event("store_id", is_void().alias("is_voided")).alias("latest"),
            F.count("*").alias("event_count"),
        )
        .select("transaction_id", "latest.store_id", "latest.is_voided", "event_count")
    )
    strata = ["store_id", "is_voided"]
    one_in_n = F.when(F.col("is_voided"), voids_one_in).otherwise(others_one_in)
    sample = stratified_sample(
        materialize(transactions), strata, "transaction_id", one_in_n, seed
    )
    return sample.select("transaction_id", *strata, "stratum_size", "event_count")


def sample_transactions_for_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 1
) -> DataFrame:
    """Draw a reproducible sample of whole transactions from every store, oversampling voids.

    Writes the sample to ``audit_sample`` and its transactions' accepted events to ``audit_events``.
    """
    feed = read_feed(spark, data_dir)
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    sample = tables.write("audit_sample", draw_audit_sample(feed, seed))
    tables.write(
        "audit_events", accepted(feed).join(sample, "transaction_id", "left_semi")
    )
    return sample


def link_rerings_to_voids(
    feed: DataFrame, lookback: timedelta = RERING_HORIZON
) -> DataFrame:
    """Link each sale to the latest matching void within the ``lookback`` window before it.

    Matches on store, product and quantity. A parent always starts before its child, so the links
    cannot form a cycle.
    """
    join_keys = ["store_id", "product_id", "quantity"]
    transactions = materialize(
        get_first_and_latest_events(feed, "op", "event_ts", *join_keys)
    )
    voids = transactions.filter(is_void("latest")).select(
        *(f"latest.{name}" for name in join_keys),
        F.col("latest.event_ts").alias("candidate_ts"),
        F.col("first.event_ts").alias("usable_after"),
        F.col("transaction_id").alias("match"),
    )
    sales = transactions.select(
        "transaction_id",
        *(f"first.{name}" for name in join_keys),
        F.col("first.event_ts").alias("probe_ts"),
    )
    probes = materialize(prefilter_probes(sales, voids, join_keys, lookback))
    matched = asof_join_before(probes, voids.dropna(), join_keys, lookback)
    return matched.filter(F.isnotnull("match")).selectExpr(
        "transaction_id", "match AS parent_id"
    )


def void_rering_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace chains of voided and re-rung sales, of any length, back to the original sale."""
    chains = resolve_roots(
        link_rerings_to_voids(read_feed(spark, data_dir)), "transaction_id"
    )
    return chains.withColumn("depth", F.col("depth").cast("int"))
