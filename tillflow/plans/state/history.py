"""Version history, point-in-time state, state changes and metrics restatements."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_live, is_void
from tillflow.functions.money import round_to_cents
from tillflow.functions.time import floor_time
from tillflow.operators.changes import explode_update_changes
from tillflow.operators.ledger import (
    LEDGER_COLUMNS,
    merge_ledgers,
    to_ledger_entries,
    with_totals,
)
from tillflow.operators.metrics import DEFAULT_WINDOW
from tillflow.operators.resolve import changes_by_batch, get_as_of_and_latest_events
from tillflow.operators.validation import accepted
from tillflow.operators.versions import NEXT, get_versions_with_neighbour
from tillflow.schema import EVENT_COLUMNS, METRICS_FIELDS, METRICS_KEY, SALE_FIELDS
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import resolve_output_folder
from tillflow.streaming.outputs import STATE_CHANGES, ChangeFeedJob

_BATCH_WINDOW_KEY = ("batch_no", *METRICS_KEY)


def version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with each version valid from its event time to the next."""
    return get_versions_with_neighbour(
        feed, NEXT, F.col("event_ts"), "valid_to"
    ).select(
        "transaction_id",
        "op_seq",
        "event_id",
        "op",
        *SALE_FIELDS,
        F.col("event_ts").alias("valid_from"),
        "valid_to",
        (F.isnull("valid_to") & ~is_void()).alias("is_current"),
    )


def transaction_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit trail of all versions and their validity intervals to ``history``."""
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    return tables.write("history", version_history(read_feed(spark, data_dir)))


def get_sales_as_of(feed: DataFrame, as_of: datetime) -> DataFrame:
    """Return live sales based on events that arrived before ``as_of``, with their ``outcome``."""
    as_of_and_latest = get_as_of_and_latest_events(
        feed, as_of, past=list(EVENT_COLUMNS), present=["op"]
    )
    outcome = (
        F.when(F.col("past.arrival_no") == F.col("present.arrival_no"), "unchanged")
        .when(is_void("present"), "voided")
        .otherwise("replaced")
    )
    fields = (F.col(f"past.{name}") for name in EVENT_COLUMNS)
    return as_of_and_latest.filter(is_live("past")).select(
        *fields, outcome.alias("outcome")
    )


def state_as_of_arrival(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 3, 16, tzinfo=UTC),
) -> DataFrame:
    """Return the point-in-time state by arrival time, with each sale's eventual outcome."""
    return get_sales_as_of(read_feed(spark, data_dir), as_of)


def state_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each batch's net changes to the live sales, with before and after images."""
    job = ChangeFeedJob(spark, resolve_output_folder(spark, output_dir))
    job.process_history(read_feed(spark, data_dir))
    return job.tables.read(STATE_CHANGES)


def _ledger_deltas_by_batch(feed: DataFrame, window: timedelta) -> DataFrame:
    """Compute the net ledger delta (additions minus retractions) per batch, store and window."""
    sales = (
        changes_by_batch(accepted(feed), METRICS_FIELDS, tie_break="arrival_no")
        .filter("applies")
        .withColumn("event", F.struct(*METRICS_FIELDS))
        .select("batch_no", explode_update_changes("held", "event", METRICS_FIELDS))
        .filter(is_live())
    )
    windowed_sales = sales.withColumn("window_start", floor_time("event_ts", window))
    return merge_ledgers(
        _BATCH_WINDOW_KEY, to_ledger_entries(windowed_sales, _BATCH_WINDOW_KEY)
    )


def find_restatements(feed: DataFrame, window: timedelta = DEFAULT_WINDOW) -> DataFrame:
    """Return each batch's changes to store windows that already had sales."""
    by_batch = Window.partitionBy(*METRICS_KEY).orderBy("batch_no")
    totals = F.struct(
        F.col("transaction_count").alias("count"),
        F.zeroifnull("total_units").alias("units"),
        round_to_cents(F.zeroifnull("total_revenue")).alias("revenue"),
    )
    running_sums = {name: F.sum(name).over(by_batch) for name in LEDGER_COLUMNS}
    comparison = with_totals(
        _ledger_deltas_by_batch(feed, window).withColumns(running_sums)
    ).select(
        *_BATCH_WINDOW_KEY,
        totals.alias("new"),
        F.lag(totals).over(by_batch).alias("old"),
    )
    comparison_cols = [
        F.col(f"{prefix}.{metric}").alias(f"{prefix}_{metric}")
        for metric in ("count", "units", "revenue")
        for prefix in ("old", "new")
    ]
    restated = comparison.filter(
        (F.col("old.count") > 0) & (F.col("old") != F.col("new"))
    )
    return restated.select(*_BATCH_WINDOW_KEY, *comparison_cols)


def metrics_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published window metrics restated by later batches, with old and new values."""
    return find_restatements(read_feed(spark, data_dir))
