"""Batch sales report for a change feed, with each section available as a standalone query."""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.events import (
    is_complete,
    is_live,
    is_void,
    latest_event,
    precedence,
)
from tillflow.functions.money import format_currency, round_to_cents
from tillflow.functions.position import POSITION
from tillflow.functions.time import iso_text
from tillflow.operators.literal import single_row_df
from tillflow.operators.metrics import (
    DEFAULT_WINDOW,
    combine_sales_totals,
    with_rounded_revenue,
)
from tillflow.operators.numbering import top_n_rows, number_rows
from tillflow.operators.resolve import get_latest_events, drop_voids
from tillflow.operators.validation import (
    accepted,
    get_rejected_events,
    clear_accepted_payloads,
)
from tillflow.plans.ingest.reading import restore_landing_folder
from tillflow.plans.sales.windows import windowed_store_sales
from tillflow.schema import METRICS_FIELDS, UPDATE
from tillflow.sinks.tables import ResultTables
from tillflow.sources.files import read_event_files
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import (
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)

REPORT_SECTIONS = (
    "event_counts",
    "summary",
    "correction_example",
    "first_windows",
    "top_windows",
)

_SUMMARY_COLUMNS = {
    "rejected_lines": "bigint",
    "total_events": "bigint",
    "corrections": "bigint",
    "unique_transactions": "bigint",
    "live_transactions": "bigint",
    "voided_transactions": "bigint",
    "window_rows": "bigint",
    "total_revenue": "double",
    "total_units": "bigint",
}


def count_by_op(events: DataFrame) -> DataFrame:
    """Count events per op and add the overall event count to each row."""
    counts = events.groupBy("op").agg(F.count("*").alias("event_count"))
    return counts.withColumn("total_events", counts.agg(F.sum("event_count")).scalar())


def event_counts_by_op(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw feed events per op, including incomplete and duplicate events."""
    return count_by_op(read_feed(spark, data_dir))


def summarize_resolution(feed: DataFrame) -> DataFrame:
    """Count unique, live, voided and corrected transactions by their latest event's store."""
    return (
        accepted(feed)
        .groupBy("transaction_id")
        .agg(
            latest_event("store_id", "op").alias("latest"),
            F.count_if(F.col("op") == UPDATE).alias("updates"),
        )
        .groupBy(F.col("latest.store_id").alias("store_id"))
        .agg(
            F.count("*").alias("unique_transactions"),
            F.count_if(is_live("latest")).alias("live_transactions"),
            F.count_if(is_void("latest")).alias("voided_transactions"),
            F.sum("updates").alias("corrections"),
            F.count_if(F.col("updates") > 0).alias("corrected_transactions"),
        )
        .withColumn(
            "void_rate", F.col("voided_transactions") / F.col("unique_transactions")
        )
    )


def resolution_summary_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unique, live, voided and corrected transaction counts for each store."""
    return summarize_resolution(read_feed(spark, data_dir))


def transaction_history(
    events: DataFrame, transaction_id: Column | str, arrival_col: str = "arrival_no"
) -> DataFrame:
    """Return a transaction's accepted events, numbered in sequence, with its resolved quantity."""
    transaction_events = accepted(events).filter(
        F.col("transaction_id") == transaction_id
    )
    projected = transaction_events.select(
        "transaction_id", "op", "op_seq", "quantity", "event_ts", arrival_col
    )
    history = number_rows(materialize(projected), ["op_seq", arrival_col], "history_no")
    resolved = history.agg(
        F.min_by(F.when(is_live(), F.col("quantity")), precedence(arrival_col))
    )
    return history.drop(arrival_col).withColumn("resolved_quantity", resolved.scalar())


def correction_example(events: DataFrame, arrival_col: str = "arrival_no") -> DataFrame:
    """Return the history of the first corrected transaction, or no rows if there is none."""
    corrections = accepted(events).filter(F.col("op") == UPDATE)
    first_corrected_id = corrections.agg(
        F.min_by("transaction_id", arrival_col)
    ).scalar()
    return transaction_history(events, first_corrected_id, arrival_col)


def first_correction_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first corrected transaction's history with the quantity used in the metrics."""
    return correction_example(read_feed(spark, data_dir))


def _format_for_display(metrics: DataFrame, limit: int, *order_by: Column) -> DataFrame:
    tie_breakers = [F.asc("window_start"), F.asc_nulls_last("store_id")]
    return top_n_rows(metrics, [*order_by, *tie_breakers], limit, "row_no").select(
        "row_no",
        iso_text("window_start").alias("window_text"),
        "store_id",
        "total_revenue",
        format_currency("total_revenue").alias("revenue_text"),
        "total_units",
        "transaction_count",
    )


def earliest_windows(metrics: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` metrics rows by window and store, formatted for display."""
    return _format_for_display(metrics, limit)


def top_windows_by_revenue(metrics: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top ``limit`` metrics rows by revenue, formatted for display."""
    top_windows = _format_for_display(
        metrics, limit, F.desc_nulls_last("total_revenue")
    )
    return top_windows.drop("total_units", "transaction_count")


def first_ten_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest metrics rows, formatted for the report."""
    return earliest_windows(windowed_store_sales(spark, data_dir))


def top_five_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five store windows by revenue, formatted for the report."""
    return top_windows_by_revenue(windowed_store_sales(spark, data_dir))


def _line_counts() -> list[Column]:
    return [
        F.count_if(~is_complete()).alias("rejected_lines"),
        F.count_if(is_complete()).alias("total_events"),
        F.count_if(is_complete() & (F.col("op") == UPDATE)).alias("corrections"),
    ]


def _transaction_counts() -> list[Column]:
    return [
        F.count("*").alias("unique_transactions"),
        F.count_if(is_live()).alias("live_transactions"),
        F.count_if(is_void()).alias("voided_transactions"),
    ]


def _metrics_totals() -> list[Column]:
    return [
        F.count("*").alias("window_rows"),
        round_to_cents(F.zeroifnull(F.sum("total_revenue"))).alias("total_revenue"),
        F.zeroifnull(F.sum("total_units")).alias("total_units"),
    ]


def write_sales_report(
    spark: SparkSession,
    input_dir: str,
    report_dir: str,
    window: timedelta = DEFAULT_WINDOW,
) -> ResultTables:
    """Build the sales report from the ``.jsonl`` files in ``input_dir``, parsing each line once.

    Writes the ``REPORT_SECTIONS`` tables and a ``quarantine`` table of rejected lines. A rerun
    overwrites the entire report. The summary uses observed metrics to avoid an extra scan.
    """
    report = ResultTables(spark, report_dir)
    summary = {}
    with ExitStack() as stack:

        def observe_and_materialize(
            df: DataFrame, agg_exprs: list[Column]
        ) -> DataFrame:
            observation = Observation()
            folder = stack.enter_context(create_scratch_folder(spark, "report"))
            materialized = materialize(df.observe(observation, *agg_exprs), into=folder)
            summary.update(observation.get)
            return materialized

        lines = clear_accepted_payloads(read_event_files(spark, input_dir))
        events = observe_and_materialize(lines, _line_counts())
        latest = get_latest_events(accepted(events), POSITION).select(*METRICS_FIELDS)
        sales = drop_voids(observe_and_materialize(latest, _transaction_counts()))
        metrics = observe_and_materialize(
            with_rounded_revenue(combine_sales_totals(sales, window)), _metrics_totals()
        )
        report.write_all(
            quarantine=get_rejected_events(events).hint("rebalance"),
            event_counts=count_by_op(accepted(events)),
            summary=single_row_df(spark, summary, _SUMMARY_COLUMNS),
            correction_example=correction_example(events, POSITION),
            first_windows=earliest_windows(metrics),
            top_windows=top_windows_by_revenue(metrics),
        )
    return report


def sales_report_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full report for the archived landing folder and return its summary row."""
    with restore_landing_folder(spark, data_dir) as landing:
        report = write_sales_report(
            spark, landing.path, resolve_output_folder(spark, output_dir)
        )
    return report.read("summary")
