"""Reconcile a metrics table published by another job against the underlying sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.money import round_to_cents
from tillflow.operators.metrics import combine_sales_totals
from tillflow.sources.tables import read_table

_WINDOW_KEY = ("window_start", "window_end", "store_id")
_SIDES = ("expected", "published")
_METRIC_COLUMNS = {
    "revenue": "total_revenue",
    "units": "total_units",
    "count": "transaction_count",
}


def compare_metrics(expected: DataFrame, published: DataFrame) -> DataFrame:
    """Return the store windows that are ``missing``, ``surplus`` or ``stale`` in ``published``.

    Published rows for the same window are summed. Both sides are unioned and aggregated together,
    so null keys match and large windows are partially aggregated before the shuffle.
    """

    def sum_metric(side: str, metric: str) -> Column:
        total = F.sum(F.when(F.col("side") == side, F.col(_METRIC_COLUMNS[metric])))
        return (round_to_cents(total) if metric == "revenue" else total).alias(
            f"{side}_{metric}"
        )

    combined = expected.withColumn("side", F.lit("expected")).unionByName(
        published.withColumn("side", F.lit("published"))
    )
    windows = combined.groupBy(*_WINDOW_KEY).agg(
        F.bool_or(F.col("side") == "published").alias("is_published"),
        *(sum_metric(side, metric) for metric in _METRIC_COLUMNS for side in _SIDES),
    )
    metrics_match = F.least(
        *(
            F.equal_null(f"expected_{name}", f"published_{name}")
            for name in _METRIC_COLUMNS
        )
    )
    finding = (
        F.when(~F.col("is_published"), "missing")
        .when(F.isnull("expected_count"), "surplus")
        .when(~metrics_match, "stale")
    )
    metric_cols = (f"{side}_{metric}" for metric in _METRIC_COLUMNS for side in _SIDES)
    return windows.select(*_WINDOW_KEY, finding.alias("finding"), *metric_cols).dropna(
        subset="finding"
    )


def audit_published_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report windows whose published metrics differ from a recompute from the opening state."""
    expected = combine_sales_totals(read_table(spark, data_dir, "opening_state"))
    return compare_metrics(expected, read_table(spark, data_dir, "published_metrics"))
