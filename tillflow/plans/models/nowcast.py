"""Nowcast each store's settled revenue for a UTC day from the data available at day end.

Revenue changes after day end for two reasons. Late voids and corrections reduce it by a small,
store-specific fraction. Also, a store that is offline at midnight has a backlog of unreported
sales, which can cover most of the day. The model learns that fraction and each store's hourly sales
profile, which gives the expected number of sales missing during a period of inactivity.

A closed or idle store is indistinguishable from an offline one, so the model also learns the outage
probability for each inactivity level (``depth``). When an outage is more likely than not, it adds
the estimated backlog revenue, weighted by that probability. The ``errors`` table compares the model
with the day-end baseline.
"""

import logging
from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_live
from tillflow.functions.money import amount, is_finite, round_to_cents
from tillflow.functions.time import DAY, utc_day, utc_hour
from tillflow.operators.changes import SIGN, explode_update_changes
from tillflow.operators.closing import live_at_closing
from tillflow.operators.resolve import get_as_of_and_latest_events
from tillflow.operators.skew import apply_with_skew_handling
from tillflow.operators.validation import accepted
from tillflow.schema import METRICS_FIELDS
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_NUM_DEPTH_LEVELS = 64
_STORE_DAY_KEY = ["store_id", "sale_day"]


def _finite_revenue() -> Column:
    return F.when(is_finite(amount()), amount()).otherwise(0.0)


def _with_store_day(sales: DataFrame) -> DataFrame:
    return sales.filter(F.isnotnull("store_id")).withColumn(
        "sale_day", utc_day("event_ts")
    )


def compute_day_end_metrics(feed: DataFrame) -> DataFrame:
    """Compute each store's day-end metrics for every day with arrivals and the following day.

    ``silent_from`` is the first hour (0 to 24) from which no more events arrived that day.
    """
    live_at_midnight = partial(live_at_closing, length=DAY, grace=timedelta(0))
    known_sales = _with_store_day(
        apply_with_skew_handling(accepted(feed), "transaction_id", live_at_midnight)
    )
    active_days = (
        feed.filter(F.isnotnull("store_id"))
        .groupBy("store_id", utc_day("arrived_at").alias("sale_day"))
        .agg((F.max(utc_hour("arrived_at")) + 1).alias("silent_from"))
    )
    next_days = active_days.select(
        "store_id", F.date_add("sale_day", 1).alias("sale_day")
    )
    return (
        known_sales.select(*_STORE_DAY_KEY, _finite_revenue().alias("known_revenue"))
        .unionByName(active_days, allowMissingColumns=True)
        .unionByName(next_days, allowMissingColumns=True)
        .groupBy(*_STORE_DAY_KEY)
        .agg(
            round_to_cents(F.zeroifnull(F.sum("known_revenue"))).alias("known_revenue"),
            F.zeroifnull(F.max("silent_from")).alias("silent_from"),
        )
    )


def compute_hourly_totals(
    feed: DataFrame, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return sales and revenue per store, day and hour, both at ``as_of`` and for the full feed."""
    transactions = get_as_of_and_latest_events(
        feed, as_of, METRICS_FIELDS, METRICS_FIELDS
    )
    sales = transactions.select(
        explode_update_changes("past", "present", METRICS_FIELDS)
    ).filter(is_live())
    hourly = materialize(
        _with_store_day(sales)
        .groupBy(SIGN, *_STORE_DAY_KEY, utc_hour("event_ts").alias("hour"))
        .agg(F.count("*").alias("sales"), F.sum(_finite_revenue()).alias("revenue"))
    )
    return hourly.filter(F.col(SIGN) < 0).drop(SIGN), hourly.filter(
        F.col(SIGN) > 0
    ).drop(SIGN)


def _with_settled_revenue(daily: DataFrame, hourly: DataFrame) -> DataFrame:
    settled = hourly.groupBy(*_STORE_DAY_KEY).agg(
        round_to_cents(F.sum("revenue")).alias("settled_revenue")
    )
    return daily.join(settled, _STORE_DAY_KEY, "left").fillna({"settled_revenue": 0.0})


def fit_settlement(daily: DataFrame, hourly: DataFrame, weeks: int) -> DataFrame:
    """Fit each store's model on ``weeks`` full weeks of day-end and settled hourly totals."""

    def sum_sales_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("sales")).otherwise(0))

    weekday_means = (
        sum_sales_if(F.weekday("sale_day") == day) / weeks for day in range(7)
    )
    remaining_shares = (
        sum_sales_if(F.col("hour") >= hour) / F.sum("sales") for hour in range(25)
    )
    profiles = hourly.groupBy("store_id").agg(
        F.array(*weekday_means).alias("sales_by_weekday"),
        F.array(*remaining_shares).alias("share_from_hour"),
        round_to_cents(F.median(F.col("revenue") / F.col("sales"))).alias(
            "usual_amount"
        ),
    )
    # Use the settled-to-known ratio closest to 1 within the interquartile range. This is robust to
    # noise and to days distorted by outages or mistyped prices.
    quartiles = F.percentile(
        F.col("settled_revenue") / F.col("known_revenue"), [0.25, 0.75]
    )
    settlement_ratios = (
        _with_settled_revenue(daily.filter(F.col("known_revenue") > 0), hourly)
        .groupBy("store_id")
        .agg(
            F.least(F.greatest(quartiles[0], F.lit(1.0)), quartiles[1]).alias(
                "kept_share"
            )
        )
    )
    return profiles.join(settlement_ratios, "store_id", "left")


def _with_inactivity_features(daily: DataFrame, model: DataFrame) -> DataFrame:
    """Add adjusted revenue (``kept``), inactivity level (``depth``) and backlog revenue (``owed``).

    ``depth`` is the log2 bucket of the expected number of missing sales.
    """
    expected_sales = F.get("sales_by_weekday", F.weekday("sale_day"))
    missing_sales = F.zeroifnull(
        expected_sales * F.get("share_from_hour", "silent_from")
    )
    return daily.join(model, "store_id", "left").select(
        *daily.columns,
        (F.col("known_revenue") * F.coalesce("kept_share", F.lit(1.0))).alias("kept"),
        F.floor(F.log2(missing_sales + 1)).cast("int").alias("depth"),
        F.zeroifnull(missing_sales * F.col("usual_amount")).alias("owed"),
    )


def fit_outage_probabilities(settled_days: DataFrame, model: DataFrame) -> DataFrame:
    """Estimate ``outage_chance`` per ``depth``: the probability that most backlog revenue arrives.

    Each estimate uses the settled days at ``depth - 1`` or above. A depth with no such days has no
    observed false positives, so it is treated as an outage.
    """
    late_revenue = F.col("settled_revenue") - F.col("kept")
    backlog_revenue = F.col("owed")
    was_outage = (late_revenue > backlog_revenue / 2) & (backlog_revenue > 0)
    observed = _with_inactivity_features(settled_days, model).groupBy("depth")
    observed = observed.agg(
        F.count("*").alias("days"), F.count_if(was_outage).alias("outages")
    )
    depths = model.sparkSession.range(1, _NUM_DEPTH_LEVELS, numPartitions=1).toDF(
        "depth"
    )
    window = Window.orderBy("depth").rangeBetween(-1, Window.unboundedFollowing)
    outages, days = (
        F.zeroifnull(F.sum(name).over(window)) + 1 for name in ("outages", "days")
    )
    probability = (outages / days).alias("outage_chance")
    return depths.join(observed, "depth", "full").select("depth", probability)


def predict_settlement(
    daily: DataFrame, model: DataFrame, outage_probs: DataFrame
) -> DataFrame:
    """Add ``likely_offline`` and ``predicted_revenue``. Unseen stores keep their known revenue."""
    is_offline = (F.col("outage_chance") > 0.5) & (F.col("depth") > 0)
    expected_backlog = F.when(
        is_offline, F.col("outage_chance") * F.col("owed")
    ).otherwise(0.0)
    return (
        _with_inactivity_features(daily, model)
        .join(outage_probs, "depth", "left")
        .select(
            *_STORE_DAY_KEY,
            "known_revenue",
            is_offline.alias("likely_offline"),
            round_to_cents(F.col("kept") + expected_backlog).alias("predicted_revenue"),
        )
    )


def measure_nowcast_errors(nowcast: DataFrame) -> DataFrame:
    """Return one row with the total absolute errors of the model and the day-end baseline."""
    settled = F.col("settled_revenue")
    return nowcast.agg(
        F.sum(F.abs(F.col("predicted_revenue") - settled)).alias("model_error"),
        F.sum(F.abs(F.col("known_revenue") - settled)).alias("baseline_error"),
    )


def nowcast_settled_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2026, 3, 16),
    weeks: int = 2,
) -> DataFrame:
    """Predict each store's settled revenue for every day from ``first_day`` on.

    Trains on the preceding ``weeks`` weeks, as of the start of ``first_day``. The
    ``settled_revenue`` column is computed from the full feed and is used only for evaluation.
    Writes the ``model``, ``outage_chances``, ``nowcast`` and ``errors`` tables.
    """
    feed = read_feed(spark, data_dir)
    daily = materialize(compute_day_end_metrics(feed))
    train_hourly, latest_hourly = compute_hourly_totals(
        feed, datetime.combine(first_day, time(), UTC)
    )
    in_training = F.col("sale_day").between(
        first_day - 7 * weeks * DAY, first_day - DAY
    )
    last_day = feed.agg(F.max(utc_day("arrived_at"))).scalar()
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    train_daily = daily.filter(in_training)
    train_hourly = train_hourly.filter(in_training)
    model = tables.write("model", fit_settlement(train_daily, train_hourly, weeks))
    # Exclude the last training day: its outages are still ongoing at the cutoff and have no label.
    is_settled = F.col("sale_day") < first_day - DAY
    settled_days = _with_settled_revenue(train_daily.filter(is_settled), train_hourly)
    outage_probs = tables.write(
        "outage_chances", fit_outage_probabilities(settled_days, model)
    )
    holdout_daily = daily.filter(F.col("sale_day").between(F.lit(first_day), last_day))
    predictions = predict_settlement(holdout_daily, model, outage_probs)
    nowcast = tables.write("nowcast", _with_settled_revenue(predictions, latest_hourly))
    errors = tables.write("errors", measure_nowcast_errors(nowcast))
    log.info("settled revenue nowcast: %s", errors.first().asDict())
    return nowcast
