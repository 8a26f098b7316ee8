"""Predict the probability that a new sale will be voided.

Fits a logistic regression on sale amount, payment method, store and arrival delay. Numeric features
are binned, so the training set aggregates to weighted rows whose count does not grow with the feed,
and the optimizer never rescans the sales.
"""

import logging
from datetime import UTC, datetime

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.events import is_void, latest_event, payment_group
from tillflow.functions.money import amount_or_zero
from tillflow.functions.time import seconds_between
from tillflow.operators.validation import accepted
from tillflow.schema import INSERT
from tillflow.sinks.tables import ResultTables
from tillflow.sources.tables import read_feed
from tillflow.storage.scratch import materialize, resolve_output_folder

log = logging.getLogger(__name__)

_FEATURES = ["store_id", "payment_group", "log_amount", "unpriced", "log_delay"]
_NUM_HASHED_FEATURES = 1 << 15
_TYPICAL_AMOUNT, _LARGEST_AMOUNT = 40.0, 1_000.0
_HARMLESS_DELAY_SECONDS = 20_000.0
_LONGEST_DELAY_SECONDS = 600_000.0
_CELLS_PER_TASK = 500_000


def label_sales(feed: DataFrame) -> DataFrame:
    """Label each transaction's first-received insert with whether its latest event is a void."""
    sale = F.struct(
        "arrived_at",
        "event_ts",
        "store_id",
        "payment_type",
        amount_or_zero().alias("amount"),
    )
    return (
        accepted(feed)
        .groupBy("transaction_id")
        .agg(
            F.min_by(sale, F.when(F.col("op") == INSERT, F.col("arrival_no"))).alias(
                "sale"
            ),
            latest_event("op").alias("latest"),
        )
        .filter(F.isnotnull("sale"))
        .select("transaction_id", "sale.*", is_void("latest").alias("is_voided"))
    )


def _binned_log(value: Column, low: float, high: float, centre: float) -> Column:
    """Clamp ``value`` to the bounds and return ``log(value / centre)`` to the nearest 1/8."""
    clamped = F.least(F.greatest(value, F.lit(low)), F.lit(high))
    return F.rint(F.log(clamped / centre) * 8) / 8


def with_risk_features(sales: DataFrame) -> DataFrame:
    """Add the feature columns, which depend only on the current row and are always finite."""
    is_priced = F.col("amount") > 0
    log_amount = _binned_log(F.col("amount"), 1.0, _LARGEST_AMOUNT, _TYPICAL_AMOUNT)
    delay = seconds_between("event_ts", "arrived_at")
    min_delay = _HARMLESS_DELAY_SECONDS
    return sales.withColumns(
        {
            "payment_group": payment_group(),
            "log_amount": F.when(is_priced, log_amount).otherwise(0.0),
            "unpriced": (~is_priced).cast("double"),
            "log_delay": _binned_log(
                delay, min_delay, _LONGEST_DELAY_SECONDS, min_delay
            ),
        }
    )


def train_void_model(sales: DataFrame) -> PipelineModel:
    """Fit the model to sales with an ``is_voided`` label.

    The L2 penalty is equivalent to a standard normal prior on each coefficient, so a store with few
    sales stays near the chain-wide rate. A pseudo-count of 0.5 is added per class, so training data
    with no voids, or no sales, still yields a valid probability.
    """
    observed = (
        with_risk_features(sales)
        .groupBy(*_FEATURES, F.col("is_voided").cast("double").alias("label"))
        .agg(F.count("*").alias("weight"))
    )
    prior = sales.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS label", "0.5D AS weight"
    )
    train_df = materialize(
        observed.unionByName(prior, allowMissingColumns=True).fillna(0.0)
    )
    row_count, total_weight = train_df.agg(F.count("*"), F.sum("weight")).first()
    # Deterministic partitioning and sorting fix the summation order, making the fit reproducible.
    num_partitions = row_count // _CELLS_PER_TASK + 1
    train_df = train_df.repartition(num_partitions, *_FEATURES).sortWithinPartitions(
        *_FEATURES, "label"
    )
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=1 / total_weight, standardization=False, maxIter=50
    )
    return PipelineModel([hasher, regression.fit(hasher.transform(train_df))])


def score_sales(model: PipelineModel, sales: DataFrame) -> DataFrame:
    """Add each sale's predicted void probability as ``void_risk``."""
    risk = F.round(vector_to_array(F.col("probability"))[1], 6)
    scored = model.transform(with_risk_features(sales))
    return scored.select(*sales.columns, risk.alias("void_risk"))


def measure_score_quality(scores: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted risk and observed void rate.

    Scores have six decimals and are grouped by value, so at most a million rows are ranked.
    """
    positives = F.col("voided")
    negatives = F.col("kept")
    negatives_below = F.sum(negatives).over(Window.orderBy("void_risk")) - negatives / 2
    sale_count = F.sum(positives + negatives)
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        scores.groupBy("void_risk")
        .agg(
            F.count_if("is_voided").alias("voided"),
            F.count_if(~F.col("is_voided")).alias("kept"),
        )
        .withColumn("kept_below", negatives_below)
        .agg(
            F.zeroifnull(sale_count).alias("scored_sales"),
            F.try_divide(F.sum(positives * F.col("kept_below")), pair_count).alias(
                "area_under_roc"
            ),
            F.try_divide(
                F.sum(F.col("void_risk") * (positives + negatives)), sale_count
            ).alias("mean_risk"),
            F.try_divide(F.sum(positives), sale_count).alias("voided_share"),
        )
    )


def void_risk_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2026, 3, 23, tzinfo=UTC),
) -> DataFrame:
    """Train on events that arrived before ``cutoff`` and score the sales that arrived since.

    Saves the model and reloads it for scoring. Writes the ``scores`` table and the ``quality``
    table, which also records the model's subfolder.
    """
    feed = read_feed(spark, data_dir)
    before_cutoff = F.col("arrived_at") < cutoff
    tables = ResultTables(spark, resolve_output_folder(spark, output_dir))
    model_dir = tables.folder.subfolder("models/void-risk-")
    train_void_model(label_sales(feed.filter(before_cutoff))).save(model_dir.path)
    scores = score_sales(
        PipelineModel.load(model_dir.path), label_sales(feed).filter(~before_cutoff)
    )
    scores = tables.write(
        "scores", scores.drop("arrived_at", "event_ts", "payment_type")
    )
    metrics = measure_score_quality(scores).withColumn("model", F.lit(model_dir.name))
    log.info("void risk: %s", tables.write("quality", metrics).first().asDict())
    return scores
