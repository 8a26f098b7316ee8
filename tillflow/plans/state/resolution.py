"""Latest-state resolution as a batch job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.resolve import get_current_records, get_latest_events
from tillflow.operators.validation import accepted
from tillflow.schema import EVENT_COLUMNS
from tillflow.sources.feed import to_source_events
from tillflow.sources.tables import read_feed, read_table
from tillflow.storage.scratch import resolve_output_folder
from tillflow.streaming.state import StateJob, current_sales

ORDER_LINE_COLUMNS = {
    "l_orderkey": "bigint",
    "l_linenumber": "int",
    "l_shipdate": "timestamp",
    "l_suppkey": "bigint",
    "l_partkey": "bigint",
    "l_quantity": "double",
    "l_extendedprice": "double",
    "l_returnflag": "string",
}


def resolve_latest_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each batch to the latest change per transaction, voids included, for a merge."""
    changes = get_latest_events(accepted(read_feed(spark, data_dir)), per=["batch_no"])
    return changes.select("batch_no", "arrival_no", *EVENT_COLUMNS)


def bootstrap_current_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a state table from the full feed and return its live sales; fail if one exists."""
    job = StateJob(spark, resolve_output_folder(spark, output_dir))
    job.bootstrap(to_source_events(read_feed(spark, data_dir)))
    return current_sales(job.tables.snapshot())


def resolve_latest_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line by ship date, treating returns as deletes."""
    order_lines = read_table(spark, data_dir, "lineitem", ORDER_LINE_COLUMNS)
    tie_breakers = [
        "l_suppkey",
        "l_partkey",
        "l_quantity",
        "l_extendedprice",
        "l_returnflag",
    ]
    return get_current_records(
        order_lines.filter(F.isnotnull("l_linenumber") & F.isnotnull("l_shipdate")),
        keys=["l_orderkey", "l_linenumber"],
        newest_first=[F.desc("l_shipdate"), *map(F.asc_nulls_last, tie_breakers)],
        deleted=F.col("l_returnflag") == "R",
    )
