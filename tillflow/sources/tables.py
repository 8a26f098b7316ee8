"""Read archived input tables, each stored as a ``NAME.parquet`` dataset in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow import schema

TABLE_SCHEMAS = {
    "till_events": schema.FEED_COLUMNS,
    "opening_state": schema.EVENT_COLUMNS,
    "till_file_lines": schema.FILE_LINE_COLUMNS,
    "till_topic_records": schema.TOPIC_RECORD_COLUMNS,
    "till_shard_records": schema.SHARD_RECORD_COLUMNS,
    "stores": schema.STORE_COLUMNS,
    "products": schema.PRODUCT_COLUMNS,
    "published_metrics": schema.METRICS_COLUMNS,
}


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: schema.Columns | None = None
) -> DataFrame:
    """Read a table with its declared schema. Timestamps without a time zone are treated as UTC."""
    schema_ddl = schema.to_ddl(columns or TABLE_SCHEMAS[name])
    return spark.read.schema(schema_ddl).parquet(f"{data_dir}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decoded change feed as received, including incomplete and duplicate events."""
    return read_table(spark, data_dir, "till_events")


def read_change_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dumped broker records for the change feed topic."""
    records = read_table(spark, data_dir, "till_topic_records")
    return records.filter(F.col("topic") == schema.CHANGE_TOPIC)
