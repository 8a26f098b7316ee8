"""Read events that a receiver has already decoded, numbered and timestamped."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.position import feed_position
from tillflow.schema import FEED_COLUMNS, Columns
from tillflow.sources.base import EventSource, stream_parquet


def to_source_events(feed: DataFrame) -> DataFrame:
    """Add ``position`` and a null ``payload`` to match the output schema shared by all sources."""
    return feed.select(
        "*", feed_position(), F.lit(None).cast("binary").alias("payload")
    )


@dataclass(frozen=True)
class ReceivedFeed(EventSource):
    """Streams a directory into which the receiver moves each batch as a Parquet subdirectory."""

    path: str
    is_numbered = True

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        return stream_parquet(spark, self.path, FEED_COLUMNS)

    def decode(self, records: DataFrame, columns: Columns) -> DataFrame:
        return to_source_events(records)
