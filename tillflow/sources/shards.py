"""Read events from a live Kinesis stream or a dump of its shard records."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.position import shard_position
from tillflow.schema import SHARD_RECORD_COLUMNS, Columns
from tillflow.sources.base import (
    BYTES_PER_TRIGGER,
    EventSource,
    decode_payloads,
    stream_parquet,
)


@dataclass(frozen=True)
class KinesisSource(EventSource):
    """Reads a Kinesis stream. Requires a Kinesis connector on the classpath.

    Connectors share the same record columns but differ in format name and options, so both are
    passed through. Not all connectors expose the shard ID.
    """

    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kinesis"

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        records = spark.readStream.load(format=self.connector, **self.options)
        shard_id = F.col("shardId") if "shardId" in records.columns else F.lit("")
        return records.select(
            shard_id.alias("shard_id"),
            F.col("sequenceNumber").alias("sequence_no"),
            F.col("approximateArrivalTimestamp").alias("arrived_at"),
            F.col("data").alias("payload"),
        )

    def decode(self, records: DataFrame, columns: Columns) -> DataFrame:
        return decode_payloads(records, shard_position(), columns)


@dataclass(frozen=True)
class ShardDumpSource(EventSource):
    """Streams shard records from a directory of Parquet dumps."""

    path: str
    bytes_per_trigger: int = BYTES_PER_TRIGGER

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        records = stream_parquet(
            spark, self.path, SHARD_RECORD_COLUMNS, self.bytes_per_trigger
        )
        return records.drop("partition_key")

    def decode(self, records: DataFrame, columns: Columns) -> DataFrame:
        return decode_payloads(records, shard_position(), columns)
