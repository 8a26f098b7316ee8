"""Event sources that read a live Kafka topic or a Parquet dump of one."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.position import topic_position
from tillflow.schema import CHANGE_TOPIC, TOPIC_RECORD_COLUMNS, Columns, to_ddl
from tillflow.sources.base import (
    BYTES_PER_TRIGGER,
    EventSource,
    decode_payloads,
    stream_parquet,
)
from tillflow.storage.commits import TableDefinition
from tillflow.storage.warehouse import Warehouse


@dataclass(frozen=True)
class KafkaSource(EventSource):
    """Subscribes to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    ``starting_offsets`` applies to the first run only; restarts resume from the checkpoint.
    ``options``, such as ``maxOffsetsPerTrigger``, are passed through to the connector.
    """

    brokers: str
    topic: str = CHANGE_TOPIC
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        kafka_options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": self.starting_offsets,
            **self.options,
        }
        return spark.readStream.load(format="kafka", **kafka_options).select(
            F.col("partition").alias("partition_no"),
            F.col("offset").alias("offset_no"),
            F.col("timestamp").alias("arrived_at"),
            F.col("value").alias("payload"),
        )

    def decode(self, records_df: DataFrame, columns: Columns) -> DataFrame:
        return decode_payloads(records_df, topic_position(), columns)


@dataclass(frozen=True)
class TopicDumpSource(EventSource):
    """Streams one topic from a directory of broker records dumped as Parquet.

    With ``starting_offsets="latest"`` it behaves like a new consumer: the first run saves each
    partition's last offset and skips records up to and including it. Restarts reuse those offsets.
    """

    path: str
    topic: str = CHANGE_TOPIC
    starting_offsets: str = "earliest"
    bytes_per_trigger: int = BYTES_PER_TRIGGER

    def __post_init__(self) -> None:
        if self.starting_offsets not in ("earliest", "latest"):
            raise ValueError(
                f"start at 'earliest' or 'latest', not {self.starting_offsets!r}"
            )

    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        df = stream_parquet(
            spark, self.path, TOPIC_RECORD_COLUMNS, self.bytes_per_trigger
        )
        df = df.filter(F.col("topic") == self.topic)
        if self.starting_offsets == "latest":
            df = df.join(self._backlog(spark, checkpoint_path), "partition_no", "left")
            is_new = F.isnull("backlog_end") | (
                F.col("offset_no") > F.col("backlog_end")
            )
            df = df.filter(is_new)
        return df.select(
            "partition_no",
            "offset_no",
            F.col("broker_ts").alias("arrived_at"),
            F.col("msg_value").alias("payload"),
        )

    def decode(self, records_df: DataFrame, columns: Columns) -> DataFrame:
        return decode_payloads(records_df, topic_position(), columns)

    def _backlog(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        """Return each partition's last offset as of the first run, saving it on first use."""
        backlog_table = TableDefinition(
            {"partition_no": "bigint", "backlog_end": "bigint"}
        )
        warehouse = Warehouse(
            spark, f"{checkpoint_path}/first-start", {"backlog": backlog_table}
        )
        with warehouse.transaction() as txn:
            if "backlog" not in txn.names():
                reader = spark.read.schema(to_ddl(TOPIC_RECORD_COLUMNS))
                last_offsets_df = (
                    reader.parquet(self.path, recursiveFileLookup=True)
                    .filter(F.col("topic") == self.topic)
                    .groupBy("partition_no")
                    .agg(F.max("offset_no").alias("backlog_end"))
                )
                txn.create("backlog", last_offsets_df)
        return warehouse.read("backlog")
