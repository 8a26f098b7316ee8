"""The event source interface and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillflow.functions.position import POSITION
from tillflow.operators.decode import decode_events
from tillflow.operators.skew import ensure_parallelism
from tillflow.schema import Columns, to_ddl
from tillflow.storage.filesystem import Folder

# By default, Spark ignores files more than a week older than the newest file it has seen.
ANY_FILE_AGE_DAYS = 36_500
BYTES_PER_TRIGGER = 16 << 30


class EventSource(ABC):
    """A stream of till events. Processing downstream of :meth:`decode` is source-independent.

    If ``is_numbered`` is true, the events are stored already decoded and batched by a receiver.
    """

    is_numbered = False

    @abstractmethod
    def stream(self, spark: SparkSession, checkpoint_path: str) -> DataFrame:
        """Return the raw records as a streaming DataFrame."""

    @abstractmethod
    def decode(self, records: DataFrame, columns: Columns) -> DataFrame:
        """Decode one micro-batch of records into events.

        The result includes ``columns``, ``position`` and ``arrived_at``, plus the raw ``payload``
        and the receiver's ``batch_no`` when the source provides them.
        """


def decode_payloads(
    records: DataFrame, position: Column, columns: Columns
) -> DataFrame:
    """Implement :meth:`EventSource.decode` for records with JSON ``payload`` and ``arrived_at``."""
    with_position = ensure_parallelism(
        records.select(position, "arrived_at", "payload"), POSITION
    )
    events = decode_events(
        with_position, "payload", [POSITION, "arrived_at", "payload"], columns
    )
    return events.withColumn("batch_no", F.lit(None).cast("bigint"))


def create_file_stream_reader(
    spark: SparkSession, path: str, max_age_days: int = ANY_FILE_AGE_DAYS
) -> DataStreamReader:
    """Return a recursive file stream reader, creating the directory if it does not exist."""
    Folder(spark, path).make()
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=f"{max_age_days}d"
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    columns: Columns,
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    options = {"maxBytesPerTrigger": bytes_per_trigger} if bytes_per_trigger else {}
    return (
        create_file_stream_reader(spark, path)
        .options(**options)
        .schema(to_ddl(columns))
        .parquet(path)
    )
