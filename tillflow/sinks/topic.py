"""Publish events as broker records keyed by transaction.

Events are sorted before serialization to avoid shuffling JSON payloads or encoding them twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.payload import encode_payload
from tillflow.operators.numbering import iter_ordered_slices
from tillflow.schema import CHANGE_TOPIC
from tillflow.sinks.tables import ResultTables

OUTBOX = "outbox"
TOPIC_PARTITIONS = 12
SEND_BATCH_SIZE = 50_000_000


def assign_topic_partitions(
    events: DataFrame, topic: str = CHANGE_TOPIC, num_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Add ``topic`` and ``partition_no``, hashing the key, or ``arrival_no`` if the key is null."""
    partition = F.pmod(F.xxhash64(_partition_key()), F.lit(num_partitions)).cast("int")
    return events.withColumns({"topic": F.lit(topic), "partition_no": partition})


def _partition_key() -> Column:
    return F.coalesce("transaction_id", F.col("arrival_no").cast("string"))


def _message_columns() -> tuple[Column, Column]:
    return (
        F.col("transaction_id").cast("binary").alias("msg_key"),
        encode_payload().cast("binary").alias("msg_value"),
    )


def write_outbox(routed_events: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``outbox`` table, which a relay forwards to the broker, and read it back.

    Records are sorted by topic partition, then arrival. Files are range-partitioned, so a hot key
    spans consecutive files. The table is published only after all files are written.
    """
    ordered = routed_events.orderBy("partition_no", "arrival_no")
    records = ordered.select("arrival_no", "topic", "partition_no", *_message_columns())
    return ResultTables(routed_events.sparkSession, path).write(OUTBOX, records)


def send_to_kafka(
    events: DataFrame,
    brokers: str,
    topic: str = CHANGE_TOPIC,
    wave_size: int = SEND_BATCH_SIZE,
) -> None:
    """Send the events and wait until all are acknowledged. Requires Spark's Kafka connector.

    No explicit partition is set, so records land in the same partition as those the tills sent with
    the same key. Kafka guarantees ordering only per producer, so each key must be written by one
    task at a time. To bound that task's size for a hot key, events are sent in batches of about
    ``wave_size``, each after the previous batch is acknowledged.
    """
    producer_options = {
        "kafka.bootstrap.servers": brokers,
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
    }
    for batch in iter_ordered_slices(events, "arrival_no", wave_size):
        ordered = batch.repartition(_partition_key()).sortWithinPartitions("arrival_no")
        messages = ordered.select(F.lit(topic), *_message_columns()).toDF(
            "topic", "key", "value"
        )
        messages.write.save(format="kafka", mode="append", **producer_options)
