"""Schemas for till events and related tables.

A schema is a mapping from column name to Spark SQL type, so schemas can be extended with ``|``.
"""

from collections.abc import Mapping

Columns = Mapping[str, str]

# CDC operations sent by a till: a sale, a correction and a void, respectively.
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# Till event fields, in wire order. Each event is the full after-image of its transaction.
EVENT_COLUMNS = {
    "event_id": "string",
    "transaction_id": "string",
    "op": "string",
    "op_seq": "int",
    "event_ts": "timestamp",
    "store_id": "string",
    "product_id": "string",
    "quantity": "int",
    "unit_price": "double",
    "payment_type": "string",
}

# Required to determine an event's key, ordering and event time.
REQUIRED_FIELDS = ("transaction_id", "op", "op_seq", "event_ts")

# The fields that a correction can change.
SALE_FIELDS = ("store_id", "product_id", "quantity", "unit_price", "payment_type")

# The fields that determine which metrics row a sale contributes to, and by how much.
METRICS_FIELDS = ("op", "event_ts", "store_id", "quantity", "unit_price")

# Valid payment types, and the sentinel value used for voids.
PAYMENT_TYPES = ("card", "cash", "mobile_wallet")
VOID_PAYMENT_TYPE = "voided"

CHANGE_TOPIC = "till-changes"

# Decoded events as logged by the receiver. A lower arrival_no means an earlier arrival.
FEED_COLUMNS = {
    "arrival_no": "bigint",
    "batch_no": "bigint",
    "arrived_at": "timestamp",
} | EVENT_COLUMNS

FILE_LINE_COLUMNS = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

TOPIC_RECORD_COLUMNS = {
    "topic": "string",
    "partition_no": "bigint",
    "offset_no": "bigint",
    "broker_ts": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

SHARD_RECORD_COLUMNS = {
    "shard_id": "string",
    "sequence_no": "string",
    "arrived_at": "timestamp",
    "partition_key": "string",
    "payload": "binary",
}

STORE_COLUMNS = {
    "store_id": "string",
    "store_name": "string",
    "sales_region": "string",
    "time_zone": "string",
}

PRODUCT_COLUMNS = {
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "list_price": "double",
}

TOTALS_COLUMNS = {
    "total_revenue": "double",
    "total_units": "bigint",
    "transaction_count": "bigint",
}

METRICS_COLUMNS = {
    "window_start": "timestamp",
    "window_end": "timestamp",
    "store_id": "string",
} | TOTALS_COLUMNS
METRICS_KEY = ("window_start", "store_id")


def to_ddl(columns: Columns) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def get_event_columns(*names: str) -> dict[str, str]:
    """Return the event schema restricted to the required fields and ``names``."""
    selected_names = (*REQUIRED_FIELDS, *names)
    return {name: EVENT_COLUMNS[name] for name in selected_names}
