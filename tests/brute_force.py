"""Pure-Python reference implementations of the core rules, for checking Spark on small inputs."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import datetime, timedelta

from tillflow.schema import EVENT_COLUMNS, REQUIRED_FIELDS


def group_rows_by_key(
    rows: Iterable, key: Callable[..., Hashable]
) -> dict[Hashable, list]:
    """Group rows by key, preserving input order."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def events_by_transaction(rows: Iterable[dict]) -> dict[str, list[dict]]:
    """Group events by transaction, latest first, skipping those with a null required field."""
    valid_rows = [
        row for row in rows if all(row[name] is not None for name in REQUIRED_FIELDS)
    ]
    valid_rows.sort(key=lambda row: (-row["op_seq"], row["arrival_no"]))
    return group_rows_by_key(valid_rows, lambda row: row["transaction_id"])


def live(rows: Iterable[dict]) -> list[dict]:
    """Return the latest event for each transaction, unless that event is a DELETE."""
    return [
        events[0]
        for events in events_by_transaction(rows).values()
        if events[0]["op"] != "DELETE"
    ]


def fields(rows: Iterable[dict]) -> list[tuple]:
    """Return the ``EVENT_COLUMNS`` values of each row as a tuple."""
    return [tuple(row[name] for name in EVENT_COLUMNS) for row in rows]


def amounts(sales: Iterable[dict]) -> list[float]:
    """Return quantity times unit price for each sale where both are non-null."""
    pairs = ((sale["quantity"], sale["unit_price"]) for sale in sales)
    return [
        quantity * price for quantity, price in pairs if None not in (quantity, price)
    ]


def metrics(
    sales: Iterable[dict], length: timedelta = timedelta(minutes=5)
) -> list[tuple]:
    """Aggregate sales by tumbling window and store into the expected metrics table rows."""

    def get_group_key(sale: dict) -> tuple:
        start = sale["event_ts"] - (sale["event_ts"] - datetime(1970, 1, 1)) % length
        return start, start + length, sale["store_id"]

    def aggregate(group: list[dict]) -> tuple:
        units = [sale["quantity"] for sale in group if sale["quantity"] is not None]
        return *(
            sum(values) if values else None for values in (amounts(group), units)
        ), len(group)

    return [
        (*key, *aggregate(group))
        for key, group in group_rows_by_key(sales, get_group_key).items()
    ]
