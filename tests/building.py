"""Builders for small test inputs. All events, including the malformed payloads, are synthetic."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.state.resolution import ORDER_LINE_COLUMNS
from tillflow.schema import EVENT_COLUMNS, FEED_COLUMNS, Columns
from tillflow.sources.feed import to_source_events
from tillflow.sources.tables import TABLE_SCHEMAS

BASE_TIME = datetime(2026, 3, 2, 9)
INFINITY, NAN = float("inf"), float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}
_STORED_TABLE_SCHEMAS = TABLE_SCHEMAS | {
    "lineitem": ORDER_LINE_COLUMNS | {"l_shipdate": "timestamp_ntz"}
}


def at(seconds: float = 0, **more: float) -> datetime:
    """Return the naive UTC timestamp at the given offset from ``BASE_TIME``."""
    return BASE_TIME + timedelta(seconds=seconds, **more)


def event(
    transaction_id: str | None,
    op: str | None = "INSERT",
    op_seq: int | None = 1,
    **fields,
):
    """Build an event, using default values for any unspecified fields."""
    return {
        "event_id": f"{transaction_id}-{op_seq}",
        "transaction_id": transaction_id,
        "op": op,
        "op_seq": op_seq,
        "event_ts": BASE_TIME,
        "store_id": "north",
        "product_id": "tea",
        "quantity": 1,
        "unit_price": 4.0,
        "payment_type": "card",
        **fields,
    }


def received(events: Iterable[Mapping], first_no: int = 1) -> list[dict]:
    """Add arrival metadata to events in input order, defaulting to a single batch with no delay."""
    return [
        {
            "arrival_no": arrival_no,
            "batch_no": 0,
            "arrived_at": e["event_ts"] or BASE_TIME,
            **e,
        }
        for arrival_no, e in enumerate(events, first_no)
    ]


def payload(fields: Mapping, **extra: object) -> str:
    """Serialize an event to the JSON payload a till would send."""
    event_fields = {name: fields[name] for name in EVENT_COLUMNS}
    return json.dumps(event_fields | extra, default=datetime.isoformat)


def _to_arrow_table(rows: Iterable, columns: Columns) -> pa.Table:
    records = [
        r if isinstance(r, Mapping) else dict(zip(columns, r, strict=True))
        for r in rows
    ]
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items())
    return pa.Table.from_pylist(records, schema)


def create_dataframe(spark: SparkSession, rows: Iterable, **columns: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts, treating naive timestamps as UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, columns))


def feed(
    spark: SparkSession, events: Iterable[Mapping], first_no: int = 1
) -> DataFrame:
    """Create a feed DataFrame of the events and their arrival metadata."""
    return create_dataframe(spark, received(events, first_no), **FEED_COLUMNS)


def batch(
    spark: SparkSession, events: Iterable[Mapping], first_no: int = 1
) -> DataFrame:
    """Create a batch of events in the schema that sources pass to jobs."""
    return to_source_events(feed(spark, events, first_no))


def write_tables(data_dir: Path, **tables: Iterable) -> str:
    """Write all input tables to ``data_dir`` as Parquet; unspecified tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, columns in _STORED_TABLE_SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), columns), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _make_edge_case_event(rng: random.Random, now: datetime) -> dict:
    def sample(typical_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.1 else typical_values)

    delays = [0, 0, 30, 60, 120, 120.000001, 180, 300, 900, 1800, -60]
    recent_times = [now - timedelta(seconds=delay) for delay in delays]
    stale_times = [
        datetime(1969, 12, 31, 23, 58),
        datetime(1970, 1, 1),
        now - timedelta(days=8),
    ]
    recent_id = f"T{(now - BASE_TIME).days * 4 + rng.randrange(45):03d}"
    return {
        "event_id": sample([f"E{rng.randrange(3000)}"], [None, ""]),
        "transaction_id": sample(
            [recent_id, recent_id, "hot"], [None, "", "t001", "T\U0001f375"]
        ),
        "op": sample(
            ["INSERT", "INSERT", "UPDATE", "DELETE"], [None, "", "delete", "DELETE "]
        ),
        "op_seq": sample(
            [1, 1, 2, 3, 4], [None, 0, -1, 65_535, 65_536, 2**31 - 1, -(2**31)]
        ),
        "event_ts": sample(recent_times, [None, *stale_times]),
        "store_id": sample(
            ["north", "north", "south"], [None, "", "North", "north ", "east"]
        ),
        "product_id": sample(
            ["tea", "tea", "jam"], [None, "", "pen", "cup", "map", "hat"]
        ),
        "quantity": sample([1, 1, 2], [None, 0, -3, 2**31 - 1]),
        "unit_price": sample(
            [4.0, 3.5, 2.25], [None, 0.0, -4.0, 400.0, 0.25, NAN, INFINITY]
        ),
        "payment_type": sample(
            ["card", "cash", "voided"], [None, "", " Cash", "CARD\t", 'c"é\n']
        ),
    }


def make_edge_case_feed(seed: int = 1, per_batch: int = 100) -> list[dict]:
    """Generate four weekly batches, skewed so that about a third of the rows share one transaction."""
    rng, rows = random.Random(seed), []
    for week, batch_no in enumerate((0, 1, 3, 4)):
        for step in range(per_batch):
            now = at(30 * step, weeks=week)
            row = (
                rng.choice(rows)
                if rows and rng.random() < 0.08
                else _make_edge_case_event(rng, now)
            )
            rows.append(row | {"batch_no": batch_no, "arrived_at": now})
    return received(rows, first_no=2**40)


def make_out_of_order_feed() -> list[dict]:
    """Generate a feed with boundary values and conflicting arrival number, batch and time order."""
    rng = random.Random(11)
    rows = make_edge_case_feed(11, per_batch=200)
    arrival_numbers = [-(2**63), 2**63 - 1, *range(len(rows) - 2)]
    rng.shuffle(arrival_numbers)
    extremes = {
        "event_ts": [datetime(1, 1, 2), datetime(1582, 10, 10), datetime(9999, 12, 30)],
        "unit_price": [-0.0, 1e-300, -INFINITY, 2**-9],
        "store_id": ["a/b", "a'b", "\0", "\uffff", "\U0001f600"],
        "transaction_id": ["a'b", "\0", "\uffff", "\\", "z" * 5_000],
    }
    for row, arrival_no in zip(rows, arrival_numbers, strict=True):
        row |= {"arrival_no": arrival_no, "batch_no": rng.choice([-7, 0, 2**40])}
        row |= {
            name: rng.choice(values)
            for name, values in extremes.items()
            if rng.random() < 0.03
        }
    return rows


def _make_edge_case_payloads(seed: int) -> list[tuple[dict, str]]:
    rng, messages = random.Random(seed), []
    for row in make_edge_case_feed(seed, per_batch=40):
        well_formed = payload(row, lane_no=rng.choice([1, 2, None, "two"]))
        edge_cases = [
            well_formed[:-9],
            "till restarted",
            "{}",
            "",
            "  ",
            f"[{well_formed}]",
            payload(row, quantity="three", note={"tags": [1, None], "ok": True}),
            payload(row, quantity=2.5, unit_price="n/a", flags=[], urgent=False),
            payload(row, op_seq=10**13),
            payload(row, event_ts="2026-02-30T09:00:00"),
            payload(row, event_ts="2026-03-02T10:30:00.000001+01:30"),
        ]
        messages.append(
            (row, rng.choice(edge_cases) if rng.random() < 0.2 else well_formed)
        )
    return messages


def make_edge_case_tables() -> dict[str, list]:
    """Generate edge-case rows for every input table, respecting only the key constraints."""
    rng = random.Random(7)
    file_payloads, topic_payloads = _make_edge_case_payloads(
        2
    ), _make_edge_case_payloads(3)
    topic_payloads += file_payloads[::3] + [
        (row, payload(row, quantity=9)) for row, _ in file_payloads[1::9]
    ]
    file_names = {0: "a b+c.jsonl", 1: "b%20.jsonl", 3: "b.jsonl.tmp", 4: "c.jsonl"}
    topic_records = [
        (
            rng.choice(["till-changes"] * 8 + ["till-changes-test", ""]),
            rng.randrange(3),
            offset * rng.choice([1, 1, 2**12 + 1, 2**30 + 1]),
            row["arrived_at"],
            rng.choice([None, b"", b"\xff", str(row["transaction_id"]).encode()]),
            rng.choice([text.encode()] * 12 + [None, b"\xff\xfe"]),
        )
        for offset, (row, text) in enumerate(topic_payloads, 1)
    ]
    shard_records = [
        (f"shard-{seq_no % 2}", str(seq_no), row["arrived_at"], "none", text.encode())
        for seq_no, (row, text) in enumerate(_make_edge_case_payloads(4))
    ]
    opening_state = {
        row["transaction_id"]: row
        for row in make_edge_case_feed(5, 15)
        if row["op"] is not None
    }
    return {
        "till_events": make_edge_case_feed(),
        "opening_state": [row for key, row in opening_state.items() if key is not None],
        "published_metrics": [
            (
                start,
                end,
                store,
                rng.choice([4.0, 8.0, None, NAN]),
                rng.choice([1, 2, None]),
                count,
            )
            for start, end in [
                (at(), at(300)),
                (at(300), at(600)),
                (at(), at(600)),
                (None, None),
            ]
            for store in ("north", "south", None)
            for count in rng.choice([[1], [1, 1], [None]])
        ],
        "till_file_lines": [
            (file_names[row["batch_no"]], i % 40 + 1, text)
            for i, (row, text) in enumerate(file_payloads)
        ],
        "till_topic_records": topic_records + topic_records[::20],
        "till_shard_records": shard_records + shard_records[::20],
        "stores": [
            ("north", "North", "coast", "Pacific/Marquesas"),
            ("south", "South", None, "Mars/Olympus"),
            ("east", "East", "coast", None),
            ("", "Nameless", "inland", "Asia/Kolkata"),
            ("closed", "Closed", "inland", "UTC"),
        ],
        "products": [
            ("tea", "Tea", "drinks", 4.0),
            ("jam", "Jam", "pantry", 3.0),
            ("pen", "Pen", None, 4.0),
            ("cup", "Cup", "home", None),
            ("map", "Map", "books", NAN),
        ],
        "lineitem": [
            (
                rng.randrange(8),
                rng.choice([1, 2, None]),
                rng.choice([at(), at(days=1), None]),
                *(rng.choice([1, 2, None]) for _ in range(4)),
                rng.choice(["R", "r", "A", None]),
            )
            for _ in range(150)
        ],
    }
