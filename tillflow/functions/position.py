"""Source positions of events. Ties on ``op_seq`` are broken by the lowest position.

All sources share one position type, so a state table can be migrated from one source to another.
Positions compare field by field, beginning with the source: files, topic, shards, received feed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schema import to_ddl

POSITION = "position"

_POSITION_FIELDS = {
    "source": "int",
    "group": "bigint",
    "name": "string",
    "section": "string",
    "offset": "bigint",
    "line": "bigint",
}
POSITION_TYPE = f"struct<{to_ddl(_POSITION_FIELDS)}>"

_FILES, _TOPIC, _SHARDS, _FEED = range(4)


def _build_position(**exprs: object) -> Column:
    """Build a position struct from per-field SQL expressions; omitted fields are null."""
    fields = (
        f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS `{name}`"
        for name, dtype in _POSITION_FIELDS.items()
    )
    return F.expr(f"struct({', '.join(fields)}) AS {POSITION}")


def file_position() -> Column:
    """Return a position ordered by file name, then line. Apply to the scan, before any shuffle.

    Large files are read in splits. Byte offsets order the splits, and Spark's row IDs increase in
    line order within a split, so no task needs to read a whole file.
    """
    return _build_position(
        source=_FILES,
        name="file_name",
        section="file_path",
        offset="split_start",
        line="monotonically_increasing_id()",
    )


def topic_position() -> Column:
    """Return a position ordered by partition, then offset."""
    return _build_position(source=_TOPIC, group="partition_no", offset="offset_no")


def shard_position() -> Column:
    """Return a position ordered by arrival time, shard ID, then sequence number as a string."""
    return _build_position(
        source=_SHARDS,
        group="unix_micros(arrived_at)",
        name="shard_id",
        section="sequence_no",
    )


def feed_position() -> Column:
    """Return a position ordered by ``arrival_no``."""
    return _build_position(source=_FEED, offset="arrival_no")


def arrival_no(event: str | None = None) -> Column:
    """Return the ``arrival_no`` of a state row, or its ``event`` struct, from the received feed."""
    return F.col(f"{event}.{POSITION}.offset" if event else f"{POSITION}.offset")
