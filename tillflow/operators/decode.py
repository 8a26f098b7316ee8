"""Parse JSON payloads into typed event columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.functions.payload import parse_object
from tillflow.functions.time import parse_iso_time
from tillflow.schema import EVENT_COLUMNS, Columns, to_ddl


def decode_events(
    records: DataFrame,
    payload_column: str,
    keep: Sequence[str] = (),
    columns: Columns = EVENT_COLUMNS,
) -> DataFrame:
    """Return one row per record: the ``keep`` columns, then the payload fields in ``columns``.

    Parsing is permissive, with no schema inference. A missing or mistyped field becomes null without
    affecting the others, extra fields are ignored, and a malformed payload gives all-null fields.
    """
    timestamp_columns = [
        name for name, data_type in columns.items() if data_type == "timestamp"
    ]
    raw_schema = {**columns, **dict.fromkeys(timestamp_columns, "string")}
    parsed = parse_object(payload_column, f"struct<{to_ddl(raw_schema)}>")
    # Use a generator to parse the payload only once; Catalyst would inline a projection into filters.
    decoded = records.select(*keep, F.inline_outer(F.array(parsed)))
    return decoded.withColumns(
        {name: parse_iso_time(F.col(name)) for name in timestamp_columns}
    )
