"""Compare Spark results with expected rows or with DuckDB."""

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# Doubles may differ due to summation order, and by one unit in the last place when rounded to nine decimals.
RELATIVE_TOLERANCE = 1e-11
ABSOLUTE_TOLERANCE = 2e-9


def collect_arrow_table(df: DataFrame) -> pa.Table:
    """Collect the DataFrame as an Arrow table with naive UTC timestamps."""
    table = df.toArrow()
    fields = (
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples with naive UTC timestamps."""
    table = collect_arrow_table(df.select(*columns) if columns else df)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(row: Sequence) -> tuple:
    exact_key = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    approx_key = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    ]
    return exact_key, approx_key


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        if math.isnan(actual) and math.isnan(expected):
            return True
        tolerances = {"rel_tol": RELATIVE_TOLERANCE, "abs_tol": ABSOLUTE_TOLERANCE}
        return math.isclose(actual, expected, **tolerances)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"{actual_row} is not {expected_row} ({len(actual)} rows, {len(expected)} expected)"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same schema and rows as the DuckDB query result."""
    actual = collect_arrow_table(df)
    expected = run_sql(data_dir, sql)
    assert actual.schema == expected.schema, f"{actual.schema} is not {expected.schema}"
    assert len(actual) == len(expected), f"{len(actual)} rows, {len(expected)} expected"
    sort_fields = sorted(actual.schema, key=lambda field: field.type == pa.float64())
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if actual_col.equals(expected_col):
            continue
        matches = list(
            map(_values_match, actual_col.to_pylist(), expected_col.to_pylist())
        )
        mismatch = [matches.index(min(matches))]
        assert all(
            matches
        ), f"{actual.take(mismatch).to_pylist()} != {expected.take(mismatch).to_pylist()}"
