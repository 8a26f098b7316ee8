"""Sales aggregates that support retracting a sale without residual error.

Subtracting from a floating-point sum leaves rounding error, and one NaN corrupts it permanently. A
ledger therefore tracks whole cents, which sum exactly, separately from fractional cents and very
large amounts, and only counts non-finite amounts. Every ledger column is a plain sum, so ledgers
merge by addition and Spark can partially aggregate them before the shuffle.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.changes import SIGN

_IS_REGULAR_AMOUNT = "abs(amount) < 1e11"
_IS_LARGE_AMOUNT = "abs(amount) >= 1e11 AND abs(amount) < double('inf')"

# Column name -> (data type, value per sale, condition). NaN counts as the sum of both infinities.
_ENTRY_COLUMN_SPECS = {
    "transaction_count": ("bigint", "1", "true"),
    "total_units": ("bigint", "quantity", "quantity IS NOT NULL"),
    "counted_sales": ("bigint", "1", "quantity IS NOT NULL"),
    "priced_sales": ("bigint", "1", "amount IS NOT NULL"),
    "whole_cents": ("double", "rint(amount * 100)", _IS_REGULAR_AMOUNT),
    "cent_fractions": (
        "double",
        "amount - rint(amount * 100) / 100",
        _IS_REGULAR_AMOUNT,
    ),
    "outsized_sales": ("bigint", "1", _IS_LARGE_AMOUNT),
    "outsized_revenue": ("double", "amount", _IS_LARGE_AMOUNT),
    "unbounded_above": ("bigint", "1", "isnan(amount) OR amount = double('inf')"),
    "unbounded_below": ("bigint", "1", "isnan(amount) OR amount = double('-inf')"),
}
_TOTAL_UNITS = "IF(counted_sales > 0, total_units, NULL)"
_TOTAL_REVENUE = """CASE
    WHEN unbounded_above > 0 AND unbounded_below > 0 THEN double('nan')
    WHEN unbounded_above > 0 THEN double('inf')
    WHEN unbounded_below > 0 THEN double('-inf')
    WHEN priced_sales > 0
        THEN whole_cents / 100 + cent_fractions + IF(outsized_sales > 0, outsized_revenue, 0)
    END"""

LEDGER_COLUMNS = {
    name: data_type for name, (data_type, _, _) in _ENTRY_COLUMN_SPECS.items()
}


def to_ledger_entries(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each signed sale to a ledger entry. Inserts add and retractions subtract."""
    entry_exprs = (
        f"IF({condition}, CAST({value} AS {data_type}) * {SIGN}, 0) AS {name}"
        for name, (data_type, value, condition) in _ENTRY_COLUMN_SPECS.items()
    )
    return sales.selectExpr("*", "quantity * unit_price AS amount").selectExpr(
        *keys, *entry_exprs
    )


def merge_ledgers(keys: Sequence[str], *ledgers: DataFrame) -> DataFrame:
    """Combine ledgers and entries into one row per key."""
    parts = (ledger.selectExpr(*keys, *LEDGER_COLUMNS) for ledger in ledgers)
    sums = reduce(DataFrame.union, parts).groupBy(*keys).sum(*LEDGER_COLUMNS)
    return sums.toDF(*keys, *LEDGER_COLUMNS)


def with_totals(ledger: DataFrame) -> DataFrame:
    """Compute ``total_revenue`` and ``total_units``. Each is null if no sale has a value for it."""
    totals = {
        "total_revenue": F.expr(_TOTAL_REVENUE),
        "total_units": F.expr(_TOTAL_UNITS),
    }
    return ledger.withColumns(totals)


def compute_balances(keys: Sequence[str], *ledgers: DataFrame) -> DataFrame:
    """Merge the ledgers and compute their totals, dropping keys with no remaining sales."""
    return with_totals(merge_ledgers(keys, *ledgers).filter("transaction_count > 0"))
