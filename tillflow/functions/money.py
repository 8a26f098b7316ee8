"""Column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount(event: str | None = None) -> Column:
    """Return quantity * unit price for the row or its ``event`` struct; null if either is null."""
    prefix = f"{event}." if event else ""
    return F.expr(f"{prefix}quantity * {prefix}unit_price")


def amount_or_zero(event: str | None = None) -> Column:
    """Return :func:`amount` with nulls replaced by 0."""
    return F.coalesce(amount(event), F.lit(0.0))


def round_to_cents(value: Column | str) -> Column:
    """Round to cents. Apply this after summing, never before."""
    return F.round(value, 2)


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null input."""
    return F.abs(value) < float("inf")


def format_currency(value: Column | str) -> Column:
    """Format an amount for display, such as ``$1,234.50`` or ``$inf``; null stays null."""
    non_finite = (
        F.when(F.isnan(value), "nan").when(F.sign(value) > 0, "inf").otherwise("-inf")
    )
    formatted = F.when(~is_finite(value), non_finite).otherwise(
        F.format_number(value, 2)
    )
    return F.concat(F.lit("$"), formatted)
