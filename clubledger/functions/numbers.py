"""Exact decimal arithmetic for report metrics, with HALF_UP rounding (ties away from zero) and no floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_sql(
    numerator: str, denominator: str, precision: int = 18, scale: int = 2
) -> str:
    """Build SQL for the rounded quotient of two SQL expressions, which is null if the denominator is 0.

    The casts give the quotient 16 decimal places, enough that double rounding cannot change the result by a cent.
    """
    quotient = f"try_divide(CAST({numerator} AS DECIMAL(22, 2)), CAST({denominator} AS DECIMAL(22, 2)))"
    return f"CAST(round({quotient}, {scale}) AS DECIMAL({precision}, {scale}))"


def ratio(
    numerator: str, denominator: str, precision: int = 18, scale: int = 2
) -> Column:
    """Return the :func:`ratio_sql` expression as a Column."""
    return F.expr(ratio_sql(numerator, denominator, precision, scale))


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total`` with two decimal places, or null if ``total`` is 0."""
    return ratio(f"100 * ({part})", total)


def to_money(amount: Column | str, precision: int = 30) -> Column:
    """Cast an amount to a decimal with scale 2, treating null as 0."""
    return F.coalesce(amount, F.lit(0)).cast(f"decimal({precision},2)")
