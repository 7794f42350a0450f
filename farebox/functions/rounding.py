"""Exact money arithmetic and half-away-from-zero rounding.

Amounts are two-decimal values stored as doubles.  Summing doubles depends
on row order, so sums are taken over ``decimal(18,2)`` and are exact.  Means
and ratios are rounded from the exact quotient with integral division (the
SQL ``div`` operator), so there is no intermediate rounding step; the result
is returned as a double.

The helpers build SQL expressions over column names so that they can be
used directly inside ``agg`` (aggregates inside them are shared by Spark).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT = "decimal(18,2)"


def q(name: str) -> str:
    """Quote a column name for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def exact_amount(name: str) -> Column:
    """A money value as the exact decimal it prints as."""
    return F.col(name).cast(AMOUNT)


def exact_sum(name: str) -> Column:
    """Exact sum of a money column (NULLs skipped; NULL when there is no value)."""
    return F.sum(exact_amount(name))


def round_div_sql(num: str, den: str, places: int) -> str:
    """SQL for ``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` are SQL texts of exact (integral or decimal) values.
    NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    s = f"(({num}) * {scale})"
    d = f"nullif(({den}), 0)"
    quotient = f"({s} div {d})"
    step = (f"CASE WHEN abs({s} - {quotient} * {d}) * 2 >= abs({d}) "
            f"THEN CAST(sign({s}) * sign({d}) AS BIGINT) ELSE 0 END")
    return f"(CAST(({quotient} + {step}) AS DOUBLE) / {float(scale)})"


def round_div(num: str, den: str, places: int) -> Column:
    """Column form of :func:`round_div_sql`."""
    return F.expr(round_div_sql(num, den, places))


def rounded_mean(name: str, places: int, amount: bool = True) -> Column:
    """Exact mean of the non-NULL values of a column, rounded half away from zero.

    ``amount`` reads the column as two-decimal money; otherwise it is summed
    as an integer.  NULL when the column has no value.
    """
    value = f"CAST({q(name)} AS {AMOUNT})" if amount else f"CAST({q(name)} AS BIGINT)"
    return round_div(f"sum({value})", f"count({q(name)})", places)


def rounded_sum(name: str, places: int = 2) -> Column:
    """Exact sum of a money column rounded half away from zero, as a double."""
    return F.round(exact_sum(name), places).cast("double")


def rounded_pct(part: str, whole: str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half away from zero (SQL texts of integers)."""
    return round_div(f"({part}) * 100", whole, places)
