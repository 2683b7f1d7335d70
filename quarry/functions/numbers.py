"""Numeric text coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import _col, strip_ws

PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def coerce_numeric(c: str | Column, thousands: str | None = None) -> Column:
    """Text to double; blank, unparseable and NaN text become null.

    With ``thousands`` the separator is removed first, so ``1,234`` is 1234.0.
    """
    x = strip_ws(c)
    if thousands:
        x = F.replace(x, F.lit(thousands), F.lit(""))
    v = x.try_cast("double")
    return F.when(~F.isnan(v), v)


def plain_decimal(c: str | Column) -> Column:
    """Double of text that is a plain decimal number (no separators, no exponent), else null."""
    x = strip_ws(c)
    return F.when(x.rlike(PLAIN_DECIMAL), x.try_cast("double"))


def money_sum(c: str | Column, scale: int = 4) -> Column:
    """Exact sum of amounts with at most ``scale`` decimals.

    Amounts are summed as scaled 64-bit integers, so the result does not depend
    on how rows are split across partitions (a plain double sum does).
    """
    factor = 10 ** scale
    return F.sum(F.round(_col(c) * factor).cast("long")) / F.lit(float(factor))


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round halves away from zero (SQL style)."""
    return F.round(c, digits)


def round_half_even(c: Column, digits: int = 0) -> Column:
    """Round halves to even (spreadsheet and pandas style)."""
    return F.bround(c, digits)
