"""Date expressions: multi-format parsing, month keys, hours from clock text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import _col


def parse_date(c: str | Column, formats: tuple[str, ...] = ("M/d/yyyy", "yyyy-MM-dd")) -> Column:
    """First format that parses into a real calendar date, else null.

    Spark's parser is strict: impossible dates (Feb 30, month 13) give null.
    """
    x = _col(c)
    return F.coalesce(*[F.try_to_date(x, fmt) for fmt in formats])


def month_key(c: str | Column) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def month_start(c: str | Column) -> Column:
    return F.trunc(_col(c), "month")


def parse_month(c: str | Column) -> Column:
    """First day of a ``yyyy-MM`` month, null when the text is not a valid month."""
    x = _col(c)
    return F.when(x.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(x, "yyyy-MM"))


def hour_of(c: str | Column, low: int = 0, high: int = 23) -> Column:
    """Integer before the first ':' when it lies in [low, high], else null."""
    x = _col(c)
    head = F.substring_index(x, ":", 1)
    ok = F.instr(x, ":") > 0
    value = F.when(ok & head.rlike(r"^\s*[+-]?\d+\s*$"), head.try_cast("int"))
    return F.when(value.between(low, high), value)
