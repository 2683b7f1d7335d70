"""Keeping one record per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str | list[str], order: str, cols: list[str]) -> DataFrame:
    """The row with the smallest ``order`` value per ``key``, projected to ``key + cols``.

    Written as a grouped ``min_by`` rather than a ``row_number`` window: the
    aggregate combines map-side, so a key holding a large share of the rows
    is reduced before the shuffle instead of being sorted in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.col(order)).alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in cols]))
