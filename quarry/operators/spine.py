"""Calendar and ordinal spines for zero-filled or null-filled profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_months(agg: DataFrame, month: str, zero_cols: list[str]) -> DataFrame:
    """Every month from the first to the last month of ``agg``; absent months get 0.

    ``agg`` has one row per month, so one task can order it. Each row adds the months missing before
    the next one, which reads ``agg`` once.
    """
    until = F.coalesce(F.add_months(F.lead(month).over(Window.orderBy(month)), -1), F.col(month))
    spread = agg.withColumn("_until", until).withColumn(
        "_at", F.explode(F.sequence(F.col(month), F.col("_until"), F.expr("interval 1 month"))))
    return spread.select(F.col("_at").alias(month),
                         *[F.when(F.col("_at") == F.col(month), F.coalesce(c, F.lit(0))).otherwise(0).alias(c) for c in zero_cols])


def fill_range(agg: DataFrame, key: str, start: int, stop: int, zero_cols: list[str]) -> DataFrame:
    """Rows for ``key`` = start..stop-1; keys absent from ``agg`` get 0."""
    spark = agg.sparkSession
    spine = spark.range(start, stop).select(F.col("id").cast("int").alias(key))
    joined = spine.join(agg, key, "left")
    return joined.select(key, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in zero_cols])
