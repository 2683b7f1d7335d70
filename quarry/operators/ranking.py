"""Exact global ranks without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row to a single
task. ``global_row_number`` instead range-partitions on the full sort key,
checkpoints the sorted partitions so the layout is fixed, counts rows per
partition (one small row per partition reaches the driver) and adds the
partition's offset to each row's position inside its partition.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

_PID_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def _sort_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_row_number(df: DataFrame, order: list[str | Column], name: str = "rn",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in the total order ``order``.

    ``order`` should end with a unique column so that the numbering is
    deterministic. The input is checkpointed to the session's checkpoint folder.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _sort_cols(order)
    ranged = df.repartitionByRange(n_parts, *cols).sortWithinPartitions(*cols).persist()
    sorted_df = ranged.checkpoint(eager=True)  # persisted first, so the checkpoint does not recompute
    ranged.unpersist()
    tagged = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    counts = dict(tagged.groupBy("_pid").count().collect())
    width = max(counts) + 1 if counts else 1
    sizes = [counts.get(i, 0) for i in range(width)]
    offsets = [0, *accumulate(sizes)][:width]
    offset_col = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_pid") + 1)
    local = F.col("_pos") - F.shiftleft(F.col("_pid").cast("long"), _PID_SHIFT)
    return tagged.withColumn(name, offset_col + local + 1).drop("_pid", "_pos")


def equal_tiles(rn: Column, n: Column, k: int) -> Column:
    """Tile 1..k of row ``rn`` of ``n`` rows; sizes differ by at most one, larger tiles first."""
    q = F.floor(n / k)
    r = n - q * k
    big = r * (q + 1)
    return F.when(rn <= big, F.floor((rn - 1) / (q + 1)) + 1).otherwise(
        F.floor((rn - 1 - big) / q) + r + 1).cast("int")


def top_n(df: DataFrame, order: list[str | Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n (a distributed take-ordered)."""
    from pyspark.sql import Window

    cols = _sort_cols(order)
    head = df.orderBy(*cols).limit(n)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*cols)))


def running_max_before(df: DataFrame, order: str, value: str, name: str = "prev_max",
                       partitions: int | None = None) -> DataFrame:
    """Add the largest ``value`` over all rows that come strictly before each row in ``order``.

    Like ``global_row_number``: rows are range-partitioned on ``order`` and
    checkpointed; the maximum of each earlier partition (one value per
    partition reaches the driver) is combined with a running maximum inside
    the row's own partition. ``order`` must be unique. Null when no earlier
    row has a value.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, F.col(order)).sortWithinPartitions(order).persist()
    fixed = ranged.checkpoint(eager=True)
    ranged.unpersist()
    tagged = fixed.withColumn("_pid", F.spark_partition_id())
    maxima = dict(tagged.groupBy("_pid").agg(F.max(value)).collect())
    width = max(maxima) + 1 if maxima else 1
    carried, best = [], None
    for pid in range(width):
        carried.append(best)
        m = maxima.get(pid)
        if m is not None and (best is None or m > best):
            best = m
    dtype = dict(df.dtypes)[value]
    before = F.element_at(F.array(*[F.lit(c).cast(dtype) for c in carried]), F.col("_pid") + 1)
    inside = F.max(value).over(Window.partitionBy("_pid").orderBy(order)
                               .rowsBetween(Window.unboundedPreceding, -1))
    return tagged.withColumn(name, F.greatest(before, inside)).drop("_pid")
