"""Streaming sales maintenance: monthly sales rollup and first-seen dimension upserts.

The extract carries no event time, so de-duplication happens in ``foreachBatch``
against what batches before this one stored. Every table is append-only, and
readers take the first finished attempt of each batch, so a batch that runs
again after a restart changes nothing. Amounts are kept as exact integer cents so that running sums merge exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import sales as S
from quarry.operators.dedupe import first_per_key
from quarry.sources.tables import BATCH_BYTES, SCHEMAS, landing_stream
from quarry.sources.versions import read_batches, write_attempt

CENTS = 10_000  # amounts carry at most four decimals


def extract_stream(spark: SparkSession, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    return landing_stream(spark, "retail_extract", landing, batch_bytes)


def _table(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return read_batches(spark, _table(root, name))


def _seed(root: str, tables: dict[str, DataFrame]) -> None:
    """Give every new state table an empty starting version (batch -1), so that it can be read
    before the first batch. Tables that a restart finds are left alone."""
    for name, empty in tables.items():
        if _read(empty.sparkSession, root, name) is None:
            _write_batch(empty.limit(0), root, name, -1)


def _empty_lines(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS["retail_extract"])


def _before(spark: SparkSession, root: str, name: str, batch_id: int) -> DataFrame | None:
    """All rows an append-only table received from batches before ``batch_id``."""
    parts = _read(spark, root, name)
    return None if parts is None else parts.where(F.col("batch") < batch_id).drop("batch")


def _write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> DataFrame:
    """Write this attempt of ``batch_id`` into a new folder of an append-only table; returns its rows as stored."""
    return df.sparkSession.read.parquet(write_attempt(df, _table(root, name), batch_id))


def _new_ids(rows: DataFrame, earlier: DataFrame | None, batch: DataFrame, key: str = "row_id") -> DataFrame:
    """Rows whose ``key`` no earlier batch recorded. Only earlier ids inside the id range of the
    ``batch`` they came in are compared, which Parquet row-group statistics prune to a small slice."""
    if earlier is None:
        return rows
    lo, hi = batch.agg(F.min(key), F.max(key)).first()
    if lo is None:
        return rows
    return rows.join(earlier.where(F.col(key).between(lo, hi)).select(key), key, "left_anti")


# ----------------------------------------------------------- monthly sales

def merge_monthly_sales(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Fold one micro-batch of extract rows into the monthly rollup.

    Row ids not recorded by an earlier batch add their cents to their month;
    (month, order_id) pairs not recorded before add to the month's distinct
    order count. All three tables are append-only with one partition per batch;
    the rollup holds what each batch added to its months. Each step reads what the one before it stored.
    """
    lines = S.dashboard_lines(batch).select(
        "row_id", "month", "order_id",
        F.round(F.col("sales") * CENTS).cast("long").alias("sales_c"),
        F.round(F.col("profit") * CENTS).cast("long").alias("profit_c"))
    lines = _write_batch(_new_ids(lines, _before(spark, root, "lines", batch_id), batch), root, "lines", batch_id)
    pairs = lines.select("month", "order_id").distinct()
    known = _before(spark, root, "month_orders", batch_id)
    if known is not None:
        months = [r[0] for r in pairs.select("month").distinct().collect()]
        pairs = pairs.join(known.where(F.col("month").isin(months)), ["month", "order_id"], "left_anti")
    pairs = _write_batch(pairs, root, "month_orders", batch_id)
    delta = (lines.groupBy("month").agg(F.sum("sales_c").alias("sales_c"), F.sum("profit_c").alias("profit_c"))
             .join(pairs.groupBy("month").agg(F.count(F.lit(1)).alias("orders")), "month", "left")
             .select("month", "sales_c", "profit_c", F.coalesce("orders", F.lit(0)).alias("orders")))
    _write_batch(delta, root, "monthly", batch_id)


def start_monthly_sales(spark: SparkSession, landing: str, root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    lines = S.dashboard_lines(_empty_lines(spark))
    _seed(root, {"monthly": lines.select("month", F.lit(0).cast("long").alias("sales_c"),
                                         F.lit(0).cast("long").alias("profit_c"),
                                         F.lit(0).cast("long").alias("orders"))})

    def fold(batch: DataFrame, batch_id: int) -> None:
        merge_monthly_sales(spark, batch, batch_id, root)

    writer = extract_stream(spark, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """The maintained rollup in the monthly_sales layout (sums rounded half to even)."""
    m = _read(spark, root, "monthly").groupBy("month").agg(*(F.sum(c).alias(c) for c in ("sales_c", "profit_c", "orders")))
    return m.select("month", F.bround(F.col("sales_c") / float(CENTS), 0).alias("sales"),
                    F.bround(F.col("profit_c") / float(CENTS), 0).alias("profit"),
                    F.col("orders").cast("long").alias("orders")).orderBy("month")


# -------------------------------------------------------- dimension upsert

DIMENSIONS = {
    "customers": ("customer_id", S.CUSTOMER_COLS),
    "products": ("product_id", S.PRODUCT_COLS),
    "orders": ("order_id", S.ORDER_COLS),
}


def merge_dimensions(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Upsert one batch: each id keeps its record from the smallest row_id seen; new lines append once.

    A batch stores its new lines and adds the first record of each id among them, so its work does not
    grow with the batches before it; ``read_dimension`` picks the first of all. Repeated lines are copies
    of stored ones, whose records are already there.
    """
    new = _new_ids(S.valid_lines(batch), _before(spark, root, "lines", batch_id), batch)
    new = _write_batch(new, root, "lines", batch_id)
    for name, (key, cols) in DIMENSIONS.items():
        _write_batch(first_per_key(new, key, "row_id", ["row_id", *cols]), root, name, batch_id)


def start_dimension_upsert(spark: SparkSession, landing: str, root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    valid = S.valid_lines(_empty_lines(spark))
    seeds = {name: valid.select(key, "row_id", *cols) for name, (key, cols) in DIMENSIONS.items()}
    _seed(root, seeds | {"lines": valid})

    def upsert(batch: DataFrame, batch_id: int) -> None:
        merge_dimensions(spark, batch, batch_id, root)

    writer = extract_stream(spark, landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(upsert)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_dimension(spark: SparkSession, root: str, name: str) -> DataFrame:
    key, cols = DIMENSIONS[name]
    return first_per_key(_read(spark, root, name), key, "row_id", list(cols))


def read_order_items(spark: SparkSession, root: str) -> DataFrame:
    return S.order_items(_read(spark, root, "lines"))
