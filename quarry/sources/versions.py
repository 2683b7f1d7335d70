"""Write-once folders with a commit log: every publication and micro-batch result gets a new folder.

Nothing written earlier is ever deleted or overwritten. A published table is a ``version=<stamp>``
folder under the table's path; a stream keeps one ``batch=<id>/attempt=<stamp>`` folder per attempt.
After the data is complete, one row that names the folder is added to the log beside the table
(``<path>.commits``). Readers only see folders that the log names, so what a broken job left behind
is ignored. Read a table with ``read_current``, not by its path, which holds all versions. Tables that
belong together share one version folder and one commit; ``read_current_set`` reads them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT = "batch bigint, folder string"


def stamp() -> str:
    """Sortable, unique folder label: UTC time to the microsecond plus a random suffix."""
    now = time.time()
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime(now)) + f"{int(now % 1 * 1e6):06d}-{uuid.uuid4().hex[:8]}"


def new_version(path: str) -> str:
    return f"{path.rstrip('/')}/version={stamp()}"


def _log(path: str) -> str:
    return f"{path.rstrip('/')}.commits"


def commit(spark: SparkSession, path: str, folder: str, batch_id: int | None = None) -> None:
    """Make the finished ``folder`` visible to readers of ``path``."""
    name = folder.removeprefix(f"{path.rstrip('/')}/")
    spark.createDataFrame([(batch_id, name)], COMMIT).coalesce(1).write.mode("append").parquet(_log(path))


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(COMMIT).parquet(_log(path))
    except AnalysisException:
        return None


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder under ``path``; None before the first."""
    log = _commits(spark, path)
    newest = log.agg(F.max("folder")).first()[0] if log is not None else None
    return f"{path.rstrip('/')}/{newest}" if newest else None


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest committed version of the Parquet table at ``path``; None before the first."""
    folder = current_folder(spark, path)
    return spark.read.parquet(folder) if folder else None


def read_current_set(spark: SparkSession, root: str, names: Iterable[str]) -> dict[str, DataFrame] | None:
    """The named tables of the newest set published at ``root``, all of one version; None before the first."""
    folder = current_folder(spark, root)
    return {name: spark.read.parquet(f"{folder}/{name}") for name in names} if folder else None


def write_attempt(df: DataFrame, folder: str, batch_id: int) -> str:
    """Write one attempt of micro-batch ``batch_id`` into its own new folder, then commit it."""
    location = f"{folder.rstrip('/')}/batch={batch_id}/attempt={stamp()}"
    df.write.mode("errorifexists").parquet(location)
    commit(df.sparkSession, folder, location, batch_id)
    return location


def read_batches(spark: SparkSession, folder: str) -> DataFrame | None:
    """All micro-batch results under ``folder``, first committed attempt per batch, with ``batch``."""
    log = _commits(spark, folder)
    if log is None:
        return None
    firsts = log.groupBy("batch").agg(F.min(F.substring_index("folder", "attempt=", -1)).alias("attempt"))
    rows = spark.read.parquet(folder)
    firsts = firsts.select(F.col("batch").cast(rows.schema["batch"].dataType).alias("batch"), "attempt")
    return rows.join(firsts, ["batch", "attempt"], "left_semi").drop("attempt")


def read_snapshot(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The result of the last micro-batch under ``folder`` (of those ``before`` the given one); None without any.

    For streams whose batches each write their whole state. Only that batch's folder is read.
    """
    log = _commits(spark, folder)
    if log is None:
        return None
    log = log if before is None else log.where(F.col("batch") < before)
    last = log.agg(F.min(F.struct(-F.col("batch"), "folder"))["folder"]).first()[0]
    return spark.read.parquet(f"{folder.rstrip('/')}/{last}") if last else None


def compare_versions(before: DataFrame | None, after: DataFrame, key: str) -> DataFrame:
    """One row: rows in each version, keys only in ``before``, and keys whose other columns differ.

    Nulls count as equal. ``before`` is None where nothing was published.
    """
    before = after.limit(0) if before is None else before
    others = [c for c in after.columns if c != key]
    old, new = (df.select(F.col(key).alias(f"_{side}"), F.struct(*others).alias(side))
                for df, side in ((before, "old"), (after, "new")))
    both = old.join(new, old["_old"].eqNullSafe(new["_new"]), "full")
    gone, changed = F.col("new").isNull(), ~F.col("old").eqNullSafe(F.col("new"))
    return both.agg(F.count("old").alias("previous_rows"), F.count("new").alias("current_rows"),
                    F.count_if(gone).alias("removed"),
                    F.count_if(F.col("old").isNotNull() & ~gone & changed).alias("changed"))
