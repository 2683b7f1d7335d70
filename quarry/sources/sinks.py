"""Writers: replace named tables, report their row counts, export headered reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.sources.versions import commit, new_version


def _write(df: DataFrame, location: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> int:
    """Write ``df`` into a new folder; return its rows, counted by an Observation in the same pass."""
    obs = Observation()
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    return int(obs.get["rows"])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> tuple[int, str]:
    """Publish a new version of the table at ``path``; return (rows written, version folder).

    The version supersedes earlier ones as soon as it is complete (``read_current``
    returns the newest) and nothing earlier is deleted.
    """
    location = new_version(path)
    rows = _write(df, location, partition_by, fmt)
    commit(df.sparkSession, path, location)
    return rows, location


def publish(tables: dict[str, DataFrame], root: str) -> dict[str, tuple[int, str]]:
    """Publish the named tables under ``root`` as one version; (rows, folder) per table.

    One commit makes all of them visible to ``read_current_set``. A job that breaks off before it
    leaves readers on the complete set before.
    """
    version = new_version(root)
    written = {name: (_write(df, f"{version}/{name}"), f"{version}/{name}") for name, df in tables.items()}
    if tables:
        commit(next(iter(tables.values())).sparkSession, root, version)
    return written


def write_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Publish the named tables under ``root`` as one version and return (table_name, row_count)."""
    counts = [(name, rows) for name, (rows, _) in publish(tables, root).items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_reports(reports: dict[str, DataFrame], root: str, columns: dict[str, list[str]] | None = None,
                   single_file: bool = True) -> dict[str, tuple[str, int]]:
    """Write each report as headered CSV with a fixed column order, as a new version folder.

    By default each is coalesced to one file for the reporting layer; pass
    ``single_file=False`` for reports that grow with the data. Returns (folder, rows) per report; rows are counted
    by an Observation during the write, so no report runs twice.
    """
    written = {}
    for name, df in reports.items():
        order = (columns or {}).get(name) or df.columns
        obs = Observation()
        out = df.select(*order).observe(obs, F.count(F.lit(1)).alias("rows"))
        if single_file:
            out = out.coalesce(1)
        path = new_version(f"{root.rstrip('/')}/{name}")
        out.write.mode("errorifexists").option("header", True).csv(path)
        commit(df.sparkSession, f"{root.rstrip('/')}/{name}", path)
        written[name] = (path, int(obs.get["rows"]))
    return written
