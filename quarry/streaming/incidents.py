"""Streaming incident ingest and monthly incident totals.

The log arrives roughly in the order of ``logged_at``. Repeats of a log_id are identical rows, so
they share ``logged_at``: a micro-batch is compared only with stored incidents logged on the same
days. However late a row arrives, it is stored once and counts in its month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.dates import month_start
from quarry.operators import incidents as I
from quarry.sources.tables import landing_stream
from quarry.sources.versions import read_batches, read_snapshot, write_attempt


def append_incidents(batch: DataFrame, batch_id: int, codes: DataFrame, table: str, keep: tuple[str, ...] = (),
                     columns: tuple[str, ...] | None = None) -> DataFrame:
    """Clean one micro-batch and store the incidents that no earlier one held; returns them.

    A batch that runs again after a restart finds the same incidents, and readers see them once.
    The log's columns in ``keep`` are stored as well. With ``columns``, only these are derived and
    stored, beside the id and the logging day that later batches are compared by.
    """
    spark = codes.sparkSession
    rows = I.clean_incidents(batch, codes, ("logged_at", *keep)).withColumn("logged_on", F.to_date("logged_at"))
    if columns is not None:
        rows = rows.select("log_id", "logged_on", *columns)
    earlier = read_batches(spark, table) if batch_id else None
    if earlier is not None:
        days = [r[0] for r in batch.select(F.to_date("logged_at")).distinct().collect()]
        seen = earlier.where((F.col("batch") < batch_id) & F.col("logged_on").isin(days))
        rows = rows.join(seen.select("log_id"), "log_id", "left_anti")
    return spark.read.parquet(write_attempt(rows, table, batch_id))


def _start(spark: SparkSession, landing: str, checkpoint: str, fold: Callable[[DataFrame, int], None],
           available_now: bool) -> StreamingQuery:
    log = landing_stream(spark, "delay_log", landing)
    writer = log.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fold)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_incident_ingest(spark: SparkSession, landing: str, codes: DataFrame, table: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append cleaned incidents to ``table``, which ``read_incidents`` reads."""

    def fold(batch: DataFrame, batch_id: int) -> None:
        append_incidents(batch, batch_id, codes, table)

    return _start(spark, landing, checkpoint, fold, available_now)


def read_incidents(spark: SparkSession, table: str) -> DataFrame:
    """The incidents of all finished micro-batches."""
    return read_batches(spark, table).select(*I.INCIDENT_COLUMNS)


def start_monthly_delay(spark: SparkSession, landing: str, codes: DataFrame, table: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep incident counts and minutes per month current under ``table``.

    Each micro-batch stores its incidents (id, days and minutes only) and what they add to their
    months, so its work does not grow with the batches before it; ``read_monthly_delay`` adds the
    months up.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        new = append_incidents(batch, batch_id, codes, f"{table}/incidents", columns=("event_date", "min_delay"))
        added = (new.where(F.col("event_date").isNotNull()).groupBy(month_start("event_date").alias("month"))
                 .agg(F.count(F.lit(1)).alias("incidents"), F.sum("min_delay").cast("long").alias("total_min")))
        write_attempt(added, f"{table}/months", batch_id)

    return _start(spark, landing, checkpoint, fold, available_now)


def read_monthly_delay(spark: SparkSession, table: str) -> DataFrame:
    """The maintained monthly totals with gap months zero-filled and hours added."""
    months = read_batches(spark, f"{table}/months").groupBy("month")
    return I.monthly_zero_filled(months.agg(F.sum("incidents").alias("incidents"), F.sum("total_min").alias("total_min")))


def start_line_disruptions(spark: SparkSession, landing: str, codes: DataFrame, table: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the disruptions of every line current under ``table``, which ``read_line_disruptions`` reads.

    Each micro-batch merges the spans of its new incidents into the disruptions so far and writes all
    of them, so a late incident can lengthen or join disruptions that were reported before. There are
    only so many disruptions in a calendar, so this work does not grow with the number of incidents.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        spans = I.disruption_spans(append_incidents(batch, batch_id, codes, f"{table}/incidents", ("time",)))
        earlier = read_snapshot(spark, f"{table}/disruptions", batch_id)
        write_attempt(spans if earlier is None else I.merge_disruptions(earlier.unionByName(spans)), f"{table}/disruptions", batch_id)

    return _start(spark, landing, checkpoint, fold, available_now)


def read_line_disruptions(spark: SparkSession, table: str) -> DataFrame:
    """The disruptions after the last finished micro-batch."""
    return I.clock_disruptions(read_snapshot(spark, f"{table}/disruptions"))
