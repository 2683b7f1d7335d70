"""Incident jobs: clean the subway delay log, profile lost time, export the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import incidents as I
from quarry.session import table_path
from quarry.sources.extracts import union_extracts
from quarry.sources.sinks import export_reports, write_table
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "delay_log"), read_table(spark, folder, "delay_codes")


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return I.clean_incidents(*_inputs(spark, folder))


def incident_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned incident table and return it as read back from storage."""
    _, location = write_table(_incidents(spark, folder), table_path(spark, "incidents", "incident_clean"))
    return spark.read.parquet(location)


def delay_code_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup rows with codes normalised (white space removed, upper case) and descriptions repaired."""
    return I.repair_codes(read_table(spark, folder, "delay_codes")).orderBy("code_id")


def incident_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Raw record count, incident count, total minutes and days, mean and exact median minutes lost."""
    return I.incident_kpis(*_inputs(spark, folder))


def delay_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, minutes lost, mean minutes and hours lost per subway line, most minutes first."""
    return I.loss_by_line(_incidents(spark, folder))


def top_delay_stations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten stations (canonical names) with the most minutes lost, with incident counts."""
    return I.top_contributors(_incidents(spark, folder), "station_clean")


def top_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten repaired cause descriptions with the most minutes lost; codes sharing a description merge."""
    return I.top_contributors(_incidents(spark, folder), "description")


def monthly_delay_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, minutes and hours lost per month, with months between the first and last zero-filled."""
    return I.monthly_trend(_incidents(spark, folder))


def hourly_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and minutes lost for each of the 24 hours of the day, zero where none."""
    return I.hourly_profile(_incidents(spark, folder))


def peak_delay_hours(spark: SparkSession, folder: str) -> DataFrame:
    """The five hours with the most incidents; the earlier hour wins a tie."""
    return I.peak_hours(I.hourly_profile(_incidents(spark, folder)))


def weekday_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes lost per weekday Monday to Sunday, matching the day text exactly; no match is null."""
    return I.weekday_profile(_incidents(spark, folder))


def incident_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cause codes used by incidents but missing from the lookup, so the cause table can be completed."""
    log, codes = _inputs(spark, folder)
    return I.unmapped_codes(I.clean_incidents(log, codes), codes)


def incident_logging_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How long incidents take to be logged, per line and event month, to see how far late events reach back."""
    return I.logging_lag(read_table(spark, folder, "delay_log"))


def line_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Overlapping incidents per line merged into disruptions, so that time lost to several at once counts once."""
    return I.disruptions(I.clean_incidents(*_inputs(spark, folder), keep=("time",)))


def incidents_during_disruptions(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents that happen while another line is disrupted, to see how trouble spreads between lines."""
    return I.during_disruptions(I.clean_incidents(*_inputs(spark, folder), keep=("time",)))


def load_yearly_logs(extracts: dict[str, DataFrame], codes: DataFrame) -> DataFrame:
    """Stack yearly logs into one published log and compare each year's lost time per line with the year before.

    ``extracts`` maps the name of each delivered file to its rows. Columns may differ between files;
    the running number ``_id`` that some carry is dropped. The log keeps the name in ``source_file``.
    """
    log = union_extracts(*[rows.drop("_id").withColumn("source_file", F.lit(name)) for name, rows in extracts.items()])
    spark = log.sparkSession
    _, location = write_table(log, table_path(spark, "incidents", "combined_log"))
    incidents = I.clean_incidents(spark.read.parquet(location), codes, keep=("source_file",))
    return I.yearly_losses(incidents, list(extracts))


def approx_median_delay_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Exact incident count and an approximate median of minutes lost per line."""
    return I.approx_median_by_line(_incidents(spark, folder))


def incident_reports(incidents: DataFrame, log: DataFrame, codes: DataFrame) -> dict[str, DataFrame]:
    """Every incident report over one cleaned incident table, by report name."""
    profile = I.hourly_profile(incidents)
    return {
        "incident_kpis": I.incident_kpis(log, codes),
        "delay_by_line": I.loss_by_line(incidents),
        "top_delay_stations": I.top_contributors(incidents, "station_clean"),
        "top_delay_causes": I.top_contributors(incidents, "description"),
        "monthly_delay_trend": I.monthly_trend(incidents),
        "hourly_delay_profile": profile,
        "peak_delay_hours": I.peak_hours(profile),
        "weekday_delay_profile": I.weekday_profile(incidents),
    }


def incident_report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and publish the incident table, then export every incident report as headered CSV.

    The reports read the published table, so the cleaning runs once.
    """
    log, codes = _inputs(spark, folder)
    _, clean = write_table(I.clean_incidents(log, codes), table_path(spark, "incidents", "incident_clean"))
    reports = incident_reports(spark.read.parquet(clean), log, codes)
    written = export_reports(reports, table_path(spark, "incident_reports"))
    rows = [(name, path, n) for name, (path, n) in written.items()]
    return spark.createDataFrame(rows, "report string, path string, rows bigint")
