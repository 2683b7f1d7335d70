"""Incident-log operators: clean the log and the cause lookup, then profile lost time.

Incidents are logged delay events on the four subway lines with a positive
delay. Reports count each logged event once and measure minutes lost by line,
station, cause, month, hour and weekday.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import hour_of, month_start, parse_date
from quarry.functions.text import canonical_station, normalize_code, repair_text, strip_ws
from quarry.operators.dedupe import first_per_key
from quarry.operators.ranking import top_n
from quarry.operators.spine import fill_months, fill_range

# Subway line codes counted as incidents.
SUBWAY_LINES = ("YU", "BD", "SHP", "SRT")
# Event-date text formats accepted in the log.
LOG_DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy")
# Weekday names in report order, Monday first.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

INCIDENT_COLUMNS = ["log_id", "event_date", "hour", "day", "line", "station_clean", "code",
                    "description", "min_delay"]
_LOG_INPUT = ["log_id", "date", "time", "day", "station", "code", "min_delay", "line"]


def repair_codes(codes: DataFrame) -> DataFrame:
    """Lookup rows with normalised codes and repaired descriptions (one row per lookup row)."""
    return codes.select("code_id", normalize_code("code").alias("code"),
                        repair_text("description").alias("description"))


def code_lookup(codes: DataFrame) -> DataFrame:
    """One description per normalised code (the lowest code_id wins a collision)."""
    repaired = repair_codes(codes)
    return first_per_key(repaired, "code", "code_id", ["description"])


def clean_rows(log: DataFrame, codes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate and clean log rows and attach cause text; no de-duplication.

    The columns in ``keep`` are passed on as delivered.

    The lookup is a small fixed table; the join is left so unknown codes keep a
    null description, and the planner broadcasts the lookup by its size.
    """
    line = normalize_code("line")
    rows = (log.where(line.isin(*SUBWAY_LINES) & (F.col("min_delay") > 0))
            .select("log_id",
                    parse_date("date", LOG_DATE_FORMATS).alias("event_date"),
                    hour_of("time").cast("int").alias("hour"),
                    "day",
                    line.alias("line"),
                    canonical_station("station").alias("station_clean"),
                    F.upper(strip_ws("code")).alias("code"),
                    "min_delay", *keep))
    return rows.join(code_lookup(codes), "code", "left").select(*INCIDENT_COLUMNS, *keep)


def unique_events(log: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per log_id. Rows sharing a log_id are identical copies, so a whole-row
    ``distinct`` (a map-side combining hash aggregate) removes the repeats."""
    return log.select(*dict.fromkeys([*_LOG_INPUT, *keep])).distinct()


def clean_incidents(log: DataFrame, codes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The cleaned incident table: one row per kept log_id."""
    return clean_rows(unique_events(log, keep), codes, keep)


def incident_kpis(log: DataFrame, codes: DataFrame) -> DataFrame:
    """Raw record count plus incident count, total, days, mean and exact median minutes.

    One pass over the de-duplicated log: raw records and incident measures are
    conditional aggregates of the same rows. The exact median buffers counts
    per distinct minute value, which stay few.
    """
    events = log.select("log_id", "line", "min_delay").distinct()
    kept = normalize_code("line").isin(*SUBWAY_LINES) & (F.col("min_delay") > 0)
    mins = F.when(kept, F.col("min_delay"))
    return events.agg(
        F.count("log_id").alias("records_raw"),
        F.count(mins).alias("delay_incidents"),
        F.coalesce(F.sum(mins), F.lit(0)).cast("long").alias("total_delay_minutes"),
        F.bround(F.coalesce(F.sum(mins), F.lit(0)) / 1440.0, 1).alias("total_delay_days"),
        F.bround(F.avg(mins), 1).alias("avg_delay_min"),
        F.median(mins).cast("double").alias("median_delay_min"))


def loss_by_line(incidents: DataFrame) -> DataFrame:
    return (incidents.groupBy("line")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.sum("min_delay").cast("long").alias("total_min"),
                 F.avg("min_delay").alias("avg_min"))
            .withColumn("total_hours", F.col("total_min") / 60.0)
            .orderBy(F.desc("total_min"), "line"))


def top_contributors(incidents: DataFrame, key: str, k: int = 10) -> DataFrame:
    """Top ``k`` non-null ``key`` values by minutes lost, ties by key; numbered 1..k."""
    groups = (incidents.where(F.col(key).isNotNull()).groupBy(key)
              .agg(F.count(F.lit(1)).alias("incidents"),
                   F.sum("min_delay").cast("long").alias("total_min")))
    ranked = top_n(groups, [F.desc("total_min"), F.asc(key)], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), key, "incidents", "total_min")


def monthly_trend(incidents: DataFrame) -> DataFrame:
    agg = (incidents.where(F.col("event_date").isNotNull())
           .groupBy(month_start("event_date").alias("month"))
           .agg(F.count(F.lit(1)).alias("incidents"),
                F.sum("min_delay").cast("long").alias("total_min")))
    return monthly_zero_filled(agg)


def monthly_zero_filled(agg: DataFrame) -> DataFrame:
    """Zero-fill a (month, incidents, total_min) rollup and add hours."""
    filled = fill_months(agg, "month", ["incidents", "total_min"])
    return (filled.select("month", F.col("incidents").cast("long").alias("incidents"),
                          F.col("total_min").cast("long").alias("total_min"))
            .withColumn("total_hours", F.col("total_min") / 60.0)
            .orderBy("month"))


def hourly_profile(incidents: DataFrame) -> DataFrame:
    agg = (incidents.where(F.col("hour").isNotNull()).groupBy("hour")
           .agg(F.count(F.lit(1)).alias("incidents"),
                F.sum("min_delay").cast("long").alias("total_min")))
    filled = fill_range(agg, "hour", 0, 24, ["incidents", "total_min"])
    return filled.select("hour", F.col("incidents").cast("long").alias("incidents"),
                         F.col("total_min").cast("long").alias("total_min")).orderBy("hour")


def peak_hours(profile: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest hours by incident count; the earlier hour wins a tie."""
    ranked = top_n(profile, [F.desc("incidents"), F.asc("hour")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "hour", "incidents", "total_min")


def weekday_profile(incidents: DataFrame) -> DataFrame:
    """Minutes per weekday Monday..Sunday from the day text as written; no match gives null."""
    spark = incidents.sparkSession
    spine = spark.createDataFrame(list(enumerate(WEEKDAYS, start=1)), "day_order int, day string")
    agg = incidents.groupBy("day").agg(F.sum("min_delay").cast("long").alias("total_min"))
    return spine.join(agg, "day", "left").select("day_order", "day", "total_min").orderBy("day_order")


def logging_lag(log: DataFrame, late_days: int = 2) -> DataFrame:
    """Days from event date to logging for incidents, per line and event month.

    Counts, mean and exact median lag, and the share of incidents logged more
    than ``late_days`` days after they happened. Incidents with no event date
    are left out.
    """
    events = log.select(*_LOG_INPUT, "logged_at").distinct()
    line = normalize_code("line")
    rows = (events.where(line.isin(*SUBWAY_LINES) & (F.col("min_delay") > 0))
            .select(line.alias("line"), parse_date("date", LOG_DATE_FORMATS).alias("event_date"), "logged_at")
            .where(F.col("event_date").isNotNull())
            .withColumn("lag_days", F.datediff(F.to_date("logged_at"), F.col("event_date"))))
    return (rows.groupBy("line", month_start("event_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("incidents"), F.avg("lag_days").alias("avg_lag_days"),
                 F.median("lag_days").cast("double").alias("median_lag_days"),
                 F.avg((F.col("lag_days") > late_days).cast("double")).alias("late_share"))
            .orderBy("line", "month"))


def unmapped_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incident codes with no lookup row (a null code is its own group), by minutes lost."""
    missing = incidents.join(code_lookup(codes).select("code"), "code", "left_anti")
    return (missing.groupBy("code")
            .agg(F.count(F.lit(1)).alias("incidents"), F.sum("min_delay").cast("long").alias("total_min"))
            .orderBy(F.desc("total_min"), F.asc_nulls_first("code")))


def approx_median_by_line(incidents: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per line: exact incident count and an approximate median (rank error about 1/accuracy)."""
    return (incidents.groupBy("line")
            .agg(F.count(F.lit(1)).alias("incidents"),
                 F.percentile_approx("min_delay", 0.5, accuracy).cast("int").alias("median_min"))
            .orderBy("line"))


def yearly_losses(incidents: DataFrame, extracts: list[str]) -> DataFrame:
    """Lost time per extract and line beside that of the extract before it.

    ``incidents`` carry the ``source_file`` they came in; ``extracts`` names all delivered
    extracts, also those without an incident, and their names in ascending order give the years.
    """
    names = sorted(extracts)
    order = incidents.sparkSession.createDataFrame(list(zip(names, [None, *names])), "source_file string, _prev string")
    totals = (incidents.groupBy("source_file", "line")
              .agg(F.count(F.lit(1)).alias("incidents"), F.sum("min_delay").cast("long").alias("total_min"),
                   F.avg("min_delay").alias("avg_min")))
    before = totals.select(F.col("source_file").alias("_prev"), "line", F.col("total_min").alias("_before"))
    prev = F.when(F.col("_prev").isNotNull(), F.coalesce("_before", F.lit(0)))
    change = F.try_divide(100.0 * (F.col("total_min") - F.col("prev_total_min")), F.col("prev_total_min"))
    return (totals.join(order, "source_file").join(before, ["_prev", "line"], "left")
            .select("source_file", "line", "incidents", "total_min", "avg_min", prev.alias("prev_total_min"))
            .withColumn("change_pct", change)
            .orderBy("source_file", "line"))


def _clock_minute(date: str, time: str) -> Column:
    """Minutes since 1970-01-01 00:00 of a date and its H:mm or HH:mm clock text, else null."""
    clock = strip_ws(time)
    hour, minute = F.substring_index(clock, ":", 1), F.substring_index(clock, ":", -1)
    since = F.unix_date(date).cast("long") * 1440 + hour.try_cast("int") * 60 + minute.try_cast("int")
    return F.when(clock.rlike("^([01]?[0-9]|2[0-3]):[0-5][0-9]$"), since)


def _clock_time(minute: str) -> Column:
    """The time-zone-free timestamp of a minute since 1970-01-01 00:00."""
    days, rest = F.floor(F.col(minute) / 1440).cast("int"), F.pmod(F.col(minute), F.lit(1440)).cast("int")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(days, F.lit(0), rest)


def _merge_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Join spans of equal ``keys`` that overlap or touch; their starts must be distinct."""
    order = Window.partitionBy(*keys).orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start") <= F.col("_reached"), 0).otherwise(1)
    return (spans.withColumn("_reached", reached).withColumn("_opens", opens)
            .withColumn("_span", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "_span")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.sum("incidents").alias("incidents"), F.sum("total_min").alias("total_min"))
            .drop("_span"))


def merge_disruptions(spans: DataFrame) -> DataFrame:
    """Spans (line, start, end, incidents, total_min), in minutes, joined where they overlap or touch.

    Merging merged spans with further ones gives the same as merging all at once. Spans are first
    summed per starting minute, then merged per line and day, then per line. What reaches the last
    step is at most one span every two minutes of the calendar, so it does not grow with the incidents.
    """
    minutes = (spans.groupBy("line", "start")
               .agg(F.max("end").alias("end"), F.sum("incidents").alias("incidents"), F.sum("total_min").alias("total_min"))
               .withColumn("_day", F.floor(F.col("start") / 1440)))
    return _merge_spans(_merge_spans(minutes, ["line", "_day"]).drop("_day"), ["line"])


def incident_spans(incidents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and (line, start, end) in minutes since 1970; incidents without a date or a valid ``time`` are left out."""
    return (incidents.select(*keep, "line", "min_delay", _clock_minute("event_date", "time").alias("start"))
            .where(F.col("start").isNotNull())
            .select(*keep, "line", "start", (F.col("start") + F.col("min_delay")).alias("end")))


def disruption_spans(incidents: DataFrame) -> DataFrame:
    """(line, start, end, incidents, total_min): the disruptions of all incidents, in minutes since 1970."""
    return merge_disruptions(incident_spans(incidents).select(
        "line", "start", "end", F.lit(1).cast("long").alias("incidents"), (F.col("end") - F.col("start")).alias("total_min")))


def clock_disruptions(spans: DataFrame) -> DataFrame:
    """Disruptions with clock times in place of minutes."""
    return (spans.select("line", _clock_time("start").alias("started"), _clock_time("end").alias("ended"),
                         (F.col("end") - F.col("start")).alias("disrupted_min"), "incidents", "total_min")
            .orderBy("line", "started"))


def disruptions(incidents: DataFrame) -> DataFrame:
    """Incidents of a line that overlap or touch in time, merged into one disruption each.

    ``incidents`` carry their clock text in ``time``; those without a date or a valid time are left out.
    """
    return clock_disruptions(disruption_spans(incidents))


def during_disruptions(incidents: DataFrame, bucket: int = 60) -> DataFrame:
    """Pairs of an incident and another line's disruption that share time, one row each.

    Both are listed in every ``bucket`` of minutes that they touch and joined by bucket; the pair counts
    in the first bucket that both touch. A bucket holds few disruptions, however many incidents there are.
    """
    touched = F.explode(F.sequence(F.floor(F.col("start") / bucket), F.floor((F.col("end") - 1) / bucket))).alias("_bucket")
    own = incident_spans(incidents, ("log_id",)).select("*", touched)
    others = (disruption_spans(incidents).select("line", "start", "end", touched)
              .toDF("other_line", "_start", "_end", "_bucket"))
    later, ends = F.greatest("start", "_start"), F.least("end", "_end")
    return (own.join(others, "_bucket")
            .where((F.col("line") != F.col("other_line")) & (ends > later) & (F.col("_bucket") == F.floor(later / bucket)))
            .select("log_id", "line", "other_line", _clock_time("_start").alias("disruption_started"),
                    (F.col("start") - F.col("_start")).alias("lag_min"), (ends - later).alias("overlap_min")))
