"""Monthly housing panel: load and pivot the sheet, build dense smoothed series and model features.

A series is one (district, target) pair; the target is a dwelling grouping
(Multi, Single, or their Total). Every window here is partitioned by series
and ordered by month, so each window partition holds at most one series'
months, however many districts the sheet carries.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_month
from quarry.functions.numbers import coerce_numeric

# Dwelling-type groupings modelled as targets; Total is Multi + Single only.
TARGETS = ("Total", "Multi", "Single")
MULTI_TYPE, SINGLE_TYPE = "Multi-Unit", "Single-Detached"
TOTAL_DISTRICT = "All districts (Total)"
SERIES = ["district", "target"]
# Model features, in coefficient order.
FEATURES = ["ys_lag1", "ys_lag3", "ys_lag6", "ucs_lag6", "ucs_lag12", "month_sin", "month_cos",
            "rate_d12"]


def _series_w() -> Window:
    """Months of one series in order."""
    return Window.partitionBy(*SERIES).orderBy("period")


def parsed_sheet(sheet: DataFrame) -> DataFrame:
    """Sheet rows with a parsed month and numeric counts; ``period`` null marks an invalid month."""
    return sheet.select(
        "sheet_row", parse_month("period").alias("period"), F.col("period").alias("period_text"),
        F.col("regional_district").alias("district"), "dwelling_type", "has_cmhc",
        coerce_numeric("completions", ",").alias("completions"),
        coerce_numeric("under_construction", ",").alias("under_construction"),
        coerce_numeric("mortgage_5y_rate", ",").alias("mortgage_5y_rate"),
        coerce_numeric("starts", ",").alias("starts"),
        coerce_numeric("permits_residential", ",").alias("permits"))


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("period").isNull())


# Counts of the panel; jobs that need housing starts as well add them.
MEASURES = ("completions", "under_construction")


def load_panel(parsed: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """(district, period, target) with the sum of each measure, per district and province total.

    Covered rows (``has_cmhc`` = Yes, known district) are summed per district and
    month by dwelling group in one aggregate; ``rollup`` adds the all-district
    sum per month in the same shuffle.
    """
    rows = parsed.where(F.col("period").isNotNull() & (F.col("has_cmhc") == "Yes")
                        & F.col("district").isNotNull())

    def part(kind: str, measure: str) -> Column:
        return F.sum(F.when(F.col("dwelling_type") == kind, F.coalesce(F.col(measure), F.lit(0.0)))
                     .otherwise(F.lit(0.0)))

    cube = (rows.rollup("period", "district")
            .agg(*[part(MULTI_TYPE, m).alias(f"{m}_multi") for m in measures],
                 *[part(SINGLE_TYPE, m).alias(f"{m}_single") for m in measures],
                 F.grouping_id().alias("_g"))
            .where(F.col("_g") < 3))
    district = F.when(F.col("_g") == 1, F.lit(TOTAL_DISTRICT)).otherwise(F.col("district"))
    per_target = F.array(
        F.struct(F.lit("Total").alias("target"),
                 *[(F.col(f"{m}_multi") + F.col(f"{m}_single")).alias(m) for m in measures]),
        F.struct(F.lit("Multi").alias("target"), *[F.col(f"{m}_multi").alias(m) for m in measures]),
        F.struct(F.lit("Single").alias("target"), *[F.col(f"{m}_single").alias(m) for m in measures]))
    return cube.select(district.alias("district"), "period", F.inline(per_target))


def rate_driver(parsed: DataFrame) -> DataFrame:
    """(period, rate): first non-missing rate per month in sheet order, then forward and backward fill.

    One row per month of the whole sheet, so the ordered windows run over a
    month-sized table.
    """
    per_month = (parsed.where(F.col("period").isNotNull()).groupBy("period")
                 .agg(F.min_by(F.col("mortgage_5y_rate"),
                               F.when(F.col("mortgage_5y_rate").isNotNull(), F.col("sheet_row")))
                      .alias("_r")))
    fwd = Window.orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    bwd = Window.orderBy("period").rowsBetween(0, Window.unboundedFollowing)
    filled = per_month.withColumn("_f", F.last("_r", ignorenulls=True).over(fwd))
    return filled.select("period", F.coalesce("_f", F.first("_r", ignorenulls=True).over(bwd))
                         .alias("rate")).orderBy("period")


def smooth_series(panel: DataFrame, window: int = 3, extra: tuple[str, ...] = ()) -> DataFrame:
    """Dense monthly series per (district, target) with trailing means ``y`` and ``uc``.

    Measures in ``extra`` are treated alike and keep their names.

    Each district's months run from its first to its last month; absent
    months are 0 before smoothing.
    """
    spans = panel.groupBy("district").agg(F.min("period").alias("_lo"), F.max("period").alias("_hi"))
    months = spans.select("district", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month")))
                          .alias("period"))
    targets = F.explode(F.array(*[F.lit(t) for t in TARGETS])).alias("target")
    dense = (months.select("district", "period", targets)
             .join(panel, ["district", "period", "target"], "left")
             .select("district", "target", "period",
                     *[F.coalesce(m, F.lit(0.0)).alias(m) for m in (*MEASURES, *extra)]))
    trail = _series_w().rowsBetween(-(window - 1), 0)
    return dense.select("district", "target", "period",
                        F.avg("completions").over(trail).alias("y"),
                        F.avg("under_construction").over(trail).alias("uc"),
                        *[F.avg(m).over(trail).alias(m) for m in extra])


def intermittent_flags(panel: DataFrame, share: float = 0.30) -> DataFrame:
    """Series whose raw (pre-densify) months are at least ``share`` zero completions."""
    return (panel.groupBy(*SERIES)
            .agg(F.avg((F.col("completions") == 0).cast("double")).alias("zero_share"))
            .withColumn("intermittent", F.col("zero_share") >= share))


def _level(col: str, span: int = 12, min_periods: int = 6) -> Column:
    prev = _series_w().rowsBetween(-span, -1)
    return F.when(F.count(col).over(prev) >= min_periods, F.avg(col).over(prev))


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den))


def level_features(smooth: DataFrame, rates: DataFrame) -> DataFrame:
    """Level-scaled target and the eight model features per series month.

    The rate driver is month-sized and joins by month; it is carried forward
    within each series before the 6- and 18-month lags are taken.
    """
    with_rate = smooth.join(rates, "period", "left")
    carried = F.last("rate", ignorenulls=True).over(_series_w().rowsBetween(Window.unboundedPreceding, 0))
    base = (with_rate.withColumn("rate", carried)
            .withColumn("lvl_y", _level("y")).withColumn("lvl_uc", _level("uc"))
            .withColumn("ys", _ratio("y", "lvl_y")).withColumn("ucs", _ratio("uc", "lvl_uc")))
    m = F.month("period").cast("double")
    d12 = F.lag("rate", 6).over(_series_w()) - F.lag("rate", 18).over(_series_w())
    feats = base.select(
        "district", "target", "period", "y", "uc", "rate", "lvl_y", "ys",
        F.lag("ys", 1).over(_series_w()).alias("ys_lag1"),
        F.lag("ys", 3).over(_series_w()).alias("ys_lag3"),
        F.lag("ys", 6).over(_series_w()).alias("ys_lag6"),
        F.lag("ucs", 6).over(_series_w()).alias("ucs_lag6"),
        F.lag("ucs", 12).over(_series_w()).alias("ucs_lag12"),
        F.sin(2 * math.pi * m / 12).alias("month_sin"),
        F.cos(2 * math.pi * m / 12).alias("month_cos"),
        F.coalesce(d12, F.lit(0.0)).alias("rate_d12"))
    complete = F.col("ys").isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return feats.withColumn("complete", complete)


def at_origins(df: DataFrame, origins: list, name: str = "origin") -> DataFrame:
    """Copy each row once per origin on or after its month (a bounded, parameter-sized fan-out)."""
    arr = F.array(*[F.lit(o) for o in origins])
    return df.withColumn(name, F.explode(F.filter(arr, lambda o: o >= F.col("period"))))


def latest_at(rows: DataFrame, value: Column, origins: list) -> DataFrame:
    """(district, target, origin, value): ``value`` in each series' last month up to every origin."""
    last = F.array(*[F.struct(F.lit(o).alias("origin"), F.max_by(value, F.when(F.col("period") <= F.lit(o), F.col("period"))).alias("value"))
                     for o in origins])
    return rows.groupBy(*SERIES).agg(last.alias("_at")).select(*SERIES, F.inline("_at")).where(F.col("value").isNotNull())


def series_scale(smooth: DataFrame, origins: list) -> DataFrame:
    """(district, target, origin, scale): max(mean of last 12 y, 0.5 * mean y, 1) over y up to origin.

    Both means are kept running along each series and read at the origins.
    """
    so_far = F.avg("y").over(_series_w().rowsBetween(Window.unboundedPreceding, 0))
    recent = F.avg("y").over(_series_w().rowsBetween(-11, 0))
    rows = smooth.select(*SERIES, "period", F.greatest(recent, 0.5 * so_far, F.lit(1.0)).alias("_scale"))
    return latest_at(rows, F.col("_scale"), origins).withColumnRenamed("value", "scale")


def seasonal_naive(smooth: DataFrame, origins: list, horizon: int = 12) -> DataFrame:
    """(district, target, origin, horizon, period, naive) repeating the last 12 values up to origin.

    With fewer than 12 values the last value repeats.
    """
    tail = F.collect_list("y").over(_series_w().rowsBetween(-11, 0))
    rows = latest_at(smooth.select(*SERIES, "period", tail.alias("_tail")), F.col("_tail"), origins)
    hs = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    k = F.when(F.size("value") >= 12, (F.col("horizon") - 1) % 12 + 1).otherwise(F.lit(-1))
    return (rows.select(*SERIES, "origin", "value", hs)
            .select(*SERIES, "origin", F.col("horizon").cast("int").alias("horizon"),
                    F.add_months("origin", F.col("horizon")).alias("period"),
                    F.element_at("value", k.cast("int")).alias("naive")))


def conversion_ratio(smooth: DataFrame, ahead: int = 18) -> DataFrame:
    """Median ratio of the next ``ahead`` months of y to uc, over months with uc > 0 and a full window."""
    fwd = _series_w().rowsBetween(1, ahead)
    ratios = (smooth.withColumn("_sum", F.sum("y").over(fwd)).withColumn("_cnt", F.count("y").over(fwd))
              .where((F.col("_cnt") == ahead) & (F.col("uc") > 0))
              .withColumn("_r", F.col("_sum") / F.col("uc")))
    series = smooth.select(*SERIES).distinct()
    stats = ratios.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("ratios"),
                                        F.median("_r").alias("conversion_ratio"))
    return (series.join(stats, SERIES, "left")
            .select(*SERIES, F.coalesce("ratios", F.lit(0)).cast("long").alias("ratios"),
                    F.col("conversion_ratio").cast("double")))


def series_gaps(panel: DataFrame) -> DataFrame:
    """Per series: months present in the sheet, months spanned, and months the sheet skips."""
    span = F.months_between(F.max("period"), F.min("period")).cast("int") + 1
    return (panel.groupBy(*SERIES)
            .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                 F.count(F.lit(1)).alias("months_present"), span.alias("months_spanned"))
            .withColumn("missing_months", F.col("months_spanned") - F.col("months_present")))


def monthly_permits(parsed: DataFrame) -> DataFrame:
    """(period, permits): the first non-missing permit count per month in sheet order."""
    return (parsed.where(F.col("period").isNotNull() & F.col("permits").isNotNull())
            .groupBy("period").agg(F.min_by("permits", "sheet_row").alias("permits")))


def lead_correlations(series: DataFrame, permits: DataFrame, months: int = 24) -> DataFrame:
    """How closely completions follow earlier starts, construction stock and permits, per lead.

    ``series`` has one row per district and month with ``y``, ``uc`` and ``starts``. Its months are
    consecutive, so a lead is a row offset. Permits also exist outside a district's own months, so
    they are looked up by month: each month gets a map from lead to the count that long before.
    A correlation is null where a side does not vary.
    """
    order = Window.partitionBy("district").orderBy("period")
    leads = range(1, months + 1)
    earlier = (permits.select("permits", "period", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("k"))
               .groupBy(F.add_months("period", F.col("k")).alias("period"))
               .agg(F.map_from_entries(F.collect_list(F.struct("k", "permits"))).alias("_permits")))
    values = F.array(
        F.struct(F.lit("starts").alias("indicator"), F.col("_starts").alias("values")),
        F.struct(F.lit("under_construction").alias("indicator"), F.col("_uc").alias("values")),
        F.struct(F.lit("permits").alias("indicator"),
                 F.array(*[F.try_element_at("_permits", F.lit(k)) for k in leads]).alias("values")))
    pairs = (series.select("district", "period", "y",
                           *[F.array(*[F.lag(c, k).over(order) for k in leads]).alias(f"_{c}") for c in ("starts", "uc")])
             .join(earlier, "period", "left")
             .select("district", "y", F.inline(values))
             .select("district", "indicator", "y", F.posexplode("values").alias("_pos", "x")))
    y = F.when(F.col("x").isNotNull(), F.col("y"))
    varies = (F.min("x") < F.max("x")) & (F.min(y) < F.max(y))
    spread = F.stddev_pop("x") * F.stddev_pop(y)
    return (pairs.groupBy("district", "indicator", (F.col("_pos") + 1).alias("lead_months"))
            .agg(F.count("x").alias("months"),
                 F.when(varies, F.try_divide(F.covar_pop("x", y), spread)).alias("correlation")))
