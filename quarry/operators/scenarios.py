"""Scenario outputs: rate sensitivity, what-if totals, construction stock and the reporting feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.evaluation import MODEL_LABEL
from quarry.operators.panel import SERIES, TOTAL_DISTRICT

SCENARIOS = BASELINE, DOWNSIDE, UPSIDE = "Baseline", "Downside_+100bp", "Upside_-100bp"
FEED_METHODS = {"Empirical": "Empirical (burst-reported series)",
                "Conformal": "Conformal (pooled, holdout-calibrated)"}
WHAT_IF_STEPS_BP = list(range(-200, 201, 25))


def scenario_table(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(*SERIES, "scenario", "period", F.bround("forecast", 1).alias("value"))


def rate_sensitivity(forecasts: DataFrame) -> DataFrame:
    """Relative change of district-summed forecasts for +100 bp, per target and horizon."""
    leaf = forecasts.where(F.col("district") != TOTAL_DISTRICT)
    agg = leaf.groupBy("target", "horizon", "period").agg(
        F.sum(F.when(F.col("scenario") == BASELINE, F.col("forecast"))).alias("_base"),
        F.sum(F.when(F.col("scenario") == DOWNSIDE, F.col("forecast"))).alias("_up"))
    change = F.when(F.col("_base") > 0, F.bround((F.col("_up") - F.col("_base")) / F.col("_base"), 4)) \
        .otherwise(F.lit(0.0))
    return agg.select("target", F.col("horizon").cast("int").alias("horizon"), "period",
                      change.alias("change_per_plus100bp")).orderBy("target", "horizon")


def what_if_totals(feed: DataFrame, sensitivity: DataFrame, steps_bp=WHAT_IF_STEPS_BP) -> DataFrame:
    """District totals per target and month under each rate change; history is unchanged.

    Forecast months scale by 1 + sensitivity * bp/100, the sensitivity looked up
    by target and month (0 when absent).
    """
    totals = (feed.where(F.col("district") != TOTAL_DISTRICT)
              .groupBy("target", "period", "data_type").agg(F.sum("value").alias("_v")))
    sens = sensitivity.select("target", "period", "change_per_plus100bp")
    steps = F.explode(F.array(*[F.lit(b) for b in steps_bp])).alias("rate_change_bp")
    joined = totals.join(sens, ["target", "period"], "left").select("*", steps)
    factor = F.when(F.col("data_type") == "Forecast",
                    1 + F.coalesce("change_per_plus100bp", F.lit(0.0)) * F.col("rate_change_bp") / 100.0) \
        .otherwise(F.lit(1.0))
    return joined.select("target", "period", "data_type", F.col("rate_change_bp").cast("int"),
                         (F.col("_v") * factor).alias("value"))


def stock_indicator(smooth: DataFrame, conversion: DataFrame, baseline: DataFrame, ahead: int = 18) -> DataFrame:
    """Stock, trailing flow, months of stock, conversion, implied and modelled next-``ahead`` flow."""
    last = Window.partitionBy(*SERIES).orderBy(F.desc("period"))
    recent = smooth.withColumn("_k", F.row_number().over(last)).where(F.col("_k") <= 12)
    now = recent.groupBy(*SERIES).agg(F.avg(F.when(F.col("_k") <= 3, F.col("uc"))).alias("_uc"),
                                      F.sum("y").alias("_c12"))
    model = (baseline.where(F.col("horizon") <= ahead).groupBy(*SERIES)
             .agg(F.sum("forecast").alias("_m18")))
    rows = now.join(conversion.select(*SERIES, "conversion_ratio"), SERIES, "left").join(model, SERIES, "left")
    mos = F.when(F.col("_c12") > 0, F.col("_uc") / (F.col("_c12") / 12))
    return rows.select(*SERIES, F.bround("_uc", 0).alias("uc_now"), F.bround("_c12", 0).alias("comp_12m"),
                       F.bround(mos, 1).alias("months_of_stock"),
                       F.bround("conversion_ratio", 2).alias("conversion"),
                       F.bround(F.col("conversion_ratio") * F.col("_uc"), 0).alias("implied_next_18m"),
                       F.bround("_m18", 0).alias("model_next_18m"))


FEED_COLUMNS = ["district", "target", "period", "data_type", "value", "lower_95", "upper_95", "lower_80",
                "upper_80", "lower_50", "upper_50", "winning_model", "method"]


def forecast_feed(smooth: DataFrame, baseline: DataFrame, intervals: DataFrame, label: str = MODEL_LABEL) -> DataFrame:
    """Smoothed history and the baseline forecast with six interval bounds, one row per series month."""
    none = F.lit(None).cast("double")
    hist = smooth.select(*SERIES, "period", F.lit("Historical").alias("data_type"),
                         F.bround("y", 1).alias("value"),
                         *[none.alias(c) for c in FEED_COLUMNS[5:11]],
                         F.lit(label).alias("winning_model"), F.lit(None).cast("string").alias("method"))
    bounds = intervals.groupBy(*SERIES, "horizon").agg(
        *[F.first(F.when(F.col("band") == b, F.col(side)), ignorenulls=True).alias(f"{side}_{b}")
          for b in ("95", "80", "50") for side in ("lower", "upper")],
        F.first("method").alias("_method"))
    method = F.element_at(F.create_map(*[F.lit(x) for kv in FEED_METHODS.items() for x in kv]), F.col("_method"))
    fc = (baseline.select(*SERIES, "horizon", "period", "forecast")
          .join(bounds, [*SERIES, "horizon"], "left")
          .select(*SERIES, "period", F.lit("Forecast").alias("data_type"), F.bround("forecast", 1).alias("value"),
                  *[F.bround(c, 1).alias(c) for c in FEED_COLUMNS[5:11]],
                  F.lit(label).alias("winning_model"), method.alias("method")))
    return hist.unionByName(fc).select(*FEED_COLUMNS)
