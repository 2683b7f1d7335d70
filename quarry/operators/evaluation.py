"""Backtest evaluation: residuals at rolling origins, holdout accuracy, diagnostics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.panel import SERIES

MODEL_LABEL = "Pooled Ridge"


def _next_month(d):
    from quarry.operators.forecast import add_months

    return add_months(d, 1)


def backtest_rows(forecasts: DataFrame, smooth: DataFrame, naive: DataFrame, scale: DataFrame) -> DataFrame:
    """Forecast, actual, seasonal-naive and scaled residual for every forecast month with data."""
    actual = smooth.select(*SERIES, "period", F.col("y").alias("actual"))
    rows = (forecasts.join(actual, [*SERIES, "period"])
            .join(naive.select(*SERIES, "origin", "horizon", "naive"), [*SERIES, "origin", "horizon"], "left")
            .join(scale, [*SERIES, "origin"], "left"))
    return rows.select(*SERIES, "origin", "period", "horizon", "actual", "forecast", "naive",
                       ((F.col("actual") - F.col("forecast")) / F.col("scale")).alias("resid"))


def holdout_table(backtest: DataFrame, cutoff) -> DataFrame:
    return (backtest.where(F.col("origin") == F.lit(cutoff))
            .select(*SERIES, "period", F.bround("actual", 1).alias("actual"),
                    F.bround("forecast", 1).alias("model_forecast"),
                    F.bround("naive", 1).alias("naive_forecast")))


def _wape(err: Column, actual: Column) -> Column:
    den = F.sum(F.abs(actual))
    return F.when(den != 0, F.sum(F.abs(err)) / den)


def forecast_metrics(backtest: DataFrame, smooth: DataFrame, cutoff) -> DataFrame:
    """Per series holdout WAPE (model and naive), MASE and R-squared against naive, unrounded."""
    hold = backtest.where(F.col("origin") == F.lit(cutoff))
    a, f, nv = F.col("actual"), F.col("forecast"), F.col("naive")
    acc = hold.groupBy(*SERIES).agg(
        _wape(a - f, a).alias("model_wape"), _wape(a - nv, a).alias("naive_wape"),
        F.avg(F.abs(a - f)).alias("_mae"),
        F.sum((a - f) * (a - f)).alias("_sse"), F.sum((a - nv) * (a - nv)).alias("_sse_n"))
    w = Window.partitionBy(*SERIES).orderBy("period")
    seasonal = (smooth.where(F.col("period") <= F.lit(cutoff))
                .withColumn("_d", F.abs(F.col("y") - F.lag("y", 12).over(w)))
                .groupBy(*SERIES).agg(F.avg("_d").alias("_scale")))
    return (acc.join(seasonal, SERIES, "left")
            .select(*SERIES, "model_wape", "naive_wape",
                    F.when(F.col("_scale") != 0, F.col("_mae") / F.col("_scale")).alias("mase"),
                    (1 - F.col("_sse") / F.greatest(F.col("_sse_n"), F.lit(1e-9))).alias("r2_vs_naive")))


def backtest_summary(holdout: DataFrame) -> DataFrame:
    a, m, nv = F.col("actual"), F.col("model_forecast"), F.col("naive_forecast")
    den = F.greatest(F.sum(F.abs(a)), F.lit(1e-9))
    agg = holdout.groupBy(*SERIES).agg(
        F.sum(a).alias("actual_total"), F.sum(m).alias("model_total"), F.sum(nv).alias("naive_total"),
        F.bround(F.sum(F.abs(a - m)) / den, 3).alias("model_wape"),
        F.bround(F.sum(F.abs(a - nv)) / den, 3).alias("naive_wape"))
    return agg.withColumn("winner", F.when(F.col("model_wape") < F.col("naive_wape"), "Model")
                          .otherwise("Naive"))


def pooled_wape(holdout: DataFrame) -> DataFrame:
    a = F.col("actual")
    return holdout.agg(F.count(F.lit(1)).alias("rows"),
                       _wape(a - F.col("model_forecast"), a).alias("model_wape"),
                       _wape(a - F.col("naive_forecast"), a).alias("naive_wape"))


def diagnostics(metrics: DataFrame, flags: DataFrame, top: DataFrame, label: str = MODEL_LABEL) -> DataFrame:
    m, nv = F.col("model_wape"), F.col("naive_wape")
    beats = F.coalesce(m < nv, F.lit(False))
    skill = F.bround(100 * (1 - F.try_divide(m, F.nullif(nv, F.lit(0.0)))), 1)
    return (metrics.join(flags.select(*SERIES, "intermittent"), SERIES, "left")
            .join(top, "target", "left")
            .select(*SERIES, F.lit(label).alias("winning_model"), "model_wape", "naive_wape",
                    skill.alias("skill_vs_naive_pct"), "mase", "r2_vs_naive", beats.alias("beats_naive"),
                    F.coalesce("intermittent", F.lit(False)).alias("intermittent"), "top_features"))


def run_summary(smooth: DataFrame, diag: DataFrame, pooled: DataFrame, coverage: DataFrame, cutoff,
                label: str = MODEL_LABEL) -> DataFrame:
    """(item, value) text rows describing the run."""
    spark = smooth.sparkSession
    items = [
        spark.createDataFrame([("Model", label)], "item string, value string"),
        smooth.agg(F.format_string("%s to %s, %d series", F.date_format(F.min("period"), "yyyy-MM"),
                                   F.date_format(F.max("period"), "yyyy-MM"),
                                   F.countDistinct(*SERIES)).alias("value"))
        .select(F.lit("Data range").alias("item"), "value"),
        spark.createDataFrame([("Holdout start", f"{_next_month(cutoff):%Y-%m}")], "item string, value string"),
        pooled.select(F.lit("Headline WAPE").alias("item"),
                      F.format_string("model %.1f%% vs seasonal naive %.1f%% over %d holdout rows",
                                      100 * F.col("model_wape"), 100 * F.col("naive_wape"), "rows")
                      .alias("value")),
        diag.agg(F.format_string("%d of %d", F.sum(F.col("beats_naive").cast("int")), F.count(F.lit(1)))
                 .alias("value")).select(F.lit("Series beating naive").alias("item"), "value"),
        coverage.select(F.concat(F.lit("Coverage of "), F.col("band"), F.lit("% band")).alias("item"),
                        F.format_string("%.1f%% of %d calibration residuals", 100 * F.col("coverage"),
                                        "rows").alias("value")),
    ]
    return reduce(lambda x, y: x.unionByName(y), items)
