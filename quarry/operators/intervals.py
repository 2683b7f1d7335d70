"""Prediction intervals from backtest residuals: robust scales, conformal quantiles, bands.

Quantiles are exact order statistics. Pooled calibration groups span every
regular series, so ranks come from ``global_row_number`` instead of one window
task per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.panel import SERIES
from quarry.operators.ranking import global_row_number

# Central bands and their (lower, upper) probabilities.
BANDS = {"95": (0.025, 0.975), "80": (0.10, 0.90), "50": (0.25, 0.75)}
S_FLOOR, S_DEFAULT, MAD_FACTOR = 0.05, 0.3, 1.4826
METHOD_EMPIRICAL, METHOD_CONFORMAL = "Empirical", "Conformal"


def horizon_bucket(h: Column) -> Column:
    return F.when(h <= 3, "h1_3").when(h <= 6, "h4_6").otherwise("h7_12")


def residual_scale(backtest: DataFrame, cutoff) -> DataFrame:
    """s = max(1.4826 * MAD, 0.05) per series over residuals dated up to ``cutoff``.

    Groups are one series' backtest rows (bounded by origins x horizons), so
    the exact medians stay small.
    """
    rows = backtest.where((F.col("period") <= F.lit(cutoff)) & F.col("resid").isNotNull())
    med = rows.groupBy(*SERIES).agg(F.median("resid").alias("_med"))
    mad = (rows.join(med, SERIES).groupBy(*SERIES)
           .agg(F.median(F.abs(F.col("resid") - F.col("_med"))).alias("_mad")))
    return mad.select(*SERIES, F.greatest(MAD_FACTOR * F.col("_mad"), F.lit(S_FLOOR)).alias("s"))


def _rank_for(n: Column, p: Column) -> Column:
    """1-based order-statistic rank for probability ``p``; (n+1)p is formed in double precision."""
    pos = (n + 1).cast("double") * p
    return F.when(p >= 0.5, F.least(F.ceil(pos), n)).otherwise(F.greatest(F.floor(pos), F.lit(1)))


def order_statistics(df: DataFrame, groups: list[str], value: str, bands=BANDS) -> DataFrame:
    """(groups, band, n, q_lo, q_hi) with the conformal order-statistic rule, no interpolation.

    The k-th smallest value (1-based) is k = min(ceil((n+1)p), n) for p >= 0.5,
    else max(floor((n+1)p), 1).
    """
    vals = df.where(F.col(value).isNotNull()).select(*groups, value)
    ranked = global_row_number(vals, [*[F.asc(g) for g in groups], F.asc(value)], name="_rn")
    stats = ranked.groupBy(*groups).agg(F.min("_rn").alias("_first"), F.count(F.lit(1)).alias("n"))
    band_rows = F.array(*[F.struct(F.lit(b).alias("band"), F.lit(lo).alias("_plo"), F.lit(hi).alias("_phi"))
                          for b, (lo, hi) in bands.items()])
    per_band = stats.select(*groups, "_first", "n", F.inline(band_rows))
    n = F.col("n")
    wanted = per_band.select(*groups, "band", "n",
                             (F.col("_first") + _rank_for(n, F.col("_plo")) - 1).alias("_lo_rn"),
                             (F.col("_first") + _rank_for(n, F.col("_phi")) - 1).alias("_hi_rn"))
    pick = ranked.select("_rn", value)
    lo = pick.select(F.col("_rn").alias("_lo_rn"), F.col(value).alias("q_lo"))
    hi = pick.select(F.col("_rn").alias("_hi_rn"), F.col(value).alias("q_hi"))
    return (wanted.join(lo, "_lo_rn").join(hi, "_hi_rn")
            .select(*groups, "band", F.col("n").cast("long").alias("n"), "q_lo", "q_hi"))


def calibration_rows(backtest: DataFrame, scales: DataFrame, flags: DataFrame, cutoff) -> DataFrame:
    """Regular-series residuals of the ``cutoff`` origin with their bucket, series scale and z."""
    regular = flags.where(~F.col("intermittent")).select(*SERIES)
    rows = (backtest.where(F.col("origin") == F.lit(cutoff))
            .join(regular, SERIES, "left_semi")
            .join(scales, SERIES, "left"))
    return rows.select(*SERIES, "horizon", horizon_bucket(F.col("horizon")).alias("bucket"), "resid", "s",
                       (F.col("resid") / F.col("s")).alias("z"))


def conformal_calibration(backtest: DataFrame, scales: DataFrame, flags: DataFrame, cutoff) -> DataFrame:
    """Pooled bucket quantiles of z for regular series; per-series residual quantiles otherwise."""
    pooled = order_statistics(calibration_rows(backtest, scales, flags, cutoff), ["bucket"], "z")
    burst = flags.where(F.col("intermittent")).select(*SERIES)
    own = order_statistics(backtest.join(burst, SERIES, "left_semi"), SERIES, "resid")
    none = F.lit(None).cast("string")
    return (pooled.select(F.lit("pooled").alias("kind"), none.alias("district"), none.alias("target"),
                          "bucket", "band", "n", "q_lo", "q_hi")
            .unionByName(own.select(F.lit("series").alias("kind"), "district", "target",
                                    none.alias("bucket"), "band", "n", "q_lo", "q_hi")))


def interval_coverage(backtest: DataFrame, scales: DataFrame, flags: DataFrame, calibration: DataFrame,
                      cutoff) -> DataFrame:
    """Share of regular calibration residuals with q_lo*s <= resid <= q_hi*s, per band (in-sample)."""
    rows = calibration_rows(backtest, scales, flags, cutoff).where(F.col("z").isNotNull())
    q = calibration.where(F.col("kind") == "pooled").select("bucket", "band", "q_lo", "q_hi")
    hit = ((F.col("q_lo") * F.col("s") <= F.col("resid")) & (F.col("resid") <= F.col("q_hi") * F.col("s")))
    return (rows.join(q, "bucket").groupBy("band")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(hit.cast("long")).alias("hits"))
            .withColumn("coverage", F.col("hits") / F.col("rows")).orderBy("band"))


def recent_peak(smooth: DataFrame, months: int = 36) -> DataFrame:
    """Largest y of each series over its last ``months`` months."""
    last = F.max("period").over(Window.partitionBy(*SERIES))
    return (smooth.withColumn("_last", last).where(F.col("period") > F.add_months("_last", -months))
            .groupBy(*SERIES).agg(F.max("y").alias("_peak")))


def _floor0(x: Column) -> Column:
    return F.when(x.isNotNull(), F.greatest(x, F.lit(0.0)))


def prediction_intervals(forecast: DataFrame, calibration: DataFrame, scales: DataFrame, flags: DataFrame,
                         scale: DataFrame, smooth: DataFrame) -> DataFrame:
    """Lower and upper bounds per forecast month and band.

    Intermittent series use their own residual quantiles; the others the pooled
    bucket quantiles times their robust scale. Widths grow with sqrt(h) beyond
    a year (capped at 1.6x), and upper bounds are capped at three times the
    recent peak or scale.
    """
    h = F.col("horizon")
    g = F.when(h <= 12, F.lit(1.0)).otherwise(F.least(F.sqrt(h / 9.5), F.lit(1.6)))
    peak = recent_peak(smooth)
    rows = (forecast.select(*SERIES, "horizon", "forecast")
            .withColumn("bucket", horizon_bucket(F.least(h, F.lit(12))))
            .withColumn("_g", g)
            .join(flags.select(*SERIES, "intermittent"), SERIES, "left")
            .join(scale.select(*SERIES, "scale"), SERIES, "left")
            .join(scales, SERIES, "left")
            .join(peak, SERIES, "left")
            .withColumn("intermittent", F.coalesce("intermittent", F.lit(False))))
    bands = F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("band")
    rows = rows.select("*", bands)
    pooled = calibration.where(F.col("kind") == "pooled").select(
        "bucket", "band", F.col("q_lo").alias("_plo"), F.col("q_hi").alias("_phi"))
    own = calibration.where(F.col("kind") == "series").select(
        *SERIES, "band", F.col("q_lo").alias("_olo"), F.col("q_hi").alias("_ohi"))
    rows = rows.join(pooled, ["bucket", "band"], "left").join(own, [*SERIES, "band"], "left")
    burst = F.col("intermittent")
    q_lo = F.when(burst, F.col("_olo")).otherwise(F.col("_plo"))
    q_hi = F.when(burst, F.col("_ohi")).otherwise(F.col("_phi"))
    s = F.when(burst, F.lit(1.0)).otherwise(F.coalesce(F.col("s"), F.lit(S_DEFAULT)))
    width = s * F.col("scale") * F.col("_g")
    f = F.col("forecast")
    cap = 3 * F.greatest(F.col("_peak"), F.col("scale"))
    upper = _floor0(f + q_hi * width)
    return rows.select(
        *SERIES, F.col("horizon").cast("int").alias("horizon"), "band",
        _floor0(f + q_lo * width).alias("lower"),
        F.when(upper.isNotNull(), F.least(upper, F.greatest(cap, f))).alias("upper"),
        F.when(burst, METHOD_EMPIRICAL).otherwise(METHOD_CONFORMAL).alias("method"))
