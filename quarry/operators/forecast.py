"""Pooled ridge models and the damped recursive forecast.

Ridge fits are computed from grouped moment sums: one aggregate over the
feature frame yields, per (target, cutoff), the count and the sums of x, y,
x x' and x y (54 numbers), shared by every penalty. Only those moments reach
the driver, where each model is one 8x8 solve. Many cutoffs are fitted in the
same pass by fanning each row out to the cutoffs on or after its month.

The recursive forecast runs over a matrix of many series at once, with at most
the last four years of each, and feeds every prediction back into the lags and
level of the next month.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.panel import FEATURES, SERIES, at_origins

ALPHAS = (0.3, 1.0, 3.0, 10.0, 30.0)
DAMPING = 0.97
BIAS_ROWS, BIAS_MIN_ROWS, BIAS_CLIP = 6, 3, 0.2
LEVEL_FLOOR = 1e-6
HISTORY_MONTHS = 48  # longest look-back of a forecast step is 24 months
INTERCEPT = "(intercept)"


def add_months(d: date, k: int) -> date:
    m = d.year * 12 + d.month - 1 + k
    return date(m // 12, m % 12 + 1, 1)


# --------------------------------------------------------------- ridge fits

def ridge_moments(frame: DataFrame, cutoffs: list[date]) -> dict[tuple[str, date], dict]:
    """Moment sums of complete rows with period <= cutoff, per (target, cutoff).

    Rows are first summed per (target, month), which combines map-side into a
    months-sized table; each cutoff then adds up the months on or before it.
    """
    k = len(FEATURES)
    x = [F.col(f) for f in FEATURES]
    terms = {"n": F.lit(1.0), "sy": F.col("ys")}
    terms.update({f"sx{i}": x[i] for i in range(k)})
    terms.update({f"sxy{i}": x[i] * F.col("ys") for i in range(k)})
    terms.update({f"sxx{i}_{j}": x[i] * x[j] for i in range(k) for j in range(i, k)})
    monthly = (frame.where(F.col("complete")).groupBy("target", "period")
               .agg(*[F.sum(e).alias(name) for name, e in terms.items()]))
    per_cutoff = at_origins(monthly, cutoffs, name="cutoff").groupBy("target", "cutoff").agg(
        *[F.sum(name).alias(name) for name in terms])
    out = {}
    for r in per_cutoff.collect():
        sxx = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                sxx[i, j] = sxx[j, i] = r[f"sxx{i}_{j}"]
        out[(r["target"], r["cutoff"])] = {
            "n": int(round(r["n"])), "sy": float(r["sy"]),
            "sx": np.array([r[f"sx{i}"] for i in range(k)], dtype=float),
            "sxy": np.array([r[f"sxy{i}"] for i in range(k)], dtype=float), "sxx": sxx}
    return out


def solve_ridge(m: dict | None, alpha: float) -> tuple[float, np.ndarray]:
    """Minimiser of sum (y - b - w.x)^2 + alpha |w|^2 with b unpenalised, from moment sums.

    Centring removes the intercept: (Sxx_c + alpha I) w = Sxy_c, b = mean(y) - mean(x).w.
    With no rows the model predicts a flat level ratio of 1.
    """
    k = len(FEATURES)
    if not m or m["n"] == 0:
        return 1.0, np.zeros(k)
    n = m["n"]
    mx, my = m["sx"] / n, m["sy"] / n
    sxx_c = m["sxx"] - n * np.outer(mx, mx)
    sxy_c = m["sxy"] - n * mx * my
    w = np.linalg.solve(sxx_c + alpha * np.eye(k), sxy_c)
    return float(my - mx @ w), w


@dataclass
class Models:
    """Fitted coefficients per (target, cutoff)."""

    coef: dict[tuple[str, date], tuple[float, np.ndarray]]
    alpha: dict[str, float]

    def table(self, spark: SparkSession) -> DataFrame:
        rows = [(t, c, float(b), [float(v) for v in w], float(self.alpha.get(t, 1.0)))
                for (t, c), (b, w) in self.coef.items()]
        return spark.createDataFrame(rows, "target string, cutoff date, b double, w array<double>, "
                                           "alpha double")


def fit_models(frame: DataFrame, cutoffs: list[date], alpha: dict[str, float],
               targets: list[str], moments: dict | None = None) -> Models:
    if moments is None:
        moments = ridge_moments(frame, cutoffs)
    coef = {(t, c): solve_ridge(moments.get((t, c)), alpha.get(t, 1.0)) for t in targets for c in cutoffs}
    return Models(coef, alpha)


def prediction(w_col: str = "w", b_col: str = "b"):
    return F.col(b_col) + sum(F.element_at(F.col(w_col), i + 1) * F.col(f)
                              for i, f in enumerate(FEATURES))


def select_alpha(frame: DataFrame, cutoff: date, targets: list[str], grid=ALPHAS,
                 window: int = 6, moments: dict | None = None) -> DataFrame:
    """(target, alpha, score): the penalty with the lowest mean per-series one-step MAE.

    Fits on complete rows up to ``cutoff - window`` months and scores the
    complete rows of the following ``window`` months up to ``cutoff``. The
    smaller alpha wins a tie; with nothing to score alpha is 1.0 and score null.
    """
    spark = frame.sparkSession
    fit_to = add_months(cutoff, -window)
    if moments is None or not any(c == fit_to for _, c in moments):
        moments = ridge_moments(frame, [fit_to])
    rows = []
    for t in targets:
        for a in grid:
            b, w = solve_ridge(moments.get((t, fit_to)), a)
            rows.append((t, float(a), float(b), [float(v) for v in w]))
    coefs = spark.createDataFrame(rows, "target string, alpha double, b double, w array<double>")
    valid = frame.where(F.col("complete") & (F.col("period") > F.lit(fit_to))
                        & (F.col("period") <= F.lit(cutoff)))
    per_series = (valid.join(coefs, "target")
                  .groupBy("target", "alpha", "district")
                  .agg(F.avg(F.abs(prediction() - F.col("ys"))).alias("_mae")))
    scores = per_series.groupBy("target", "alpha").agg(F.avg("_mae").alias("score"))
    best = scores.groupBy("target").agg(F.min_by(F.struct("alpha", "score"),
                                                 F.struct("score", "alpha")).alias("_b"))
    names = spark.createDataFrame([(t,) for t in targets], "target string")
    return (names.join(best, "target", "left")
            .select("target", F.coalesce(F.col("_b.alpha"), F.lit(1.0)).alias("alpha"),
                    F.col("_b.score").alias("score")))


def coefficient_rows(models: Models, cutoff: date, spark: SparkSession) -> DataFrame:
    """(target, feature, coefficient, alpha) for the models fitted at ``cutoff``, intercept first."""
    rows = []
    for (t, c), (b, w) in sorted(models.coef.items()):
        if c != cutoff:
            continue
        a = float(models.alpha.get(t, 1.0))
        rows.append((t, INTERCEPT, float(b), a))
        rows += [(t, f, float(v), a) for f, v in zip(FEATURES, w)]
    return spark.createDataFrame(rows, "target string, feature string, coefficient double, alpha double")


def top_features(coefs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest absolute coefficients per target, ties by name, joined with ' | '."""
    feats = coefs.where(F.col("feature") != INTERCEPT)
    ranked = feats.groupBy("target").agg(
        F.sort_array(F.collect_list(F.struct(-F.abs("coefficient"), F.col("feature")))).alias("_s"))
    return ranked.select("target", F.array_join(F.transform(F.slice("_s", 1, k), lambda s: s["feature"]),
                                                " | ").alias("top_features"))


# ----------------------------------------------------------- bias and paths

def bias_correction(frame: DataFrame, models: Models, origins: list[date]) -> DataFrame:
    """(district, target, origin, rows, bias) from the last complete rows up to each origin."""
    spark = frame.sparkSession
    coefs = models.table(spark).withColumnRenamed("cutoff", "origin")
    rows = at_origins(frame.where(F.col("complete")).select(*SERIES, "period", "ys", *FEATURES), origins)
    last = Window.partitionBy(*SERIES, "origin").orderBy(F.desc("period"))
    recent = rows.withColumn("_k", F.row_number().over(last)).where(F.col("_k") <= BIAS_ROWS)
    resid = recent.join(coefs.select("target", "origin", "b", "w"), ["target", "origin"])
    agg = resid.groupBy(*SERIES, "origin").agg(F.count(F.lit(1)).cast("int").alias("rows"),
                                               F.avg(F.col("ys") - prediction()).alias("_m"))
    clipped = F.least(F.greatest(F.col("_m"), F.lit(-BIAS_CLIP)), F.lit(BIAS_CLIP))
    return agg.select(*SERIES, "origin", "rows",
                      F.when(F.col("rows") >= BIAS_MIN_ROWS, clipped).otherwise(F.lit(0.0)).alias("bias"))


def rate_paths(last_rate: float | None, horizon: int = 36, ramp: int = 6,
               shocks: dict[str, float] | None = None) -> dict[str, list[float] | None]:
    """Rate per forecast month for each scenario; the shock phases in linearly over ``ramp`` months."""
    shocks = shocks if shocks is not None else {"Baseline": 0.0, "Downside_+100bp": 100.0,
                                                "Upside_-100bp": -100.0}
    base = float("nan") if last_rate is None else float(last_rate)
    return {name: [base + bp / 100.0 * min(h / ramp, 1.0) for h in range(1, horizon + 1)]
            for name, bp in shocks.items()}


# ------------------------------------------------------- recursive forecast

def _level(values: np.ndarray, at: int, span: int = 12, min_periods: int = 6) -> np.ndarray:
    """Mean of the ``span`` months before column ``at`` of every series; NaN with fewer than ``min_periods``."""
    window = values[:, max(0, at - span):at]
    months = (~np.isnan(window)).sum(axis=1)
    return np.where(months >= min_periods, np.nansum(window, axis=1) / np.maximum(months, 1), np.nan)


def _scaled(values: np.ndarray, at: int) -> np.ndarray:
    level = _level(values, at)
    return values[:, at] / np.where(level == 0, np.nan, level)


def forecast_paths(y: np.ndarray, uc: np.ndarray, rate: np.ndarray, origin: date, b: np.ndarray, w: np.ndarray,
                   bias: np.ndarray, horizon: int, future_rates: list[float] | None = None,
                   phi: float = DAMPING) -> np.ndarray:
    """Damped recursive forecasts of many series, one row each, from their months up to ``origin``.

    Histories end in the last column; columns before a series begins are NaN, and at least 24 are
    needed. Stock and rate are held at their last values (or follow ``future_rates``); each step
    rebuilds the level and the eight features from history plus earlier predictions, with missing
    features taken as 1.0.
    """
    months = y.shape[1]
    ahead = np.full((len(y), horizon), np.nan)
    y = np.hstack([y, ahead])
    uc = np.hstack([uc, np.repeat(uc[:, -1:], horizon, axis=1)])
    coming = np.repeat(rate[:, -1:], horizon, axis=1) if future_rates is None else np.tile(future_rates[:horizon], (len(y), 1))
    rate = np.hstack([rate, coming])
    recent = y[:, months - 12:months]
    fallback = np.maximum(np.nansum(recent, axis=1) / (~np.isnan(recent)).sum(axis=1), LEVEL_FLOOR)
    for h in range(1, horizon + 1):
        i = months + h - 1
        angle = 2 * math.pi * ((origin.month - 1 + h) % 12 + 1) / 12
        x = np.stack([_scaled(y, i - 1), _scaled(y, i - 3), _scaled(y, i - 6), _scaled(uc, i - 6), _scaled(uc, i - 12),
                      np.full(len(y), math.sin(angle)), np.full(len(y), math.cos(angle)),
                      np.nan_to_num(rate[:, i - 6] - rate[:, i - 18])], axis=1)
        p = b + (np.where(np.isnan(x), 1.0, x) * w).sum(axis=1) + bias
        level = _level(y, i)
        level = np.where(level > 0, level, fallback)
        y[:, i] = np.maximum((phi ** h * p + (1 - phi ** h)) * level, 0.0)
    return y[:, months:]


FORECAST_SCHEMA = ("district string, target string, origin date, scenario string, horizon int, "
                   "period date, forecast double")


def series_bias(resid: np.ndarray, usable: np.ndarray, series: np.ndarray, count: int) -> np.ndarray:
    """Clipped mean residual of each series' last usable rows; rows come sorted by series and month."""
    seen = np.cumsum(usable)
    last = np.zeros(count, int)
    last[series] = seen  # the last row of a series is written last
    recent = usable & (last[series] - seen < BIAS_ROWS)
    rows = np.bincount(series[recent], minlength=count)
    mean = np.bincount(series[recent], resid[recent], count) / np.maximum(rows, 1)
    return np.where(rows >= BIAS_MIN_ROWS, np.clip(mean, -BIAS_CLIP, BIAS_CLIP), 0.0)


def _starts(batch: pa.RecordBatch) -> np.ndarray:
    """Where each series of a sorted batch begins."""
    codes = np.stack([batch.column(c).dictionary_encode().indices.to_numpy() for c in SERIES])
    return np.flatnonzero(np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0)))


def whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same sorted rows in batches that don't part the months of a series."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            if last := _starts(batch)[-1]:
                yield pa.concat_batches([*held, batch.slice(0, last)])
                held = []
            held.append(batch.slice(last))
    if held:
        yield pa.concat_batches(held)


def recursive_forecast(frame: DataFrame, models: Models, horizons: dict[date, int],
                       scenarios: dict[date, dict[str, list[float] | None]]) -> DataFrame:
    """Forecast every series from each origin for its horizon and scenarios.

    ``frame`` is the feature frame (history y, uc, rate, the level-scaled target
    and features). ``scenarios[origin]`` maps a scenario name to its future rate
    path, or None to hold the rate flat. Rows are dealt by series and sorted once;
    each task then forecasts all series of a batch together, month by month, for
    every origin, so history rows are shuffled once and the plan has a single exchange.
    """
    origins = sorted(horizons)
    hist = (frame.where(F.col("period") <= F.lit(origins[-1]))
            .select(*SERIES, (F.year("period") * 12 + F.month("period") - 1).alias("month"), "y", "uc", "rate",
                    F.coalesce("complete", F.lit(False)).alias("complete"), "ys", *FEATURES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_series(batches):
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            first = _starts(batch)
            series = np.repeat(np.arange(len(first)), np.diff(np.append(first, batch.num_rows)))
            names = [batch.column(c).take(pa.array(first)) for c in SERIES]
            features, complete = np.stack([column(f).astype(float) for f in FEATURES], axis=1), column("complete").astype(bool)
            for origin in origins:
                known = column("month") <= origin.year * 12 + origin.month - 1
                n = np.bincount(series[known], minlength=len(first))
                fitted = [models.coef.get((t, origin), (1.0, np.zeros(len(FEATURES)))) for t in names[1].to_pylist()]
                b, w = np.array([f[0] for f in fitted]), np.stack([f[1] for f in fitted])
                resid = column("ys").astype(float) - (b[series] + (features * w[series]).sum(axis=1))
                bias = series_bias(resid, complete & known, series, len(first))
                live = np.flatnonzero(n)
                at = (first + n)[live, None] - HISTORY_MONTHS + np.arange(HISTORY_MONTHS)
                begun = at >= first[live, None]
                y, uc, rate = (np.where(begun, column(c).astype(float)[np.maximum(at, 0)], np.nan) for c in ("y", "uc", "rate"))
                h = horizons[origin]
                periods = [add_months(origin, k) for k in range(1, h + 1)]
                for scenario, path in scenarios[origin].items():
                    found = forecast_paths(y, uc, rate, origin, b[live], w[live], bias[live], h, path)
                    rows = len(live) * h
                    yield pa.RecordBatch.from_arrays(
                        [*(x.take(pa.array(np.repeat(live, h))) for x in names), pa.array([origin] * rows, pa.date32()), pa.array([scenario] * rows, pa.string()),
                         pa.array(np.tile(np.arange(1, h + 1), len(live)), pa.int32()), pa.array(periods * len(live), pa.date32()), pa.array(found.ravel())],
                        ["district", "target", "origin", "scenario", "horizon", "period", "forecast"])

    # The recursion helpers travel with the task, so executors need no installed copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    # An explicit partition count keeps adaptive execution from coalescing this small shuffle into a few tasks.
    parts = int(hist.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return hist.repartition(parts, *SERIES).sortWithinPartitions(*SERIES, "month").mapInArrow(run, FORECAST_SCHEMA)
