"""Making the forecasts of a hierarchy add up with the smallest changes.

In every month, dwelling types must sum to their district and districts to the province, and no
value may be negative. Changes are weighed by each series' scale. The districts of a month depend
on each other only through the two provincial sums. With a price on each of those, every district
has its own small problem with a closed solution, and the right prices make the districts' sums
equal those that the province would choose. Newton's method finds them: each step is one aggregate
over all districts that returns a row per month.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.panel import TOTAL_DISTRICT
from quarry.session import stored

STEPS = 100
EXACT = 1e-7  # how far sums may be off, relative to their size

PARTS = ("Multi", "Single")


def _solved() -> tuple[Column, Column, Column, Column, Column]:
    """Multi and Single of one district at prices ``p`` and ``q``, and how they react to the prices.

    Minimises wm (M - m)^2 + ws (S - s)^2 + wt (M + S - t)^2 - p M - q S over M, S >= 0.
    """
    c = F.col
    a, b, d = c("w_Multi") + c("w_Total"), c("w_Total"), c("w_Single") + c("w_Total")
    u = c("w_Multi") * c("f_Multi") + b * c("f_Total") + c("p") / 2
    v = c("w_Single") * c("f_Single") + b * c("f_Total") + c("q") / 2
    det = a * d - b * b
    multi, single = (d * u - b * v) / det, (a * v - b * u) / det
    only_single, only_multi = F.greatest(v / d, F.lit(0.0)), F.greatest(u / a, F.lit(0.0))
    inside = (multi >= 0) & (single >= 0)
    no_multi = b * only_single >= u  # more Multi would not pay
    pick = lambda both, without, rest: F.when(inside, both).when(no_multi, without).otherwise(rest)
    zero = F.lit(0.0)
    return (pick(multi, zero, only_multi), pick(single, only_single, zero),
            pick(d / det / 2, zero, F.when(u > 0, 1 / a / 2).otherwise(zero)), pick(-b / det / 2, zero, zero),
            pick(a / det / 2, F.when(v > 0, 1 / d / 2).otherwise(zero), zero))


def reconcile(forecast: DataFrame, scale: DataFrame) -> DataFrame:
    """(district, target, period, forecast, reconciled) for every row of ``forecast``.

    ``forecast`` has Multi, Single and Total of every district and of all districts together, and
    ``scale`` (district, target, scale) covers all of them.
    """
    rows = stored(forecast.select("district", "target", "period", "forecast").join(scale, ["district", "target"]), "to_reconcile")
    spark = rows.sparkSession
    of = lambda target, value: F.max(F.when(F.col("target") == target, value))
    wide = rows.groupBy("district", "period").agg(*[x for t in (*PARTS, "Total") for x in (
        of(t, F.col("forecast")).alias(f"f_{t}"), of(t, 1 / (F.col("scale") * F.col("scale"))).alias(f"w_{t}"))])
    wide = stored(wide, "to_reconcile_by_month")
    is_total = F.col("district") == TOTAL_DISTRICT
    whole = wide.where(is_total).orderBy("period").collect()  # a row per month
    months = [r.period for r in whole]
    weights = {t: np.array([r[f"w_{t}"] for r in whole]) for t in (*PARTS, "Total")}
    given = np.stack([weights[t] * [r[f"f_{t}"] for r in whole] + weights["Total"] * [r.f_Total for r in whole] for t in PARTS], axis=1)
    bend = np.array([[[m + t, t], [t, s + t]] for m, s, t in zip(weights["Multi"], weights["Single"], weights["Total"])])
    wished = lambda prices: _solve(bend, given - prices / 2)  # sums that the province would choose

    districts = wide.where(~is_total)
    prices, step, last = np.zeros((len(months), 2)), np.zeros((len(months), 2)), np.full(len(months), np.inf)

    def at_prices() -> DataFrame:
        table = spark.createDataFrame([(m, float(p), float(q)) for m, (p, q) in zip(months, prices)], "period date, p double, q double")
        names = ("Multi", "Single", "_mm", "_ms", "_ss")
        return districts.join(F.broadcast(table), "period").select("district", "period", *[x.alias(n) for x, n in zip(_solved(), names)])

    for _ in range(STEPS if months else 0):
        sums = {r.period: r[1:] for r in at_prices().groupBy("period").agg(*[F.sum(n) for n in ("Multi", "Single", "_mm", "_ms", "_ss")]).collect()}
        found = np.array([sums.get(m, (0.0,) * 5) for m in months])
        off = found[:, :2] - wished(prices)
        error = np.abs(off).max(axis=1) / np.maximum(1, np.abs(found[:, :2]).max(axis=1))
        if error.max() <= EXACT:
            break
        worse = error > last  # a full step went too far: take half of it back
        slope = found[:, [2, 3, 3, 4]].reshape(-1, 2, 2) + _inverse(bend) / 2
        step = np.where(worse[:, None], step / 2, -_solve(slope, off))
        prices = np.where(worse[:, None], prices - step, prices + step)
        last = np.where(worse, last, error)
    else:
        if months:
            raise ArithmeticError("forecasts could not be reconciled")

    solved = stored(at_prices().select("district", "period", *PARTS), "reconciled")
    total = solved.groupBy("period").agg(*[F.sum(t).alias(t) for t in PARTS]).select(F.lit(TOTAL_DISTRICT).alias("district"), "period", *PARTS)
    both = solved.unionByName(total)
    values = reduce(DataFrame.unionByName, [both.select("district", "period", F.lit(t).alias("target"), x.alias("reconciled"))
                                            for t, x in (("Multi", F.col("Multi")), ("Single", F.col("Single")), ("Total", F.col("Multi") + F.col("Single")))])
    return rows.join(values, ["district", "target", "period"]).select("district", "target", "period", "forecast", "reconciled")


def _inverse(m: np.ndarray) -> np.ndarray:
    """Inverses of a stack of 2 x 2 matrices."""
    det = m[:, 0, 0] * m[:, 1, 1] - m[:, 0, 1] * m[:, 1, 0]
    return np.stack([m[:, 1, 1], -m[:, 0, 1], -m[:, 1, 0], m[:, 0, 0]], axis=1).reshape(-1, 2, 2) / det[:, None, None]


def _solve(m: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_inverse(m) * right[:, None, :]).sum(axis=2)
