"""Forecast checks: ridge against the closed form, the recursion against a plain loop, the
order-statistic rule against sorting, and panel loading on hand-built sheet rows."""

import datetime as dt
import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import forecast as FC
from quarry.operators import intervals as PI
from quarry.operators import panel as P
from quarry.plans.housing import HousingStudy
from quarry.sources.tables import SCHEMAS


def test_ridge_matches_closed_form(spark, sf001):
    study = HousingStudy(spark, sf001)
    rows = study.features.where(F.col("complete") & (F.col("target") == "Total")).select("ys", *P.FEATURES).toPandas()
    x, y = rows[P.FEATURES].to_numpy(float), rows["ys"].to_numpy(float)
    alpha = 3.0
    xa = np.hstack([np.ones((len(y), 1)), x])
    pen = alpha * np.eye(xa.shape[1])
    pen[0, 0] = 0.0
    ref = np.linalg.solve(xa.T @ xa + pen, xa.T @ y)
    m = FC.ridge_moments(study.features, [study.end])[("Total", study.end)]
    b, w = FC.solve_ridge(m, alpha)
    assert abs(b - ref[0]) < 1e-6 and np.max(np.abs(w - ref[1:])) < 1e-6


def plain_loop(y, uc, rate, origin_month, b, w, bias, horizon, path=None):
    """Straight transcription of the forecast definition with pandas-free lists."""
    y, uc, rate = list(y), list(uc), list(rate)
    ucf, ratef = uc[-1], rate[-1]
    fallback = max(sum(y[-12:]) / len(y[-12:]), 1e-6)

    def lvl(a, j):
        win = a[max(0, j - 12):j]
        return sum(win) / len(win) if len(win) >= 6 else None

    def sc(a, j):
        if j < 0:
            return None
        level = lvl(a, j)
        return a[j] / level if level not in (None, 0) else None

    out = []
    for h in range(1, horizon + 1):
        uc.append(ucf)
        rate.append(path[h - 1] if path else ratef)
        t = len(y)
        m = (origin_month - 1 + h) % 12 + 1
        d12 = rate[t - 6] - rate[t - 18] if t >= 18 else 0.0
        feats = [sc(y, t - 1), sc(y, t - 3), sc(y, t - 6), sc(uc, t - 6), sc(uc, t - 12),
                 math.sin(2 * math.pi * m / 12), math.cos(2 * math.pi * m / 12), d12]
        feats = [1.0 if v is None else v for v in feats]
        p = b + sum(wi * xi for wi, xi in zip(w, feats)) + bias
        s = 0.97 ** h * p + (1 - 0.97 ** h)
        level = lvl(y, t)
        if level is None or level <= 0:
            level = fallback
        out.append(max(s * level, 0.0))
        y.append(out[-1])
    return out


def test_recursion_matches_plain_loop():
    rng = np.random.default_rng(7)
    w = rng.normal(0, 0.3, 8)
    sizes, shocked = (1, 5, 11, 19, 40), list(np.linspace(4, 9, 36))
    series = [[rng.uniform(lo, hi, n) for lo, hi in ((0, 50), (10, 200), (3, 6))] for n in sizes]
    series[2][0][:] = 0.0
    wide = [np.stack([np.append(np.full(48 - n, np.nan), s[k]) for n, s in zip(sizes, series)]) for k in range(3)]
    fixed = np.full(5, 0.4), np.tile(w, (5, 1)), np.full(5, 0.05)
    for path in (None, shocked):
        ours = FC.forecast_paths(*wide, dt.date(2025, 12, 1), *fixed, 36, path)
        for (y, uc, rate), got in zip(series, ours):
            assert np.allclose(got, plain_loop(y, uc, rate, 12, 0.4, w, 0.05, 36, path), rtol=1e-11, atol=1e-11)


def test_forecasts_ignore_data_after_origin(spark, sf001):
    study = HousingStudy(spark, sf001)
    origin = study.backtest_origins[0]
    fc = study.all_forecasts.where(F.col("origin") == F.lit(origin))
    hist = study.features.where(F.col("period") <= F.lit(origin))
    models = FC.fit_models(hist, [origin], study.alpha, study.targets)
    again = FC.recursive_forecast(hist, models, {origin: 12}, {origin: {"Baseline": None}})
    a = {(r.district, r.target, r.horizon): r.forecast for r in fc.collect()}
    b = {(r.district, r.target, r.horizon): r.forecast for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


def test_order_statistics_rule(spark):
    values = [3.0, -1.0, 2.5, 0.0, 7.0, 1.0, -4.0, 2.0, 5.5]
    df = spark.createDataFrame([("g", v) for v in values] + [("h", 1.0)], "g string, v double")
    got = {(r.g, r.band): (r.n, r.q_lo, r.q_hi) for r in PI.order_statistics(df, ["g"], "v").collect()}
    s = sorted(values)
    n = len(s)
    for band, (lo, hi) in PI.BANDS.items():
        k_lo = max(math.floor((n + 1) * lo), 1)
        k_hi = min(math.ceil((n + 1) * hi), n)
        assert got[("g", band)] == (n, s[k_lo - 1], s[k_hi - 1])
        assert got[("h", band)] == (1, 1.0, 1.0)


def test_panel_load_and_smoothing(spark):
    # Made-up sheet rows: a split cell, a missing type, bad numbers and an invalid month.
    rows = [
        (1, "2024-01", "D1", "Multi-Unit", "Yes", "1,000", "10", None, "5.0", None, None),
        (2, "2024-01", "D1", "Multi-Unit", "Yes", "5", "NaN", None, None, None, None),
        (3, "2024-01", "D1", "Single-Detached", "Yes", "-", " ", None, None, None, None),
        (4, "2024-03", "D1", "Row and Semi", "Yes", "7", "7", None, "5.5", None, None),
        (5, "2024-13", "D1", "Multi-Unit", "Yes", "9", "9", None, None, None, None),
        (6, "2024-02", "D1", "Multi-Unit", "No", "9", "9", None, None, None, None),
        (7, "2024-01", "D2", "Single-Detached", "Yes", "2", "4", None, None, None, None),
    ]
    sheet = spark.createDataFrame(rows, SCHEMAS["housing_panel"])
    parsed = P.parsed_sheet(sheet)
    panel = {(r.district, r.period, r.target): (r.completions, r.under_construction)
             for r in P.load_panel(parsed).collect()}
    jan, mar = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert panel[("D1", jan, "Multi")] == (1005.0, 10.0)
    assert panel[("D1", jan, "Single")] == (0.0, 0.0)
    assert panel[("D1", mar, "Total")] == (0.0, 0.0)
    assert panel[("All districts (Total)", jan, "Total")] == (1007.0, 14.0)
    assert P.rejected_rows(parsed).count() == 1
    smooth = {(r.district, r.target, r.period): r.y for r in P.smooth_series(P.load_panel(parsed)).collect()}
    assert smooth[("D1", "Multi", dt.date(2024, 2, 1))] == 1005.0 / 2
    assert smooth[("D1", "Multi", mar)] == 1005.0 / 3
    rates = {r.period: r.rate for r in P.rate_driver(parsed).collect()}
    assert rates == {jan: 5.0, dt.date(2024, 2, 1): 5.0, mar: 5.5}


def test_forecast_bias_equals_bias_report(spark, sf001):
    study = HousingStudy(spark, sf001)
    report = {(r.district, r.target): (r.rows, r.bias)
              for r in study.bias.where(F.col("origin") == F.lit(study.end)).collect()}
    feats = study.features.toPandas().sort_values(["district", "target", "period"])
    for (d, t), g in feats.groupby(["district", "target"]):
        b, w = study.models.coef[(t, study.end)]
        resid = g["ys"].astype(float).to_numpy() - (b + g[P.FEATURES].astype(float).to_numpy() @ w)
        got = FC.series_bias(resid, g["complete"].astype(bool).to_numpy(), np.zeros(len(g), int), 1)[0]
        rows, bias = report.get((d, t), (0, 0.0))
        assert abs(got - (bias if rows >= 3 else 0.0)) < 1e-12
