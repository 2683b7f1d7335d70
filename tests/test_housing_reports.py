"""Housing reports re-derived with pandas from the upstream job outputs."""

import math

import numpy as np
import pandas as pd
import pytest

from quarry.operators import evaluation as E
from quarry.operators import forecast as FC
from quarry.operators import intervals as PI
from quarry.operators import scenarios as SC
from quarry.plans import housing
from quarry.plans.housing import HousingStudy

KEY = ["district", "target"]


@pytest.fixture(scope="module")
def study(spark, sf001):
    return HousingStudy(spark, sf001)


def test_level_features_match_pandas(study):
    feats = study.features.toPandas().sort_values(KEY + ["period"])
    for _, g in feats.groupby(KEY):
        y = g["y"].reset_index(drop=True)
        lvl = y.rolling(12, min_periods=6).mean().shift(1)
        uc = g["uc"].reset_index(drop=True)
        lvl_uc = uc.rolling(12, min_periods=6).mean().shift(1)
        ys = (y / lvl).where(lvl != 0)
        ucs = (uc / lvl_uc).where(lvl_uc != 0)
        rate = g["rate"].reset_index(drop=True)
        d12 = (rate.shift(6) - rate.shift(18)).fillna(0.0)
        expect = pd.DataFrame({"lvl_y": lvl, "ys": ys, "ys_lag1": ys.shift(1), "ys_lag3": ys.shift(3),
                               "ys_lag6": ys.shift(6), "ucs_lag6": ucs.shift(6), "ucs_lag12": ucs.shift(12),
                               "rate_d12": d12})
        got = g[list(expect.columns)].reset_index(drop=True)
        pd.testing.assert_frame_equal(got.astype(float), expect.astype(float), check_exact=False, rtol=1e-9,
                                      atol=1e-12)


def test_holdout_metrics_and_summary(study):
    hold = study.backtest.where(f"origin = date'{study.cutoff}'").toPandas()
    metrics = study.metrics.toPandas().set_index(KEY)
    smooth = study.smooth.toPandas().sort_values(KEY + ["period"])
    for (d, t), g in hold.groupby(KEY):
        a, f, nv = g["actual"], g["forecast"], g["naive"]
        m = metrics.loc[(d, t)]
        den = a.abs().sum()
        if den == 0:
            assert math.isnan(m["model_wape"]) and math.isnan(m["naive_wape"])
        else:
            assert math.isclose(m["model_wape"], (a - f).abs().sum() / den, rel_tol=1e-9)
            assert math.isclose(m["naive_wape"], (a - nv).abs().sum() / den, rel_tol=1e-9)
        s = smooth[(smooth.district == d) & (smooth.target == t) & (smooth.period <= study.cutoff)]["y"]
        scale = (s - s.shift(12)).abs().mean()
        if scale and not math.isnan(scale):
            assert math.isclose(m["mase"], (a - f).abs().mean() / scale, rel_tol=1e-9)
        r2 = 1 - ((a - f) ** 2).sum() / max(((a - nv) ** 2).sum(), 1e-9)
        assert math.isclose(m["r2_vs_naive"], r2, rel_tol=1e-9, abs_tol=1e-12)
    summary = E.backtest_summary(study.holdout).toPandas()
    assert set(summary.winner) <= {"Model", "Naive"}
    assert ((summary.model_wape < summary.naive_wape) == (summary.winner == "Model")).all()


def test_residual_scale_and_pooled_quantiles(study):
    bt = study.backtest.toPandas()
    scales = study.residual_scale.toPandas().set_index(KEY)["s"]
    upto = bt[bt.period <= study.cutoff]
    for key, g in upto.groupby(KEY):
        med = g["resid"].median()
        assert math.isclose(scales.loc[key], max(1.4826 * (g["resid"] - med).abs().median(), 0.05), rel_tol=1e-9)
    flags = study.flags.toPandas().set_index(KEY)["intermittent"]
    cal = bt[bt.origin == study.cutoff].copy()
    cal = cal[[not flags.get(k, False) for k in zip(cal.district, cal.target)]]
    cal["s"] = [scales.get(k, np.nan) for k in zip(cal.district, cal.target)]
    cal = cal.dropna(subset=["s"])
    cal["z"] = cal["resid"] / cal["s"]
    cal["bucket"] = np.where(cal.horizon <= 3, "h1_3", np.where(cal.horizon <= 6, "h4_6", "h7_12"))
    got = study.calibration.toPandas()
    pooled = got[got.kind == "pooled"].set_index(["bucket", "band"])
    for bucket, g in cal.groupby("bucket"):
        z = np.sort(g["z"].to_numpy())
        n = len(z)
        for band, (lo, hi) in PI.BANDS.items():
            row = pooled.loc[(bucket, band)]
            assert row["n"] == n
            assert row["q_lo"] == z[max(math.floor((n + 1) * lo), 1) - 1]
            assert row["q_hi"] == z[min(math.ceil((n + 1) * hi), n) - 1]


def test_interval_bounds(study):
    iv = study.intervals.toPandas()
    fc = study.baseline.toPandas().set_index(KEY + ["horizon"])["forecast"]
    cal = study.calibration.toPandas()
    pooled = cal[cal.kind == "pooled"].set_index(["bucket", "band"])
    own = cal[cal.kind == "series"].set_index(KEY + ["band"])
    scale = study.scale_at.where(f"origin = date'{study.end}'").toPandas().set_index(KEY)["scale"]
    s = study.residual_scale.toPandas().set_index(KEY)["s"]
    flags = study.flags.toPandas().set_index(KEY)["intermittent"]
    sm = study.smooth.toPandas()
    peak = {k: g.sort_values("period")["y"].iloc[-36:].max() for k, g in sm.groupby(KEY)}
    for r in iv.sample(n=min(400, len(iv)), random_state=1).itertuples():
        key = (r.district, r.target)
        h = r.horizon
        f = fc.loc[key + (h,)]
        g = 1.0 if h <= 12 else min(math.sqrt(h / 9.5), 1.6)
        bucket = "h1_3" if min(h, 12) <= 3 else "h4_6" if min(h, 12) <= 6 else "h7_12"
        if flags.get(key, False):
            q = own.loc[key + (r.band,)]
            width = scale.loc[key] * g
        else:
            q = pooled.loc[(bucket, r.band)]
            width = s.get(key, 0.3) * scale.loc[key] * g
        lower = max(f + q["q_lo"] * width, 0.0)
        upper = min(max(f + q["q_hi"] * width, 0.0), max(3 * max(peak[key], scale.loc[key]), f))
        assert math.isclose(r.lower, lower, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.upper, upper, rel_tol=1e-9, abs_tol=1e-9)


def test_sensitivity_and_stock(study):
    fc = study.scenario_forecasts.toPandas()
    leaf = fc[fc.district != "All districts (Total)"]
    sens = SC.rate_sensitivity(study.scenario_forecasts).toPandas().set_index(["target", "horizon"])
    for (t, h), g in leaf.groupby(["target", "horizon"]):
        base = g[g.scenario == "Baseline"]["forecast"].sum()
        up = g[g.scenario == "Downside_+100bp"]["forecast"].sum()
        want = round((up - base) / base, 4) if base > 0 else 0.0
        assert abs(sens.loc[(t, h)]["change_per_plus100bp"] - want) < 1e-9
        if h <= 6:
            assert abs(want) < 1e-12
    stock = SC.stock_indicator(study.smooth, study.features.sparkSession.createDataFrame(
        [], "district string, target string, conversion_ratio double"), study.baseline).toPandas().set_index(KEY)
    sm = study.smooth.toPandas().sort_values("period")
    base = study.baseline.toPandas()
    for key, g in sm.groupby(KEY):
        uc_now = g["uc"].iloc[-3:].mean()
        c12 = g["y"].iloc[-12:].sum()
        row = stock.loc[key]
        assert row["uc_now"] == round(uc_now) or abs(row["uc_now"] - uc_now) <= 0.5
        if c12 > 0:
            assert abs(row["months_of_stock"] - uc_now / (c12 / 12)) <= 0.05 + 1e-9
        m18 = base[(base.district == key[0]) & (base.target == key[1]) & (base.horizon <= 18)]["forecast"].sum()
        assert abs(row["model_next_18m"] - m18) <= 0.5 + 1e-9


def test_bands_nest(study):
    iv = study.intervals.toPandas().pivot_table(index=KEY + ["horizon"], columns="band", values=["lower", "upper"])
    iv = iv.dropna()
    assert len(iv) > 0
    assert (iv[("lower", "95")] <= iv[("lower", "80")] + 1e-9).all()
    assert (iv[("lower", "80")] <= iv[("lower", "50")] + 1e-9).all()
    assert (iv[("upper", "50")] <= iv[("upper", "80")] + 1e-9).all()
    assert (iv[("upper", "80")] <= iv[("upper", "95")] + 1e-9).all()


def test_backtest_naive_and_residuals(study):
    bt = study.backtest.toPandas()
    sm = study.smooth.toPandas().sort_values("period")
    hist = {k: g for k, g in sm.groupby(KEY)}
    for r in bt.sample(n=min(300, len(bt)), random_state=3).itertuples():
        g = hist[(r.district, r.target)]
        y = g[g.period <= r.origin]["y"].to_numpy()
        naive = y[len(y) - 12 + (r.horizon - 1) % 12] if len(y) >= 12 else y[-1]
        assert math.isclose(r.naive, naive, rel_tol=1e-12, abs_tol=1e-12)
        scale = max(y[-12:].mean(), 0.5 * y.mean(), 1.0)
        assert math.isclose(r.resid, (r.actual - r.forecast) / scale, rel_tol=1e-9, abs_tol=1e-12)
        assert r.actual == g[g.period == r.period]["y"].iloc[0]


def test_penalty_has_the_lowest_one_step_error(study):
    feats = study.features.where("complete").toPandas()
    fit_to = FC.add_months(study.cutoff, -6)
    for r in study.alpha_table.collect():
        rows = feats[feats.target == r.target]
        train, valid = rows[rows.period <= fit_to], rows[(rows.period > fit_to) & (rows.period <= study.cutoff)]
        x, y = train[FC.FEATURES].to_numpy(float), train["ys"].to_numpy(float)
        scores = {}
        for alpha in FC.ALPHAS:
            centred = x - x.mean(axis=0)
            w = np.linalg.solve(centred.T @ centred + alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
            error = (valid[FC.FEATURES].to_numpy(float) - x.mean(axis=0)) @ w + y.mean() - valid["ys"].to_numpy(float)
            scores[alpha] = np.abs(pd.Series(error)).groupby(valid["district"].to_numpy()).mean().mean()
        assert math.isclose(r.score, min(scores.values()), rel_tol=1e-6)
        assert math.isclose(scores[r.alpha], r.score, rel_tol=1e-6)


def test_coverage_is_the_share_inside_each_band(study):
    flags = study.flags.toPandas().set_index(KEY)["intermittent"]
    scales = study.residual_scale.toPandas().set_index(KEY)["s"]
    cal = study.calibration.where("kind = 'pooled'").toPandas().set_index(["bucket", "band"])
    rows = study.backtest.where(f"origin = date'{study.cutoff}'").toPandas()
    for r in study.coverage.collect():
        inside = []
        for b in rows.itertuples():
            key = (b.district, b.target)
            if not flags.get(key, False) and key in scales.index and not math.isnan(b.resid):
                q = cal.loc[("h1_3" if b.horizon <= 3 else "h4_6" if b.horizon <= 6 else "h7_12", r.band)]
                inside.append(q.q_lo * scales[key] <= b.resid <= q.q_hi * scales[key])
        assert (r.rows, r.hits) == (len(inside), sum(inside))


def test_single_reports_equal_those_of_the_whole_run(spark, sf001, study):
    def same(part, whole, key):
        part, whole = (df.toPandas().sort_values(key).reset_index(drop=True) for df in (part, whole.select(*part.columns)))
        pd.testing.assert_frame_equal(part, whole, rtol=1e-9)

    same(housing.recursive_forecast(spark, sf001), study.baseline, [*KEY, "horizon"])
    same(housing.holdout_table(spark, sf001), study.holdout, [*KEY, "period"])
    same(housing.rate_sensitivity(spark, sf001), study.sensitivity, ["target", "horizon"])
    assert not spark.sparkContext._jsc.getPersistentRDDs()
