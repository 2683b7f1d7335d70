"""Reconciled forecasts against coordinate descent on made-up hierarchies, and their rules on real ones."""

import datetime as dt

import numpy as np
import pytest

from quarry.operators.panel import TOTAL_DISTRICT
from quarry.operators.reconcile import reconcile
from quarry.plans import housing


def descend(f, s, tf, ts, turns=20_000):
    """Multi and Single per district (rows) by exact minimisation of one value at a time."""
    w, tw = 1 / s ** 2, 1 / ts ** 2
    x = np.maximum(f[:, :2], 0)
    for _ in range(turns):
        before = x.copy()
        for d in range(len(x)):
            for k in range(2):
                others, column, all_ = x[d, 1 - k], x[:, k].sum() - x[d, k], x.sum() - x[d, k]
                weights = np.array([w[d, k], w[d, 2], tw[k], tw[2]])
                wanted = np.array([f[d, k], f[d, 2] - others, tf[k] - column, tf[2] - all_])
                x[d, k] = max(0.0, weights @ wanted / weights.sum())
        if np.abs(x - before).max() < 1e-12:
            break
    return x


def test_equals_coordinate_descent(spark):
    rng = np.random.default_rng(8)
    targets, months = ("Multi", "Single", "Total"), [dt.date(2026, m, 1) for m in (1, 2, 3, 4)]
    names = ["a", "b", "c", "d", TOTAL_DISTRICT]
    scale = rng.uniform(1, 20, (5, 3))
    values = rng.uniform(0, 30, (4, 5, 3)) * (rng.random((4, 5, 3)) > 0.3)
    values[1, 4] = 0.0  # all districts together far below their parts, so that some become 0
    values[2, :4, 2] = values[2, :4, 0] + values[2, :4, 1]
    values[2, 4] = values[2, :4].sum(axis=0)  # adds up already
    forecast = spark.createDataFrame([(n, t, m, float(values[i, j, k])) for i, m in enumerate(months) for j, n in enumerate(names) for k, t in enumerate(targets)],
                                     "district string, target string, period date, forecast double")
    scales = spark.createDataFrame([(n, t, float(scale[j, k])) for j, n in enumerate(names) for k, t in enumerate(targets)], "district string, target string, scale double")
    got = {(r.district, r.target, r.period): r.reconciled for r in reconcile(forecast, scales).collect()}
    for i, m in enumerate(months):
        want = descend(values[i, :4], scale[:4], values[i, 4], scale[4])
        for j, n in enumerate(names[:4]):
            assert [got[n, t, m] for t in targets] == pytest.approx([*want[j], want[j].sum()], abs=1e-4)
        assert [got[TOTAL_DISTRICT, t, m] for t in targets] == pytest.approx([*want.sum(axis=0), want.sum()], abs=1e-4)
    assert [got[n, t, months[2]] for n in names for t in targets] == pytest.approx(values[2].ravel().tolist(), abs=1e-5)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_forecasts_add_up(spark, data_dir, tables):
    rows = housing.reconciled_forecast(spark, str(data_dir / tables)).toPandas()
    assert len(rows) and rows["reconciled"].notna().all() and (rows["reconciled"] >= 0).all()
    wide = rows.pivot(index=["district", "period"], columns="target", values="reconciled")
    assert np.abs(wide["Multi"] + wide["Single"] - wide["Total"]).max() < 1e-6
    is_total = wide.index.get_level_values("district") == TOTAL_DISTRICT
    assert np.abs(wide[~is_total].groupby("period").sum() - wide[is_total].droplevel("district")).max().max() < 1e-4
