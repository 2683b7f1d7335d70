"""Report operators on small tables whose results are worked out by hand."""

from datetime import date

import pytest

from quarry.operators import churn as C
from quarry.operators import evaluation as E
from quarry.operators import forecast as FC
from quarry.operators import scenarios as SC


def test_drivers_run_from_reducing_to_increasing(spark):
    model = spark.createDataFrame([("(intercept)", -9.0), ("tenure", -1.5), ("fibre", 0.7), ("partner", -0.1)],
                                  "feature string, coefficient double")
    got = [tuple(r) for r in C.driver_ranking(model).orderBy("rank").collect()]
    assert got == [(1, "tenure", -1.5, "reduces churn"), (2, "partner", -0.1, "reduces churn"),
                   (3, "fibre", 0.7, "increases churn")]


def test_revenue_at_risk_counts_from_the_threshold_on(spark):
    scored = spark.createDataFrame([(0.7, 10.0), (0.69, 100.0), (0.9, 5.5), (0.95, None)],
                                   "churn_prob double, monthly_charges double")
    assert tuple(C.revenue_at_risk(scored).first()) == (3, 186.0)
    assert tuple(C.revenue_at_risk(scored.limit(0)).first()) == (0, 0.0)


def test_what_if_changes_only_district_forecasts(spark):
    feed = spark.createDataFrame(
        [("A", "T", 1, "Historical", 10.0), ("A", "T", 2, "Forecast", 20.0), ("B", "T", 2, "Forecast", 30.0),
         (SC.TOTAL_DISTRICT, "T", 2, "Forecast", 50.0), ("A", "T", 3, "Forecast", 8.0)],
        "district string, target string, period int, data_type string, value double")
    sensitivity = spark.createDataFrame([("T", 1, 0.5), ("T", 2, -0.1)], "target string, period int, change_per_plus100bp double")
    got = {(r.period, r.rate_change_bp): r.value for r in SC.what_if_totals(feed, sensitivity).collect()}
    assert len(got) == 3 * len(SC.WHAT_IF_STEPS_BP)
    assert (got[1, 200], got[2, 0], got[3, -200]) == (10.0, 50.0, 8.0)
    assert abs(got[2, 200] - 40.0) < 1e-9 and abs(got[2, -50] - 52.5) < 1e-9


def test_pooled_wape_weighs_by_volume(spark):
    rows = spark.createDataFrame([(10.0, 12.0, 5.0), (30.0, 24.0, 30.0)],
                                 "actual double, model_forecast double, naive_forecast double")
    assert tuple(E.pooled_wape(rows).first()) == (2, 0.2, 0.125)


def test_top_features_by_size_then_name(spark):
    coefs = spark.createDataFrame([("T", FC.INTERCEPT, 9.0), ("T", "b", -2.0), ("T", "a", 2.0), ("T", "c", 0.5), ("T", "d", 3.0)],
                                  "target string, feature string, coefficient double")
    assert FC.top_features(coefs).first().top_features == "d | a | b"


JAN, FEB, MAR, APR = (date(2024, m, 1) for m in (1, 2, 3, 4))


def test_feed_joins_history_forecast_and_bounds(spark):
    smooth = spark.createDataFrame([("A", "T", JAN, 10.04, 1.0), ("B", "T", JAN, 3.0, 1.0)], "district string, target string, period date, y double, uc double")
    baseline = spark.createDataFrame([("A", "T", 1, FEB, 11.26), ("A", "T", 2, MAR, 12.0), ("B", "T", 1, FEB, 4.0)],
                                     "district string, target string, horizon int, period date, forecast double")
    bands = [(d, 1, method, b, low, high) for d, method in (("A", "Conformal"), ("B", "Empirical"))
             for b, low, high in (("95", 1.11, 29.99), ("80", 5.0, 20.0), ("50", 9.0, 14.0))]
    intervals = spark.createDataFrame([(d, "T", h, m, b, low, high) for d, h, m, b, low, high in bands],
                                      "district string, target string, horizon int, method string, band string, lower double, upper double")
    got = {(r.district, r.period): tuple(r)[3:] for r in SC.forecast_feed(smooth, baseline, intervals, "M").collect()}
    bounds = (1.1, 30.0, 5.0, 20.0, 9.0, 14.0)
    assert got == {
        ("A", JAN): ("Historical", 10.0, *[None] * 6, "M", None),
        ("B", JAN): ("Historical", 3.0, *[None] * 6, "M", None),
        ("A", FEB): ("Forecast", 11.3, *bounds, "M", "Conformal (pooled, holdout-calibrated)"),
        ("A", MAR): ("Forecast", 12.0, *[None] * 6, "M", None),
        ("B", FEB): ("Forecast", 4.0, *bounds, "M", "Empirical (burst-reported series)")}


@pytest.fixture
def diagnosed(spark):
    metrics = spark.createDataFrame(
        [("A", "T", 0.2, 0.25, 0.9, 0.3), ("B", "T", 0.3, 0.3, 1.1, 0.0), ("C", "T", None, None, None, 0.0), ("D", "T", 0.5, 0.0, 2.0, -1.0)],
        "district string, target string, model_wape double, naive_wape double, mase double, r2_vs_naive double")
    flags = spark.createDataFrame([("A", "T", False), ("B", "T", True)], "district string, target string, intermittent boolean")
    return E.diagnostics(metrics, flags, spark.createDataFrame([("T", "x | y | z")], "target string, top_features string"), "M")


def test_diagnostics_compare_with_naive(diagnosed):
    got = {r.district: (r.skill_vs_naive_pct, r.beats_naive, r.intermittent, r.top_features, r.winning_model) for r in diagnosed.collect()}
    assert got == {"A": (20.0, True, False, "x | y | z", "M"), "B": (0.0, False, True, "x | y | z", "M"),
                   "C": (None, False, False, "x | y | z", "M"), "D": (None, False, False, "x | y | z", "M")}


def test_run_summary_states_the_run(spark, diagnosed):
    smooth = spark.createDataFrame([("A", "T", JAN), ("A", "T", APR), ("B", "T", FEB)], "district string, target string, period date")
    pooled = spark.createDataFrame([(24, 0.1234, 0.2)], "rows bigint, model_wape double, naive_wape double")
    coverage = spark.createDataFrame([("80", 0.815, 40), ("95", 0.95, 40)], "band string, coverage double, rows bigint")
    assert {r["item"]: r["value"] for r in E.run_summary(smooth, diagnosed, pooled, coverage, FEB, "M").collect()} == {
        "Model": "M", "Data range": "2024-01 to 2024-04, 2 series", "Holdout start": "2024-03",
        "Headline WAPE": "model 12.3% vs seasonal naive 20.0% over 24 holdout rows", "Series beating naive": "1 of 4",
        "Coverage of 80% band": "81.5% of 40 calibration residuals", "Coverage of 95% band": "95.0% of 40 calibration residuals"}


def test_rate_shocks_phase_in():
    paths = FC.rate_paths(5.0, horizon=8)
    assert paths["Baseline"] == [5.0] * 8
    assert paths["Downside_+100bp"] == pytest.approx([5 + k / 6 for k in (1, 2, 3, 4, 5, 6, 6, 6)])
    assert paths["Upside_-100bp"] == pytest.approx([5 - k / 6 for k in (1, 2, 3, 4, 5, 6, 6, 6)])


def test_stock_indicator_months_and_implied_flow(spark):
    months = [(date(2023 + m // 12, m % 12 + 1, 1), 10.0 if m >= 2 else 999.0, 100.0 + m) for m in range(14)]
    smooth = spark.createDataFrame([("A", "T", *m) for m in months] + [("B", "T", JAN, 0.0, 7.0)], "district string, target string, period date, y double, uc double")
    conversion = spark.createDataFrame([("A", "T", 1.5)], "district string, target string, conversion_ratio double")
    baseline = spark.createDataFrame([("A", "T", h, 2.0) for h in range(1, 37)], "district string, target string, horizon int, forecast double")
    got = {r.district: tuple(r)[2:] for r in SC.stock_indicator(smooth, conversion, baseline).collect()}
    assert got == {"A": (112.0, 120.0, 11.2, 1.5, 168.0, 36.0), "B": (7.0, 0.0, None, None, None, None)}


def test_features_are_dummies_and_filled_numbers(spark):
    columns = [*C.CATEGORICAL, *C.NUMERIC]
    kinds = {c: "string" for c in C.CATEGORICAL} | {c: "double" for c in C.NUMERIC}
    row = lambda i, level, number: (i, *[level] * len(C.CATEGORICAL), *[number] * len(C.NUMERIC))
    subs = spark.createDataFrame([row("1", "a", 1.0), row("2", "b", 4.0), row("3", None, None)],
                                 "customer_id string, " + ", ".join(f"{c} {kinds[c]}" for c in columns))
    got = {(r.customer_id, r.feature): r["value"] for r in C.feature_matrix_long(subs, C.feature_exprs(subs, C.category_levels(subs))).collect()}
    want = {(i, f"{c}_b"): v for c in C.CATEGORICAL for i, v in (("1", 0.0), ("2", 1.0), ("3", 0.0))}
    assert got == want | {(i, c): v for c in C.NUMERIC for i, v in (("1", 1.0), ("2", 4.0), ("3", 2.5))}
