"""Housing forecast jobs: load the monthly sheet, fit pooled ridge models, backtest, calibrate
intervals, forecast three rate scenarios and publish the report tables.

``HousingStudy`` builds each stage once per job. The feature frame feeds
tuning, fitting, backtests and forecasts, so it is checkpointed to cut the
lineage; fitted models are driver-side coefficient arrays.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluation as E
from quarry.operators import forecast as FC
from quarry.operators import intervals as PI
from quarry.operators import panel as P
from quarry.operators import scenarios as SC
from quarry.operators.reconcile import reconcile
from quarry.session import stored, table_path
from quarry.sources.sinks import export_reports, write_table
from quarry.sources.tables import read_table

BACKTEST_LAGS = (24, 21, 18, 15, 12, 9, 6, 3)
HOLDOUT_MONTHS = 12
FORECAST_MONTHS = 36


class HousingStudy:
    """The stages of one job, each built when it is first asked for.

    Only what the job needs is forecast: backtests from ``lags`` months before the last month, and
    the rate ``scenarios`` from the last month on. ``sheet`` takes the place of the folder's table.
    """

    def __init__(self, spark: SparkSession, folder: str, lags: tuple[int, ...] = BACKTEST_LAGS,
                 scenarios: tuple[str, ...] = SC.SCENARIOS, sheet: DataFrame | None = None):
        self.spark, self.lags, self.scenarios = spark, lags, scenarios
        self.sheet = read_table(spark, folder, "housing_panel") if sheet is None else sheet

    # ------------------------------------------------------------- inputs
    @cached_property
    def parsed(self) -> DataFrame:
        return P.parsed_sheet(self.sheet)

    @cached_property
    def panel(self) -> DataFrame:
        return stored(P.load_panel(self.parsed), "housing_panel")

    @cached_property
    def rates(self) -> DataFrame:
        return P.rate_driver(self.parsed)

    @cached_property
    def smooth(self) -> DataFrame:
        """Dense smoothed series, projected from the stored feature frame."""
        return self.features.select("district", "target", "period", "y", "uc")

    @cached_property
    def flags(self) -> DataFrame:
        return P.intermittent_flags(self.panel)

    @cached_property
    def features(self) -> DataFrame:
        return stored(P.level_features(P.smooth_series(self.panel), self.rates), "housing_features")

    @cached_property
    def _extent(self):
        return self.features.agg(F.max("period").alias("end"),
                                 F.array_sort(F.collect_set("target")).alias("targets")).first()

    @property
    def end(self) -> date:
        return self._extent["end"]

    @property
    def cutoff(self) -> date:
        return FC.add_months(self.end, -HOLDOUT_MONTHS)

    @property
    def targets(self) -> list[str]:
        return list(self._extent["targets"])

    # ------------------------------------------------------------- models
    @cached_property
    def moments(self) -> dict:
        """Ridge moment sums for the tuning cutoff, every backtest origin and the final fit, in one pass."""
        cutoffs = [FC.add_months(self.cutoff, -6), *self.backtest_origins, self.end]
        return FC.ridge_moments(self.features, sorted(set(cutoffs)))

    @cached_property
    def alpha_table(self) -> DataFrame:
        return FC.select_alpha(self.features, self.cutoff, self.targets, moments=self.moments)

    @cached_property
    def alpha(self) -> dict[str, float]:
        return {r["target"]: float(r["alpha"]) for r in self.alpha_table.collect()}

    @property
    def backtest_origins(self) -> list[date]:
        return [FC.add_months(self.end, -lag) for lag in self.lags]

    @cached_property
    def models(self) -> FC.Models:
        return FC.fit_models(self.features, [*self.backtest_origins, self.end], self.alpha, self.targets,
                             moments=self.moments)

    @cached_property
    def coefficients(self) -> DataFrame:
        return FC.coefficient_rows(self.models, self.end, self.spark)

    @cached_property
    def bias(self) -> DataFrame:
        return FC.bias_correction(self.features, self.models, [self.end])

    # ---------------------------------------------------------- forecasts
    @cached_property
    def last_rate(self) -> float | None:
        row = self.rates.where(F.col("period") <= F.lit(self.end)).orderBy(F.desc("period")).first()
        return None if row is None else row["rate"]

    @cached_property
    def paths(self) -> dict[str, list[float]]:
        return FC.rate_paths(self.last_rate, FORECAST_MONTHS)

    @cached_property
    def all_forecasts(self) -> DataFrame:
        horizons = {o: min(HOLDOUT_MONTHS, lag) for o, lag in zip(self.backtest_origins, self.lags)}
        scenarios = {o: {SC.BASELINE: None} for o in self.backtest_origins}
        if self.scenarios:
            horizons[self.end] = FORECAST_MONTHS
            scenarios[self.end] = {name: self.paths[name] for name in self.scenarios}
        fc = FC.recursive_forecast(self.features, self.models, horizons, scenarios)
        return stored(fc, "housing_forecasts")

    @property
    def scenario_forecasts(self) -> DataFrame:
        return self.all_forecasts.where(F.col("origin") == F.lit(self.end))

    @property
    def baseline(self) -> DataFrame:
        return self.scenario_forecasts.where(F.col("scenario") == SC.BASELINE)

    # ---------------------------------------------------------- backtest
    @cached_property
    def scale_at(self) -> DataFrame:
        return P.series_scale(self.smooth, [*self.backtest_origins, self.end])

    @cached_property
    def backtest(self) -> DataFrame:
        fc = self.all_forecasts.where(F.col("origin") < F.lit(self.end)).drop("scenario")
        naive = P.seasonal_naive(self.smooth, self.backtest_origins, HOLDOUT_MONTHS)
        return stored(E.backtest_rows(fc, self.smooth, naive, self.scale_at), "housing_backtest")

    @cached_property
    def holdout(self) -> DataFrame:
        return E.holdout_table(self.backtest, self.cutoff)

    @cached_property
    def metrics(self) -> DataFrame:
        return E.forecast_metrics(self.backtest, self.smooth, self.cutoff)

    @cached_property
    def top_features(self) -> DataFrame:
        return FC.top_features(self.coefficients)

    @cached_property
    def diagnostics(self) -> DataFrame:
        return E.diagnostics(self.metrics, self.flags, self.top_features)

    # ---------------------------------------------------------- intervals
    @cached_property
    def residual_scale(self) -> DataFrame:
        return stored(PI.residual_scale(self.backtest, self.cutoff), "housing_residual_scale")

    @cached_property
    def calibration(self) -> DataFrame:
        return stored(PI.conformal_calibration(self.backtest, self.residual_scale, self.flags, self.cutoff),
                      "housing_calibration")

    @cached_property
    def coverage(self) -> DataFrame:
        return PI.interval_coverage(self.backtest, self.residual_scale, self.flags, self.calibration, self.cutoff)

    @cached_property
    def intervals(self) -> DataFrame:
        end_scale = P.series_scale(self.smooth, [self.end])
        return PI.prediction_intervals(self.baseline, self.calibration, self.residual_scale, self.flags,
                                       end_scale, self.smooth)

    @cached_property
    def feed(self) -> DataFrame:
        return SC.forecast_feed(self.smooth, self.baseline, self.intervals)

    @cached_property
    def sensitivity(self) -> DataFrame:
        return SC.rate_sensitivity(self.scenario_forecasts)


def _baseline_only(spark: SparkSession, folder: str) -> HousingStudy:
    return HousingStudy(spark, folder, lags=(), scenarios=(SC.BASELINE,))


def _holdout_only(spark: SparkSession, folder: str) -> HousingStudy:
    return HousingStudy(spark, folder, lags=(HOLDOUT_MONTHS,), scenarios=())


def _backtest_only(spark: SparkSession, folder: str) -> HousingStudy:
    return HousingStudy(spark, folder, scenarios=())


def housing_panel_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the pivoted panel (and quarantine invalid months); return the panel as stored."""
    st = HousingStudy(spark, folder)
    write_table(P.rejected_rows(st.parsed), table_path(spark, "housing", "rejected"))
    _, location = write_table(P.load_panel(st.parsed), table_path(spark, "housing", "panel"))
    return spark.read.parquet(location)


def completion_lead_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Per district, how closely completions follow starts, construction stock and permits 1 to 24 months earlier."""
    parsed = P.parsed_sheet(read_table(spark, folder, "housing_panel"))
    panel = P.load_panel(parsed, (*P.MEASURES, "starts")).where("target = 'Total'")
    series = P.smooth_series(panel, extra=("starts",)).where("target = 'Total'")
    return P.lead_correlations(series, P.monthly_permits(parsed))


def housing_series_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Months each series skips in the sheet (filled with zeros before smoothing)."""
    return P.series_gaps(P.load_panel(HousingStudy(spark, folder).parsed))


def rate_driver_series(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mortgage-rate driver: first rate per month in sheet order, filled forward then back."""
    return HousingStudy(spark, folder).rates


def housing_series_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Dense monthly series per district and target with three-month trailing means y and uc."""
    return HousingStudy(spark, folder).smooth


def intermittent_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Share of zero-completion months per series and whether it reaches 30%."""
    return HousingStudy(spark, folder).flags


def level_scaled_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per series month: the 12-month level, the level-scaled target and the eight model features."""
    return HousingStudy(spark, folder).features.select(
        "district", "target", "period", "lvl_y", "ys", *P.FEATURES, "complete")


def series_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Per-series forecast scale as of the last month: max(last-12 mean, half the overall mean, 1)."""
    st = HousingStudy(spark, folder)
    return P.series_scale(st.smooth, [st.end]).select("district", "target", "scale")


def seasonal_naive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal-naive forecast for the 12 holdout months, with the actuals."""
    st = HousingStudy(spark, folder)
    naive = P.seasonal_naive(st.smooth, [st.cutoff], HOLDOUT_MONTHS)
    actual = st.smooth.select("district", "target", "period", F.col("y").alias("actual"))
    return (naive.join(actual, ["district", "target", "period"], "left")
            .select("district", "target", "period", "horizon", F.col("naive").alias("forecast"), "actual"))


def naive_holdout_wape(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout totals and WAPE of the seasonal-naive forecast per series."""
    rows = seasonal_naive_forecast(spark, folder).where(F.col("actual").isNotNull())
    a, f = F.col("actual"), F.col("forecast")
    den = F.sum(F.abs(a))
    return rows.groupBy("district", "target").agg(
        F.sum(a).alias("actual_total"), F.sum(f).alias("naive_total"),
        F.when(den != 0, F.sum(F.abs(a - f)) / den).alias("naive_wape"))


def conversion_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Median ratio of the next 18 months of completions to the stock under construction, per series."""
    return P.conversion_ratio(HousingStudy(spark, folder).smooth)


def rate_scenario_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Mortgage-rate paths for 36 months: flat baseline and +/-100 bp phased in over six months."""
    st = HousingStudy(spark, folder)
    rows = [(name, h, FC.add_months(st.end, h), path[h - 1])
            for name, path in st.paths.items() for h in range(1, FORECAST_MONTHS + 1)]
    return spark.createDataFrame(rows, "scenario string, horizon int, period date, rate double")


def ridge_alpha_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge penalty per target chosen by one-step error on the six months before the holdout."""
    return _baseline_only(spark, folder).alpha_table


def pooled_ridge_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficients of the final pooled ridge model per target, intercept included."""
    return _baseline_only(spark, folder).coefficients


def top_features(spark: SparkSession, folder: str) -> DataFrame:
    """The three largest absolute coefficients of each target's final model."""
    return _baseline_only(spark, folder).top_features


def bias_correction(spark: SparkSession, folder: str) -> DataFrame:
    """Per series clipped mean residual of its last six complete rows before the forecast origin."""
    st = _baseline_only(spark, folder)
    bias = st.bias.where(F.col("origin") == F.lit(st.end))
    series = st.smooth.select("district", "target").distinct()
    return (series.join(bias, ["district", "target"], "left")
            .select("district", "target", F.coalesce("rows", F.lit(0)).cast("int").alias("rows"),
                    F.coalesce("bias", F.lit(0.0)).alias("bias")))


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Damped recursive 36-month forecast of every series from the last month."""
    return _baseline_only(spark, folder).baseline.select("district", "target", "period", "horizon", "forecast")


def forecast_revision(before: DataFrame, after: DataFrame) -> DataFrame:
    """How the forecasts of one delivery of the sheet changed with the next one.

    Each delivery has its own penalties, fits and biases. Months that have arrived since are compared
    with their smoothed values; series that ``before`` does not have are left out.
    """
    old, new = (HousingStudy(sheet.sparkSession, "", lags=(), scenarios=(SC.BASELINE,), sheet=sheet) for sheet in (before, after))
    key = ["district", "target", "period"]
    arrived = F.col("period") <= F.lit(new.end)
    current = new.smooth.select(*key, F.col("y").alias("current")).unionByName(new.baseline.select(*key, F.col("forecast").alias("current")))
    return (old.baseline.select(*key, F.col("forecast").alias("previous"))
            .join(current, key, "left").select(*key, "previous", "current", arrived.alias("arrived")))


def reconciled_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The 36-month forecasts, changed as little as possible so that types and districts add up in every month."""
    st = _baseline_only(spark, folder)
    return reconcile(st.baseline, P.series_scale(st.smooth, [st.end]).drop("origin"))


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts from eight rolling origins with actuals, seasonal-naive values and scaled residuals."""
    return _backtest_only(spark, folder).backtest


def holdout_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded actual, model and naive values for the 12 holdout months of every series."""
    return _holdout_only(spark, folder).holdout


def forecast_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per series holdout WAPE of model and naive, MASE and R-squared against naive."""
    return _holdout_only(spark, folder).metrics


def backtest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per series holdout totals, rounded WAPEs and the winner."""
    return E.backtest_summary(_holdout_only(spark, folder).holdout)


def pooled_wape(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted model and naive WAPE over all holdout rows."""
    return E.pooled_wape(_holdout_only(spark, folder).holdout)


def forecast_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Per series holdout metrics, skill versus naive, beats-naive, intermittency and top features."""
    return _holdout_only(spark, folder).diagnostics


def residual_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Robust per-series residual scale (1.4826 x MAD, at least 0.05) up to the holdout cutoff."""
    return _backtest_only(spark, folder).residual_scale


def conformal_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Conformal residual quantiles: pooled per horizon bucket, per series for intermittent ones."""
    return _backtest_only(spark, folder).calibration


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample share of calibration residuals inside each pooled band."""
    return _backtest_only(spark, folder).coverage


def prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Lower and upper 95/80/50% bounds for every forecast month of every series."""
    return HousingStudy(spark, folder, scenarios=(SC.BASELINE,)).intervals


def scenario_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """36-month forecasts of every series under the baseline and shocked rate paths."""
    return SC.scenario_table(HousingStudy(spark, folder, lags=()).scenario_forecasts)


def rate_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Relative change of district-summed forecasts for +100 bp, per target and horizon."""
    return HousingStudy(spark, folder, lags=(), scenarios=(SC.BASELINE, SC.DOWNSIDE)).sensitivity


def what_if_rates(spark: SparkSession, folder: str) -> DataFrame:
    """District totals per target and month under rate changes from -200 to +200 bp."""
    st = HousingStudy(spark, folder, scenarios=(SC.BASELINE, SC.DOWNSIDE))
    return SC.what_if_totals(st.feed, st.sensitivity)


def construction_stock_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Per series stock, trailing flow, months of stock and implied versus modelled next-18-month flow."""
    st = _baseline_only(spark, folder)
    return SC.stock_indicator(st.smooth, P.conversion_ratio(st.smooth), st.baseline)


def forecast_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed history and baseline forecast with six interval bounds, for the reporting layer."""
    return HousingStudy(spark, folder, scenarios=(SC.BASELINE,)).feed


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Item and value text rows describing the run: range, holdout, headline WAPE, wins and coverage."""
    st = _backtest_only(spark, folder)
    return E.run_summary(st.smooth, st.diagnostics, E.pooled_wape(st.holdout), st.coverage, st.cutoff)


def housing_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole forecast: publish the panel, then every report table as headered CSV."""
    st = HousingStudy(spark, folder)
    write_table(st.panel, table_path(spark, "housing", "panel"))
    write_table(P.rejected_rows(st.parsed), table_path(spark, "housing", "rejected"))
    reports = {
        "forecast_feed": st.feed,
        "scenario_forecasts": SC.scenario_table(st.scenario_forecasts),
        "holdout_table": st.holdout,
        "backtest_summary": E.backtest_summary(st.holdout),
        "forecast_diagnostics": st.diagnostics,
        "construction_stock_indicator": SC.stock_indicator(st.smooth, P.conversion_ratio(st.smooth), st.baseline),
        "rate_sensitivity": st.sensitivity,
        "run_summary": E.run_summary(st.smooth, st.diagnostics, E.pooled_wape(st.holdout), st.coverage,
                                     st.cutoff),
    }
    written = export_reports(reports, table_path(spark, "housing_reports"), single_file=False)
    rows = [(name, path, n) for name, (path, n) in written.items()]
    return spark.createDataFrame(rows, "report string, path string, rows bigint")
