"""Churn jobs: clean subscribers, profile churn, fit and evaluate the balanced logistic model."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import churn as C
from quarry.session import table_path
from quarry.sources.sinks import export_reports, write_table
from quarry.sources.tables import read_table
from quarry.sources.versions import read_current


class ChurnStudy:
    """The churn study over one subscriber snapshot; each stage is built once and reused."""

    def __init__(self, spark: SparkSession, folder: str, seed: int = 42, test: float = 0.25):
        self.spark, self.folder, self.seed, self.test = spark, folder, seed, test

    @cached_property
    def subscribers(self) -> DataFrame:
        return C.clean_subscribers(read_table(self.spark, self.folder, "subscribers"))

    @cached_property
    def features(self):
        levels = C.category_levels(self.subscribers)
        return C.feature_exprs(self.subscribers, levels)

    @cached_property
    def split(self) -> DataFrame:
        return C.stratified_split(self.subscribers, test=self.test, seed=self.seed)

    @cached_property
    def model(self) -> C.ChurnModel:
        return C.fit_churn_model(self.split.where(~F.col("is_test")), self.features)

    @cached_property
    def scores(self) -> DataFrame:
        test_rows = self.split.where(F.col("is_test"))
        return C.score(test_rows, self.model, self.features, keep=["monthly_charges"])


def subscriber_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean subscriber table and return it as read back from storage."""
    _, location = write_table(ChurnStudy(spark, folder).subscribers, table_path(spark, "churn", "subscriber_clean"))
    return spark.read.parquet(location)


def churn_rate_overall(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers, churned subscribers and the overall churn rate."""
    return C.churn_overall(ChurnStudy(spark, folder).subscribers)


def churn_rate_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers and churn rate per contract type, highest rate first."""
    return C.churn_rate_by(ChurnStudy(spark, folder).subscribers, "contract")


def churn_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per contract type, the share of subscribers still there after each month of tenure."""
    return C.survival_curve(ChurnStudy(spark, folder).subscribers)


def churn_rate_by_internet(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers and churn rate per internet service, highest rate first."""
    return C.churn_rate_by(ChurnStudy(spark, folder).subscribers, "internet_service")


def churn_rate_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers and churn rate per payment method, highest rate first."""
    return C.churn_rate_by(ChurnStudy(spark, folder).subscribers, "payment_method")


def churn_rate_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribers and churn rate per tenure band in band order."""
    return C.churn_rate_by_tenure(ChurnStudy(spark, folder).subscribers)


def churn_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The model's design matrix in long form: one row per subscriber and feature."""
    study = ChurnStudy(spark, folder)
    return C.feature_matrix_long(study.subscribers, study.features)


def churn_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Exact stratified 75/25 split; rows are picked within each class by a seeded hash."""
    return ChurnStudy(spark, folder).split.select("customer_id", "churn_flag", "is_test")


def churn_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the model, keep it (coefficients with the scaler's mean and scale) as a table, return it."""
    return _keep_model(ChurnStudy(spark, folder)).select("feature", "coefficient")


def _keep_model(study: ChurnStudy) -> DataFrame:
    """Publish the study's model with the folder it was trained on; the table as read back."""
    spark = study.spark
    table = study.model.table(spark).withColumn("trained_on", F.lit(study.folder))
    _, location = write_table(table, table_path(spark, "churn", "churn_model"))
    return spark.read.parquet(location)


def _kept_model(study: ChurnStudy) -> C.ChurnModel:
    """The published model if it was trained on the study's folder, else a new one, then published."""
    kept = read_current(study.spark, table_path(study.spark, "churn", "churn_model"))
    if kept is None or "trained_on" not in kept.columns or kept.first()["trained_on"] != study.folder:
        kept = _keep_model(study)
    return C.ChurnModel.from_table(kept)


def retention_campaign_list(spark: SparkSession, folder: str) -> DataFrame:
    """Who of the current subscribers gets which retention offer, with the yearly revenue at stake.

    Scores with the kept model and scaler; a model is fitted only where none was kept for these tables.
    """
    study = ChurnStudy(spark, folder)
    return C.retention_offers(study.subscribers, _kept_model(study), study.features)


def retention_offer_payoff(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly revenue that each contract or auto-pay offer of the campaign can be expected to protect."""
    study = ChurnStudy(spark, folder)
    counts = {r["churn_flag"]: r["count"] for r in study.subscribers.groupBy("churn_flag").count().collect()}
    tested = C.class_test_sizes(counts, study.test)
    prior_odds = (counts[1] - tested[1]) / (counts[0] - tested[0])
    return C.offer_payoff(study.subscribers, _kept_model(study), study.features, prior_odds)


def churn_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Churn probability and predicted class (p >= 0.5) for every test subscriber."""
    return ChurnStudy(spark, folder).scores.select("customer_id", "churn_flag", "churn_prob", "predicted")


def churn_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC of the model on the test rows, ties counting half."""
    return C.roc_auc(ChurnStudy(spark, folder).scores)


def churn_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    return C.classification_report(ChurnStudy(spark, folder).scores)


def churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Model coefficients from most churn-reducing to most churn-increasing, with direction."""
    study = ChurnStudy(spark, folder)
    return C.driver_ranking(study.model.table(spark)).orderBy("rank")


def revenue_at_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Test subscribers with churn probability at least 0.7 and twelve months of their charges."""
    return C.revenue_at_risk(ChurnStudy(spark, folder).scores)


def churn_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Churn rate among the top fifth of test scores relative to the overall test churn rate."""
    return C.lift_at(ChurnStudy(spark, folder).scores)


def churn_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study: publish the clean table, the model and scores, and export every report."""
    study = ChurnStudy(spark, folder)
    _, clean = write_table(study.subscribers, table_path(spark, "churn", "subscriber_clean"))
    study.__dict__["subscribers"] = spark.read.parquet(clean)
    _keep_model(study)
    _, scored = write_table(study.scores, table_path(spark, "churn", "churn_scores"))
    scores = spark.read.parquet(scored)
    subs = study.subscribers
    reports = {
        "churn_rate_overall": C.churn_overall(subs),
        "churn_rate_by_contract": C.churn_rate_by(subs, "contract"),
        "churn_rate_by_internet": C.churn_rate_by(subs, "internet_service"),
        "churn_rate_by_payment": C.churn_rate_by(subs, "payment_method"),
        "churn_rate_by_tenure_band": C.churn_rate_by_tenure(subs),
        "churn_auc": C.roc_auc(scores),
        "churn_classification_report": C.classification_report(scores),
        "churn_drivers": C.driver_ranking(study.model.table(spark)),
        "revenue_at_risk": C.revenue_at_risk(scores),
        "churn_lift": C.lift_at(scores),
    }
    written = export_reports(reports, table_path(spark, "churn_reports"))
    rows = [(name, path, n) for name, (path, n) in written.items()]
    return spark.createDataFrame(rows, "report string, path string, rows bigint")
