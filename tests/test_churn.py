"""Churn model checks: exact split sizes, the fitted optimum against Newton's method, and
AUC / lift / report against brute-force versions on the returned scores."""

import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import churn as C
from quarry.plans.churn import ChurnStudy


def test_class_test_sizes():
    assert C.class_test_sizes({0: 10, 1: 10}) == {0: 3, 1: 2}
    sizes = C.class_test_sizes({0: 5163, 1: 1869})
    assert sum(sizes.values()) == math.ceil(0.25 * 7032)
    assert sizes == {0: 1291, 1: 467}


def newton_logistic(x, y, weights, iters=50):
    """Minimise 0.5*|w|^2 + sum(weight * logloss), intercept unpenalised."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(d + 1)
    pen = np.eye(d + 1)
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = xa.T @ (weights * (p - y)) + pen @ beta
        hess = (xa * (weights * p * (1 - p))[:, None]).T @ xa + pen
        beta -= np.linalg.solve(hess, grad)
    return beta


def test_model_matches_newton_and_scores_are_consistent(spark, sf001):
    study = ChurnStudy(spark, sf001)
    split = study.split
    counts = {r[0]: r[1] for r in split.groupBy("is_test").count().collect()}
    n = sum(counts.values())
    assert counts[True] == math.ceil(0.25 * n)

    names = [nm for nm, _ in study.features]
    train = split.where(~F.col("is_test")).select("churn_flag", *[e.alias(nm) for nm, e in study.features])
    pdf = train.toPandas()
    x = pdf[names].to_numpy(float)
    y = pdf["churn_flag"].to_numpy(float)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    z = (x - x.mean(axis=0)) / sd
    w = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    beta = newton_logistic(z, y, w)
    model = study.model
    assert abs(model.intercept - beta[0]) < 1e-3
    assert np.max(np.abs(np.array(model.coefficients) - beta[1:])) < 1e-3

    scores = study.scores.toPandas()
    auc = C.roc_auc(study.scores).first()
    pos = scores[scores.churn_flag == 1].churn_prob.to_numpy()
    neg = scores[scores.churn_flag == 0].churn_prob.to_numpy()
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert auc["test_rows"] == len(scores) and auc["positives"] == len(pos)
    assert abs(auc["auc"] - brute) < 1e-12
    assert auc["auc"] >= 0.70

    ordered = scores.sort_values(["churn_prob", "customer_id"], ascending=[False, True])
    k = int(math.floor(0.2 * len(scores)))
    lift = C.lift_at(study.scores).first()
    assert lift["top_rows"] == k
    assert abs(lift["lift"] - ordered.churn_flag.iloc[:k].mean() / scores.churn_flag.mean()) < 1e-12

    report = {r["label"]: r for r in C.classification_report(study.scores).collect()}
    tp = ((scores.predicted == 1) & (scores.churn_flag == 1)).sum()
    fp = ((scores.predicted == 1) & (scores.churn_flag == 0)).sum()
    assert abs(report["Churned"]["precision"] - tp / (tp + fp)) < 1e-12
    assert abs(report["accuracy"]["f1"] - (scores.predicted == scores.churn_flag).mean()) < 1e-12


def test_auc_ties_count_half(spark):
    scored = spark.createDataFrame([("a", 1, 0.5), ("b", 0, 0.5), ("c", 1, 0.9), ("d", 0, 0.1)],
                                   "customer_id string, churn_flag int, churn_prob double")
    assert C.roc_auc(scored).first()["auc"] == (1 + 1 + 1 + 0.5) / 4
    one_class = scored.where(F.col("churn_flag") == 1)
    assert C.roc_auc(one_class).first()["auc"] is None


def test_report_with_a_class_never_predicted(spark):
    scored = spark.createDataFrame([("a", 1, 0), ("b", 0, 0), ("c", 1, 0)],
                                   "customer_id string, churn_flag int, predicted int")
    rows = {r["label"]: r for r in C.classification_report(scored).collect()}
    assert rows["Churned"]["precision"] == 0.0 and rows["Churned"]["f1"] == 0.0
    assert rows["Stayed"]["support"] == 1 and rows["accuracy"]["support"] == 3


def test_odd_rows_give_complete_features(spark, odd):
    study = ChurnStudy(spark, odd)
    long = C.feature_matrix_long(study.subscribers, study.features)
    assert long.where(F.col("value").isNull()).count() == 0
    assert long.count() == study.subscribers.count() * len(study.features)
