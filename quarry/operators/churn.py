"""Churn study operators: profile churn rates, encode features, split, fit, score, evaluate.

The model is a class-balanced, L2-regularised logistic regression on features
standardised by the training rows' mean and population deviation. It is fitted
with MLlib on the executors; only model-sized values (levels, moments,
coefficients, class counts) come back to the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.bins import TENURE_LABELS, band_index, band_label
from quarry.functions.numbers import plain_decimal
from quarry.operators.ranking import global_row_number

CLEAN_COLUMNS = ["customer_id", "contract", "internet_service", "payment_method", "online_security",
                 "tech_support", "paperless_billing", "senior_citizen", "partner", "dependents",
                 "tenure", "monthly_charges", "total_charges", "churn_flag"]
# Categorical model inputs, dummy-coded with the alphabetically first level dropped.
CATEGORICAL = ["contract", "internet_service", "payment_method", "online_security", "tech_support",
               "paperless_billing", "senior_citizen", "partner", "dependents"]
NUMERIC = ["tenure", "monthly_charges"]
INTERCEPT = "(intercept)"


def clean_subscribers(raw: DataFrame) -> DataFrame:
    """One row per customer with numeric total charges and a 0/1 churn flag.

    Rows whose total-charges text is not a plain decimal (blank, null, with a
    thousands comma) are dropped. Repeats are identical rows, so ``distinct``
    removes them with a map-side combining aggregate.
    """
    raw_cols = [c for c in CLEAN_COLUMNS if c != "churn_flag"] + ["churn"]
    return (raw.select(*raw_cols).distinct()
            .withColumn("total_charges", plain_decimal("total_charges"))
            .where(F.col("total_charges").isNotNull())
            .withColumn("churn_flag", F.col("churn").eqNullSafe("Yes").cast("int"))
            .select(*CLEAN_COLUMNS))


def churn_overall(subs: DataFrame) -> DataFrame:
    return subs.agg(F.count(F.lit(1)).alias("customers"),
                    F.sum("churn_flag").cast("long").alias("churned"),
                    F.avg("churn_flag").alias("churn_rate"))


def survival_curve(subs: DataFrame) -> DataFrame:
    """Product-limit estimate of the share of subscribers still there, per contract and tenure.

    Churners left at their tenure; the others count as at risk up to theirs and say nothing about
    later months. Rows are counted per contract and month first, so the windows hold months, not subscribers.
    """
    months = (subs.where(F.col("contract").isNotNull() & F.col("tenure").isNotNull()).groupBy("contract", "tenure")
              .agg(F.count(F.lit(1)).alias("_n"), F.sum("churn_flag").cast("long").alias("churned")))
    order = Window.partitionBy("contract").orderBy("tenure")
    at_risk = months.withColumn("at_risk", F.sum("_n").over(order.rowsBetween(0, Window.unboundedFollowing)))
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("contract", "tenure", "at_risk", "churned", stayed.alias("survival"))


def churn_rate_by(subs: DataFrame, dim: str) -> DataFrame:
    """Customers and churn rate per non-null value of ``dim``, highest rate first."""
    return (subs.where(F.col(dim).isNotNull()).groupBy(dim)
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("churn_flag").alias("churn_rate"))
            .orderBy(F.desc("churn_rate"), dim))


def churn_rate_by_tenure(subs: DataFrame) -> DataFrame:
    idx = band_index("tenure")
    return (subs.withColumn("band_order", idx).where(F.col("band_order").isNotNull())
            .groupBy("band_order")
            .agg(F.count(F.lit(1)).alias("customers"), F.avg("churn_flag").alias("churn_rate"))
            .select(F.col("band_order").cast("int").alias("band_order"),
                    band_label(F.col("band_order"), TENURE_LABELS).alias("tenure_band"),
                    "customers", "churn_rate")
            .orderBy("band_order"))


# ------------------------------------------------------------------ features

def category_levels(subs: DataFrame, cats: list[str] = CATEGORICAL) -> dict[str, list[str]]:
    """Sorted distinct text levels of each categorical column (small by nature)."""
    row = subs.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in cats]).first()
    return {c: list(row[c]) for c in cats}


def feature_exprs(subs: DataFrame, levels: dict[str, list[str]],
                  numeric: list[str] = NUMERIC) -> list[tuple[str, Column]]:
    """(name, expression) per model feature: dummies of every level but the first, then numerics.

    A missing category sets all of its dummies to 0; a missing numeric value
    takes the column mean over all subscribers, so no feature is null.
    """
    feats: list[tuple[str, Column]] = []
    for c, lv in levels.items():
        text = F.col(c).cast("string")
        for level in lv[1:]:
            feats.append((f"{c}_{level}", F.coalesce((text == F.lit(level)).cast("double"), F.lit(0.0))))
    means = subs.agg(*[F.avg(c).alias(c) for c in numeric]).first()
    for c in numeric:
        fill = float(means[c]) if means[c] is not None else 0.0
        feats.append((c, F.coalesce(F.col(c).cast("double"), F.lit(fill))))
    return feats


def feature_matrix_long(subs: DataFrame, feats: list[tuple[str, Column]]) -> DataFrame:
    """(customer_id, feature, value) rows, one per subscriber and feature."""
    cells = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in feats])
    return subs.select("customer_id", F.explode(cells).alias("_c")).select(
        "customer_id", "_c.feature", "_c.value")


# --------------------------------------------------------------------- split

def class_test_sizes(counts: dict[int, int], test: float = 0.25) -> dict[int, int]:
    """Exact stratified test sizes: ceil(n*test) rows shared by largest remainder, ties to the lower class."""
    n = sum(counts.values())
    t = math.ceil(n * test)
    base = {c: (t * k) // n for c, k in counts.items()}
    rema = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    for c in rema[: t - sum(base.values())]:
        base[c] += 1
    return base


def stratified_split(subs: DataFrame, label: str = "churn_flag", id_col: str = "customer_id",
                     test: float = 0.25, seed: int = 42) -> DataFrame:
    """Input rows plus ``is_test`` with exact class shares; rows are chosen by a seeded hash of the id."""
    counts = {int(r[0]): int(r[1]) for r in subs.groupBy(label).count().collect()}
    sizes = class_test_sizes(counts, test)
    below = {c: sum(k for d, k in counts.items() if d < c) for c in counts}
    keyed = subs.withColumn("_h", F.xxhash64(F.lit(seed), F.col(id_col)))
    ranked = global_row_number(keyed, [F.asc(label), F.asc("_h"), F.asc(id_col)], name="_rn")
    offset = F.element_at(F.create_map(*[x for c in counts for x in (F.lit(c), F.lit(below[c]))]),
                          F.col(label))
    quota = F.element_at(F.create_map(*[x for c in counts for x in (F.lit(c), F.lit(sizes[c]))]),
                         F.col(label))
    return (ranked.withColumn("is_test", (F.col("_rn") - offset) <= quota)
            .drop("_h", "_rn"))


# --------------------------------------------------------------------- model

class ChurnModel:
    """Scaler moments and logistic coefficients, with the expressions to score a row."""

    def __init__(self, names: list[str], means: list[float], scales: list[float],
                 coefficients: list[float], intercept: float):
        self.names, self.means, self.scales = names, means, scales
        self.coefficients, self.intercept = coefficients, intercept

    def standardized(self, feats: list[tuple[str, Column]]) -> list[Column]:
        return [((e - F.lit(m)) / F.lit(s)).alias(n)
                for (n, e), m, s in zip(feats, self.means, self.scales)]

    def probability(self, feats: list[tuple[str, Column]], prior_odds: float = 1.0) -> Column:
        """Churn probability per row, if churners and stayers occur in the ratio ``prior_odds``.

        The model is fitted as if both were equally many.
        """
        z = reduce(lambda a, b: a + b,
                   [F.lit(w) * c for w, c in zip(self.coefficients, self.standardized(feats))],
                   F.lit(self.intercept + math.log(prior_odds)))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def table(self, spark) -> DataFrame:
        rows = [(n, float(w), float(m), float(s)) for n, w, m, s in
                zip(self.names, self.coefficients, self.means, self.scales)]
        rows.append((INTERCEPT, float(self.intercept), None, None))
        return spark.createDataFrame(rows, "feature string, coefficient double, mean double, scale double")

    @classmethod
    def from_table(cls, table: DataFrame) -> "ChurnModel":
        rows = table.collect()
        feats = [r for r in rows if r["feature"] != INTERCEPT]
        icpt = [r["coefficient"] for r in rows if r["feature"] == INTERCEPT][0]
        return cls([r["feature"] for r in feats], [r["mean"] for r in feats],
                   [r["scale"] for r in feats], [r["coefficient"] for r in feats], icpt)


def fit_churn_model(train: DataFrame, feats: list[tuple[str, Column]], label: str = "churn_flag",
                    C: float = 1.0, max_iter: int = 2000, tol: float = 1e-9) -> ChurnModel:
    """Standardise on ``train`` and fit the class-balanced L2 logistic model.

    The objective is ``0.5*|w|^2 + C * sum(weight * logloss)`` with weights
    ``n/(2 n_class)``. MLlib minimises ``sum(weight*logloss)/sum(weight) +
    regParam/2*|w|^2``; the balanced weights sum to ``n``, so
    ``regParam = 1/(C*n)`` gives the same optimum.
    """
    names = [n for n, _ in feats]
    base = train.select(F.col(label).cast("double").alias("_y"), *[e.alias(n) for n, e in feats])
    moments = base.agg(F.count(F.lit(1)).alias("_n"), F.sum("_y").alias("_pos"),
                       *[F.avg(n).alias(f"m_{i}") for i, n in enumerate(names)],
                       *[F.stddev_pop(n).alias(f"s_{i}") for i, n in enumerate(names)]).first()
    n, pos = int(moments["_n"]), float(moments["_pos"])
    means = [float(moments[f"m_{i}"]) for i in range(len(names))]
    scales = [float(moments[f"s_{i}"]) or 1.0 for i in range(len(names))]
    w_pos, w_neg = n / (2.0 * pos), n / (2.0 * (n - pos))
    model = ChurnModel(names, means, scales, [0.0] * len(names), 0.0)
    std = base.select("_y", *model.standardized([(nm, F.col(nm)) for nm in names]),
                      F.when(F.col("_y") == 1.0, F.lit(w_pos)).otherwise(F.lit(w_neg)).alias("_w"))
    vec = VectorAssembler(inputCols=names, outputCol="_x").transform(std)
    lr = LogisticRegression(featuresCol="_x", labelCol="_y", weightCol="_w", regParam=1.0 / (C * n),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=tol, family="binomial")
    fitted = lr.fit(vec)
    model.coefficients = [float(v) for v in fitted.coefficients.toArray()]
    model.intercept = float(fitted.intercept)
    return model


def score(subs: DataFrame, model: ChurnModel, feats: list[tuple[str, Column]],
          threshold: float = 0.5, keep: list[str] | None = None) -> DataFrame:
    """Churn probability and predicted class (``p >= threshold``) per row."""
    p = model.probability(feats)
    return (subs.select("customer_id", "churn_flag", *(keep or []), p.alias("churn_prob"))
            .withColumn("predicted", (F.col("churn_prob") >= threshold).cast("int")))


# ---------------------------------------------------------------- evaluation

def roc_auc(scored: DataFrame, label: str = "churn_flag", prob: str = "churn_prob") -> DataFrame:
    """Exact ROC AUC with ties counting half, via the rank-sum (Mann-Whitney) identity.

    Rows get a global rank by score; tied scores share their mean rank.
    AUC = (sum of positive ranks - P(P+1)/2) / (P*N).
    """
    ranked = global_row_number(scored.select(label, prob, "customer_id"),
                               [F.asc(prob), F.asc("customer_id")], name="_rn")
    ties = ranked.groupBy(prob).agg(F.avg("_rn").alias("_mid"), F.sum(label).alias("_pos"),
                                    F.count(F.lit(1)).alias("_n"))
    tot = ties.agg(F.sum("_n").cast("long").alias("test_rows"),
                   F.sum("_pos").cast("long").alias("positives"),
                   F.sum(F.col("_mid") * F.col("_pos")).alias("_rs"))
    p, n = F.col("positives"), F.col("test_rows") - F.col("positives")
    auc = F.when((p > 0) & (n > 0), (F.col("_rs") - p * (p + 1) / 2.0) / (p * n))
    return tot.select(F.coalesce("test_rows", F.lit(0)).alias("test_rows"),
                      F.coalesce("positives", F.lit(0)).alias("positives"), auc.alias("auc"))


def classification_report(scored: DataFrame, label: str = "churn_flag", pred: str = "predicted",
                          names: tuple[str, str] = ("Stayed", "Churned")) -> DataFrame:
    """Per-class precision, recall, F1 and support; accuracy; macro and weighted means."""
    y, yh = F.col(label), F.col(pred)
    c = scored.agg(F.sum(((y == 1) & (yh == 1)).cast("long")).alias("tp"),
                   F.sum(((y == 0) & (yh == 1)).cast("long")).alias("fp"),
                   F.sum(((y == 1) & (yh == 0)).cast("long")).alias("fn"),
                   F.sum(((y == 0) & (yh == 0)).cast("long")).alias("tn"))

    def div(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), F.nullif(b, F.lit(0)).cast("double")), F.lit(0.0))

    tp, fp, fn, tn = (F.coalesce(F.col(k), F.lit(0)) for k in ("tp", "fp", "fn", "tn"))
    stats = {}
    for cls, (hit, false_pos, miss) in ((0, (tn, fn, fp)), (1, (tp, fp, fn))):
        prec, rec = div(hit, hit + false_pos), div(hit, hit + miss)
        stats[cls] = (prec, rec, div(2 * prec * rec, prec + rec), hit + miss)
    total = tp + fp + fn + tn
    acc = div(tp + tn, total)
    (p0, r0, f0, s0), (p1, r1, f1, s1) = stats[0], stats[1]

    def w(a: Column, b: Column) -> Column:
        return div(a * s0 + b * s1, total)

    none = F.lit(None).cast("double")
    rows = [
        (names[0], p0, r0, f0, s0), (names[1], p1, r1, f1, s1),
        ("accuracy", none, none, acc, total),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted avg", w(p0, p1), w(r0, r1), w(f0, f1), total),
    ]
    packed = F.array(*[F.struct(F.lit(n).alias("label"), p.alias("precision"), r.alias("recall"),
                                f.alias("f1"), s.cast("long").alias("support")) for n, p, r, f, s in rows])
    return c.select(F.inline(packed))


def driver_ranking(coefficients: DataFrame) -> DataFrame:
    """Features from most churn-reducing to most churn-increasing coefficient."""
    from pyspark.sql import Window

    feats = coefficients.where(F.col("feature") != INTERCEPT)  # one row per model feature
    return feats.select(
        F.row_number().over(Window.orderBy("coefficient", "feature")).cast("int").alias("rank"),
        "feature", "coefficient",
        F.when(F.col("coefficient") > 0, "increases churn").otherwise("reduces churn").alias("direction"))


def revenue_at_risk(scored: DataFrame, charge: str = "monthly_charges", threshold: float = 0.7,
                    periods: int = 12) -> DataFrame:
    risky = F.col("churn_prob") >= threshold
    return scored.agg(F.sum(risky.cast("long")).alias("high_risk_customers"),
                      (periods * F.coalesce(F.sum(F.when(risky, F.col(charge))), F.lit(0.0)))
                      .alias("revenue_at_risk")).select(
        F.coalesce("high_risk_customers", F.lit(0)).cast("long").alias("high_risk_customers"),
        "revenue_at_risk")


def lift_at(scored: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Churn rate in the top ``floor(n*fraction)`` scores over the overall churn rate."""
    n = scored.count()
    k = int(math.floor(n * fraction))
    ranked = global_row_number(scored.select("customer_id", "churn_flag", "churn_prob"),
                               [F.desc("churn_prob"), F.asc("customer_id")], name="_rn")
    top = F.col("_rn") <= k
    agg = ranked.agg(F.avg(F.when(top, F.col("churn_flag"))).alias("_top"),
                     F.avg("churn_flag").alias("_all"))
    return agg.select(F.lit(k).cast("long").alias("top_rows"),
                      F.try_divide(F.col("_top"), F.nullif(F.col("_all"), F.lit(0.0))).alias("lift"))


def model_inputs(model: ChurnModel, feats: list[tuple[str, Column]]) -> list[tuple[str, Column]]:
    """The features that ``model`` was fitted with, by name; one that no subscriber has any more counts as 0."""
    known = dict(feats)
    return [(name, known.get(name, F.lit(0.0))) for name in model.names]


def retention_offers(subs: DataFrame, model: ChurnModel, feats: list[tuple[str, Column]],
                     threshold: float = 0.7, keep: tuple[str, ...] = ()) -> DataFrame:
    """Churn probability, yearly charges and due offers of every subscriber who has not churned.

    A missing value never earns an offer. ``keep`` names further columns to return.
    """
    scored = (subs.where("churn_flag = 0").withColumn("churn_prob", model.probability(model_inputs(model, feats)))
              .withColumn("high_risk", F.col("churn_prob") >= threshold))
    return scored.select(
        "customer_id", "churn_prob", "high_risk", (12 * F.col("monthly_charges")).alias("yearly_charges"),
        (F.col("high_risk") & F.col("contract").eqNullSafe("Monthly")).alias("contract_offer"),
        (F.col("internet_service").eqNullSafe("Fibre") & F.coalesce(F.col("tenure") <= 3, F.lit(False)))
        .alias("onboarding_call"),
        F.col("payment_method").eqNullSafe("E-cheque").alias("autopay_offer"), *keep)


# What a subscriber who takes the offer changes to.
OFFERED = {"contract": ("contract", "Annual"), "autopay": ("payment_method", "Card on file (auto)")}


def offer_payoff(subs: DataFrame, model: ChurnModel, feats: list[tuple[str, Column]], prior_odds: float) -> DataFrame:
    """Churn probability before and after each due offer is taken, and the yearly revenue that this protects.

    ``prior_odds`` are the training rows with churn over those without. The revenue is negative where
    the change raises churn, and null where the charges are unknown.
    """
    churn = model.probability(model_inputs(model, feats), prior_odds)
    listed = retention_offers(subs.withColumn("prob_now", churn), model, feats, keep=("prob_now", *CATEGORICAL, *NUMERIC))
    due = F.array_compact(F.array(*(F.when(F.col(f"{offer}_offer"), offer) for offer in OFFERED)))
    taken = listed.withColumn("offer", F.explode(due)).withColumns(
        {c: F.when(F.col("offer") == offer, value).otherwise(F.col(c)) for offer, (c, value) in OFFERED.items()})
    return taken.withColumn("prob_after", churn).select(
        "customer_id", "offer", "prob_now", "prob_after",
        (F.col("yearly_charges") * (F.col("prob_now") - F.col("prob_after"))).alias("revenue_protected"))
