"""Retention offers and leading indicators against pandas versions; spans of disruptions on small rows."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from quarry.operators import incidents as I
from quarry.operators import panel as P
from quarry.plans import churn, housing
from quarry.sources.tables import read_table


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_retention_offers(spark, data_dir, tables):
    folder = str(data_dir / tables)
    offers = churn.retention_campaign_list(spark, folder).toPandas().set_index("customer_id")
    subs = churn.ChurnStudy(spark, folder).subscribers.toPandas().set_index("customer_id")
    stay = subs[subs.churn_flag == 0].loc[offers.index]
    assert len(offers) == (subs.churn_flag == 0).sum()
    assert (offers.high_risk == (offers.churn_prob >= 0.7)).all()
    assert (offers.contract_offer == (offers.high_risk & (stay.contract == "Monthly"))).all()
    assert (offers.onboarding_call == ((stay.internet_service == "Fibre") & (stay.tenure <= 3))).all()
    assert (offers.autopay_offer == (stay.payment_method == "E-cheque")).all()
    scores = churn.churn_scores(spark, folder).where("churn_flag = 0").toPandas().set_index("customer_id")
    assert np.allclose(offers.churn_prob.loc[scores.index], scores.churn_prob, atol=1e-9)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_offer_payoff(spark, data_dir, tables):
    folder = str(data_dir / tables)
    payoff = churn.retention_offer_payoff(spark, folder).toPandas()
    offers = churn.retention_campaign_list(spark, folder).toPandas().set_index("customer_id")
    for offer in ("contract", "autopay"):
        assert set(payoff[payoff.offer == offer].customer_id) == set(offers.index[offers[f"{offer}_offer"]])
    assert not payoff.duplicated(["customer_id", "offer"]).any()

    train = churn.churn_train_test_split(spark, folder).where("not is_test").toPandas().churn_flag
    p = offers.churn_prob.loc[payoff.customer_id].to_numpy()
    odds = p / (1 - p) * (train == 1).sum() / (train == 0).sum()
    assert np.allclose(payoff.prob_now, odds / (1 + odds), atol=1e-9)

    model = churn._kept_model(churn.ChurnStudy(spark, folder))
    weight = dict(zip(model.names, np.array(model.coefficients) / model.scales))
    change = {"contract": weight.get("contract_Annual", 0) - weight.get("contract_Monthly", 0),
              "autopay": weight.get("payment_method_Card on file (auto)", 0) - weight.get("payment_method_E-cheque", 0)}
    after = odds * np.exp(payoff.offer.map(change).to_numpy())
    assert np.allclose(payoff.prob_after, after / (1 + after), atol=1e-9)
    gain = offers.yearly_charges.loc[payoff.customer_id].to_numpy() * (payoff.prob_now - payoff.prob_after)
    assert np.allclose(payoff.revenue_protected, gain, equal_nan=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lead_indicators(spark, data_dir, tables):
    folder = str(data_dir / tables)
    got = housing.completion_lead_indicators(spark, folder).toPandas().set_index(["district", "indicator", "lead_months"])
    smooth = housing.housing_series_smooth(spark, folder).where("target = 'Total'").toPandas()
    assert len(got) == smooth.district.nunique() * 3 * 24
    parsed = P.parsed_sheet(read_table(spark, folder, "housing_panel"))
    raw = parsed.where("period is not null and permits is not null").toPandas().sort_values("sheet_row")
    permits = raw.groupby("period").permits.first()
    permits.index = pd.PeriodIndex(permits.index, freq="M")
    for district, rows in list(smooth.groupby("district"))[:6]:
        y = pd.Series(rows.y.to_numpy(), pd.PeriodIndex(rows.period, freq="M")).sort_index()
        stock = pd.Series(rows.uc.to_numpy(), pd.PeriodIndex(rows.period, freq="M")).sort_index()
        for name, values in (("permits", permits), ("under_construction", stock)):
            for lead in (1, 7, 24):
                x = values.reindex(y.index - lead).to_numpy()
                ok = ~np.isnan(x)
                row = got.loc[(district, name, lead)]
                assert row.months == ok.sum()
                if ok.sum() > 1 and np.ptp(x[ok]) and np.ptp(y[ok]):
                    assert row.correlation == pytest.approx(np.corrcoef(x[ok], y[ok])[0, 1], abs=1e-9)
                else:
                    assert pd.isna(row.correlation)


def test_starts_are_smoothed_like_completions(spark, tiny):
    parsed = P.parsed_sheet(read_table(spark, tiny, "housing_panel"))
    both = P.smooth_series(P.load_panel(parsed, (*P.MEASURES, "starts")), extra=("starts",))
    swapped = P.smooth_series(P.load_panel(parsed.withColumn("completions", parsed.starts)))
    keys = ["district", "target", "period"]
    assert both.select(*keys, "starts").exceptAll(swapped.select(*keys, "y")).count() == 0


def test_disruptions_touch_and_cross_midnight(spark):
    rows = [("YU", date(2024, 1, 1), "23:50", 15), ("YU", date(2024, 1, 2), " 0:05 ", 10), ("YU", date(2024, 1, 2), "0:16", 1),
            ("YU", date(2024, 1, 2), "24:00", 5), ("YU", None, "1:00", 5), ("BD", date(2024, 1, 1), "23:50", 2),
            ("BD", date(2024, 1, 1), "23:50", 3000), ("BD", date(2024, 1, 3), "1:00", 1)]
    log = spark.createDataFrame(rows, "line string, event_date date, time string, min_delay int")
    got = [tuple(r) for r in I.disruptions(log).collect()]
    assert got == [("BD", datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 4, 1, 50), 3000, 3, 3003),
                   ("YU", datetime(2024, 1, 1, 23, 50), datetime(2024, 1, 2, 0, 15), 25, 2, 25),
                   ("YU", datetime(2024, 1, 2, 0, 16), datetime(2024, 1, 2, 0, 17), 1, 1, 1)]
