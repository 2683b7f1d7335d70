"""Physical-plan checks: Python stays out of the row path, global ranks avoid a single
partition, scans read only the columns a job uses, and top-k per group is pre-limited."""

import io
import re
from contextlib import redirect_stdout

import pytest

from quarry.plans import churn, housing, incidents, retail


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


JOBS = [incidents.incident_kpis, incidents.top_delay_stations, incidents.monthly_delay_trend,
        retail.yearly_growth, retail.top_customers_by_region, retail.rfm_scores, retail.monthly_sales,
        churn.churn_auc, churn.churn_lift, churn.churn_train_test_split, housing.level_scaled_features,
        housing.conformal_calibration, housing.prediction_intervals]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_row_at_a_time_python(spark, tiny, job):
    text = plan(job(spark, tiny))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [retail.rfm_scores, retail.retail_late_orders, churn.churn_train_test_split,
                                 churn.churn_scores],
                         ids=lambda j: j.__name__)
def test_row_sized_ranks_avoid_one_partition(spark, tiny, job):
    assert "SinglePartition" not in plan(job(spark, tiny))


def test_scans_are_pruned(spark, tiny):
    text = plan(retail.monthly_sales(spark, tiny))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    assert schemas and all("customer_name" not in s and "product_name" not in s for s in schemas)
    text = plan(incidents.incident_kpis(spark, tiny))
    assert all("station" not in s for s in re.findall(r"ReadSchema: struct<([^>]*)>", text))


def test_top_k_per_group_is_limited_before_shuffle(spark, tiny):
    assert "WindowGroupLimit" in plan(retail.top_customers_by_region(spark, tiny))
