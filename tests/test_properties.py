"""Results do not depend on how rows are spread over partitions."""

import pytest

from quarry.plans import churn, housing, retail


@pytest.mark.parametrize("job", [retail.yearly_growth, retail.rfm_scores, retail.kpi_scorecard,
                                 churn.churn_train_test_split, housing.conversion_ratio],
                         ids=lambda j: j.__name__)
def test_same_result_for_any_partition_count(spark, tiny, job):
    results = []
    for parts in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(sorted(job(spark, tiny).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
