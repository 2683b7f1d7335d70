"""Late-arriving orders against a pandas version over the same valid lines."""

import numpy as np

from quarry.operators import sales as S
from quarry.plans import retail


def test_late_orders_match_pandas(spark, sf001):
    got = {r.lateness: (r.orders, r.max_days_late) for r in retail.retail_late_orders(spark, sf001).collect()}
    v = retail._valid(spark, sf001, ["order_id", "sales"]).toPandas().sort_values("row_id")
    first = v.groupby("order_id").first().sort_values("row_id")
    dates = first["order_date"].map(lambda d: d.toordinal()).to_numpy()
    seen = np.maximum.accumulate(np.concatenate([[dates[0]], dates[:-1]]))
    days = np.maximum(seen - dates, 0)
    days[0] = 0
    assert sum(o for o, _ in got.values()) == len(first)
    assert got["on time"][0] == int((days == 0).sum())
    for lo, hi, label in S.LATENESS_BUCKETS:
        mask = (days >= lo) if hi is None else ((days >= lo) & (days <= hi))
        if mask.any():
            assert got[label] == (int(mask.sum()), int(days[mask].max()))
        else:
            assert label not in got
