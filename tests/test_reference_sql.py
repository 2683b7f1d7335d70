"""Each job with reference SQL returns the same rows as DuckDB over the same tables."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pytest

from quarry.plans import churn, housing, incidents, retail
from quarry.plans.sql import names, reference_sql

TABLES = ["delay_codes", "delay_log", "retail_extract", "subscribers", "housing_panel"]
MODULES = [incidents, retail, churn, housing]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(folder) / (t + '.parquet')}')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None or (not isinstance(v, (list, tuple)) and pd.isna(v)):
            return None
        if isinstance(v, pd.Timestamp):
            return v.date() if v == v.normalize() else v
        if hasattr(v, "item"):
            v = v.item()
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return round(float(v), 6)
        return v
    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=2e-6)
    return a == b


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, data_dir, tables, name):
    folder = str(data_dir / tables)
    ours = job(name)(spark, folder).toPandas()
    ref = duck(folder, reference_sql(name))
    assert list(ours.columns) == list(ref.columns)
    assert len(ours) == len(ref)
    a, b = normalise(ours), normalise(ref)
    bad = [(x, y) for x, y in zip(a, b) if not all(close(u, v) for u, v in zip(x, y))]
    assert not bad, bad[:3]
