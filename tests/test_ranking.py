"""Distributed exact ranks against Spark's single-partition window functions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators.dedupe import first_per_key
from quarry.operators.ranking import equal_tiles, global_row_number, top_n


def test_global_row_number_matches_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 613).alias("v"), F.col("id").alias("k"))
    ours = global_row_number(df, [F.desc("v"), F.asc("k")], partitions=7)
    ref = df.withColumn("rn_ref", F.row_number().over(Window.orderBy(F.desc("v"), F.asc("k"))))
    joined = ours.join(ref, ["v", "k"])
    assert joined.count() == 5000
    assert joined.where(F.col("rn") != F.col("rn_ref")).count() == 0


def test_heavy_tie_does_not_break_numbering(spark):
    # One value holds most rows, as a skewed key would.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 < 7, 1).otherwise(F.col("id")).alias("v"),
                                     F.col("id").alias("k"))
    ours = global_row_number(df, ["v", "k"], partitions=5)
    assert sorted(r[0] for r in ours.select("rn").collect()) == list(range(1, 3001))


def test_equal_tiles_match_ntile(spark):
    for n in (1, 4, 5, 7, 23, 100):
        df = spark.range(0, n).withColumn("rn", F.col("id") + 1)
        ours = df.withColumn("t", equal_tiles(F.col("rn"), F.lit(n), 5))
        ref = ours.withColumn("t_ref", F.ntile(5).over(Window.orderBy("rn")))
        assert ref.where(F.col("t") != F.col("t_ref")).count() == 0, n


def test_top_n_numbers_in_order(spark):
    df = spark.createDataFrame([("a", 5), ("b", 9), ("c", 9), ("d", 1)], "k string, v int")
    got = [(r["rank"], r["k"]) for r in top_n(df, [F.desc("v"), F.asc("k")], 3).orderBy("rank").collect()]
    assert got == [(1, "b"), (2, "c"), (3, "a")]


def test_first_per_key_takes_the_smallest_order(spark):
    rows = spark.createDataFrame([("x", 3, "late"), ("x", 1, "first"), ("y", 2, "only")],
                                 "id string, row_id long, name string")
    first = first_per_key(rows, "id", "row_id", ["row_id", "name"])
    assert sorted((r.id, r.name) for r in first.collect()) == [("x", "first"), ("y", "only")]


def test_running_max_before_matches_cummax(spark):
    import numpy as np
    import pandas as pd

    from quarry.operators.ranking import running_max_before

    rng = np.random.default_rng(5)
    vals = rng.integers(0, 50, 2000).astype(float)
    vals[:3] = np.nan
    pdf = pd.DataFrame({"k": rng.permutation(2000), "v": vals})
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    got = running_max_before(df, "k", "v", partitions=7).toPandas().set_index("k").sort_index()["prev_max"]
    ordered = pdf.set_index("k").sort_index()["v"]
    ref = ordered.fillna(-np.inf).cummax().shift(1).replace(-np.inf, np.nan)
    assert np.allclose(got.to_numpy(float), ref.to_numpy(float), equal_nan=True)
