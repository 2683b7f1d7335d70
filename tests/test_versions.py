"""Published tables and micro-batches: readers see complete, committed folders only."""

import pytest
from pyspark.sql import functions as F

from quarry.sources.sinks import publish, write_table
from quarry.sources.versions import read_batches, read_current, read_current_set, stamp, write_attempt


def test_second_publication_replaces_the_first(spark, tmp_path):
    path = f"{tmp_path}/customers"
    assert read_current(spark, path) is None
    write_table(spark.range(10), path)
    write_table(spark.range(4), path)
    spark.range(99).write.parquet(f"{path}/version={stamp()}")  # left by a job that broke off
    assert read_current(spark, path).count() == 4


def test_half_written_attempt_is_ignored(spark, tmp_path):
    folder = f"{tmp_path}/monthly"
    assert read_batches(spark, folder) is None
    spark.range(3).write.parquet(f"{folder}/batch=0/attempt={stamp()}")  # left by a job that broke off
    write_attempt(spark.range(10), folder, 0)
    write_attempt(spark.range(10), folder, 0)
    write_attempt(spark.range(5), folder, 1)
    assert {r.batch: r["count"] for r in read_batches(spark, folder).groupBy("batch").count().collect()} == {0: 10, 1: 5}


def test_broken_publication_leaves_the_complete_old_set(spark, tmp_path):
    root, names = f"{tmp_path}/sales", ["a", "b", "c"]
    assert read_current_set(spark, root, names) is None
    sizes = lambda: [df.count() for df in read_current_set(spark, root, names).values()]
    publish({n: spark.range(3) for n in names}, root)
    for broken in names:  # the job breaks off at each table in turn
        tables = {n: spark.range(9).select(F.raise_error(F.lit("stop"))) if n == broken else spark.range(9) for n in names}
        with pytest.raises(Exception, match="stop"):
            publish(tables, root)
        assert sizes() == [3, 3, 3]
    publish({n: spark.range(5) for n in names}, root)
    assert sizes() == [5, 5, 5]
