"""Readers and writers: CSV extracts with quoting, stacked yearly files, report export."""

import pytest
from pyspark.sql import types as T

from quarry.sources.extracts import read_extract, union_extracts
from quarry.sources.sinks import export_reports, write_tables
from quarry.sources.versions import read_current_set


def test_csv_extract_round_trip(spark, tmp_path):
    # Made-up lookup rows: a quoted comma, CRLF line ends and a mis-decoded dash.
    text = '_id,CODE,DESCRIPTION\r\n1,ABC,"DOOR, SIGNAL"\r\n2, xyz ,FIRE â\u0080\u0093 ZONE\r\n'
    (tmp_path / "codes.csv").write_bytes(text.encode("utf-8"))
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("code", T.StringType()),
                           T.StructField("description", T.StringType())])
    df = read_extract(spark, str(tmp_path / "codes.csv"), schema=schema)
    rows = sorted(df.collect())
    assert rows[0]["description"] == "DOOR, SIGNAL"
    assert rows[1]["code"] == " xyz "
    inferred = read_extract(spark, str(tmp_path / "codes.csv"))
    assert inferred.columns == ["_id", "code", "description"]


def test_union_keeps_duplicates_and_fills_missing(spark):
    a = spark.createDataFrame([(1, "x")], "id int, code string")
    b = spark.createDataFrame([(1, "x", 5)], "id int, code string, minutes int")
    out = union_extracts(a, b, a)
    assert out.count() == 3
    assert sorted(r["minutes"] is None for r in out.collect()) == [False, True, True]


def test_write_tables_reports_counts(spark, tmp_path):
    tables = {"a": spark.range(3), "b": spark.range(0)}
    counts = {r.table_name: r.row_count for r in write_tables(spark, tables, str(tmp_path / "t")).collect()}
    assert counts == {"a": 3, "b": 0}
    assert read_current_set(spark, str(tmp_path / "t"), ["a"])["a"].count() == 3


def test_export_keeps_column_order(spark, tmp_path):
    df = spark.createDataFrame([(1, "x")], "n int, s string")
    paths = export_reports({"r": df}, str(tmp_path / "out"), {"r": ["s", "n"]})
    assert paths["r"][1] == 1
    back = spark.read.option("header", True).csv(paths["r"][0])
    assert back.columns == ["s", "n"] and back.collect()[0]["s"] == "x"


def test_checkpoint_root_without_setting(monkeypatch, spark):
    from quarry import session

    class Conf:
        def get(self, key, default=None):
            return default

    class Ctx:
        def __init__(self):
            self.dir = None

        def getConf(self):
            return Conf()

        def getCheckpointDir(self):
            return self.dir

        def setCheckpointDir(self, d):
            self.dir = d

    class FakeSession:
        conf = type("C", (), {"get": lambda self, k, d=None: {"spark.sql.warehouse.dir": "/w"}.get(k, d)})()
        sparkContext = Ctx()

    fake = FakeSession()
    assert session.checkpoint_root(fake) == "/w/quarry/_checkpoints"
    assert fake.sparkContext.dir == "/w/quarry/_checkpoints"


def test_tables_root_must_be_shared_on_a_cluster(monkeypatch):
    from types import SimpleNamespace

    from quarry import session

    def fake(**settings):
        get = lambda key, default=None: settings.get(key, default)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default="/default": get(key, default)),
                               sparkContext=SimpleNamespace(getConf=lambda: SimpleNamespace(get=get)))

    with pytest.raises(ValueError, match="spark.quarry.tables.dir"):
        session.tables_root(fake(**{"spark.master": "yarn"}))
    assert session.tables_root(fake(**{"spark.master": "yarn", "spark.quarry.tables.dir": "hdfs:///t"})) == "hdfs:///t"
    assert session.tables_root(fake(**{"spark.master": "yarn", "spark.sql.warehouse.dir": "hdfs:///w"})) == "hdfs:///w/quarry"
    assert session.tables_root(fake(**{"spark.master": "local[2]"})) == "/default/quarry"
