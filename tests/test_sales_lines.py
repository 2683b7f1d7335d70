"""Reports that need the order lines several times find them stored, de-duplicated, or partitioned as they need them."""

import pytest

from quarry.plans import retail
from quarry.sources.tables import SCHEMAS


@pytest.fixture
def folder(spark, tmp_path):
    schema = SCHEMAS["retail_extract"]
    known = [{"row_id": i, "customer_id": f"c{i % 2}", "customer_name": f"name {i // 4}", "order_id": f"o{i // 2}", "product_id": "p",
              "order_date": "1/2/2024", "ship_date": "1/3/2024", "sales": 1.0, "profit": 0.5} for i in (*range(6), 5)]
    rows = [tuple(k.get(f) for f in schema.names) for k in known]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/retail_extract.parquet")
    return str(tmp_path)


def test_conflicts_read_the_extract_once(spark, folder):
    conflicts = retail.retail_record_conflicts(spark, folder)
    assert not [f for f in conflicts.inputFiles() if "retail_extract" in f]
    names = [tuple(r)[1:] for r in conflicts.where("column_name = 'customer_name'").orderBy("id").collect()]
    assert names == [("c0", "customer_name", "name 0", "name 1", 1), ("c1", "customer_name", "name 0", "name 1", 1)]


def test_winback_list_reads_the_extract_once(spark, folder):
    assert not [f for f in retail.winback_list(spark, folder).inputFiles() if "retail_extract" in f]


def test_published_orders_need_no_further_exchange(spark, folder, monkeypatch, capsys):
    def explain(tables, root):
        assert tables["customers"].count() == 2
        assert tables["orders"].count() == 3
        capsys.readouterr()
        tables["orders"].explain()

    monkeypatch.setattr(retail, "publish", explain)
    retail.publish_tables(spark.read.parquet(f"{folder}/retail_extract.parquet"))
    plan = capsys.readouterr().out
    assert "InMemoryTableScan" in plan and "ENSURE_REQUIREMENTS" not in plan
