"""Stream folds on small arrivals: late rows, repeats, broken attempts and batches that run again."""

from datetime import date, datetime

from quarry.sources.tables import SCHEMAS
from quarry.sources.versions import stamp
from quarry.streaming import incidents as SI
from quarry.streaming import sales as SS

LOG = ("log_id long, date string, time string, day string, station string, code string, min_delay int, "
       "line string, logged_at timestamp")


def logged(log_id, day, when, minutes=5):
    return log_id, day, "10:15", "Monday", "KIPLING STATION", "A1", minutes, "BD", datetime.fromisoformat(f"{when}T12:00")


def arrivals():
    late = logged(3, "2024-04-29", "2024-04-30", 7)
    return [[logged(1, "2024-06-01", "2024-06-01"), logged(2, "2024-06-01", "2024-06-02")],
            [late, logged(2, "2024-06-01", "2024-06-02")],
            [late, late, logged(4, "2024-06-03", "2024-06-03")]]


def test_late_rows_and_repeats_count_once(spark, tmp_path):
    landing, table, checkpoint = (f"{tmp_path}/{n}" for n in ("landing", "table", "checkpoint"))
    codes = spark.createDataFrame([(1, "A1", "Cause")], "code_id int, code string, description string")
    for i, rows in enumerate(arrivals()):
        if i:  # left by a job that broke off while it wrote this batch
            first = spark.read.parquet(f"{table}/months/batch=0").drop("attempt")
            first.write.parquet(f"{table}/months/batch={i}/attempt={stamp()}")
        spark.createDataFrame(rows, LOG).coalesce(1).write.parquet(f"{landing}/arrival={i}")
        SI.start_monthly_delay(spark, landing, codes, table, checkpoint).awaitTermination()
    got = [(r.month, r.incidents, r.total_min) for r in SI.read_monthly_delay(spark, table).collect()]
    assert [g[1:] for g in got] == [(1, 7), (0, 0), (3, 15)]
    assert str(got[0][0])[:7] == "2024-04"


def test_incident_batch_that_runs_again_changes_nothing(spark, tmp_path):
    codes = spark.createDataFrame([(1, "A1", "Cause")], "code_id int, code string, description string")
    for i in (0, 1, 1, 2):
        SI.append_incidents(spark.createDataFrame(arrivals()[i], LOG), i, codes, f"{tmp_path}/incidents")
    rows = SI.read_incidents(spark, f"{tmp_path}/incidents").orderBy("log_id").collect()
    assert [(r.log_id, r.event_date, r.description) for r in rows] == [
        (1, date(2024, 6, 1), "Cause"), (2, date(2024, 6, 1), "Cause"),
        (3, date(2024, 4, 29), "Cause"), (4, date(2024, 6, 3), "Cause")]


def test_smallest_row_id_gives_the_record(spark, tmp_path):
    schema = SCHEMAS["retail_extract"]

    def lines(*rows):
        known = [{"row_id": i, "customer_id": c, "customer_name": n, "order_id": f"o{i}", "product_id": "p",
                  "order_date": "1/2/2024", "ship_date": "1/3/2024", "sales": 1.0, "profit": 0.5} for i, c, n in rows]
        return spark.createDataFrame([tuple(k.get(f) for f in schema.names) for k in known], schema)

    batches = [lines((5, "x", "late"), (6, "y", "only")), lines((2, "x", "earlier"), (6, "y", "only"), (9, "z", "new"))]
    for i in (0, 1, 1):
        SS.merge_dimensions(spark, batches[i], i, str(tmp_path))
        SS.merge_monthly_sales(spark, batches[i], i, f"{tmp_path}/rollup")
    names = SS.read_dimension(spark, str(tmp_path), "customers").orderBy("customer_id").collect()
    assert [(r.customer_id, r.customer_name) for r in names] == [("x", "earlier"), ("y", "only"), ("z", "new")]
    assert sorted(r.row_id for r in SS.read_order_items(spark, str(tmp_path)).collect()) == [2, 5, 6, 9]
    assert [(r.sales, r.profit, r.orders) for r in SS.read_monthly_sales(spark, f"{tmp_path}/rollup").collect()] == [(4, 2, 4)]


def land_in_many_files(spark, folder):
    log = spark.createDataFrame([logged(i, "2024-06-01", "2024-06-01") for i in range(6)], LOG)
    log.repartition(6).write.parquet(f"{folder}/arrival=0")
    return spark.createDataFrame([(1, "A1", "Cause")], "code_id int, code string, description string")


def test_disruptions_take_a_delivery_of_many_files_as_one_batch(spark, tmp_path):
    codes = land_in_many_files(spark, tmp_path / "log")
    SI.start_line_disruptions(spark, f"{tmp_path}/log", codes, f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    assert [r.incidents for r in SI.read_line_disruptions(spark, f"{tmp_path}/table").collect()] == [6]
    assert [p.name for p in (tmp_path / "table/disruptions").glob("batch=*")] == ["batch=0"]


def test_monthly_delay_takes_a_delivery_of_many_files_as_one_batch(spark, tmp_path):
    codes = land_in_many_files(spark, tmp_path / "log")
    SI.start_monthly_delay(spark, f"{tmp_path}/log", codes, f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    assert [r.incidents for r in SI.read_monthly_delay(spark, f"{tmp_path}/table").collect()] == [6]
    assert [p.name for p in (tmp_path / "table/months").glob("batch=*")] == ["batch=0"]


def test_monthly_delay_stores_only_what_totals_and_later_batches_need(spark, tmp_path):
    codes = land_in_many_files(spark, tmp_path / "log")
    SI.start_monthly_delay(spark, f"{tmp_path}/log", codes, f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    stored = spark.read.parquet(f"{tmp_path}/table/incidents").drop("batch", "attempt")
    assert sorted(stored.columns) == ["event_date", "log_id", "logged_on", "min_delay"]


def land_sales_in_many_files(spark, folder):
    schema = SCHEMAS["retail_extract"]
    known = [{"row_id": i, "customer_id": "x", "order_id": f"o{i}", "product_id": "p", "order_date": "1/2/2024",
              "ship_date": "1/3/2024", "sales": 1.0, "profit": 0.5} for i in range(6)]
    lines = spark.createDataFrame([tuple(k.get(f) for f in schema.names) for k in known], schema)
    lines.repartition(6).write.parquet(f"{folder}/arrival=0")


def test_upsert_takes_a_delivery_of_many_files_as_one_batch(spark, tmp_path):
    land_sales_in_many_files(spark, tmp_path / "extract")
    for _ in range(2):  # the second start finds nothing new
        SS.start_dimension_upsert(spark, f"{tmp_path}/extract", f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    assert SS.read_order_items(spark, f"{tmp_path}/table").count() == 6
    assert sorted(p.name for p in (tmp_path / "table/customers").glob("batch=*")) == ["batch=-1", "batch=0"]
    assert len([*(tmp_path / "table/customers/batch=-1").glob("attempt=*")]) == 1


def test_monthly_sales_take_a_delivery_of_many_files_as_one_batch(spark, tmp_path):
    land_sales_in_many_files(spark, tmp_path / "extract")
    SS.start_monthly_sales(spark, f"{tmp_path}/extract", f"{tmp_path}/table", f"{tmp_path}/progress").awaitTermination()
    assert [(r.sales, r.orders) for r in SS.read_monthly_sales(spark, f"{tmp_path}/table").collect()] == [(6, 6)]
    assert sorted(p.name for p in (tmp_path / "table/monthly").glob("batch=*")) == ["batch=-1", "batch=0"]
