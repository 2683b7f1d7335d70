"""Declared schemas of the raw extracts and a reader that enforces them.

The extracts are delivered as text and numbers without cleaning; declaring the
schema keeps a drifted file from silently changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "delay_codes": _schema(("code_id", _I), ("code", _S), ("description", _S)),
    "delay_log": _schema(
        ("log_id", _L), ("source_file", _S), ("date", _S), ("time", _S), ("day", _S),
        ("station", _S), ("code", _S), ("min_delay", _I), ("min_gap", _I), ("bound", _S),
        ("line", _S), ("vehicle", _I), ("logged_at", T.TimestampType())),
    "retail_extract": _schema(
        ("row_id", _L), ("order_id", _S), ("order_date", _S), ("ship_date", _S),
        ("ship_mode", _S), ("customer_id", _S), ("customer_name", _S), ("segment", _S),
        ("city", _S), ("state", _S), ("region", _S), ("postal_code", _S),
        ("product_id", _S), ("product_name", _S), ("category", _S), ("sub_category", _S),
        ("sales", _D), ("quantity", _I), ("discount", _D), ("profit", _D)),
    "subscribers": _schema(
        ("customer_id", _S), ("gender", _S), ("senior_citizen", _I), ("partner", _S),
        ("dependents", _S), ("tenure", _I), ("phone_service", _S), ("multiple_lines", _S),
        ("internet_service", _S), ("online_security", _S), ("online_backup", _S),
        ("device_protection", _S), ("tech_support", _S), ("streaming_tv", _S),
        ("streaming_movies", _S), ("contract", _S), ("paperless_billing", _S),
        ("payment_method", _S), ("monthly_charges", _D), ("total_charges", _S),
        ("churn", _S)),
    "housing_panel": _schema(
        ("sheet_row", _L), ("period", _S), ("regional_district", _S), ("dwelling_type", _S),
        ("has_cmhc", _S), ("completions", _S), ("under_construction", _S), ("starts", _S),
        ("mortgage_5y_rate", _S), ("policy_rate", _S), ("permits_residential", _S)),
}


# Most bytes of landed files that a stream takes into one micro-batch.
BATCH_BYTES = 1 << 30


def table_location(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_location(folder, name))


def landing_stream(spark: SparkSession, name: str, landing: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the files that land for raw table ``name``.

    A micro-batch is bounded by bytes, not by files: its fixed costs are then paid once per
    ``batch_bytes`` of data, however many small files a delivery is cut into.
    """
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes).parquet(landing)
