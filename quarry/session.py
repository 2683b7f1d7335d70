"""Session helpers: building a session and locating shared storage.

Jobs never pick machine-local scratch space. Intermediate tables go under the
folder named by ``spark.quarry.tables.dir`` or, when that is unset, under the
session's ``spark.sql.warehouse.dir``. Lineage cuts use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

TABLES_CONF = "spark.quarry.tables.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app: str = "quarry",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time zone, adaptive execution with partition coalescing and
    skew-join splitting, Arrow for pandas exchange, RocksDB for streaming
    state (kept off the JVM heap, checkpointed incrementally), UI off.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *[p.strip("/") for p in parts]])


def tables_root(spark: SparkSession) -> str:
    """Folder where jobs write the tables they produce.

    On a cluster it must be named, as Spark's own default could be on one machine only.
    """
    root = spark.conf.get(TABLES_CONF, None)
    if not root:
        given = spark.sparkContext.getConf()
        if not given.get("spark.master", "local").startswith("local") and not given.get("spark.sql.warehouse.dir", None):
            raise ValueError(f"set {TABLES_CONF} to a folder that the driver and all executors share")
        root = _join(spark.conf.get("spark.sql.warehouse.dir"), "quarry")
    return root


def table_path(spark: SparkSession, *parts: str) -> str:
    return _join(tables_root(spark), *parts)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared checkpoint folder from ``spark.checkpoint.dir``.

    When a local session names none, a folder under the tables root is used and set
    on the context (the setting itself cannot change in a running session). On a
    cluster that folder could be on one machine only, so the setting is required.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not sc.getConf().get("spark.master", "local").startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = _join(tables_root(spark), "_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def checkpoint_path(spark: SparkSession, *parts: str) -> str:
    return _join(checkpoint_root(spark), *parts)


def stored(df, *name: str):
    """Write ``df`` as Parquet under the checkpoint folder and return it read back.

    A one-pass lineage cut for frames reused by many later stages; a lost
    executor then recomputes from the stored files, not from the raw inputs.
    """
    import uuid

    spark = df.sparkSession
    path = checkpoint_path(spark, "stored", *name, uuid.uuid4().hex)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
