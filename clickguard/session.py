"""Session helpers: time zone, shared work folder and table reads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "clickguard", **conf: str) -> SparkSession:
    """A session with the settings the detectors assume (UTC, adaptive execution)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """All times are read and rendered in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Named by ``spark.checkpoint.dir``, which on a cluster must be a shared file system.
    Without it, the checkpoint folder set on the SparkContext is used, or else a folder in
    the warehouse. By default that is a local folder, which is enough for one machine only:
    on a cluster, set ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None) or (current.get() if current.isDefined() else None)
    root = (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")
    if not current.isDefined():
        sc.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the work root, one per run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<data_dir>/<name>.parquet``."""
    pin_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder below the shared work
    folder and return it read back. Used where several parts of a plan consume the
    same costly input: it is computed once, and the lineage is cut, so a lost
    executor re-reads the table instead of recomputing it."""
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
