"""Output tables: versioned folders, typed empty tables and a format pass-through.

A table lives in versioned folders ``<root>/v=<n>``. Starting fresh (``reset``)
opens the next version instead of deleting anything, so a stream's output and
its checkpoint, which live inside one version, are reset together and the old
version stays readable until its owner removes it.

``replace_table`` writes a whole table as the next version. Readers that ask
``current_table`` move to it once it is complete, so a failed write changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _versions(spark: SparkSession, root: str, complete: bool = False) -> list[int]:
    """Version numbers below ``root``, or only those whose base table was written to its end."""
    jvm = spark.sparkContext._jvm
    hroot = jvm.org.apache.hadoop.fs.Path(root)
    fs = hroot.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hroot):
        return []
    out = []
    for st in fs.listStatus(hroot):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v=") and name[2:].isdigit() and (
            not complete or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "base/_SUCCESS"))
        ):
            out.append(int(name[2:]))
    return sorted(out)


def init_table(spark: SparkSession, root: str, schema: T.StructType, reset: bool = False) -> str:
    """The folder of the table's current version, creating an empty typed table
    when there is none or when ``reset`` asks for a fresh one."""
    whole = _versions(spark, root, complete=True)
    if whole and not reset:
        return f"{root}/v={whole[-1]}"
    versions = _versions(spark, root)
    path = f"{root}/v={(versions[-1] + 1) if versions else 0}"
    spark.createDataFrame([], schema).write.parquet(f"{path}/base")
    return path


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the table's newest complete version."""
    return spark.read.parquet(f"{root}/v={_versions(spark, root, complete=True)[-1]}/base")


def replace_table(df: DataFrame, root: str) -> None:
    """Write ``df``, which may read the current version, as the table's next version."""
    last = max(_versions(df.sparkSession, root), default=-1)
    df.write.parquet(f"{root}/v={last + 1}/base")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", **options: str) -> None:
    """Write through any installed data source (Parquet by default); options pass through."""
    df.write.format(fmt).mode(mode).options(**options).save(path)
