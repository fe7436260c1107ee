"""Helpers for tables of rows: numbers within large groups, small settings tables, row places."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.session import materialize


def numbered(rows: DataFrame, group: str, cell: str, order: list[str], name: str) -> DataFrame:
    """Number the rows of each group from 0 without a gap, by ``cell`` and then ``order``.

    Rows are numbered within each cell, and cells start where the one before them ends, so a
    group of any size is spread over its cells. ``group`` and ``cell`` must not be null.
    """
    sizes = rows.groupBy(group, cell).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, cell, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inner = F.row_number().over(Window.partitionBy(group, cell).orderBy(*order))
    placed = rows.withColumn("_inner", inner).join(starts, [group, cell])
    return placed.withColumn(name, F.col("_start") + F.col("_inner") - 1).drop("_start", "_inner")


def settings_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A small table made of settings, as a constant of the plan."""
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def with_place(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs``, and the same with ``_file`` and ``_row``, which tell any two rows apart and keep
    the stored order. Rows that don't come straight from Parquet files are written to some first."""
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    try:
        return docs, docs.select("*", *place)
    except AnalysisException:
        docs = materialize(docs, "rows")
        return docs, docs.select("*", *place)
