"""Spool files: the generator writes ``data<digits>.json`` files of one JSON
object per line, and a file connector delivers them line by line.

``read_spool`` reads such a folder as a stream (or bounded), accepting only
file names that match ``data<digits>.json`` exactly; a path glob alone is
looser than that pattern, so the file name from the file metadata is checked
as well. Consumed files are never deleted or moved: the stream's checkpoint
records which files were read, and clearing the folder is left to its owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.schema import RAW_RECORD

# Whole file name: 'data', one or more ASCII digits, '.json' (case-sensitive).
SPOOL_NAME = r"^data[0-9]+\.json\z"


def spool_name_ok(name: F.Column) -> F.Column:
    return name.rlike(SPOOL_NAME)


def spool_lines(records: DataFrame) -> DataFrame:
    """Stored records that came from properly named spool files."""
    return records.where(F.col("spool_file").isNotNull() & spool_name_ok(F.col("spool_file"))).select(
        "record_id", "spool_file", "line_no", "value"
    )


def read_spool(
    spark: SparkSession,
    folder: str,
    streaming: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of ``data<digits>.json`` files in ``folder`` as raw records.

    ``broker_time`` is the file's modification time, the closest stand-in for
    an arrival time that files carry.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("text").option("pathGlobFilter", "data*.json")
    if streaming and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(folder)
    named = lines.select(
        F.col("_metadata.file_name").alias("spool_file"),
        F.col("_metadata.file_modification_time").alias("broker_time"),
        F.col("value"),
    )
    return as_records(named.where(spool_name_ok(F.col("spool_file"))))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A bounded read of log lines, each a raw record."""
    return as_records(spark.read.text(path))


def as_records(lines: DataFrame) -> DataFrame:
    """Lines with all columns of a raw record, for the parser; what files don't tell is null.

    A bounded read numbers its lines (``record_id``, rising within a file). A stream can't.
    """
    if not lines.isStreaming:
        lines = lines.withColumn("record_id", F.monotonically_increasing_id())
    return lines.select(*[
        F.col(f.name) if f.name in lines.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_RECORD
    ])
