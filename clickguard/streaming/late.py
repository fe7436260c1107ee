"""Late events of the rules stream as a side output.

A watermarked aggregation drops what arrives for a window that is closed, and says only how
many rows that were. Here the aggregation runs as usual, and what it reports of each batch
is kept: its watermark, and the files that it read. The drops are then read from those
files with a plain filter, so dropped and counted events together are all events.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, RuleSet
from clickguard.operators.metrics import streaming_window_metrics
from clickguard.operators.parse import parse_records, valid_events
from clickguard.operators.windows import with_windows
from clickguard.schema import RAW_RECORD
from clickguard.session import fresh_dir
from clickguard.streaming.jobs import few_state_partitions
from clickguard.streaming.sources import record_stream
from clickguard.streaming.store import read_batches, write_batch

KEPT_REPORTS = "spark.sql.streaming.numRecentProgressUpdates"
_COUNTS = "ip string, window_start timestamp, window_end timestamp, amount long"


@dataclass
class LateDrops:
    """``counts/`` holds the emitted window counts per batch, ``reports/`` the watermark and files of each."""

    out_dir: str
    rules: RuleSet = DEFAULT

    def write_counts(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("ip", "window_start", "window_end", "amount"), f"{self.out_dir}/counts", batch_id)

    def counted(self, spark: SparkSession) -> DataFrame:
        """The last count of each window: what was not dropped."""
        schema = spark.createDataFrame([], _COUNTS).schema
        rows = read_batches(spark, f"{self.out_dir}/counts", schema)
        return rows.groupBy("ip", "window_start", "window_end").agg(F.max_by("amount", "batch_id").alias("amount"))

    def drops(self, spark: SparkSession) -> DataFrame:
        """Each dropped (event, window) with the watermark that closed the window and the batch."""
        reports = spark.read.parquet(f"{self.out_dir}/reports").groupBy("batch_id").agg(
            F.max("watermark").alias("reported"), F.flatten(F.collect_set("files")).alias("files")
        )
        # Spark judges late rows by the watermark of the batch before.
        before = F.lag("reported").over(Window.orderBy("batch_id")).alias("watermark")
        fed = reports.select("batch_id", before, "files").select("batch_id", "watermark", F.explode(F.array_distinct("files")).alias("file"))
        paths = [row.file for row in fed.select("file").distinct().collect()]
        if not paths:
            records = spark.createDataFrame([], RAW_RECORD).withColumn("file", F.lit(""))
        else:
            records = spark.read.schema(RAW_RECORD).parquet(*paths).select("*", F.col("_metadata.file_path").alias("file"))
        events = valid_events(parse_records(records, keep=["file"]), keep=["file"]).join(fed, "file")
        late = with_windows(events, self.rules.windows).where("window_end <= watermark")
        return late.select("record_id", "ip", "event_time", "window_start", "window_end", "watermark", "batch_id")


def run_late_drops(spark: SparkSession, source: DataFrame, out_dir: str, rules: RuleSet = DEFAULT) -> LateDrops:
    """Run the windowed aggregation over a stream of stored record files, and keep its reports.

    ``source`` must come from files, by whose names the reports tell what a batch read. A stopped
    run is resumed from its checkpoint with the same ``out_dir``.
    """
    sink = LateDrops(out_dir, rules)
    records = source.select("*", F.col("_metadata.file_path").alias("file"))
    events = valid_events(parse_records(records, keep=["file"]), keep=["file"])
    fed = events.observe("fed", F.collect_set("file").alias("files"))
    counts = streaming_window_metrics(fed.withWatermark("event_time", rules.windows.watermark), rules.windows)
    kept = spark.conf.get(KEPT_REPORTS)
    spark.conf.set(KEPT_REPORTS, str(1 << 20))
    try:
        writer = counts.writeStream.foreachBatch(sink.write_counts).outputMode("update")
        with few_state_partitions(spark):
            query = writer.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            rows = [(p.batchId, p.eventTime.get("watermark"), list(p.observedMetrics["fed"].files)) for p in query.recentProgress if "fed" in p.observedMetrics]
            reports = spark.createDataFrame(rows, "batch_id long, watermark string, files array<string>")
            reports.withColumn("watermark", F.to_timestamp("watermark")).write.parquet(f"{out_dir}/reports/run={uuid.uuid4().hex}")
    finally:
        spark.conf.set(KEPT_REPORTS, kept)
    return sink


def stream_late_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that the rules stream drops from closed windows, with the batch and watermark that did."""
    return run_late_drops(spark, record_stream(spark, data_dir), fresh_dir(spark, "late-drops")).drops(spark)
