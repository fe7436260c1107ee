"""The rules stream on a feed that delivers records again.

A first stream passes each record on when it first arrives. Spark's deduplication keeps a record's
id until both windows of its event are closed; after that a copy can't count anyway. The rules
stream reads what was passed on, one of these batches at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, RuleSet
from clickguard.operators.parse import parse_records, valid_events
from clickguard.schema import PARSED_EVENT
from clickguard.streaming.jobs import RulesSink, run_available, running_verdicts
from clickguard.streaming.store import SMALL_GROUPS, committed_attempts, write_batch


def first_deliveries(events: DataFrame, rules: RuleSet = DEFAULT) -> DataFrame:
    """A stream of events with each ``record_id`` once.

    The watermark is on the end of an event's last window. It trails by a window more than that of the
    rules stream, so an id is forgotten, and an event dropped as late, only when its windows are closed.
    """
    windows = rules.windows
    slide = F.lit(windows.slide_s)
    t = F.unix_seconds("event_time")
    last_end = F.timestamp_seconds(t - F.pmod(t, slide) + windows.size_s)
    closed = events.withColumn("closes", last_end).withWatermark("closes", f"{windows.size_s + windows.watermark_s} seconds")
    return closed.dropDuplicates(["record_id", "closes"]).drop("closes")


@dataclass
class OneFile:
    """Each batch as one file, so that a stream of these files has the same batches."""

    folder: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id not in committed_attempts(batch.sparkSession, self.folder, after=batch_id - 1):
            write_batch(batch.repartition(1), self.folder, batch_id, SMALL_GROUPS)


def run_rules_once(spark: SparkSession, source: DataFrame, out_dir: str, rules: RuleSet = DEFAULT) -> RulesSink:
    """The rules detector on a stream of raw records in which any record may come again at any time.

    A batch of new records is written by one task; limit it by the files or offsets of a trigger.
    Both streams resume from ``out_dir`` after a stop.
    """
    events = first_deliveries(valid_events(parse_records(source)), rules)
    run_available(events, OneFile(f"{out_dir}/first"), f"{out_dir}/_first", stateful=True)
    stream = spark.readStream.schema(PARSED_EVENT).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1")
    sink = RulesSink(out_dir, rules)
    run_available(running_verdicts(stream.parquet(f"{out_dir}/first"), rules, full_members=False), sink, f"{out_dir}/_checkpoint", "update", stateful=True)
    return sink
