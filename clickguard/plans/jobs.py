"""The detectors as jobs that write their tables.

Each job parses (or reads) its events, labels every event key, writes the
label table, sets rejected records aside in a quarantine table with their
reason (the rules job drops them), and writes blocklist entries replayed over
the flagged events' times. The labels are computed once: the blocklist is
derived from the label table as written, not by recomputing the plan.

Outputs go to ``out_dir`` (``labels/``, ``blocklist/``, ``quarantine/``, and the
``parsed/`` records that the last is cut from);
queries use a fresh folder below the session's shared work folder and return
the label table read back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, BlockPolicy, RuleSet
from clickguard.operators.blocklist import expiring_entries
from clickguard.operators.labels import bots_only, key_labels
from clickguard.operators.parse import parse_records, rejected_records, valid_events
from clickguard.plans import archive, raw
from clickguard.schema import EVENT_KEY
from clickguard.session import fresh_dir
from clickguard.sources.spool import read_spool


@dataclass(frozen=True)
class JobOutput:
    labels: str
    blocklist: str
    quarantine: str | None = None


def write_labels(labels: DataFrame, path: str) -> None:
    """The label table, keyed by (ip, category_id, event_time, event_type)."""
    labels.select(*EVENT_KEY, "is_bot").write.parquet(path)


def write_blocklist(labels_path: str, spark: SparkSession, path: str, policy: BlockPolicy) -> None:
    """Entries replayed over the distinct event times of the flagged keys."""
    stored = spark.read.parquet(labels_path)
    flagged = bots_only(stored).select("ip", F.col("event_time").alias("t"))
    expiring_entries(flagged, policy).write.parquet(path)


def parsed_once(records: DataFrame, out_dir: str) -> DataFrame:
    """``parse_records`` written as a table, for jobs that use both sides of it.

    Only rejected records keep their raw value.
    """
    parsed = parse_records(records, keep=["spool_file"])
    path = f"{out_dir}/parsed"
    parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value"))).write.parquet(path)
    return records.sparkSession.read.parquet(path)


def _run(spark, records, labeller, out_dir, quarantine, policy: BlockPolicy) -> JobOutput:
    out = JobOutput(f"{out_dir}/labels", f"{out_dir}/blocklist", f"{out_dir}/quarantine" if quarantine else None)
    parsed = parsed_once(records, out_dir) if quarantine else parse_records(records)
    if quarantine:
        rejected_records(parsed, keep=["spool_file"]).write.parquet(out.quarantine)
    write_labels(labeller(valid_events(parsed)), out.labels)
    write_blocklist(out.labels, spark, out.blocklist, policy)
    return out


def run_rules_job(
    spark: SparkSession, records: DataFrame, out_dir: str, rules: RuleSet = DEFAULT, quarantine: bool = False
) -> JobOutput:
    """Rules detector over a bounded read of raw records; rejected records are dropped unless
    ``quarantine`` asks for them."""
    return _run(spark, records, lambda ev: raw.rules_labels(ev, rules), out_dir, quarantine, rules.block)


def run_spool_job(spark: SparkSession, folder: str, out_dir: str, rules: RuleSet = DEFAULT) -> JobOutput:
    """Rules detector over the spool files in ``folder``, which stay as they are; rejected
    lines are set aside with their file and reason."""
    return run_rules_job(spark, read_spool(spark, folder, streaming=False), out_dir, rules, quarantine=True)


def run_band_job(spark: SparkSession, records: DataFrame, out_dir: str, rules: RuleSet = DEFAULT) -> JobOutput:
    """Band detector; rejected records go to the quarantine with their reason."""
    return _run(spark, records, lambda ev: raw.band_labels(ev, rules), out_dir, True, rules.block)


def run_arrival_job(spark: SparkSession, records: DataFrame, out_dir: str, rules: RuleSet = DEFAULT) -> JobOutput:
    """Arrival detector; rejected records go to the quarantine with their reason."""
    return _run(spark, records, lambda ev: raw.arrival_labels(ev, rules), out_dir, True, rules.block)


def run_backfill(spark: SparkSession, events: DataFrame, out_dir: str, rules: RuleSet = DEFAULT) -> JobOutput:
    """Rules detector over typed archive events: labels and blocklist entries."""
    out = JobOutput(f"{out_dir}/labels", f"{out_dir}/blocklist")
    write_labels(key_labels(events, rules.windows, rules.limits), out.labels)
    write_blocklist(out.labels, spark, out.blocklist, rules.block)
    return out


def detect_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules job over the raw records: the label table it writes."""
    out = run_rules_job(spark, raw.raw_records(spark, data_dir), fresh_dir(spark, "rules-job"))
    return spark.read.parquet(out.labels)


def detect_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band job over the raw records: the label table it writes."""
    out = run_band_job(spark, raw.raw_records(spark, data_dir), fresh_dir(spark, "band-job"))
    return spark.read.parquet(out.labels)


def detect_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival job over the raw records: the label table it writes."""
    out = run_arrival_job(spark, raw.raw_records(spark, data_dir), fresh_dir(spark, "arrival-job"))
    return spark.read.parquet(out.labels)


def backfill_archive_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules job over the event archive: the label table it writes."""
    out = run_backfill(spark, archive.archive_events(spark, data_dir), fresh_dir(spark, "backfill"))
    return spark.read.parquet(out.labels)
