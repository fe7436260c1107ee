"""Raw records to typed events, rejects with reasons, or a failed run.

``parse_records`` adds the reject reason and typed fields to every record in
one projection; ``valid_events`` and ``rejected_records`` are the two sides of
it, so every record lands in exactly one. ``strict_events`` fails the run when
any record is rejected and writes nothing. All of it is narrow (no shuffle) and
works on streaming frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.events import event_fields, wire_kinds, wire_struct, wire_values, written_numbers
from clickguard.functions.text import clean_payload

EVENT_COLUMNS = ["record_id", "event_time", "category_id", "ip", "event_type", "arrival_time"]
REJECT_COLUMNS = ["record_id", "reason", "value"]


def cleaned_payloads(records: DataFrame) -> DataFrame:
    """``record_id`` and the cleaned JSON text of each record's ``value``."""
    return records.select("record_id", clean_payload(F.col("value")).alias("json"))


def parse_records(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every record with ``reason`` (null when valid) and the typed event fields.

    ``records`` needs ``record_id``, ``value`` and ``broker_time``; ``keep`` names
    further record columns to carry along.
    """
    keep = [c for c in (keep or []) if c not in ("record_id", "value", "broker_time")]
    staged = records.select(
        "record_id", "value", "broker_time", *keep, clean_payload(F.col("value")).alias("_json")
    ).withColumn("_wire", wire_struct(F.col("_json")))
    staged = staged.withColumn("_kinds", wire_kinds(F.col("_wire")))
    staged = staged.select("*", written_numbers(F.col("_json"), F.col("_kinds")))
    # The one-row inline keeps the parse in its own plan node: a later filter on
    # reason cannot be pushed below it and re-evaluate the JSON parse per use.
    read = staged.select("record_id", "value", "broker_time", *keep, F.inline(F.array(wire_values(F.col("_json"), F.col("_wire"), F.col("_kinds")))))
    return read.select(
        "record_id",
        *[column.alias(name) for name, column in event_fields().items()],
        F.col("broker_time").alias("arrival_time"),
        "value",
        *keep,
    )


def parse_to_store(records: DataFrame) -> DataFrame:
    """``parse_records`` for a result that is stored and read for both sides: only rejected records keep their ``value``."""
    return parse_records(records).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def valid_events(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The accepted side of ``parse_records``: one typed event per valid record."""
    return parsed.where(F.col("reason").isNull()).select(*EVENT_COLUMNS, *(keep or []))


def rejected_records(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The quarantine side of ``parse_records``: record, first reason, raw value."""
    return parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS, *(keep or []))


def parse_events(records: DataFrame) -> DataFrame:
    """Lenient parse: typed events of the valid records; rejects are dropped."""
    return valid_events(parse_records(records))


def strict_events(records: DataFrame) -> DataFrame:
    """Typed events of a feed in which every record is valid.

    An aggregate over all records looks for a rejected one first. If there is one, this
    raises ``ValueError`` with its record id and reason, and no event is returned.
    """
    parsed = parse_records(records)
    first = parsed.where(F.col("reason").isNotNull()).agg(F.min(F.struct("record_id", "reason")).alias("r")).first()["r"]
    if first is not None:
        raise ValueError(f"strict parse: rejected record_id={first['record_id']} reason={first['reason']}")
    return valid_events(parsed)
