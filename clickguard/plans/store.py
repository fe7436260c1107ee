"""Queries over the stored label table (``label_rows``): time styles, read-back,
merge and audit.

Stored rows are text: ``ip_address, category_id, unix_time, event_type,
is_bot`` plus ``batch_id`` and ``written_at``. Times were written in three
styles, so one event may appear under several texts; reading back resolves
them to one typed row per event key, the latest write winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, RuleSet
from clickguard.operators.labels import (
    key_labels,
    label_changes as changes_of,
    read_label_store as read_store,
    relabelled,
    stored_time_styles,
    upsert_labels as upsert_of,
)
from clickguard.operators.metrics import usable_events
from clickguard.operators.tables import current_table, init_table, replace_table
from clickguard.plans import archive
from clickguard.schema import EVENT_KEY, LABEL
from clickguard.session import fresh_dir, materialize, read_table


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored label table as written: five text columns plus batch and write time."""
    return read_table(spark, data_dir, "label_rows")


def parse_stored_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct stored time text with its style and the UTC time it denotes."""
    return stored_time_styles(label_rows(spark, data_dir))


def read_label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored labels as one typed row per event key, latest write winning."""
    return read_store(label_rows(spark, data_dir))


def merge_labels(spark: SparkSession, root: str, new: DataFrame) -> DataFrame:
    """Merge ``new`` labels into the label table at ``root``; its readers find the merged one."""
    replace_table(upsert_of(new, current_table(spark, root)), root)
    return current_table(spark, root)


def upsert_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's new labels merged over the stored ones, in a typed copy of the stored table."""
    root = fresh_dir(spark, "labels")
    replace_table(read_store(label_rows(spark, data_dir)), root)
    return merge_labels(spark, root, archive.archive_labels(spark, data_dir))


def update_label_table(
    spark: SparkSession, root: str, events: DataFrame, arrived: DataFrame, rules: RuleSet = DEFAULT
) -> DataFrame:
    """Bring the label table at ``root`` up to date with the ``arrived`` rows of ``events``.

    Returns the labels that were added or corrected, with the old one. The table is made if
    there is none, and stays as it is when nothing changes.
    """
    init_table(spark, root, LABEL)
    stored = current_table(spark, root).select(*EVENT_KEY, F.col("is_bot").alias("old_is_bot"))
    judged = relabelled(events, arrived, rules.windows, rules.limits).join(stored, EVENT_KEY, "left")
    changes = materialize(judged.where(~F.col("is_bot").eqNullSafe(F.col("old_is_bot"))), "label-changes")
    if not changes.isEmpty():
        merge_labels(spark, root, changes)
    return changes.select(*EVENT_KEY, "is_bot", "old_is_bot")


def daily_label_update(spark: SparkSession, data_dir: str, day: str = "2026-05-07") -> DataFrame:
    """Labels that the archive's arrivals from the start of ``day`` (UTC) on add or correct."""
    rows = read_table(spark, data_dir, "event_archive").select(*EVENT_KEY, "arrival_time")
    events = usable_events(rows)
    late = F.coalesce(F.col("arrival_time") >= F.lit(day).cast("timestamp"), F.lit(False))
    root = fresh_dir(spark, "labels")
    replace_table(key_labels(events.where(~late)).select(*EVENT_KEY, "is_bot"), root)
    return update_label_table(spark, root, events, events.where(late))


def label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events whose verdict the new archive run changes."""
    new = archive.archive_labels(spark, data_dir)
    return changes_of(new, read_store(label_rows(spark, data_dir)))


PARSE_STORED_TIMES_SQL = """
SELECT DISTINCT unix_time,
  CASE WHEN regexp_full_match(unix_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'sql'
       WHEN regexp_full_match(unix_time, '-?[0-9]+') THEN 'epoch'
       WHEN regexp_full_match(unix_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?') THEN 'iso'
  END AS style,
  CASE WHEN regexp_full_match(unix_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', try_strptime(unix_time, '%Y-%m-%d %H:%M:%S'))
       WHEN regexp_full_match(unix_time, '-?[0-9]+') THEN to_timestamp(TRY_CAST(unix_time AS BIGINT))
       WHEN regexp_full_match(unix_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', try_strptime(unix_time, '%Y-%m-%dT%H:%M'))
       WHEN regexp_full_match(unix_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN timezone('UTC', try_strptime(unix_time, '%Y-%m-%dT%H:%M:%S'))
  END AS event_time
FROM label_rows
"""

READ_LABEL_STORE_SQL = f"""
WITH parsed AS (
  SELECT p.unix_time, p.event_time FROM ({PARSE_STORED_TIMES_SQL}) p
),
typed AS (
  SELECT r.ip_address AS ip,
         CASE WHEN regexp_full_match(r.category_id, '[+-]?[0-9]+') THEN TRY_CAST(r.category_id AS INTEGER) END AS category_id,
         p.event_time, r.event_type,
         CASE r.is_bot WHEN 'true' THEN true WHEN 'false' THEN false END AS is_bot,
         r.batch_id, r.written_at
  FROM label_rows r JOIN parsed p USING (unix_time)
),
ok AS (SELECT * FROM typed WHERE category_id IS NOT NULL AND event_time IS NOT NULL),
latest AS (
  SELECT ip, category_id, event_time, event_type, max(written_at) AS written_at
  FROM ok GROUP BY ip, category_id, event_time, event_type
)
SELECT o.ip, o.category_id, o.event_time, o.event_type,
       CASE WHEN bool_or(o.is_bot) THEN true WHEN bool_or(o.is_bot = false) THEN false END AS is_bot,
       coalesce(max(o.batch_id) FILTER (WHERE o.is_bot), max(o.batch_id) FILTER (WHERE NOT o.is_bot), max(o.batch_id)) AS batch_id,
       l.written_at
FROM ok o JOIN latest l USING (ip, category_id, event_time, event_type)
WHERE o.written_at = l.written_at
GROUP BY o.ip, o.category_id, o.event_time, o.event_type, l.written_at
"""

UPSERT_LABELS_SQL = f"""
WITH n AS ({archive.BACKFILL_LABELS_SQL}),
s AS (SELECT ip, category_id, event_time, event_type, is_bot FROM ({READ_LABEL_STORE_SQL}))
SELECT ip, category_id, event_time, event_type, is_bot, 'new' AS origin FROM n
UNION ALL
SELECT ip, category_id, event_time, event_type, is_bot, 'stored' FROM s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.ip = s.ip AND n.category_id = s.category_id
                  AND n.event_time = s.event_time AND n.event_type = s.event_type)
"""

LABEL_CHANGES_SQL = f"""
WITH n AS ({archive.BACKFILL_LABELS_SQL}),
s AS (SELECT ip, category_id, event_time, event_type, is_bot FROM ({READ_LABEL_STORE_SQL}))
SELECT n.ip, n.category_id, n.event_time, n.event_type, s.is_bot AS old_is_bot, n.is_bot AS new_is_bot
FROM n JOIN s USING (ip, category_id, event_time, event_type)
WHERE s.is_bot IS DISTINCT FROM n.is_bot
"""

# Labels of all rows against those of the rows that had arrived before the day.
DAILY_LABEL_UPDATE_SQL = f"""
WITH early AS ({archive.BACKFILL_LABELS_SQL.replace("FROM event_archive", "FROM (SELECT * FROM event_archive WHERE arrival_time IS NULL OR arrival_time < TIMESTAMPTZ '2026-05-07 00:00:00+00')")}),
whole AS ({archive.BACKFILL_LABELS_SQL})
SELECT w.ip, w.category_id, w.event_time, w.event_type, w.is_bot, e.is_bot AS old_is_bot
FROM whole w LEFT JOIN early e USING (ip, category_id, event_time, event_type)
WHERE w.is_bot IS DISTINCT FROM e.is_bot
"""
