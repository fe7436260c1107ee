"""Traffic of the event archive beyond fixed short windows: busiest days, visits, totals and reach.

Events are those of ``archive.archive_events``. Where SQL can state a result, a DuckDB statement
stands beside the query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.config import DEFAULT, WindowSpec
from clickguard.operators.labels import key_labels
from clickguard.operators.metrics import classify
from clickguard.operators.panes import merged_windows, pane_counts, peaks
from clickguard.operators.visits import visits
from clickguard.plans.archive import ARCHIVE_EVENTS_SQL, BACKFILL_LABELS_SQL, BOT_VERDICTS_SQL, archive_events
from clickguard.session import fresh_dir, materialize

DAY = WindowSpec(86_400, 300)
#: Log2 of the registers of a stored distinct-count sketch: a standard error of about 1.3 %.
SKETCH_BITS = 13


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IP's busiest 24 hours, to find bots that stay below the limits of short windows."""
    panes = materialize(pane_counts(archive_events(spark, data_dir), DAY, DEFAULT.windows), "panes")
    judged = classify(merged_windows(panes, DEFAULT.windows), DEFAULT.limits, with_flags=False)
    flagged = judged.groupBy("ip").agg(F.bool_or("is_bot").alias("flagged"))
    return peaks(panes, DAY).join(flagged, "ip")


def ip_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visits of each IP, which end with a pause of 10 minutes, each judged as a whole."""
    return classify(visits(archive_events(spark, data_dir)), DEFAULT.limits, with_flags=False)


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, bot events and distinct IPs by hour, category and type, with all subtotals.

    Labels are first added up per IP and finest cell, so a hot IP is a few rows. Spark then
    expands each row to the eight levels of the cube, and IPs are counted once per group.
    """
    labels = key_labels(archive_events(spark, data_dir))
    levels = ["hour", "category_id", "event_type"]
    finest = labels.withColumn("hour", F.date_trunc("hour", "event_time")).groupBy(*levels, "ip").agg(
        F.sum("copies").alias("events"), F.sum(F.when(F.col("is_bot"), F.col("copies")).otherwise(0)).alias("bot_events")
    )
    # Adding up per IP at every level first makes the distinct count a plain count of rows.
    per_ip = finest.groupingSets(
        [[*[name for i, name in enumerate(levels) if mask >> i & 1], "ip"] for mask in range(8)], *levels, "ip"
    ).agg(F.grouping_id().alias("level"), F.sum("events").alias("events"), F.sum("bot_events").alias("bot_events"))
    return per_ip.groupBy("level", *levels).agg(
        F.sum("events").alias("events"), F.sum("bot_events").alias("bot_events"), F.count(F.lit(1)).alias("ips")
    ).drop("level")


def hourly_reach(events: DataFrame) -> DataFrame:
    """Per category and hour, the number of events and a mergeable sketch of their distinct IPs."""
    return events.groupBy("category_id", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"), F.hll_sketch_agg("ip", SKETCH_BITS).alias("ips")
    )


def reach_by_day(hours: DataFrame) -> DataFrame:
    """Distinct IPs of each category by day and to date, from the summaries of ``hourly_reach`` alone.

    A category has one row for each day, so the running union sees few rows. Sketches of all days
    so far are merged for each day.
    """
    days = hours.groupBy("category_id", F.col("hour").cast("date").alias("day")).agg(
        F.sum("events").alias("events"), F.hll_union_agg("ips").alias("ips")
    )
    later = days.select("category_id", F.col("day").alias("to_day"))
    to_date = days.join(later, "category_id").where("day <= to_day").groupBy("category_id", F.col("to_day").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("ips_to_date_est")
    )
    return days.join(to_date, ["category_id", "day"]).select(
        "category_id", "day", "events", F.hll_sketch_estimate("ips").alias("ips_est"), "ips_to_date_est"
    )


def category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different IPs each category reached, by day and to date, from stored hourly sketches."""
    path = f"{fresh_dir(spark, 'reach')}/hours"
    hourly_reach(archive_events(spark, data_dir)).write.parquet(path)
    return reach_by_day(spark.read.parquet(path))


DAILY_PEAKS_SQL = f"""
WITH w AS (SELECT ip, category_id, (t // 300) * 300 - k * 300 AS s FROM ({ARCHIVE_EVENTS_SQL}), range(288) AS r(k)),
m AS (SELECT ip, s, count(*) AS n, count(DISTINCT category_id) AS c FROM w GROUP BY ip, s),
p AS (SELECT ip, max(n) AS n, max(c) AS c FROM m GROUP BY ip),
f AS (SELECT ip, bool_or(is_bot) AS flagged FROM ({BOT_VERDICTS_SQL}) GROUP BY ip)
SELECT p.ip, CAST(p.n AS BIGINT) AS peak_events, to_timestamp(min(m.s)) AS peak_start,
       CAST(any_value(p.c) AS INTEGER) AS peak_categories, any_value(flagged) AS flagged
FROM p JOIN m ON m.ip = p.ip AND m.n = p.n JOIN f ON f.ip = p.ip GROUP BY p.ip, p.n
"""

IP_VISITS_SQL = f"""
WITH e AS (SELECT *, t - lag(t) OVER (PARTITION BY ip ORDER BY t) AS pause FROM ({ARCHIVE_EVENTS_SQL})),
v AS (SELECT *, count(*) FILTER (WHERE pause >= 600) OVER (PARTITION BY ip ORDER BY t) AS visit FROM e),
m AS (SELECT ip, min(event_time) AS visit_start, max(event_time) AS visit_end, CAST(count(*) AS BIGINT) AS amount,
             CAST(count(*) FILTER (WHERE event_type = 'click') AS BIGINT) AS clicks,
             CAST(count(*) FILTER (WHERE event_type = 'view') AS BIGINT) AS views,
             CAST(count(DISTINCT category_id) AS INTEGER) AS categories
      FROM v GROUP BY ip, visit)
SELECT ip, visit_start, visit_end, amount, clicks, views, CAST(clicks AS DOUBLE) / nullif(views, 0) AS rate, categories,
       amount > 10 OR coalesce(clicks > 3.0 * nullif(views, 0), false) OR categories > 5 AS is_bot
FROM m
"""

TRAFFIC_CUBE_SQL = f"""
SELECT to_timestamp((epoch(event_time)::BIGINT // 3600) * 3600) AS hour, category_id, event_type, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE is_bot) AS BIGINT) AS bot_events, CAST(count(DISTINCT ip) AS BIGINT) AS ips
FROM ({ARCHIVE_EVENTS_SQL}) JOIN ({BACKFILL_LABELS_SQL}) USING (ip, category_id, event_time, event_type)
GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0
"""

CATEGORY_REACH_EXACT_SQL = f"""
WITH e AS (SELECT category_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, ip FROM ({ARCHIVE_EVENTS_SQL})),
d AS (SELECT category_id, day, count(*) AS events, count(DISTINCT ip) AS ips FROM e GROUP BY ALL)
SELECT d.*, (SELECT count(DISTINCT ip) FROM e WHERE e.category_id = d.category_id AND e.day <= d.day) AS ips_to_date FROM d
"""
