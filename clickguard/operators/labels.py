"""Labelled events and the keyed label table.

An event belongs to every window (or batch group) holding it and takes each
group's verdict, so sliding windows give several labelled rows per event.

``judged_keys`` reads its events once: identical events collapse to one key with a
copy count (a map-side partial aggregate), and a window function over each group of
keys measures and judges it. A group holds at most one row per second, category and
type, however hot its IP is.

``label_events`` keeps further columns of each event, such as its record number, so
its rows can't collapse. It joins the windowed events to the group verdicts on
(ip, window_start), where adaptive execution splits a hot IP's partitions.

The stored table has one row per event key (ip, category_id, event_time,
event_type); identical events collapse into one row, and an event is a bot when
any of its groups says so (``resolve_labels``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.config import Limits, WindowSpec
from clickguard.functions.times import format_time, parse_time_text, time_style
from clickguard.operators.metrics import classify, with_rate
from clickguard.operators.windows import with_windows
from clickguard.schema import EVENT_KEY

EVENT_COLUMNS = ["event_time", "category_id", "ip", "event_type"]


def label_events(
    events: DataFrame,
    verdicts: DataFrame,
    spec: WindowSpec = WindowSpec(),
    keep: list[str] | None = None,
) -> DataFrame:
    """Every event once per window holding it, with that window's end and verdict."""
    keep = keep or []
    windowed = with_windows(events.select(*EVENT_COLUMNS, *keep), spec)
    judged = verdicts.select("ip", "window_start", "is_bot")
    return windowed.join(judged, ["ip", "window_start"], "inner").select(
        *keep, *EVENT_COLUMNS, "window_end", "is_bot"
    )


def event_keys(events: DataFrame, *group_cols: str) -> DataFrame:
    """One row per event key (and group) with ``copies``, the number of identical events."""
    return events.groupBy(*group_cols, *EVENT_KEY).agg(F.count(F.lit(1)).alias("copies"))


def judged_keys(events: DataFrame, spec: WindowSpec = WindowSpec(), limits: Limits = Limits()) -> DataFrame:
    """Every event key once per window holding it, with ``copies``, the window and its verdict."""
    group = Window.partitionBy("ip", "window_start")

    def copies_of(kind: str):
        return F.sum(F.when(F.col("event_type") == kind, F.col("copies")).otherwise(0)).over(group)

    measured = with_windows(event_keys(events), spec).select(
        *EVENT_KEY, "copies", "window_start", "window_end",
        F.sum("copies").over(group).alias("amount"),
        copies_of("click").alias("clicks"),
        copies_of("view").alias("views"),
        F.size(F.collect_set("category_id").over(group)).alias("categories"),
    )
    judged = classify(with_rate(measured), limits, with_flags=False)
    return judged.select(*EVENT_KEY, "copies", "window_start", "window_end", "is_bot")


def key_labels(events: DataFrame, spec: WindowSpec = WindowSpec(), limits: Limits = Limits()) -> DataFrame:
    """Stored labels with ``copies``: one row per event key, a bot when any window holding it is."""
    return judged_keys(events, spec, limits).groupBy(*EVENT_KEY).agg(
        F.bool_or("is_bot").alias("is_bot"), F.max("copies").alias("copies")
    )


def relabelled(
    events: DataFrame, arrived: DataFrame, spec: WindowSpec = WindowSpec(), limits: Limits = Limits()
) -> DataFrame:
    """Labels of the keys whose verdict the ``arrived`` rows of ``events`` can change.

    A new event changes the windows that hold it, and so the labels of all events in them.
    Those events lie in further windows, which are judged again from all their events. Both
    sets are found by IP and slide-long slot; the rest of ``events`` is not grouped.
    """
    t = F.unix_seconds("event_time")
    slot = ((t - F.pmod(t, F.lit(spec.slide_s))) / F.lit(spec.slide_s)).cast("long")
    touched = arrived.select("ip", slot.alias("_at")).distinct()
    reach = spec.windows_per_event - 1

    def near(rows: DataFrame, steps: int) -> DataFrame:
        slots = F.explode(F.sequence(F.col("_at") - steps, F.col("_at") + steps))
        around = touched.select("ip", slots.alias("_slot")).distinct()
        return rows.withColumn("_slot", slot).join(around, ["ip", "_slot"], "left_semi").drop("_slot")

    return near(key_labels(near(events, 2 * reach), spec, limits), reach).select(*EVENT_KEY, "is_bot")


def count_labels(events: DataFrame, group_cols: list[str], max_events: int, weight: int = 1) -> DataFrame:
    """Stored labels by the count rule alone: an event is a bot when one of its groups has more
    than ``max_events`` events, each counted ``weight`` times. ``group_cols`` include the IP."""
    keys = event_keys(events, *[c for c in group_cols if c not in EVENT_KEY])
    counted = F.sum("copies").over(Window.partitionBy(*group_cols)) * F.lit(weight)
    return resolve_labels(keys.withColumn("is_bot", counted > F.lit(max_events)))


def resolve_labels(labelled: DataFrame, key: list[str] = EVENT_KEY) -> DataFrame:
    """One row per event key; a bot when any of its rows is a bot."""
    return labelled.groupBy(*key).agg(F.bool_or("is_bot").alias("is_bot")).select(*key, "is_bot")


def bots_only(labelled: DataFrame) -> DataFrame:
    """Flagged rows, as fed to the blocklist."""
    return labelled.where(F.col("is_bot"))


def to_text_rows(labels: DataFrame, style: str = "sql") -> DataFrame:
    """The five text columns of the stored table, with times in ``style``."""
    return labels.select(
        F.col("ip").alias("ip_address"),
        F.col("category_id").cast("string").alias("category_id"),
        format_time(F.col("event_time"), style).alias("unix_time"),
        F.col("event_type"),
        F.when(F.col("is_bot"), F.lit("true")).otherwise(F.lit("false")).alias("is_bot"),
    )


def parse_label_rows(rows: DataFrame) -> DataFrame:
    """Stored text rows typed: time in any style, category as a decimal INT,
    ``is_bot`` true/false/null; rows whose time or category does not parse are dropped."""
    category = F.when(
        F.col("category_id").rlike(r"^[+-]?[0-9]+\z"), F.col("category_id").try_cast("int")
    )
    typed = rows.select(
        F.col("ip_address").alias("ip"),
        category.alias("category_id"),
        parse_time_text(F.col("unix_time")).alias("event_time"),
        F.col("event_type"),
        F.when(F.col("is_bot") == "true", F.lit(True))
        .when(F.col("is_bot") == "false", F.lit(False))
        .alias("is_bot"),
        "batch_id",
        "written_at",
    )
    return typed.where(F.col("category_id").isNotNull() & F.col("event_time").isNotNull())


def latest_labels(typed_rows: DataFrame, key: list[str] = EVENT_KEY) -> DataFrame:
    """Per key the row with the latest ``written_at`` wins; among rows tied on it,
    ``is_bot`` is true if any of them is true.

    A single aggregation over an ordered struct (written_at, verdict rank,
    batch_id): partial maxima merge map-side, so repeated writes of a hot key
    never meet in one place as rows.
    """
    rank = F.when(F.col("is_bot"), F.lit(2)).when(~F.col("is_bot"), F.lit(1)).otherwise(F.lit(0))
    best = typed_rows.groupBy(*key).agg(
        F.max(F.struct(F.col("written_at"), rank.alias("rank"), F.col("batch_id"))).alias("_best")
    )
    return best.select(
        *key,
        F.when(F.col("_best.rank") == 2, F.lit(True))
        .when(F.col("_best.rank") == 1, F.lit(False))
        .alias("is_bot"),
        F.col("_best.batch_id").alias("batch_id"),
        F.col("_best.written_at").alias("written_at"),
    )


def read_label_store(label_rows: DataFrame) -> DataFrame:
    """The stored label table read back as one typed row per event key."""
    return latest_labels(parse_label_rows(label_rows)).select(
        *EVENT_KEY, "is_bot", "batch_id", "written_at"
    )


def upsert_labels(new: DataFrame, stored: DataFrame, key: list[str] = EVENT_KEY) -> DataFrame:
    """New verdicts replace stored ones for the same key; other stored keys stay.

    One full outer join on the key; ``origin`` says which side won. Running it
    again on its own output with the same new rows gives the same table.
    """
    n = new.select(*key, F.col("is_bot").alias("_new"))
    s = stored.select(*key, F.col("is_bot").alias("_old"))
    merged = n.join(s, key, "full_outer").withColumn("_has_new", F.col("_new").isNotNull())
    # A new verdict is never null, so a null _new means the key came only from the store.
    return merged.select(
        *key,
        F.when(F.col("_has_new"), F.col("_new")).otherwise(F.col("_old")).alias("is_bot"),
        F.when(F.col("_has_new"), F.lit("new")).otherwise(F.lit("stored")).alias("origin"),
    )


def label_changes(new: DataFrame, stored: DataFrame, key: list[str] = EVENT_KEY) -> DataFrame:
    """Keys in both tables whose stored verdict differs from the new one (a null stored verdict differs)."""
    n = new.select(*key, F.col("is_bot").alias("new_is_bot"))
    s = stored.select(*key, F.col("is_bot").alias("old_is_bot"))
    both = n.join(s, key, "inner")
    return both.where(~F.col("old_is_bot").eqNullSafe(F.col("new_is_bot"))).select(
        *key, "old_is_bot", "new_is_bot"
    )


def stored_time_styles(label_rows: DataFrame) -> DataFrame:
    """Each distinct stored time text with the style that wrote it and the time it denotes."""
    texts = label_rows.select("unix_time").distinct()
    return texts.select(
        "unix_time",
        time_style(F.col("unix_time")).alias("style"),
        parse_time_text(F.col("unix_time")).alias("event_time"),
    )
