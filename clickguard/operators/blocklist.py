"""The expiring blocklist.

An entry lists an IP for ``ttl`` from its creation. Later hits inside a live
entry neither extend it nor start another; the first hit at or after expiry
starts the next entry. Replaying this over an IP's flagged times is a
recurrence (each start depends on the previous one), which no window function
or aggregate expresses. It runs over stretches of each IP's
time, so that an IP that is flagged all the time is spread over many tasks:

1. flagged (ip, time) rows are reduced to distinct times (a map-side partial
   aggregate, so repeated hits of a hot IP collapse before the shuffle);
2. a stretch whose last hit may leave an entry open tells, for every hit that can be the
   first to start an entry in it, which entry is open at its end. Only hits within one
   lifetime of its start can be first, or else the next one, so this table is short;
3. these tables are joined in order, which gives the entry open at the start of each stretch;
4. each stretch is replayed by itself from there, and the hits of an entry that
   spans two stretches are added up.

Range lookups against stored entries (is a time inside any entry of the same
IP?) are equi-joins on (ip, time bucket) plus the range condition: each entry
is repeated once per bucket it overlaps, points are not repeated.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.config import BlockPolicy
from clickguard.session import materialize

# The pandas steps below travel to the Python workers by value, so the workers
# need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_US = 1_000_000
_ENTRY_PIECES = "ip string, start long, hits long"


#: Lifetimes in a stretch.
STRETCH = 36


def _groups(batches):
    """(ip, stretch, times in order) for rows sorted by these; a group may span batches."""
    open_key, parts = None, []
    for pdf in batches:
        if pdf.empty:
            continue
        ips, stretches, t = pdf["ip"].to_numpy(dtype=object), pdf["stretch"].to_numpy(), pdf["t"].to_numpy()
        cuts = np.flatnonzero((ips[1:] != ips[:-1]) | (stretches[1:] != stretches[:-1])) + 1
        for a, b in zip([0, *cuts], [*cuts, len(t)]):
            key = (ips[a], int(stretches[a]))
            if key != open_key:
                if parts:
                    yield *open_key, np.concatenate(parts)
                open_key, parts = key, []
            parts.append(t[a:b])
    if parts:
        yield *open_key, np.concatenate(parts)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=columns).astype({name: "int64" for name in columns if name != "ip"})


def _passages(ttl: int, span: int):
    """Per stretch, the entry open at its end for each hit that may start its first entry."""

    def run(batches):
        rows = []
        for ip, stretch, t in _groups(batches):
            at = np.arange(min(len(t), np.searchsorted(t, stretch * span + ttl) + 1))
            first = t[at]
            while True:
                following = np.searchsorted(t, t[at] + ttl)
                if (following == len(t)).all():
                    break
                at = np.where(following < len(t), following, at)
            rows += [(ip, stretch, int(a), int(b)) for a, b in zip(first, t[at])]
            if len(rows) >= 10_000:
                yield _frame(rows, ["ip", "stretch", "t", "last"])
                rows = []
        yield _frame(rows, ["ip", "stretch", "t", "last"])

    return run


def _openings(ttl: int, span: int):
    """Per stretch, the start of the entry that is open when it begins, as a hit of that stretch."""

    def run(batches):
        ip, stretch, until, found = None, None, 0, None
        for pdf in batches:
            rows = []
            for row in pdf.itertuples(index=False):
                if (row.ip, row.stretch) != (ip, stretch):
                    follows = row.ip == ip and row.stretch == stretch + 1 and found is not None
                    until = found + ttl if follows else row.t
                    ip, stretch, found = row.ip, row.stretch, None
                if found is None and row.t >= until:
                    found = row.last
                    if found + ttl > (stretch + 1) * span:
                        rows.append((ip, stretch + 1, found))
            yield _frame(rows, ["ip", "stretch", "t"])

    return run


def _replay(ttl: int, span: int):
    """The entries of each stretch with their hits; a time before the stretch is the entry open at its start."""

    def run(batches):
        rows = []
        for ip, stretch, t in _groups(batches):
            i, carried = 0, int(t[0] < stretch * span)
            while i < len(t):
                j = int(np.searchsorted(t, t[i] + ttl))
                rows.append((ip, int(t[i]), j - i - carried))
                i, carried = j, 0
            if len(rows) >= 10_000:
                yield _frame(rows, ["ip", "start", "hits"])
                rows = []
        yield _frame(rows, ["ip", "start", "hits"])

    return run


def expiring_entries(
    times: DataFrame,
    policy: BlockPolicy = BlockPolicy(),
    ip_col: str = "ip",
    time_col: str = "t",
) -> DataFrame:
    """Replay the blocklist over flagged times: one row per entry with
    ``ip, blocked_at, expires_at, hits`` (hits: distinct flagged times inside it)."""
    ttl = policy.ttl_s * _US
    span = STRETCH * ttl
    hits = (
        times.where(F.col(ip_col).isNotNull() & F.col(time_col).isNotNull())
        .select(F.col(ip_col).alias("ip"), F.unix_micros(F.col(time_col)).alias("t"))
        .distinct()
        .select("ip", time_bucket(F.col("t"), span).alias("stretch"), "t")
    )
    hits = materialize(hits, "flagged-times")
    keys = ["ip", "stretch"]
    left_open = hits.groupBy(*keys).agg(F.max("t").alias("last")).where((F.col("last") + ttl) > (F.col("stretch") + 1) * span)
    passages = hits.join(left_open.select(*keys), keys, "left_semi").repartition(*keys).sortWithinPartitions(*keys, "t").mapInPandas(
        _passages(ttl, span), "ip string, stretch long, t long, last long"
    )
    opened = passages.repartition("ip").sortWithinPartitions(*keys, "t").mapInPandas(_openings(ttl, span), "ip string, stretch long, t long")
    pieces = hits.unionByName(opened).repartition(*keys).sortWithinPartitions(*keys, "t").mapInPandas(_replay(ttl, span), _ENTRY_PIECES)
    pieces = pieces.groupBy("ip", "start").agg(F.sum("hits").alias("hits"))
    return pieces.select(
        "ip",
        F.timestamp_micros(F.col("start")).alias("blocked_at"),
        F.timestamp_micros(F.col("start") + F.lit(ttl)).alias("expires_at"),
        F.col("hits").cast("long").alias("hits"),
    )


def time_bucket(micros: F.Column, bucket_us: int) -> F.Column:
    """``floor(micros / bucket_us)`` in exact integer arithmetic."""
    b = F.lit(bucket_us)
    return ((micros - F.pmod(micros, b)) / b).cast("long")


def _bucketed_entries(entries: DataFrame, bucket_s: int) -> DataFrame:
    """Each entry once per ``bucket_s`` bucket it overlaps."""
    first = time_bucket(F.unix_micros("blocked_at"), bucket_s * _US)
    last = time_bucket(F.unix_micros("expires_at") - F.lit(1), bucket_s * _US)
    return entries.withColumn("_bucket", F.explode(F.sequence(first, F.greatest(first, last))))


def within_entries(
    points: DataFrame,
    entries: DataFrame,
    time_col: str,
    how: str = "left_semi",
    bucket_s: int = 600,
) -> DataFrame:
    """Rows of ``points`` that lie (``left_semi``) or do not lie (``left_anti``)
    inside an entry of the same ip: ``blocked_at <= time < expires_at``.

    Overlapping or repeated entries count a point once.
    """
    if how not in ("left_semi", "left_anti"):
        raise ValueError("how must be left_semi or left_anti")
    e = _bucketed_entries(
        entries.select(F.col("ip").alias("_eip"), "blocked_at", "expires_at"), bucket_s
    ).dropDuplicates(["_eip", "_bucket", "blocked_at", "expires_at"])
    p = points.withColumn("_pbucket", time_bucket(F.unix_micros(F.col(time_col)), bucket_s * _US))
    cond = (
        (p["ip"] == e["_eip"])
        & (p["_pbucket"] == e["_bucket"])
        & (e["blocked_at"] <= p[time_col])
        & (p[time_col] < e["expires_at"])
    )
    return p.join(e, cond, how).drop("_pbucket")


def active_at(entries: DataFrame, t) -> DataFrame:
    """IPs listed at moment ``t``: ``since`` the earliest and ``until`` the latest live entry."""
    at = F.lit(t).cast("timestamp")
    live = entries.where((F.col("blocked_at") <= at) & (at < F.col("expires_at")))
    return live.groupBy("ip").agg(
        F.min("blocked_at").alias("since"), F.max("expires_at").alias("until")
    )


def first_flagged(times: DataFrame, ip_col: str = "ip", time_col: str = "t") -> DataFrame:
    """Each IP's earliest flagged time."""
    return times.groupBy(F.col(ip_col).alias("ip")).agg(F.min(time_col).alias("first_flagged"))


def merge_entries(
    flagged: DataFrame,
    existing: DataFrame,
    policy: BlockPolicy = BlockPolicy(),
    time_col: str = "t",
) -> DataFrame:
    """The whole updated list: existing entries (``is_new`` false) and new ones
    replayed over the flagged times that no existing entry of the IP covers."""
    current = existing.select("ip", "blocked_at", "expires_at").distinct()
    candidates = within_entries(flagged.select("ip", time_col), current, time_col, "left_anti")
    new = expiring_entries(candidates, policy, time_col=time_col)
    return current.withColumn("is_new", F.lit(False)).unionByName(
        new.select("ip", "blocked_at", "expires_at", F.lit(True).alias("is_new"))
    )
