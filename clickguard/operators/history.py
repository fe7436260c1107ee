"""What was last known of an IP at a time.

Both functions order an IP's times in stretches, one per task, and carry the last value from
one stretch to the next. So an IP with any amount of traffic is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(rows: DataFrame, value: Column, name: str, stretch: int, including: bool = True) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the IP's rows up to ``t`` (with ``including`` false: before it).

    ``rows`` hold ``ip`` and ``t``, a whole number; ``stretch`` is the span of ``t`` that is ordered at
    a time. Values that grow with ``t`` give the latest one. Nulls are passed over.
    """
    staged = rows.withColumn("_value", value).withColumn("_stretch", F.col("t") - F.pmod(F.col("t"), F.lit(stretch)))
    inside = Window.partitionBy("ip", "_stretch").orderBy("t").rangeBetween(Window.unboundedPreceding, 0 if including else -1)
    before = Window.partitionBy("ip").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = staged.groupBy("ip", "_stretch").agg(F.max("_value").alias("_max")).select(
        "ip", "_stretch", F.max("_max").over(before).alias("_carried")
    )
    found = staged.withColumn("_inside", F.max("_value").over(inside)).join(carried, ["ip", "_stretch"])
    return found.withColumn(name, F.coalesce("_inside", "_carried")).drop("_value", "_stretch", "_inside", "_carried")


def as_of(events: DataFrame, history: DataFrame, since: str, stretch_s: int = 86_400) -> DataFrame:
    """``events`` with the columns of the IP's last row in ``history`` whose ``since`` is at or before
    ``event_time``; null where there is none.

    ``history`` holds one row for each ``ip`` and ``since``. Each different time of an IP is looked up
    once, however many events share it.
    """
    others = [name for name in history.columns if name not in ("ip", since)]
    known = history.select("ip", F.unix_micros(since).alias("t"), F.struct(since, *others).alias("row"))
    times = events.select("ip", F.unix_micros("event_time").alias("t")).distinct()
    both = known.withColumn("asked", F.lit(False)).unionByName(times.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    found = latest(both, F.col("row"), "known", stretch_s * 1_000_000).where("asked").select(
        F.col("ip").alias("_ip"), F.col("t").alias("_t"), *[F.col(f"known.{name}").alias(name) for name in (*others, since)]
    )
    return events.join(found, (F.col("ip") == F.col("_ip")) & (F.unix_micros("event_time") == F.col("_t"))).drop("_ip", "_t")
