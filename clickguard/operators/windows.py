"""Time grouping: sliding event-time windows, arrival windows, arrival batches and bands.

Windows are epoch-aligned and half-open, ``[start, start + size)`` with
``start`` a multiple of the slide, so an event lies in ``size / slide`` of them.
They are assigned with Spark's ``window`` expression (an Expand inside
whole-stage code generation), which also works under a streaming watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.config import BandSpec, WindowSpec


def window_column(time_col: str, spec: WindowSpec) -> Column:
    """Spark's sliding-window struct for ``time_col``."""
    if spec.size_s == spec.slide_s:
        return F.window(time_col, spec.size)
    return F.window(time_col, spec.size, spec.slide)


def with_windows(df: DataFrame, spec: WindowSpec, time_col: str = "event_time") -> DataFrame:
    """One row per (row, window holding it), with ``window_start`` and ``window_end``."""
    return (
        df.withColumn("_w", window_column(time_col, spec))
        .withColumn("window_start", F.col("_w.start"))
        .withColumn("window_end", F.col("_w.end"))
        .drop("_w")
    )


def window_end(window: Column) -> Column:
    """A window is identified by its exclusive end."""
    return window["end"]


def batch_time(arrival: Column, batch_s: int) -> Column:
    """End of the ``batch_s``-second interval ``[k * batch_s, (k + 1) * batch_s)`` holding ``arrival``."""
    return F.window(arrival, f"{batch_s} seconds")["end"]


def with_batch_time(df: DataFrame, batch_s: int, arrival_col: str = "arrival_time") -> DataFrame:
    """Stamp each event with the batch clock of its arrival."""
    return df.withColumn("batch_time", batch_time(F.col(arrival_col), batch_s))


def in_band(event_time: Column, batch: Column, band: BandSpec) -> Column:
    """``batch - lower <= event_time <= batch + upper``, both ends included."""
    low = batch - F.make_interval(secs=F.lit(band.lower_s))
    high = batch + F.make_interval(secs=F.lit(band.upper_s))
    return (event_time >= low) & (event_time <= high)


def band_filter(events: DataFrame, band: BandSpec, arrival_col: str = "arrival_time") -> DataFrame:
    """Events kept by the band detector, each with its ``batch_time``."""
    stamped = with_batch_time(events, band.batch_s, arrival_col)
    return stamped.where(in_band(F.col("event_time"), F.col("batch_time"), band))


def with_carry_over(batch: DataFrame, held: DataFrame) -> DataFrame:
    """Bag union of a batch with a buffered one. Passing the batch as its own
    buffer gives the double-counting band variant, which counts every event twice."""
    return batch.unionByName(held)
