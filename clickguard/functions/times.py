"""Time renderings used by the stored label table, and their parsing.

Three writers have stored event times as text:
``sql``   ``2026-05-04 10:00:05``
``epoch`` ``1777888805``
``iso``   ``2026-05-04T10:00:05``, leaving out ``:ss`` when the seconds are zero.
All renderings are in UTC; callers pin the session time zone to UTC.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

STYLES = ("sql", "epoch", "iso")

SQL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EPOCH_PATTERN = r"^-?[0-9]+\z"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"

# Seconds since the epoch of 0001-01-01 and of the first instant after 9999-12-31.
MIN_EPOCH_S = -62135596800
END_EPOCH_S = 253402300800


def format_time(ts: Column, style: str) -> Column:
    """Render a timestamp as text in one of ``STYLES``."""
    if style == "sql":
        return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    if style == "epoch":
        return F.unix_seconds(ts).cast("string")
    if style == "iso":
        return F.when(F.second(ts) == 0, F.date_format(ts, "yyyy-MM-dd'T'HH:mm")).otherwise(
            F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
        )
    raise ValueError(f"unknown time style {style!r}; expected one of {STYLES}")


def time_style(text: Column) -> Column:
    """Which style wrote ``text``; null when the whole text matches none."""
    return (
        F.when(text.rlike(SQL_PATTERN), F.lit("sql"))
        .when(text.rlike(EPOCH_PATTERN), F.lit("epoch"))
        .when(text.rlike(ISO_PATTERN), F.lit("iso"))
    )


def parse_time_text(text: Column) -> Column:
    """The UTC time a stored text denotes, whichever style wrote it; null when
    no style matches or the date does not exist."""
    epoch = text.try_cast("decimal(38,0)")
    epoch_s = F.when(
        (epoch >= F.lit(MIN_EPOCH_S)) & (epoch < F.lit(END_EPOCH_S)), epoch.cast("bigint")
    )
    iso_full = F.when(F.length(text) == 16, F.concat(text, F.lit(":00"))).otherwise(text)
    return (
        F.when(text.rlike(SQL_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))
        .when(text.rlike(EPOCH_PATTERN), F.timestamp_seconds(epoch_s))
        .when(text.rlike(ISO_PATTERN), F.try_to_timestamp(iso_full, F.lit("yyyy-MM-dd'T'HH:mm:ss")))
    )
