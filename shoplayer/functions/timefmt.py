"""Calendar helpers: epoch millis to the shop's local calendar and back.

All formatting and parsing goes through one zone argument, so a job never
mixes zones.  The conversions do not depend on the session time zone: the
instant is first read as wall time in the session zone and then moved to the
target zone with ``convert_timezone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplayer.session import SHOP_ZONE

DATE = "yyyy-MM-dd"
DATE_TIME = "yyyy-MM-dd HH:mm:ss"
DAY_KEY = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_millis(ms: Column) -> Column:
    """Epoch millis of the years 1 to 9999; any other number is no time and gives null."""
    return F.when(ms.between(-62135596800000, 253402300799999), ms)


def local_wall_time(ms: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Epoch millis as a TIMESTAMP_NTZ holding the wall-clock time in ``zone``."""
    instant = F.timestamp_millis(usable_millis(_col(ms)))
    return F.convert_timezone(F.current_timezone(), F.lit(zone), instant.cast("timestamp_ntz"))


def format_ms(ms: Column | str, pattern: str, zone: str = SHOP_ZONE) -> Column:
    """Format epoch millis with a datetime pattern in ``zone``."""
    return F.date_format(local_wall_time(ms, zone), pattern)


def local_date(ms: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Calendar date (DateType) of epoch millis in ``zone``."""
    return F.to_date(local_wall_time(ms, zone))


def local_text_to_ms(text: Column | str, zone: str = SHOP_ZONE, pattern: str = DATE_TIME) -> Column:
    """Read wall-clock text in ``zone`` back to epoch millis."""
    wall = F.to_timestamp_ntz(_col(text), F.lit(pattern))
    in_session = F.convert_timezone(F.lit(zone), F.current_timezone(), wall)
    return F.unix_millis(in_session.cast("timestamp"))


def text_ms_date(text_ms: Column | str, zone: str = SHOP_ZONE) -> Column:
    """'yyyy-MM-dd' of an epoch-millis value stored as text; non-numbers give null."""
    return format_ms(_try_long(text_ms), DATE, zone)


def _try_long(c: Column | str) -> Column:
    return _col(c).try_cast("bigint")


def add_time_columns(df, ts: str = "ts_ms", zone: str = SHOP_ZONE):
    """Add ``event_date``, ``event_time``, ``ds`` and ``back_ms`` from epoch millis ``ts``.

    ``back_ms`` reads ``event_time`` back in the same zone, so it equals ``ts``
    rounded down to the second.
    """
    return (df
            .withColumn("event_date", format_ms(ts, DATE, zone))
            .withColumn("event_time", format_ms(ts, DATE_TIME, zone))
            .withColumn("ds", format_ms(ts, DAY_KEY, zone))
            .withColumn("back_ms", local_text_to_ms("event_time", zone)))


def window_start(ms: Column | str, size_ms: int) -> Column:
    """Start, in epoch millis, of the epoch-aligned tumbling window holding ``ms``."""
    c = _col(ms)
    return c - F.pmod(c, F.lit(size_ms))


def window_labels(start_ms: Column | str, size_ms: int, zone: str = SHOP_ZONE) -> list[Column]:
    """``stt``, ``edt`` and ``cur_date`` for a window starting at ``start_ms``."""
    s = _col(start_ms)
    return [format_ms(s, DATE_TIME, zone).alias("stt"),
            format_ms(s + F.lit(size_ms), DATE_TIME, zone).alias("edt"),
            format_ms(s, DATE, zone).alias("cur_date")]
