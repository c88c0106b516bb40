"""Day keys (``yyyyMMdd`` integers) and their conversions, all in UTC.

The conversions go through epoch days and microseconds, so they do not
depend on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def validate_day(day: int | str) -> int:
    """Return the day as an ``int`` yyyyMMdd, or raise ValueError if it is not a calendar day."""
    text = str(day).strip()
    if len(text) != 8 or not text.isdigit():
        raise ValueError(f"not a yyyyMMdd day: {day!r}")
    try:
        _dt.datetime.strptime(text, "%Y%m%d")
    except ValueError as exc:
        raise ValueError(f"not a calendar day: {day!r}") from exc
    return int(text)


def day_range(start: int | str, end: int | str) -> list[int]:
    """Every calendar day from start to end inclusive, as yyyyMMdd integers."""
    a = _dt.datetime.strptime(str(validate_day(start)), "%Y%m%d").date()
    b = _dt.datetime.strptime(str(validate_day(end)), "%Y%m%d").date()
    if b < a:
        raise ValueError(f"empty range {start}..{end}")
    return [int((a + _dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range((b - a).days + 1)]


def key_to_date(c: str | Column) -> Column:
    """yyyyMMdd integer → DateType."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_date((col / 10000).cast("int"), ((col / 100) % 100).cast("int"), (col % 100).cast("int"))


def day_start(c: str | Column) -> Column:
    """yyyyMMdd integer → the timestamp of 00:00 UTC of that day."""
    return F.timestamp_micros(F.unix_date(key_to_date(c)).cast("long") * F.lit(_MICROS_PER_DAY))


def utc_date(ts: str | Column) -> Column:
    """Timestamp → its UTC calendar day as DateType."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def date_to_key(d: Column) -> Column:
    """DateType → yyyyMMdd integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_key(ts: str | Column) -> Column:
    """Timestamp → yyyyMMdd integer key of its UTC calendar day."""
    return date_to_key(utc_date(ts))
