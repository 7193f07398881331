"""Calendar and timestamp expressions, all native Column expressions.

The session runs in UTC, so every part below is a UTC calendar part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats of timestamps found in raw inputs.
ACCESS_LOG_TIME = "dd/MMM/yyyy:HH:mm:ss Z"
ISO_TIME = "yyyy-MM-dd'T'HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_to_timestamp(ms: Column | str, precision: str = "ms") -> Column:
    """Epoch milliseconds to a timestamp.

    ``precision='ms'`` keeps the milliseconds; ``'s'`` truncates to whole
    seconds (towards the past, also before 1970).
    """
    ms = _c(ms)
    if precision == "ms":
        return F.timestamp_millis(ms)
    if precision == "s":
        return F.timestamp_seconds(F.floor(ms / F.lit(1000)))
    raise ValueError(f"unknown precision {precision!r}")


def weekday_of(ts: Column | str, style: str = "monday0") -> Column:
    """Day of week under one of four conventions.

    ``monday0``: Monday = 0 .. Sunday = 6; ``sunday0``: Sunday = 0 ..
    Saturday = 6; ``name``: English name ('Monday'); ``iso``: Monday = 1 ..
    Sunday = 7.
    """
    ts = _c(ts)
    if style == "monday0":
        return F.weekday(ts)
    if style == "sunday0":
        return F.dayofweek(ts) - 1
    if style == "name":
        return F.date_format(ts, "EEEE")
    if style == "iso":
        return F.weekday(ts) + 1
    raise ValueError(f"unknown weekday style {style!r}")


def date_parts(ts: Column | str) -> dict[str, Column]:
    """Hour, day of month, ISO week, month, quarter and calendar year.

    The ISO week sits beside the calendar year: 2018-12-31 is week 1 of 2018.
    """
    ts = _c(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": F.weekofyear(ts),
        "month": F.month(ts),
        "quarter": F.quarter(ts),
        "year": F.year(ts),
    }


def date_key(ts: Column | str) -> Column:
    """Integer date key such as 20170124."""
    ts = _c(ts)
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def is_weekend(ts: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.dayofweek(_c(ts)).isin(1, 7)


def parse_timestamp(text: Column | str, fmt: str = ISO_TIME) -> Column:
    """Parse timestamp text; text that does not parse gives NULL, not an error."""
    return F.try_to_timestamp(_c(text), F.lit(fmt))


def year_range(ts: Column | str, year: int) -> Column:
    """``ts`` falls in calendar ``year``, written as a half-open range so the
    comparison reaches the Parquet scan as pushed filters."""
    ts = _c(ts)
    return (ts >= F.lit(f"{year}-01-01").cast("timestamp_ntz")) & (
        ts < F.lit(f"{year + 1}-01-01").cast("timestamp_ntz"))


def month_range(ts: Column | str, year: int, month: int) -> Column:
    """``ts`` falls in one calendar month, as a half-open range."""
    ts = _c(ts)
    nxt_year, nxt_month = (year + 1, 1) if month == 12 else (year, month + 1)
    return (ts >= F.lit(f"{year}-{month:02d}-01").cast("timestamp_ntz")) & (
        ts < F.lit(f"{nxt_year}-{nxt_month:02d}-01").cast("timestamp_ntz"))
