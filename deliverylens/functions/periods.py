"""Week and month periods, labels and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_start(ts: Column | str) -> Column:
    """Monday of the ISO week, as a date."""
    return F.to_date(F.date_trunc("week", _c(ts)))


def month_start(ts: Column | str) -> Column:
    return F.to_date(F.date_trunc("month", _c(ts)))


def period_start(ts: Column | str, grain: str) -> Column:
    if grain == "week":
        return week_start(ts)
    if grain == "month":
        return month_start(ts)
    raise ValueError(f"grain must be 'week' or 'month', not {grain!r}")


def period_end(start: Column | str, grain: str) -> Column:
    s = _c(start)
    return F.date_add(s, 6) if grain == "week" else F.last_day(s)


def calendar_week_label(ts: Column | str) -> Column:
    """Calendar year + ISO week ('2024-12-30' -> '2024-W01'): a label, not a key."""
    t = _c(ts)
    return F.concat(F.year(t).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(t).cast("string"), 2, "0"))


def iso_week_label(ts: Column | str) -> Column:
    """ISO year + ISO week ('2024-12-30' -> '2025-W01')."""
    t = _c(ts)
    return F.concat(F.extract(F.lit("YEAROFWEEK"), t).cast("string"), F.lit("-W"),
                    F.lpad(F.weekofyear(t).cast("string"), 2, "0"))


def date_key(c: Column | str) -> Column:
    """yyyymmdd as an int, null for null."""
    return F.date_format(_c(c), "yyyyMMdd").cast("int")
