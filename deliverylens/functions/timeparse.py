"""Parsing of the mixed date layouts found in exported text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts tried in order; the first that reads the whole text wins.
# Fractions of 1 to 6 digits are optional on the two ISO-like layouts.
# Each stands with the shape of its texts: a failed attempt to read a date is slow.
TIMESTAMP_LAYOUTS = {
    "yyyy-MM-dd HH:mm:ss[.SSSSSS]": "____-__-__ %",
    "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]": "____-__-__T%",
    "dd/MM/yyyy HH:mm": "__/__/____ %",
    "dd/MM/yyyy": "__/__/____",
    "yyyy/MM/dd": "____/__/__",
    "yyyy-MM-dd": "____-__-__",
}
# The two ISO-like layouts written in full, as most texts are: a plain cast reads them several times faster.
_FULL_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?\z"
# Layouts of due dates.
DUE_DATE_LAYOUTS = {layout: TIMESTAMP_LAYOUTS[layout] for layout in ("yyyy/MM/dd", "yyyy-MM-dd", "dd/MM/yyyy")}

# A trailing zone designator: 'Z' or +hh:mm / -hh:mm. The offset is dropped, not
# applied, so the wall-clock time is kept as written.
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}:[0-9]{2})$"


def strip_zone(c: Column) -> Column:
    return F.trim(F.regexp_replace(F.trim(c), _ZONE_SUFFIX, ""))


def _first_layout(text: Column, layouts: dict[str, str]) -> Column:
    return F.coalesce(*[F.when(text.like(shape), F.try_to_timestamp(text, F.lit(layout))) for layout, shape in layouts.items()])


def parse_timestamp(c: Column | str) -> Column:
    """Text timestamp -> timestamp, null when no layout reads it.

    Impossible dates (month 13, 31 February) give null rather than an error.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = strip_zone(col)
    return F.when(text.rlike(_FULL_ISO), text.try_cast("timestamp")).otherwise(_first_layout(text, TIMESTAMP_LAYOUTS))


def parse_due_date(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return _first_layout(F.trim(col), DUE_DATE_LAYOUTS)
