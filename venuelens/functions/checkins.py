"""Unpacking the packed visit string of a check-in row.

A check-in row lists every visit as ``yyyy-MM-dd HH:mm:ss`` joined by ", ".
The visit count is derived from the string length alone (19 characters per
time plus a 2-character separator), which avoids splitting long strings; the
formula is kept even where a string is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VISIT_SEPARATOR = ", "
VISIT_FORMAT = "yyyy-MM-dd HH:mm:ss"
FULL_VISIT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def checkin_count(date: Column) -> Column:
    """Integer part of (length + 2) / 21; empty gives 0, null gives null."""
    return F.floor((F.length(date) + 2) / 21).cast("int")


def visit_pieces(date: Column) -> Column:
    """The non-empty visit texts; null for a null string."""
    return F.filter(F.split(date, VISIT_SEPARATOR), lambda p: p != "")


def visit_count(date: Column) -> Column:
    """Number of non-empty visit texts; 0 for null."""
    return F.coalesce(F.size(visit_pieces(date)), F.lit(0))


def is_real_time(text: Column) -> Column:
    """Whether a text is a time ``yyyy-MM-dd HH:mm:ss`` that exists on the calendar; null for null."""
    return text.rlike(FULL_VISIT_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def record_parts(piece: Column) -> dict[str, Column]:
    """Date, time, year, month and hour of one visit text, all as text.

    The date is the text before the first space (all of it without a space),
    the time the text after it up to any second space.  Missing parts are
    null; there is no time zone conversion and zero padding is kept.
    """
    halves = F.split(piece, " ")
    date = F.get(halves, 0)
    time = F.get(halves, 1)
    ymd = F.split(date, "-")
    return {
        "date": date,
        "time": time,
        "year": F.get(ymd, 0),
        "month": F.get(ymd, 1),
        "hour": F.get(F.split(time, ":"), 0),
    }


def whole_number(text: Column) -> Column:
    """Text read as a whole number, null unless it is plain digits."""
    return F.when(text.rlike(r"^[0-9]+$"), text.try_cast("long"))
