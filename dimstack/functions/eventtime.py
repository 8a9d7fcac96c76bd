"""Parsing of client wall-clock times written as text.

A valid time is a real calendar date ``YYYY-MM-DD``, a space or ``T``,
``HH:MM:SS``, an optional fraction and an optional zone (``Z`` or ``+HH:MM``).
The zone is ignored: the result is the written wall-clock time as a
``TIMESTAMP_NTZ``, and its day is the written date.  Anything else (empty
text, ``N/A``, epoch numbers, day-first dates, impossible dates such as
2023-02-30) parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"


def event_timestamp(col: Column | str) -> Column:
    """The written wall-clock time as TIMESTAMP_NTZ, or null if not valid.

    One anchored match checks the shape and takes the date and time without
    the zone, so that no zone is ever judged.  The cast then gives null for
    impossible dates and times, and for the empty text that a failed match leaves.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract(c, EVENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")


def event_date(col: Column | str) -> Column:
    """The written date of a valid time, or null."""
    return event_timestamp(col).cast("date")
