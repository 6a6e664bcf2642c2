"""Event-time parsing.

Event times travel as text.  Two readings of that text are used:

* the *silver* timestamp: the text read as an ISO-8601 date-time (date, ``T`` or
  a space, time, optional fraction, optional ``Z`` or ``+hh:mm``/``-hh:mm``; no
  zone means UTC), else null;
* the *bronze* date: the calendar date written at the start of the text, so an
  offset in the text never shifts it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full ISO-8601 date-time, as accepted for event_time.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# A calendar date at the start of the text.
LEADING_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_datetime(c: Column | str = "event_time") -> Column:
    """True when the text is an ISO-8601 date-time that exists, false otherwise (never null)."""
    return event_timestamp(c).isNotNull()


def event_timestamp(c: Column | str = "event_time") -> Column:
    """The event time as a UTC timestamp, or null when the text is not ISO-8601.

    Requires a UTC session time zone (see ``marketlake.session.prepare``) so that
    text without an offset reads as UTC.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATETIME_PATTERN), c.try_cast("timestamp"))


def bronze_date(c: Column | str = "event_time") -> Column:
    """The date written at the start of the text, or null."""
    c = _col(c)
    return F.when(c.rlike(LEADING_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(_col(ts))


def by_event_time(*cols: str) -> Column:
    """A struct ordered by (event_timestamp, event_id), then ``cols``.

    ``min``/``max`` of it pick the event earliest/latest in time, ties broken by
    event id (and by the carried columns, so the choice never depends on order).
    """
    return F.struct(F.col("event_timestamp").alias("t"), F.col("event_id").alias("id"), *[F.col(c) for c in cols])
