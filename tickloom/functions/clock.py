"""Exact arithmetic on wall-clock (``TIMESTAMP_NTZ``) timestamps.

``unix_micros`` and ``date_trunc`` first convert a ``TIMESTAMP_NTZ`` using the session time zone,
which shifts values around daylight-saving transitions. These functions use intervals instead.
"""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
HALF_HOUR = timedelta(minutes=30)
HOUR = timedelta(hours=1)

# The regular trading session, as offsets from midnight.
SESSION_OPEN = timedelta(hours=9, minutes=30)
SESSION_CLOSE = timedelta(hours=16)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def duration_to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def timestamp_ntz_lit(ts: datetime) -> Column:
    """Create a ``TIMESTAMP_NTZ`` literal. Plain ``lit`` would apply the system time zone."""
    return F.lit(ts.isoformat()).cast("timestamp_ntz")


def calendar_day(day: date | None) -> Column:
    """Create a date literal. Plain ``lit`` fails on years before 1000, e.g. from an input typo."""
    return F.lit(day and day.isoformat()).cast("date")


def is_in_dates(column: ColumnOrName, dates: Iterable[date]) -> Column:
    return as_column(column).isin([calendar_day(day) for day in dates])


def count_whole_steps(interval: Column, step: timedelta) -> Column:
    """Divide ``interval`` by ``step``, truncating towards zero."""
    return F.call_function("div", interval, F.lit(step))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return count_whole_steps(as_column(end) - as_column(start), MICROSECOND)


def to_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds without time zone conversion."""
    return micros_between(F.expr(_EPOCH), ts)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return F.expr(_EPOCH) + as_column(micros) * F.lit(MICROSECOND)


def to_utc_instant(ts: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks do not accept ``TIMESTAMP_NTZ``."""
    return F.timestamp_micros(to_micros(ts))


def interval_start(ts: ColumnOrName, duration: timedelta) -> Column:
    """Floor ``ts`` to the start of its tumbling window of the given duration."""
    return as_column(ts) - F.pmod(
        to_micros(ts), F.lit(duration_to_micros(duration))
    ) * F.lit(MICROSECOND)


def half_hour_slot(ts: ColumnOrName) -> Column:
    """Return the half-hour bucket of the day that contains ``ts``, from 0 to 47."""
    return F.hour(ts) * 2 + (F.minute(ts) >= 30).cast("int")


def timestamp_at_offset(day: ColumnOrName, offset: timedelta = timedelta(0)) -> Column:
    """Return the timestamp at ``offset`` from the start of ``day``."""
    return as_column(day).cast("timestamp_ntz") + F.lit(offset)
