"""Date arithmetic that is independent of the session time zone. A month is represented by its first day."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = Column | str | date

_EPOCH = date(1970, 1, 1)


def to_date_column(day: DateLike) -> Column:
    """Convert a column, column name or date literal to a Column."""
    return F.col(day) if isinstance(day, str) else F.lit(day)


def month_start(day: DateLike) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return F.trunc(to_date_column(day).cast("date"), "month")


def epoch_month(day: DateLike) -> Column:
    """Return the number of months since January 1970, so month arithmetic can use integers."""
    day = to_date_column(day)
    return (F.year(day) - _EPOCH.year) * 12 + F.month(day) - 1


def epoch_day(day: DateLike) -> Column:
    """Return the number of days since 1970-01-01 for a date or ``timestamp_ntz``."""
    return F.unix_date(to_date_column(day).cast("date"))


def from_epoch_month(months_since_epoch: Column | str) -> Column:
    """Return the first day of the given epoch month; the inverse of :func:`epoch_month`."""
    return F.add_months(F.lit(_EPOCH), months_since_epoch)


def months_apart(start: DateLike, end: DateLike) -> Column:
    """Return the number of calendar months from ``start`` to ``end``; negative if ``end`` is in an earlier month."""
    return epoch_month(end) - epoch_month(start)


def ceil_to_month_start(day: DateLike) -> Column:
    """Return the earliest month start on or after ``day``."""
    return F.date_add(F.last_day(F.date_sub(to_date_column(day), 1)), 1)


def hour_start(ts: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. Avoids ``date_trunc``, which converts via the session time zone."""
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.day(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def minute_key(ts: str) -> Column:
    """Return a minute-level sort key for a ``timestamp_ntz``. The key is never null, and null timestamps sort first."""
    return F.struct(F.col(ts).cast("date"), F.hour(ts), F.minute(ts))


def time_of_day(ts: str) -> Column:
    """Format a ``timestamp_ntz`` as ``HH:MM:SS``, dropping fractional seconds."""
    return F.substring_index(F.col(ts).cast("string"), " ", -1).substr(
        1, len("HH:MM:SS")
    )


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` through ``last``; none if the range is empty or a bound is null."""
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def month_end(day: date, month_offset: int = 0) -> date:
    """Return the last day of the month that is ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month + month_offset, 12)
    return date(year, month + 1, 1) - timedelta(days=1)
