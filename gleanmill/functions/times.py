"""Date and time arithmetic on ``timestamp_ntz`` values that represent UTC.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these values through the session time
zone, which shifts any that fall in a daylight-saving gap. These helpers do not depend on that zone.
"""

from datetime import timedelta
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanmill.functions.columns import ColumnOrName, as_column

# A fixed duration aligned to midnight on Monday 1970-01-05, or a calendar unit.
Period = timedelta | Literal["month", "quarter", "year"]

MICROS_PER_SECOND = 1_000_000

_EPOCH = "1970-01-01"
_FIRST_MONDAY = "1970-01-05"
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}


def instant(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO date or datetime string."""
    return F.lit(text).cast("timestamp_ntz")


def duration_to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{duration_to_micros(duration)} microseconds"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in seconds, as a decimal with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def epoch_micros(time: ColumnOrName) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return (seconds_between(instant(_EPOCH), time) * MICROS_PER_SECOND).cast("long")


def to_ntz(time: ColumnOrName) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return instant(_EPOCH) + F.lit(timedelta(microseconds=1)) * F.unix_micros(time)


def period_number(time: ColumnOrName, period: Period) -> Column:
    """Return the index of the period containing ``time``. Periods are numbered consecutively."""
    time = as_column(time)
    day = time.cast("date")
    if period in _MONTHS_PER_PERIOD:
        return F.floor(
            ((F.year(day) - 1970) * 12 + F.month(day) - 1) / _MONTHS_PER_PERIOD[period]
        )
    if (
        not isinstance(period, timedelta)
        or period <= timedelta(0)
        or period.microseconds
    ):
        raise ValueError(
            f"a period is whole seconds or one of {', '.join(_MONTHS_PER_PERIOD)}"
        )
    second_of_day = (time - day.cast("timestamp_ntz")).cast("long")
    seconds = F.datediff(day, F.lit(_FIRST_MONDAY)).cast("long") * 86400 + second_of_day
    return F.floor(seconds / period.total_seconds())


def period_start(period_index: ColumnOrName, period: Period) -> Column:
    """Return the start timestamp for a period index from ``period_number``."""
    period_index = as_column(period_index)
    if period in _MONTHS_PER_PERIOD:
        return (
            instant(_EPOCH)
            + F.make_ym_interval(months=F.lit(_MONTHS_PER_PERIOD[period]))
            * period_index
        )
    return instant(_FIRST_MONDAY) + F.lit(period) * period_index


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday on or before ``time``."""
    return F.trunc(time, "week")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month containing ``time``."""
    return F.trunc(time, "month")


def month_label(time: ColumnOrName) -> Column:
    """Format the month as ``yyyy-MM`` for use in directory names."""
    return F.substring_index(F.to_date(time).cast("string"), "-", 2)
