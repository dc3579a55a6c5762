"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_MILLIS_PER_DAY = 86_400_000
_MAX_EPOCH_MILLIS = ((date.max - date(1970, 1, 1)).days + 1) * _MILLIS_PER_DAY - 1


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def is_month_start(date_col: Column | str) -> Column:
    """Return whether the date is the first of its month, or false if it is null."""
    return F.dayofmonth(date_col).eqNullSafe(1)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Count the calendar months from `start` to `end`, ignoring the day of the month."""
    years = F.year(end) - F.year(start)
    return (years * 12 + F.month(end) - F.month(start)).cast("bigint")


def _null_if_out_of_range(millis: Column) -> Column:
    return F.when(millis.between(0, _MAX_EPOCH_MILLIS), millis)


def millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date, or null outside the years 1970-9999."""
    days = F.call_function("div", _null_if_out_of_range(millis), F.lit(_MILLIS_PER_DAY))
    return F.date_from_unix_date(days.cast("int"))


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC TIMESTAMP_NTZ, or null outside the years 1970-9999."""
    elapsed = F.expr("INTERVAL '0.001' SECOND") * _null_if_out_of_range(millis)
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + elapsed


def to_utc_date(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a UTC date."""
    days = F.floor(F.unix_millis(timestamp) / _MILLIS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))
