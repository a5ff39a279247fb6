"""Date expressions that treat ``timestamp_ntz`` values as UTC, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_start(moment: Column | str) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(F.to_date(moment), "week")


def month_start(moment: Column | str) -> Column:
    return F.trunc(F.to_date(moment), "month")


def quarter_start(moment: Column | str) -> Column:
    return F.trunc(F.to_date(moment), "quarter")


def is_monday(day: Column | str) -> Column:
    return F.weekday(day) == 0


def timestamp_ntz_lit(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Dates map to midnight; timezone-aware datetimes are converted to UTC."""
    if isinstance(moment, datetime) and moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def ntz_to_timestamp(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a ``timestamp``, interpreting it as UTC."""
    return F.timestamp_seconds(
        (timestamp_ntz - timestamp_ntz_lit(date(1970, 1, 1))).cast("decimal(18,6)")
    )


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC. Inverse of ``ntz_to_timestamp``."""
    return timestamp_ntz_lit(date(1970, 1, 1)) + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)


def month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month, from the month of ``start_date`` through that of ``end_date``."""
    months = range(
        start_date.year * 12 + start_date.month - 1, end_date.year * 12 + end_date.month
    )
    return [date(month // 12, month % 12 + 1, 1) for month in months]
