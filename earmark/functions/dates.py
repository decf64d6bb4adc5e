"""Calendar expressions for dates and ``timestamp_ntz`` values. None depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?=Z\z)"


def parse_utc_timestamp(column: str) -> Column:
    """Text such as ``2023-12-31T16:10:00Z`` as a timestamp; null for any other form or an impossible time."""
    return expr(
        f"try_cast(regexp_extract({column}, r'{_UTC_TIMESTAMP_PATTERN}', 0) AS timestamp_ntz)"
    )


def week_of_month(column: str) -> Column:
    """Return the week of the month, from 1 (days 1 to 7) to 5 (days 29 to 31), regardless of weekday."""
    return expr(f"int((dayofmonth({column}) + 6) div 7)")


def week_of_month_start(column: str) -> Column:
    """Round a date down to day 1, 8, 15, 22 or 29 of its month."""
    return expr(f"date_sub(date({column}), (dayofmonth({column}) - 1) % 7)")


def week_start(column: str) -> Column:
    return expr(f"date_sub(date({column}), weekday({column}))")


def hour_start(column: str) -> Column:
    return expr(
        f"CAST(date({column}) AS timestamp_ntz) + make_dt_interval(0, hour({column}))"
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return expr(f"double(CAST({end} - {start} AS decimal(24, 6)))")
