"""Time arithmetic in UTC, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(micros_sql: str, period: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, given as SQL in epoch microseconds."""
    period_micros = to_micros(period)
    return expr(
        f"({micros_sql} - pmod({micros_sql}, {period_micros})) DIV {period_micros}"
    )


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(
        period_index(f"unix_micros({timestamp_col})", timedelta(days=1)).cast("int")
    )
