"""UTC calendar arithmetic that does not depend on the session's time zone."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, year

from samplelake.settings import DAY

_EPOCH_DATE = date(1970, 1, 1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_day(seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return expr(f"date_from_unix_date(CAST(floor(({seconds}) / {DAY}) AS INT))")


def utc_time(seconds: str) -> Column:
    """Convert epoch seconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return expr(f"{_EPOCH} + ({seconds}) * INTERVAL 1 SECOND")


def epoch_seconds(timestamp: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ``, interpreted as UTC, to whole epoch seconds."""
    return expr(f"CAST({timestamp} - {_EPOCH} AS BIGINT)")


def with_calendar_columns(df: DataFrame, seconds: str) -> DataFrame:
    """Add UTC ``day``, ``yr``, ``day_text`` and ``time_text`` columns derived from epoch seconds."""
    day = utc_day(seconds)
    return df.withColumns(
        {
            "day": day,
            "yr": year(day),
            "day_text": day.cast("string"),
            "time_text": utc_time(seconds).cast("string"),
        }
    )


def epoch_to_date(seconds: int) -> date:
    """Convert epoch seconds to a Python date in UTC, for use in job parameters."""
    return _EPOCH_DATE + timedelta(days=seconds // DAY)


def date_to_epoch(day: date) -> int:
    """Convert a date to epoch seconds at midnight UTC."""
    return (day - _EPOCH_DATE).days * DAY
