"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds
from pyspark.sql.types import TimestampType

SECONDS_PER_DAY = 86_400


def utc_date(df: DataFrame, time_col: str) -> Column:
    """Return the UTC date of a time column. Timestamps without a time zone are treated as UTC."""
    if isinstance(df.schema[time_col].dataType, TimestampType):
        epoch_days = floor(unix_seconds(time_col) / SECONDS_PER_DAY)
        return date_from_unix_date(epoch_days.cast("int"))
    return col(time_col).cast("date")
