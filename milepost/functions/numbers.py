"""Overflow-safe integer arithmetic for any 32-bit field value, even outside its valid range."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def wide(value: Column | str) -> Column:
    """Cast the value to long to avoid 32-bit overflow."""
    return as_column(value).cast("long")


def difference(value: Column | str, other: Column | str) -> Column:
    """Return ``value - other`` using 64-bit arithmetic."""
    return wide(value) - as_column(other)


def bucket(value: Column | str, width: int) -> Column:
    """Return the bucket index ``floor(value / width)``. Negative values also round down."""
    return F.floor(as_column(value) / width)


def minute_no(time: Column | str = "time") -> Column:
    """Convert feed time in seconds to a minute index."""
    return bucket(time, MINUTE).cast("int").alias("minute_no")


def hour_no(time: Column | str = "time") -> Column:
    """Convert feed time in seconds to an hour index."""
    return bucket(time, HOUR).cast("int").alias("hour_no")
