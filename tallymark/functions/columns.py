"""Helpers that accept a column name or expression, like Spark's built-in functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Return ``column`` as a Column expression."""
    return F.col(column) if isinstance(column, str) else column


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(column, F.lit(0))


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date. The session time zone does not affect TIMESTAMP_NTZ values."""
    return as_column(timestamp).cast("date")
