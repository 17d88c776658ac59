"""Geometric predicates for 2D points, using double precision."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName, as_column


def squared_distance(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the squared distance of a point from the origin."""
    x = as_column(x).cast("double")
    y = as_column(y).cast("double")
    return x * x + y * y


def within_radius(
    x: ColumnOrName, y: ColumnOrName, radius: Column | float = 1.0
) -> Column:
    """Check whether a point is within ``radius`` of the origin, boundary included.

    Returns null if either coordinate is null; otherwise false if either is NaN or infinite.
    """
    if not isinstance(radius, Column) and not 0 <= radius < float("inf"):
        raise ValueError(f"radius must be finite and not negative, got {radius}")
    radius = F.lit(radius).cast("double")
    return squared_distance(x, y) <= radius * radius


def within_square(
    x: ColumnOrName, y: ColumnOrName, half_width: Column | float = 1.0
) -> Column:
    """Check whether both coordinates are in [-half_width, half_width); false for null and NaN."""
    x = as_column(x)
    y = as_column(y)
    half_width = F.lit(half_width)
    is_inside = (
        (x >= -half_width) & (x < half_width) & (y >= -half_width) & (y < half_width)
    )
    return F.coalesce(is_inside, F.lit(False))
