"""Exact 2D nearest-neighbour search whose cost does not depend on spatial skew.

Points with the same coordinates are merged into one location, and each location is matched to its
nearest neighbour within a slice of its run. A short run fits in one slice and needs a single
shuffle. A long run is sliced along the Z-order curve, and only locations near a slice boundary go
on to a grid search, with cells at least as large as the best distance so far. Locations share a
grid level where possible, since each level replicates the run. Only locations in dense regions use
finer cells, which limits the number of queries per cell.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymark.operators.counting import deduplicate_by_key
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import top_k_per_group
from tallymark.plans.workspace import Scratch, materialize

# The finest grid divides each side of a run's bounding square into 2 ** 31 steps.
_GRID_BITS = 31
_MAX_GRID_INDEX = (1 << _GRID_BITS) - 1

# Maximum locations per slice. Larger slices cost more per location, but leave a smaller fraction
# near a boundary.
_SLICE_SIZE = 512
# Neighbours on each side along the Z-order curve used to bound the nearest-neighbour distance.
_CURVE_NEIGHBOURS = 4
# A location's cell is dense if it also contains this many preceding or following it in Z-order.
_DENSITY_THRESHOLD = 64

_LOCATION_COLS = ["at", "first", "second"]
_SLICE_KEYS = ["run_id", "slice"]


def find_nearest_neighbours(points: DataFrame) -> DataFrame:
    """Find each point's nearest neighbour within its run.

    ``points`` has ``point_id``, ``run_id``, and ``x`` and ``y`` bounded by ``half_width``. Rows
    with the same id are duplicates. Returns ``point_id``, ``run_id``, ``neighbour_id`` and
    ``distance``. Ties go to the lower id, and the only point of a run gets nulls.
    """
    # Adding 0.0 normalises -0.0 to 0.0.
    location = F.struct(
        "run_id", *((F.col(axis) + 0.0).alias(axis) for axis in "xy"), "half_width"
    )
    points = points.select("point_id", "run_id", location.alias("at"))
    with Scratch(points.sparkSession) as scratch:
        short_runs, long_runs = _split_by_run_size(points, scratch)
        long_runs = materialize(
            deduplicate_by_key(long_runs, "point_id", "at"), "long-runs"
        )
        short_results = materialize(_search_short_runs(short_runs), "nearest-places")
        long_results = materialize(
            _search_long_runs(long_runs, scratch), "nearest-places"
        )
    is_colocated = F.col("second").isNotNull()
    results = short_results.drop("sharing").union(long_results)
    singletons = results.filter(~is_colocated).withColumn("point_id", F.col("first"))
    colocated = lookup_join(
        long_runs, long_results.filter(is_colocated), "at"
    ).unionByName(short_results.select(*results.columns, F.inline("sharing")))
    peer_id = F.when(F.col("point_id") == F.col("first"), F.col("second")).otherwise(
        F.col("first")
    )
    colocated_candidate = F.struct(F.lit(0.0).alias("squared"), peer_id.alias("id"))
    nearest = F.least(
        F.when(peer_id != F.col("point_id"), colocated_candidate), "nearest"
    )
    return singletons.unionByName(colocated).select(
        "point_id",
        "at.run_id",
        nearest["id"].alias("neighbour_id"),
        F.sqrt(nearest["squared"]).alias("distance"),
    )


def _split_by_run_size(
    points: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split ``(point_id, at)`` rows into short runs, which fit in one slice, and long runs."""
    is_long = F.col("count") > _SLICE_SIZE
    long_runs = scratch.store(points.groupBy("run_id").count().filter(is_long))
    with_counts = lookup_join(points, long_runs, "run_id", "left", key_counts=long_runs)
    stored = materialize(with_counts.drop("run_id").fillna(0, "count"), "points")
    return stored.filter(~is_long).drop("count"), stored.filter(is_long).drop("count")


def _search_short_runs(points: DataFrame) -> DataFrame:
    """Return each location with its ``nearest`` neighbour and any co-located ids in ``sharing``.

    Deduplication, merging co-located points and the Z-order scan share one shuffle and one sort.
    """
    by_run = (
        points.withColumn("run_id", F.col("at.run_id"))
        .repartition("run_id")
        .withColumn("z", _z_order(_grid_index("x"), _grid_index("y")))
    )
    location_keys = ["run_id", "z", "at"]
    deduplicated = top_k_per_group(
        by_run, [*location_keys, "point_id"], ["point_id"], 1
    )
    ids = F.collect_list(F.struct("point_id")).over(Window.partitionBy(location_keys))
    merged = _places(deduplicated.withColumn("sharing", ids), location_keys)
    merged = merged.withColumn(
        "sharing", F.when(F.col("second").isNotNull(), F.col("sharing"))
    )
    return _with_nearest_in_slice(merged, ["run_id"]).select(
        *_LOCATION_COLS, "nearest", "sharing"
    )


def _search_long_runs(points: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each location with its ``nearest`` neighbour.

    No single task has to process an entire run or all the points at one location.
    """
    locations = scratch.store(_places(points, ["at"]))
    z = _z_order(_grid_index("x"), _grid_index("y"))
    # The sort is a total order, so a retried task produces the same slices. Recomputing z
    # afterwards keeps it out of both shuffles.
    sliced = (
        locations.repartitionByRange("at.run_id", z)
        .withColumns({"run_id": F.col("at.run_id"), "z": z})
        .sortWithinPartitions("run_id", "z", "at")
        .withColumn("slice", F.expr(f"monotonically_increasing_id() div {_SLICE_SIZE}"))
        .repartition(*_SLICE_KEYS)
        .withColumn("z", z)
    )
    return _with_nearest_in_run(_with_nearest_in_slice(sliced, _SLICE_KEYS), scratch)


def _places(points: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return one row per location with its two lowest ids: ``first`` and a nullable ``second``."""
    # Grouping by coordinates would shuffle again; a window reuses the ranking's partitioning.
    next_id = F.lead("point_id").over(Window.partitionBy(key_cols).orderBy("point_id"))
    lowest_two = top_k_per_group(points, key_cols, ["point_id"], 2).withColumn(
        "second", next_id
    )
    locations = lowest_two.filter(F.col("place") == 1)
    return locations.withColumn("first", F.coalesce("point_id", "second")).drop(
        "point_id", "place"
    )


def _with_nearest_in_run(locations: DataFrame, scratch: Scratch) -> DataFrame:
    """Refine ``nearest`` across the whole run with a grid search for locations not ``settled``."""
    locations = scratch.store(_with_grid_level(_with_search_radius(locations)))
    queries = locations.filter(~F.col("settled"))
    levels = scratch.store(
        queries.groupBy("at.run_id").agg(F.collect_set("level").alias("used"))
    )
    level, bound = F.col("level"), F.col("bound")

    def hash_cell(x: Column, y: Column) -> Column:
        """Hash a grid cell into a join key. Collisions only add extra candidates."""
        return F.xxhash64("at.run_id", level, x, y).alias("cell")

    def coarsen(grid_index: Column) -> Column:
        return F.call_function("shiftright", grid_index, level)

    for axis in "xy":
        queries = queries.withColumn(
            axis, F.explode(F.sequence(*map(coarsen, _search_bounds(axis))))
        )
    queries = queries.select(
        hash_cell(F.col("x"), F.col("y")),
        *_LOCATION_COLS,
        F.col("nearest.squared").alias("bound"),
    )
    locations_by_cell = (
        lookup_join(locations.select("at.run_id", "at", "first"), levels, "run_id")
        .withColumn("level", F.explode("used"))
        .select(
            hash_cell(coarsen(_grid_index("x")), coarsen(_grid_index("y"))),
            "run_id",
            "at.x",
            "at.y",
            "first",
        )
        .withColumnRenamed("first", "id")
    )
    candidate = _neighbour_candidate(F.struct("x", "y", "id"))
    # A location with a null bound always matches itself, so its row is preserved.
    is_in_bound = bound.isNull() | (candidate["squared"] <= bound)
    grid_results = (
        lookup_join(locations_by_cell, queries, "cell")
        .filter((F.col("run_id") == F.col("at.run_id")) & is_in_bound)
        .groupBy(_LOCATION_COLS)
        .agg(F.min(candidate).alias("nearest"))
    )
    return locations.filter("settled").select(grid_results.columns).union(grid_results)


def _with_nearest_in_slice(locations: DataFrame, slice_by: list[str]) -> DataFrame:
    """Add ``nearest``: the squared distance and first id of the slice's nearest other location.

    Pairs are generated with a window, since a join would shuffle again. Only the few pairs that are
    at least as close as the best Z-order neighbour are retained and ranked.
    """
    z_window = Window.partitionBy(slice_by).orderBy("z")
    slice_window = z_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = range(-_CURVE_NEIGHBOURS, _CURVE_NEIGHBOURS + 1)
    z_neighbours = {
        f"offset_{n}": F.lead("own", n).over(z_window) for n in offsets if n
    }
    bound = F.least(
        *(_neighbour_candidate(F.col(name))["squared"] for name in z_neighbours)
    )
    other = F.col("other")
    squared_distance = F.when(other["id"] != F.col("first"), _squared_distance(other))
    pairs = (
        locations.withColumn(
            "own", F.struct("at.x", "at.y", F.col("first").alias("id"))
        )
        .withColumns(
            {**z_neighbours, "others": F.collect_list("own").over(slice_window)}
        )
        .withColumn("bound", bound)
        .withColumn("other", F.explode("others"))
        # A location with a null bound always matches itself, so its row is preserved.
        .filter(F.col("bound").isNull() | (squared_distance <= F.col("bound")))
        .select(*locations.columns, squared_distance.alias("squared"), "other.id")
    )
    best = top_k_per_group(
        pairs, [*slice_by, "z", "at"], [F.asc_nulls_last("squared"), "id"], 1
    )
    nearest = F.when(F.col("squared").isNotNull(), F.struct("squared", "id"))
    return best.select(*locations.columns, nearest.alias("nearest"))


def _with_search_radius(locations: DataFrame) -> DataFrame:
    """Add ``reach``: the search radius, in grid steps, that covers the current ``nearest``.

    Every Z-order value in a square lies between those of its lowest and highest corners. A location
    is therefore ``settled`` if its slice's Z-order range covers both corners of its search square.
    """
    window = Window.partitionBy(_SLICE_KEYS)
    steps = (
        _max_axis_distance(F.col("nearest.squared"))
        / F.col("at.half_width")
        * 2 ** (_GRID_BITS - 1)
    )
    radius = F.least(steps, F.lit(_MAX_GRID_INDEX)).cast("long") + 2
    lower_z, upper_z = map(_z_order, _search_bounds("x"), _search_bounds("y"))
    is_settled = (F.min("z").over(window) < lower_z) & (
        upper_z < F.max("z").over(window)
    )
    return locations.withColumn("reach", radius).withColumn("settled", is_settled)


def _with_grid_level(locations: DataFrame) -> DataFrame:
    """Add the grid ``level`` to search: the coarsest the slice needs, or finer in dense regions."""
    window = Window.partitionBy(_SLICE_KEYS)
    offset_zs = (
        F.lead("z", n).over(window.orderBy("z"))
        for n in (-_DENSITY_THRESHOLD, _DENSITY_THRESHOLD)
    )
    # Two locations share a cell if their z values differ only in the lowest 2 * level bits.
    min_xor = F.least(*(F.col("z").bitwiseXOR(z) for z in offset_zs))
    max_sparse_level = F.floor(F.log2(min_xor + 1) / 2)
    # With cells twice as wide as the search radius, a query covers at most four cells.
    min_level = F.ceil(F.log2(2 * F.col("reach")))
    level = F.greatest(
        min_level, F.least(F.max(min_level).over(window), max_sparse_level)
    )
    return locations.select(
        *_LOCATION_COLS, "nearest", "reach", "settled", level.cast("int").alias("level")
    )


def _max_axis_distance(squared_distance: Column) -> Column:
    """Return an upper bound on the distance along one axis, even if its square underflowed."""
    return F.sqrt(squared_distance) + 1e-150


def _grid_index(axis: str) -> Column:
    normalised = F.col(f"at.{axis}") / F.col("at.half_width") + 1
    return F.least(F.floor(normalised * 2 ** (_GRID_BITS - 1)), F.lit(_MAX_GRID_INDEX))


def _search_bounds(axis: str) -> tuple[Column, Column]:
    """Return the first and last grid index within a location's ``reach``, clamped to the grid."""
    index, radius = _grid_index(axis), F.col("reach")
    return F.greatest(index - radius, F.lit(0)), F.least(
        index + radius, F.lit(_MAX_GRID_INDEX)
    )


def _z_order(x: Column, y: Column) -> Column:
    return _spread_bits(x) * 2 + _spread_bits(y)


def _spread_bits(grid_index: Column) -> Column:
    """Move bit i to bit 2 * i, by reading the binary digits in base four."""
    return F.conv(F.bin(grid_index), 4, 10).cast("long")


def _neighbour_candidate(other: Column) -> Column:
    """Return the ``squared`` distance to another location and its ``id``; null for a self-match."""
    candidate = F.struct(
        _squared_distance(other).alias("squared"), other["id"].alias("id")
    )
    return F.when(other["id"] != F.col("first"), candidate)


def _squared_distance(other: Column) -> Column:
    dx, dy = (F.col("at")[axis] - other[axis] for axis in "xy")
    return dx * dx + dy * dy
