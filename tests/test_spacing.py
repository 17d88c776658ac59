"""Check 2D nearest-neighbour search against a brute-force comparison of all pairs."""

import math
import random

import pytest

from tallymark.operators.spacing import find_nearest_neighbours
from tallymark.plans.joins import BROADCAST_BYTES
from tests.helpers import rows, settings

POINTS_SCHEMA = "point_id BIGINT, run_id BIGINT, x DOUBLE, y DOUBLE, half_width DOUBLE"


def brute_force_neighbours(points):
    def find_nearest(point_id, run_id, x, y, _):
        offsets = [
            (x - a, y - b, other_id)
            for other_id, r, a, b, _ in points
            if r == run_id and other_id != point_id
        ]
        nearest = min(
            ((dx * dx + dy * dy, other_id) for dx, dy, other_id in offsets),
            default=None,
        )
        return (
            (point_id, run_id, nearest[1], math.sqrt(nearest[0]))
            if nearest
            else (point_id, run_id, None, None)
        )

    return sorted(find_nearest(*point) for point in points)


def random_points(rng, n, half_width=1.0, centre=0.0):
    return [
        tuple(centre + half_width * rng.uniform(-1, 1) for _ in "xy") for _ in range(n)
    ]


def numbered(rng, runs):
    """Build point rows from each run's (half width, coordinates), assigning ids in random order."""
    points = [
        (run_id, x, y, h) for run_id, (h, coords) in enumerate(runs) for x, y in coords
    ]
    rng.shuffle(points)
    return [(point_id, *point) for point_id, point in enumerate(points)]


def neighbours(spark, points):
    return rows(
        find_nearest_neighbours(
            spark.createDataFrame(points, POINTS_SCHEMA).coalesce(2)
        )
    )


def test_points_in_small_runs_are_shuffled_once(spark, written_shuffles):
    rng = random.Random(1)
    points = numbered(rng, [(1.0, random_points(rng, 400)) for _ in range(3)])
    with settings(spark, {BROADCAST_BYTES: 1000}):
        assert neighbours(spark, points) == brute_force_neighbours(points)
    assert sum(written_shuffles) < 1.1 * len(points)


def test_grid_lookup_shuffle_is_bounded_for_large_run(spark, written_shuffles):
    rng = random.Random(3)
    points = numbered(rng, [(1.0, random_points(rng, 2000))])
    with settings(spark, {BROADCAST_BYTES: 1000}):
        assert neighbours(spark, points) == brute_force_neighbours(points)
    assert sum(written_shuffles) < 7 * len(points)


@pytest.mark.parametrize("broadcast", [True, False])
def test_handles_clusters_ties_and_extreme_scales_in_partitioned_runs(
    spark, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("nothing_fits")
    rng = random.Random(2)
    runs = [
        (
            1.0,
            random_points(rng, 200)
            + random_points(rng, 700, 1e-4)
            + random_points(rng, 90, 1e-12, 0.3),
        ),
        (2.0, [(x / 4, y / 4) for x in range(-8, 8) for y in range(-8, 8)]),
        (2.0, [(round(x, 1), round(y, 1)) for x, y in random_points(rng, 400)]),
        (1.0, [(x, 0.0) for x, _ in random_points(rng, 200)]),
        (1.0, random_points(rng, 30, 1e-170) * 2),
        (1e200, random_points(rng, 40, 1e200)),
        (1.0, [(0.5, 0.5)] * 200),
        (1.0, [(0.5, 0.5)] * 600 + random_points(rng, 5)),
        (1.0, random_points(rng, 600, 1e-170)),
        (1e200, random_points(rng, 600, 1e200)),
        (2.0, [(x / 8, y / 8) for x in range(-16, 16) for y in range(-16, 16)]),
        (1.0, [(-1.0, -1.0), (math.nextafter(1, 0), math.nextafter(1, 0))]),
        (1.0, [(0.0, 0.0)]),
    ]
    points = numbered(rng, runs)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert neighbours(spark, points * 2) == brute_force_neighbours(points)


@pytest.mark.parametrize("copies", [1, 2, 600])
def test_points_with_null_or_duplicate_ids_are_preserved(spark, copies):
    x_axis_points = [
        (None, 1, 0.0),
        (1, 1, 0.0),
        (2, 1, 0.5),
        (None, 2, 0.0),
        (3, 3, 0.0),
        (3, 3, 0.5),
    ]
    assert neighbours(
        spark, [(*point, 0.0, 1.0) for point in x_axis_points] * copies
    ) == [
        (None, 1, 2, 0.5),
        (None, 2, None, None),
        (1, 1, 2, 0.5),
        (2, 1, 1, 0.5),
        (3, 3, None, None),
        (3, 3, None, None),
    ]
    assert neighbours(spark, []) == []


def test_search_skips_adjacent_points_with_same_id(spark):
    points = [(1, 1, x / 100, 0.0, 1.0) for x in range(20)] + [(2, 1, 0.5, 0.0, 1.0)]
    assert neighbours(spark, points) == brute_force_neighbours(points)
