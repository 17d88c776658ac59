"""Tests for queries on small tables with hand-calculated expected results."""

import math
from datetime import date, datetime
from itertools import product

import pytest

from tallymark.queries import catalog
from tests.awkward_tables import write_data_dir
from tests.helpers import draw, rows

DAYS = {day: date(2025, 3, day) for day in range(1, 5)}
NOON = datetime(2025, 3, 1, 12)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: rows(
        catalog()[name](spark, write_data_dir(tmp_path, tables))
    )


def line(line_id, text, source_id=1, day=1):
    written_at = datetime(2025, 3, day, 23, 59, 59) if day else None
    return line_id, source_id, written_at, NOON, text


def points(run_id, coords, first_id=0):
    return [
        (point_id, run_id, NOON, x, y)
        for point_id, (x, y) in enumerate(coords, first_id)
    ]


def make_uniform_points(outer_coord):
    """Return five points for each cell of the 4x4 grid."""
    return [*product([-outer_coord, -0.25, 0.25, outer_coord], repeat=2)] * 5


def test_word_pairs(run):
    feed = [
        line(1, "a b, a"),
        line(1, "a b, a"),
        line(2, "a a"),
        line(3, "b"),
        line(4, None),
    ]
    assert run("word_pair_count", feed_lines=feed) == [
        ("a", "a", 1, pytest.approx(1 * 5 / (3 * 3))),
        ("a", "b", 2, pytest.approx(2 * 5 / (3 * 2))),
        ("b", "a", 2, pytest.approx(2 * 5 / (2 * 3))),
    ]


def test_rollup_distinguishes_null_groups_from_totals(run):
    feed = [line(1, "a b", 1), line(2, "a", 2), line(3, None, 2)]
    feed += [line(4, "c", None), line(5, "a", 9)]
    sources = [(1, "one", "qaa", None, None), (2, "two", "qaa", None, None)]
    assert run("word_totals_rollup", feed_lines=feed, text_sources=sources) == [
        ("all", None, None, 5, 5, 3),
        ("lang", None, None, 2, 2, 2),
        ("lang", "qaa", None, 3, 3, 2),
        ("source", None, None, 1, 1, 1),
        ("source", None, 9, 1, 1, 1),
        ("source", "qaa", 1, 1, 2, 2),
        ("source", "qaa", 2, 2, 1, 1),
    ]


def test_vocabulary_growth_includes_days_without_words(run):
    feed = [
        line(1, "b c", day=4),
        line(2, "a a b"),
        line(3, "?", day=2),
        line(4, "z", day=None),
    ]
    assert run("vocabulary_growth", feed_lines=feed) == [
        (DAYS[1], 3, 2, 2, 2),
        (DAYS[2], 0, 0, 0, 2),
        (DAYS[4], 2, 2, 1, 3),
    ]


def test_frequency_spectrum(run):
    feed = [line(1, "a a"), line(1, "a a"), line(2, "a A b c"), line(3, None)]
    assert run("frequency_spectrum", feed_lines=feed) == [
        (1, 3, 0.75, 3 / 8),
        (5, 1, 0.25, 5 / 8),
    ]


def test_watch_word_hit_ratio_counts_distinct_lines(run):
    feed = [
        line(1, "a a"),
        line(1, "a a"),
        line(2, ""),
        line(3, None),
        line(4, "A", day=2),
    ]
    terms = [
        ("watch", "a"),
        ("watch", "a"),
        ("watch", "a "),
        ("watch", None),
        ("stop", "A"),
    ]
    assert run("watch_word_hit_ratio", feed_lines=feed, word_lists=terms) == [
        ("a", DAYS[1], 2, 1, 0.5),
        ("a", DAYS[2], 1, 0, 0.0),
        ("a ", DAYS[1], 2, 0, 0.0),
        ("a ", DAYS[2], 1, 0, 0.0),
    ]


def test_stratified_hit_ratio_weights_lines_by_inverse_sampling_rate(run):
    low = [key for key in range(100) if draw("sample", key) < 0.1]
    high = [key for key in range(100) if draw("sample", key) >= 0.25]
    feed = [line(high[0], "b", 1), line(low[0], "a", 2), line(high[1], "a", 2)]
    feed += [line(low[1], "a", 3), line(low[2], "b", None), line(high[2], "a", None)]
    sources = [
        (key, "name", "qaa", None, rate)
        for key, rate in [(1, 1.0), (2, 0.25), (3, 0.0)]
    ]
    tables = {
        "feed_lines": feed,
        "text_sources": sources,
        "word_lists": [("watch", "a")],
    }
    assert run("stratified_hit_ratio", **tables) == [
        (None, 1, 0, 10.0, 0.0, 0.0),
        ("qaa", 2, 1, 5.0, 4.0, 0.8),
    ]


def test_uniformity_requires_80_points_and_assigns_boundaries_to_upper_cell(run):
    single_cell_coords = [(-0.0, 0.0), (0.25, 0.25)] * 40
    point_rows = points(1, make_uniform_points(0.75)) + points(
        2, single_cell_coords, 100
    )
    point_rows += points(3, single_cell_coords[1:], 200)
    runs = [(run_id, NOON, None, None) for run_id in range(1, 5)]
    assert run("point_uniformity", trial_points=point_rows, trial_runs=runs) == [
        (1, 80, 0.0, False),
        (2, 80, 15 * 80.0, True),
        (3, 79, 15 * 79.0, None),
        (4, 0, None, None),
    ]


def test_pooled_pi_uses_only_runs_that_pass_uniformity_test(run):
    uniform = make_uniform_points(0.75)
    point_rows = (
        points(1, uniform)
        + points(2, uniform[1:], 100)
        + points(3, [(0.0, 0.0)] * 80, 200)
    )
    point_rows += points(4, uniform, 300) + points(5, uniform, 400)
    radii = {1: 1.0, 2: 1.0, 3: 1.0, 4: 0.5, 5: 1.5}
    runs = [(run_id, NOON, None, radius) for run_id, radius in radii.items()]
    # Runs 1 and 4 have 60 and 20 hits, against expected counts of 20 * pi and 5 * pi. The pooled
    # estimate therefore implies hit probabilities of 0.8 and 0.2, respectively.
    std_error = math.sqrt(2 * 80 * 0.8 * 0.2) / 25
    (pooled,) = run("pooled_pi_estimate", trial_points=point_rows, trial_runs=runs)
    assert pooled == pytest.approx((2, 160, 80, 3.2, std_error))


def test_run_with_no_misses_has_nonzero_standard_error(run):
    tables = {
        "trial_points": points(1, make_uniform_points(0.6)),
        "trial_runs": [(1, NOON, None, None)],
    }
    std_error = 4 * math.sqrt(1 / 160 * 159 / 160 / 80)
    assert run("pooled_pi_estimate", **tables) == [
        pytest.approx((1, 80, 80, 4.0, std_error))
    ]


def test_convergence_is_reported_at_powers_of_two_and_final_point(run):
    coords = [(-1.0, 0.0), (0.9, 0.9), (1.0, 0.0), (0.0, 0.0), (-1.0, -1.0), (0.5, 0.5)]
    tables = {
        "trial_points": points(1, coords) * 2,
        "trial_runs": [(1, NOON, None, None)],
    }
    assert run("estimate_convergence", **tables) == [
        (1, 1, 1, 4.0),
        (1, 2, 1, 2.0),
        (1, 4, 2, 2.0),
        (1, 5, 3, 2.4),
    ]


def test_nearest_points_handles_duplicates_ties_and_single_point_runs(run):
    coords = [(-0.5, 0.0), (0.0, 0.0), (0.5, 0.0), (0.5, -0.0), (0.5, 0.0), (1.0, 0.0)]
    point_rows = points(1, coords) * 2 + points(2, [(0.0, 0.0)], 9)
    runs = [(run_id, NOON, None, None) for run_id in (1, 2)]
    assert run("nearest_points", trial_points=point_rows, trial_runs=runs) == [
        (0, 1, 1, 0.5),
        (1, 1, 0, 0.5),
        (2, 1, 3, 0.0),
        (3, 1, 2, 0.0),
        (4, 1, 2, 0.0),
        (9, 2, None, None),
    ]


def test_listing_audit(run):
    # The corrupt records are synthetic.
    lines = [(1, 1, "a: 1"), (1, 1, "a: 1"), (1, 2, ": " + "9" * 18)]
    lines += [(2, 1, "a: 1"), (2, 2, "a: 2"), (2, 3, None), (2, 4, "b: " + "9" * 19)]
    assert run("audit_count_files", archived_lines=lines) == [
        (1, 2, 1, 0, 2, 0, True),
        (2, 4, 0, 2, 1, 1, False),
    ]


def test_line_length_quantiles(run):
    feed = [line(n, "w " * n, None) for n in range(10)] + [
        line(10, "?"),
        line(11, None),
    ]
    assert run("approx_line_length_quantiles", feed_lines=feed) == [
        *[(None, 50, 10, 4), (None, 90, 10, 8), (None, 99, 10, 9)],
        *[(1, 50, 1, 0), (1, 90, 1, 0), (1, 99, 1, 0)],
    ]


def test_drift_excludes_words_that_only_moved_between_files(run):
    contents = [b"gone fell moved", b"fell rose same"]
    files = [
        (file_id, "folder", "name", NOON, content)
        for file_id, content in enumerate(contents)
    ]
    changes = [(1, 0, NOON, "delete", None), (2, 7, NOON, "put", b"moved rose new")]
    assert run("word_count_drift", text_files=files, file_changes=changes) == [
        ("fell", 2, 1, "fell"),
        ("gone", 1, 0, "removed"),
        ("new", 0, 1, "added"),
        ("rose", 1, 2, "rose"),
    ]


def test_randomization_reproduces_difference_when_users_are_in_different_arms(run):
    user_a, user_b = (
        next(n for n in range(50) if (draw("arm", n) < 0.5) == a) for a in (True, False)
    )
    events = [(1, user_a, "buy"), (1, user_a, "view"), (2, user_b, "view")]
    events += [(3, None, "buy"), (4, user_b, None)]
    split_count = sum(
        (draw("arm", user_a, seed) < 0.5) != (draw("arm", user_b, seed) < 0.5)
        for seed in range(42, 1042)
    )
    assert run("randomization_test", events=events) == [
        ("buy", 0.5, 0.0, split_count, split_count / 1000),
        ("view", 0.5, 1.0, split_count, split_count / 1000),
    ]
