"""Tests for the CLI, run in-process with the shared test SparkSession."""

import pytest

from tallymark.cli import main
from tallymark.jobs.word_totals import WordTotals
from tallymark.queries import (
    catalog,
    counting,
    files,
    listings,
    sampling,
    streams,
    trials,
)
from tallymark.sources.listings import read_listing
from tallymark.sources.stored_table import read_stored
from tallymark.sources.tables import table_path
from tests.comparison import assert_matches_sql
from tests.helpers import draw, rows


def test_word_count(spark, tmp_path, capsys):
    (tmp_path / "in.txt").write_text("a a.\n")
    command = ["word-count", str(tmp_path / "in.txt"), str(tmp_path / "out")]
    assert main(command) == 0
    assert main(command) == 1
    assert "exists already" in capsys.readouterr().err
    assert main([*command, "--token-mode", "space", "--write-mode", "overwrite"]) == 0
    assert rows(read_listing(spark, str(tmp_path / "out"))) == [("a.: 1",), ("a: 1",)]


def test_pi_is_reported_in_one_line(spark, awkward_dir, empty_dir, capsys):
    points = [
        (2 * draw("x", key, 5) - 1, 2 * draw("y", key, 5) - 1) for key in range(100)
    ]
    hits = sum(x * x + y * y <= 1 for x, y in points)
    for folder in (awkward_dir, empty_dir):
        assert (
            main(
                ["pi", table_path(folder, "events"), "--key", "event_id", "--seed", "5"]
            )
            == 0
        )
    estimate_line, no_trials_line = capsys.readouterr().out.splitlines()
    assert estimate_line.startswith(
        f"Pi is roughly {hits / 25:.6f} ({hits} hits in 100 trials"
    )
    assert no_trials_line == "No estimate of pi: there were no trials"


@pytest.mark.parametrize(
    ("table", "key", "message"),
    [
        ("trial_points", "id", "no key column"),
        ("trial_points", "x", "integer or a string"),
        ("missing", "id", "does not exist"),
    ],
)
def test_pi_reports_invalid_input(spark, awkward_dir, capsys, table, key, message):
    assert main(["pi", table_path(awkward_dir, table), "--key", key]) == 1
    assert message in capsys.readouterr().err


def test_query_is_listed_shown_and_written(spark, awkward_dir, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert set(catalog()) <= set(capsys.readouterr().out.split())
    assert main(["query", "points_hit_ratio", awkward_dir]) == 0
    assert "estimate" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "points_hit_ratio",
                awkward_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert_matches_sql(output_df, trials.POINTS_HIT_RATIO_SQL, awkward_dir)


@pytest.mark.parametrize(
    ("command", "table", "sql"),
    [
        ("apply-changes", "", files.WORD_COUNT_FILE_CHANGES_SQL),
        ("count-folders", "", files.WORD_COUNT_BY_FOLDER_SQL),
        ("merge-listings", "totals", listings.MERGE_COUNT_FILES_SQL),
        ("estimate-runs", "estimates", trials.RUN_ESTIMATES_SQL),
        ("measure-spacing", "neighbours", trials.NEAREST_POINTS_SQL),
        ("sample-feed", "sample", sampling.BERNOULLI_SAMPLE_SQL),
        ("watch-hours", "", streams.STREAM_HOURLY_WORD_COUNT_SQL),
        ("watch-words", "", streams.STREAM_WATCH_WORD_WINDOWS_SQL),
        ("watch-runs", "", streams.STREAM_HIT_RATIO_SQL),
        ("watch-sample", "", streams.STREAM_SAMPLE_SQL),
    ],
    ids=lambda value: value if len(value) < 20 else "",
)
def test_job_stores_its_result(spark, awkward_dir, tmp_path, command, table, sql):
    assert main([command, awkward_dir, str(tmp_path)]) == 0
    stored_df = read_stored(spark, str(tmp_path / table))
    assert_matches_sql(stored_df.drop("half_width"), sql, awkward_dir)


def test_incomplete_days_are_deferred_to_later_load(spark, awkward_dir, tmp_path):
    assert main(["add-load", awkward_dir, str(tmp_path), "--before", "2025-03-09"]) == 0
    assert str(max(WordTotals(spark, str(tmp_path)).applied_days)) == "2025-03-08"
    assert main(["add-load", awkward_dir, str(tmp_path)]) == 0
    totals = read_stored(spark, str(tmp_path))
    assert_matches_sql(totals, counting.WORD_COUNT_INCREMENTAL_SQL, awkward_dir)


def test_training_results_can_be_shown(spark, awkward_dir, tmp_path, capsys):
    assert main(["classify-lines", awkward_dir, str(tmp_path)]) == 0
    assert main(["find-themes", awkward_dir, str(tmp_path), "--themes", "2"]) == 0
    assert main(["list-unused", str(tmp_path / "model")]) == 0
    assert capsys.readouterr().out == ""
    assert main(["show", str(tmp_path / "accuracy")]) == 0
    assert "held_out" in capsys.readouterr().out
    themes = (
        read_stored(spark, str(tmp_path / "theme_words")).select("theme").distinct()
    )
    assert rows(themes) == [(0,), (1,)]


def test_inference_commands_load_saved_models(spark, awkward_dir, tmp_path, capsys):
    topics_dir, words_dir, labelled_dir = (
        str(tmp_path / name) for name in ("topics", "words", "labelled")
    )
    assert main(["label-lines", awkward_dir, f"{topics_dir}/model", labelled_dir]) == 1
    assert main(["classify-lines", awkward_dir, topics_dir]) == 0
    assert main(["label-lines", awkward_dir, f"{topics_dir}/model", labelled_dir]) == 0
    held_out = read_stored(spark, f"{topics_dir}/predictions").drop("topic")
    assert set(rows(held_out)) < set(rows(read_stored(spark, labelled_dir)))

    assert main(["learn-next-words", awkward_dir, words_dir]) == 0
    assert main(["complete", f"{words_dir}/model", "it ends with"]) == 0
    assert " ki|" in capsys.readouterr().out


def test_index_and_watch_folder_commands(spark, awkward_dir, tmp_path, capsys):
    assert main(["build-index", awkward_dir, str(tmp_path / "index")]) == 0
    assert main(["find-word", str(tmp_path / "index"), "nul"]) == 0
    assert capsys.readouterr().out.count("nul") == 2
    assert main(["search-files", str(tmp_path / "index"), "nul absent"]) == 0
    assert capsys.readouterr().out.count("nul absent") == 2

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("a a")
    assert main(["watch-folder", str(tmp_path / "in"), str(tmp_path / "counts")]) == 0
    assert rows(read_stored(spark, str(tmp_path / "counts"))) == [("a", 2)]
