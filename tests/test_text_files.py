"""Reading, unpacking and writing text files. Invalid bytes are made up for the tests."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tallymark import read_counts, read_lines, write_counts
from tallymark.functions.text import decode_file, split_lines
from tallymark.jobs.word_count import count_text_files, write_counts_with_quarantine
from tallymark.sources.listings import read_listing
from tallymark.sources.text_files import unpack_files
from tests.awkward_tables import BOM, EDGE_CASE_CONTENTS
from tests.helpers import rows, settings


def collect_lines(df):
    return [line for (line,) in rows(df)]


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "word STRING, n BIGINT")


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (b"a\n\nb\n", ["", "a", "b"]),
        (b"a\nb", ["a", "b"]),
        (b"a\r\nb\rc", ["a", "b", "c"]),
        (BOM + b"a\n", ["a"]),
        (b"a\xffb\n", ["a\ufffdb"]),
        (b"", []),
    ],
)
def test_read_lines(spark, tmp_path, content, expected):
    (tmp_path / "file.txt").write_bytes(content)
    assert collect_lines(read_lines(spark, str(tmp_path))) == expected


def test_lines_from_disk_and_binary_column_match_python_reference(spark, tmp_path):
    rng = random.Random(3)
    fragments = [
        BOM,
        b"a",
        b" ",
        b"\r",
        b"\n",
        b"\x80",
        b"\xa0",
        b"\xc3",
        b"\xe2",
        b"\xed",
        b"\xf0",
    ]
    contents = EDGE_CASE_CONTENTS + [
        b"".join(rng.choices(fragments, k=8)) for _ in range(150)
    ]
    expected = []
    for content in contents:
        lines = re.split("\r\n|\r|\n", content.decode("utf-8-sig", "replace"))
        expected += lines if lines[-1] else lines[:-1]

    files_df = spark.createDataFrame(
        list(enumerate(contents)), "file_id BIGINT, content BINARY"
    )
    folder = tmp_path / "a=b 100%"
    for _ in range(2):
        unpack_files(files_df, str(folder))
    unpacked = {
        int(path.stem): path.read_bytes()
        for path in folder.rglob("*")
        if path.is_file()
    }
    assert unpacked == dict(enumerate(contents))
    assert collect_lines(read_lines(spark, str(folder))) == sorted(expected)
    decoded_lines_df = files_df.select(F.explode(split_lines(decode_file("content"))))
    assert collect_lines(decoded_lines_df) == sorted(expected)


def test_listing_round_trip_preserves_tokens(spark, tmp_path):
    pairs = [
        ("hello", 2),
        ("", 1),
        ('"a,b"\t', 5_000_000_000),
        ("a:", 3),
        ("x\x85\u2028y", 4),
    ]
    write_counts(counts(spark, pairs), str(tmp_path / "out"))
    listing_df = read_listing(spark, str(tmp_path / "out"))
    assert collect_lines(listing_df) == sorted(f"{word}: {n}" for word, n in pairs)
    assert rows(read_counts(spark, str(tmp_path / "out"))) == sorted(pairs)


def test_listing_preserves_leading_zero_width_no_break_space(spark, tmp_path):
    pairs = [("\ufeffa", 1), ("\ufeffb", 2), ("\ufeff\ufeff", 3)]
    write_counts(counts(spark, pairs).repartition(2), str(tmp_path / "out"))
    assert rows(read_counts(spark, str(tmp_path / "out"))) == pairs


def test_large_listing_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "listing.txt").write_text("word: 1\n" * 10_000)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        partition_sizes = (
            read_listing(spark, str(tmp_path)).groupBy(F.spark_partition_id()).count()
        )
        assert [n for _, n in rows(partition_sizes)] == pytest.approx([2500] * 4, abs=1)


def test_failed_write_can_be_retried_and_keeps_the_old_listing(spark, tmp_path):
    path = str(tmp_path / "out")
    invalid_df = counts(spark, [("b", 2), ("\n", 3)])
    with pytest.raises(Exception, match="cannot list"):
        write_counts(invalid_df, path)
    write_counts(counts(spark, [("a", 1)]), path)
    with pytest.raises(Exception, match="cannot list"):
        write_counts(invalid_df, path, "overwrite")
    assert rows(read_counts(spark, path)) == [("a", 1)]


def test_count_logs_skipped_files(spark, tmp_path, caplog):
    for name in (
        "a.txt",
        "_SUCCESS",
        "_index.md",
        "blog/_posts/b.txt",
        "blog/c/.notes",
    ):
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_text("word")
    count_text_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    skipped = re.findall("Skipped .*/in/(.*),", caplog.text)
    assert skipped == ["_index.md", "blog/_posts", "blog/c/.notes"]


@pytest.mark.parametrize(
    "pair", [(None, 1), ("a\nb", 1), ("a\r", 1), ("a", None), ("a", -1)]
)
def test_writer_rejects_invalid_records(spark, tmp_path, pair):
    with pytest.raises(Exception, match="cannot list"):
        write_counts(counts(spark, [pair]), str(tmp_path / "out"))


def test_unwritable_tokens_are_quarantined(spark, tmp_path):
    listing_path = str(tmp_path / "listing")
    quarantine_path = str(tmp_path / "quarantine")
    counts_df = counts(spark, [("a", 1), ("b\r", 2), (None, 3), ("\n", 4)])
    write_counts_with_quarantine(counts_df, listing_path, quarantine_path)
    with pytest.raises(FileExistsError):
        write_counts_with_quarantine(counts(spark, []), listing_path, quarantine_path)
    assert collect_lines(read_listing(spark, listing_path)) == ["a: 1"]
    assert rows(spark.read.parquet(quarantine_path)) == [
        (None, 3),
        ("\n", 4),
        ("b\r", 2),
    ]


def test_count_replaces_output_only_in_overwrite_mode(spark, tmp_path):
    source = tmp_path / "in.txt"
    output = str(tmp_path / "out")
    source.write_text("a, a\n")
    count_text_files(spark, str(tmp_path / "*.txt"), output)
    with pytest.raises(FileExistsError):
        count_text_files(spark, str(source), output, "space")
    assert collect_lines(read_listing(spark, output)) == ["a: 2"]
    count_text_files(spark, str(source), output, "space", "overwrite")
    assert collect_lines(read_listing(spark, output)) == ["a,: 1", "a: 1"]


@pytest.mark.parametrize(
    ("source", "output", "modes", "error"),
    [
        ("missing", "out", [], FileNotFoundError),
        ("in/*.log", "out", [], FileNotFoundError),
        ("in", "out", ["letters"], ValueError),
        ("in", "out", ["words", "append"], ValueError),
        ("in", "in/out", [], ValueError),
        ("*/a.txt", "in", ["words", "overwrite"], ValueError),
        ("in/a.txt", "in", ["words", "overwrite"], ValueError),
    ],
)
def test_count_validates_arguments_before_writing(
    spark, tmp_path, source, output, modes, error
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("a")
    with pytest.raises(error):
        count_text_files(spark, str(tmp_path / source), str(tmp_path / output), *modes)
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["a.txt", "in"]
