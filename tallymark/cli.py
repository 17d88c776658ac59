"""Command-line interface. Configure the cluster via ``spark-submit`` or ``spark-defaults.conf``."""

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymark.functions.draws import DEFAULT_SEED
from tallymark.functions.text import TOKEN_MODES
from tallymark.jobs.file_changes import ChangingFileCounts
from tallymark.jobs.folder_counts import FolderCounts
from tallymark.jobs.next_word import NextWordModel
from tallymark.jobs.pi import estimate_pi
from tallymark.jobs.publish import (
    publish_line_sample,
    publish_merged_listings,
    publish_point_spacing,
    publish_run_estimates,
)
from tallymark.jobs.topics import (
    classify_lines,
    find_file_themes,
    label_lines,
    learn_next_words,
)
from tallymark.jobs.word_count import count_text_files
from tallymark.jobs.word_index import WordIndex
from tallymark.jobs.word_totals import WordTotals
from tallymark.queries import catalog
from tallymark.queries.inputs import read_word_list
from tallymark.session import session_builder
from tallymark.sources.listings import WRITE_MODES
from tallymark.sources.stored_table import read_stored, find_unreferenced_folders
from tallymark.sources.tables import read_table, stream_table
from tallymark.sources.text_files import warn_skipped_paths, stream_lines
from tallymark.streaming.estimates import RunningEstimates, RunningSample
from tallymark.streaming.job import StreamJob
from tallymark.streaming.word_counts import (
    HourlyWordCounts,
    RunningWordCounts,
    WatchAlerts,
)

Command = Callable[[SparkSession, Namespace], None]

_ARGUMENT_HELP = {
    "input": "a text file, a glob or a folder tree of text files",
    "output": "the folder to write to",
    "table": "a Parquet file or folder",
    "data_dir": "the folder that holds the tables as <name>.parquet",
    "store": "the folder in which the job keeps its results and its progress",
    "word": "the word to find",
    "text": "one or more words",
    "model": "the folder 'model' that a learning job published",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, or print an error and return 1 on bad input or output."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallymark").setLevel(logging.INFO)
    spark = session_builder(f"tallymark {args.command}").getOrCreate()
    try:
        args.run(spark, args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        print(f"tallymark {args.command}: {error}", file=sys.stderr)
        return 1
    return 0


def _word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write the counts as 'word: n' lines."""
    count_text_files(spark, args.input, args.output, args.token_mode, args.write_mode)


def _pi(spark: SparkSession, args: Namespace) -> None:
    """Estimate pi from one deterministic trial per key in a table."""
    estimate_pi(spark, args.table, args.key, args.seed, report=print)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query."""
    result = catalog()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _merge_load(spark: SparkSession, args: Namespace) -> None:
    """Merge unprocessed days of the feed into the stored word totals."""
    lines = read_table(spark, args.data_dir, "feed_lines")
    if args.before:
        lines = lines.filter(lines["received_at"] < str(args.before))
    days = WordTotals(spark, args.store).apply(lines, args.loads)
    print(f"Applied {len(days)} new days")


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply file upserts and deletes to the stored word counts."""
    counts = ChangingFileCounts(
        read_table(spark, args.data_dir, "text_files"), args.store
    )
    counts.apply(read_table(spark, args.data_dir, "file_changes"))
    if args.compact:
        counts.compact_journal()
        print(*counts.unused_journal_folders(), sep="\n")


def _count_folders(spark: SparkSession, args: Namespace) -> None:
    """Count words per folder, resuming where an earlier run stopped."""
    files = read_table(spark, args.data_dir, "text_files")
    counts = FolderCounts(spark, args.store)
    if args.recount is None:
        counts.count(files, args.steps)
    else:
        counts.recount(files, args.recount)


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Build an inverted index of the words in the files."""
    WordIndex(spark, args.store).build(
        read_table(spark, args.data_dir, "text_files"), args.buckets
    )


def _find_word(spark: SparkSession, args: Namespace) -> None:
    """Look up a word in an index and show the files with the most occurrences."""
    WordIndex(spark, args.store).lookup(args.word).orderBy("n", ascending=False).show(
        truncate=60
    )


def _search_files(spark: SparkSession, args: Namespace) -> None:
    """Show the indexed files that best match the search terms."""
    terms = spark.createDataFrame([(args.text,)], "term STRING")
    WordIndex(spark, args.store).search(terms).orderBy("place").show(truncate=60)


def _merge_listings(spark: SparkSession, args: Namespace) -> None:
    """Sum the counts in archived listings, quarantining malformed lines."""
    publish_merged_listings(
        read_table(spark, args.data_dir, "archived_lines"), args.output
    )


def _estimate_runs(spark: SparkSession, args: Namespace) -> None:
    """Publish each trial run's area estimate, quarantining invalid points."""
    points = read_table(spark, args.data_dir, "trial_points")
    publish_run_estimates(
        points, read_table(spark, args.data_dir, "trial_runs"), args.output
    )


def _measure_spacing(spark: SparkSession, args: Namespace) -> None:
    """Publish each trial point's nearest neighbour and each run's spacing."""
    points = read_table(spark, args.data_dir, "trial_points")
    publish_point_spacing(
        points, read_table(spark, args.data_dir, "trial_runs"), args.output
    )


def _sample_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish a reproducible sample of the feed using per-source sampling rates."""
    lines = read_table(spark, args.data_dir, "feed_lines")
    sources = read_table(spark, args.data_dir, "text_sources")
    publish_line_sample(lines, sources, args.output, seed=args.seed)


def _classify_lines(spark: SparkSession, args: Namespace) -> None:
    """Train a topic classifier on labelled sources; publish the model, predictions and accuracy."""
    lines = read_table(spark, args.data_dir, "feed_lines")
    classify_lines(lines, read_table(spark, args.data_dir, "text_sources"), args.output)


def _label_lines(spark: SparkSession, args: Namespace) -> None:
    """Predict and publish a topic for each feed line using a saved model."""
    label_lines(read_table(spark, args.data_dir, "feed_lines"), args.model, args.output)


def _learn_next_words(spark: SparkSession, args: Namespace) -> None:
    """Train a next-word model; publish the model, predictions and accuracy."""
    learn_next_words(read_table(spark, args.data_dir, "feed_lines"), args.output)


def _complete(spark: SparkSession, args: Namespace) -> None:
    """Show a saved model's next-word prediction for the given text."""
    text = spark.createDataFrame([(args.text,)], "text STRING")
    NextWordModel(spark, args.model).complete(text, "text", ["text"]).show(truncate=60)


def _find_themes(spark: SparkSession, args: Namespace) -> None:
    """Publish the topics found in the files and each file's topic distribution."""
    files = read_table(spark, args.data_dir, "text_files")
    find_file_themes(
        files, read_word_list(spark, args.data_dir, "stop"), args.output, args.themes
    )


def _show(spark: SparkSession, args: Namespace) -> None:
    """Preview a table stored by a job."""
    read_stored(spark, args.store).show(truncate=60)


def _list_unused(spark: SparkSession, args: Namespace) -> None:
    """List a table's unreferenced folders, which can be deleted while no job uses the table."""
    for folder in find_unreferenced_folders(spark, args.store):
        print(folder)


def _watch_folder(spark: SparkSession, args: Namespace) -> None:
    """Update word counts as text files arrive in a folder."""
    warn_skipped_paths(spark, args.input)
    _run_stream(
        RunningWordCounts(spark, args.store), stream_lines(spark, args.input), args
    )


def _watch_hours(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly word counts for the feed."""
    feed = stream_table(spark, args.data_dir, "feed_lines")
    _run_stream(HourlyWordCounts(spark, args.store), feed, args)


def _watch_words(spark: SparkSession, args: Namespace) -> None:
    """Alert when a watchlist word occurs often in a one-hour sliding window of the feed."""
    job = WatchAlerts(read_word_list(spark, args.data_dir, "watch"), args.store)
    _run_stream(job, stream_table(spark, args.data_dir, "feed_lines"), args)


def _watch_runs(spark: SparkSession, args: Namespace) -> None:
    """Update each trial run's estimate as its points arrive."""
    job = RunningEstimates(read_table(spark, args.data_dir, "trial_runs"), args.store)
    _run_stream(job, stream_table(spark, args.data_dir, "trial_points"), args)


def _watch_sample(spark: SparkSession, args: Namespace) -> None:
    """Maintain a fixed-size uniform sample of all feed lines received so far."""
    feed = stream_table(spark, args.data_dir, "feed_lines")
    _run_stream(RunningSample(spark, args.store), feed, args)


def _run_stream(job: StreamJob, stream: DataFrame, args: Namespace) -> None:
    if args.every:
        job.follow(stream, args.every).awaitTermination()
    else:
        job.catch_up(stream)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallymark")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *arguments: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        for argument in arguments:
            command.add_argument(argument, help=_ARGUMENT_HELP[argument])
        return command

    command = add_command("word-count", _word_count, "input", "output")
    command.add_argument("--token-mode", choices=TOKEN_MODES, default=TOKEN_MODES[0])
    command.add_argument("--write-mode", choices=WRITE_MODES, default=WRITE_MODES[0])

    command = add_command("pi", _pi, "table")
    command.add_argument("--key", required=True, help="an integer or string column")
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add_command("query", _query)
    command.add_argument(
        "name", choices=catalog(), metavar="name", help="one of the names below"
    )
    command.add_argument("data_dir", help=_ARGUMENT_HELP["data_dir"])
    command.add_argument(
        "--output", help="write the result here as Parquet, instead of showing it"
    )
    command.epilog = "\n".join(
        f"{name:30}{inspect.getdoc(query).splitlines()[0]}"
        for name, query in catalog().items()
    )

    command = add_command("add-load", _merge_load, "data_dir", "store")
    command.add_argument(
        "--loads", type=int, default=1, help="commits to cut the new days into"
    )
    command.add_argument(
        "--before",
        type=date.fromisoformat,
        help="the first day that is not complete yet",
    )

    command = add_command("count-folders", _count_folders, "data_dir", "store")
    command.add_argument(
        "--steps", type=int, default=2, help="commits to cut the run into"
    )
    command.add_argument(
        "--recount", metavar="FOLDER", help="replace this folder's counts only"
    )

    command = add_command("build-index", _build_index, "data_dir", "store")
    command.add_argument(
        "--buckets", type=int, help="by default one for every GB of text"
    )

    command = add_command("apply-changes", _apply_changes, "data_dir", "store")
    command.add_argument(
        "--compact",
        action="store_true",
        help="then merge the journal and list its unused folders",
    )

    command = add_command("sample-feed", _sample_feed, "data_dir", "output")
    command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    command = add_command("find-themes", _find_themes, "data_dir", "output")
    command.add_argument("--themes", type=int, default=16, help="how many to look for")

    add_command("find-word", _find_word, "store", "word")
    add_command("search-files", _search_files, "store", "text")
    add_command("merge-listings", _merge_listings, "data_dir", "output")
    add_command("estimate-runs", _estimate_runs, "data_dir", "output")
    add_command("classify-lines", _classify_lines, "data_dir", "output")
    add_command("label-lines", _label_lines, "data_dir", "model", "output")
    add_command("learn-next-words", _learn_next_words, "data_dir", "output")
    add_command("complete", _complete, "model", "text")
    add_command("measure-spacing", _measure_spacing, "data_dir", "output")
    add_command("show", _show, "store")
    add_command("list-unused", _list_unused, "store")

    for command in (
        add_command("watch-folder", _watch_folder, "input", "store"),
        add_command("watch-hours", _watch_hours, "data_dir", "store"),
        add_command("watch-words", _watch_words, "data_dir", "store"),
        add_command("watch-runs", _watch_runs, "data_dir", "store"),
        add_command("watch-sample", _watch_sample, "data_dir", "store"),
    ):
        command.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    return parser
