"""Queries over the file tree stored in the ``text_files`` table."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.jobs.file_changes import ChangingFileCounts
from tallymark.jobs.folder_counts import FolderCounts
from tallymark.jobs.word_count import count_text_files
from tallymark.jobs.word_index import WordIndex
from tallymark.operators.counting import count_drift, file_stats
from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.queries.inputs import read_word_list
from tallymark.sources.listings import read_listing
from tallymark.sources.tables import read_table
from tallymark.sources.text_files import read_lines, unpack_files

_FILE_LINES = f"(SELECT unnest(lines) AS line FROM {sql.FILE_TEXTS})"


def read_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the files into a folder and read them back as one row per line."""
    return read_lines(spark, _unpack_to_work_folder(spark, data_dir))


READ_FILE_LINES_SQL = f"SELECT line FROM {_FILE_LINES}"


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as a few large text files and read them back as one row per line."""
    folder = new_work_folder(spark, "document-texts")
    read_table(spark, data_dir, "documents").select("text").dropna().write.text(folder)
    return read_lines(spark, folder)


TEXT_LINES_SQL = r"""
SELECT unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM documents
"""


def word_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unpacked files' word counts to a ``word: n`` listing and read it back."""
    return _count_unpacked_words(spark, data_dir, "words")


WORD_COUNT_FILES_SQL = f"SELECT word || ': ' || n AS line FROM {sql.FILE_COUNTS}"


def word_count_files_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the classic file-to-file word count, splitting lines on single spaces."""
    return _count_unpacked_words(spark, data_dir, "space")


WORD_COUNT_FILES_SPACE_SQL = f"""
SELECT word || ': ' || count(*) AS line FROM {sql.space_occurrences(_FILE_LINES)} GROUP BY word
"""


def word_count_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store word counts per folder with a resumable job."""
    counts = FolderCounts(spark, new_work_folder(spark, "folder-counts"))
    counts.count(_read_text_files(spark, data_dir))
    return counts.read()


WORD_COUNT_BY_FOLDER_SQL = f"""
SELECT folder, word, n FROM {sql.word_counts(sql.FILE_TEXTS, "text", by="folder")}
"""


def word_count_file_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored word counts after applying file upserts and deletes."""
    counts = _build_stored_counts(spark, data_dir)
    counts.apply(read_table(spark, data_dir, "file_changes"))
    return counts.read()


_FINAL_FILES = """(
    WITH latest AS (
        SELECT * FROM file_changes WHERE change_type IN ('put', 'delete')
        QUALIFY row_number() OVER (
            PARTITION BY file_id ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT content FROM text_files ANTI JOIN latest USING (file_id)
    UNION ALL
    SELECT content FROM latest WHERE change_type = 'put')"""
WORD_COUNT_FILE_CHANGES_SQL = f"""
SELECT word, n FROM {sql.word_counts(sql.decoded(_FINAL_FILES), "text")}
"""


def word_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new values of word counts changed by file upserts and deletes."""
    counts = _build_stored_counts(spark, data_dir)
    counts_before = counts.read()
    return count_drift(
        counts_before, counts.apply(read_table(spark, data_dir, "file_changes"))
    )


WORD_COUNT_DRIFT_SQL = f"""
SELECT word, coalesce(old.n, 0) AS n_before, coalesce(new.n, 0) AS n_after,
       CASE WHEN old.n ISNULL THEN 'added' WHEN new.n ISNULL THEN 'removed'
            WHEN new.n > old.n THEN 'rose' ELSE 'fell' END AS change
FROM {sql.FILE_COUNTS} AS old FULL JOIN ({WORD_COUNT_FILE_CHANGES_SQL}) AS new USING (word)
WHERE old.n IS DISTINCT FROM new.n
"""


def file_text_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute byte, line and word counts for each file, and flag whether it is valid UTF-8."""
    return file_stats(_read_text_files(spark, data_dir), "content", keep=["file_id"])


FILE_TEXT_STATS_SQL = f"""
SELECT file_id, octet_length(content) AS n_bytes, len(lines) AS n_lines,
       len({sql.words("text")}) AS n_words, len(list_distinct({sql.words("text")})) AS n_distinct,
       coalesce(list_max(list_transform(lines, lambda line: length(line))), 0) AS longest_line,
       try(decode(content)) NOTNULL AS valid_utf8
FROM {sql.FILE_TEXTS}
"""


def word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an inverted index mapping each word to its files and positions."""
    index = WordIndex(spark, new_work_folder(spark, "word-index"))
    index.build(_read_text_files(spark, data_dir))
    return index.read()


WORD_INDEX_SQL = f"""
SELECT word, file_id, count(*) AS n, list(pos ORDER BY pos) AS positions
FROM {sql.occurrences(sql.FILE_TEXTS, "text")} GROUP BY word, file_id
"""


def file_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the index for the top 10 files by BM25 score per listed phrase and watchlist word."""
    index = WordIndex(spark, new_work_folder(spark, "word-index"))
    index.build(_read_text_files(spark, data_dir))
    return index.search(read_word_list(spark, data_dir, "phrase", "watch"), k=10)


FILE_SEARCH_SQL = f"""
WITH postings AS (
        SELECT *, sum(n) OVER (PARTITION BY file_id) AS size,
               count(*) OVER (PARTITION BY word) AS d,
               count(DISTINCT file_id) OVER () AS files, sum(n) OVER () AS total
        FROM {sql.word_counts(sql.FILE_TEXTS, "text", by="file_id")}),
     searches AS (
        SELECT DISTINCT term, unnest({sql.words("term")}) AS word
        FROM word_lists WHERE list_name IN ('phrase', 'watch')),
     scores AS (
        SELECT term, file_id, sum(ln(1 + (files - d + 0.5e0) / (d + 0.5e0)) * 2.2 * n
                                  / (n + 1.2 * (0.25 + 0.75 * size / (total / files)))) AS score
        FROM searches JOIN postings USING (word) GROUP BY ALL)
SELECT term, CAST(row_number() OVER best AS INTEGER) AS place, file_id, score
FROM scores WINDOW best AS (PARTITION BY term ORDER BY round(score, 9) DESC, file_id)
QUALIFY place <= 10
"""


def _build_stored_counts(spark: SparkSession, data_dir: str) -> ChangingFileCounts:
    """Initialise the stored word counts.

    Only the initial count tokenizes every file, so only that read is spread across tasks.
    """
    path = new_work_folder(spark, "file-counts")
    ChangingFileCounts(_read_text_files(spark, data_dir), path).initialise()
    return ChangingFileCounts(read_table(spark, data_dir, "text_files"), path)


def _read_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_files", spread=True)


def _unpack_to_work_folder(spark: SparkSession, data_dir: str) -> str:
    folder = new_work_folder(spark, "text-files")
    unpack_files(_read_text_files(spark, data_dir), folder)
    return folder


def _count_unpacked_words(
    spark: SparkSession, data_dir: str, token_mode: str
) -> DataFrame:
    listing_path = new_work_folder(spark, "listing")
    count_text_files(
        spark, _unpack_to_work_folder(spark, data_dir), listing_path, token_mode
    )
    return read_listing(spark, listing_path)
