"""Queries that write ``word: n`` listings, or audit and merge those in ``archived_lines``."""

from pyspark.sql import DataFrame, SparkSession

from tallymark.jobs import word_count as word_count_job
from tallymark.jobs.publish import publish_merged_listings
from tallymark.operators.counting import word_count
from tallymark.operators.listings import audit_listings
from tallymark.plans.workspace import new_work_folder
from tallymark.queries import sql
from tallymark.queries.inputs import read_feed_text
from tallymark.sources import listings
from tallymark.sources.tables import read_table

_PARSED_LINES = r"""(
    SELECT listing_id, count(*) AS copies,
           coalesce(regexp_full_match(line, '[^\r\n]*: [0-9]{1,18}'), false) AS valid,
           CASE WHEN valid THEN regexp_replace(line, ': [0-9]+$', '') END AS word,
           CASE WHEN valid THEN CAST(regexp_extract(line, '[0-9]+$') AS BIGINT) END AS n
    FROM archived_lines GROUP BY listing_id, line_no, line)"""


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' word counts to a listing and read it back."""
    documents = read_table(spark, data_dir, "documents", spread=True)
    listing_path = new_work_folder(spark, "listing")
    listings.write_counts(word_count(documents, "text"), listing_path)
    return listings.read_listing(spark, listing_path)


WRITE_COUNTS_SQL = (
    f"SELECT word || ': ' || n AS line FROM {sql.word_counts('documents', 'text')}"
)


def write_counts_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write counts of the feed's space-delimited tokens, quarantining tokens with line breaks."""
    counts = word_count(read_feed_text(spark, data_dir), "line", mode="space")
    folder = new_work_folder(spark, "guarded-listing")
    word_count_job.write_counts_with_quarantine(
        counts, f"{folder}/listing", f"{folder}/quarantine"
    )
    return listings.read_listing(spark, f"{folder}/listing")


WRITE_COUNTS_GUARDED_SQL = rf"""
SELECT word || ': ' || count(*) AS line FROM {sql.space_occurrences("feed_lines")}
WHERE NOT regexp_matches(word, '[\r\n]') GROUP BY word
"""


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum word counts across all archived listings, quarantining malformed lines."""
    lines = read_table(spark, data_dir, "archived_lines")
    return publish_merged_listings(lines, new_work_folder(spark, "merged-listings"))


MERGE_COUNT_FILES_SQL = f"""
SELECT word, CAST(sum(n) AS DECIMAL(38, 0)) AS n, count(DISTINCT listing_id) AS listings
FROM {_PARSED_LINES} WHERE valid GROUP BY word
"""


def audit_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines, duplicate rows and duplicate words in each archived listing."""
    return audit_listings(read_table(spark, data_dir, "archived_lines"))


AUDIT_COUNT_FILES_SQL = f"""
SELECT listing_id, count(*) AS lines, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       count(*) FILTER (NOT valid) AS damaged, count(DISTINCT word) AS words,
       count(DISTINCT word) FILTER (mentions > 1) AS doubled_words,
       damaged = 0 AND doubled_words = 0 AS clean
FROM (SELECT *, count(*) OVER (PARTITION BY listing_id, word) AS mentions FROM {_PARSED_LINES})
GROUP BY listing_id
"""
