"""Queries that apply each operator to a full table, as functions of ``(spark, data_dir)``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymark.llm.bpe import decode_ids, encode_texts
from tallymark.llm.chat import format_conversations
from tallymark.llm.chat_audit import conversation_digests
from tallymark.llm.corpus import split_words
from tallymark.llm.exact_search import exact_top_k, quantize
from tallymark.llm.hnsw import build_graph_index, search_graph_index
from tallymark.llm.near_dedup import near_duplicate_groups
from tallymark.llm.packing import tokenize_into_pieces, pack_pieces
from tallymark.llm.pii import replace_personal_data
from tallymark.llm.quality import fit_quality, score_quality
from tallymark.llm.substring_dedup import remove_repeated_passages
from tallymark.llm.tables import read_table
from tallymark.llm.tokenization import tokenizer_path
from tallymark.llm.toxicity import fit_toxicity, score_toxicity

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
GOOD_GRADE = 1

# Spark config for the PII surrogate key. Spark redacts it in logs because its name has "secret".
SURROGATE_SECRET = "spark.tallymark.surrogateSecret"


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th id using the HNSW index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return search_graph_index(build_graph_index(embeddings), queries, k=20)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 by inner product for every 100th id, with embeddings quantized to 1/1024."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantized = embeddings.select(
        "vec_id", quantize("embedding", 1024).alias("embedding")
    )
    return exact_top_k(quantized, quantized.filter(F.col("vec_id") % 100 == 0), k=10)


EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 10
"""


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the placement of each piece."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return counts and a hash of the rest."""
    deduplicated = remove_repeated_passages(_read_texts(spark, data_dir), window=50)
    digest = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), places AS (
    SELECT doc_id, i, w[i] AS word,
        CASE WHEN i + 49 <= len(w) THEN array_to_string(w[i:i + 49], ' ') END AS passage
    FROM texts, unnest(range(1, len(w) + 1)) AS t(i)
), repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM places
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY i ROWS 49 PRECEDING) AS removed
    FROM repeats
)
SELECT doc_id, count(i) AS n_words, count(i) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, training on two thirds of the labels (the rest held out)."""
    docs = _read_texts(spark, data_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        "evidence",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), threshold=0.75, shingle_words=5
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report the replaced spans."""
    rewritten = replace_personal_data(
        _read_texts(spark, data_dir), surrogate_key(spark)
    )
    return rewritten.withColumn("n_replaced", F.size("replaced"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, ``P(grade >= GOOD_GRADE)`` and ``kept`` flag."""
    docs = _read_texts(spark, data_dir)
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    passes_filter = F.coalesce(F.col("tail_probability") >= 0.5, F.lit(True))
    return (
        score_quality(docs, model, GOOD_GRADE)
        .drop("text")
        .withColumn("kept", passes_filter)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the word tokenizer, and return hashes of both."""
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    return encode_texts(_read_texts(spark, data_dir), tokenizer).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2(decode_ids("ids", tokenizer), 256).alias("decoded_sha256"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as text and token ids, with a loss mask on the assistant's turns."""
    turns = read_table(spark, data_dir, "conversations")
    return format_conversations(turns, tokenizer_path(BYTE_TOKENIZER))


def audit_chat_format(turns: DataFrame) -> DataFrame:
    """Format conversations with a loss mask on assistant text only, and return audit digests."""
    formatted = format_conversations(
        turns, tokenizer_path(BYTE_TOKENIZER), train_on_end=False
    )
    return conversation_digests(formatted)


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces of byte-level tokens and add the CRC-32 of each piece's ids."""
    pieces = tokenize_into_pieces(docs, tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The default key is reproducible but not private."""
    key = spark.conf.get(SURROGATE_SECRET, None)
    if not key:
        message = "%s is not set, so anyone can test guesses against the stand-ins"
        logging.getLogger(__name__).warning(message, SURROGATE_SECRET)
    return key or "tallymark"


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
