"""Small inputs that the tests of several operators share. All texts are made up for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row columns block component example intervals cut latent new number opener retries shard"
    " size text_hash vector _component _key_hash _shard _shards"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Don't  shout,\n\n\nIt's 3.14... <|endoftext|> !'s\r\n",
    "no\xa0break \u2003wide \x85next \u3000 \x1funit \x00nul",
    "caf\xe9 cafe\u0301 \u0301 CAF\xc9 İz ΟΔΟΣ Straße ÿ Ёж Й",
    "云计算 课程 😀👍🏽 각 \u1100\u1161\u11a8 a\u0301\u0323\u0301\u0323",
    "x" * 3000,
]


def random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows) -> DataFrame:
    rows = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(list(rows), "doc_id BIGINT, text STRING").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    return {tuple(row) for row in df.select(CONFLICTING_COLUMN_NAMES).collect()} == {
        tuple(CONFLICTING_COLUMN_NAMES)
    }
