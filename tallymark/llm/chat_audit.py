"""Parse formatted conversations to verify that no content was lost, injected or wrongly masked."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.llm.chat import parse_turns, unescape

_DIGESTS_SCHEMA = (
    "conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,"
    " formatted_chars BIGINT, n_tokens BIGINT, loss_tokens BIGINT"
)
_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_HASH_COLUMNS = ("turns_sha256", "loss_sha256")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation counts and digests from the output of ``format_conversations``.

    ``turns_sha256`` hashes the role and text, each followed by a newline, of every turn parsed from
    the rendered text. ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the
    loss mask.
    """
    turns = parse_turns("text")
    loss_segments = F.transform(
        "loss_spans",
        lambda span: unescape(F.substr("text", span.start + 1, span.end - span.start)),
    )
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed = formatted.withColumns(
        {"lines": lines, "under_mask": F.array_join(loss_segments, "")}
    )

    def hash_if_unsplit(content: Column) -> Column:
        """Hash unsplit conversations up front, so only split ones shuffle their text."""
        return F.when(F.col("whole"), F.sha2(content, 256)).otherwise(content)

    parts = parsed.select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        hash_if_unsplit(F.array_join("lines", "")).alias("turns_sha256"),
        F.length("under_mask").cast("long").alias("loss_chars"),
        hash_if_unsplit(F.col("under_mask")).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.size(F.array_remove("loss_mask", False)).cast("long").alias("loss_tokens"),
        "part",
        "whole",
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.drop("part").mapInArrow(
        _digest_conversation_parts, _DIGESTS_SCHEMA
    )


def _digest_conversation_parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate split conversations, hashing their parts in order because SHA-256 is sequential."""
    totals = []
    for batch in batches:
        rows = batch.drop_columns("whole")
        yield rows.filter(batch["whole"])
        split_rows = rows.filter(pc.invert(batch["whole"])).to_pylist()
        for conv_id, parts in groupby(split_rows, itemgetter("conv_id")):
            if not totals or totals[-1]["conv_id"] != conv_id:
                hashes = {name: hashlib.sha256() for name in _HASH_COLUMNS}
                totals.append(
                    {"conv_id": conv_id, **dict.fromkeys(_COUNT_COLUMNS, 0), **hashes}
                )
            for part in parts:
                _accumulate_part(totals[-1], part)
    for total in totals:
        total |= {name: total[name].hexdigest() for name in _HASH_COLUMNS}
        yield pa.RecordBatch.from_pylist([total], rows.schema)


def _accumulate_part(total: dict, part: dict) -> None:
    for name in _COUNT_COLUMNS:
        total[name] += part[name]
    for name in _HASH_COLUMNS:
        total[name].update(part[name].encode())
