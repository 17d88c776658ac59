"""Render conversations for training, with a loss mask aligned by character offsets.

Each turn is rendered as ``<|im_start|>role<|im_sep|>text<|im_end|>``. Each of the three markers is
a single token, so no token crosses a message boundary. Roles and message texts are escaped by
inserting an extra backslash between ``<`` and ``|``, which is reversible and prevents marker
injection.

Each conversation is tokenized in a single pass. Turn spans and token spans are both sorted, so two
binary searches per turn find the tokens to train on.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymark.functions.columns import ColumnOrName
from tallymark.llm.arrays import iter_blocks, concat_ranges
from tallymark.llm.corpus import coalesce_empty
from tallymark.llm.tokenization import Encoder
from tallymark.plans.joins import lookup_join
from tallymark.plans.ranking import running_totals
from tallymark.plans.workspace import materialize

TURN_START, ROLE_END, TURN_END = MARKERS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")

_FORMATTED_SCHEMA = (
    "conv_id BIGINT, part BIGINT, whole BOOLEAN, text STRING, ids ARRAY<INT>,"
    " loss_mask ARRAY<BOOLEAN>, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


def escape(text: ColumnOrName) -> Column:
    """Escape markers and any other control sequences that start with ``<|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: ColumnOrName) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def parse_turns(text: ColumnOrName) -> Column:
    """Parse a rendered conversation into an array of unescaped ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, ROLE_END, 1)
        content = F.substring_index(F.substring_index(turn, ROLE_END, -1), TURN_END, 1)
        return F.struct(unescape(role).alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_START}\E"), ""), parse_turn
    )


def format_conversations(
    turns: DataFrame,
    tokenizer_file: str,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = True,
    part_bytes: int = 512 << 10,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into one training example per conversation.

    The result contains the rendered ``text``, its token ``ids``, a per-token ``loss_mask``, and
    ``loss_spans``, the character ranges of the tokens included in the loss. The mask selects
    message text from ``trained_roles``, including the end marker if ``train_on_end`` is set.
    Markers missing from the tokenizer are assigned the next available ids, in ``MARKERS`` order.

    To avoid overloading a task, conversations larger than ``part_bytes`` are split at turn
    boundaries into rows with ``whole`` set to false. Concatenating their ids in ``part`` order
    gives the ids of the full conversation.

    Turns are ordered by ``turn`` with nulls last, with ties broken by content. A null role or text
    is treated as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces no rows.
    """
    conv_id = F.col("conv_id").cast("long")
    role = coalesce_empty("role")
    text = coalesce_empty("text")
    rendered_turns = turns.select(
        F.struct(conv_id.alias("id")).alias("conversation"),
        F.coalesce(F.col("turn").cast("long"), F.lit(sys.maxsize)).alias("turn"),
        F.concat(F.lit(TURN_START), escape(role), F.lit(ROLE_END)).alias("head"),
        F.concat(escape(text), F.lit(TURN_END)).alias("body"),
        role.isin(*trained_roles).alias("trained"),
        (F.octet_length(role) + F.octet_length(text) + len("".join(MARKERS))).alias(
            "size"
        ),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", "head", "body", "trained"))
    )
    parts = (
        _with_parts(rendered_turns, part_bytes)
        .groupBy(F.col("conversation.id").alias("conv_id"), "part", "whole")
        .agg(sorted_turns.alias("turns"))
    )
    layout = F.transform(
        "turns",
        lambda turn: F.array(
            F.length(turn.head), F.length(turn.body), turn.trained.cast("int")
        ),
    )
    full_text = F.array_join(
        F.transform("turns", lambda turn: F.concat(turn.head, turn.body)), ""
    )
    parts = parts.withColumns({"text": full_text, "layout": layout}).drop("turns")
    encoder = Encoder(tokenizer_file, MARKERS)
    unmasked_tail = 0 if train_on_end else len(TURN_END)
    return parts.mapInArrow(partial(_encode, encoder, unmasked_tail), _FORMATTED_SCHEMA)


def _with_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    sizes = turns.groupBy("conversation").agg(F.sum("size").alias("size"))
    oversized_keys = materialize(
        sizes.filter(F.col("size") > part_bytes).drop("size"), "long-conversations"
    )
    unsplit_columns = {"part": F.lit(0).cast("long"), "whole": F.lit(True)}
    if oversized_keys.isEmpty():
        return turns.withColumns(unsplit_columns)
    turns_with_offsets = running_totals(
        lookup_join(turns, oversized_keys, "conversation", "semi"),
        order_by=["turn", "head", "body"],
        sums={"end": "size"},
        group_by=["conversation"],
    )
    split_columns = {
        "part": F.floor((F.col("end") - F.col("size")) / part_bytes),
        "whole": F.lit(False),
    }
    unsplit_turns = lookup_join(
        turns, oversized_keys, "conversation", "anti"
    ).withColumns(unsplit_columns)
    return unsplit_turns.union(
        turns_with_offsets.withColumns(split_columns).select(unsplit_turns.columns)
    )


def _encode(
    encoder: Encoder, unmasked_tail: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    element_types = {
        "ids": pa.int32(),
        "loss_mask": pa.bool_(),
        "loss_spans": span_type,
    }
    for block in iter_blocks(batches):
        encodings = encoder.encode_with_offsets(block["text"])
        examples = [
            (ids, *_loss_mask(starts, ends, np.array(layout), unmasked_tail))
            for (ids, starts, ends), layout in zip(
                encodings, block["layout"].to_pylist()
            )
        ]
        result = block.drop_columns("layout")
        for (name, element_type), values in zip(element_types.items(), zip(*examples)):
            result = result.append_column(
                name, pa.array(values, pa.list_(element_type))
            )
        yield result


def _loss_mask(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    layout: np.ndarray,
    unmasked_tail: int,
) -> tuple[np.ndarray, list[tuple[int, int]]]:
    header_lengths, body_lengths, is_trained = layout.T
    turn_ends = np.cumsum(header_lengths + body_lengths)
    include_in_loss = (is_trained == 1) & (body_lengths > unmasked_tail)
    start_idx = np.searchsorted(
        token_ends, (turn_ends - body_lengths)[include_in_loss], side="right"
    )
    end_idx = np.searchsorted(
        token_starts, (turn_ends - unmasked_tail)[include_in_loss], side="left"
    )
    start_idx, end_idx = start_idx[start_idx < end_idx], end_idx[start_idx < end_idx]
    mask = np.zeros(len(token_ends), bool)
    mask[concat_ranges(start_idx, end_idx - start_idx)] = True
    return mask, list(
        zip(token_starts[start_idx].tolist(), token_ends[end_idx - 1].tolist())
    )
