"""Replace personal data (PII) with realistic surrogates that are consistent across a corpus.

Each entity's surrogate is derived from a secret key, so all its mentions match without a lookup.
Only uniqueness requires a pass over the whole corpus. A proposed surrogate collides if it is a real
value in the corpus or is assigned to another entity, in which case the entity retries with a new
one. The attempt number is joined only to the few texts that mention a retried entity.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymark.llm.arrays import iter_blocks
from tallymark.llm.corpus import unwrap_rows, wrap_and_join
from tallymark.llm.entities import Mention, find_mentions, replaced
from tallymark.llm.surrogates import (
    digest,
    build_given_name_mapping,
    generate_surrogate,
    value_shape,
    match_original_format,
)
from tallymark.plans.joins import lookup_join
from tallymark.plans.workspace import Scratch, materialize

_MAX_ATTEMPTS = 60
_RETRIES_TYPE = "ARRAY<STRUCT<entity: BINARY, attempt: INT>>"
_REWRITTEN_SCHEMA = (
    "text STRING, replaced ARRAY<STRUCT<start: BIGINT, end: BIGINT, kind: STRING>>"
)


def replace_personal_data(
    docs: DataFrame, key: bytes | str, text_col: str = "text"
) -> DataFrame:
    """Return every row of ``docs`` with the PII in its text replaced by surrogates.

    Covers e-mail, IP and English street addresses, phone, card, IBAN and social security numbers,
    passwords, tokens and keys, and full names that start with a title or a common given name. A
    surrogate preserves the type, script, gender, case and separators of the original, and has valid
    check digits. The mapping from entities to surrogates is one-to-one. No surrogate equals a real
    value of the same kind in the corpus, except that common given names are permuted among
    themselves.

    Adds or overwrites ``replaced``, the ``(start, end, kind)`` of each mention as character offsets
    into the original text. Texts are not truncated and ids are not used, so duplicate rows produce
    identical output. Null texts and texts with no mentions are unchanged.
    """
    if not key:
        raise ValueError("stand-ins need a key")
    key = key.encode() if isinstance(key, str) else key
    text_hash = F.xxhash64(text_col)
    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(text_hash.alias("text_hash"), F.col(text_col).alias("text"))
        schema = "text_hash BIGINT, entity BINARY, kind STRING, shape STRING"
        mentions = scratch.store(texts.mapInArrow(partial(_emit_entities, key), schema))
        retries = _resolve_collisions(
            mentions.drop("text_hash").distinct(), key, scratch
        )
        if retries is None:
            rows = docs.select(F.struct("*").alias("row"), F.lit(None).alias("retries"))
        else:
            by_text = lookup_join(mentions, retries, "entity").groupBy("text_hash")
            retries_by_text = by_text.agg(
                F.collect_set(F.struct("entity", "attempt")).alias("retries")
            )
            rows = wrap_and_join(
                docs, text_hash, materialize(retries_by_text, "retried-entities")
            )

    def rewrite(texts: pa.Array, retries: pa.Array) -> pa.Array:
        return _replace_mentions(key, texts, retries)

    text = F.col("row")[text_col]
    rewritten = F.arrow_udf(rewrite, _REWRITTEN_SCHEMA)(
        text, F.col("retries").cast(_RETRIES_TYPE)
    )
    columns = {
        text_col: F.coalesce("new.text", text),
        "replaced": F.col("new.replaced"),
    }
    return unwrap_rows(rows.withColumn("new", rewritten), columns)


def _resolve_collisions(
    entities: DataFrame, key: bytes, scratch: Scratch
) -> DataFrame | None:
    """Return the successful ``attempt`` for each entity that had to retry, or None if none did."""
    retry_rounds, previous_proposals = [], []
    for attempt in range(_MAX_ATTEMPTS):
        pending = retry_rounds[-1].drop("attempt") if retry_rounds else entities
        schema = "entity BINARY, kind STRING, shape STRING, wanted BINARY"
        proposals = scratch.store(
            pending.mapInArrow(partial(_propose_surrogates, key, attempt), schema)
        )
        real_values = (
            previous_proposals[0] if previous_proposals else proposals
        ).select("entity")
        reserved = reduce(
            DataFrame.union,
            (df.select("wanted") for df in previous_proposals),
            real_values,
        )
        # Reserved values get an empty entity id, which sorts first and so always takes precedence.
        claims = proposals.select("wanted", "entity").union(
            reserved.withColumn("by", F.lit(b""))
        )
        collisions = scratch.store(
            claims.groupBy("wanted")
            .agg(F.min("entity").alias("winner"), F.count("*").alias("claims"))
            .filter("claims > 1")
        )
        rejected = lookup_join(proposals, collisions, "wanted").filter(
            "entity != winner"
        )
        rejected = rejected.select(
            "entity", "kind", "shape", F.lit(attempt + 1).alias("attempt")
        )
        if rejected.isEmpty():
            break
        retry_rounds.append(scratch.store(rejected))
        previous_proposals.append(proposals)
    else:
        raise RuntimeError(
            "the corpus holds so many entities of one kind that stand-ins ran out"
        )
    if not retry_rounds:
        return None
    attempts = reduce(DataFrame.union, retry_rounds).groupBy("entity")
    return scratch.store(attempts.agg(F.max("attempt").alias("attempt")))


def _emit_entities(
    key: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        entities = {
            (
                block["text_hash"][row].as_py(),
                digest(key, kind, value),
                kind,
                value_shape(kind, value),
            )
            for row, _, mentions in find_mentions(block["text"])
            for _, _, kind, value in mentions
            if kind != "given_name"
        }
        if entities:
            columns = map(list, zip(*sorted(entities)))
            yield pa.record_batch(
                list(columns), ["text_hash", "entity", "kind", "shape"]
            )


def _propose_surrogates(
    key: bytes, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        surrogate_digests = [
            digest(key, row["kind"], generate_surrogate(**row, attempt=attempt))
            for row in batch.to_pylist()
        ]
        yield batch.append_column("wanted", pa.array(surrogate_digests, pa.binary()))


def _replace_mentions(key: bytes, texts: pa.Array, retries: pa.Array) -> pa.StructArray:
    """Return the rewritten texts (null where unchanged) and the replaced spans."""
    given_name_mapping = build_given_name_mapping(key)

    def get_surrogate(text: str, attempts: dict[bytes, int], mention: Mention) -> str:
        start, end, kind, value = mention
        if kind == "given_name":
            return match_original_format(
                kind, given_name_mapping[value], text[start:end]
            )
        entity = digest(key, kind, value)
        surrogate = generate_surrogate(
            kind, value_shape(kind, value), entity, attempts.get(entity, 0)
        )
        return match_original_format(kind, surrogate, text[start:end])

    rewritten = [None] * len(texts)
    spans = [[]] * len(texts)
    for row, text, mentions in find_mentions(texts):
        attempts = {
            retry["entity"]: retry["attempt"] for retry in retries[row].as_py() or ()
        }
        rewritten[row] = replaced(
            text, mentions, partial(get_surrogate, text, attempts)
        )
        spans[row] = [mention[:3] for mention in mentions]
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
    columns = [pa.array(rewritten, pa.string()), pa.array(spans, pa.list_(span_type))]
    return pa.StructArray.from_arrays(columns, ["text", "replaced"])
