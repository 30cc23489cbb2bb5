"""Format multimodal conversations (text, images, audio and documents) for training.

Turns are shuffled once, by conversation and turn-number bucket (`stretch`), then streamed through
the flattener in order. This distributes very long conversations across multiple tasks and rows.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, asc_nulls_last, col, lit, lower, struct
from pyspark.sql.types import StructType

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.chat_parts import (
    AttachmentTokenConfig,
    ConversationFlattener,
    parse_turns,
    parse_parts,
    unescape,
)
from martwright.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_chunks,
    iter_records,
)
from martwright.llm.tokenising import Encoder, broadcast_tokenizer, worker_encoder

TURNS_PER_CHUNK = 1024
SEGMENT_CHARS = 2**22

_LAST_CHUNK = 2**63 - 1
_DIGESTS_PER_BATCH = 4096
_SEGMENT_SCHEMA = (
    "conv_id long, stretch long, segment long, whole boolean, n_turns long, text string, "
    "loss_spans array<struct<start: long, end: long>>, attachments array<struct<"
    "kind: string, uri: string, placeholder: string, start: long, tokens: long>>, n_tokens long"
)
_DIGEST_SCHEMA = (
    "conv_id long, digest struct<n_turns: long, turns_sha256: binary, loss_chars: long, "
    "loss_sha256: binary, formatted_chars: long, n_attachments: long, n_tokens: long>"
)

_Segment = tuple[tuple[int | None, int, int, bool], ConversationFlattener]


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a `parts` column that wraps each turn's `text` as a single text part."""
    part = struct(lit("text").alias("type"), col("text").cast("string").alias("text"))
    return turns.withColumn("parts", array(part))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str | None = None,
    token_config: AttachmentTokenConfig = AttachmentTokenConfig(),
    loss_roles: Sequence[str] = ("assistant",),
    stretch_turns: int = TURNS_PER_CHUNK,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format turns (conv_id, turn, role, parts) into training texts.

    `parts` is an array of structs with a `type` and any of `text`, `uri`, `width`, `height`,
    `seconds` and `pages`. Each output row contains the `text` of `n_turns` turns; `loss_spans`,
    the code point ranges of text from `loss_roles`; its `attachments`; and `n_tokens`, which counts
    each marker as one token and each placeholder at its expanded size.

    A conversation produces a single row, flagged `whole`, if its absolute turn numbers are below
    `stretch_turns` and its text fits in `segment_chars`. Otherwise it may span multiple rows,
    ordered by `stretch` and `segment`. Individual turns are never split, regardless of length.

    Turns are sorted by turn number (nulls last), with ties broken by role and content. Duplicate
    rows are kept as separate turns. A null role or content is treated as empty. Rows with a null
    `conv_id` form one conversation.
    """
    tokenizer = broadcast_tokenizer(turns.sparkSession, tokenizer_path)

    def build_segments(batches: Batches) -> Iterator[_Segment]:
        for (conv_id, bucket), rows in groupby(
            iter_records(batches), itemgetter("conv_id", "stretch")
        ):
            segment_index = 0
            is_complete = bucket == 0
            flattener = ConversationFlattener(token_config)
            for row in rows:
                if row["goes_on"]:
                    is_complete = False
                    continue
                if flattener.length >= segment_chars:
                    yield (conv_id, bucket, segment_index, False), flattener
                    segment_index = segment_index + 1
                    is_complete = False
                    flattener = ConversationFlattener(token_config)
                parts = parse_parts(row["parts"] or ())
                flattener.add_turn(row["role"] or "", parts, row["role"] in loss_roles)
            if flattener.turns:
                yield (conv_id, bucket, segment_index, is_complete), flattener

    def format_partition(batches: Batches) -> Iterator[Columns]:
        for segments in _batch_segments(build_segments(batches)):
            yield _segments_to_columns(segments, worker_encoder(tokenizer.value))

    bucketed_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn) DIV {stretch_turns}, {_LAST_CHUNK}) AS stretch",
        "turn",
        "string(role) AS role",
        "parts",
    )
    # Add a sentinel row to bucket 0 of each conversation that has turns in other buckets.
    split_ids_df = bucketed_df.filter("stretch != 0").select("conv_id").distinct()
    sentinels_df = split_ids_df.selectExpr(
        "conv_id", "0L AS stretch", "true AS goes_on"
    )
    bucketed_df = bucketed_df.unionByName(sentinels_df, allowMissingColumns=True)
    sorted_df = bucketed_df.repartition("conv_id", "stretch").sortWithinPartitions(
        "conv_id", "stretch", asc_nulls_last("turn"), "role", "parts"
    )
    return map_batches(sorted_df, format_partition, _SEGMENT_SCHEMA)


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Parse and hash formatted conversations to verify that formatting lost and added nothing.

    `turns_sha256` covers each turn's role and content, each followed by a line feed. `loss_sha256`
    and `loss_chars` cover the unescaped text in the loss spans.

    Rows flagged `whole` are hashed map-side, so only the text of split conversations is shuffled.
    Hashing is sequential, so a single task processes all segments of a split conversation, holding
    only one segment at a time.
    """

    def digest_complete_rows(chunk: pa.RecordBatch) -> Columns:
        digests = [
            _compute_digest([row]) if row["whole"] else None
            for row in iter_records([chunk])
        ]
        pending = pa.StructArray.from_arrays(
            chunk.columns, chunk.schema.names, mask=chunk["whole"]
        )
        return chunk["conv_id"], digests, pending

    def iter_digests(batches: Batches) -> Iterator[tuple]:
        for conv_id, rows in groupby(iter_records(batches), itemgetter("conv_id")):
            first_row = next(rows)
            pending = (row["unread"] for row in chain([first_row], rows))
            yield conv_id, first_row["digest"] or _compute_digest(pending)

    def digest_partition(batches: Batches) -> Iterator[Columns]:
        digests = iter_digests(batches)
        while columns := rows_to_columns(islice(digests, _DIGESTS_PER_BATCH)):
            yield columns

    segment_schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    schema = f"{_DIGEST_SCHEMA}, unread {segment_schema.simpleString()}"
    partial_df = map_chunks(
        segments.select(segment_schema.names), digest_complete_rows, schema
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "unread.stretch", "unread.segment"
    )
    hex_columns = {name: lower(F.hex(name)) for name in ("turns_sha256", "loss_sha256")}
    return (
        map_batches(sorted_df, digest_partition, _DIGEST_SCHEMA)
        .select("conv_id", "digest.*")
        .withColumns(hex_columns)
    )


def _batch_segments(segments: Iterator[_Segment]) -> Iterator[list[_Segment]]:
    batch, batch_chars = [], 0
    for key, flattener in segments:
        batch.append((key, flattener))
        batch_chars += flattener.length
        if batch_chars >= CHUNK_BYTES:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _segments_to_columns(segments: list[_Segment], encoder: Encoder) -> Columns:
    texts = pa.array(
        [flattener.prose for _, flattener in segments], pa.list_(pa.large_string())
    )
    token_counts = np.diff(
        lengths_to_offsets(encoder.count(texts.flatten()))[texts.offsets.to_numpy()]
    )
    return rows_to_columns(
        (
            *key,
            flattener.turns,
            flattener.text,
            flattener.loss_spans,
            flattener.attachments,
            flattener.fixed_tokens + count,
        )
        for (key, flattener), count in zip(segments, token_counts)
    )


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = n_tokens = 0
    for segment in segments:
        text = segment["text"]
        for role, content in parse_turns(text):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(text)
        n_attachments += len(segment["attachments"])
        n_tokens += segment["n_tokens"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.digest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.digest(),
        "formatted_chars": formatted_chars,
        "n_attachments": n_attachments,
        "n_tokens": n_tokens,
    }
