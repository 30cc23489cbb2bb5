"""Shuffle integer arrays as compressed messages, where one row per value would be too expensive."""

import struct
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_records,
    iter_groups,
)

SCHEMA = "receiver long, rank long, sender long, content binary"

_ARRAY_HEADER = struct.Struct("<QB")


class Message(NamedTuple):
    """Serialised arrays addressed to a receiver, which gets its messages in `rank` order."""

    receiver: int
    rank: int
    sender: int
    content: bytes


MessageHandler = Callable[[Iterator[Message]], Iterable[Columns]]


def route_messages(
    messages: DataFrame, handler: MessageHandler, schema: str = SCHEMA
) -> DataFrame:
    """Repartition by receiver and stream each one's messages, however many, through `handler`."""
    return _dispatch_messages(messages.repartition("receiver"), handler, schema)


def route_messages_two_pass(
    messages: DataFrame, handler: MessageHandler, schema: str = SCHEMA
) -> DataFrame:
    """Stream each receiver's messages through `handler` twice: with rank 0, then with rank 1.

    Messages are shuffled only once. Spark's sort, which can spill, buffers them between passes.
    """
    replicated = messages.repartition("receiver").withColumn(
        "rank", expr("explode(array(0L, 1L))")
    )
    return _dispatch_messages(replicated, handler, schema)


def _dispatch_messages(
    messages: DataFrame, handler: MessageHandler, schema: str
) -> DataFrame:
    def dispatch_partition(batches: Batches) -> Iterator[Columns]:
        for group in iter_groups(batches, "receiver"):
            yield from handler(read_messages(group))

    sorted_messages = messages.select(*Message._fields).sortWithinPartitions(
        "receiver", "rank"
    )
    return map_batches(sorted_messages, dispatch_partition, schema)


def read_messages(batches: Batches) -> Iterator[Message]:
    """Yield a `Message` for each row. The batches must have the columns of SCHEMA."""
    return (Message(**row) for row in iter_records(batches))


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays one byte plane at a time, so that small values take little space."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for array in arrays:
        values = array.astype("<u8")
        n_planes = (int(values.max(initial=0)).bit_length() + 7) // 8
        chunks.append(compressor.compress(_ARRAY_HEADER.pack(len(values), n_planes)))
        for plane in values.view(np.uint8).reshape(-1, 8).T[:n_planes]:
            chunks.append(compressor.compress(np.ascontiguousarray(plane)))
            chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*chunks, compressor.flush()])


def unpack(content: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack` into int64 arrays."""
    raw = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    offset = 0
    arrays = []
    while offset < len(raw):
        size, n_planes = _ARRAY_HEADER.unpack_from(raw, offset)
        offset += _ARRAY_HEADER.size
        value_bytes = np.zeros((size, 8), np.uint8)
        for plane in range(n_planes):
            value_bytes[:, plane] = np.frombuffer(raw, np.uint8, size, offset)
            offset += size
        arrays.append(value_bytes.view("<i8").ravel())
    return arrays
