"""Pack documents into training sequences with Lee and Lee's harmonic bin packing algorithm.

A piece longer than capacity/(k+1) and at most capacity/k is in size class k, and every sequence of
that class holds exactly k pieces. A worker therefore needs only one open sequence per class and no
shared state: documents are tokenised, split and packed in one streaming pass, with no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from martwright.llm.staging import select_texts
from martwright.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    iter_chunks,
    map_batches,
)
from martwright.llm.tokenising import ID_TYPE, broadcast_tokenizer, worker_encoder

CAPACITY = 2048
END_ID = 1
SLACK = 0.02

_SEQUENCES_PER_WORKER = 2**32
_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary, "
    "sequence_id long, offset long"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    slack: float = SLACK,
) -> DataFrame:
    """Pack documents (doc_id, text) into sequences, returning one row per document piece.

    A document is encoded as its token ids followed by `end_id`, `doc_tokens` tokens in total. A
    piece holds `length` of them from `start`, stored in `token_ids` as little-endian uint32 values,
    and is placed at `offset` in sequence `sequence_id`. Sequence ids are unique but not
    consecutive, and which pieces share a sequence depends on the partitioning of `docs`.

    `slack` is the padding that a document may cause, as a fraction of its length, before it is
    split to fill a slot exactly. At 1, only documents longer than a sequence are split.

    A null or empty text is encoded as just `end_id`, and a long one spans as many sequences as it
    needs. Every row is packed, including duplicates and rows with a null id.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    end_token = end_id.to_bytes(ID_TYPE.itemsize, "little")

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        bins, sequence_ids = _HarmonicBins(capacity), None
        for chunk in iter_chunks(batches):
            sequence_ids = sequence_ids or count(
                chunk["worker"][0].as_py() * _SEQUENCES_PER_WORKER
            )
            encoded = worker_encoder(tokenizer.value).encode(chunk["text"])
            pieces = (
                piece
                for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded.to_pylist())
                for piece in _split_document(doc_id, ids + end_token, capacity, slack)
            )
            yield _sequences_to_columns(bins.fill(pieces), sequence_ids)
        if sequence_ids:
            yield _sequences_to_columns(bins.close(), sequence_ids)

    texts = select_texts(docs).withColumn("worker", spark_partition_id())
    return map_batches(texts, pack_partition, _SCHEMA)


def assemble_sequences(
    pieces: DataFrame, capacity: int = CAPACITY, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded `token_ids`, and each piece's document id and offset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padding = lit(pad_id.to_bytes(ID_TYPE.itemsize, "little"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        rpad(token_ids, capacity * ID_TYPE.itemsize, padding).alias("token_ids"),
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    token_ids: bytes


def _split_document(
    doc_id: int | None, ids: bytes, capacity: int, slack: float
) -> Iterator[_Piece]:
    """Split off pieces that fill a slot exactly, until the remainder's padding is within `slack`.

    This is the greedy expansion into unit fractions, which terminates within a few terms.
    """
    width = ID_TYPE.itemsize
    start, total = 0, len(ids) // width
    while start < total:
        length = min(total - start, capacity)
        size_class = capacity // length
        if capacity // size_class - length > slack * total:
            length = capacity // (size_class + 1)
        yield _Piece(
            doc_id, start, length, total, ids[start * width : (start + length) * width]
        )
        start += length


class _HarmonicBins:
    """One worker's open sequences: at most one for each of about 2 * sqrt(capacity) classes."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[_Piece]] = defaultdict(list)

    def fill(self, pieces: Iterable[_Piece]) -> Iterator[list[_Piece]]:
        """Add pieces to their bins, yielding a sequence of size class k once it has k pieces."""
        for piece in pieces:
            size_class = self._capacity // piece.length
            self._open[size_class].append(piece)
            if len(self._open[size_class]) == size_class:
                yield self._open.pop(size_class)

    def close(self) -> list[list[_Piece]]:
        """Repack the open bins with first-fit decreasing, to avoid padding one per size class."""
        pending = [piece for pieces in self._open.values() for piece in pieces]
        sequences: list[list[_Piece]] = []
        free_space: list[int] = []
        for piece in sorted(pending, key=lambda piece: -piece.length):
            idx = next(
                (i for i, free in enumerate(free_space) if free >= piece.length),
                len(free_space),
            )
            if idx == len(free_space):
                sequences.append([])
                free_space.append(self._capacity)
            sequences[idx].append(piece)
            free_space[idx] -= piece.length
        return sequences


def _sequences_to_columns(
    sequences: Iterable[list[_Piece]], sequence_ids: Iterator[int]
) -> Columns:
    rows = []
    for pieces, sequence_id in zip(sequences, sequence_ids):
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    return rows_to_columns(rows)
