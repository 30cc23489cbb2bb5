"""Score documents with an n-gram language model trained on the corpus itself.

The model keeps every training n-gram, so it grows with the corpus and is never collected on one
node. Documents are split into slices of a few megabytes, which query the shards in two rounds:

1. Words are sharded by hash. Each shard counts its words and assigns their ids.
2. N-grams are sharded by context. Each shard builds an Elias-Fano trie from the training counts
   and looks up all requested n-grams in it.

Requests are deduplicated per slice, so even a word or n-gram that makes up a third of the corpus
costs its shard a single entry per slice. A context that is too frequent for one shard has its
n-grams spread over several. Those shards exchange totals first, so scores do not depend on the
sharding. Shards stream their requests and hold only their own part of the model.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)

from martwright.llm import parcels
from martwright.llm.arrays import (
    distinct,
    lengths_to_offsets,
    is_run_start,
    run_slices,
    mix64,
    stable_argsort,
)
from martwright.llm.ngram_trie import (
    FIRST_WORD,
    OTHER_TOKENS,
    OTHER_TYPES,
    PROBABILITY_OF_CODE,
    NgramTrie,
    build_trie,
    memory_map,
)
from martwright.llm.parcels import (
    Message,
    route_messages,
    route_messages_two_pass,
    pack,
    read_messages,
    unpack,
)
from martwright.llm.staging import drop_null_ids, stored
from martwright.llm.tasks import (
    Batches,
    Columns,
    rows_to_columns,
    map_batches,
    map_chunks,
)
from martwright.llm.words import split_words
from martwright.sources.filesystem import join, staging_folder
from martwright.sources.scratch import ensure_checkpoint_dir

ORDER = 3
DISCOUNT = 0.9
PSEUDOCOUNT = 0.1
SHARD_ENTRIES = 2**20

_SLICE_BYTES = 6 * 2**20
_REQUEST_BATCH_BYTES = 2 * 2**20
_NGRAMS_PER_BATCH = 2**14
_END_TOKEN = 0
_SLICE_RANK = -1
_NO_SLICE = -1
_SCORE_SCHEMA = "doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double"

# Distinct words or n-grams (one per column) and their training counts.
_NgramCounts = tuple[np.ndarray, np.ndarray]


def score_documents(
    docs: DataFrame,
    train_on: Column,
    order: int = ORDER,
    discount: float = DISCOUNT,
    shard_entries: int = SHARD_ENTRIES,
) -> DataFrame:
    """Score all documents (doc_id, text) with a model trained on those where `train_on` is true.

    Text is split on whitespace, ASCII-lowercased and terminated with one end token.
    The result has these columns for each `doc_id`:

    - `score`: the log10 probability of the text under interpolated absolute discounting
    - `base_score`: the same under the lowest-order model, unigrams with add-0.1 smoothing
    - `trained_on`, `n_tokens`, `n_known` (tokens seen in training) and `train_tokens` (in total)

    Null or empty text yields only the end token, and long texts are not truncated. Duplicate rows
    are each trained on and scored, and rows with a null id are dropped. A null `train_on` is false.
    Without training data, all tokens map to the single unknown word and scores are 0.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "the order must be at least 2, and the discount lie between 0 and 1"
        )
    spark = docs.sparkSession
    with staging_folder(spark, ensure_checkpoint_dir(spark)) as folder:
        hashed_slices = stored(_build_slices(docs, train_on), join(folder, "slices"))
        totals = hashed_slices.agg(
            *(zeroifnull(F.sum(name)) for name in ("words", "tokens", "trained"))
        )
        n_words, n_tokens, train_tokens = totals.first()
        hashed_slices = hashed_slices.select(*Message._fields)

        word_shards = max(1, math.ceil(n_words / shard_entries))
        requests = map_batches(
            hashed_slices,
            partial(_request_word_ids, shards=word_shards),
            parcels.SCHEMA,
        )
        assign_ids = partial(_assign_word_ids, shards=word_shards)
        responses = route_messages_two_pass(
            requests, assign_ids, f"{parcels.SCHEMA}, types long"
        )
        responses = stored(responses, join(folder, "words"))
        (vocab_size,) = (
            responses.select("sender", "types").distinct().agg(F.sum("types")).first()
        )
        apply_ids = partial(_apply_word_ids, shards=word_shards)
        slices = stored(
            route_messages(hashed_slices.union(responses.drop("types")), apply_ids)
        )

    layout = _ShardLayout(
        order, max(1, math.ceil(n_tokens / shard_entries)), train_tokens
    )
    requests = map_batches(
        slices, partial(_request_ngrams, layout=layout), parcels.SCHEMA
    )
    requests = requests.union(_cross_shard_totals(slices, layout))
    look_up = partial(_look_up_ngrams, discount=discount, folder=_mount_point(spark))
    responses = stored(route_messages_two_pass(requests, look_up))
    mass = train_tokens + PSEUDOCOUNT * ((vocab_size or 0) + 1)
    scores = route_messages(
        slices.union(responses),
        partial(_score, layout=layout, mass=mass),
        _SCORE_SCHEMA,
    )
    return scores.withColumn("train_tokens", lit(train_tokens).cast("long"))


class _TokenSlice(NamedTuple):
    """A batch of tokenised documents. `tokens` indexes into `words` (first hashes, later ids)."""

    doc_ids: np.ndarray
    trains: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    corpus_counts: np.ndarray

    def training_counts(self, indices: np.ndarray, size: int) -> np.ndarray:
        """Count the tokens of training documents at each of `size` indices."""
        return np.bincount(
            indices[np.repeat(self.trains > 0, self.lengths)], minlength=size
        )

    def padded(self, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Left-pad each document with end tokens; return the tokens and a non-padding mask."""
        starts = np.repeat(lengths_to_offsets(self.lengths)[:-1], order - 1)
        is_token = np.insert(np.ones(len(self.tokens), bool), starts, False)
        return np.insert(self.tokens, starts, _END_TOKEN), is_token


class _ShardLayout(NamedTuple):
    """The model order and the number of shards for each n-gram length."""

    order: int
    shards: int
    train_tokens: int

    def ngrams(
        self, token_slice: _TokenSlice
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (sorted distinct n-grams, shard ids, n-gram index per token) per length from 2."""
        ids, first_indices, inverse = np.unique(
            token_slice.words, return_index=True, return_inverse=True
        )
        tokens, is_token = token_slice.padded(self.order)
        ngram_indices = word_indices = inverse[tokens]
        grams = ids[None]
        spans = self._spans(token_slice)[first_indices]
        min_spans = spans
        word_bits = len(ids).bit_length()
        for _ in range(self.order - 1):
            keys, ngram_indices = distinct(
                np.roll(ngram_indices, 1) << word_bits | word_indices
            )
            context = keys >> word_bits
            word = keys & (1 << word_bits) - 1
            grams = np.vstack([grams[:, context], ids[word]])
            min_spans = min_spans[context]
            yield grams, self._shards(grams, min_spans), ngram_indices[is_token]
            min_spans = np.minimum(min_spans, spans[word])

    def dealt_ngrams(
        self, token_slice: _TokenSlice
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (n-grams, training counts, shard ids) per length, for multi-shard contexts only."""
        tokens, is_token = token_slice.padded(self.order)
        spans = self._spans(token_slice)
        ends = np.flatnonzero(is_token)
        is_training = np.repeat(token_slice.trains, token_slice.lengths)
        for length in range(1, self.order):
            is_multi_shard = spans[tokens[ends - length]] > 1
            if not is_multi_shard.any():
                return
            ends = ends[is_multi_shard]
            is_training = is_training[is_multi_shard]
            word_indices, counts = _merge(
                [(tokens[ends + np.arange(-length, 1)[:, None]], is_training)]
            )
            grams = token_slice.words[word_indices]
            yield grams, counts, self._shards(
                grams, spans[word_indices[:-1]].min(axis=0)
            )

    def _spans(self, token_slice: _TokenSlice) -> np.ndarray:
        """Return each word's shard count, by frequency. A context uses that of its rarest word."""
        frequencies = token_slice.corpus_counts / max(self.train_tokens, 1)
        return np.ceil(frequencies * self.shards).astype(np.uint32)

    def _shards(self, grams: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Shard by context hash, salted with the last word over `spans` consecutive shards."""
        hashes = mix64(grams[0])
        for words in grams[1:-1]:
            hashes = mix64(hashes + words.astype(np.uint64))
        shards = _shard_of(hashes, self.shards)
        salted_indices = np.flatnonzero(spans > 1)
        salts = _shard_of(mix64(grams[-1, salted_indices]), spans[salted_indices])
        shards[salted_indices] = (shards[salted_indices] + salts) % self.shards
        return shards + (len(grams) - 2) * self.shards


def _build_slices(docs: DataFrame, train_on: Column) -> DataFrame:
    """Tokenise documents into one self-addressed message per slice, with word and token counts."""

    def tokenise(chunk: pa.RecordBatch) -> Columns:
        words = split_words(pc.ascii_lower(chunk["text"]))
        is_training = chunk["trains"].to_numpy(zero_copy_only=False)
        lengths = words.lengths + 1
        tokens = np.insert(words.ids + 1, words.offsets[1:], _END_TOKEN)
        hashes = np.insert(words.hashes(), _END_TOKEN, 0)
        token_slice = _TokenSlice(
            chunk["doc_id"].to_numpy(),
            is_training,
            lengths,
            tokens,
            hashes,
            np.empty(0),
        )
        return rows_to_columns(
            [(pack(*token_slice), len(hashes), len(tokens), lengths[is_training].sum())]
        )

    rows = drop_null_ids(docs).select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        coalesce(train_on, lit(False)).alias("trains"),
    )
    schema = "content binary, words long, tokens long, trained long"
    slices = map_chunks(rows, tokenise, schema, max_bytes=_SLICE_BYTES)
    slices_with_ids = slices.withColumn("receiver", monotonically_increasing_id())
    return slices_with_ids.selectExpr(
        "*", "receiver AS sender", f"{_SLICE_RANK}L AS rank"
    )


def _request_word_ids(batches: Batches, shards: int) -> Iterator[Columns]:
    for message in read_messages(batches):
        token_slice = _TokenSlice(*unpack(message.content))
        counts = token_slice.training_counts(token_slice.tokens, len(token_slice.words))
        yield _build_requests(
            message.sender,
            token_slice.words[None],
            counts,
            _shard_of(token_slice.words, shards),
        )


def _assign_word_ids(questions: Iterator[Message], shards: int) -> Iterator[Columns]:
    """Assign word ids by descending frequency, which keeps both messages and tries small."""
    passes = (group for _, group in groupby(questions, attrgetter("rank")))
    (hashes,), counts = _merge_counts(map(_decode_request, next(passes)))
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    vocab_size = np.count_nonzero(counts)
    for request in next(passes):
        (requested_hashes,), _ = _decode_request(request)
        indices = np.searchsorted(hashes, requested_hashes)
        response = _build_response(
            request,
            FIRST_WORD + ranks[indices] * shards + request.receiver,
            counts[indices],
        )
        yield rows_to_columns([(*response, vocab_size)])


def _apply_word_ids(mail: Iterator[Message], shards: int) -> Iterator[Columns]:
    slice_message = next(mail)
    token_slice = _TokenSlice(*unpack(slice_message.content))
    ids, counts = _decode_responses(mail, _shard_of(token_slice.words, shards))
    updated_slice = token_slice._replace(words=ids, corpus_counts=counts)
    yield rows_to_columns([slice_message._replace(content=pack(*updated_slice))])


def _request_ngrams(batches: Batches, layout: _ShardLayout) -> Iterator[Columns]:
    for message in read_messages(batches):
        token_slice = _TokenSlice(*unpack(message.content))
        for grams, shards, ngram_indices in layout.ngrams(token_slice):
            counts = token_slice.training_counts(ngram_indices, len(shards))
            yield _build_requests(message.sender, grams, counts, shards)


def _cross_shard_totals(slices: DataFrame, layout: _ShardLayout) -> DataFrame:
    """Build messages that give each shard of a multi-shard context the other shards' totals."""

    def emit_counts(batches: Batches) -> Iterator[Columns]:
        for message in read_messages(batches):
            for sharded_counts in layout.dealt_ngrams(
                _TokenSlice(*unpack(message.content))
            ):
                yield _build_requests(message.sender, *sharded_counts)

    def sum_by_context(questions: Iterator[Message]) -> Iterator[Columns]:
        first_request = next(questions)
        grams, counts = _merge_counts(
            map(_decode_request, chain([first_request], questions))
        )
        starts = np.flatnonzero(is_run_start(_sort_keys(grams[:-1])))
        totals = (
            np.add.reduceat(values, starts) for values in (counts, np.sign(counts))
        )
        yield np.full(len(starts), first_request.receiver), grams[
            :-1, starts
        ].T.tolist(), *totals

    def emit_totals(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for shard, rows in groupby(
                batch.sort_by("shard").to_pylist(), itemgetter("shard")
            ):
                entries = [
                    [*row["context"], word, row[name]]
                    for row in rows
                    for word, name in ((OTHER_TOKENS, "tokens"), (OTHER_TYPES, "types"))
                ]
                *grams, counts = np.transpose(entries)
                yield _build_requests(
                    _NO_SLICE, np.stack(grams), counts, np.full(len(counts), shard)
                )

    schema = "shard long, context array<long>, tokens long, types long"
    shard_totals = route_messages(
        map_batches(slices, emit_counts, parcels.SCHEMA), sum_by_context, schema
    )
    # A context has one row for each of its shards.
    context_window = Window.partitionBy("context")
    other_totals = {
        name: F.sum(name).over(context_window) - col(name)
        for name in ("tokens", "types")
    }
    return map_batches(
        shard_totals.withColumns(other_totals).filter("tokens > 0"),
        emit_totals,
        parcels.SCHEMA,
    )


def _look_up_ngrams(
    questions: Iterator[Message], discount: float, folder: str | None
) -> Iterator[Columns]:
    passes = (group for _, group in groupby(questions, attrgetter("rank")))
    decoded = map(_decode_request, next(passes))
    training_counts = (
        (grams.compress(counts, axis=1), counts[counts > 0])
        for grams, counts in decoded
    )
    trie = NgramTrie(
        memory_map(build_trie(*_merge_counts(training_counts), discount), folder)
    )
    for batch in _batch_requests(
        request for request in next(passes) if request.sender != _NO_SLICE
    ):
        parts = [_decode_request(request)[0] for request in batch]
        grams = np.hstack(parts)
        sort_order = stable_argsort(_sort_keys(grams))
        codes = np.empty((2, grams.shape[1]), np.uint8)
        for indices in np.array_split(
            sort_order, math.ceil(len(sort_order) / _NGRAMS_PER_BATCH)
        ):
            codes[:, indices] = trie.look_up(grams.take(indices, axis=1))
        results = np.hsplit(codes, np.cumsum([part.shape[1] for part in parts]))
        yield rows_to_columns(
            _build_response(request, *result) for request, result in zip(batch, results)
        )


def _batch_requests(questions: Iterator[Message]) -> Iterator[list[Message]]:
    """Batch requests from several slices so that shared contexts are traversed once."""
    batch, batch_bytes = [], 0
    for request in questions:
        if batch_bytes >= _REQUEST_BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
        batch.append(request)
        batch_bytes += len(request.content)
    yield batch


def _score(
    mail: Iterator[Message], layout: _ShardLayout, mass: float
) -> Iterator[Columns]:
    token_slice = _TokenSlice(*unpack(next(mail).content))
    counts = token_slice.corpus_counts[token_slice.tokens]
    probabilities = unigram_probabilities = (counts + PSEUDOCOUNT) / mass
    for _, shards, ngram_indices in layout.ngrams(token_slice):
        discounted, backoff = (
            PROBABILITY_OF_CODE[codes[ngram_indices]]
            for codes in _decode_responses(mail, shards)
        )
        probabilities = discounted + backoff * probabilities
    starts = lengths_to_offsets(token_slice.lengths)[:-1]
    token_metrics = (
        np.sign(counts),
        np.log10(unigram_probabilities),
        np.log10(probabilities),
    )
    doc_totals = [np.add.reduceat(values, starts) for values in token_metrics]
    yield token_slice.doc_ids, token_slice.trains > 0, token_slice.lengths, *doc_totals


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes.view(np.uint64) % shards).view(np.int64)


def _indices_by_shard(shards: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the entry indices for each shard present in `shards`, in ascending shard order."""
    sort_order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max())), kind="stable"
    )
    return (sort_order[run] for run in run_slices(shards[sort_order]))


def _build_requests(
    sender: int, grams: np.ndarray, counts: np.ndarray, shards: np.ndarray
) -> Columns:
    def build_request(indices: np.ndarray) -> Message:
        first, *rest = grams[:, indices]
        return Message(
            shards[indices[0]],
            0,
            sender,
            pack(np.diff(first, prepend=0), *rest, counts[indices]),
        )

    return rows_to_columns(map(build_request, _indices_by_shard(shards)))


def _decode_request(question: Message) -> _NgramCounts:
    deltas, *rest, counts = unpack(question.content)
    return np.stack([np.cumsum(deltas), *rest]), counts


def _build_response(
    question: Message, first: np.ndarray, second: np.ndarray
) -> Message:
    return Message(
        question.sender, question.receiver, question.receiver, pack(first, second)
    )


def _decode_responses(responses: Iterator[Message], shards: np.ndarray) -> np.ndarray:
    """Return both response values for each entry. Responses must arrive in shard order."""
    values = np.empty((2, len(shards)), np.int64)
    for indices in _indices_by_shard(shards):
        values[:, indices] = unpack(next(responses).content)
    return values


def _merge_counts(parts: Iterable[_NgramCounts]) -> _NgramCounts:
    """Merge counts incrementally, so memory scales with distinct entries rather than duplicates."""
    buffer, n_pending = [], 0
    for part in parts:
        buffer.append(part)
        n_pending += len(part[1])
        if n_pending > max(SHARD_ENTRIES, len(buffer[0][1])):
            buffer, n_pending = [_merge(buffer)], 0
    return _merge(buffer)


def _merge(parts: list[_NgramCounts]) -> _NgramCounts:
    grams, counts = map(np.hstack, zip(*parts))
    keys = _sort_keys(grams)
    sort_order = stable_argsort(keys)
    starts = np.flatnonzero(is_run_start(keys[sort_order]))
    return grams.take(sort_order[starts], axis=1), np.add.reduceat(
        counts[sort_order], starts
    )


def _sort_keys(grams: np.ndarray) -> np.ndarray:
    """Return an integer key per n-gram that preserves equality and lexicographic order."""
    keys = grams[0]
    for words in grams[1:]:
        word_bits = int(words.max(initial=0)).bit_length()
        if int(keys.max(initial=0)).bit_length() + word_bits > 63:
            _, keys = distinct(keys)
        keys = keys << word_bits | words
    return keys


def _mount_point(spark: SparkSession) -> str | None:
    """Return the checkpoint path if it is on a mounted file system, which allows memory mapping."""
    uri = urlsplit(spark.sparkContext.getCheckpointDir())
    return uri.path if uri.scheme == "file" else None
