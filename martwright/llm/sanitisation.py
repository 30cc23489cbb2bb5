"""Detect personal data (PII) and the terms that disclose it, following Sánchez and Batet.

Protected entities are the direct identifiers in a corpus, and any names that the caller adds.
Masking them is not enough, since a term that mostly occurs near one entity can re-identify it.
A term's disclosure is its pointwise mutual information (PMI) with an entity, divided by that
entity's information content: at 1, the term reveals as much as the entity itself. Both are computed
over the whole corpus. Terms that reach one threshold are generalised, and at a second one removed.

Detection does not shuffle document text. Counts are pre-aggregated within tasks, so a very frequent
term or entity produces one row per task.
"""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    crc32,
    explode,
    expr,
    least,
    lit,
    log,
    sort_array,
    struct,
    try_divide,
    upper,
    when,
    xxhash64,
)

from martwright.llm import identifiers
from martwright.llm.identifiers import Mention
from martwright.llm.staging import drop_null_ids, join_aggregate, stored, select_texts
from martwright.llm.tasks import Columns, rows_to_columns, map_chunks
from martwright.llm.words import split_normalised_words

NAME, TERM = "name", "term"
KINDS = (*identifiers.KINDS, NAME, TERM)

# Matches the same words as `split_normalised_words`, but also gives their positions.
_TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_BLOOM_FILTER_WORDS = 2**20


@dataclass(frozen=True)
class SanitisationPolicy:
    """Additional names to protect, and the disclosure thresholds for terms.

    A term co-occurs with an entity if it appears within `context_chars` of it, and must do so in at
    least `min_support` documents. Duplicate passages count once, since they add no new evidence.

    A document that mentions no protected entity has no masked value for a term to disclose, so it
    is left unchanged unless `everywhere` is set.
    """

    names: Sequence[str] = ()
    generalise_from: float = 0.9
    remove_from: float = 0.99
    context_chars: int = 100
    min_support: int = 2
    everywhere: bool = False


def find_sensitive_spans(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return the `spans` (kind, start, end, replacement) of each document (doc_id, text).

    Offsets are in code points and end-exclusive. Spans are sorted by start, then in KINDS order. A
    term is generalised to its `broader` term in `taxonomy` (term, broader), falling back to a
    [NUMBER] or [WORD] mask. A removed term has an empty replacement.

    A null or empty text has no spans, and long texts are not truncated. Duplicate rows count once,
    and rows with a null id are dropped.
    """
    texts = drop_null_ids(select_texts(docs))
    mentions = stored(find_mentions(texts, policy))
    terms = stored(
        _with_replacement(term_disclosure(texts, mentions, policy), policy, taxonomy)
    )
    mask = concat(lit("["), upper("kind"), lit("]")).alias("replacement")
    direct = mentions.select("doc_id", "kind", "start", "end", mask)
    indirect = (
        _find_term_occurrences(texts, terms)
        .withColumn("kind", lit(TERM))
        .select(direct.columns)
    )
    if not policy.everywhere:
        indirect = indirect.join(mentions, "doc_id", "left_semi")
    spans = (
        direct.union(indirect)
        .groupBy("doc_id")
        .agg(_collect_sorted_spans().alias("spans"))
    )
    all_docs = texts.select("doc_id").distinct().join(spans, "doc_id", "left")
    return all_docs.withColumn("spans", coalesce("spans", array()))


def sanitise(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` with spans replaced. Overlapping spans use the first's mask."""

    def redact_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = map(
            _replace_spans, chunk["text"].to_pylist(), chunk["spans"].to_pylist()
        )
        return chunk["doc_id"], list(texts)

    texts_with_spans = select_texts(docs).join(
        spans.select("doc_id", "spans"), "doc_id"
    )
    return map_chunks(texts_with_spans, redact_chunk, "doc_id long, text string")


def find_mentions(
    texts: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each mention of a protected entity, with its span, entity hash and context terms."""
    name_pattern = regex.compile(
        r"(?i)(?<!\w)\L<names>(?!\w)", names=list(filter(None, policy.names))
    )
    context_chars = policy.context_chars

    def find_in_chunk(chunk: pa.RecordBatch) -> Columns:
        rows = []
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()):
            mentions = list(identifiers.find_identifiers(text or ""))
            if text and any(policy.names):
                matches = name_pattern.finditer(text)
                mentions += (
                    Mention(NAME, *match.span(), match[0].lower()) for match in matches
                )
            masked_text = _mask_mentions(text, mentions) if mentions else ""
            for kind, start, end, value in mentions:
                entity_hash = xxhash.xxh3_64_intdigest(f"{kind}:{value}".encode()) >> 1
                context = _terms_between(
                    masked_text, start - context_chars, end + context_chars
                )
                rows.append((doc_id, kind, start, end, entity_hash, context))
        return rows_to_columns(rows)

    schema = "doc_id long, kind string, start long, end long, entity long, context array<string>"
    return map_chunks(texts, find_in_chunk, schema)


def term_disclosure(
    texts: DataFrame,
    mentions: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> DataFrame:
    """Return each `term` that co-occurs with a protected entity, and its maximum `disclosure`."""
    passages = mentions.withColumn("passage", xxhash64("context"))
    doc_count = count_distinct("doc_id")
    support = least(doc_count, count_distinct("passage"))
    entity_counts = passages.groupBy("entity").agg(support.alias("entity_docs"))
    cooccurrences = (
        passages.withColumn("term", explode("context"))
        .groupBy("entity", "term")
        .agg(support.alias("together"), (doc_count - support).alias("copies"))
        .filter(col("together") >= policy.min_support)
    )
    counts = join_aggregate(cooccurrences, entity_counts, "entity")
    counts = join_aggregate(counts, _document_frequencies(texts), "term")
    info_content = log(
        lit(texts.select("doc_id").distinct().count()) / col("entity_docs")
    )
    pmi = info_content + log(col("together") / (col("term_docs") - col("copies")))
    return counts.groupBy("term").agg(
        F.max(try_divide(pmi, info_content)).alias("disclosure")
    )


def _document_frequencies(texts: DataFrame) -> DataFrame:
    def count_docs_per_term(chunk: pa.RecordBatch) -> Columns:
        words = split_normalised_words(chunk["text"])
        return words.vocabulary, np.bincount(words.tally()[1])

    partial_counts = map_chunks(
        texts, count_docs_per_term, "term string, docs long", max_bytes=16 * 2**20
    )
    return partial_counts.groupBy("term").agg(F.sum("docs").alias("term_docs"))


def _with_replacement(
    terms: DataFrame, policy: SanitisationPolicy, taxonomy: DataFrame | None
) -> DataFrame:
    sensitive = terms.filter(col("disclosure") >= policy.generalise_from)
    generalised = when(col("term").rlike("^[0-9]+$"), "[NUMBER]").otherwise("[WORD]")
    if taxonomy is not None:
        broader = taxonomy.groupBy("term").agg(F.min("broader").alias("broader"))
        sensitive = sensitive.join(broader, "term", "left")
        generalised = coalesce("broader", generalised)
    should_remove = col("disclosure") >= policy.remove_from
    return sensitive.select(
        "term", when(should_remove, "").otherwise(generalised).alias("replacement")
    )


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the position of every occurrence of `terms`.

    The term list grows with the corpus, so tasks prefilter with a broadcast Bloom filter and a join
    removes the false positives.
    """
    bloom_filter = _build_bloom_filter(terms)

    def find_candidates(chunk: pa.RecordBatch) -> Columns:
        words = split_normalised_words(chunk["text"])
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(zlib.crc32, vocabulary), np.int64, len(vocabulary))
        in_filter = (
            bloom_filter.value[hashes // 64 % _BLOOM_FILTER_WORDS] >> hashes % 64 & 1
            == 1
        )
        candidate_terms = set(vocabulary[in_filter])
        doc_indices = (
            np.searchsorted(
                words.offsets, np.flatnonzero(in_filter[words.ids]), "right"
            )
            - 1
        )
        return rows_to_columns(
            (doc["doc_id"], term.decode(), *match.span())
            for doc in chunk.take(np.unique(doc_indices)).to_pylist()
            for match in _TERM_PATTERN.finditer(doc["text"])
            if (term := match[0].encode().lower()) in candidate_terms
        )

    candidates = map_chunks(
        texts, find_candidates, "doc_id long, term string, start long, end long"
    )
    return candidates.join(terms, "term")


def _build_bloom_filter(terms: DataFrame) -> Broadcast:
    """Build and broadcast a fixed 8 MB Bloom filter, with one bit per term indexed by its CRC32."""
    checksums = terms.select(crc32("term").alias("checksum"))
    grouped = checksums.groupBy(
        expr(f"checksum DIV 64 % {_BLOOM_FILTER_WORDS}").alias("place")
    )
    bitmasks = grouped.agg(
        expr("bit_or(shiftleft(1L, int(checksum % 64))) AS bits")
    ).toArrow()
    bitmap = np.zeros(_BLOOM_FILTER_WORDS, np.int64)
    bitmap[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return terms.sparkSession.sparkContext.broadcast(bitmap)


def _collect_sorted_spans() -> Column:
    kind_order = array_position(lit(list(KINDS)), col("kind"))
    span = struct("kind", "start", "end", "replacement").alias("span")
    return sort_array(collect_set(struct("start", kind_order, span)))["span"]


def _terms_between(text: str, start: int, end: int) -> list[str]:
    """Return the sorted, distinct terms that lie entirely between `start` and `end`."""
    matches = _TERM_PATTERN.finditer(text, max(start - 1, 0), end + 1)
    terms = (
        match[0] for match in matches if start <= match.start() and match.end() <= end
    )
    return sorted({term.encode().lower().decode() for term in terms})


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    characters = list(text)
    for _, start, end, _ in mentions:
        characters[start:end] = " " * (end - start)
    return "".join(characters)


def _replace_spans(text: str | None, spans: list[dict]) -> str | None:
    if not text:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], span["replacement"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
