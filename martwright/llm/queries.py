"""Entry points, `query(spark, data_dir)`, that run each operator on a directory of Parquet tables.

Where an operator's output is large, its query returns digests of it, so that two runs can be
compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from martwright.llm import identifiers
from martwright.llm.decontamination import find_contamination
from martwright.llm.embedding_dedup import link_embeddings
from martwright.llm.extraction import extract_main_text
from martwright.llm.jaccard_join import jaccard_join
from martwright.llm.language_model import score_documents
from martwright.llm.line_dedup import deduplicate_lines
from martwright.llm.packing import pack_documents
from martwright.llm.quality import grade_documents, grades_from_flags, train_grader
from martwright.llm.sanitisation import find_sensitive_spans
from martwright.sources.filesystem import join


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table from a corpus directory."""
    return spark.read.parquet(join(data_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words, and a digest of the matched items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(array_join("item_ids", ",")).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without exact or near duplicates of earlier lines."""
    return deduplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of 2,048 tokens."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pack_documents(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page, and its length."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely high-quality and non-toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = grades_from_flags(read_corpus_table(spark, data_dir, "labels"))
    return grade_documents(docs, train_grader(docs, ratings))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join(read_corpus_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's connected component of near duplicates and its link count."""
    return link_embeddings(read_corpus_table(spark, data_dir, "embeddings"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sensitive spans, and counts and a digest of its direct identifiers."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_sensitive_spans(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in identifiers.KINDS
        ),
        _sha256(format_spans(filter_spans(*identifiers.KINDS))).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document log10 probabilities from a trigram model trained on 90% of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 10 == 0
    return score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out
    ).select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def _sha256(text: Column) -> Column:
    return sha2(text, 256)
