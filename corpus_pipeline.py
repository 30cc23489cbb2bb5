"""Pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage's
output is materialized to shared storage and read back by the next stage, so losing an executor
only requires recomputing part of one stage.

Every stage processes texts of any length without truncation and returns an empty DataFrame for
empty input. All stages except the last preserve every input column, regardless of its name.
Duplicate rows are kept or dropped together, rows with a null `doc_id` are dropped in the first
stage, and ties are broken by the smallest id.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from martwright.llm.decontamination import decontaminate
from martwright.llm.jaccard_join import drop_near_duplicates
from martwright.llm.line_dedup import deduplicate_lines
from martwright.llm.packing import pack_documents
from martwright.llm.quality import grades_from_flags, select_by_grade, train_grader
from martwright.llm.queries import read_corpus_table
from martwright.llm.staging import stored
from martwright.session import build_session


def keep_best_grade(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out likely low-quality or toxic documents; null text is graded as an empty string."""
    ratings = grades_from_flags(read_corpus_table(spark, sf_dir, "labels"))
    return select_by_grade(docs, train_grader(docs, ratings))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines and drop documents that have no lines left.

    Null and blank texts are unchanged. If present, `n_chars` is recomputed for shortened documents.
    """
    removed_count_col = "_" * (1 + max(map(len, docs.columns)))
    deduped_df = deduplicate_lines(docs, drop_emptied=True, counter=removed_count_col)
    if "n_chars" in docs.columns:
        length = when(col(removed_count_col) > 0, F.length("text")).otherwise(
            col("n_chars")
        )
        deduped_df = deduped_df.withColumn("n_chars", length)
    return deduped_df.drop(removed_count_col)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster; null and blank texts are always kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with the benchmark; null and blank texts never match."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences; null or blank text becomes a single EOS token."""
    return pack_documents(docs).withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality", keep_best_grade),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline and write the result to the output folder, which must not already exist."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
