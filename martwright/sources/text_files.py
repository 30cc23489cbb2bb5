"""Read text files with line numbers, without loading whole files into memory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from martwright.errors import MissingDataError
from martwright.sources import filesystem
from martwright.sources.scratch import materialise


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read text files recursively into `file_name`, 1-based `line_no` and `line_text` columns.

    File blocks are read in parallel. Each task assigns sequential IDs to its lines, which are
    converted to line numbers using the cumulative line counts of the file's blocks.
    """
    if not filesystem.exists(spark, folder):
        raise MissingDataError(f"folder of text files is missing: {folder}")
    lines_df = materialise(
        spark.read.text(folder, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("line_text"),
        )
    )
    block_stats_df = lines_df.groupBy("file_name", "block").agg(
        count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = block_stats_df.select(
        "file_name", "block", (last_line_no - col("last_serial")).alias("shift")
    )
    line_no = (col("serial") + col("shift")).alias("line_no")
    return lines_df.join(offsets_df, ["file_name", "block"]).select(
        "file_name", line_no, "line_text"
    )
