"""Read and write CSV files with headers, preserving string values on a round trip."""

import csv
import io
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    instr,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_replace,
    replace,
    when,
)

from martwright.errors import require_columns
from martwright.sources.filesystem import literal_path
from martwright.sources.schemas import Columns, to_ddl

# RFC 4180: quotes are escaped by doubling, and whitespace is part of the value. If unset,
# charToEscapeQuoteEscaping would default to NUL, which strips NULs from quoted strings.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
READ_OPTIONS = {**_DIALECT, "mode": "FAILFAST", "enforceSchema": False}

# With a sentinel nullValue, an unquoted empty field is read as null and "" as an empty string.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\uffff"}
_MAX_HEADER_LENGTH = 100_000
# Gzip files are not splittable, so cap the number of records per file.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 250_000,
}


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    spans_lines: bool


def write_csv(
    df: DataFrame, path: str, mode: str = "error", compress: bool = False
) -> None:
    """Write a directory of plain or gzipped CSV files; by default, fail if the path exists."""
    df.write.options(**WRITE_OPTIONS, **(_GZIP_OPTIONS if compress else {})).csv(
        path, mode=mode
    )


def read_csv(
    spark: SparkSession, path: str, columns: Columns, keep_empty_text: bool = False
) -> DataFrame:
    """Read the declared columns of a CSV file or directory by header name, ignoring any others.

    Columns are resolved against each file's own header. A missing column or type mismatch raises
    an error. Empty strings are read as null, unless they are quoted and `keep_empty_text` is set.
    Files are splittable unless they are compressed or contain multiline records.
    """
    options = (
        READ_OPTIONS
        | {"enforceSchema": True}
        | (_KEEP_EMPTY_STRING_OPTIONS if keep_empty_text else {})
    )
    files_by_layout = _group_files_by_layout(spark, path) or {_CsvLayout((), False): []}

    def read_file_group(layout: _CsvLayout, files: list[str]) -> DataFrame:
        require_columns(layout.header, columns, path)
        # Spark applies a schema by position, so order the declared types to match the header.
        names_by_index = {layout.header.index(name): name for name in columns}
        ordered_names = [
            names_by_index.get(index, f"_other{index}")
            for index in range(len(layout.header))
        ]
        schema = build_parser_schema(
            {name: columns.get(name, "string") for name in ordered_names}
        )
        reader = spark.read.options(**options, multiLine=layout.spans_lines).schema(
            schema
        )
        return cast_to_schema(
            reader.csv(files if len(files_by_layout) > 1 else path), columns, path
        )

    return reduce(
        DataFrame.union,
        (read_file_group(*group) for group in sorted(files_by_layout.items())),
    )


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[_CsvLayout, list[str]]:
    """Group files by header and multiline mode in one parallel scan, without parsing records.

    A line with unbalanced quotes indicates a multiline record. So does a carriage return that is
    not part of the line ending used by the header, since it must belong to a field value.
    """
    line = col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        line, "_metadata.*", monotonically_increasing_id().alias("serial")
    )
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    has_embedded_cr = line.contains("\r") & (instr(line, "\r") < length(line))
    line_type = when((quote_count % 2 == 1) | has_embedded_cr, "open").when(
        line.endswith("\r"), "return"
    )
    header_sort_key = when(
        (col("file_block_start") == 0) & ~line.isin("", "\r"), col("serial")
    )
    file_summaries = lines.groupBy("file_path").agg(
        left(min_by(line, header_sort_key), lit(_MAX_HEADER_LENGTH)),
        collect_set(line_type),
    )
    files_by_layout = defaultdict(list)
    for uri, first_line, line_types in file_summaries.collect():
        if first_line is not None:
            header = next(csv.reader(io.StringIO(first_line, newline="")))
            is_multiline = "open" in line_types or (
                "return" in line_types and not first_line.endswith("\r")
            )
            files_by_layout[_CsvLayout(tuple(header), is_multiline)].append(
                literal_path(uri)
            )
    return files_by_layout


def build_parser_schema(columns: Columns) -> str:
    """Build the parser's DDL schema, reading bigint columns as strings for `cast_to_schema`."""
    return to_ddl(
        {
            name: "string" if dtype == "bigint" else dtype
            for name, dtype in columns.items()
        }
    )


def cast_to_schema(df: DataFrame, columns: Columns, source: str) -> DataFrame:
    """Select the declared columns from parsed rows and cast the bigint columns.

    Accepts integers formatted like 330.0, which pandas writes when a column contains nulls.
    """

    def parse_bigint(name: str) -> Column:
        raw_value = df[name]
        error_message = concat(
            lit(f"in {source}, {name} is not a whole number: "), raw_value
        )
        return coalesce(
            raw_value.try_cast("bigint"),
            regexp_replace(raw_value, r"\.0+$", "").try_cast("bigint"),
            when(raw_value.isNotNull(), raise_error(error_message)),
        )

    bigint_columns = {
        name: parse_bigint(name) for name, dtype in columns.items() if dtype == "bigint"
    }
    return df.withColumns(bigint_columns).select(*columns)
