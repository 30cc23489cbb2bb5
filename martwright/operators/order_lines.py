"""Parse typed orders from the lines of CSV files with varying headers and timestamp formats."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    transform,
    when,
)

from martwright.functions.csv_text import field_value, parse_timestamp, split_fields
from martwright.operators.lookups import broadcast_if_small
from martwright.sources.schemas import ORDERS, TIME

HEADER_LINE = 1
REQUIRED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
)
_TIMESTAMP_COLUMNS = tuple(name for name, dtype in ORDERS.items() if dtype == TIME)


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-empty, non-header line, adding the order columns and `reject_reason`.

    `lines` has `file_name`, `line_no` and `line_text`. Each line is joined to its file's header
    layout, so a large file can be parsed in parallel. A rejected line has null order columns and
    the first reason that applies:

    - 'malformed': no usable header, bad quoting, or a field count that differs from the header's;
    - 'missing_value': a required column is empty or absent;
    - 'bad_time': a timestamp is present but cannot be parsed.
    """
    line_text = col("line_text")
    records = (
        lines.filter((col("line_no") != HEADER_LINE) & (line_text != ""))
        .join(broadcast_if_small(_parse_file_headers(lines)), "file_name", "left")
        .withColumn("fields", split_fields(line_text))
        .withColumns(
            {name: field_value(get("fields", col(f"{name}_at"))) for name in ORDERS}
        )
        .withColumns(
            {
                f"{name}_parsed": parse_timestamp(col(name))
                for name in _TIMESTAMP_COLUMNS
            }
        )
    )

    is_well_formed = coalesce(array_size("fields") == col("width"), lit(False))
    null_checks = [col(name).isNull() for name in REQUIRED_COLUMNS]
    parse_failures = [
        col(name).isNotNull() & col(f"{name}_parsed").isNull()
        for name in _TIMESTAMP_COLUMNS
    ]
    reject_reason = (
        when(~is_well_formed, "malformed")
        .when(reduce(or_, null_checks), "missing_value")
        .when(reduce(or_, parse_failures), "bad_time")
    )

    is_valid = col("reject_reason").isNull()
    typed_columns = [
        when(
            is_valid, col(f"{name}_parsed" if name in _TIMESTAMP_COLUMNS else name)
        ).alias(name)
        for name in ORDERS
    ]
    validated = records.withColumn("reject_reason", reject_reason)
    return validated.select(
        "file_name", "line_no", "line_text", *typed_columns, "reject_reason"
    )


def _parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's header field count and the index of each order column (-1 if absent)."""
    header_names = transform(split_fields(col("line_text")), field_value).alias("names")
    headers = lines.filter(col("line_no") == HEADER_LINE).select(
        "file_name", header_names
    )
    column_indexes = [
        (array_position("names", name) - 1).cast("int").alias(f"{name}_at")
        for name in ORDERS
    ]
    return headers.select(
        "file_name", array_size("names").alias("width"), *column_indexes
    )
