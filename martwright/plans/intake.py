"""Jobs that parse and validate raw data before it is loaded into the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.operators.order_lines import parse_order_lines
from martwright.operators.validation import (
    failing_rows,
    build_table_checks,
    validation_report,
)
from martwright.sources.exports import Exports
from martwright.sources.folders import TableFolder
from martwright.sources.schemas import ORDER_LINES, ORDERS
from martwright.sources.scratch import materialise

ACCEPTED = "accepted_orders"
QUARANTINE = "quarantined_lines"
FAILING_ROWS = "failing_rows"
VALIDATION_REPORT = "validation_report"


def ingest_order_lines(lines: DataFrame, output: TableFolder) -> DataFrame:
    """Parse raw order lines once and overwrite the accepted orders and quarantine tables.

    Returns one row per line, with its parsed order columns or its rejection reason.
    """
    parsed = materialise(parse_order_lines(lines))
    is_valid = col("reject_reason").isNull()
    output.write_all(
        {
            ACCEPTED: parsed.filter(is_valid).select(*ORDERS, "file_name", "line_no"),
            QUARANTINE: parsed.filter(~is_valid).select(*ORDER_LINES, "reject_reason"),
        }
    )
    return parsed.drop("line_text")


def validate_exports(exports: Exports, output: TableFolder) -> DataFrame:
    """Validate the raw tables, write the failing rows and the report, and return the report.

    Raises on a missing table or column, or a type mismatch. Invalid rows are only counted and copied.
    """
    tables = exports.warehouse_inputs()
    checks = build_table_checks(tables)
    violations = output.store(FAILING_ROWS, failing_rows(tables, checks))
    return output.store(
        VALIDATION_REPORT, validation_report(tables, checks, violations)
    )
