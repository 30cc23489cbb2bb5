"""Precompute monthly buyer sketches and estimate customer reach from the sketches alone."""

from pyspark.sql import DataFrame

from martwright.operators.reach import estimate_customer_reach, build_monthly_sketches
from martwright.sources.folders import TableFolder

SKETCHES = "buyer_sketches"

_SKETCH_COLUMNS = {
    "customer_state": "string",
    "order_month": "string",
    "order_count": "bigint",
    "buyers": "binary",
}


def write_buyer_sketches(fact: DataFrame, sketch_folder: TableFolder) -> None:
    """Overwrite the stored buyer sketches, one per state and month."""
    sketch_folder.write(SKETCHES, build_monthly_sketches(fact))


def read_customer_reach(sketch_folder: TableFolder) -> DataFrame:
    """Estimate distinct buyers per state by month, quarter and year without scanning orders."""
    return estimate_customer_reach(sketch_folder.read(SKETCHES, _SKETCH_COLUMNS))
