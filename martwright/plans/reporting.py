"""Job reporting helpers: small summaries logged at INFO level."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from martwright.functions.numeric import ColumnOrName, total
from martwright.operators.frames import create_small_dataframe, union_all
from martwright.sources.folders import DatasetFolder
from martwright.sources.schemas import to_ddl

log = logging.getLogger("martwright")


def log_summary(title: str, summary: DataFrame) -> DataFrame:
    """Collect and log a small, fixed-size summary.

    Returns a DataFrame built from the collected rows to avoid recomputation.
    """
    rows = summary.collect()
    for row in rows:
        formatted_row = ", ".join(
            f"{name}={value}" for name, value in row.asDict().items()
        )
        log.info("%s: %s", title, formatted_row)
    return create_small_dataframe(
        summary.sparkSession, rows, to_ddl(dict(summary.dtypes))
    )


def row_counts(folder: DatasetFolder, names: list[str]) -> dict[str, int]:
    """Return the row count of each stored dataset."""
    if not names:
        return {}
    tagged = union_all(
        df.select(lit(name).alias("dataset"))
        for name, df in folder.read_all(names).items()
    )
    return dict.fromkeys(names, 0) | dict(tagged.groupBy("dataset").count().collect())


def compute_control_totals(
    folder: DatasetFolder, control_columns: Mapping[str, ColumnOrName | None]
) -> DataFrame:
    """Return each stored dataset's row count and the sum of its control column, if any."""

    def aggregate_dataset(name: str, df: DataFrame) -> DataFrame:
        control_total = (
            lit(None) if control_columns[name] is None else total(control_columns[name])
        )
        return df.agg(
            lit(name).alias("dataset"),
            count("*").alias("row_count"),
            control_total.cast("double").alias("control_total"),
        )

    return union_all(
        aggregate_dataset(*dataset)
        for dataset in folder.read_all(control_columns).items()
    )
