"""Catalog of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.queries import (
    churn,
    customers,
    forecasts,
    profitability,
    revenue,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in (
            revenue,
            profitability,
            customers,
            forecasts,
            churn,
            warehouse,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
