"""Plain Python helpers for monthly time series, used as a reference in forecast tests."""

from collections import defaultdict
from datetime import date

import numpy as np

from tests.support import fetch_sql_rows


def load_series(data_dir, sql):
    """Run the SQL query and return the months and values of each series."""
    series = defaultdict(lambda: ([], []))
    for row in fetch_sql_rows(data_dir, f"{sql} ORDER BY ds"):
        months, values = series[row["series"]]
        months.append(row["ds"])
        values.append(row["actual"])
    return dict(series)


def add_months(month_start, num_months):
    year, month = divmod(month_start.year * 12 + month_start.month - 1 + num_months, 12)
    return date(year, month + 1, 1)


def fit_least_squares(months, values):
    """Return the trend and monthly seasonality for all `months`.

    Uses the minimum-norm least-squares fit to `values`, which align with the start of `months`.
    """
    indicators = np.eye(12)[[day.month - 1 for day in months]]
    design = np.column_stack([np.arange(len(months)), indicators])
    x_train = design[: len(values)]
    y = np.array(values)
    weights = np.linalg.lstsq(
        x_train - x_train.mean(axis=0), y - y.mean(), rcond=1e-10
    )[0]
    intercept = y.mean() - x_train.mean(axis=0) @ weights
    return intercept + design[:, 0] * weights[0], design[:, 1:] @ weights[1:]


def mape(actual, predicted):
    actual = np.array(actual)
    predicted = np.array(predicted)
    predicted = np.where(np.abs(predicted) <= 1e-6, 0, predicted)
    return float(
        np.mean(np.abs(actual - predicted) / np.maximum(np.abs(actual), 2.0**-52)) * 100
    )
