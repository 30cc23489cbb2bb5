"""NumPy routines that fit the changepoint model on Spark executors.

The model follows Taylor and Letham, "Forecasting at Scale" (2018):

    y = trend(t) * (1 + season(t) + holidays(t)) + noise

The trend is piecewise linear, with a Laplace prior on its slope changes. Arrays have one row per
series, so series of equal length are solved independently in one vectorised call. Months are
encoded as year * 12 + month - 1. This module is pickled by value for the executors and must not
import anything else from the library.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

CHANGEPOINT_SCALE = 0.15
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
HARMONICS = 11

# Prior standard deviations, for values scaled to at most 1. The noise prior acts as one extra
# residual, so that a series with a perfect fit still gets a prediction interval.
_TREND_PRIOR_SCALE = 5.0
_SEASONALITY_PRIOR_SCALE = 1.0
_HOLIDAY_PRIOR_SCALE = 0.1
_NOISE_PRIOR_SCALE = 0.1

_SOLVER_ITERATIONS = 40
_SOLVER_BATCH_SIZE = 2048
_MIN_VARIANCE = 1e-8
_Z_80_PERCENT = 1.2815515655446004


class FitResult(NamedTuple):
    """The components of a fitted model, evaluated at the requested months."""

    trend: np.ndarray
    factor: np.ndarray
    half_width: np.ndarray


def fit(
    months: np.ndarray,
    values: np.ndarray,
    holidays: list[list[int]],
    changepoint_scale: float = CHANGEPOINT_SCALE,
) -> FitResult:
    """Fit the model to `values` at each row's leading `months`, then evaluate it at all months.

    `holidays` lists, for each holiday, the months in which it falls on the first day. The
    prediction is `trend * factor`, and `half_width` is half the width of its 80% interval.
    """
    n = values.shape[1]
    scale = np.abs(values).max(axis=1, keepdims=True)
    y = values / np.where(scale > 0, scale, 1)
    t = (months - months[:, :1]) / (months[:, n - 1 : n] - months[:, :1])
    trend_features = build_trend_features(t, _select_changepoints(n))
    calendar_features = build_calendar_features(months, holidays)

    calendar_precision = (
        np.repeat(
            [_SEASONALITY_PRIOR_SCALE, _HOLIDAY_PRIOR_SCALE], [HARMONICS, len(holidays)]
        )
        ** -2
    )
    trend_precision = np.full(
        (len(y), trend_features.shape[2]), _TREND_PRIOR_SCALE**-2.0
    )
    slope_changes = np.full_like(trend_precision[:, 2:], changepoint_scale)
    factor = np.ones_like(t)
    variance = np.maximum(y.var(axis=1, keepdims=True), _MIN_VARIANCE)

    # Alternating least squares: with the trend or the factor fixed, the other is a ridge regression.
    # Reweighting slope changes by their current magnitude turns the ridge penalty into a Laplace one.
    for _ in range(_SOLVER_ITERATIONS):
        trend_precision[:, 2:] = 1 / (
            changepoint_scale * np.maximum(slope_changes, 1e-9)
        )
        trend_fit = RidgeSolver(
            trend_features * factor[..., None], y, variance * trend_precision
        )
        trend = np.matvec(trend_features, trend_fit.weights)
        slope_changes = np.abs(trend_fit.weights[:, 2:])
        detrended = y - trend[:, :n]
        calendar_fit = RidgeSolver(
            calendar_features * trend[..., None],
            detrended,
            variance * calendar_precision,
        )
        factor = 1 + np.matvec(calendar_features, calendar_fit.weights)
        sse = ((y - (trend * factor)[:, :n]) ** 2).sum(axis=1, keepdims=True)
        variance = np.maximum(sse / n, _MIN_VARIANCE)

    # The interval covers observation noise (which grows with the level, as in any sum of orders),
    # parameter uncertainty, and future slope changes at their historical frequency and magnitude.
    leverage = trend_fit.leverage() + calendar_fit.leverage()
    dof = np.maximum(n - leverage[:, :n].sum(axis=1, keepdims=True), 1)
    mean_level = np.abs(trend[:, :n]).mean(axis=1, keepdims=True) + _MIN_VARIANCE
    residual_variance = (sse + _NOISE_PRIOR_SCALE**2) / dof
    noise_variance = (
        residual_variance * np.maximum(np.abs(trend) / mean_level, 1) + _MIN_VARIANCE
    )
    drift_variance = (
        (slope_changes**2).sum(axis=1, keepdims=True) * np.maximum(t - 1, 0) ** 3 / 3
    )
    prediction_std = np.sqrt(
        noise_variance * (1 + leverage) + drift_variance * factor**2
    )
    return FitResult(
        trend * scale,
        factor,
        _student_t_quantile(_Z_80_PERCENT, dof) * prediction_std * scale,
    )


def predict_batch(
    months: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    holidays: list[list[int]],
    changepoint_scale: float = CHANGEPOINT_SCALE,
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return predictions and interval half-widths for variable-length series, in input order."""
    batches = defaultdict(list)
    for index, (all_months, train_values) in enumerate(zip(months, values)):
        batches[len(all_months), len(train_values), index // _SOLVER_BATCH_SIZE].append(
            index
        )

    results = {}
    for indexes in batches.values():
        stacked = [
            np.stack([arrays[index] for index in indexes])
            for arrays in (months, values)
        ]
        model = fit(*stacked, holidays, changepoint_scale)
        results.update(zip(indexes, zip(model.trend * model.factor, model.half_width)))
    return [results[index] for index in range(len(results))]


def build_trend_features(t: np.ndarray, knots: list[int]) -> np.ndarray:
    """Build an intercept plus hinge features at index 0 and at each index in `knots`."""
    hinges = np.maximum(t[..., None] - t[..., None, [0, *knots]], 0)
    return np.concatenate([np.ones_like(t)[..., None], hinges], axis=-1)


class RidgeSolver:
    """Batched ridge regression of each series' `target` on the leading rows of its design matrix."""

    def __init__(self, design: np.ndarray, target: np.ndarray, penalty: np.ndarray):
        train_design = design[:, : target.shape[1]]
        self.design = design
        self.gram = train_design.mT @ train_design + penalty[..., None] * np.eye(
            design.shape[2]
        )
        self.weights = np.linalg.solve(self.gram, train_design.mT @ target[..., None])[
            ..., 0
        ]

    def leverage(self) -> np.ndarray:
        """Return the variance of the fit at each design row, relative to the noise variance."""
        return np.abs(
            (self.design * np.linalg.solve(self.gram, self.design.mT).mT).sum(axis=2)
        )


def _select_changepoints(n: int) -> list[int]:
    """Select evenly spaced changepoint indexes in the first `CHANGEPOINT_RANGE` of the history."""
    last_index = max(int(n * CHANGEPOINT_RANGE) - 1, 0)
    return (
        np.linspace(0, last_index, min(MAX_CHANGEPOINTS, last_index) + 1)
        .round()
        .astype(int)
        .tolist()[1:]
    )


def _student_t_quantile(z: float, dof: np.ndarray) -> np.ndarray:
    """Approximate Student's t quantile from the normal quantile `z` (Cornish-Fisher expansion)."""
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def build_calendar_features(
    months: np.ndarray, holidays: list[list[int]]
) -> np.ndarray:
    """Build the 11 yearly Fourier terms monthly data can resolve, then one indicator per holiday."""
    angles = (months % 12)[..., None] * np.arange(1, 7) * np.pi / 6
    indicators = [
        np.isin(months, holiday_months)[..., None] for holiday_months in holidays
    ]
    return np.concatenate(
        [np.cos(angles), np.sin(angles[..., :5]), *indicators], axis=2
    )
