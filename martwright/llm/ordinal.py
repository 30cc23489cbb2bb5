"""McCullagh's cumulative-link model over sparse binary features.

All grades share one weight vector: P(grade >= k) = sigmoid(weights . x - thresholds[k - 1]). The
thresholds are increasing, so these tail probabilities never cross.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import bounded_slices, lengths_to_offsets

ROUNDS = 20

_NEW_FEATURES_PER_ROUND = 32
_SWEEPS_PER_ROUND = 4
_ENTRIES_PER_BATCH = 2**18
_RIDGE = 1e-3
_MAX_STEP = 1.0


@dataclass(frozen=True)
class OrdinalModel:
    """Weights indexed by feature id, and a threshold between each pair of adjacent grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: pa.ListArray) -> np.ndarray:
        """Return each row's tail probabilities: P(grade >= 1), P(grade >= 2), and so on."""
        row_indices = features.value_parent_indices().to_numpy()
        scores = np.bincount(
            row_indices, self.weights[features.flatten().to_numpy()], len(features)
        )
        return _sigmoid(scores[:, None] - self.thresholds)


def fit(
    features: pa.ListArray,
    grades: np.ndarray,
    levels: int,
    size: int,
    penalty: float,
    rounds: int = ROUNDS,
) -> OrdinalModel:
    """Maximise the likelihood of grades from 0 to `levels` - 1, over `size` possible features.

    The L1 `penalty` leaves most weights at exactly 0, so that the many rare words of a long text
    do not skew its score. Each round adds the features with the highest gain to the active set,
    then takes coordinate-wise Newton steps on the weights and thresholds. With no training rows,
    all grades are equally likely.
    """
    feature_ids = features.flatten().to_numpy()
    offsets = lengths_to_offsets(features.value_lengths().to_numpy())
    likelihood = _Likelihood(grades, levels)
    weights = np.zeros(size, np.float32)
    active_set: dict[int, np.ndarray] = {}
    for _ in range(rounds if len(grades) else 0):
        for feature in _select_new_features(
            likelihood, feature_ids, offsets, weights, penalty
        ):
            positions = np.flatnonzero(feature_ids == int(feature))
            active_set[feature] = np.searchsorted(offsets, positions, "right") - 1
        for _ in range(_SWEEPS_PER_ROUND):
            for feature, rows in active_set.items():
                weights[feature] += likelihood.step_weight(
                    rows, weights[feature], penalty
                )
            likelihood.step_thresholds()
        active_set = {
            feature: rows for feature, rows in active_set.items() if weights[feature]
        }
    return OrdinalModel(weights, likelihood.edges[1:-1])


def _select_new_features(
    likelihood: "_Likelihood",
    feature_ids: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Return the zero-weight features with the highest estimated gain from a Newton step."""
    row_gradients, row_curvatures = likelihood.at()
    gradient = _sum_by_feature(row_gradients, feature_ids, offsets, len(weights))
    candidates = np.flatnonzero(
        (np.abs(gradient, out=gradient) > penalty) & (weights == 0)
    )
    gradient = gradient[candidates]
    curvature = _sum_by_feature(row_curvatures, feature_ids, offsets, len(weights))[
        candidates
    ]
    gains = (gradient - penalty) ** 2 / (curvature + 1)
    return candidates[np.argsort(-gains, kind="stable")[:_NEW_FEATURES_PER_ROUND]]


def _sum_by_feature(
    row_values: np.ndarray, feature_ids: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """For each feature, sum `row_values` over the rows that contain it."""
    sums = np.zeros(size, np.float32)
    lengths = np.diff(offsets)
    for rows in bounded_slices(lengths, _ENTRIES_PER_BATCH):
        values = np.repeat(row_values[rows].astype(np.float32), lengths[rows])
        np.add.at(sums, feature_ids[offsets[rows.start] : offsets[rows.stop]], values)
    return sums


class _Likelihood:
    """Optimiser state: the training rows' scores, and the thresholds padded with -inf and +inf."""

    def __init__(self, grades: np.ndarray, levels: int):
        tail_counts = np.cumsum((np.bincount(grades, minlength=levels) + 0.5)[::-1])[
            ::-1
        ]
        self.edges = np.concatenate(
            [[-np.inf], np.log(tail_counts[0] / tail_counts[1:] - 1), [np.inf]]
        )
        self._grades = grades
        self._scores = np.zeros(len(grades))

    def at(
        self, rows: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the log likelihood's gradient and negated second derivative per row score."""
        p_at_least, p_above = self._tails(rows)
        return 1 - p_at_least - p_above, p_at_least * (1 - p_at_least) + p_above * (
            1 - p_above
        )

    def step_weight(self, rows: np.ndarray, weight: float, penalty: float) -> float:
        """Add one weight's clipped proximal Newton step to the scores of `rows`, and return it."""
        gradient, curvature = (values.sum() for values in self.at(rows))
        linear_term = weight * curvature + gradient
        optimum = (linear_term - min(max(linear_term, -penalty), penalty)) / (
            curvature + _RIDGE
        )
        step = min(max(optimum - weight, -_MAX_STEP), _MAX_STEP)
        self._scores[rows] += step
        return step

    def step_thresholds(self) -> None:
        """Update each threshold by less than half the gap to a neighbour, to keep them ordered."""
        lower_idx = self._grades
        upper_idx = self._grades + 1
        n_edges = len(self.edges)
        p_at_least, p_above = self._tails(slice(None))
        gaps = np.diff(self.edges)
        gap_gradient = 1 / np.expm1(gaps)[lower_idx]
        gap_curvature = gap_gradient * (1 + gap_gradient)
        gradient = np.bincount(lower_idx, p_at_least - 1 - gap_gradient, n_edges)
        gradient += np.bincount(upper_idx, p_above + gap_gradient, n_edges)
        curvature = np.bincount(
            lower_idx, p_at_least * (1 - p_at_least) + gap_curvature, n_edges
        )
        curvature += np.bincount(
            upper_idx, p_above * (1 - p_above) + gap_curvature, n_edges
        )
        limits = np.minimum(gaps / 3, _MAX_STEP)
        self.edges[1:-1] += np.clip(
            (gradient / (curvature + _RIDGE))[1:-1], -limits[:-1], limits[1:]
        )

    def _tails(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        scores = self._scores[rows]
        grades = self._grades[rows]
        return _sigmoid(scores - self.edges[grades]), _sigmoid(
            scores - self.edges[grades + 1]
        )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
