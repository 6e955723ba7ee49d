"""Model specification: estimators, features and train/test splits."""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

ESTIMATORS = ("lasso", "ridge", "elasticnet")
CALENDAR_FEATURES = ("trend", "week_sin", "week_cos", "day_sin", "day_cos")
DEFAULT_LAGS = 72
DEFAULT_TEST_SHARE = 0.2
MIN_TRAINING_HOURS = 2


def feature_names(n_lags: int) -> list[str]:
    """Return a model's feature names in coefficient order."""
    return [*CALENDAR_FEATURES, *(f"lag_{lag}" for lag in range(1, n_lags + 1))]


@dataclass(frozen=True)
class Estimator:
    """A regularized linear model with an unpenalized intercept.

    Let E be the sum of squared errors over n hours, A the L1 norm of the coefficients and S their
    squared L2 norm. ``lasso`` minimizes ``E/2n + alpha*A``, ``ridge`` minimizes ``E + alpha*S`` and
    ``elasticnet`` minimizes ``E/2n + alpha*l1_ratio*A + alpha*(1 - l1_ratio)*S/2``.

    The solver runs at most ``steps_per_feature`` iterations per feature and usually needs one or
    two. A fit that stops before converging gets the status ``inexact``.
    """

    name: str = "lasso"
    alpha: float = 1.0
    l1_ratio: float = 0.5
    steps_per_feature: int = 50

    def __post_init__(self):
        if self.name not in ESTIMATORS:
            raise ValueError(
                f"Unknown estimator {self.name!r}; choose from {ESTIMATORS}"
            )
        if not (self.alpha > 0 and 0 <= self.l1_ratio <= 1):
            raise ValueError(
                "alpha must be positive and l1_ratio must lie between 0 and 1"
            )

    def weights(self, n: int) -> tuple[float, float, float]:
        """Return ``(l1, l2, scale)`` for the objective ``scale * (E/2n + l1*A + l2*S/2)``."""
        if self.name == "ridge":
            return 0.0, self.alpha / n, 2.0 * n
        l1_ratio = 1.0 if self.name == "lasso" else self.l1_ratio
        return self.alpha * l1_ratio, self.alpha * (1 - l1_ratio), 1.0


class Fold(NamedTuple):
    """Zero-based split indices: train on ``[0, train_end)``, test on ``[train_end, test_end)``."""

    number: int
    train_end: int
    test_end: int


# Maps (series length, number of lags) to a list of folds.
Split = Callable[[int, int], list[Fold]]


def _floor_fraction(count: int, share: float) -> int:
    return int(count * Fraction(share).limit_denominator())


def holdout(test_share: float = DEFAULT_TEST_SHARE) -> Split:
    """Hold out the last ``floor(test_share * n)`` hours. A share of 0 trains on all hours."""
    if not 0 <= test_share < 1:
        raise ValueError(f"test_share must be at least 0 and below 1, not {test_share}")
    return lambda n, n_lags: [Fold(1, n - _floor_fraction(n, test_share), n)]


def holdout_then_next_hour(test_share: float = DEFAULT_TEST_SHARE) -> Split:
    """Extend :func:`holdout` with a second fold that trains on all hours and scores the next."""
    holdout_split = holdout(test_share)
    return lambda n, n_lags: [*holdout_split(n, n_lags), Fold(2, n, n + 1)]


def validation_split(
    share: float = 0.2, test_share: float = DEFAULT_TEST_SHARE
) -> Split:
    """Validate on the last ``share`` of the training period, excluding the holdout period."""

    def split(n: int, n_lags: int) -> list[Fold]:
        end = n - _floor_fraction(n, test_share)
        n_validation = _floor_fraction(end - n_lags, share)
        return [Fold(1, end - n_validation, end)] if n_validation > 0 else []

    return split


def rolling_origin(n_folds: int = 4, test_share: float = DEFAULT_TEST_SHARE) -> Split:
    """Split the holdout period evenly into ``n_folds`` folds with an expanding training window."""

    def split(n: int, n_lags: int) -> list[Fold]:
        n_test = _floor_fraction(n, test_share)
        if n - n_test - n_lags < MIN_TRAINING_HOURS:
            return []
        cutoffs = [n - (n_folds - k) * n_test // n_folds for k in range(n_folds + 1)]
        return [
            Fold(k + 1, cutoffs[k], cutoffs[k + 1])
            for k in range(n_folds)
            if cutoffs[k] < cutoffs[k + 1]
        ]

    return split
