"""The NumPy steps that run inside tasks, on one block of a series or on one Gram matrix."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridcast.forecasting.spec import Estimator
from gridcast.functions.seasons import SEASON_DECIMALS


def week_and_day(day_numbers: np.ndarray) -> np.ndarray:
    """ISO week and day of month, as two columns, of days counted from 1970."""
    days = day_numbers.astype("datetime64[D]")
    # An ISO week belongs to the year of its Thursday, and 1970 began on one.
    thursdays = days + 3 - (day_numbers + 3) % 7
    weeks = (thursdays - thursdays.astype("datetime64[Y]")).astype(np.int64) // 7
    return (
        np.column_stack([weeks, (days - days.astype("datetime64[M]")).astype(np.int64)])
        + 1
    )


def calendar_features(
    hours: np.ndarray, first_hour: int, periods: tuple[int, int]
) -> np.ndarray:
    """The trend since ``first_hour``, then sine and cosine of the week, then of the day."""
    days, day_of_hour = np.unique(hours // 24, return_inverse=True)
    week, day = (2 * np.pi * week_and_day(days) / periods).T
    seasons = np.round(
        [np.sin(week), np.cos(week), np.sin(day), np.cos(day)], SEASON_DECIMALS
    )
    return np.column_stack([hours - first_hour + 1, *seasons[:, day_of_hour]])


def build_lag_matrix(values: np.ndarray, n_lags: int) -> np.ndarray:
    """A view with one row per value after the first ``n_lags``: the value, then lags 1 to n."""
    return sliding_window_view(values, n_lags + 1)[:, ::-1]


@dataclass(frozen=True)
class Moments:
    """All that a linear fit needs of some rows. Column 0 is the target, the rest are features."""

    count: int
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> "Moments":
        """Summarise rows. Products are taken about the mean, where they lose no precision."""
        low, high = rows.min(axis=0), rows.max(axis=0)
        mean = np.where(low == high, low, rows.mean(axis=0))
        centred = rows - mean
        return cls(len(rows), mean, low, high, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        """The moments of both sets of rows (Chan, Golub and LeVeque, 1979)."""
        count = self.count + other.count
        shift = other.mean - self.mean
        between = np.outer(shift, shift) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + shift * (other.count / count),
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
            self.scatter + other.scatter + between,
        )

    def pack(self) -> np.ndarray:
        """One flat array to shuffle, with only the upper half of the symmetric matrix."""
        upper = self.scatter[np.triu_indices(len(self.mean))]
        return np.concatenate([[self.count], self.mean, self.low, self.high, upper])

    @classmethod
    def unpack(cls, packed: np.ndarray, width: int) -> "Moments":
        """The inverse of :meth:`pack` for rows of ``width`` columns."""
        count, mean, low, high, upper = np.split(packed, 1 + width * np.arange(4))
        scatter = np.zeros((width, width))
        scatter[np.triu_indices(width)] = upper
        return cls(int(count[0]), mean, low, high, scatter + np.triu(scatter, 1).T)


def compute_block_moments(
    values: np.ndarray, calendar: np.ndarray, n_lags: int
) -> Moments:
    """The moments of the values after the first ``n_lags``, whose ``calendar`` rows are given."""
    target, *lags = build_lag_matrix(values, n_lags).T
    # Built column by column, so that the reductions run over contiguous memory.
    return Moments.of(np.array([target, *calendar[: len(target)].T, *lags]).T)


def min_max_scale_factors(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The factors of min-max scaling; a constant feature gets 0."""
    spread = np.asarray(high) - np.asarray(low)
    return np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)


def fit(
    moments: Moments,
    l1: float,
    l2: float,
    steps_per_feature: int = Estimator.steps_per_feature,
) -> tuple[float, np.ndarray, float, float]:
    """Minimise ``mse/2 + l1*|b| + l2*b²/2`` on min-max scaled features.

    Returns the intercept, the coefficients, the objective, and the duality gap: a proven bound on
    how far that objective is above the minimum.
    """
    scale = min_max_scale_factors(moments.low[1:], moments.high[1:])
    covariance = moments.scatter / moments.count
    gram = covariance[1:, 1:] * np.outer(scale, scale) + l2 * np.eye(len(scale))
    cross = covariance[0, 1:] * scale
    max_steps = steps_per_feature * len(cross)
    beta = (
        _solve_lasso_active_set(gram, cross, l1, max_steps)
        if l1
        else np.linalg.solve(gram, cross)
    )

    pull = cross - gram @ beta
    squares = max(covariance[0, 0] - beta @ (cross + pull), 0.0)
    penalty = l1 * np.abs(beta).sum()
    if l1:
        shrink = l1 / max(np.abs(pull).max(), l1)
        gap = squares * (1 - shrink) ** 2 / 2 + penalty - shrink * (beta @ pull)
    else:
        gap = (pull @ pull) / (2 * l2)
    intercept = moments.mean[0] - beta @ ((moments.mean - moments.low)[1:] * scale)
    return float(intercept), beta, float(squares / 2 + penalty), max(float(gap), 0.0)


def _solve_lasso_active_set(
    gram: np.ndarray, cross: np.ndarray, l1: float, max_steps: int
) -> np.ndarray:
    """The active-set method for the lasso (Osborne, Presnell and Turlach, 2000).

    Hourly lags are so correlated that coordinate descent needs many thousands of sweeps. This
    solves exactly for one sign pattern, dropping a feature when it reaches zero and adding the
    one that pulls hardest, and ends after about as many steps as there are features.
    """
    beta = np.zeros_like(cross)
    signs = np.zeros_like(cross)
    tolerance = 1e-9 * l1 + 1e-14 * np.abs(cross).max()
    # The damping only steadies steps through collinear features; later steps correct for it.
    damped = gram + np.diag(1e-13 * gram.diagonal())
    is_settled = True
    for _ in range(max_steps):
        pull = cross - gram @ beta
        if is_settled:
            excess = np.where(signs == 0, np.abs(pull) - l1, np.abs(pull - l1 * signs))
            hardest = excess.argmax()
            if excess[hardest] <= tolerance:
                break
            signs[hardest] = signs[hardest] or np.sign(pull[hardest])
        active = np.flatnonzero(signs)
        step = np.linalg.solve(
            damped[np.ix_(active, active)], (pull - l1 * signs)[active]
        )
        shrinking = step * signs[active] < 0
        room = np.divide(
            -beta[active], step, out=np.full_like(step, np.inf), where=shrinking
        )
        is_settled = room.min(initial=np.inf) > 1
        beta[active] += step * room.min(initial=1.0)
        if not is_settled:
            dropped = active[room.argmin()]
            beta[dropped] = signs[dropped] = 0.0
    return beta
