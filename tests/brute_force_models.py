"""Reference forecasting models that use full feature matrices and an independent solver."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from math import cos, pi, sin

import numpy as np

from gridcast.queries.processing_sql import CLEAN_LOAD, UNPIVOT_SERIES

LAGS = 72


class HourlySeries:
    """A gap-free hourly time series and its feature matrix."""

    def __init__(self, start: datetime, values, lags: int = LAGS):
        self.start = start
        self.values = np.array(values, dtype=float)
        self.n = len(values)
        self.lags, self.n_test = lags, self.n // 5
        self.weeks = max(self.time(i).isocalendar().week for i in range(self.n))
        self.days = max(self.time(i).day for i in range(self.n))
        self.matrix = np.array(
            [self.features(i, self.values) for i in range(lags, self.n)]
        )

    def time(self, position: int) -> datetime:
        return self.start + timedelta(hours=position)

    def features(self, position: int, values) -> list[float]:
        week = 2 * pi * self.time(position).isocalendar().week / self.weeks
        day = 2 * pi * self.time(position).day / self.days
        seasonal_terms = [
            round(value, 12) for value in (sin(week), cos(week), sin(day), cos(day))
        ]
        return [
            position + 1,
            *seasonal_terms,
            *values[position - self.lags : position][::-1],
        ]

    def fit(self, end: int, l1: float = 1.0, l2: float = 0.0) -> "Model":
        """Minimise ``mse/2 + l1*|b| + l2*b²/2`` over hours before ``end`` that have all lags."""
        features = self.matrix[: end - self.lags]
        model = Model(self, end, l1, l2, features.min(axis=0), features.max(axis=0))
        x = model.scaled(features)
        y = self.values[self.lags : end]
        model.coefficients = _solve_admm(x - x.mean(axis=0), y - y.mean(), l1, l2)
        model.intercept = y.mean() - x.mean(axis=0) @ model.coefficients
        return model


def _solve_admm(x: np.ndarray, y: np.ndarray, l1: float, l2: float) -> np.ndarray:
    """Run the alternating direction method of multipliers (ADMM) until convergence."""
    rho = 0.003
    inverse = np.linalg.inv(x.T @ x / len(y) + (l2 + rho) * np.eye(x.shape[1]))
    xty = x.T @ y / len(y)
    sparse = dual = np.zeros_like(xty)
    for _ in range(200_000):
        dense = inverse @ (xty + rho * (sparse - dual))
        shifted, previous = dense + dual, sparse
        sparse = np.sign(shifted) * np.maximum(np.abs(shifted) - l1 / rho, 0)
        dual = shifted - sparse
        if max(np.abs(dense - sparse).max(), np.abs(previous - sparse).max()) < 1e-9:
            return sparse
    raise AssertionError("The brute-force solver did not settle")


@dataclass
class Model:
    series: HourlySeries
    end: int
    l1: float
    l2: float
    low: np.ndarray
    high: np.ndarray
    intercept: float = 0.0
    coefficients: np.ndarray | None = None

    @property
    def n_train(self) -> int:
        return self.end - self.series.lags

    def scaled(self, features) -> np.ndarray:
        return (features - self.low) / np.where(
            self.high > self.low, self.high - self.low, np.inf
        )

    def predict(self, start: int, stop: int) -> np.ndarray:
        features = self.series.matrix[
            start - self.series.lags : stop - self.series.lags
        ]
        return self.intercept + self.scaled(features) @ self.coefficients

    def rmse(self, start: int, stop: int) -> float:
        errors = self.predict(start, stop) - self.series.values[start:stop]
        return float(np.sqrt(np.mean(errors**2)))

    @property
    def objective(self) -> float:
        beta = np.asarray(self.coefficients)
        penalty = self.l1 * np.abs(beta).sum() + self.l2 * (beta @ beta) / 2
        return float(self.rmse(self.series.lags, self.end) ** 2 / 2 + penalty)

    @property
    def n_independent_features(self) -> int:
        """Rank of the active features, since collinear ones can split a weight arbitrarily."""
        active = self.scaled(self.series.matrix[: self.n_train])[
            :, self.coefficients != 0
        ]
        return (
            int(np.linalg.matrix_rank(active - active.mean(axis=0)))
            if active.size
            else 0
        )

    def forecast(self, n_steps: int) -> list[float]:
        values = list(self.series.values)
        for position in range(self.end, self.end + n_steps):
            features = np.array(self.series.features(position, values))
            values.append(
                float(self.intercept + self.scaled(features) @ self.coefficients)
            )
        return values[self.end :]
