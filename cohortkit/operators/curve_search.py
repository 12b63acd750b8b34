"""NumPy kernel for curve fitting, run on executors over batches of series.

For a fixed rate `b`, the optimal asymptote `a` has a closed form (variable projection: Golub and
Pereyra, 1973). This reduces the fit to a one-dimensional search over a logarithmic grid of rates,
which is then iteratively refined around its best points.
"""

import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZOOM_FACTOR = 5
ZOOM_OFFSETS = tuple(offset for offset in range(1 - ZOOM_FACTOR, ZOOM_FACTOR) if offset)
MAX_ZOOMS = 11
MIN_RATE = 1e-10
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class SearchSpace:
    """Bounds on `a` and `b`, and the number of candidates to evaluate per series.

    With `valleys=2`, the second-best local minimum is also refined, in addition to the `trials`
    budget, in case the coarse grid ranked the two minima incorrectly.
    """

    a_range: tuple[float, float]
    b_range: tuple[float, float]
    trials: int = 300
    valleys: int = 1

    def __post_init__(self):
        (a_low, a_high), (b_low, b_high) = self.a_range, self.b_range
        if a_low > a_high or not 0 <= b_low <= b_high or b_high < MIN_RATE:
            raise ValueError(
                f"Unusable ranges: a in {self.a_range}, b in {self.b_range}"
            )
        if self.trials < 2:
            raise ValueError(f"A search needs at least two trials, got {self.trials}")

    @property
    def rate_range(self) -> tuple[float, float]:
        return max(self.b_range[0], MIN_RATE), self.b_range[1]

    @property
    def zooms(self) -> int:
        """Number of refinement rounds. They use up to half the trials; the grid uses the rest."""
        return min(MAX_ZOOMS, self.trials // 2 // len(ZOOM_OFFSETS))

    @property
    def grid(self) -> np.ndarray:
        """Positions from 0 (the lowest rate) to 1 (the highest) on a logarithmic scale."""
        return np.linspace(0.0, 1.0, self.trials - self.zooms * len(ZOOM_OFFSETS))

    @property
    def zoom_steps(self) -> list[float]:
        return [
            float(self.grid[1]) / ZOOM_FACTOR ** (zoom + 1)
            for zoom in range(self.zooms)
        ]

    def rate_at(self, position: np.ndarray | float) -> np.ndarray | float:
        min_rate, max_rate = self.rate_range
        return min_rate ** (1 - position) * max_rate**position


class SeriesBatch:
    """Non-empty series concatenated into flat arrays for vectorized evaluation."""

    def __init__(self, lengths: np.ndarray, weeks: np.ndarray, spend: np.ndarray):
        self.lengths = lengths
        self.weeks = weeks.astype(float)
        self.spend = spend
        self._starts = np.cumsum(lengths) - lengths

    def subset(self, series_mask: np.ndarray) -> "SeriesBatch":
        point_mask = np.repeat(series_mask, self.lengths)
        return SeriesBatch(
            self.lengths[series_mask], self.weeks[point_mask], self.spend[point_mask]
        )

    def without_week_zero(self) -> "SeriesBatch":
        """Zero out week 0, whose residual is the same for every curve and would mask the rest."""
        return SeriesBatch(
            self.lengths, self.weeks, np.where(self.weeks > 0, self.spend, 0.0)
        )

    def evaluate(self, space: SearchSpace, position) -> tuple[np.ndarray, np.ndarray]:
        """Return each series' optimal asymptote and MSE at a scalar or per-series position."""
        rate = space.rate_at(position)
        basis = -np.expm1(
            -self.weeks * (np.repeat(rate, self.lengths) if np.ndim(rate) else rate)
        )
        norm_sq = np.add.reduceat(basis * basis, self._starts)
        dot_product = np.add.reduceat(basis * self.spend, self._starts)
        asymptote = np.clip(
            dot_product / np.where(norm_sq > 0, norm_sq, 1.0), *space.a_range
        )
        residual = np.repeat(asymptote, self.lengths) * basis - self.spend
        return (
            asymptote,
            np.add.reduceat(residual * residual, self._starts) / self.lengths,
        )


def _refine_minimum(
    batch: SeriesBatch, space: SearchSpace, position: np.ndarray, error: np.ndarray
):
    for step in space.zoom_steps:
        centre = position
        for offset in ZOOM_OFFSETS:
            candidate = np.clip(centre + offset * step, 0.0, 1.0)
            candidate_error = batch.evaluate(space, candidate)[1]
            position = np.where(candidate_error < error, candidate, position)
            error = np.minimum(error, candidate_error)
    return position, error


def _find_best_positions(batch: SeriesBatch, space: SearchSpace) -> np.ndarray:
    grid = space.grid
    errors = np.array([batch.evaluate(space, position)[1] for position in grid])
    padded = np.pad(errors, ((1, 1), (0, 0)), constant_values=np.inf)
    local_minima = np.where(
        (errors <= padded[:-2]) & (errors < padded[2:]), errors, np.inf
    )

    series_idx = np.arange(len(batch.lengths))
    best_position = np.zeros(len(series_idx))
    best_error = np.full(len(series_idx), np.inf)
    for grid_idx in np.argsort(local_minima, axis=0, kind="stable")[: space.valleys]:
        position, error = grid[grid_idx], local_minima[grid_idx, series_idx]
        has_minimum = np.isfinite(error)
        position[has_minimum], error[has_minimum] = _refine_minimum(
            batch.subset(has_minimum), space, position[has_minimum], error[has_minimum]
        )
        best_position = np.where(error < best_error, position, best_position)
        best_error = np.minimum(error, best_error)

    # Prefer a bound when its error matches the best error to within rounding tolerance.
    for bound_idx in (-1, 0):
        best_position = np.where(
            errors[bound_idx] <= best_error * (1 + _ROUNDING_TOLERANCE),
            grid[bound_idx],
            best_position,
        )
    return best_position


def find_best_curves(batch: SeriesBatch, space: SearchSpace) -> tuple[np.ndarray, ...]:
    """Return the best `a` and `b` found for each series, and their mean squared error."""
    best_position = _find_best_positions(batch.without_week_zero(), space)
    asymptote, error = batch.evaluate(space, best_position)
    return asymptote, np.clip(space.rate_at(best_position), *space.rate_range), error
