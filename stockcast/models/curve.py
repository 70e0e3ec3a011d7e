"""Fitting one item's demand curve. This is the step that runs inside a task.

    demand = trend * (1 + yearly + weekly + weather)

The trend is piecewise linear and the cycles are sums of waves, after Taylor and Letham,
"Forecasting at Scale" (2018). With one factor held still the other is a ridge regression, so the
most probable fit is found by solving the two in turn. The Laplace prior that keeps most bends at
zero is met by reweighting their ridge penalties after each pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from stockcast.models.features import BEND_RANGE, CHANGEPOINT_TIMES, SEASONALITIES

TREND_PRIOR_SCALE = 5.0
MAX_ITERATIONS = 100

# The noise estimate starts from this many days' worth of the plain variance. Without it a
# series shorter than the list of terms would seem noiseless, and the priors would lose all hold.
PRIOR_DAYS = 2


@dataclass(frozen=True)
class CurveSpec:
    """The settings of a fit. Prior scales apply to demand divided by its largest value."""

    changepoint_prior_scale: float = 0.05
    seasonality_prior_scale: float = 10.0
    yearly: bool = True
    bend_on_sales_days: bool = False
    tolerance: float = 1e-4


@dataclass(frozen=True)
class Curve:
    """A fit's `terms`, which are all that a prediction needs, and its parts on the days given."""

    terms: dict
    trend: np.ndarray
    effects: dict[str, np.ndarray]

    @property
    def fitted(self) -> np.ndarray:
        """The modeled demand."""
        return self.trend * (1 + sum(self.effects.values()))


def _build_fourier_table(period: float, harmonics: int) -> np.ndarray:
    """A cycle's waves on each day until they repeat, which for the year is after four years."""
    n_days, _ = period.as_integer_ratio()
    angles = np.outer(np.arange(n_days), np.arange(1, harmonics + 1)) * (
        2 * np.pi / period
    )
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(n_days, -1)


_FOURIER_TABLES = {
    cycle: _build_fourier_table(*shape) for cycle, shape in SEASONALITIES.items()
}


def _fourier_terms(days: np.ndarray, cycle: str) -> np.ndarray:
    table = _FOURIER_TABLES[cycle]
    return table.take(days % len(table), axis=0)


def _select_changepoint_days(elapsed: np.ndarray, on_sales_days: bool) -> np.ndarray:
    marks = np.array(CHANGEPOINT_TIMES) * elapsed[-1]
    if not on_sales_days:
        return marks
    last_allowed = max(int(BEND_RANGE * len(elapsed)) - 1, 0)
    rows = np.unique(
        np.minimum(np.searchsorted(elapsed, marks, "right") - 1, last_allowed)
    )
    return elapsed[rows[rows > 0]].astype(float)


def _solve_ridge(
    terms: np.ndarray,
    held: np.ndarray,
    target: np.ndarray,
    penalties: np.ndarray | float,
) -> np.ndarray:
    """The penalised weights with which `held * (terms @ weights)` comes closest to `target`."""
    gram = (terms.T * (held * held)) @ terms
    gram.flat[:: len(gram) + 1] += penalties
    return np.linalg.solve(gram, (held * target) @ terms)


def _fit_alternating_least_squares(
    trend_terms: np.ndarray,
    effect_terms: np.ndarray,
    target: np.ndarray,
    spec: CurveSpec,
) -> tuple[np.ndarray, np.ndarray, int, bool]:
    """The weights of both sets of terms, the passes made, and whether the error settled."""
    plain_variance = max(target.var(), 1e-8)
    precision = np.full(trend_terms.shape[1], spec.changepoint_prior_scale**-2)
    precision[:2] = TREND_PRIOR_SCALE**-2
    factor = np.ones(len(target))
    noise = plain_variance
    error = np.inf
    for iteration in range(1, MAX_ITERATIONS + 1):
        slopes = _solve_ridge(trend_terms, factor, target, noise * precision)
        trend = trend_terms @ slopes
        penalty = noise / spec.seasonality_prior_scale**2
        weights = _solve_ridge(effect_terms, trend, target - trend, penalty)
        factor = 1 + effect_terms @ weights
        previous = error
        error = np.square(target - trend * factor).sum()
        if abs(previous - error) < spec.tolerance * error or error < 1e-18:
            return slopes, weights, iteration, True
        noise = (error + PRIOR_DAYS * plain_variance) / (len(target) + PRIOR_DAYS)
        precision[2:] = 1 / (
            spec.changepoint_prior_scale * np.maximum(np.abs(slopes[2:]), 1e-9)
        )
    return slopes, weights, MAX_ITERATIONS, False


def fit_curve(
    days: np.ndarray,
    demand: np.ndarray,
    spec: CurveSpec,
    weather: np.ndarray | None = None,
) -> Curve:
    """Fit two or more ascending `days` (since 1970), with one `weather` column per measure."""
    elapsed, span = days - days[0], days[-1] - days[0]
    bends = _select_changepoint_days(elapsed, spec.bend_on_sales_days)
    hinges = np.maximum(elapsed[:, None] - bends, 0)
    trend_terms = np.column_stack([np.ones(len(days)), elapsed / span, hinges / span])

    no_terms = np.empty((len(days), 0))
    standardised = no_terms
    centre = np.empty(0)
    spread = np.empty(0)
    if weather is not None:
        centre = weather.mean(axis=0)
        spread = np.where(
            np.ptp(weather, axis=0) > 0, weather.std(axis=0, ddof=1), np.inf
        )
        standardised = (weather - centre) / spread
    blocks = {
        "yearly": _fourier_terms(days, "yearly") if spec.yearly else no_terms,
        "weekly": _fourier_terms(days, "weekly"),
        "weather": standardised,
    }

    scale = np.abs(demand).max() or 1.0
    slopes, weights, iterations, converged = _fit_alternating_least_squares(
        trend_terms, np.hstack(list(blocks.values())), demand / scale, spec
    )
    slopes *= scale
    trend = trend_terms @ slopes
    borders = np.cumsum([block.shape[1] for block in blocks.values()])
    weights_of = dict(zip(blocks, np.split(weights, borders)))
    terms = {
        "first_date": int(days[0]),
        "last_date": int(days[-1]),
        "best_day": demand.max(),
        "last_level": trend[-1],
        "last_slope": slopes[1:].sum() / span,
        "bend_days": bends,
        "slope_changes": slopes[2:] / span,
        "yearly": weights_of["yearly"],
        "weekly": weights_of["weekly"],
        "weather_means": centre,
        "weather_effects": weights_of["weather"] / spread,
        "iterations": iterations,
        "converged": converged,
    }
    effects = {name: block @ weights_of[name] for name, block in blocks.items()}
    return Curve(terms, trend, effects)


def compute_changepoint_significance(
    days: np.ndarray, demand: np.ndarray, curve: Curve
) -> np.ndarray:
    """Each bend's change of slope over its standard error, were it the only bend."""
    elapsed = days - days[0]
    hinges = np.maximum(elapsed[:, None] - curve.terms["bend_days"], 0)
    rivals = np.column_stack(
        [np.ones(len(days)), elapsed / elapsed[-1], _fourier_terms(days, "yearly")]
    )
    own_part = hinges - rivals @ np.linalg.lstsq(rivals, hinges, rcond=None)[0]
    # Demand comes in whole units, so it scatters at least as much as rounding does.
    scatter = max(np.std(demand - curve.fitted), 12**-0.5)
    return (
        np.abs(curve.terms["slope_changes"])
        * np.linalg.norm(own_part, axis=0)
        / scatter
    )
