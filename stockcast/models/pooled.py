"""Pooled regression across all shops and items, for items with too little history to fit alone.

The timeline is split into periods the length of the forecast window, ending at the cutoff.
Features use only the item's demand from earlier periods, so training rows have the same horizon
as real forecasts and post-cutoff sales cannot leak into predictions. All features are expressed
in demand units, so high- and low-volume items can share coefficients.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from stockcast.functions.dates import SATURDAY
from stockcast.functions.numbers import clip_to_non_negative
from stockcast.keys import ITEM_DAY_KEYS
from stockcast.models.per_item import (
    ItemSeries,
    epoch_day,
    map_items,
    explode_daily_arrays,
)
from stockcast.operators.modeling import REGRESSORS

# Shrinkage strengths: an item-level estimate gets 50% weight with this many days of data.
LEVEL_DAYS, WEEKDAY_DAYS, WEATHER_DAYS = 5, 10, 60

# Lookback, in periods, for an item's current demand level and mean weather.
RECENT_PERIODS = 3

RIDGE_PENALTY = 1.0

# Downweight training days whose demand or a feature exceeds this multiple of the item's median.
# Otherwise a single outlier in one item would distort the coefficients shared by all items.
FULL_WEIGHT_THRESHOLD = 5

# `own_` terms are estimated from the item's history; their unprefixed counterparts are pooled.
FEATURES = [
    *("intercept", "level", "last_period", "all_time", "own_weekday", "weekend"),
    *(f"{prefix}{regressor}" for regressor in REGRESSORS for prefix in ("own_", "")),
]


def _safe_divide(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return totals / np.where(counts > 0, counts, np.nan)


def _build_features(item: ItemSeries, period: np.ndarray) -> dict[str, np.ndarray]:
    """Compute `FEATURES` for each day of an item. First-period values are invalid (no history)."""
    period_start = {
        lag: np.searchsorted(period, period - lag) for lag in (0, 1, RECENT_PERIODS)
    }

    def lagged_sum(values: np.ndarray, n_periods: int | None = None) -> np.ndarray:
        prefix_sums = np.concatenate([np.zeros_like(values[:1]), values]).cumsum(axis=0)
        return prefix_sums[period_start[0]] - (
            prefix_sums[period_start[n_periods]] if n_periods else 0
        )

    def estimate_level(n_periods: int, prior: np.ndarray) -> np.ndarray:
        n_days = period_start[0] - period_start[n_periods]
        return (lagged_sum(item.demand, n_periods) + LEVEL_DAYS * prior) / (
            n_days + LEVEL_DAYS
        )

    expanding_mean = _safe_divide(lagged_sum(item.demand), period_start[0])
    level = estimate_level(RECENT_PERIODS, prior=expanding_mean)
    weekday_mask = item.weekdays[:, None] == np.arange(7)
    n_same_weekday = lagged_sum(weekday_mask)[weekday_mask]
    weekday_mean = _safe_divide(
        lagged_sum(weekday_mask * item.demand[:, None])[weekday_mask], n_same_weekday
    )
    naive = np.where(n_same_weekday > 0, weekday_mean, expanding_mean)
    weekday_weight = n_same_weekday / (n_same_weekday + WEEKDAY_DAYS)
    features = {
        "intercept": np.ones(len(item)),
        "level": level,
        "last_period": estimate_level(1, prior=level),
        "all_time": expanding_mean,
        "own_weekday": level
        * weekday_weight
        * (naive - expanding_mean)
        / np.maximum(expanding_mean, 1),
        "weekend": level * (1 - weekday_weight) * ((item.weekdays >= SATURDAY) - 2 / 7),
    }
    for regressor, values in zip(REGRESSORS, item.weather.T):
        is_valid = ~np.isnan(values)
        x = np.where(is_valid, values, 0)
        y = is_valid * item.demand
        n_valid = lagged_sum(is_valid)
        mean_x, mean_y, mean_xy, mean_xx = _safe_divide(
            lagged_sum(np.c_[x, y, x * y, x * x]).T, n_valid
        )
        slope = (mean_xy - mean_x * mean_y) / (mean_xx - mean_x**2 + 1)
        anomaly = values - _safe_divide(
            lagged_sum(x, RECENT_PERIODS), lagged_sum(is_valid, RECENT_PERIODS)
        )
        shrunk_slope = slope * n_valid / (n_valid + WEATHER_DAYS)
        for name, effect in ((f"own_{regressor}", shrunk_slope), (regressor, level)):
            features[name] = np.where(np.isnan(anomaly), 0, effect * anomaly)
    return features


def summarise_items(series: DataFrame, cutoff: date, period_days: int) -> DataFrame:
    """Compute each item's contribution to the normal equations and its post-cutoff features.

    Training rows are aggregated within the task, so only one row per item is emitted.
    Demand variance grows with the level, so days with a higher level are downweighted.
    """

    def summarise_item(item: ItemSeries) -> Iterator[dict]:
        # Periods up to the cutoff have an index <= 0. Period 1 contains all later days.
        period = np.minimum(np.ceil((item.days - epoch_day(cutoff)) / period_days), 1)
        is_holdout = period > 0
        history = item[~is_holdout]
        holdout = item[is_holdout]
        if len(history) == 0:
            return
        features = _build_features(item, period)
        level = features["level"]
        matrix = np.column_stack(
            [*(features[name] for name in FEATURES), item.demand - level]
        )
        max_abs = np.abs(
            [item.demand, level, features["last_period"], features["all_time"]]
        ).max(0)
        threshold = FULL_WEIGHT_THRESHOLD * max(np.median(history.demand), 1)
        weights = (threshold / np.maximum(max_abs, threshold)) ** 2 / np.sqrt(
            np.maximum(level, 1)
        )
        matrix = (matrix * weights[:, None])[(period > period[0]) & ~is_holdout]
        yield {name: values[is_holdout] for name, values in features.items()} | {
            "cross_products": (matrix.T @ matrix).ravel(),
            "days": holdout.days,
            "actual": holdout.demand.astype(np.int64),
            "naive": history.weekday_means()[holdout.weekdays],
        }

    array_fields = ", ".join(
        f"{name} array<double>" for name in ("cross_products", "naive", *FEATURES)
    )
    schema = f"days array<int>, actual array<bigint>, {array_fields}"
    return map_items(series, summarise_item, schema, REGRESSORS)


def train(summaries: DataFrame) -> DataFrame:
    """Solve the pooled normal equations and return one `coefficient` per `term`.

    The ridge penalty shrinks the model towards predicting the current level. With no training
    rows, it predicts exactly that level.
    """
    entries = summaries.select(posexplode("cross_products").alias("cell", "product"))
    gram = np.zeros((len(FEATURES) + 1, len(FEATURES) + 1))
    for flat_index, total in entries.groupBy("cell").sum("product").collect():
        gram.flat[flat_index] = total
    coefficients = np.linalg.solve(
        gram[:-1, :-1] + RIDGE_PENALTY * np.eye(len(FEATURES)), gram[:-1, -1]
    )
    coefficients[FEATURES.index("level")] += 1
    model = pa.table({"term": FEATURES, "coefficient": coefficients})
    return summaries.sparkSession.createDataFrame(model).coalesce(1)


def predict(summaries: DataFrame, model: DataFrame) -> DataFrame:
    """Return `actual` demand, `naive` and the model's `forecast` for each day after the cutoff."""
    forecast = sum(coefficient * col(term) for term, coefficient in model.collect())
    daily_df = explode_daily_arrays(summaries, ["actual", "naive", *FEATURES])
    return daily_df.select(
        *ITEM_DAY_KEYS,
        "actual",
        "naive",
        clip_to_non_negative(forecast).alias("forecast"),
    )
