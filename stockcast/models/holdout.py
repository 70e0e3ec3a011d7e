"""Out-of-sample evaluation of the seasonal models.

A *trial* is an (item, cutoff date) pair. Models are trained on data up to the cutoff and
evaluated on the subsequent days with sales. The benchmark is `naive`, the weekday mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    nanvl,
    weekday,
    when,
)

from stockcast.functions.stats import mean_absolute
from stockcast.keys import ITEM_KEYS, ITEM_DAY_KEYS, VARIANTS
from stockcast.models.curve import CurveSpec
from stockcast.models.per_item import (
    ItemSeries,
    epoch_day,
    map_items,
    explode_daily_arrays,
)
from stockcast.models.seasonal import (
    DEFAULT_SPEC,
    MODEL_COLUMNS,
    fit_item,
    prediction_interval_80,
    predict,
)
from stockcast.operators.modeling import REGRESSORS

TRIAL_KEYS = [*ITEM_KEYS, "cutoff_date"]

# Minimum number of days with sales for an item to count as established.
ESTABLISHED_DAYS = 365

# The short training window spans about three months and requires four weeks' worth of sales days.
SHORT_HISTORY_DAYS, MIN_SHORT_DAYS = 86, 28


@dataclass(frozen=True)
class TrainingWindow:
    """A training date range and the minimum number of sales days an item needs within it."""

    cutoff: date
    start: date = date.min
    min_days: int = ESTABLISHED_DAYS
    spec: CurveSpec = DEFAULT_SPEC


def _predict_holdout(
    series: DataFrame, windows: Mapping[str, TrainingWindow], test_days: int
) -> DataFrame:
    """Return the model, `actual`, `naive` and both forecasts per item, window and test day.

    The series is shuffled once, regardless of the number of training windows.
    """

    def fit_trials(item: ItemSeries) -> Iterator[dict]:
        for name, window in windows.items():
            days_since_cutoff = item.days - epoch_day(window.cutoff)
            train = item[
                (days_since_cutoff <= 0) & (item.days >= epoch_day(window.start))
            ]
            test = item[(days_since_cutoff > 0) & (days_since_cutoff <= test_days)]
            if len(train) >= window.min_days and len(test) > 0:
                yield fit_item(train, window.spec) | {
                    "training": name,
                    "cutoff_date": window.cutoff,
                    "days": test.days,
                    "actual": test.demand.astype(np.int64),
                    "naive": train.weekday_means()[test.weekdays],
                    **dict(zip(REGRESSORS, test.weather.T)),
                }

    daily_types = {"actual": "bigint", "naive": "double"} | dict.fromkeys(
        REGRESSORS, "double"
    )
    array_fields = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in daily_types.items()
    )
    schema = f"training string, cutoff_date date, days array<int>, {array_fields}, {MODEL_COLUMNS}"
    daily_df = explode_daily_arrays(
        map_items(series, fit_trials, schema, REGRESSORS), list(daily_types)
    )
    weather_cols = {name: nanvl(name, lit(None)) for name in REGRESSORS}
    return predict(daily_df.withColumns(weather_cols), "sale_date")


def _aggregate_errors(
    predictions: DataFrame, keys: Sequence[str], **forecast_cols: str
) -> DataFrame:
    mae_cols = [
        mean_absolute(col(forecast_col) - col("actual")).alias(f"mae_{name}")
        for name, forecast_col in forecast_cols.items()
    ]
    return predictions.groupBy(*keys).agg(count("*").alias("n_test"), *mae_cols)


def backtest_predictions(
    series: DataFrame, cutoffs: Sequence[date], test_days: int
) -> DataFrame:
    """Return the naive and both seasonal forecasts for each test day of established items."""
    windows = {str(cutoff): TrainingWindow(cutoff) for cutoff in cutoffs}
    return _predict_holdout(series, windows, test_days).select(
        *TRIAL_KEYS,
        col("n_days").alias("n_train"),
        "sale_date",
        "actual",
        "naive",
        "forecast_baseline",
        "forecast_weather",
    )


def backtest_errors(predictions: DataFrame) -> DataFrame:
    """Compute the mean absolute error (MAE) of each forecast per trial."""
    forecast_cols = {"baseline": "forecast_baseline", "weather": "forecast_weather"}
    return _aggregate_errors(
        predictions, [*TRIAL_KEYS, "n_train"], naive="naive", **forecast_cols
    )


def history_length_predictions(
    series: DataFrame, cutoff: date, test_days: int
) -> DataFrame:
    """Return weather-aware forecasts from the full and the short history for each test day."""
    short_start = cutoff - timedelta(days=SHORT_HISTORY_DAYS - 1)
    windows = {
        "long": TrainingWindow(cutoff),
        "short": TrainingWindow(
            cutoff, short_start, MIN_SHORT_DAYS, CurveSpec(yearly=False)
        ),
    }

    def pivot_value(window_name: str, column: str) -> Column:
        return F.max(when(col("training") == window_name, col(column)))

    return (
        _predict_holdout(series, windows, test_days)
        .groupBy(*ITEM_DAY_KEYS, "actual")
        .agg(
            *[pivot_value(name, "n_days").alias(f"n_{name}") for name in windows],
            pivot_value("long", "naive").alias("naive"),
            *[
                pivot_value(name, "forecast_weather").alias(f"forecast_{name}")
                for name in windows
            ],
        )
        .filter("n_long IS NOT NULL AND n_short IS NOT NULL")
    )


def history_length_errors(predictions: DataFrame) -> DataFrame:
    """Compute each forecast's MAE per item and label the history length with the lower error."""
    forecast_cols = {"long": "forecast_long", "short": "forecast_short"}
    errors = _aggregate_errors(
        predictions, [*ITEM_KEYS, "n_long", "n_short"], naive="naive", **forecast_cols
    )
    return errors.withColumn(
        "better", expr("if(mae_long < mae_short, 'long', 'short')")
    )


def interval_predictions(series: DataFrame, cutoff: date, test_days: int) -> DataFrame:
    """Return the forecast and central 80% interval for each test day of established items."""
    forecast = col("forecast_weather")
    daily_df = _predict_holdout(series, {"long": TrainingWindow(cutoff)}, test_days)
    return daily_df.select(
        *ITEM_DAY_KEYS,
        "actual",
        forecast.alias("forecast"),
        *prediction_interval_80(forecast),
    )


def post_training_predictions(models: DataFrame, series: DataFrame) -> DataFrame:
    """Return `actual`, `naive` and `forecast_weather` for days after each stored model's cutoff."""
    is_train = col("sale_date") <= col("trained_through")
    train_mean = avg(when(is_train, col("daily_demand")))
    item_window = Window.partitionBy(ITEM_KEYS)
    weekday_window = Window.partitionBy(*ITEM_KEYS, weekday("sale_date"))
    test_df = (
        series.join(models.select(*ITEM_KEYS, "trained_through"), ITEM_KEYS)
        .withColumn(
            "naive",
            coalesce(train_mean.over(weekday_window), train_mean.over(item_window)),
        )
        .filter(~is_train)
        .join(models.select(*ITEM_KEYS, *VARIANTS), ITEM_KEYS)
    )
    output_exprs = ["daily_demand actual", "naive", "forecast_weather"]
    return predict(test_df, "sale_date").selectExpr(*ITEM_DAY_KEYS, *output_exprs)


def post_training_errors(predictions: DataFrame) -> DataFrame:
    """Compute each forecast's MAE per item from the output of `post_training_predictions`."""
    return _aggregate_errors(
        predictions, ITEM_KEYS, naive="naive", recent="forecast_weather"
    )
