"""Estimate the probability of a stockout within a given number of days.

Unlike the forecasts, which model only days with sales, this must include zero-sales days: slow
or discontinued items keep their stock. The level is therefore an exponentially weighted mean
over calendar days, adjusted across the window by the weekday model. Cumulative demand is treated
as normally distributed, with variance from both daily noise and uncertainty in the level.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    exp,
    explode,
    expr,
    isnotnull,
    lit,
    sqrt,
    try_divide,
    when,
)

from stockcast.functions.dates import day_number
from stockcast.functions.numbers import clip_to_non_negative
from stockcast.keys import ITEM_KEYS, RUN_ITEM_KEYS
from stockcast.models import weekday
from stockcast.operators.depletion import compute_cumulative_sales
from stockcast.operators.modeling import join_weather
from stockcast.operators.weather import filter_forecast_window
from stockcast.settings import Calendar

MIN_HISTORY_DAYS = 28

# Half-life of the exponential weights used to estimate the level.
HALF_LIFE_DAYS = 14

# Standard error of the level estimate, as a fraction of the level.
LEVEL_UNCERTAINTY = 0.15

# With this scale the logistic function approximates the normal CDF to within 0.01.
LOGISTIC_SCALE = 1.702


def _fit_rates(history: DataFrame, calendar: Calendar) -> DataFrame:
    """Fit the weekday model and add the `rate` and `variance` of demand per calendar day.

    Weather means are replaced with recency-weighted ones, which the rate already reflects.
    """
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)
    age_days = datediff(lit(calendar.history_end), "sale_date")
    weight = F.pow(decay, age_days)
    total_weight = (1 - F.pow(decay, F.max(age_days) + 1)) / (1 - decay)

    def calendar_day_ewma(value: Column) -> Column:
        return F.sum(weight * value) / total_weight

    def non_null_ewma(column: str) -> Column:
        non_null_weight = F.sum(when(isnotnull(column), weight))
        return try_divide(F.sum(weight * col(column)), non_null_weight)

    demand = col("daily_demand").cast("double")
    rate = calendar_day_ewma(demand)
    models = weekday.fit(
        history,
        clip_to_non_negative(rate).alias("rate"),
        clip_to_non_negative(calendar_day_ewma(demand * demand) - rate * rate).alias(
            "variance"
        ),
        non_null_ewma("temp_avg").alias("recent_temp"),
        non_null_ewma("precipitation").alias("recent_precip"),
    )
    return models.filter(col("n_days") >= MIN_HISTORY_DAYS).withColumns(
        {"temp_mean": col("recent_temp"), "precip_mean": col("recent_precip")}
    )


def estimate_stockout_probabilities(
    history: DataFrame,
    actuals: DataFrame,
    stock: DataFrame,
    weather: DataFrame,
    calendar: Calendar,
    within_days: Sequence[int],
) -> DataFrame:
    """Estimate the stockout `probability` per stocked item and horizon in `within_days`.

    `stock` is the snapshot as of `calendar.today`, and `history` is the series before that date.
    The subsequent daily sales in `actuals` are used only to compute the `ran_out` label.
    """
    items = stock.join(_fit_rates(history, calendar), ITEM_KEYS)
    end_date = date_add("run_date", max(within_days) - 1)
    daily_df = compute_cumulative_sales(items, actuals, col("run_date"), end_date)

    horizon_day = day_number("sale_date", "run_date")
    weekday_factor = try_divide(weekday.predict_baseline("sale_date"), "item_mean")
    daily_mean = clip_to_non_negative(
        col("rate") * weekday_factor * weekday.weather_factor()
    )
    cumulative_mean = F.sum(daily_mean).over(
        Window.partitionBy(RUN_ITEM_KEYS).orderBy("sale_date")
    )
    stddev = sqrt(
        horizon_day * col("variance")
        + F.pow(LEVEL_UNCERTAINTY * cumulative_mean, 2)
        + 0.01
    )
    # Demand is integer-valued, so apply a continuity correction of half a unit.
    z_score = (cumulative_mean - col("current_stock") + 0.5) / stddev
    return (
        join_weather(daily_df, filter_forecast_window(weather, calendar))
        .withColumn("chance", 1 / (1 + exp(-LOGISTIC_SCALE * z_score)))
        .withColumn("within_days", explode(lit(list(within_days))))
        .filter(horizon_day <= col("within_days"))
        .groupBy(*RUN_ITEM_KEYS, "within_days", "current_stock")
        .agg(
            F.max("chance").alias("probability"),
            expr("bool_or(units_sold >= current_stock)").alias("ran_out"),
        )
        .drop("run_date")
    )
