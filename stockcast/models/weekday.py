"""Weekday model: an item's mean demand per day of the week, times a linear weather effect.

It is simpler than the seasonal model, but every parameter can be verified by hand, and fitting
requires only aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    datediff,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    try_divide,
    var_pop,
    weekday,
    when,
)

from stockcast.functions.dates import explode_date_range
from stockcast.functions.labels import risk_status
from stockcast.functions.numbers import (
    UNITS_TYPE,
    round_forecast,
    round_to_nine_decimals,
)
from stockcast.functions.stats import mean_absolute, root_mean_square
from stockcast.keys import ITEM_KEYS, SHOP_KEYS
from stockcast.operators.demand import weekday_means, sum_by_weekday
from stockcast.operators.modeling import join_weather
from stockcast.operators.risk import rank_by_urgency
from stockcast.operators.weather import filter_forecast_window
from stockcast.operators.weeks import repartition_by_item
from stockcast.settings import Calendar

EFFECT_COLUMNS = ["temp_mean", "precip_mean", "temp_effect", "precip_effect"]

# Fitting weather effects requires this many days and regressors that are not nearly collinear.
MIN_EFFECT_DAYS = 3
MAX_SQUARED_CORRELATION = 0.999999


def _mean_aggregates() -> list[Column]:
    n_days = F.sum("n_days")
    return [
        n_days.alias("n_days"),
        (F.sum("units") / n_days).alias("item_mean"),
        *weekday_means(),
    ]


def fit_means(sales: DataFrame) -> DataFrame:
    """Aggregate transactions to per-item day counts and mean demand, overall and by weekday."""
    return sum_by_weekday(sales, ITEM_KEYS).groupBy(ITEM_KEYS).agg(*_mean_aggregates())


def predict_baseline(date_col: str | Column) -> Column:
    """Return the mean for the date's weekday, or the overall mean if that weekday has no sales."""
    return coalesce(get("weekday_means", weekday(date_col)), "item_mean")


def baseline_coefficients(means: DataFrame) -> DataFrame:
    """Return one row per item and weekday, with its mean and the ratio to the overall mean."""
    weekday_mean = coalesce(get("weekday_means", "weekday"), "item_mean")
    weekdays = posexplode("weekday_days").alias("weekday", "n_days")
    return means.select(*ITEM_KEYS, "item_mean", "weekday_means", weekdays).select(
        *ITEM_KEYS,
        (col("weekday") + 1).alias("weekday_no"),
        "n_days",
        "item_mean",
        weekday_mean.alias("weekday_mean"),
        try_divide(weekday_mean, "item_mean").alias("weekday_index"),
    )


def _with_lift(series: DataFrame) -> DataFrame:
    """Add `baseline`, plus the relative `lift`, `temp` and `precip` on days usable for fitting."""
    weekday_window = Window.partitionBy(*ITEM_KEYS, weekday("sale_date"))
    is_usable = "baseline > 0 AND temp_avg IS NOT NULL AND precipitation IS NOT NULL"
    # Repartition by item once so this window and later per-item operations share one shuffle.
    return (
        repartition_by_item(series)
        .withColumn("baseline", avg("daily_demand").over(weekday_window))
        .selectExpr(
            "*",
            f"if({is_usable}, try_divide(daily_demand, baseline) - 1, NULL) AS lift",
            f"if({is_usable}, temp_avg, NULL) AS temp",
            f"if({is_usable}, precipitation, NULL) AS precip",
        )
    )


def _moments() -> dict[str, Column]:
    moments = {"n_usable": count("lift"), "covariance": covar_pop("temp", "precip")}
    for regressor in ("temp", "precip"):
        moments |= {
            f"{regressor}_min": F.min(regressor),
            f"{regressor}_max": F.max(regressor),
            f"{regressor}_mean": avg(regressor),
            f"{regressor}_variance": var_pop(regressor),
            f"{regressor}_with_lift": covar_pop(regressor, "lift"),
        }
    return moments


def _solve_weather_effects() -> dict[str, Column]:
    """Solve the normal equations for lift on both regressors; effects are 0 if ill-conditioned."""
    variance_product = "temp_variance * precip_variance"
    is_solvable = (
        f"n_usable >= {MIN_EFFECT_DAYS} AND temp_min < temp_max AND precip_min < precip_max"
        f" AND covariance * covariance <= {MAX_SQUARED_CORRELATION}D * {variance_product}"
    )

    def solve_slope(regressor: str, other: str) -> Column:
        numerator = (
            f"{regressor}_with_lift * {other}_variance - {other}_with_lift * covariance"
        )
        determinant = f"{variance_product} - covariance * covariance"
        return expr(f"if({is_solvable}, try_divide({numerator}, {determinant}), 0)")

    return {
        "temp_effect": solve_slope("temp", "precip"),
        "precip_effect": solve_slope("precip", "temp"),
    }


def fit(series: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Fit each item's weekday means and weather effects (lift per degree and per millimetre).

    The result includes the `fit_means` columns, `n_usable` and `EFFECT_COLUMNS`.
    """
    moments = [moment.alias(name) for name, moment in _moments().items()]
    daily_df = _with_lift(series).selectExpr(
        "*", "weekday(sale_date) AS weekday", "1 AS n_days", "daily_demand AS units"
    )
    item_stats = daily_df.groupBy(ITEM_KEYS).agg(
        *_mean_aggregates(), *moments, *extra_aggregates
    )
    return item_stats.withColumns(_solve_weather_effects())


def effect_coefficients(models: DataFrame) -> DataFrame:
    """Return each item's weather effects, with the count and mean weather of its usable days."""
    rounded_cols = [round_to_nine_decimals(name).alias(name) for name in EFFECT_COLUMNS]
    return models.select(*ITEM_KEYS, col("n_usable").alias("n_days"), *rounded_cols)


def weather_factor() -> Column:
    """Return the weather multiplier for the baseline, or 1 if either regressor is null."""
    lift = "temp_effect * (temp_avg - temp_mean) + precip_effect * (precipitation - precip_mean)"
    return expr(f"1 + coalesce({lift}, 0)")


def forecast(models: DataFrame, weather: DataFrame, calendar: Calendar) -> DataFrame:
    """Return baseline and weather-aware forecasts per item and day of the forecast window."""
    daily_df = models.withColumn(
        "forecast_date", explode_date_range(calendar.today, calendar.forecast_end)
    )
    daily_df = daily_df.withColumn("baseline", predict_baseline("forecast_date"))
    return join_weather(
        daily_df, filter_forecast_window(weather, calendar), "forecast_date"
    ).select(
        *ITEM_KEYS,
        "forecast_date",
        round_forecast(col("baseline")).alias("forecast_baseline"),
        round_forecast(col("baseline") * weather_factor()).alias("forecast_weather"),
    )


def in_sample_errors(series: DataFrame) -> DataFrame:
    """Compute in-sample errors per item, with and without weather effects.

    Effects are fitted with window functions so that sales are read and shuffled only once.
    """
    item_window = Window.partitionBy(ITEM_KEYS)
    daily_df = (
        _with_lift(series)
        .withColumns(
            {name: moment.over(item_window) for name, moment in _moments().items()}
        )
        .withColumns(_solve_weather_effects())
    )
    demand = col("daily_demand")
    baseline = col("baseline")
    metrics = {}
    for variant, prediction in (
        ("baseline", baseline),
        ("weather", baseline * weather_factor()),
    ):
        metrics[f"mae_{variant}"] = mae = mean_absolute(prediction - demand)
        metrics[f"rmse_{variant}"] = greatest(
            root_mean_square(prediction - demand), mae
        )
    metrics["delta_mae"] = metrics["mae_baseline"] - metrics["mae_weather"]
    return daily_df.groupBy(ITEM_KEYS).agg(
        count("*").alias("n_days"),
        *[
            round_to_nine_decimals(metric).alias(name)
            for name, metric in metrics.items()
        ],
    )


def rank_by_stockout_day(
    means: DataFrame, stock: DataFrame, calendar: Calendar
) -> DataFrame:
    """Rank each shop's stocked items by their projected stockout day under the baseline."""
    cumulative_window = Window.partitionBy(ITEM_KEYS).orderBy("forecast_date")
    stockout_date = F.min(
        when(col("sold") >= col("current_stock"), col("forecast_date"))
    )
    items = (
        means.join(stock, ITEM_KEYS)
        .withColumn(
            "forecast_date", explode_date_range(calendar.today, calendar.forecast_end)
        )
        .withColumn(
            "sold",
            F.sum(round_forecast(predict_baseline("forecast_date"))).over(
                cumulative_window
            ),
        )
        .groupBy(*ITEM_KEYS, "current_stock")
        .agg(
            F.max("sold").cast(UNITS_TYPE).alias("forecast_total"),
            datediff(stockout_date, lit(calendar.history_end)).alias("days_left"),
        )
    )
    return rank_by_urgency(
        items.withColumn("status", risk_status(col("days_left"))), SHOP_KEYS
    )
