"""Seasonal demand models: a baseline and a weather-aware curve per item.

Spark groups the series by item and `curve.fit_curve` fits each group. Each model is a row of
numeric parameters, so models are stored in a table and evaluated with column expressions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, sqrt, when

from stockcast.functions.dates import explode_date_range
from stockcast.functions.numbers import round_forecast, clip_to_non_negative
from stockcast.keys import ITEM_KEYS, VARIANTS
from stockcast.models.curve import (
    CurveSpec,
    compute_changepoint_significance,
    fit_curve,
)
from stockcast.models.features import SEASONALITIES, N_TERMS, fourier_terms_sql
from stockcast.models.per_item import ItemSeries, map_items, explode_daily_arrays
from stockcast.operators.modeling import REGRESSORS, join_weather
from stockcast.operators.weather import filter_forecast_window
from stockcast.settings import Calendar

MIN_DAYS = 2
DEFAULT_SPEC = CurveSpec()

# For trend analysis: place changepoints on dates with sales and fit to full convergence.
TREND_SPEC = CurveSpec(bend_on_sales_days=True, tolerance=1e-6)

# Noise in count data scales with the square root of the level, which is floored at this value.
MIN_NOISE_SCALING_LEVEL = 1.0

# Flag forecasts that exceed this multiple of the item's peak daily demand.
SUSPECT_PEAK_RATIO = 2

# Minimum size, in standard errors, for a changepoint to be reported. The fit already shrinks
# slope changes, so about 1% of flat series have a changepoint this large.
MIN_SIGNIFICANCE = 1.0

# The trend is in demand units; `bend_days` holds changepoint offsets from `first_date`. Effects
# are fractions of the trend; effects that a curve does not include are empty arrays.
CURVE_TYPE = """struct<
    first_date date, last_date date, best_day double, last_level double, last_slope double,
    bend_days array<double>, slope_changes array<double>,
    yearly array<double>, weekly array<double>,
    weather_means array<double>, weather_effects array<double>,
    iterations int, converged boolean>"""

MODEL_COLUMNS = f"""
    n_days bigint, n_weather_days bigint, history_demand bigint, trained_through date,
    baseline {CURVE_TYPE}, weather {CURVE_TYPE},
    mae_baseline double, rmse_baseline double, mae_weather double, rmse_weather double,
    scatter_10 double, scatter_90 double"""


def fit_item(item: ItemSeries, spec: CurveSpec = DEFAULT_SPEC) -> dict:
    """Fit one item and return its `MODEL_COLUMNS`, or only the summary fields for a single day."""
    days = item.days
    demand = item.demand
    weather = item.weather
    has_weather = ~np.isnan(weather).any(axis=1)
    model = {
        "n_days": len(days),
        "n_weather_days": int(has_weather.sum()),
        "history_demand": int(demand.sum()),
        "trained_through": int(days[-1]),
    }
    if len(days) < MIN_DAYS:
        return model
    baseline = fit_curve(days, demand, spec)
    model["baseline"] = baseline.terms
    fitted = {variant: baseline.fitted for variant in VARIANTS}
    if has_weather.sum() >= MIN_DAYS:
        curve = fit_curve(
            days[has_weather], demand[has_weather], spec, weather[has_weather]
        )
        model["weather"], fitted["weather"][has_weather] = curve.terms, curve.fitted
    for variant in VARIANTS:
        model[f"mae_{variant}"] = np.abs(demand - fitted[variant]).mean()
        model[f"rmse_{variant}"] = np.sqrt(np.square(demand - fitted[variant]).mean())
    level = np.maximum(fitted["weather"], MIN_NOISE_SCALING_LEVEL)
    # In-sample error understates out-of-sample error; correct with Akaike's final prediction error.
    fpe_factor = (len(days) + N_TERMS) / max(len(days) - N_TERMS, len(days) / 2)
    scaled_residuals = (demand - fitted["weather"]) * np.sqrt(fpe_factor / level)
    model["scatter_10"], model["scatter_90"] = np.quantile(scaled_residuals, [0.1, 0.9])
    return model


def fit_models(series: DataFrame, spec: CurveSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit both variants and return one row per item with the curves and their in-sample errors.

    The weather curve is trained on days with both regressors; on other days that variant falls
    back to the baseline. A curve with fewer than two training days is null. `scatter_10` and
    `scatter_90` are the 10th and 90th percentiles of the weather variant's residuals, normalised
    by the square root of the fitted value.
    """
    return map_items(
        series, lambda item: [fit_item(item, spec)], MODEL_COLUMNS, REGRESSORS
    )


def compare_variants(models: DataFrame) -> DataFrame:
    """Return in-sample errors per item; `delta_mae` is positive when weather improves the fit."""
    metrics = {}
    for variant in VARIANTS:
        metrics[f"mae_{variant}"] = f"mae_{variant}"
        # When RMSE equals MAE, floating-point error could otherwise put RMSE slightly below it.
        metrics[f"rmse_{variant}"] = f"greatest(rmse_{variant}, mae_{variant})"
    metrics["delta_mae"] = "mae_baseline - mae_weather"
    rounded_exprs = [f"round({expr}, 2) AS {name}" for name, expr in metrics.items()]
    return models.selectExpr(*ITEM_KEYS, "n_days", "n_weather_days", *rounded_exprs)


def _extrapolate_curve(curve_col: str, day: str) -> Column:
    """Evaluate the curve stored in `curve_col` on a date after its training period."""
    terms = {
        seasonality: fourier_terms_sql(day, seasonality)
        for seasonality in SEASONALITIES
    }
    terms["weather_effects"] = [
        f"({regressor} - get({curve_col}.weather_means, {i}))"
        for i, regressor in enumerate(REGRESSORS)
    ]

    def build_effect_sql(field: str) -> str:
        products = (
            f"get({curve_col}.{field}, {i}) * {x}" for i, x in enumerate(terms[field])
        )
        return f"coalesce({' + '.join(products)}, 0)"

    trend = f"{curve_col}.last_level + {curve_col}.last_slope * datediff({day}, {curve_col}.last_date)"
    return clip_to_non_negative(
        F.expr(f"({trend}) * (1 + {' + '.join(map(build_effect_sql, terms))})")
    )


def predict(df: DataFrame, day: str) -> DataFrame:
    """Add unrounded, non-negative `forecast_baseline` and `forecast_weather` columns.

    Each row must contain a model, a post-training date in column `day`, and that date's weather.
    """
    has_weather = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ("weather", *REGRESSORS))
    )
    weather_prediction = when(has_weather, _extrapolate_curve("weather", day))
    baseline_df = df.withColumn(
        "forecast_baseline", _extrapolate_curve("baseline", day)
    )
    return baseline_df.withColumn(
        "forecast_weather", coalesce(weather_prediction, "forecast_baseline")
    )


def forecast(models: DataFrame, weather: DataFrame, calendar: Calendar) -> DataFrame:
    """Return both forecasts and the weather per forecast day. `models` must include `item_name`."""
    dates = explode_date_range(calendar.today, calendar.forecast_end)
    # Model rows are much wider than weather rows, so join them after the daily rows are shuffled.
    daily_df = models.select(ITEM_KEYS).distinct().withColumn("forecast_date", dates)
    weather_cols = [*REGRESSORS, "condition_text"]
    features_df = join_weather(
        daily_df,
        filter_forecast_window(weather, calendar),
        "forecast_date",
        weather_cols,
    )
    forecast_cols = [
        round_forecast(col(f"forecast_{v}")).alias(f"forecast_{v}") for v in VARIANTS
    ]
    predictions = predict(features_df.join(models, ITEM_KEYS), "forecast_date")
    return predictions.select(
        *ITEM_KEYS, "item_name", "forecast_date", *weather_cols, *forecast_cols
    )


def doubtful_forecasts(forecasts: DataFrame, models: DataFrame) -> DataFrame:
    """Return items whose forecasts need manual review, with one flag per reason.

    above_best_day     a forecast exceeds twice the peak daily demand, e.g. due to unseen weather
    beyond_history     the trend is extrapolated further than the length of the training history
    under_a_year       the history is too short to separate yearly seasonality from the trend
    """
    peaks = forecasts.groupBy(*ITEM_KEYS, "item_name").agg(
        F.max(greatest(*[f"forecast_{variant}" for variant in VARIANTS])).alias(
            "peak_forecast"
        ),
        F.max("forecast_date").alias("window_end"),
    )
    flagged_df = peaks.join(
        models.select(*ITEM_KEYS, "baseline.*"), ITEM_KEYS
    ).selectExpr(
        *ITEM_KEYS,
        "item_name",
        "peak_forecast",
        "best_day",
        "datediff(last_date, first_date) + 1 history_span",
        f"peak_forecast > greatest({SUSPECT_PEAK_RATIO} * best_day, 0) above_best_day",
        "datediff(window_end, last_date) > history_span beyond_history",
        "history_span < 365 under_a_year",
    )
    return flagged_df.filter("above_best_day OR beyond_history OR under_a_year")


def prediction_interval_80(prediction: Column) -> list[Column]:
    """Build `lower_80` and `upper_80` for a weather-aware forecast. Rows must include its model."""
    noise_scale = sqrt(greatest(prediction, lit(MIN_NOISE_SCALING_LEVEL)))
    lower_quantile = least("scatter_10", lit(0.0))
    upper_quantile = greatest("scatter_90", lit(0.0))
    return [
        clip_to_non_negative(prediction + lower_quantile * noise_scale).alias(
            "lower_80"
        ),
        (prediction + upper_quantile * noise_scale).alias("upper_80"),
    ]


def decompose(history: DataFrame, min_days: int) -> DataFrame:
    """Return convergence status and daily component arrays per item with at least `min_days`."""

    def decompose_item(item: ItemSeries) -> Iterator[dict]:
        if len(item) < min_days:
            return
        curve = fit_curve(item.days, item.demand, TREND_SPEC)
        yield {
            "iterations": curve.terms["iterations"],
            "converged": curve.terms["converged"],
            "days": item.days,
            "daily_demand": item.demand.astype(np.int64),
            "trend": curve.trend,
            "weekly": curve.effects["weekly"],
            "yearly": curve.effects["yearly"],
        }

    schema = """iterations int, converged boolean, days array<int>, daily_demand array<bigint>,
        trend array<double>, weekly array<double>, yearly array<double>"""
    return map_items(history, decompose_item, schema)


def daily_components(components: DataFrame) -> DataFrame:
    """Explode the output of `decompose` to one row per item and day, adding `fitted` demand."""
    array_cols = ["daily_demand", "trend", "weekly", "yearly"]
    daily_df = explode_daily_arrays(
        components.select(*ITEM_KEYS, "days", *array_cols), array_cols
    )
    return daily_df.withColumn("fitted", F.expr("trend * (1 + weekly + yearly)"))


def detect_changepoints(
    history: DataFrame, min_significance: float = MIN_SIGNIFICANCE
) -> DataFrame:
    """Return each item's trend changepoints, with slopes as the change in daily demand per day.

    `significance` is the slope change in standard errors, accounting for the item's noise and for
    what a linear trend and yearly seasonality could also explain. Pass 0 to list all changepoints.
    """

    def detect_item_changepoints(item: ItemSeries) -> Iterator[dict]:
        if len(item) < MIN_DAYS:
            return
        curve = fit_curve(item.days, item.demand, TREND_SPEC)
        slope_changes = curve.terms["slope_changes"]
        elapsed_days = item.days - item.days[0]
        slopes_after = (
            curve.terms["last_slope"] - slope_changes.sum() + np.cumsum(slope_changes)
        )
        indices = np.searchsorted(elapsed_days, curve.terms["bend_days"])
        significances = compute_changepoint_significance(item.days, item.demand, curve)
        changepoints = zip(indices, slope_changes, slopes_after, significances)
        for index, slope_change, slope_after, significance in changepoints:
            if significance >= min_significance:
                yield {
                    "change_date": int(item.days[index]),
                    "trend": curve.trend[index],
                    "slope_before": slope_after - slope_change,
                    "slope_after": slope_after,
                    "slope_change": slope_change,
                    "significance": significance,
                }

    schema = """change_date date, trend double,
        slope_before double, slope_after double, slope_change double, significance double"""
    return map_items(history, detect_item_changepoints, schema)
