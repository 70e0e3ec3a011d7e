"""Weather source selection and summary statistics per shop.

Each shop has at most one weather row per date, so group sizes are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    min_by,
    rint,
    row_number,
    trunc,
    when,
)

from stockcast.functions.dates import annual_temperature_cycle, explode_date_range
from stockcast.functions.labels import precipitation_class
from stockcast.keys import SHOP_KEYS, WEATHER_DAY_KEYS
from stockcast.operators.distribution import QUARTILES, compute_boxplot_stats
from stockcast.operators.skew import broadcast_if_small
from stockcast.settings import Calendar

MEASURES = ["temp_avg", "temp_min", "temp_max", "precipitation"]
WEATHER_COLUMNS = [*MEASURES, "condition_text", "source_name"]


def filter_to_calendar(weather: DataFrame, calendar: Calendar) -> DataFrame:
    """Return weather rows within the history or forecast window."""
    return weather.filter(
        col("weather_date").between(calendar.history_start, calendar.forecast_end)
    )


def filter_observed(weather: DataFrame, calendar: Calendar) -> DataFrame:
    """Return weather rows dated on or before the end of the history window."""
    return weather.filter(col("weather_date") <= calendar.history_end)


def filter_forecast_window(weather: DataFrame, calendar: Calendar) -> DataFrame:
    """Return weather rows within the forecast window."""
    return weather.filter(
        col("weather_date").between(calendar.today, calendar.forecast_end)
    )


def compute_live_coverage(
    readings: DataFrame, shops: DataFrame, calendar: Calendar
) -> DataFrame:
    """Count days missing a live reading per shop and window; set `is_live` if none are missing.

    `readings` must have at most one row per shop and day; `shops` may contain duplicate shop IDs.
    """
    covered_days = filter_to_calendar(readings, calendar).select(WEATHER_DAY_KEYS)
    is_past = col("weather_date") < calendar.today
    return (
        covered_days.unionByName(shops.select(SHOP_KEYS), allowMissingColumns=True)
        .groupBy(SHOP_KEYS)
        .agg(
            (calendar.history_length - count_if(is_past)).alias("missing_history_days"),
            (calendar.horizon_days - count_if(~is_past)).alias("missing_forecast_days"),
        )
        .withColumn(
            "is_live", expr("missing_history_days = 0 AND missing_forecast_days = 0")
        )
    )


def choose_source(
    readings: DataFrame, fallback: DataFrame, coverage: DataFrame, calendar: Calendar
) -> DataFrame:
    """Use live readings for shops with full coverage and fallback data for all others.

    Sources are never mixed within a shop, because a model would mistake the bias between them
    for a change in weather.
    """
    live_shops = broadcast_if_small(coverage.filter("is_live").select(SHOP_KEYS))
    temperature = col("temp_avg")
    live_weather = readings.join(live_shops, SHOP_KEYS, "left_semi").withColumns(
        {"temp_min": temperature, "temp_max": temperature, "source_name": lit("live")}
    )
    fallback_weather = fallback.join(live_shops, SHOP_KEYS, "left_anti")
    columns = [*WEATHER_DAY_KEYS, *WEATHER_COLUMNS]
    return filter_to_calendar(
        live_weather.select(columns).unionByName(fallback_weather.select(columns)),
        calendar,
    )


def summarise(weather: DataFrame) -> DataFrame:
    """Summarise each shop's weather: date range, temperature range and rainy days."""
    rainy_days = count_if(col("precipitation") > 0)
    return weather.groupBy(SHOP_KEYS).agg(
        count("*").alias("n_days"),
        F.min("weather_date").alias("first_date"),
        F.max("weather_date").alias("last_date"),
        F.min("temp_avg").alias("lowest_temp"),
        F.max("temp_avg").alias("highest_temp"),
        rainy_days.alias("rainy_days"),
        (100 * rainy_days / count("*")).alias("rainy_percent"),
        min_by("source_name", "weather_date").alias("first_source"),
    )


def build_calendar_series(weather: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one weather row per shop and calendar date. Missing days are flagged, not imputed."""
    dates = explode_date_range(calendar.history_start, calendar.forecast_end)
    window_name = when(col("weather_date") < calendar.today, "history").otherwise(
        "forecast"
    )
    return (
        weather.select(SHOP_KEYS)
        .distinct()
        .withColumn("weather_date", dates)
        .join(weather.withColumn("is_present", lit(True)), WEATHER_DAY_KEYS, "left")
        .select(
            *WEATHER_DAY_KEYS,
            window_name.alias("window_name"),
            isnull("is_present").alias("is_missing"),
            "temp_min",
            "temp_avg",
            "temp_max",
            "precipitation",
            precipitation_class(col("precipitation")).alias("precipitation_class"),
        )
    )


def compute_condition_shares(weather: DataFrame) -> DataFrame:
    """Compute the count and share of days with each weather condition per shop."""
    shop_window = Window.partitionBy(SHOP_KEYS)
    frequency_window = shop_window.orderBy(desc("n_days"), "condition_text")
    return (
        weather.filter("condition_text IS NOT NULL")
        .groupBy(*SHOP_KEYS, "condition_text")
        .agg(count("*").alias("n_days"))
        .select(
            "*",
            (col("n_days") / F.sum("n_days").over(shop_window)).alias("share"),
            row_number().over(frequency_window).alias("frequency_rank"),
        )
    )


def compute_temperature_boxplot_stats(weather: DataFrame) -> DataFrame:
    """Compute temperature box plot statistics per shop and condition.

    Uses integer tenths of a degree, so floating-point error cannot turn a value exactly on a
    fence into an outlier.
    """
    valid_weather = weather.filter(
        "condition_text IS NOT NULL AND temp_avg IS NOT NULL"
    )
    temp_tenths = rint(col("temp_avg") * 10).cast("bigint")
    boxplot_stats = compute_boxplot_stats(
        valid_weather, [*SHOP_KEYS, "condition_text"], temp_tenths
    )
    stat_cols = [*QUARTILES, "whisker_low", "whisker_high"]
    return boxplot_stats.withColumns({name: col(name) / 10 for name in stat_cols})


def compute_temperature_anomalies(weather: DataFrame) -> DataFrame:
    """Compute temperature deviations from the standard annual cycle per shop and month."""
    anomaly = col("temp_avg") - col("cycle")
    return (
        weather.filter("temp_avg IS NOT NULL")
        .withColumn("cycle", annual_temperature_cycle("weather_date"))
        .groupBy(*SHOP_KEYS, trunc("weather_date", "month").alias("month_start"))
        .agg(
            count("*").alias("n_days"),
            avg("cycle").alias("mean_cycle"),
            avg(anomaly).alias("mean_anomaly"),
            F.max(F.abs(anomaly)).alias("max_abs_anomaly"),
        )
    )
