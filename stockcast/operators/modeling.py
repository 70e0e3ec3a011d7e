"""Build the modeling table (daily demand joined with weather) and analyze how the two relate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    struct,
    when,
)

from stockcast.functions.dates import is_weekend
from stockcast.functions.numbers import round_to_nine_decimals
from stockcast.functions.stats import pearson, varies
from stockcast.keys import ITEM_KEYS, ITEM_DAY_KEYS, ITEM_NAME_KEYS, SHOP_KEYS
from stockcast.operators import weeks
from stockcast.operators.demand import filter_to_history, aggregate_item_days
from stockcast.operators.weather import MEASURES, WEATHER_COLUMNS, filter_observed
from stockcast.settings import Calendar

# The weather measures that the demand models use.
REGRESSORS = ["temp_avg", "precipitation"]

# Planning assumptions: weekend transactions scale by this factor, and an item's weather sensitivity
# is the fraction of transactions lost per temperature step above the neutral temperature.
WEEKEND_FACTOR = 1.3
NEUTRAL_TEMPERATURE, TEMPERATURE_STEP = 5, 10


def join_weather(
    df: DataFrame,
    weather: DataFrame,
    date_column: str = "sale_date",
    columns: Sequence[str] = tuple(REGRESSORS),
) -> DataFrame:
    """Left-join weather on shop and date; unmatched rows get nulls.

    Weather grows with the number of shops, so it gets no broadcast hint. The week in the join key
    spreads a skewed shop over many partitions, and adaptive execution splits any still too large.
    Unlike a date key, it keeps an item's days adjacent, so they compress and aggregate well.
    """
    daily_weather = weather.selectExpr("shop_id _shop", "weather_date _day", *columns)
    # Use datediff because a direct equality would make the date part of the join key.
    join_condition = expr(
        f"shop_id = _shop AND trunc({date_column}, 'week') = trunc(_day, 'week') "
        f"AND datediff({date_column}, _day) = 0"
    )
    return df.join(daily_weather, join_condition, "left").select(*df.columns, *columns)


def build_modeling_table(
    daily_demand: DataFrame, weather: DataFrame, calendar: Calendar
) -> DataFrame:
    """Join each daily demand row with that day's observed weather, excluding weather forecasts."""
    return join_weather(
        daily_demand, filter_observed(weather, calendar), columns=WEATHER_COLUMNS
    )


def build_training_series(
    sales: DataFrame, weather: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return item-days in the history window, joined with the two weather regressors."""
    return join_weather(
        aggregate_item_days(filter_to_history(sales, calendar)),
        filter_observed(weather, calendar),
    )


def series_from_modeling_table(
    modeling_table: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build the same result as `build_training_series` from a stored modeling table.

    Its rows are already daily, so they are repartitioned by item first and aggregated afterwards.
    """
    daily_aggs = {"daily_demand": "sum(daily_demand)"} | {
        name: f"max({name})" for name in REGRESSORS
    }
    repartitioned = weeks.repartition_by_item(
        filter_to_history(modeling_table, calendar).select(*ITEM_DAY_KEYS, *daily_aggs)
    )
    return weeks.unpack_by_item(
        weeks.pack(repartitioned, ITEM_KEYS, "sale_date", daily_aggs)
    )


def profile_nulls(modeling_table: DataFrame) -> DataFrame:
    """Count nulls per shop and weather column, omitting columns that have none."""
    return (
        modeling_table.groupBy(SHOP_KEYS)
        .agg(
            count("*").alias("n_rows"),
            *[count_if(isnull(name)).alias(name) for name in WEATHER_COLUMNS],
        )
        .unpivot([*SHOP_KEYS, "n_rows"], WEATHER_COLUMNS, "column_name", "n_nulls")
        .filter("n_nulls > 0")
        .select(*SHOP_KEYS, "column_name", "n_nulls", "n_rows")
    )


def _correlation(measure: str) -> Column:
    return F.round(pearson("daily_demand", measure), 3)


def compute_pooled_correlations(modeling_table: DataFrame) -> DataFrame:
    """Correlate each weather measure with demand per shop, pooling all items."""
    correlations = [
        struct(
            lit(measure).alias("driver"),
            count(measure).alias("n_pairs"),
            _correlation(measure).alias("pearson_r"),
        )
        for measure in MEASURES
    ]
    per_shop = modeling_table.groupBy(SHOP_KEYS).agg(
        array(*correlations).alias("results")
    )
    return per_shop.select(*SHOP_KEYS, inline("results"))


def compute_item_correlations(modeling_table: DataFrame) -> DataFrame:
    """Correlate demand with temperature and with precipitation for each item name."""
    return modeling_table.groupBy(ITEM_NAME_KEYS).agg(
        count("temp_avg").alias("n_temp"),
        count("precipitation").alias("n_precip"),
        _correlation("temp_avg").alias("r_temp"),
        _correlation("precipitation").alias("r_precip"),
    )


def fit_temperature_lines(modeling_table: DataFrame, n_points: int = 60) -> DataFrame:
    """Regress demand on temperature per item name; return evenly spaced points on the OLS line."""
    regressions = (
        modeling_table.filter("temp_avg IS NOT NULL")
        .groupBy(ITEM_NAME_KEYS)
        .agg(
            regr_slope("daily_demand", "temp_avg").alias("slope"),
            regr_intercept("daily_demand", "temp_avg").alias("intercept"),
            F.min("temp_avg").alias("coldest"),
            F.max("temp_avg").alias("warmest"),
            varies("temp_avg").alias("has_line"),
        )
        .filter("has_line")
    )
    value_columns = ["slope", "intercept", "grid_temp", "fitted_demand"]
    last_index = n_points - 1
    return (
        regressions.withColumn("point_no", explode(sequence(lit(0), lit(last_index))))
        .withColumn(
            "grid_temp",
            expr(f"coldest + (warmest - coldest) * point_no / {last_index}"),
        )
        .withColumn("fitted_demand", expr("intercept + slope * grid_temp"))
        .select(
            *ITEM_NAME_KEYS,
            "point_no",
            *[round_to_nine_decimals(name).alias(name) for name in value_columns],
        )
    )


def compare_planned_to_actual(
    sales: DataFrame, weather: DataFrame, profiles: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compare each item's actual transactions with those expected from its planning parameters."""
    planning_params = profiles.select(
        *ITEM_KEYS, "base_txn", "weather_sensitivity"
    ).dropna()
    txn_counts = weeks.pack(
        filter_to_history(sales, calendar), ITEM_KEYS, "sale_date", {"actual": "sum(1)"}
    )
    weekday_factor = when(is_weekend("sale_date"), WEEKEND_FACTOR).otherwise(1.0)
    temp_delta = col("temp_avg") - NEUTRAL_TEMPERATURE
    weather_factor = 1 - col("weather_sensitivity") * temp_delta / TEMPERATURE_STEP
    expected = greatest(col("base_txn") * weekday_factor * weather_factor, lit(1.0))
    return (
        join_weather(
            weeks.unpack(txn_counts.join(planning_params, ITEM_KEYS)),
            weather,
            columns=["temp_avg"],
        )
        .filter("temp_avg IS NOT NULL")
        .withColumn("expected", expected)
        .groupBy(ITEM_KEYS)
        .agg(
            count("*").alias("n_days"),
            F.sum("expected").alias("expected_txn"),
            F.sum("actual").alias("actual_txn"),
            expr("avg(abs(expected - actual))").alias("mean_abs_gap"),
        )
    )
