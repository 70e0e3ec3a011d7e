"""Totals, trends and weekday patterns of daily demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, desc, get, posexplode

from stockcast.functions.dates import DAY_NAMES, day_name, week_label
from stockcast.functions.numbers import rounded_ratio
from stockcast.keys import ITEM_NAME_KEYS, SHOP_KEYS, ITEM_ID_NAME_KEYS
from stockcast.operators.demand import weekday_means, sum_by_weekday
from stockcast.operators.distribution import compute_boxplot_stats, describe
from stockcast.operators.skew import number_rows


def _rounded_mean() -> Column:
    return rounded_ratio(F.sum("daily_demand"), count("*"), 1)


def summarize_by_item(daily_demand: DataFrame) -> DataFrame:
    """Compute total, mean, min and max demand per item name, ranked by total within each shop."""
    totals = daily_demand.groupBy(ITEM_NAME_KEYS).agg(
        F.sum("daily_demand").alias("total_sold"),
        count("*").alias("n_days"),
        _rounded_mean().alias("avg_per_day"),
        F.min("daily_demand").alias("min_day"),
        F.max("daily_demand").alias("max_day"),
    )
    return number_rows(
        totals, SHOP_KEYS, [desc("total_sold"), "item_name"], "sales_rank"
    )


def compute_weekly_trend(daily_demand: DataFrame) -> DataFrame:
    """Compute the total and mean of daily demand rows per shop and week."""
    return daily_demand.groupBy(
        *SHOP_KEYS, week_label("sale_date").alias("week_label")
    ).agg(
        F.sum("daily_demand").alias("total_demand"),
        _rounded_mean().alias("avg_daily_demand"),
    )


def compute_weekday_profile(sales: DataFrame) -> DataFrame:
    """Aggregate sales to each shop's mean daily item demand on all seven weekdays; flag peaks."""
    weekday_stats = (
        sum_by_weekday(sales, ITEM_ID_NAME_KEYS)
        .groupBy(SHOP_KEYS)
        .agg(*weekday_means())
    )
    weekday_no = col("weekday") + 1
    mean = get("weekday_means", "weekday")
    return weekday_stats.select(
        "*", posexplode("weekday_days").alias("weekday", "n_rows")
    ).select(
        *SHOP_KEYS,
        weekday_no.alias("weekday_no"),
        day_name(weekday_no).alias("day_name"),
        "n_rows",
        mean.alias("avg_demand"),
        mean.eqNullSafe(array_max("weekday_means")).alias("is_peak"),
    )


def pivot_by_weekday(sales: DataFrame) -> DataFrame:
    """Pivot sales to mean daily demand per item name and weekday; null where there are no sales."""
    means = (
        sum_by_weekday(sales, ITEM_ID_NAME_KEYS)
        .groupBy(ITEM_NAME_KEYS)
        .agg(*weekday_means())
    )
    columns = [
        f"weekday_means[{day}] AS {name.lower()}" for day, name in enumerate(DAY_NAMES)
    ]
    return means.selectExpr(*ITEM_NAME_KEYS, *columns)


def compute_demand_boxplot_stats(daily_demand: DataFrame) -> DataFrame:
    """Compute box plot statistics of daily demand per item name."""
    return compute_boxplot_stats(daily_demand, ITEM_NAME_KEYS, col("daily_demand"))


def describe_demand(daily_demand: DataFrame) -> DataFrame:
    """Compute exact descriptive statistics over all daily demand rows."""
    column_mapping = {name: f"{name}_demand" for name in ("mean", "std", "min", "max")}
    return describe(daily_demand, col("daily_demand")).withColumnsRenamed(
        column_mapping
    )
