"""Aggregate point-of-sale transactions into daily demand and derived time series.

Two grains are used throughout. *Daily demand rows* keep each spelling of an item's name separate,
for reports by name. *Item-days* aggregate across spellings, for the models. Neither has rows for
days without sales. Filter by date before aggregating so the predicate is pushed down to the scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_format,
    date_sub,
    dayofyear,
    expr,
    lead,
    lit,
    trunc,
    when,
)

from stockcast.functions.dates import day_name, explode_date_range, is_weekend
from stockcast.functions.day_sets import block_key_columns, day_bitmask
from stockcast.functions.stats import centred_mean
from stockcast.keys import (
    DAILY_DEMAND_KEYS,
    ITEM_KEYS,
    ITEM_DAY_KEYS,
    SALES_FILE_KEYS,
    ITEM_ID_NAME_KEYS,
)
from stockcast.operators import weeks
from stockcast.session import compute_partitions
from stockcast.settings import Calendar

_TOTAL_UNITS = "sum(coalesce(quantity, 0))"

# Packed weeks per task. Aggregating this many and sorting their days uses a few hundred megabytes.
WEEKS_PER_TASK = 150_000


def is_complete() -> Column:
    """Check that a sales row has a date, item ID and name. Other rows do not count as demand."""
    return expr(
        "sale_date IS NOT NULL AND item_id IS NOT NULL AND item_name IS NOT NULL"
    )


def total_units() -> Column:
    """Return an aggregate of net units sold; nulls count as zero and returns are subtracted."""
    return expr(_TOTAL_UNITS)


def aggregate_demand_by_week(sales: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Aggregate sales to `daily_demand` per `series_keys` and date, packed into weekly arrays."""
    complete_sales = sales.filter(is_complete())
    return weeks.pack(
        complete_sales, series_keys, "sale_date", {"daily_demand": _TOTAL_UNITS}
    )


def aggregate_daily_demand(sales: DataFrame) -> DataFrame:
    """Aggregate sales to `daily_demand` per shop, date, item ID and exact item name."""
    return weeks.unpack(aggregate_demand_by_week(sales, ITEM_ID_NAME_KEYS)).select(
        *DAILY_DEMAND_KEYS, "daily_demand"
    )


def aggregate_daily_demand_with_counts(sales: DataFrame) -> DataFrame:
    """Aggregate like `aggregate_daily_demand`, adding the source row count as `n_rows`."""
    daily_aggs = {"daily_demand": _TOTAL_UNITS, "n_rows": "count(*)"}
    packed = weeks.pack(
        sales.filter(is_complete()), ITEM_ID_NAME_KEYS, "sale_date", daily_aggs
    )
    return weeks.unpack(packed).select(*DAILY_DEMAND_KEYS, *daily_aggs)


def aggregate_by_file_and_week(sales: DataFrame) -> DataFrame:
    """Compute `units` and `n_rows` per file, item ID, name and week, including incomplete rows."""
    keys = [*SALES_FILE_KEYS, "item_id", "item_name"]
    return weeks.pack(
        sales, keys, "sale_date", {"units": _TOTAL_UNITS}, expr("count(*) n_rows")
    )


def daily_demand_in_date_order(weekly_by_file: DataFrame) -> DataFrame:
    """Build daily demand rows from `aggregate_by_file_and_week`, with consecutive weeks per task.

    Partitions are sized by row count, since the shuffle size understates the unpacked size.
    """
    n_partitions = max(
        compute_partitions(weekly_by_file.sparkSession),
        weekly_by_file.count() // WEEKS_PER_TASK,
    )
    weekday_sums_sql = ", ".join(f"sum(units[{weekday}])" for weekday in range(7))
    packed = (
        weekly_by_file.dropna(subset=[*ITEM_ID_NAME_KEYS, "monday"])
        .withColumn("month", trunc("monday", "month"))
        .repartitionByRange(n_partitions, "month", *ITEM_KEYS)
        .groupBy("month", *ITEM_ID_NAME_KEYS, "monday")
        .agg(expr(f"array({weekday_sums_sql}) daily_demand"))
        .sortWithinPartitions(*ITEM_ID_NAME_KEYS, "monday")
    )
    return weeks.unpack(packed).select(*DAILY_DEMAND_KEYS, "daily_demand")


def aggregate_item_days(sales: DataFrame) -> DataFrame:
    """Aggregate sales to `daily_demand` per item and date, across all spellings of its name."""
    return weeks.unpack(aggregate_demand_by_week(sales, ITEM_KEYS))


def build_item_series(sales: DataFrame) -> DataFrame:
    """Return item-days partitioned by item, for per-item window functions and models."""
    return weeks.unpack_by_item(aggregate_demand_by_week(sales, ITEM_KEYS))


def aggregate_item_days_between(
    sales: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return item-days from `start_date` to `end_date`, partitioned for a join on item and date."""
    filtered_sales = sales.filter(
        is_complete() & col("sale_date").between(start_date, end_date)
    )
    return filtered_sales.groupBy(ITEM_DAY_KEYS).agg(
        total_units().alias("daily_demand")
    )


def filter_since(rows: DataFrame, start_date: date) -> DataFrame:
    """Return rows dated on or after `start_date`."""
    return rows.filter(col("sale_date") >= start_date)


def filter_to_history(rows: DataFrame, calendar: Calendar) -> DataFrame:
    """Return rows within the calendar's history window, which is used for model training."""
    return rows.filter(
        col("sale_date").between(calendar.history_start, calendar.history_end)
    )


def history_days(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Apply `build_item_series` to sales within the calendar's history window."""
    return build_item_series(filter_to_history(sales, calendar))


def compute_history_totals(series: DataFrame) -> DataFrame:
    """Compute each item's `n_days` with sales, `n_weather_days` among them and `history_demand`."""
    return series.groupBy(ITEM_KEYS).agg(
        count("*").alias("n_days"),
        expr("count(temp_avg, precipitation) n_weather_days"),
        F.sum("daily_demand").alias("history_demand"),
    )


def get_history_items(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each item in the history window with its earliest `item_name` and `history_demand`.

    If an item has several names on its first day, the name that sorts first is used.
    """
    return (
        filter_to_history(sales, calendar)
        .filter(is_complete())
        .groupBy(ITEM_ID_NAME_KEYS)
        .agg(F.min("sale_date").alias("first_date"), total_units().alias("units"))
        .groupBy(ITEM_KEYS)
        .agg(
            expr("min(struct(first_date, item_name)).item_name AS item_name"),
            F.sum("units").alias("history_demand"),
        )
    )


def sum_by_weekday(sales: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Compute partial sums of `n_days` with sales and `units` per `series_keys` and `weekday`.

    These few rows per group are enough for a daily mean and much smaller than the daily data.
    """
    n_days = bit_count(bit_or(day_bitmask("sale_date")))
    return (
        sales.filter(is_complete())
        .groupBy(*series_keys, *block_key_columns("sale_date"))
        .agg(n_days.alias("n_days"), total_units().alias("units"))
    )


def weekday_means() -> list[Column]:
    """Return the `weekday_days` and `weekday_means` aggregates over `sum_by_weekday` output.

    Both are arrays starting on Monday. A weekday without sales has 0 days and a null mean.
    """
    day_count_exprs, unit_sum_exprs = (
        [f"sum({name}) FILTER (WHERE weekday = {day})" for day in range(7)]
        for name in ("n_days", "units")
    )
    return [
        expr(
            f"array({', '.join(f'nvl({n}, 0)' for n in day_count_exprs)}) AS weekday_days"
        ),
        expr(
            f"array({', '.join(map(' / '.join, zip(unit_sum_exprs, day_count_exprs)))}) AS weekday_means"
        ),
    ]


def with_rolling_mean(days: DataFrame) -> DataFrame:
    """Add a centred rolling mean over seven item-days, ignoring gaps and requiring four values."""
    item_window = Window.partitionBy(ITEM_KEYS).orderBy("sale_date")
    return days.withColumn(
        "rolling_mean", centred_mean("daily_demand", item_window, 3, min_values=4)
    )


def fill_missing_dates(days: DataFrame, end_date: date) -> DataFrame:
    """Zero-fill each item's series from its first day to `end_date` and add calendar columns.

    Each item-day is exploded over the gap that follows it, avoiding a join with a calendar table.
    """
    next_sale_date = lead("sale_date").over(
        Window.partitionBy(ITEM_KEYS).orderBy("sale_date")
    )
    is_observed = col("day") == col("sale_date")
    return (
        days.filter(col("sale_date") <= end_date)
        .withColumn("gap_end", coalesce(date_sub(next_sale_date, 1), lit(end_date)))
        .withColumn("day", explode_date_range(col("sale_date"), col("gap_end")))
        .select(
            *ITEM_KEYS,
            col("day").alias("sale_date"),
            when(is_observed, col("daily_demand")).otherwise(0).alias("daily_demand"),
            is_observed.alias("is_observed"),
            date_format("day", "MMMM").alias("month_name"),
            day_name(F.weekday("day") + 1).alias("day_name"),
            dayofyear("day").alias("day_of_year"),
            is_weekend("day").alias("is_weekend"),
        )
    )
