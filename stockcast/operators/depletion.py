"""Simulate stock depletion against forecasts or actual sales.

`forecasts` has one row per run, item and forecast_date, with non-negative decimal columns
forecast_baseline and forecast_weather. `stock` has one row per run and item. Sums use integer
tenths, so exact depletion counts as a stock-out. Window functions partition by run and item.

A run's forecast window is derived from all of its forecasts, which may start late or skip days.
Pass `calendar` to skip that step when every item is known to cover its forecast window.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    date_add,
    date_sub,
    expr,
    inline,
    least,
    lit,
    struct,
    when,
)

from stockcast.functions.dates import day_number, explode_date_range
from stockcast.functions.labels import format_days_label
from stockcast.functions.numbers import UNITS_TYPE
from stockcast.keys import ITEM_DAY_KEYS, RUN_KEYS, RUN_ITEM_KEYS, VARIANTS
from stockcast.operators.skew import number_rows, join_group_aggregates
from stockcast.session import materialize
from stockcast.settings import Calendar


def with_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Add a constant `run_date` column, assigning rows to their shop's run on that date."""
    return df.withColumn("run_date", lit(run_date))


def _cumulative_window(date_column: str) -> WindowSpec:
    item_window = Window.partitionBy(RUN_ITEM_KEYS).orderBy(date_column)
    return item_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _with_running_totals(forecasts: DataFrame) -> DataFrame:
    """Add each variant's cumulative forecast through the row's date, in tenths of a unit."""
    cumulative_window = _cumulative_window("forecast_date")
    return forecasts.withColumns(
        {
            f"tenths_{v}": expr(f"sum(bigint(forecast_{v} * 10))").over(
                cumulative_window
            )
            for v in VARIANTS
        }
    )


def _join_stock(forecasts: DataFrame, stock: DataFrame) -> DataFrame:
    # Use a sort-merge join, since the forecasts are already sorted by item. Their files are small
    # enough that Spark might otherwise broadcast them.
    return _with_running_totals(forecasts).join(stock.hint("merge"), RUN_ITEM_KEYS)


def _remaining_stock(variant: str) -> Column:
    """Return the remaining stock, clamped at zero.

    Forecasts are never negative, so clamping the running total equals clamping day by day.
    """
    return expr(f"greatest(current_stock * 10L - tenths_{variant}, 0) * 0.1").cast(
        UNITS_TYPE
    )


def _stockout_date(variant: str) -> Column:
    return expr(
        f"min(if(tenths_{variant} >= current_stock * 10L, forecast_date, NULL))"
    )


def _forecast_window_literals(calendar: Calendar) -> dict[str, Column]:
    return {
        "window_start": lit(calendar.today),
        "window_end": lit(calendar.forecast_end),
        "horizon": lit(calendar.horizon_days),
    }


def compute_daily_depletion(
    forecasts: DataFrame, stock: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Return each stocked item's forecast rows with the units remaining under both variants.

    `item_name` comes from `forecasts` if it has that column, and from `stock` otherwise.
    """
    if "item_name" in forecasts.columns:
        stock = stock.drop("item_name")
    if calendar:
        stock = stock.withColumns(_forecast_window_literals(calendar))
    else:
        window_start = F.min("forecast_date").alias("window_start")
        stock = join_group_aggregates(
            stock, forecasts, RUN_KEYS, "item_id", [window_start]
        )
    return _join_stock(forecasts, stock).select(
        *RUN_ITEM_KEYS,
        "item_name",
        "forecast_date",
        day_number("forecast_date", "window_start").alias("day_no"),
        *[f"forecast_{variant}" for variant in VARIANTS],
        *[
            _remaining_stock(variant).alias(f"remaining_{variant}")
            for variant in VARIANTS
        ],
    )


def build_depletion_curves(daily_depletion: DataFrame, stock: DataFrame) -> DataFrame:
    """Convert `compute_daily_depletion` output to curves by `curve_date`.

    Each curve starts at full stock on the day before the run.
    """
    remaining_columns = [f"remaining_{variant}" for variant in VARIANTS]
    initial_stock = [col("current_stock").cast(UNITS_TYPE) for _ in remaining_columns]
    start_points = stock.select(*RUN_ITEM_KEYS, date_sub("run_date", 1), *initial_stock)
    return daily_depletion.selectExpr(
        *RUN_ITEM_KEYS, "forecast_date curve_date", *remaining_columns
    ).union(start_points)


def compute_item_stockouts(forecasts: DataFrame, stock: DataFrame) -> DataFrame:
    """Return stock, date coverage and each variant's total and stock-out date per run and item.

    The stock-out date is null if the stock outlasts the forecast or the item has no stock count.
    """
    return (
        _with_running_totals(forecasts.drop("item_name"))
        .join(stock, RUN_ITEM_KEYS, "left")
        .groupBy(*RUN_ITEM_KEYS, "item_name", "current_stock")
        .agg(
            count("*").cast("int").alias("n_days"),
            F.min("forecast_date").alias("first_date"),
            F.max("forecast_date").alias("last_date"),
            *[
                expr(f"max(tenths_{v}) * 0.1").cast(UNITS_TYPE).alias(f"total_{v}")
                for v in VARIANTS
            ],
            *[_stockout_date(variant).alias(f"date_{variant}") for variant in VARIANTS],
        )
    )


def build_item_outlook(
    forecasts: DataFrame, stock: DataFrame, calendar: Calendar | None = None
) -> DataFrame:
    """Extend `compute_item_stockouts` with each run's forecast window, for summaries and reports.

    Adds the run's window_start (day 1), window_end and horizon (the maximum `n_days` of any item),
    and the item's stock-out day per variant with day_shift, their difference.
    """
    items = compute_item_stockouts(forecasts, stock)
    if calendar:
        items = items.withColumns(_forecast_window_literals(calendar))
    else:
        run_window_aggs = [
            F.min("first_date").alias("window_start"),
            F.max("last_date").alias("window_end"),
            F.max("n_days").alias("horizon"),
        ]
        items = materialize(items)
        items = join_group_aggregates(
            items, items, RUN_KEYS, "item_id", run_window_aggs
        )
    stockout_days = {
        f"days_{variant}": day_number(f"date_{variant}", "window_start")
        for variant in VARIANTS
    }
    return items.withColumns(stockout_days).withColumn(
        "day_shift", expr("days_weather - days_baseline")
    )


def filter_counted_items(items: DataFrame) -> DataFrame:
    """Filter `compute_item_stockouts` or `build_item_outlook` rows to those with a stock count."""
    return items.filter("current_stock IS NOT NULL")


def get_uncounted_item_keys(items: DataFrame) -> DataFrame:
    """Return the keys of items without a stock count, whose depletion cannot be computed."""
    return items.filter("current_stock IS NULL").select(RUN_ITEM_KEYS)


def summarize_stockouts(outlook: DataFrame) -> DataFrame:
    """Return days until stock-out under each model, as numbers and labels."""
    horizon = col("horizon")
    return filter_counted_items(outlook).select(
        *RUN_ITEM_KEYS,
        "item_name",
        "current_stock",
        horizon,
        "days_baseline",
        "days_weather",
        *[
            format_days_label(col(f"days_{variant}"), horizon).alias(f"label_{variant}")
            for variant in VARIANTS
        ],
        "day_shift",
    )


def build_horizon_list(stockouts: DataFrame) -> DataFrame:
    """Rank each run's `compute_item_stockouts` rows by days until stock-out.

    Days are counted from the run date, using the weather variant.
    """
    days_left = day_number("date_weather", "run_date")
    items = filter_counted_items(stockouts).select(
        *RUN_ITEM_KEYS,
        "item_name",
        "current_stock",
        days_left.alias("days_left"),
        format_days_label(days_left, col("n_days")).alias("days_label"),
    )
    return number_rows(
        items, RUN_KEYS, [asc_nulls_last("days_left"), "item_id"], "list_position"
    )


def build_at_risk_curves(
    forecasts: DataFrame, stock: DataFrame, within_days: int
) -> DataFrame:
    """Build depletion curves for items that stock out within `within_days` days.

    Each curve starts at full stock on the day before the run.
    """
    item_window = Window.partitionBy(RUN_ITEM_KEYS)
    stockout_day = day_number(_stockout_date("weather").over(item_window), "run_date")
    is_first = col("forecast_date") == F.min("forecast_date").over(item_window)

    def make_point(curve_date: Column, remaining: Column) -> Column:
        return struct(curve_date.alias("curve_date"), remaining.alias("remaining"))

    start_point = make_point(
        date_sub("run_date", 1), col("current_stock").cast(UNITS_TYPE)
    )
    forecast_point = make_point(col("forecast_date"), _remaining_stock("weather"))
    points = when(col("is_first"), array(start_point, forecast_point)).otherwise(
        array(forecast_point)
    )
    return (
        _join_stock(forecasts, stock.drop("item_name"))
        .withColumns({"stockout_day": stockout_day, "is_first": is_first})
        .filter(col("stockout_day") <= within_days)
        .select(*RUN_ITEM_KEYS, inline(points))
    )


def compute_cumulative_sales(
    items: DataFrame, item_days: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return cumulative `units_sold` per run, item and date from `start_date` to `end_date`."""
    return (
        items.withColumn("sale_date", explode_date_range(start_date, end_date))
        .join(item_days, ITEM_DAY_KEYS, "left")
        .fillna(0, ["daily_demand"])
        .withColumn(
            "units_sold", F.sum("daily_demand").over(_cumulative_window("sale_date"))
        )
    )


def sold_out_date() -> Column:
    """Return an aggregate for the first stock-out date in `compute_cumulative_sales` output."""
    return expr("min(if(units_sold >= current_stock, sale_date, NULL))")


def replay_sales(stock: DataFrame, item_days: DataFrame, n_days: int) -> DataFrame:
    """Deplete each stock count by actual daily demand, clamped at zero; returns add stock back.

    Demand during a stock-out is treated as lost sales. Their total is the largest deficit of the
    unclamped balance so far, and adding that back is equivalent to clamping day by day.
    """
    balance = col("current_stock") - col("units_sold")
    lost_sales = -least(F.min(balance).over(_cumulative_window("sale_date")), lit(0))
    return compute_cumulative_sales(
        stock, item_days, col("run_date"), date_add("run_date", n_days - 1)
    ).select(
        *RUN_ITEM_KEYS,
        day_number("sale_date", "run_date").alias("day_no"),
        "daily_demand",
        (balance + lost_sales).alias("remaining"),
    )
