"""Risk rankings, roll-ups and chart data derived from `depletion.build_item_outlook`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from stockcast.functions import labels
from stockcast.functions.numbers import UNITS_TYPE, rounded_ratio
from stockcast.keys import ITEM_KEYS, RUN_KEYS, RUN_ITEM_KEYS, SHOP_KEYS, VARIANTS
from stockcast.operators.demand import with_rolling_mean
from stockcast.operators.depletion import filter_counted_items
from stockcast.operators.skew import (
    concat_ordered_values,
    number_rows,
    join_group_aggregates,
)

STATUS_COUNTS = {
    labels.ALERT: "n_alert",
    labels.CAUTION: "n_caution",
    labels.OK: "n_ok",
}


def _with_status(outlook: DataFrame) -> DataFrame:
    status = labels.risk_status(col("days_weather"))
    return filter_counted_items(outlook).withColumns(
        {"days_left": col("days_weather"), "status": status}
    )


def _count_status(status: str) -> Column:
    return count_if(col("status") == status).alias(STATUS_COUNTS[status])


def _mean_forecast(variant: str) -> Column:
    # Divide once, with integer operands, so that equal means compare equal and tie when ranked.
    return expr(f"bigint(total_{variant} * 10) / (n_days * 10) AS avg_{variant}")


def rank_by_urgency(
    items: DataFrame, keys: Sequence[str], rank_column: str = "risk_rank"
) -> DataFrame:
    """Rank items within each group by `days_left`, placing those with no stock-out last."""
    return number_rows(
        items, keys, [asc_nulls_last("days_left"), "item_id"], rank_column
    )


def build_risk_ranking(outlook: DataFrame) -> DataFrame:
    """Rank each run's items by stock-out day under the weather variant, with their risk status."""
    items = _with_status(outlook).select(
        *RUN_ITEM_KEYS,
        "item_name",
        col("current_stock").alias("on_hand"),
        "days_left",
        labels.format_days_label(col("days_left"), col("horizon")).alias("days_label"),
        "status",
        _mean_forecast("weather"),
    )
    return rank_by_urgency(items, RUN_KEYS).select(
        *RUN_ITEM_KEYS, "risk_rank", *items.columns[3:]
    )


def build_report_index(outlook: DataFrame) -> DataFrame:
    """Return each run's window, status counts, most urgent item and number of uncounted items."""
    has_stock_count = isnotnull("current_stock")
    days_left = col("days_weather")
    most_urgent = F.min(
        when(has_stock_count, struct(days_left.isNull(), days_left, "item_id"))
    )
    return (
        outlook.withColumn(
            "status", when(has_stock_count, labels.risk_status(days_left))
        )
        .groupBy(*RUN_KEYS, "window_start", "window_end", "horizon")
        .agg(
            *map(_count_status, STATUS_COUNTS),
            most_urgent["item_id"].alias("first_item_id"),
            count_if(~has_stock_count).alias("n_uncounted"),
        )
    )


def build_status_narrative(outlook: DataFrame) -> DataFrame:
    """Return item names, most urgent first, and reorder advice per run and status."""
    items = _with_status(outlook).selectExpr(
        *RUN_ITEM_KEYS,
        "status",
        "days_left IS NULL lasts",
        "days_left",
        "nvl(item_name, item_id) name",
    )
    return concat_ordered_values(
        items, [*RUN_KEYS, "status"], ["lasts", "days_left", "item_id"], "name"
    ).select(
        *RUN_KEYS,
        "status",
        col("n_entries").alias("n_items"),
        col("entries").alias("item_names"),
        labels.reorder_advice(col("status")).alias("advice"),
    )


def compute_forecast_means(outlook: DataFrame) -> DataFrame:
    """Compute each item's mean daily forecast for both models, ranked by urgency and by demand."""
    items = _with_status(outlook).select(
        *RUN_ITEM_KEYS, "n_days", *map(_mean_forecast, VARIANTS), "days_left"
    )
    by_urgency = rank_by_urgency(items, RUN_KEYS, "urgency_rank")
    return number_rows(
        by_urgency, RUN_KEYS, [desc("avg_weather"), "item_id"], "demand_rank"
    )


def compute_forecast_means_by_name(forecasts: DataFrame) -> DataFrame:
    """Compute both models' mean daily forecast per run and item name, including uncounted items."""
    n_days = count("*")
    means = [
        rounded_ratio(F.sum(f"forecast_{v}"), n_days, 1).alias(f"avg_{v}")
        for v in VARIANTS
    ]
    named_forecasts = forecasts.filter("item_name IS NOT NULL")
    return named_forecasts.groupBy(*RUN_KEYS, "item_name").agg(
        n_days.alias("n_days"), *means
    )


def collect_forecast_lists(forecasts: DataFrame) -> DataFrame:
    """Collect a single run's forecasts into date-ordered arrays per item.

    Each row has `item_name`, `baseline_forecasts` and `weather_forecasts`.
    """
    values = [
        col(f"forecast_{variant}").cast("double").alias(variant) for variant in VARIANTS
    ]
    sorted_forecasts = sort_array(collect_list(struct("forecast_date", *values)))
    forecast_arrays = [
        sorted_forecasts[variant].alias(f"{variant}_forecasts") for variant in VARIANTS
    ]
    return forecasts.groupBy(ITEM_KEYS).agg(
        F.min("item_name").alias("item_name"), *forecast_arrays
    )


def build_chart_bars(summary: DataFrame) -> DataFrame:
    """Derive bar heights and colours from the summary's labels, capping heights at horizon + 1."""
    max_height = col("horizon") + 1
    stockout_days = {
        variant: labels.parse_days_label(col(f"label_{variant}"))
        for variant in VARIANTS
    }
    bar_heights = {
        variant: least(day, max_height) for variant, day in stockout_days.items()
    }
    return summary.select(
        *RUN_ITEM_KEYS,
        *[height.alias(f"bar_{variant}") for variant, height in bar_heights.items()],
        (bar_heights["weather"] == max_height).alias("at_ceiling"),
        labels.colour_band(stockout_days["weather"]).alias("band"),
    )


def build_chain_rollup(outlook: DataFrame) -> DataFrame:
    """Roll up shops at risk, shortfall and the first shop to stock out per run date and item ID."""
    earliest_stockout = F.min(
        when(isnotnull("days_left"), struct("days_left", "shop_id"))
    )
    shortfall = greatest(col("total_weather") - col("current_stock"), lit(0))
    return (
        _with_status(outlook)
        .groupBy("run_date", "item_id")
        .agg(
            count("*").alias("n_shops"),
            _count_status(labels.ALERT),
            _count_status(labels.CAUTION),
            F.sum(shortfall).cast(UNITS_TYPE).alias("units_short"),
            earliest_stockout.getField("days_left").alias("earliest_day"),
            earliest_stockout.getField("shop_id").alias("earliest_shop_id"),
        )
    )


def filter_latest_runs(forecasts: DataFrame) -> DataFrame:
    """Return the forecast rows of each shop's most recent run."""
    latest_run = F.max("run_date").alias("latest_run")
    with_latest_run = join_group_aggregates(
        forecasts, forecasts, SHOP_KEYS, "item_id", [latest_run]
    )
    return with_latest_run.filter("run_date >= latest_run").select(forecasts.columns)


def union_history_and_forecast(item_days: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Union each forecast item's smoothed history before the run date with its forecasts.

    `forecasts` must contain one run per shop.
    """
    items = forecasts.select(RUN_ITEM_KEYS).distinct()
    history = with_rolling_mean(
        item_days.join(items, ITEM_KEYS).filter("sale_date < run_date")
    ).selectExpr(
        *ITEM_KEYS,
        "sale_date series_date",
        "'history' segment",
        "daily_demand",
        "rolling_mean",
    )
    future = forecasts.selectExpr(
        *ITEM_KEYS,
        "forecast_date series_date",
        "'forecast' segment",
        "forecast_baseline",
        "forecast_weather",
    )
    return history.unionByName(future, allowMissingColumns=True)
