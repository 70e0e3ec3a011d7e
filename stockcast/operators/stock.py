"""Stock count deduplication, coverage checks and days-of-supply estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    datediff,
    desc,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    try_divide,
    when,
    zeroifnull,
)

from stockcast.functions.numbers import rounded_ratio
from stockcast.keys import ITEM_KEYS, RUN_ITEM_KEYS, SHOP_KEYS
from stockcast.operators.demand import is_complete
from stockcast.operators.similarity import find_nearest_neighbours
from stockcast.operators.skew import limit_per_group
from stockcast.session import materialize
from stockcast.settings import Calendar

# Demand lookback window for days of supply, excluding today.
RECENT_DAYS = 14


def filter_counts_by_run_date(stock_counts: DataFrame, run_date: date) -> DataFrame:
    """Return the stock counts submitted for `run_date`, without deduplication."""
    return stock_counts.filter(col("run_date") == run_date)


def deduplicate_stock_counts(
    stock_counts: DataFrame, first_count_wins: bool = False
) -> DataFrame:
    """Keep the last non-null stock count in file order for each run and item.

    Set `first_count_wins` to keep the first instead, as the horizon list and its curves do.
    """
    sort_col = asc("stock_row_id") if first_count_wins else desc("stock_row_id")
    valid_counts = stock_counts.filter(
        "item_id IS NOT NULL AND current_stock IS NOT NULL"
    )
    return limit_per_group(valid_counts, RUN_ITEM_KEYS, [sort_col]).select(
        *RUN_ITEM_KEYS, "item_name", "current_stock"
    )


def get_opening_stock(stock_counts: DataFrame, run_date: date) -> DataFrame:
    """Return each item's deduplicated stock count at the start of `run_date`."""
    return deduplicate_stock_counts(filter_counts_by_run_date(stock_counts, run_date))


def items_without_stock(forecasts: DataFrame, stock: DataFrame) -> DataFrame:
    """Return forecast items that have no stock count in their run to project depletion from."""
    return (
        forecasts.select(RUN_ITEM_KEYS)
        .distinct()
        .join(stock, RUN_ITEM_KEYS, "left_anti")
    )


def find_coverage_gaps(sales: DataFrame, stock_counts: DataFrame) -> DataFrame:
    """Return one row per item and issue: `no_stock`, `no_sales` or `conflicting_counts`."""
    sales_stats = (
        sales.filter("item_id IS NOT NULL")
        .groupBy(ITEM_KEYS)
        .agg(count("*").alias("n_till_rows"))
    )
    stock_stats = (
        stock_counts.filter("item_id IS NOT NULL AND current_stock IS NOT NULL")
        .groupBy(ITEM_KEYS)
        .agg(
            count("*").alias("n_counts"),
            expr("min(current_stock) < max(current_stock)").alias("disagree"),
        )
    )
    issues = array(
        when(isnull("n_counts"), "no_stock"),
        when(isnull("n_till_rows"), "no_sales"),
        when(col("disagree"), "conflicting_counts"),
    )
    return (
        sales_stats.join(stock_stats, ITEM_KEYS, "full")
        .select(
            *ITEM_KEYS,
            explode(array_compact(issues)).alias("issue"),
            "n_till_rows",
            "n_counts",
        )
        .fillna(0, ["n_till_rows", "n_counts"])
    )


def compute_days_of_supply(
    recent_demand: DataFrame, stock_counts: DataFrame
) -> DataFrame:
    """Compute average daily demand and days of supply for each stock row with recent demand rows."""
    aggregates = F.sum("daily_demand").alias("total"), count("*").alias("n_days")
    demand_totals = recent_demand.groupBy(ITEM_KEYS).agg(*aggregates)
    total, n_days = col("total"), col("n_days")
    return stock_counts.join(demand_totals, ITEM_KEYS).select(
        "stock_row_id",
        *ITEM_KEYS,
        "item_name",
        "current_stock",
        rounded_ratio(total, n_days, 1).alias("avg_daily_demand_14d"),
        rounded_ratio(col("current_stock") * n_days, total, 1).alias("est_days_supply"),
    )


def _compute_recent_rates(sales: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the recent demand rate for every item with sales history.

    `recent_days` counts the recent days with sales, and `rate` is the mean demand on those days.
    Days are encoded as a bitmask so that only one row per item is shuffled.
    """
    days_ago = datediff(lit(calendar.today), "sale_date")
    is_recent = days_ago.between(1, RECENT_DAYS)
    day_mask = when(is_recent, call_function("shiftleft", lit(1), days_ago)).otherwise(
        0
    )
    recent_days = bit_count(bit_or(day_mask))
    recent_units = F.sum(when(is_recent, zeroifnull("quantity")))
    return (
        sales.filter(is_complete())
        .groupBy(ITEM_KEYS)
        .agg(
            recent_days.alias("recent_days"),
            try_divide(recent_units, recent_days).alias("rate"),
        )
    )


def estimate_new_items(
    sales: DataFrame,
    stock: DataFrame,
    profiles: DataFrame,
    calendar: Calendar,
    n_neighbours: int = 3,
) -> DataFrame:
    """Estimate demand for stocked, never-sold items as the mean rate of the shop's most similar items."""
    item_vectors = profiles.select(
        *ITEM_KEYS, "profile_id", col("embedding").alias("vector")
    )
    items = materialize(
        item_vectors.join(_compute_recent_rates(sales, calendar), ITEM_KEYS, "left")
        .join(stock.select(*ITEM_KEYS, "current_stock"), ITEM_KEYS, "left")
        .withColumn("is_new", expr("recent_days IS NULL AND current_stock IS NOT NULL"))
        .filter("is_new OR recent_days > 0")
    )
    new_items = items.filter("is_new").select(*ITEM_KEYS, "current_stock", "vector")
    active_items = items.filter("NOT is_new").selectExpr(
        *SHOP_KEYS, "profile_id", "item_id AS neighbour", "rate", "vector"
    )
    mean_rate = avg("rate")
    # Rates that cancel out leave floating-point noise, which must not count as demand.
    positive_rate = when(mean_rate > 1e-12, mean_rate)
    return (
        find_nearest_neighbours(
            new_items,
            active_items,
            SHOP_KEYS,
            "profile_id",
            n_neighbours,
            keep_unmatched=True,
        )
        .groupBy(*ITEM_KEYS, "current_stock")
        .agg(
            count("neighbour").cast("int").alias("n_neighbours"),
            min_by("neighbour", "match_rank").alias("nearest_item_id"),
            mean_rate.alias("est_daily_demand"),
            try_divide("current_stock", positive_rate).alias("est_days_supply"),
        )
    )
