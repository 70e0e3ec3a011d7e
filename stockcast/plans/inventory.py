"""Inventory jobs: SQL reporting tables, days of supply and missing stock counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators import demand, stock
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import Outputs

TABLE_TOTALS_SQL = """
SELECT table_name, shop_id, count(*) AS n_rows, count(DISTINCT item_id) AS n_items,
       sum(coalesce(units, 0)) AS total_units
FROM (
    SELECT 'daily_sales' AS table_name, shop_id, item_id, daily_demand AS units FROM daily_sales
    UNION ALL
    SELECT 'stock_snapshot', shop_id, item_id, current_stock FROM stock_snapshot
)
GROUP BY table_name, shop_id
"""


def load_report_tables(
    daily_demand: DataFrame, stock_counts: DataFrame, outputs: Outputs
) -> None:
    """Overwrite `daily_sales` and `stock_snapshot`, and register them in the catalog."""
    outputs.save("daily_sales", daily_demand, stock_snapshot=stock_counts)
    for name in ("daily_sales", "stock_snapshot"):
        outputs.table(name).register(name)


def inventory_store_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Load daily demand and today's stock into two catalog tables for SQL reports.

    The tables are then reloaded from their own contents and aggregated per shop in SQL, to show
    that each load overwrites the previous one. Use `load_report_tables` for a single load.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    stock_counts = stock.filter_counts_by_run_date(
        inputs["stock_counts"], calendar.today
    )
    load_report_tables(
        demand.aggregate_daily_demand(inputs["till_rows"]), stock_counts, outputs
    )
    load_report_tables(outputs["daily_sales"], outputs["stock_snapshot"], outputs)
    return spark.sql(TABLE_TOTALS_SQL)


def days_of_supply(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Divide each of today's stock counts by the item's mean demand over the last 14 days."""
    inputs = Inputs(spark, data_dir)
    stock_counts = stock.filter_counts_by_run_date(
        inputs["stock_counts"], calendar.today
    )
    recent_sales = demand.filter_since(
        inputs["till_rows"], calendar.days_ago(stock.RECENT_DAYS)
    )
    return stock.compute_days_of_supply(
        demand.aggregate_daily_demand(recent_sales), stock_counts
    )


def stock_coverage_gaps(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Find items with sales but no stock count, stock but no sales, or conflicting stock counts."""
    inputs = Inputs(spark, data_dir)
    stock_counts = stock.filter_counts_by_run_date(
        inputs["stock_counts"], calendar.today
    )
    return stock.find_coverage_gaps(inputs["till_rows"], stock_counts)


def new_item_demand_estimate(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate demand and days of supply for items with no sales history, using similar items.

    An item's nearest neighbors are the three items in the same shop with the most similar
    descriptions, among those sold in the last 14 days.
    """
    inputs = Inputs(spark, data_dir)
    on_hand = stock.get_opening_stock(inputs["stock_counts"], calendar.today)
    return stock.estimate_new_items(
        inputs["till_rows"], on_hand, inputs["item_profiles"], calendar
    )
