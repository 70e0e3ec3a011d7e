"""Tables updated incrementally from the stream of till rows.

Each `track_*` function accepts any stream of till rows. The `stream_*` jobs read the input table
as that stream, process all available data, and return the stored table.

Late rows must still be counted, so no watermark could ever evict state. Sums are therefore
computed per micro-batch and accumulated in the stored table, which is the only state they need.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    min_by,
    next_day,
    posexplode,
    zeroifnull,
)

from stockcast.keys import DAILY_DEMAND_KEYS, ITEM_KEYS, ITEM_DAY_KEYS, SHOP_KEYS
from stockcast.operators import stock
from stockcast.operators.demand import is_complete
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import KeyedTable, Outputs, aggregate_by_key
from stockcast.streaming.runner import (
    process_available_batches,
    open_stream,
    size_partitions_for,
)

SALE_KEY = [*SHOP_KEYS, "transaction_id", "loose_item_id", "loose_date"]

# The current version of a sale is the one that sorts last by these columns.
VERSION_ORDER = ["received_at", "quantity", "sale_date", "item_id"]
VERSION_AGGREGATES = {
    **{
        name: f"max(struct({', '.join(VERSION_ORDER)})).{name}"
        for name in VERSION_ORDER
    },
    "n_rows": "sum(n_rows)",
    "all_units": "sum(all_units)",
}
DAILY_AGGREGATES = {
    "daily_demand": "sum(daily_demand)",
    "n_rows": "sum(n_rows)",
    "last_received_at": "max(last_received_at)",
}
WINDOW_AGGREGATES = {
    "total_demand": "sum(total_demand)",
    "day_bits": "bit_or(day_bits)",
}


def open_sales_stream(
    inputs: Inputs, outputs: Outputs, *more_columns: str
) -> DataFrame:
    """Stream the till rows, selecting the daily demand keys, `quantity` and `more_columns`."""
    return open_stream(
        inputs, "till_rows", outputs, [*DAILY_DEMAND_KEYS, "quantity", *more_columns]
    )


def _aggregate_stream(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    keys: list[str],
    aggregates: dict[str, str],
) -> KeyedTable:
    """Aggregate a stream into a keyed table, merging each micro-batch exactly once."""
    table = outputs.keyed_table(name, keys, aggregates)

    def merge_batch(batch_df: DataFrame, batch_name: str) -> None:
        table.merge(aggregate_by_key(batch_df, keys, aggregates), batch_name)

    process_available_batches(stream, outputs, name, merge_batch)
    return table


def track_daily_demand(sales: DataFrame, outputs: Outputs) -> KeyedTable:
    """Add new till rows to the daily totals in `live_daily_demand`."""
    df = sales.filter(is_complete()).selectExpr(
        *DAILY_DEMAND_KEYS,
        "coalesce(quantity, 0) daily_demand",
        "1 n_rows",
        "received_at last_received_at",
    )
    return _aggregate_stream(
        df, outputs, "live_daily_demand", DAILY_DEMAND_KEYS, DAILY_AGGREGATES
    )


def track_recent_demand(sales: DataFrame, outputs: Outputs) -> KeyedTable:
    """Update `recent_demand` with each item's demand over the 14 days before every Saturday.

    Distinct counts are not additive, so each window tracks its days with sales in a bitmask.
    """
    saturday = next_day("sale_date", "Saturday")
    df = (
        sales.filter(is_complete())
        .withColumn("as_of_date", explode(array(saturday, date_add(saturday, 7))))
        .withColumn("total_demand", zeroifnull("quantity"))
        .withColumn("day_bits", expr("shiftleft(1, datediff(as_of_date, sale_date))"))
    )
    return _aggregate_stream(
        df, outputs, "recent_demand", [*ITEM_KEYS, "as_of_date"], WINDOW_AGGREGATES
    )


def compute_recent_averages(windows: DataFrame) -> DataFrame:
    """Count each `recent_demand` window's days with sales and average its demand over them."""
    df = windows.withColumn("n_days", bit_count("day_bits").cast("bigint")).drop(
        "day_bits"
    )
    return df.withColumn("avg_daily_demand", expr("total_demand / n_days"))


def track_sale_versions(sales: DataFrame, outputs: Outputs) -> KeyedTable:
    """Update `sale_versions` with each sale's latest version and its total rows and units.

    The totals cover all versions. Rows without a transaction ID cannot be re-sent and share one
    record per item and day, keyed by the `loose_` columns.
    """
    versions = sales.filter(is_complete()).selectExpr(
        "*",
        "if(transaction_id IS NULL, item_id, NULL) AS loose_item_id",
        "if(transaction_id IS NULL, sale_date, NULL) AS loose_date",
        "1 AS n_rows",
        "coalesce(quantity, 0) AS all_units",
    )
    return _aggregate_stream(
        versions, outputs, "sale_versions", SALE_KEY, VERSION_AGGREGATES
    )


def compute_deduplicated_demand(versions: DataFrame) -> DataFrame:
    """Count deduplicated sales, their units and the dropped duplicates per item and day."""
    return versions.groupBy(ITEM_DAY_KEYS).agg(
        expr("sum(if(transaction_id IS NULL, n_rows, 1)) AS n_sales"),
        expr(
            "sum(if(transaction_id IS NULL, all_units, coalesce(quantity, 0))) AS daily_demand"
        ),
        expr("sum(if(transaction_id IS NULL, 0, n_rows - 1)) AS n_dropped"),
    )


def _find_first_stockouts(items: DataFrame, count_date: date) -> DataFrame:
    """Return the first day each item's cumulative sales reached its stock, or nulls if never."""
    units_sold = F.sum("units").over(Window.partitionBy(ITEM_KEYS).orderBy("day"))
    stockout_day = expr(
        "if(units IS NOT NULL AND units_sold >= current_stock, day, NULL)"
    )
    return (
        items.select(
            *ITEM_KEYS, "current_stock", posexplode("daily_units").alias("day", "units")
        )
        .withColumn("units_sold", units_sold)
        .groupBy(*ITEM_KEYS, "current_stock")
        .agg(
            date_add(lit(count_date), F.min(stockout_day)).alias("stockout_date"),
            min_by("units_sold", stockout_day).alias("units_sold"),
        )
    )


def track_stockouts(
    sales: DataFrame,
    on_hand: DataFrame,
    outputs: Outputs,
    count_date: date,
    end_date: date,
) -> KeyedTable:
    """Update `stockout_alerts` for stock counted on `count_date`, assuming no replenishment.

    The state holds one sum per item and day, so a late sale or return can shift an alert's date.
    An item that has not sold out, or whose alert was retracted, has a null `stockout_date`.
    """
    n_days = (end_date - count_date).days + 1
    daily_sums = (f"sum(units) FILTER (WHERE day = {day})" for day in range(n_days))
    items = (
        sales.filter(is_complete() & col("sale_date").between(count_date, end_date))
        .withColumn("day", datediff("sale_date", lit(count_date)))
        .withColumn("units", zeroifnull("quantity"))
        .groupBy(ITEM_KEYS)
        .agg(expr(f"array({', '.join(daily_sums)}) AS daily_units"))
    )
    name = f"stockout_alerts/{count_date}_{end_date}"
    table = outputs.keyed_table(name, ITEM_KEYS)

    def upsert_alerts(batch_df: DataFrame, _: str) -> None:
        # The left join forces every updated item to be read, which the state store needs to commit.
        table.merge(
            _find_first_stockouts(batch_df.join(on_hand, ITEM_KEYS, "left"), count_date)
        )

    process_available_batches(items, outputs, name, upsert_alerts)
    return table


def stream_daily_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily demand per item from streaming till rows, including late arrivals."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sales = open_sales_stream(inputs, outputs, "received_at")
    with size_partitions_for(inputs["till_rows"]):
        return track_daily_demand(sales, outputs).read()


def stream_recent_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each item's sliding 14-day demand averages from streaming till rows."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sales = open_sales_stream(inputs, outputs)
    with size_partitions_for(inputs["till_rows"]):
        return compute_recent_averages(track_recent_demand(sales, outputs).read())


def stream_resent_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate re-sent till rows in the stream and report how many were dropped."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sales = open_sales_stream(inputs, outputs, "transaction_id", "received_at")
    with size_partitions_for(inputs["till_rows"]):
        return compute_deduplicated_demand(track_sale_versions(sales, outputs).read())


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compare streaming sales with the previous stock count and return the items that sold out."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    count_date = calendar.days_ago(calendar.days_since_count)
    on_hand = stock.get_opening_stock(inputs["stock_counts"], count_date)
    sales = open_sales_stream(inputs, outputs)
    with size_partitions_for(inputs["till_rows"]):
        alerts = track_stockouts(
            sales, on_hand, outputs, count_date, calendar.history_end
        )
    return alerts.read().filter("stockout_date IS NOT NULL")
