"""Fast approximate statistics across all shops, using fixed-size mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from stockcast.operators.distribution import QUARTILES, quartile_columns

# 2 ** 14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14

# Limits the rank error of an approximate quartile to 1/1,000 of the row count.
QUANTILE_ACCURACY = 1000


def _distinct_sketch(value_col: str, *scope_cols: str) -> Column:
    key_hash = when(col(value_col).isNotNull(), xxhash64(*scope_cols, value_col))
    return hll_sketch_agg(key_hash, SKETCH_BITS)


def profile_monthly_sales(sales: DataFrame) -> DataFrame:
    """Return monthly row counts and approximate distinct transactions, items and item-days.

    An additional `all` row merges the monthly sketches, so the sales are scanned only once.
    """
    sketches = {
        "approx_transactions": _distinct_sketch("transaction_id", "shop_id"),
        "approx_items": _distinct_sketch("item_id", "shop_id"),
        "approx_item_days": _distinct_sketch("item_id", "shop_id", "sale_date"),
    }
    labels = array(date_format("month", "yyyy-MM"), lit("all"))
    default_total_row = sales.sparkSession.sql(
        "SELECT 'all' AS month_label, 0L AS n_rows"
    )
    return (
        sales.filter("sale_date IS NOT NULL")
        .groupBy(trunc("sale_date", "month").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *[sketch.alias(name) for name, sketch in sketches.items()],
        )
        .withColumn("month_label", explode(labels))
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("month_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketches
            ],
        )
    )


def estimate_product_quartiles(daily_demand: DataFrame) -> DataFrame:
    """Return exact min/max and approximate quartiles of daily demand per item across all shops."""
    quartiles = percentile_approx(
        "daily_demand", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    return daily_demand.groupBy("item_id").agg(
        count("*").alias("n_days"),
        F.min("daily_demand").alias("min_demand"),
        *quartile_columns(quartiles),
        F.max("daily_demand").alias("max_demand"),
    )
