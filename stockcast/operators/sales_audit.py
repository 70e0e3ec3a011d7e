"""Profiles and checks of raw till rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    grouping,
    length,
    lit,
    lpad,
    map_from_arrays,
    struct,
    to_date,
    unix_date,
    when,
)

from stockcast.functions.dates import is_weekend, month_name
from stockcast.functions.day_sets import BLOCK_KEYS, block_key_columns, day_bitmask
from stockcast.keys import (
    ITEM_KEYS,
    ITEM_NAME_KEYS,
    SALES_FILE_KEYS,
    SHOP_KEYS,
    ITEM_ID_NAME_KEYS,
)
from stockcast.operators.demand import is_complete
from stockcast.operators.skew import limit_per_group, number_by_section
from stockcast.session import compute_partitions, materialize

TRANSACTION_DIGITS = 7
_MAX_DATE_SENTINEL = 2**31 - 1

# About this many transaction ids are held by one task to tell them apart.
IDS_PER_TASK = 1_000_000


def _date_span() -> list[Column]:
    return [
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    ]


def rows_per_file(file_weeks: DataFrame) -> DataFrame:
    """How many rows each sales file brought, from `demand.file_weeks`."""
    return file_weeks.groupBy(SALES_FILE_KEYS).agg(F.sum("n_rows").alias("n_rows"))


def audit_files(sales: DataFrame) -> DataFrame:
    """Per sales file: its rows, and how many are incomplete, repeat an id or arrived late."""
    files = materialize(
        sales.groupBy(SALES_FILE_KEYS).agg(
            count("*").alias("n_rows"),
            count_if(~is_complete()).alias("n_incomplete"),
            count("transaction_id").alias("n_ids"),
            count_if(to_date("received_at") > col("sale_date")).alias("n_late"),
            *_date_span(),
        )
    )
    # As a struct, a key with a null in it finds its match too.
    key = struct(*SALES_FILE_KEYS).alias("file")
    distinct = _count_distinct_ids(sales, files).select(key, "n_distinct")
    counts = [
        "n_rows",
        "n_incomplete",
        "n_ids - nvl(n_distinct, 0) n_repeated_ids",
        "n_late",
    ]
    audited = files.select("*", key).join(distinct, "file", "left")
    return audited.selectExpr(*SALES_FILE_KEYS, *counts, "first_date", "last_date")


def _count_distinct_ids(sales: DataFrame, files: DataFrame) -> DataFrame:
    """Each file's `n_distinct` transaction ids, in tasks sized by the `n_ids` of the `files`.

    Ids seldom repeat, so they are shuffled before they are compared. A file with too many for
    one task is cut into slices by their hash; there is at most one such file per task.
    """
    (n_ids,) = files.selectExpr("nvl(sum(n_ids), 0)").first()
    n_tasks = max(compute_partitions(sales.sparkSession), n_ids // IDS_PER_TASK)
    sliced = files.selectExpr(
        *SALES_FILE_KEYS, f"ceil(n_ids / {IDS_PER_TASK}) n_slices"
    )
    slice_no = "pmod(xxhash64(transaction_id), nvl(n_slices, 1)) slice_no"
    return (
        sales.filter("transaction_id IS NOT NULL")
        .join(broadcast(sliced.filter("n_slices > 1")), SALES_FILE_KEYS, "left")
        .selectExpr(*SALES_FILE_KEYS, slice_no, "transaction_id")
        .repartition(n_tasks, *SALES_FILE_KEYS, "slice_no")
        .distinct()
        .groupBy(SALES_FILE_KEYS)
        .agg(count("*").alias("n_distinct"))
    )


def profile_shops(sales: DataFrame) -> DataFrame:
    """Per shop: rows, date range and items, and its daily rows against a full item-by-day grid."""
    span = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    cells = sales.groupBy(*ITEM_ID_NAME_KEYS, *block_key_columns("sale_date")).agg(
        count("*").alias("n_rows"),
        *_date_span(),
        bit_or(when(is_complete(), day_bitmask("sale_date")).otherwise(0)).alias(
            "days"
        ),
    )
    # The grid's two margins: a row for each item, and one for each block of dates.
    margins = cells.groupingSets(
        [ITEM_KEYS, [*SHOP_KEYS, *BLOCK_KEYS]], *ITEM_KEYS, *BLOCK_KEYS
    ).agg(
        (grouping("item_id") == 1).alias("is_block"),
        F.sum("n_rows").alias("n_rows"),
        *span,
        F.sum(bit_count("days")).alias("n_daily_rows"),
        bit_count(bit_or("days")).alias("n_days"),
    )

    def over_blocks(name: str) -> Column:
        return expr(f"sum({name}) FILTER (WHERE is_block)")

    n_sold_items = expr("count_if(NOT is_block AND n_days > 0)")
    return margins.groupBy(SHOP_KEYS).agg(
        over_blocks("n_rows").alias("n_rows"),
        *span,
        count("item_id").alias("n_items"),
        over_blocks("n_daily_rows").alias("n_daily_rows"),
        over_blocks("n_days").alias("n_days"),
        (over_blocks("n_days") * n_sold_items).alias("grid_size"),
    )


def preview(sales: DataFrame, n_rows: int = 8) -> DataFrame:
    """Each shop's first rows by arrival, in an order that does not depend on storage."""
    shown = ["transaction_id", "sale_date", "item_id", "item_name", "quantity"]
    order = [asc_nulls_last(name) for name in ("received_at", *shown)]
    return limit_per_group(sales, SHOP_KEYS, order, n_rows, "row_no").select(
        *SHOP_KEYS, "row_no", *shown
    )


def get_first_item_names(sales: DataFrame) -> DataFrame:
    """Per item: the name it was first sold under, its date range and its number of spellings."""
    spellings = (
        sales.filter(is_complete()).groupBy(ITEM_ID_NAME_KEYS).agg(*_date_span())
    )
    return spellings.groupBy(ITEM_KEYS).agg(
        F.min(struct("first_date", "item_name"))
        .getField("item_name")
        .alias("item_name"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        count("*").alias("n_names"),
    )


def renumber_transactions(
    sales: DataFrame, spread_by: Column | None = None
) -> DataFrame:
    """Give each shop's rows gapless ids like `T0000001`, in date order.

    `spread_by` is a repeatable value that differs between identical rows, such as their position
    in the file. With it, even a flood of copies of one row is sorted by many tasks.
    """
    kept = ["sale_date", "item_id", "transaction_id", "quantity"]
    rows = sales.select(
        *SHOP_KEYS, *kept, (lit(0) if spread_by is None else spread_by).alias("copy")
    )
    day = coalesce(unix_date("sale_date"), lit(_MAX_DATE_SENTINEL))
    order = [asc_nulls_last(name) for name in (*kept[1:], "copy")]
    digits = col("number").cast("string")
    padded = lpad(digits, greatest(length(digits), lit(TRANSACTION_DIGITS)), "0")
    numbered = number_by_section(rows, SHOP_KEYS, day, order, "number")
    return numbered.select(*SHOP_KEYS, concat(lit("T"), padded).alias("new_id"), *kept)


def filter_by_file_year(sales: DataFrame, year: int) -> DataFrame:
    """The rows that came in a year's monthly files, whatever their own date."""
    name = col("source_file")
    return sales.filter(name.startswith("sales_") & name.endswith(f"_{year}.csv"))


def count_transactions_by_month(sales: DataFrame, months: Sequence[int]) -> DataFrame:
    """Each shop's transactions in each of `months`; null for a month without any row."""
    counts = [
        expr(
            f"sum(if(month(sale_date) = {month}, int(transaction_id IS NOT NULL), NULL))"
        )
        for month in months
    ]
    per_month = map_from_arrays(lit(list(months)), array(*counts))
    return (
        sales.groupBy(SHOP_KEYS)
        .agg(per_month.alias("per_month"))
        .select(*SHOP_KEYS, explode("per_month").alias("month_no", "n_transactions"))
        .select(
            *SHOP_KEYS,
            "month_no",
            month_name("month_no").alias("month_name"),
            "n_transactions",
        )
    )


def count_transactions_by_item(sales: DataFrame) -> DataFrame:
    """Each item name's transactions, and how many of them fell on a weekend."""
    on_weekend = when(is_weekend("sale_date"), col("transaction_id"))
    return (
        sales.filter("item_name IS NOT NULL")
        .groupBy(ITEM_NAME_KEYS)
        .agg(
            count("transaction_id").alias("n_transactions"),
            count(on_weekend).alias("n_weekend"),
        )
    )
