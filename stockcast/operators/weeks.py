"""Pack daily values into weekly rows of seven-element arrays.

Shuffle cost scales with row count, and key columns make up most of a daily row. Aggregating and
repartitioning weekly rows before unpacking them shuffles far fewer rows for the same result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_add,
    date_sub,
    expr,
    get,
    isnotnull,
    posexplode,
    weekday,
)
from pyspark.sql.types import ArrayType

from stockcast.keys import ITEM_KEYS
from stockcast.session import SORTED_BYTES_PER_TASK, compute_partitions, input_bytes


def pack(
    df: DataFrame,
    keys: Sequence[str],
    day: str,
    daily: Mapping[str, str],
    *weekly: Column,
) -> DataFrame:
    """Aggregate to one row per key and week, identified by `monday`.

    Each `daily` SQL aggregate becomes an array with one element per day of the week. Any `weekly`
    aggregates are computed over the whole week.
    """

    def build_weekday_aggs(agg_sql: str) -> str:
        return ", ".join(f"{agg_sql} FILTER (WHERE weekday = {n})" for n in range(7))

    array_cols = [
        expr(f"array({build_weekday_aggs(sql)})").alias(name)
        for name, sql in daily.items()
    ]
    return (
        df.withColumn("weekday", weekday(day))
        .groupBy(*keys, date_sub(day, "weekday").alias("monday"))
        .agg(*array_cols, *weekly)
    )


def unpack(weekly_df: DataFrame) -> DataFrame:
    """Explode to one row per key and `sale_date`, dropping days that are null in the first array."""
    first_col, *other_cols = (
        field.name
        for field in weekly_df.schema
        if isinstance(field.dataType, ArrayType)
    )
    keys = weekly_df.drop("monday", first_col, *other_cols).columns
    exploded = weekly_df.select(
        *keys, "monday", *other_cols, posexplode(first_col).alias("weekday", first_col)
    )
    return exploded.filter(isnotnull(first_col)).select(
        *keys,
        date_add("monday", "weekday").alias("sale_date"),
        first_col,
        *[get(name, "weekday").alias(name) for name in other_cols],
    )


def repartition_by_item(df: DataFrame) -> DataFrame:
    """Repartition by item key. Spark skips the shuffle if the partitioning already matches.

    Per-item work is compute-heavy for its size, so an explicit partition count prevents size-based
    coalescing. The count scales with the input so that each task can sort its rows in memory.
    """
    sort_partitions = input_bytes(df) // SORTED_BYTES_PER_TASK
    return df.repartition(
        max(compute_partitions(df.sparkSession, df), sort_partitions), *ITEM_KEYS
    )


def unpack_by_item(weekly_df: DataFrame) -> DataFrame:
    """Like `unpack`, but partitioned so per-item windows, aggregates and models need no shuffle."""
    return unpack(
        repartition_by_item(weekly_df).sortWithinPartitions(*ITEM_KEYS, "monday")
    )
