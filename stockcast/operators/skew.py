"""Skew-safe grouped operations that avoid processing a large group in a single task.

One shop can account for a large share of all rows and any number of items, so a window
partitioned by shop or run is unsafe. These operators replace such windows. Plain windows are
used elsewhere only when the date range bounds the group size, as for an item's daily rows or a
shop's weather.

Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    sort_array,
    spark_partition_id,
    struct,
)

from stockcast.session import materialize, stage

SALT_BUCKETS = 1024

# Assumes rows of a few short key columns, giving a broadcast of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Maximum rows to sort in a single task; this many take a second or two.
MAX_SECTION_ROWS = 500_000


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows."""
    materialized = materialize(rows)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def prepare_skew_lookup(rows: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it to skewed data on its group key.

    Spark splits skewed join partitions only if both sides come directly from a shuffle.
    Aggregated rows are already partitioned by the join key, so the shuffle has to be forced.
    """
    return rows.hint("rebalance")


def limit_per_group(
    rows: DataFrame,
    keys: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int = 1,
    row_number_col: str | None = None,
) -> DataFrame:
    """Return the first `limit` rows per group, numbered from 1 in `row_number_col` if given.

    Spark applies the limit in each task before the shuffle, so hot keys shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_rows = rows.withColumn("_number", row_number).filter(f"_number <= {limit}")
    return (
        top_rows.withColumnRenamed("_number", row_number_col)
        if row_number_col
        else top_rows.drop("_number")
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    row_number_col: str,
    large: bool = False,
) -> DataFrame:
    """Number each group's rows consecutively from 1, like `row_number` over a window.

    Rows are range-partitioned and sorted, so a skewed group spans many partitions. A row's
    number is its position within its group's rows in that partition, plus the group's row count
    in earlier partitions. Range boundaries are sampled, so the partitions are materialized
    before being read twice.

    Row numbers are ints. Set `large` for tables on the scale of the sales data: row numbers are
    then bigints, and the partitions are staged as Parquet and, where possible, not reshuffled.
    """
    sort_cols = [*keys, *order_by]
    partitioned = (stage if large else materialize)(
        rows.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            "*", "spark_partition_id() _slice", "monotonically_increasing_id() _place"
        )
    )
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.max("_place").alias("_last_place"))
        .select(
            *keys, "_slice", (cumulative_count - col("_last_place")).alias("_shift")
        )
    )
    row_number = expr("_place + _shift").cast("bigint" if large else "int")
    with_offsets = partitioned.join(
        broadcast_if_small(offsets) if large else offsets, [*keys, "_slice"]
    )
    return with_offsets.select(*rows.columns, row_number.alias(row_number_col))


def number_by_section(
    rows: DataFrame,
    keys: Sequence[str],
    section: Column,
    order_by: Sequence[str | Column],
    row_number_col: str,
    max_rows: int = MAX_SECTION_ROWS,
) -> DataFrame:
    """Number each group's rows by `section`, then `order_by`, without staging the whole table.

    `section` must be non-null and have low cardinality within a group, such as a date. Section
    offsets are computed from row counts, then each section is numbered with a plain window. Only
    sections larger than `max_rows` are range-partitioned with `number_rows`.
    """
    section_keys = [*keys, "_section"]
    with_section = rows.withColumn("_section", section)
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_section")
    )
    offset = cumulative_count - col("count")
    section_stats = materialize(
        with_section.groupBy(section_keys).count().withColumn("_offset", offset)
    )

    def number_with_window(subset: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(section_keys).orderBy(*order_by)
        )
        return subset.withColumn("_number", row_number).join(
            section_stats.drop("count").hint("merge"), section_keys
        )

    oversized = section_stats.filter(col("count") > max_rows).drop("count")
    if oversized.isEmpty():
        numbered = number_with_window(with_section)
    else:
        oversized = broadcast_if_small(oversized)
        range_numbered = number_rows(
            with_section.join(oversized, section_keys),
            section_keys,
            order_by,
            "_number",
            large=True,
        )
        numbered = number_with_window(
            with_section.join(oversized, section_keys, "left_anti")
        ).unionByName(range_numbered)
    return numbered.select(
        *rows.columns, expr("_offset + _number").alias(row_number_col)
    )


def join_group_aggregates(
    rows: DataFrame,
    agg_source: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate `agg_source` by `keys` and join the results to `rows`.

    The join is salted on `salt_col` and may drop a row whose value in that column is absent from
    its group in `agg_source`. Aggregates are replicated only to the salt buckets a group uses, so
    small groups stay cheap while a skewed group spreads across all buckets.
    """
    salt = expr(f"pmod(xxhash64({salt_col}), {SALT_BUCKETS})")
    salted_aggregates = (
        agg_source.groupBy(*keys)
        .agg(*aggregates, collect_set(salt).alias("_salt"))
        .withColumn("_salt", explode("_salt"))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(salted_aggregates, [*keys, "_salt"])
        .drop("_salt")
    )


def concat_ordered_values(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    text_col: str,
    separator: str = ", ",
) -> DataFrame:
    """Concatenate each group's `text_col` values into `entries`, with the row count in `n_entries`.

    Values are sorted ascending by `order_by`. Sorting and concatenation run within range
    partitions of bounded size, so a group's final task only merges the partial results.
    """

    def concat_sorted(*fields: str) -> Column:
        sorted_structs = sort_array(collect_list(struct(*fields)))
        return array_join(sorted_structs.getField(fields[-1]), separator).alias(
            "entries"
        )

    return (
        rows.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", spark_partition_id())
        .groupBy(*keys, "_slice")
        .agg(count("*").alias("n_entries"), concat_sorted(*order_by, text_col))
        .groupBy(*keys)
        .agg(F.sum("n_entries").alias("n_entries"), concat_sorted("_slice", "entries"))
    )
