"""Prefix sums over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct
from pyspark.sql.window import WindowSpec

from stockcast.session import stage


def with_exclusive_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add sums over each group's preceding rows; `totals` maps output names to input columns.

    Rows are range-partitioned evenly, so a skewed group spans many tasks. A row's total is the sum
    within its partition plus the group's totals from earlier partitions. Keys may be null.
    """
    partitioned = stage(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    ).withColumn("_group", struct(lit(0), *keys))

    def sum_preceding(column: str, window: WindowSpec) -> Column:
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(column).over(preceding_rows), lit(0))

    across_partitions = Window.partitionBy("_group").orderBy("_slice")
    within_partition = Window.partitionBy("_group", "_slice").orderBy(*order_by)
    offsets = (
        partitioned.groupBy("_group", "_slice")
        .agg(*[F.sum(column).alias(f"_{name}") for name, column in totals.items()])
        .withColumns(
            {
                f"_{name}": sum_preceding(f"_{name}", across_partitions)
                for name in totals
            }
        )
    )
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns,
        *[
            (col(f"_{name}") + sum_preceding(column, within_partition)).alias(name)
            for name, column in totals.items()
        ],
    )
