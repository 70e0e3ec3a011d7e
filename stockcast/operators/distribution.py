"""Exact quartiles of integer values, over groups of any size.

Values are pre-aggregated into a histogram, and only that is shuffled to a single task. Demand
histograms stay small: k distinct daily totals require about k * k / 4 units sold or returned, so
even a trillion units produce at most two million bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile, when

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5


def quartile_columns(quartiles: Column) -> list[Column]:
    """Unpack an array of the three quartiles into the columns q1, median and q3."""
    return [quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]


def _histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    values = df.select(*keys, value.alias("value")).filter("value IS NOT NULL")
    return values.groupBy(*keys, "value").agg(count("*").alias("n"))


def _exact_quartiles() -> Column:
    return percentile("value", list(QUARTILES.values()), col("n"))


def compute_boxplot_stats(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Compute n_days, the quartiles, whisker_low, whisker_high and n_outliers per group."""
    quartiles = col("quartiles")
    bin_value = col("value")
    max_whisker_length = (quartiles[2] - quartiles[0]) * WHISKER_IQR_MULTIPLIER
    is_inlier = bin_value.between(
        quartiles[0] - max_whisker_length, quartiles[2] + max_whisker_length
    )
    return (
        _histogram(df, keys, value)
        .withColumn("quartiles", _exact_quartiles().over(Window.partitionBy(*keys)))
        .select(
            *keys,
            "n",
            *quartile_columns(quartiles),
            when(is_inlier, bin_value).alias("inlier"),
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_days"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.min("inlier").alias("whisker_low"),
            F.max("inlier").alias("whisker_high"),
            expr("sum(if(inlier IS NULL, n, 0))").alias("n_outliers"),
        )
    )


def describe(df: DataFrame, value: Column) -> DataFrame:
    """Return one row with n_rows, mean, sample std, min, the quartiles and max."""
    aggregates = _histogram(df, [], value).agg(
        expr("coalesce(sum(n), 0) AS n_rows"),
        expr("sum(double(value) * n) AS total"),
        expr("sum(double(value) * value * n) AS squares"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *quartile_columns(_exact_quartiles()),
    )
    return aggregates.selectExpr(
        "n_rows",
        "try_divide(total, n_rows) AS mean",
        "if(n_rows > 1, sqrt(greatest(squares - total * mean, 0) / (n_rows - 1)), NULL) AS std",
        "min",
        *QUARTILES,
        "max",
    )
