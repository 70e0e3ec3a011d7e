"""Features for the seasonal demand model, as Spark expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    datediff,
    expr,
    get,
    isnotnull,
    lit,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from stockcast.functions.dates import explode_date_range
from stockcast.functions.numbers import (
    round_to_nine_decimals,
    round_to_nine_decimals_sql,
)
from stockcast.keys import ITEM_KEYS, ITEM_DAY_KEYS
from stockcast.operators.demand import filter_to_history
from stockcast.operators.weeks import repartition_by_item
from stockcast.settings import Calendar

# Each seasonality's period in days and number of harmonics.
SEASONALITIES = {"yearly": (365.25, 10), "weekly": (7.0, 3)}

# Number of evenly spaced trend changepoints, and the leading fraction of item history they cover.
BENDS, BEND_RANGE = 25, 0.8
CHANGEPOINT_TIMES = [BEND_RANGE * i / BENDS for i in range(1, BENDS + 1)]

# Intercept, slope, changepoints, Fourier terms and the two weather regressors.
N_TERMS = 2 + BENDS + sum(2 * harmonics for _, harmonics in SEASONALITIES.values()) + 2


def fourier_terms_sql(day: str, seasonality: str) -> list[str]:
    """Return SQL for the sine and then the cosine of each of a seasonality's harmonics on a date."""
    period, harmonics = SEASONALITIES[seasonality]
    frequencies = (
        2 * math.pi * harmonic / period for harmonic in range(1, harmonics + 1)
    )
    return [
        f"{func}({frequency}D * unix_date({day}))"
        for frequency in frequencies
        for func in ("sin", "cos")
    ]


def _rounded_array(values: Iterable[str]) -> Column:
    return expr(f"array({', '.join(map(round_to_nine_decimals_sql, values))})")


def build_feature_table(series: DataFrame, calendar: Calendar) -> DataFrame:
    """Build model features for each history day of items with at least two days of data.

    `scaled_time` runs from 0 to 1 over an item's days, `hinges` holds the scaled time since each
    changepoint, and weather features are standardised per item.

    The hinges make up most of the table and depend only on time. Each partition is sorted by
    that time so that identical hinges are adjacent and compress well when stored.
    """
    item_window = Window.partitionBy(ITEM_KEYS)
    first_date = F.min("sale_date").over(item_window)
    last_date = F.max("sale_date").over(item_window)

    def standardise(column: str) -> Column:
        has_variance = F.min(column).over(item_window) < F.max(column).over(item_window)
        deviation = col(column) - avg(column).over(item_window)
        z_score = when(
            has_variance, try_divide(deviation, stddev_samp(column).over(item_window))
        )
        return round_to_nine_decimals(z_score.when(isnotnull(column), 0.0))

    # Fourier terms depend only on the date. Use an array lookup, as a join would lose the order.
    dates = explode_date_range(calendar.history_start, calendar.history_end).alias(
        "sale_date"
    )
    terms = [
        _rounded_array(fourier_terms_sql("sale_date", seasonality)).alias(
            f"{seasonality}_terms"
        )
        for seasonality in SEASONALITIES
    ]
    terms_by_date = sort_array(collect_list(struct("sale_date", *terms)))
    daily_terms = (
        series.sparkSession.range(1, numPartitions=1).select(dates).agg(terms_by_date)
    )
    fourier_terms = get(
        daily_terms.scalar(), datediff("sale_date", lit(calendar.history_start))
    )

    time = col("time")
    hinges = _rounded_array(
        f"greatest(time - {changepoint}D, 0)" for changepoint in CHANGEPOINT_TIMES
    )
    return (
        repartition_by_item(series)
        .select(
            *ITEM_DAY_KEYS,
            try_divide(
                datediff("sale_date", first_date), datediff(last_date, first_date)
            ).alias("time"),
            standardise("temp_avg").alias("temp_z"),
            standardise("precipitation").alias("precip_z"),
        )
        .filter(time.isNotNull())
        .transform(filter_to_history, calendar)
        .sortWithinPartitions(time, "sale_date")
        .withColumn("waves", fourier_terms)
        .select(
            *ITEM_DAY_KEYS,
            round_to_nine_decimals(time).alias("scaled_time"),
            hinges.alias("hinges"),
            *[f"waves.{seasonality}_terms" for seasonality in SEASONALITIES],
            "temp_z",
            "precip_z",
        )
    )
