"""Streaming updates to the live weather readings and the modeling table."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit

from stockcast.functions.dates import is_in_dates
from stockcast.keys import DAILY_DEMAND_KEYS, SHOP_KEYS, WEATHER_DAY_KEYS
from stockcast.operators.demand import aggregate_daily_demand, is_complete
from stockcast.operators.modeling import REGRESSORS, join_weather
from stockcast.operators.skew import prepare_skew_lookup
from stockcast.operators.weather import filter_observed
from stockcast.session import run_concurrently
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources import weather_replies
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import KeyedTable, Outputs, monthly_layout, month_of
from stockcast.streaming.runner import (
    cached,
    process_available_batches,
    open_stream,
    size_partitions_for,
)
from stockcast.streaming.sales import open_sales_stream


def track_readings(replies: DataFrame, outputs: Outputs) -> KeyedTable:
    """Upsert the latest valid reading per shop and day into `live_weather`.

    Readings are ordered by fetch time, not arrival time. Invalid replies go to `rejected_replies`.
    """
    readings = outputs.keyed_table(
        "live_weather", WEATHER_DAY_KEYS, weather_replies.NEWEST_READING
    )
    rejected = outputs.keyed_table("rejected_replies", ["reply_id"])

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(weather_replies.parse_replies(batch_df)) as parsed_df:
            readings.merge(weather_replies.daily_readings(parsed_df), batch_id)
            rejected.merge(weather_replies.unusable_replies(parsed_df), batch_id)

    process_available_batches(replies, outputs, "live_weather", process_batch)
    return readings


def _date_predicate(date_col: str, dates: list[date]) -> Column:
    """Build a filter on `dates` that enables partition pruning on a table partitioned by month."""
    return col("month").isin(set(map(month_of, dates))) & is_in_dates(date_col, dates)


def track_modeling_table(
    sales: DataFrame, weather: DataFrame, outputs: Outputs
) -> KeyedTable:
    """Update `live_modeling_table` from the sales and weather streams, in any arrival order.

    Both streams run in one query and share a checkpoint. New sales are joined with the weather
    received so far. Late weather updates the existing rows for its dates via a zero-quantity
    delta. A stream-stream join would instead keep every sales row in state indefinitely.
    """
    table_name = "live_modeling_table"
    weather_cols = ["has_weather", *REGRESSORS]
    aggregates = {"daily_demand": "sum(daily_demand)"} | {
        name: f"max({name})" for name in weather_cols
    }
    sales_layout, weather_layout = (
        monthly_layout(date_col, [date_col])
        for date_col in ("sale_date", "weather_date")
    )
    modeling_table = outputs.keyed_table(
        table_name, DAILY_DEMAND_KEYS, aggregates, sales_layout
    )
    weather_table = outputs.keyed_table(
        "live_modeling_weather", WEATHER_DAY_KEYS, {}, weather_layout
    )
    daily_weather_df = weather.withColumn("has_weather", lit(True)).select(
        *WEATHER_DAY_KEYS, *weather_cols
    )
    valid_sales_df = sales.filter(is_complete()).select(*DAILY_DEMAND_KEYS, "quantity")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        # These lists are bounded by the calendar and let reads skip stored rows for other dates.
        dates_df = batch_df.agg(collect_set("sale_date"), collect_set("weather_date"))
        sale_dates, weather_dates = dates_df.first()
        new_weather_df = weather_table.merge(
            batch_df.filter("has_weather").select(daily_weather_df.columns), batch_id
        )
        changes_df = batch_df.filter("has_weather IS NULL").select(
            valid_sales_df.columns
        )
        if weather_dates and modeling_table.exists():
            new_days_df = new_weather_df.withColumnRenamed("weather_date", "sale_date")
            existing_df = modeling_table.read_unmerged(
                _date_predicate("sale_date", weather_dates)
            )
            backfill_df = existing_df.join(
                new_days_df, [*SHOP_KEYS, "sale_date"], "left_semi"
            )
            changes_df = changes_df.union(
                backfill_df.select(*DAILY_DEMAND_KEYS, lit(0))
            )
        lookup_df = weather_table.read(
            _date_predicate("weather_date", sale_dates + weather_dates)
        )
        joined_df = join_weather(
            aggregate_daily_demand(changes_df),
            prepare_skew_lookup(lookup_df),
            columns=weather_cols,
        )
        modeling_table.merge(joined_df.fillna(False, ["has_weather"]), batch_id)

    process_available_batches(
        valid_sales_df.unionByName(daily_weather_df, allowMissingColumns=True),
        outputs,
        table_name,
        process_batch,
    )
    return modeling_table


def stream_weather_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest valid reading per shop and day from a stream of weather service replies."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    replies = open_stream(inputs, "weather_replies", outputs)
    with size_partitions_for(inputs["weather_replies"]):
        return track_readings(replies, outputs).read().drop("fetched_at")


def stream_modeling_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Incrementally join daily demand with observed weather as both streams arrive."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sales, weather = run_concurrently(
        spark,
        partial(open_sales_stream, inputs, outputs),
        partial(open_stream, inputs, "weather_days", outputs),
    )
    with size_partitions_for(inputs["till_rows"]):
        return track_modeling_table(
            sales, filter_observed(weather, calendar), outputs
        ).read()
