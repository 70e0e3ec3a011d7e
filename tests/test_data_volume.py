"""Tests that sales jobs avoid unnecessary shuffles, sorts and writes."""

import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stockcast.models import seasonal
from stockcast.operators import demand, modeling, sales_audit, weeks
from stockcast.plans import exploration, forecasting, sales
from stockcast.session import stage
from stockcast.settings import DEFAULT_CALENDAR
from stockcast.sources.inputs import Inputs
from stockcast.sources.landing import LandedSales
from tests.support import (
    capture_executed_plans,
    get_physical_plan,
    make_till_row,
    collect_sorted_tuples,
    write_inputs,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

DAYS = [date(2026, 1, 5) + timedelta(days=n) for n in range(70)]


@pytest.fixture
def shop(tmp_path):
    """Write ten full weeks of weather and sales data for one shop with two items."""
    sales_rows = [
        make_till_row(item_id=item_id, sale_date=day)
        for item_id in "AB"
        for day in DAYS
    ]
    weather_rows = [
        {"shop_id": 1, "weather_date": day, "temp_avg": day.day, "source_name": "grid"}
        for day in DAYS
    ]
    return write_inputs(
        tmp_path / "shop", till_rows=sales_rows, weather_days=weather_rows
    )


def find_write_plan(plans, table_name):
    (plan,) = (
        plan for plan in plans if re.search(rf"Arguments: \S*/{table_name}/v\d+", plan)
    )
    return plan


def list_table_files(outputs, table_name):
    files = list(Path(outputs.path(table_name)).glob("v*/**/*.parquet"))
    assert files
    return files


def test_ingestion_sorts_till_rows_by_shop_without_shuffle(spark, tmp_path, outputs):
    rows = [make_till_row(shop_id=n % 40, quantity=n) for n in range(200)]
    inputs = Inputs(spark, write_inputs(tmp_path, till_rows=rows))
    landed_sales = LandedSales(outputs)
    original_conf = spark.conf.getAll
    with capture_executed_plans(spark) as plans:
        landed_sales.take_in_till_rows(inputs)
    assert "hashpartitioning" not in find_write_plan(plans, "landed_till_rows")
    assert collect_sorted_tuples(outputs["landed_till_rows"]) == collect_sorted_tuples(
        inputs["till_rows"]
    )
    for path in list_table_files(outputs, "landed_till_rows"):
        shop_ids = pq.read_table(path)["shop_id"].to_pylist()
        assert shop_ids == sorted(shop_ids)
    assert spark.conf.getAll == original_conf


def test_item_partition_count_scales_with_input_size(spark, shop, monkeypatch):
    input_bytes = Path(shop, "till_rows.parquet").stat().st_size
    monkeypatch.setattr(weeks, "SORTED_BYTES_PER_TASK", input_bytes // 20)
    assert (
        weeks.repartition_by_item(
            Inputs(spark, shop)["till_rows"]
        ).rdd.getNumPartitions()
        == 20
    )


def test_model_is_not_duplicated_per_day_before_shuffle(spark, shop):
    inputs = Inputs(spark, shop)
    fitted_df = seasonal.fit_models(forecasting.read_series(inputs, DEFAULT_CALENDAR))
    models_df = stage(fitted_df.selectExpr("*", "'Tea' item_name"))
    forecasts_df = seasonal.forecast(
        models_df, inputs["weather_days"], DEFAULT_CALENDAR
    )
    (explode_node,) = re.findall("Generate explode.*", get_physical_plan(forecasts_df))
    assert re.search(r"\[shop_id#\w+, item_id#\w+\], false", explode_node)
    assert (
        collect_sorted_tuples(forecasts_df, "item_id", "forecast_weather")
        == [("A", 1)] * 14 + [("B", 1)] * 14
    )


def test_weather_join_keeps_each_week_in_one_partition(spark, shop):
    inputs = Inputs(spark, shop)
    joined_df = modeling.join_weather(inputs["till_rows"], inputs["weather_days"])
    assert collect_sorted_tuples(joined_df, "sale_date", "temp_avg") == sorted(
        (day, day.day) for day in DAYS * 2
    )
    week_partitions_df = joined_df.selectExpr(
        "weekofyear(sale_date)", "spark_partition_id()"
    )
    assert len(set(week_partitions_df.collect())) == 10


def test_daily_demand_aggregation_limits_weeks_per_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(demand, "WEEKS_PER_TASK", 20)
    rows = [
        make_till_row(item_id=str(item), sale_date=day)
        for item in range(60)
        for day in DAYS
    ]
    sales_df = Inputs(spark, write_inputs(tmp_path, till_rows=rows))["till_rows"]
    daily_demand_df = demand.daily_demand_in_date_order(
        stage(demand.aggregate_by_file_and_week(sales_df))
    )
    rows_per_partition = Counter(
        daily_demand_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(rows_per_partition.values()) <= 2 * 20 * 7
    assert collect_sorted_tuples(daily_demand_df) == collect_sorted_tuples(
        demand.aggregate_daily_demand(sales_df)
    )


def test_figure_data_is_clustered_by_item(spark, shop):
    figure_datasets = exploration._build_figure_datasets(spark, shop, DEFAULT_CALENDAR)
    points_df = figure_datasets["Demand against weather"]["temperature_points"]
    rows = points_df.selectExpr(
        "item_id", "sale_date", "input_file_name() file"
    ).collect()
    assert len({(row.item_id, row.file) for row in rows}) == 2
    assert [row.sale_date for row in rows] == DAYS * 2


def test_duplicate_id_check_limits_task_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sales_audit, "IDS_PER_TASK", 10)
    rows = [make_till_row(transaction_id=f"R{n % 250}") for n in range(298)]
    rows += [
        make_till_row(shop_id=2, transaction_id=None),
        *[make_till_row(shop_id=3, source_file=None)] * 2,
    ]
    audit_df = sales.source_file_audit(spark, write_inputs(tmp_path, till_rows=rows))
    plan_above_scan = (
        get_physical_plan(audit_df).partition("till_rows")[0].rpartition("Exchange")[2]
    )
    assert ", 30)" in plan_above_scan and "Aggregate" not in plan_above_scan
    counts = collect_sorted_tuples(audit_df, "shop_id", "n_rows", "n_repeated_ids")
    assert counts == [(1, 298, 48), (2, 1, 0), (3, 2, 1)]


def test_monthly_export_does_not_sort_rows(spark, shop):
    with capture_executed_plans(spark) as plans:
        monthly_df = sales.monthly_sales_export(spark, shop)
    assert "Sort" not in find_write_plan(plans, "monthly_sales")
    assert collect_sorted_tuples(monthly_df, "sale_month", "n_rows") == [
        (1, 54),
        (2, 56),
        (3, 30),
    ]
    assert monthly_df.sparkSession is spark


def test_features_are_sorted_by_scaled_time_within_files(spark, tmp_path):
    rows = [
        make_till_row(item_id=str(item), sale_date=day)
        for item in range(20)
        for day in DAYS[item:]
    ]
    features_df = forecasting.seasonal_model_features(
        spark, write_inputs(tmp_path, till_rows=rows)
    )
    features_df.write.parquet(str(tmp_path / "features"))
    files = (tmp_path / "features").glob("*.parquet")
    times_per_file = [pq.read_table(path)["scaled_time"].to_pylist() for path in files]
    assert sum(map(len, times_per_file)) == len(rows)
    assert all(times == sorted(times) for times in times_per_file)
