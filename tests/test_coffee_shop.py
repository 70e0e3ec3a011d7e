"""Tests against the known depletion, ranking and findings of a coffee shop's 2026-03-28 run."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from stockcast.operators import depletion, risk
from tests.support import collect_sorted_tuples

RUN_KEY = (1, date(2026, 3, 28))
RUN_ITEM_SCHEMA = "shop_id bigint, run_date date, item_id string, item_name string"

# Americano starts at 87 units. Per day: baseline and weather forecasts, then remaining stock for each.
AMERICANO_DAYS = [
    "23.3 23.6 63.7 63.4",
    "23.9 28.6 39.8 34.8",
    "17.8 18.9 22.0 15.9",
    "17.6 20.7 4.4 0.0",
    "18.7 19.2 0.0 0.0",
]

# Item ID, name, current stock, baseline stock-out day, weather stock-out day and MAE improvement.
ITEMS = [
    ("I001", "Espresso", 246, 9, 8, 1.50),
    ("I002", "Latte", 296, 7, 7, 2.57),
    ("I003", "Cappuccino", 258, 10, 9, 1.07),
    ("I004", "Americano", 87, 5, 4, 0.37),
    ("I005", "Green Tea", 156, 12, 12, 0.08),
    ("I006", "Muffin", 143, 11, 11, 0.04),
    ("I007", "Croissant", 131, 8, 8, 0.03),
    ("I008", "Sandwich", 106, 7, 7, 0.12),
]


@pytest.fixture
def items(spark):
    metrics_schema = (
        "current_stock int, days_baseline int, days_weather int, delta_mae double"
    )
    items_df = spark.createDataFrame(
        [(*RUN_KEY, *item) for item in ITEMS], f"{RUN_ITEM_SCHEMA}, {metrics_schema}"
    )
    return items_df.selectExpr("*", "days_weather - days_baseline AS day_shift")


def test_americano_stockout_is_one_day_earlier_with_weather(spark):
    item = (*RUN_KEY, "I004", "Americano")
    daily_values = [list(map(Decimal, line.split())) for line in AMERICANO_DAYS]
    forecast_schema = "forecast_baseline decimal(9,1), forecast_weather decimal(9,1)"
    forecasts_df = spark.createDataFrame(
        [
            (*item, RUN_KEY[1] + timedelta(n), *values[:2])
            for n, values in enumerate(daily_values)
        ],
        f"{RUN_ITEM_SCHEMA}, forecast_date date, {forecast_schema}",
    )
    stock_df = spark.createDataFrame(
        [(*item, 87)], f"{RUN_ITEM_SCHEMA}, current_stock int"
    )
    depletion_df = depletion.compute_daily_depletion(forecasts_df, stock_df)
    remaining_stock = collect_sorted_tuples(
        depletion_df, "day_no", "remaining_baseline", "remaining_weather"
    )
    assert remaining_stock == [
        (n, *values[2:]) for n, values in enumerate(daily_values, start=1)
    ]
    outlook_df = depletion.build_item_outlook(forecasts_df, stock_df)
    assert collect_sorted_tuples(
        outlook_df, "days_baseline", "days_weather", "day_shift"
    ) == [(5, 4, -1)]


def test_items_are_grouped_by_status_and_sorted_by_urgency(items):
    assert collect_sorted_tuples(
        risk.build_status_narrative(items), "status", "item_names"
    ) == [
        ("ALERT", "Americano"),
        ("Caution", "Latte, Sandwich, Espresso, Croissant, Cappuccino"),
        ("OK", "Muffin, Green Tea"),
    ]
