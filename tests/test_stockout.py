"""End-to-end stock-out tests on a small dataset, from forecasts and stock counts to reports."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from stockcast.plans import stockout
from tests.support import make_till_row, collect_sorted_tuples, write_inputs

RUN_DATE = date(2026, 2, 28)

# Item name -> (stock counts in file order, daily baseline forecasts, daily weather-model forecasts).
EXAMPLE_ITEMS = {
    "Mocha": ([60], "15.5 15.5 14.0 14.0 14.0", "16.0 18.5 15.0 15.0 15.0"),
    "Scone": ([1], "0.1 " * 12, "0.1 " * 12),
    "Juice": ([3, 500, None], "2.0 " * 14, "2.0 " * 14),
    "Toast": ([-2], "0.0 1.0", "0.0 1.0"),
    "Uncounted": ([None], "1.0", "1.0"),
}


def write_example(data_dir, items=EXAMPLE_ITEMS, shops=(1,), run_date=RUN_DATE):
    forecasts, stock_counts = [], []
    for shop_id in shops:
        for name, (stock_levels, baseline, weather) in items.items():
            item = {
                "shop_id": shop_id,
                "run_date": run_date,
                "item_id": name,
                "item_name": name,
            }
            stock_counts += [{**item, "current_stock": level} for level in stock_levels]
            forecasts += [
                {
                    **item,
                    "forecast_date": run_date + timedelta(day),
                    "forecast_baseline": Decimal(baseline_units),
                    "forecast_weather": Decimal(weather_units),
                }
                for day, (baseline_units, weather_units) in enumerate(
                    zip(baseline.split(), weather.split())
                )
            ]
    sale_dates = [run_date + timedelta(n) for n in range(5)]
    sales = [
        make_till_row(item_id="Mocha", sale_date=day, quantity=20) for day in sale_dates
    ]
    stock_counts = [
        {**row, "stock_row_id": row_id} for row_id, row in enumerate(stock_counts)
    ]
    return write_inputs(
        data_dir, issued_forecasts=forecasts, stock_counts=stock_counts, till_rows=sales
    )


@pytest.fixture
def example(tmp_path):
    return write_example(tmp_path / "input")


def read_archived_text(outputs, table_name):
    (folder,) = outputs.table(table_name).folders()
    return "".join(
        part.read_text("utf-8") for part in sorted(Path(folder).glob("*/part-*"))
    )


def test_remaining_stock_depletes_and_is_clipped_at_zero(spark, example, outputs):
    depletion = stockout.stock_depletion_daily(spark, example, outputs.folder)
    columns = ["day_no", "remaining_baseline", "remaining_weather"]
    mocha = collect_sorted_tuples(depletion.filter("item_id = 'Mocha'"), *columns)
    assert mocha == [(1, 44.5, 44), (2, 29, 25.5), (3, 15, 10.5), (4, 1, 0), (5, 0, 0)]
    assert collect_sorted_tuples(outputs["items_without_stock"]) == [
        (1, RUN_DATE, "Uncounted")
    ]


def test_summary_treats_exactly_zero_stock_as_stockout(spark, example):
    """Ten days at 0.1 deplete the one scone exactly; summing doubles would report it a day late."""
    summary = stockout.stockout_summary(spark, example)
    assert collect_sorted_tuples(
        summary, "item_id", "label_baseline", "label_weather", "day_shift"
    ) == [
        ("Juice", ">14", ">14", None),
        ("Mocha", "5", "4", -1),
        ("Scone", "10", "10", 0),
        ("Toast", "1", "1", 0),
    ]


def test_horizon_uses_first_stock_count(spark, example):
    horizon = stockout.stockout_horizon(spark, example)
    assert collect_sorted_tuples(horizon, "list_position", "item_id", "days_left") == [
        (1, "Toast", 1),
        (2, "Juice", 2),
        (3, "Mocha", 4),
        (4, "Scone", 10),
    ]


def test_at_risk_report_text(spark, example, outputs):
    stockout.at_risk_report(spark, example, outputs.folder)
    assert read_archived_text(outputs, "at_risk_reports").splitlines() == [
        "Stock-out risk at shop 1, run of 2026-02-28",
        "Forecast window: 2026-02-28 to 2026-03-13 (14 days)",
        "",
        "RANKING (weather model, soonest first)",
        "  Rank   On hand  Days left  Status   Item",
        "     1        -2          1  ALERT    Toast",
        "     2        60          4  ALERT    Mocha",
        "     3         1         10  Caution  Scone",
        "     4       500        >14  OK       Juice",
        "",
        "SUMMARY",
        "  Not ranked, for lack of a stock count: 1.",
        "  ALERT (out within 5 days): 2. Reorder at once.",
        "    - Toast",
        "    - Mocha",
        "  Caution (out within 10 days): 1. Reorder within the coming days.",
        "    - Scone",
        "  OK (stock lasts beyond day 10): 1.",
        "    - Juice",
        "",
        "FORECAST DETAIL",
        "  Units a day  Days left  Item",
        "          0.5          1  Toast",
        "         15.9          4  Mocha",
        "          0.1         10  Scone",
        "          2.0        >14  Juice",
        "",
    ]


def test_evaluation_report_text(spark, example, outputs):
    stockout.model_evaluation_report(spark, example, outputs.folder)
    lines = read_archived_text(outputs, "evaluation_reports").splitlines()
    assert lines[0] == "Model evaluation at shop 1, run of 2026-02-28"
    assert lines[4].split() == ["5.40", "4.10", "+1.30", "5.45", "4.32", "Mocha"]
    assert "        60         5        4     -1  Yes       Mocha" in lines
    assert lines[lines.index("KEY FINDINGS") + 1 :][:4] == [
        "  Items that weather helps clearly: 1, marginally: 0, not at all: 4.",
        "  Largest gain in MAE: Mocha (+1.30).",
        "  Stock-out day moves: Mocha (-1d)",
        "  Baseline is enough: Juice",
    ]
