"""Tests for reading report inputs from a CSV folder, using synthetic files with deliberate errors."""

import os
from datetime import date

import pytest
from stockcast.sources.csv_folder import CsvFolder
from stockcast.sources.inputs import SCHEMAS, Inputs
from tests.odd_tables import SALES_HEADER
from tests.support import collect_sorted_tuples


def write_files(directory, **files):
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / f"{name}.csv").write_text("\n".join(lines), encoding="utf-8")
    return str(directory)


@pytest.fixture
def kiosk(tmp_path):
    """Write CSVs with daily sales of 4 Tea and 2 Ice per degree (about 20 in March, 40 from today)."""
    temperatures = {day: 5 + day * 5 % 11 for day in range(1, 28)}
    forecast_dates = [
        f"2026/{3 + day // 32}/{day % 32 + day // 32}" for day in range(28, 42)
    ]
    return write_files(
        tmp_path / "kiosk",
        sales_mar_2026=[
            SALES_HEADER,
            *[f"1,2026/3/{day},T,Tea,4" for day in temperatures],
            *[
                f"2,2026/3/{day},I,Ice,{2 * temperature}"
                for day, temperature in temperatures.items()
            ],
            "3,2026/3/1,T,Tea,many",
        ],
        sales_trial=[SALES_HEADER, "1,2026/3/1,T,Tea,900"],
        stock_snapshot=[
            "item_id,item_name,current_stock",
            "T,Tea,1",
            "I,Ice,100",
            "T,Tea,30",
        ],
        weather=[
            "date,temp_avg,precipitation",
            *[
                f"2026/3/{day},{temperature},0"
                for day, temperature in temperatures.items()
            ],
            *[f"{day},20,0" for day in forecast_dates],
        ],
    )


def test_all_tables_have_declared_schema_even_without_files(spark, odd, tmp_path):
    source = CsvFolder(
        spark, write_files(tmp_path / "files", sales_mar_2026=[SALES_HEADER]), 1
    )
    for name in SCHEMAS:
        assert source[name].dtypes == Inputs(spark, odd)[name].dtypes
        assert source[name].isEmpty()


def test_weather_is_read_per_shop_and_deduplicated_by_date(spark, tmp_path):
    weather_lines = [
        "1,2026-03-01,5",
        "2,2026-03-01,6.5",
        "Infinity,2026-03-02,warm",
        "0,someday,7",
    ]
    write_files(
        tmp_path / "shop_id=1", weather=["precipitation,date,temp_avg", *weather_lines]
    )
    write_files(tmp_path / "shop_id=2", weather=["date,temp_avg", "2026-03-01,9"])
    write_files(
        tmp_path / "loose", weather=["precipitation,date,temp_avg", *weather_lines]
    )
    source = CsvFolder(spark, str(tmp_path))
    assert collect_sorted_tuples(
        source["weather_days"], "weather_date", "temp_avg", "precipitation"
    ) == [
        (date(2026, 3, 1), 6.5, 2.0),
        (date(2026, 3, 2), None, None),
    ]
    assert collect_sorted_tuples(source.skipped_files(), "shop_id", "reason") == [
        (2, "missing columns: precipitation"),
        (None, "the file lies in no shop's folder"),
    ]


def test_fingerprint_changes_when_file_is_modified_in_place(spark, kiosk):
    def compute_fingerprint():
        return CsvFolder(spark, kiosk, 7).fingerprint("stock_counts")

    original_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == original_fingerprint
    os.utime(f"{kiosk}/stock_snapshot.csv", (0, 2e9))
    assert compute_fingerprint() != original_fingerprint
