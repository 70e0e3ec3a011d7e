"""Tests for column expressions, covering rounding, calendar and statistical edge cases."""

import csv
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import bit_count, bit_or, col, count, lit

from stockcast.functions import csv_text, dates, day_sets, labels, numbers


@pytest.fixture
def evaluate(spark):
    def apply(column_fn, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [result for (result,) in df.select(column_fn(col("value"))).collect()]

    return apply


def test_week_labels_match_strftime(spark):
    dates_df = spark.range(1).select(
        dates.explode_date_range(date(2000, 1, 1), date(2030, 12, 31)).alias("day")
    )
    for day, label in dates_df.select("day", dates.week_label("day")).collect():
        assert label == day.strftime("%Y-W%W")


def test_day_bitmask_assigns_unique_bit_per_date(spark):
    dates_df = spark.range(1).select(
        dates.explode_date_range(date(1960, 1, 1), date(2040, 1, 1)).alias("day")
    )
    n_bits = bit_count(bit_or(day_sets.day_bitmask("day")))
    blocks = (
        dates_df.groupBy(day_sets.block_key_columns("day"))
        .agg(count("*"), n_bits)
        .collect()
    )
    assert all(n_days == n_bits for *_, n_days, n_bits in blocks)
    assert sum(n_days != 64 for *_, n_days, _ in blocks) <= 2 * 7


def test_ratios_round_half_away_from_zero(evaluate):
    divisors = [20, -20, 3, 0, None]
    ratios = evaluate(
        lambda divisor: numbers.rounded_ratio(lit(23), divisor, 1), "int", divisors
    )
    assert ratios == [Decimal("1.2"), Decimal("-1.2"), Decimal("7.7"), None, None]


def test_rounded_forecasts_are_never_negative_or_undefined(evaluate):
    predictions = [
        -1.2,
        float("nan"),
        float("inf"),
        None,
        0.25,
        0.35 - 1e-12,
        0.35 - 1e-6,
    ]
    rounded = evaluate(numbers.round_forecast, "double", predictions)
    assert list(map(str, rounded)) == ["0.0", "0.0", "0.0", "0.0", "0.3", "0.4", "0.3"]


@pytest.mark.parametrize(
    "classify, expected",
    [
        (labels.risk_status, {5.0: "ALERT", 6.0: "Caution", 10.0: "Caution"}),
        (labels.risk_status, {11.0: "OK", None: "OK"}),
        (labels.colour_band, {7.0: "red", 8.0: "orange", 11.0: "orange"}),
        (labels.colour_band, {12.0: "green", None: "green"}),
        (
            labels.weather_benefit,
            {0.51: "Yes", 0.5: "Marginal", 0.01: "Marginal", -0.0: "No"},
        ),
        (labels.precipitation_class, {1.5: "Dry", 8.0: "Light Rain/Snow", None: None}),
    ],
)
def test_classification_at_thresholds(evaluate, classify, expected):
    assert evaluate(classify, "double", expected) == list(expected.values())


def test_days_label_distinguishes_last_day_from_beyond_horizon(evaluate):
    day_labels = evaluate(
        lambda day: labels.format_days_label(day, lit(14)), "int", [14, None]
    )
    assert day_labels == ["14", ">14"]
    assert evaluate(labels.parse_days_label, "string", ["14", ">14"]) == [14, None]


def test_field_splitting_matches_csv_module(evaluate):
    """Compare with `csv.reader` on random lines, most of which have malformed quoting."""
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('a ,,""é\\$', k=rng.randrange(1, 14))) for _ in range(3000)
    ]
    lines.append('"' + 'long, ""quoted"" ' * 5000 + '",end')
    expected = [next(csv.reader([line])) for line in lines]
    assert evaluate(csv_text.column_names, "string", lines) == expected


def test_parse_integer_accepts_only_plain_integers(evaluate):
    raw_values = [
        "7",
        "-3",
        "+2",
        "007",
        "2147483648",
        "2.0",
        " 2",
        "1e3",
        "two",
        "٣",
        None,
    ]
    assert evaluate(csv_text.parse_integer, "string", raw_values) == [
        7,
        -3,
        2,
        7,
        *[None] * 7,
    ]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(evaluate):
    valid_dates = ["2024-02-29", "2024/2/29", "2024/02/29"]
    invalid_dates = [
        "2026-02-29",
        "2026-3-2",
        "2026",
        "2026-03-02T10:00",
        "0000-01-01",
        "yesterday",
    ]
    assert (
        evaluate(csv_text.parse_date, "string", valid_dates + invalid_dates)
        == [date(2024, 2, 29)] * 3 + [None] * 6
    )
