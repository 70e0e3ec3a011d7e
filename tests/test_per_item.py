"""Test that `map_items` passes each item's full series in date order, regardless of batch size."""

from datetime import date

import numpy as np
import pytest

from stockcast.models.per_item import map_items, explode_daily_arrays
from tests.support import override_spark_conf, collect_sorted_tuples


@pytest.fixture
def series(spark):
    """Build series of 1, 3, 5, ... days around the Unix epoch for two shops with the same item IDs."""
    return spark.range(200).selectExpr(
        "id % 2 AS shop_id",
        "string(floor(sqrt(id div 2))) AS item_id",
        "date_add(DATE '1970-03-01', -int(id)) AS sale_date",
        "id AS daily_demand",
        "double(nullif(id % 5, 0)) AS temp_avg",
    )


@pytest.mark.parametrize("batch_rows", [1, 7, 10_000])
def test_map_and_explode_round_trip_preserves_rows(spark, series, batch_rows):
    def to_daily_arrays(item):
        assert (np.diff(item.days) > 0).all()
        temperatures = np.nan_to_num(item.weather[:, 0], nan=-1)
        yield {
            "days": item.days,
            "units": item.demand,
            "temp": temperatures,
            "day": item.weekdays,
        }

    schema = "days array<int>, units array<double>, temp array<double>, day array<int>"
    expected = series.selectExpr("*", "weekday(sale_date)").fillna(-1)
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        items = map_items(series, to_daily_arrays, schema, ["temp_avg"])
        assert items.count() == 20
        assert collect_sorted_tuples(
            explode_daily_arrays(items, ["units", "temp", "day"])
        ) == collect_sorted_tuples(expected)


def test_item_can_yield_any_number_of_rows(series):
    def get_short_series_days(item):
        return [{"day": int(day)} for day in item.days if len(item) < 4]

    result = map_items(
        series.filter("shop_id = 0"), get_short_series_days, "day date, left_out int"
    )
    assert collect_sorted_tuples(result)[:2] == [
        (0, "0", date(1970, 3, 1), None),
        (0, "1", date(1970, 2, 23), None),
    ]
    assert result.count() == 4
    assert (
        map_items(
            series.filter("shop_id = 9"), get_short_series_days, "day date"
        ).count()
        == 0
    )
