"""Test that skew-safe operators match window functions while spreading hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    row_number,
    spark_partition_id,
    upper,
    zeroifnull,
)

from stockcast.operators import modeling, sales_audit, skew
from stockcast.session import stage
from stockcast.settings import DEFAULT_CALENDAR
from tests.support import get_physical_plan, override_spark_conf, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def items(spark):
    """Build skewed data with two thirds of the items in shop 0. Scores include ties and nulls."""
    return spark.range(3000).selectExpr(
        "if(id % 3 > 0, 0, id % 40) AS shop_id",
        "concat('item ', id) AS item_id",
        "nullif(id % 7, 3) AS score",
    )


@pytest.mark.parametrize("large", [False, True])
def test_number_rows_matches_row_number(items, large):
    order_by = [desc_nulls_last("score"), "item_id"]
    window = Window.partitionBy("shop_id").orderBy(*order_by)
    numbered = skew.number_rows(items, ["shop_id"], order_by, "place", large=large)
    assert collect_sorted_tuples(numbered) == collect_sorted_tuples(
        items.withColumn("place", row_number().over(window))
    )


def test_number_rows_handles_empty_input(items):
    assert (
        skew.number_rows(items.limit(0), ["shop_id"], ["item_id"], "place").count() == 0
    )


@pytest.mark.parametrize("max_rows", [0, 100, 3000])
def test_number_by_section_matches_row_number_for_any_skew_threshold(items, max_rows):
    section = zeroifnull("score")
    window = Window.partitionBy("shop_id").orderBy(section, "item_id")
    numbered = skew.number_by_section(
        items, ["shop_id"], section, ["item_id"], "place", max_rows
    )
    assert collect_sorted_tuples(numbered) == collect_sorted_tuples(
        items.withColumn("place", row_number().over(window))
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark):
    n_duplicates = skew.MAX_SECTION_ROWS + 1
    duplicates = spark.range(n_duplicates).selectExpr(
        "id",
        "1L shop_id",
        "DATE '2026-01-01' sale_date",
        "'A' item_id",
        "'R' transaction_id",
    )
    sales = duplicates.withColumn("quantity", lit(1))
    numbered = sales_audit.renumber_transactions(sales, col("id"))
    new_ids = sorted(numbered.toArrow()["new_id"].to_pylist())
    assert new_ids == [f"T{number:07d}" for number in range(1, n_duplicates + 1)]
    assert len(numbered.inputFiles()) == 8


def test_join_group_aggregates_matches_window_and_distributes_hot_key(items):
    subset = items.filter("score = 1")
    total = F.sum("score").alias("n")
    joined = skew.join_group_aggregates(subset, items, ["shop_id"], "item_id", [total])
    windowed = items.withColumn("n", F.sum("score").over(Window.partitionBy("shop_id")))
    assert collect_sorted_tuples(joined) == collect_sorted_tuples(
        windowed.filter("score = 1")
    )
    shop_partitions = (
        joined.select("shop_id", spark_partition_id()).distinct().collect()
    )
    assert sum(shop_id == 0 for shop_id, _ in shop_partitions) == 8


def test_concat_ordered_values_preserves_order_across_partitions(items):
    scored = items.dropna()
    expected = {}
    for shop_id, _, item_id in collect_sorted_tuples(
        scored, "shop_id", "score", "item_id"
    ):
        expected.setdefault(shop_id, []).append(item_id.upper())
    named = scored.withColumn("name", upper("item_id"))
    concatenated = skew.concat_ordered_values(
        named, ["shop_id"], ["score", "item_id"], "name"
    )
    assert collect_sorted_tuples(concatenated) == [
        (shop, len(names), ", ".join(names)) for shop, names in expected.items()
    ]


def test_limit_per_group_applies_limit_before_shuffle(items):
    plan = get_physical_plan(skew.limit_per_group(items, ["shop_id"], ["item_id"], 3))
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_broadcasts_only_within_row_limit(items):
    def get_join_plan(max_rows):
        lookup = skew.broadcast_if_small(items.select("item_id"), max_rows)
        return get_physical_plan(items.join(lookup, "item_id"))

    assert "BroadcastHashJoin" in get_join_plan(3000)
    assert "Broadcast" not in get_join_plan(2999)


def test_aqe_splits_skewed_partition_in_weather_join(spark):
    sales = spark.range(30_000).selectExpr(
        "if(id % 3 > 0, 0, id % 100) AS shop_id",
        "DATE '2026-01-05' AS sale_date",
        "string(id) AS item_id",
        "'Tea' AS item_name",
        "1 AS quantity",
    )
    weather = spark.range(100).selectExpr(
        "id AS shop_id",
        "DATE '2026-01-05' weather_date",
        "1D temp_avg",
        "0D precipitation",
    )
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with override_spark_conf(spark, low_skew_thresholds):
        series = modeling.build_training_series(
            stage(sales), stage(weather), DEFAULT_CALENDAR
        )
        assert len(series.toArrow()) == 30_000
        assert "skew=true" in get_physical_plan(series)
