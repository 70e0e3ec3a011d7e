"""Tests that table writes are atomic and never delete existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from stockcast import session
from stockcast.session import get_shared_folder
from stockcast.sources import store
from stockcast.sources.csv_files import CSV
from stockcast.sources.filesystem import Folder
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key string, n bigint"
    ).coalesce(1)


def test_replace_retains_old_files_and_marks_them_obsolete(outputs, rows):
    table = outputs.table("t")
    original_df = table.replace(rows(("a", 1)))
    old_folders = table.folders()
    table.replace(table.read().withColumn("n", col("n") + 1))
    assert collect_sorted_tuples(table.read()) == [("a", 2)]
    assert collect_sorted_tuples(original_df) == [("a", 1)]
    assert table.obsolete_folders() == old_folders


def test_failed_write_leaves_table_unchanged(outputs, rows):
    table = outputs.table("t")
    failing_df = rows(("b", 2)).withColumn("n", raise_error("disk full").cast("bigint"))
    with pytest.raises(PySparkException, match="disk full"):
        table.replace(failing_df)
    assert not table.exists()
    table.replace(rows(("a", 1)))
    with pytest.raises(PySparkException, match="disk full"):
        table.append(failing_df, batch="second")
    assert collect_sorted_tuples(table.read()) == [("a", 1)]
    assert table.last_batch() is None


def test_reading_missing_table_raises(outputs):
    with pytest.raises(FileNotFoundError, match="nothing has been written"):
        outputs["t"]


def test_upsert_keeps_latest_row_even_with_null_value(outputs, rows):
    table = outputs.keyed_table("t", ["key"])
    table.merge(rows(("a", 1), ("b", 2)))
    table.merge(rows(("b", None), ("c", 3)))
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("b", None), ("c", 3)]


def test_sum_merge_is_idempotent_per_batch_across_compaction(
    outputs, rows, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    table = outputs.keyed_table("t", ["key"], {"n": "sum(n)"})
    for batch_id in ("one", "two", "two", "three", "four", "one"):
        assert collect_sorted_tuples(table.merge(rows(("a", 1)), batch_id)) == [
            ("a", 1)
        ]
    assert collect_sorted_tuples(table.read()) == [("a", 4)]
    assert len(table.folders()) == 2


def test_committed_batches_are_tracked_without_growing_manifest(outputs, rows):
    table = outputs.keyed_table("t", ["key"], {"n": "sum(n)"})
    for batch_id in ("oldest/0", "middle", None, "newest"):
        table.merge(rows(("a", 1)), batch_id)
    assert [
        table.has_batch(name)
        for name in ("oldest/0", "middle", "newest", "other", None)
    ] == [
        *[True] * 3,
        *[False] * 2,
    ]
    assert "oldest" not in max(Path(table.path).glob("_manifests/*.json")).read_text()


def test_partial_overwrite_preserves_other_shops_across_compaction(
    spark, outputs, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 3)

    def make_shops_df(first_id, last_id, n):
        return spark.range(first_id, last_id + 1).selectExpr(f"{n} n", "id shop_id")

    outputs.store("t", make_shops_df(1, 4, 0))
    for n in (1, 2, 3):
        shop_outputs = store.ShopOutputs(
            outputs, make_shops_df(n, n + 1, n).select("shop_id")
        )
        assert (
            collect_sorted_tuples(shop_outputs.store("t", make_shops_df(n, n, n)))
            == collect_sorted_tuples(shop_outputs["t"])
            == [(n, n)]
        )
        unchanged_rows = [(0, shop_id) for shop_id in range(n + 2, 5)]
        assert collect_sorted_tuples(outputs["t"]) == [
            *unchanged_rows,
            *[(i, i) for i in range(1, n + 1)],
        ]
    assert len(outputs.table("t").parts()) == 2


def test_partition_count_scales_with_input_size_unless_configured(
    spark, sample, monkeypatch
):
    path = Path(sample, "till_rows.parquet")
    monkeypatch.setattr(session, "INPUT_BYTES_PER_TASK", path.stat().st_size // 500)
    assert session.compute_partitions(spark, spark.read.parquet(str(path))) == 8
    unconfigured_spark = spark.newSession()
    unconfigured_spark.conf.unset("spark.sql.shuffle.partitions")
    assert (
        session.compute_partitions(
            unconfigured_spark, unconfigured_spark.read.parquet(str(path)).distinct()
        )
        == 500
    )


def test_keyed_and_csv_tables_are_readable_by_name_alone(outputs, rows):
    sums_table = outputs.keyed_table("sums", ["key"], {"n": "sum(n)"})
    for n in (1, 2):
        sums_table.merge(rows(("a", n)))
    outputs.table("text", CSV).replace(rows(("a, b", 1)))
    assert collect_sorted_tuples(outputs["sums"]) == [("a", 3)]
    assert collect_sorted_tuples(outputs["text"]) == [("a, b", 1)]


def test_key_filter_is_pushed_down_to_every_part(outputs, rows):
    table = outputs.keyed_table("t", ["key"])
    for n in (1, 2):
        table.merge(rows(("a", n)))
    assert (
        get_physical_plan(table.read().filter("key = 'a'")).count("EqualTo(key,a)") == 2
    )


def test_compaction_skips_large_old_part(spark, outputs, rows, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 3)
    table = outputs.keyed_table("t", ["key"])
    table.merge(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    (large_part_folder,) = table.folders()
    for n in (-1, -2, -3, -4):
        table.merge(rows(("7", n), (str(n), n)))
    assert table.folders()[0] == large_part_folder
    assert len(table.folders()) == 3
    upserted_values = dict(table.read().filter("n < 0").collect())
    assert upserted_values == {"7": -4, "-1": -1, "-2": -2, "-3": -3, "-4": -4}


def test_register_exposes_latest_table_version(spark, outputs, rows):
    table = outputs.table("t")
    for n in (1, 2):
        table.replace(rows(("a", n)))
        table.register("registered_in_test")
        assert collect_sorted_tuples(spark.sql("SELECT n FROM registered_in_test")) == [
            (n,)
        ]


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "odd [name]"))
    folder.create_text("1.txt", "Café")
    with pytest.raises(FileExistsError):
        folder.create_text("1.txt", "other")
    assert folder.names("*.txt") == ["1.txt"]
    assert folder.read_text("1.txt") == "Café"


def _session_stub(master, conf, checkpoint_dir=None):
    set_dir_calls = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dir,
        setCheckpointDir=set_dir_calls.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), set_dir_calls


@pytest.mark.parametrize(
    "in_use, n_changes",
    [(None, 1), ("file:/tmp/1", 1), ("hdfs://host:8020/shared/1", 0)],
)
def test_shared_folder_uses_configured_checkpoint_dir(in_use, n_changes):
    stub, set_dir_calls = _session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}, in_use
    )
    assert get_shared_folder(stub) == "hdfs:///shared"
    assert set_dir_calls == ["hdfs:///shared"] * n_changes


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(get_shared_folder(_session_stub("local[2]", {})[0])).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(_session_stub("yarn", {})[0])
