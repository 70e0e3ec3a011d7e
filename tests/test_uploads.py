"""Tests for upload validation, landing and forecasting, using synthetic files."""

import re
import shutil
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import inline

from stockcast.operators import domain
from stockcast.plans import ingest, uploads
from stockcast.sources import csv_files, store
from stockcast.sources.inputs import read_table
from stockcast.sources.landing import LandedSales
from stockcast.statements import build_statement
from tests.odd_tables import SALES_HEADER
from tests.support import (
    make_arrow_table,
    assert_tables_equal,
    append_input_file,
    get_file_mtimes,
    get_physical_plan,
    run_duckdb_query,
    make_till_row,
    collect_sorted_tuples,
    make_upload_row,
    write_inputs,
)

STOCK_HEADER = "item_id,item_name,current_stock"


@pytest.mark.parametrize(
    "is_checked, item_sim, schema_sim, foreign_sim, hit, status",
    [
        (True, 0.70, 0.80, None, False, "accepted"),
        (True, 0.60, 0.60, None, False, "accepted"),
        (True, 0.70, 0.50, None, False, "warning"),
        (True, 0.40, 0.90, None, False, "warning"),
        (True, 0.70, 0.80, 0.72, True, "rejected"),
        (True, 0.30, 0.80, 0.39, False, "rejected"),
        (False, -1.0, -1.0, None, False, "warning"),
    ],
)
def test_domain_decisions(
    spark, is_checked, item_sim, schema_sim, foreign_sim, hit, status
):
    scores_df = spark.createDataFrame(
        [(is_checked, item_sim, schema_sim, foreign_sim)],
        "is_checked boolean, item_sim double, schema_sim double, foreign_sim double",
    )
    assert collect_sorted_tuples(
        domain.classify_files(scores_df), "boundary_hit", "status"
    ) == [(hit, status)]


def test_domain_decision_warns_without_profiles_or_notes(spark, tmp_path):
    vectors = [{"file_id": 1, "column_vector": [1.0], "item_vector": [1.0]}]
    data_dir = write_inputs(
        tmp_path, upload_files=[make_upload_row(1)], upload_vectors=vectors
    )
    assert collect_sorted_tuples(uploads.domain_decision(spark, data_dir)) == [
        (1, -1.0, -1.0, False, "warning")
    ]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_verdicts_file_results_and_warnings_are_consistent(
    spark, request, outputs, tables
):
    data_dir = request.getfixturevalue(tables)
    verdicts_df = uploads.upload_validation(spark, data_dir, outputs.folder)
    expected_verdicts = run_duckdb_query(data_dir, build_statement("upload_verdicts"))
    assert_tables_equal(verdicts_df.drop("message").toArrow(), expected_verdicts)
    assert all(row.message for row in verdicts_df.collect())

    warning_counts = collect_sorted_tuples(
        verdicts_df.filter("n_warnings > 0"), "upload_id", "n_warnings"
    )
    assert (
        collect_sorted_tuples(outputs["upload_warnings"].groupBy("upload_id").count())
        == warning_counts
    )
    stored_matches_df = outputs["file_results"].select("file_id", inline("top_matches"))
    expected_matches = run_duckdb_query(
        data_dir,
        f"""SELECT m.* FROM ({build_statement("domain_top_matches")}) m
            JOIN upload_vectors USING (file_id) WHERE column_vector IS NOT NULL""",
    )
    assert_tables_equal(stored_matches_df.toArrow(), expected_matches)


def test_file_results_report_status_stage_and_message(spark, odd):
    results_df = uploads.upload_file_results(spark, odd)
    expected = run_duckdb_query(odd, build_statement("file_statuses"))
    assert_tables_equal(results_df.select(expected.column_names).toArrow(), expected)
    for row in results_df.collect():
        assert (row.stage is not None) == (row.status == "rejected")
        assert row.message.startswith("missing columns: ") == (row.stage == "schema")


def test_landing_replaces_sales_files_and_stock_idempotently(spark, odd, outputs):
    uploads.upload_landing_merge(spark, odd, outputs.folder)
    expected = run_duckdb_query(odd, build_statement("landed_sales"))
    landed_df = LandedSales(outputs).rows().select(expected.column_names)
    assert_tables_equal(landed_df.toArrow(), expected)
    stock_query = f"""SELECT shop_id, s.* FROM ({build_statement("landed_uploads")})
                JOIN ({build_statement("typed_stock")}) s USING (file_id) WHERE file_role = 'stock'"""
    assert_tables_equal(
        ingest.open_stock_snapshots(outputs).rows().toArrow(),
        run_duckdb_query(odd, stock_query),
    )

    mtimes_before = get_file_mtimes(outputs.folder, "landed_*/**/*")
    uploads.upload_landing_merge(spark, odd, outputs.folder)
    assert get_file_mtimes(outputs.folder, "landed_*/**/*") == mtimes_before


def test_new_till_rows_are_landed_unless_upload_replaced_source_file(
    spark, tmp_path, outputs
):
    upload_rows = [
        make_upload_row(1, csv_text=f"{SALES_HEADER}\n1,2026-03-02,A,Tea,7"),
        make_upload_row(2, upload_id=1, file_role="stock", csv_text=STOCK_HEADER),
    ]
    tables_dir = write_inputs(tmp_path / "tables", upload_files=upload_rows)
    data_dir = shutil.copytree(
        tables_dir, tmp_path / "input", ignore=lambda *_: ["till_rows.parquet"]
    )

    def land_till_rows(*months):
        rows = [
            make_till_row(source_file=f"sales_{month}_2026.csv") for month in months
        ]
        append_input_file(data_dir, "till_rows", make_arrow_table("till_rows", rows))
        landed_df = uploads.upload_landing_merge(spark, data_dir, outputs.folder)
        return {
            file_name[6:9]: units
            for file_name, units in collect_sorted_tuples(
                landed_df, "source_file", "total_quantity"
            )
        }

    assert land_till_rows("jan", "mar") == {"jan": 1, "mar": 7}
    assert land_till_rows("jan", "feb", "mar") == {"jan": 2, "feb": 1, "mar": 7}

    single_shop_df = LandedSales(outputs).rows(spark.range(1, 2).toDF("shop_id"))
    assert collect_sorted_tuples(single_shop_df, "quantity") == [(1,), (1,), (1,), (7,)]
    scans = re.findall(
        r"FileScan .*landed_\w+_rows.*", get_physical_plan(single_shop_df)
    )
    assert len(scans) == 3
    pruning_pattern = r"PartitionFilters: \[[^]]*bucket.*EqualTo\(shop_id,1\)"
    assert all(re.search(pruning_pattern, scan) for scan in scans)


def test_rejected_upload_produces_no_forecast_updates(spark, tmp_path):
    upload_rows = [make_upload_row(1, csv_text="a,b")]
    data_dir = write_inputs(
        tmp_path, till_rows=[make_till_row()], upload_files=upload_rows
    )
    assert uploads.upload_to_forecast_run(spark, data_dir).collect() == []


def test_interrupted_landing_does_not_expose_uncommitted_rows(
    spark, tmp_path, outputs, monkeypatch
):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    sales = LandedSales(outputs)

    def land_upload(day):
        csv_text = f"{SALES_HEADER}\n1,2026-03-02,A,Tea,{day}"
        upload_row = make_upload_row(
            day, uploaded_at=datetime(2026, 3, day), csv_text=csv_text
        )
        data_dir = write_inputs(tmp_path / f"day{day}", upload_files=[upload_row])
        files_df = read_table(spark, data_dir, "upload_files")
        sales.land(
            files_df.withColumnRenamed("file_name", "source_file"),
            files_df,
            csv_files.parse_sales_rows,
        )

    def raise_connection_error(*_):
        raise ConnectionError

    land_upload(1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store.KeyedTable, "merge", raise_connection_error)
        land_upload(2)
    assert collect_sorted_tuples(sales.rows(), "quantity") == [(1,)]
    land_upload(2)
    assert collect_sorted_tuples(sales.rows(), "quantity") == [(2,)]


def test_upload_retrains_only_affected_shop_and_respects_retrain_flag(
    spark, tmp_path, outputs
):
    def upload_and_forecast(hour, shop_ids, units, **options):
        sales_lines = [f"1,2026/3/{day},A,Tea,{units}" for day in range(1, hour + 2)]
        csv_by_role = {
            "sales": "\n".join([SALES_HEADER, *sales_lines]),
            "stock": f"{STOCK_HEADER}\nA,Tea,12",
        }
        upload_rows = [
            make_upload_row(
                100 * hour + index,
                shop_id=shop_id,
                file_role=role,
                csv_text=csv_by_role[role],
            )
            for index, (shop_id, role) in enumerate(product(shop_ids, csv_by_role))
        ]
        data_dir = write_inputs(tmp_path / f"hour{hour}", upload_files=upload_rows)
        ranked_df = uploads.upload_to_forecast_run(
            spark, data_dir, outputs.folder, **options
        )
        return collect_sorted_tuples(
            ranked_df, "shop_id", "history_demand", "days_left"
        )

    assert upload_and_forecast(1, [1, 2], units=2) == [(1, 4, 6), (2, 4, 6)]
    assert upload_and_forecast(2, [1], units=4, retrain=False) == [(1, 12, 6)]
    assert upload_and_forecast(3, [1], units=4) == [(1, 16, 3)]
    assert collect_sorted_tuples(outputs["models"], "shop_id", "n_days") == [
        (1, 4),
        (2, 2),
    ]
