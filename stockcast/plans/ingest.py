"""Jobs that ingest sales and stock data from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnull, when

from stockcast.keys import DAILY_DEMAND_KEYS, SHOP_KEYS
from stockcast.operators.demand import is_complete, total_units
from stockcast.session import materialize, run_concurrently
from stockcast.sources import csv_files
from stockcast.sources.csv_folder import CsvFolder
from stockcast.sources.inputs import NoSalesError, read_table
from stockcast.sources.landing import (
    LandedFiles,
    get_latest_files,
    select_file_contents,
)
from stockcast.sources.store import Layout, Outputs

_TYPED_SALES_LAYOUT = Layout(
    partition_by=["kind"],
    derived={"kind": "if(reason IS NULL, 'readable', 'unreadable')"},
)


def _require_monthly_file(files: DataFrame) -> None:
    if files.filter(csv_files.is_monthly_file("file_name")).isEmpty():
        raise NoSalesError("no file has a name like sales_mar_2026.csv")


def _store_sales(
    typed_sales: DataFrame, skipped_files: DataFrame, outputs: Outputs
) -> DataFrame:
    """Write parsed rows once, partitioned by validity, and aggregate valid rows to daily demand."""
    table = outputs.table("typed_sales", _TYPED_SALES_LAYOUT)
    table.write(typed_sales)
    is_valid = col("kind") == "readable"
    daily_demand = (
        table.read(is_valid)
        .filter(is_complete())
        .groupBy(DAILY_DEMAND_KEYS)
        .agg(
            total_units().alias("daily_demand"),
            count_distinct("source_file").alias("n_files"),
        )
    )
    malformed_rows = csv_files.filter_malformed_rows(table.read(~is_valid))
    return outputs.save(
        "daily_demand",
        daily_demand,
        quarantined_rows=malformed_rows,
        skipped_files=skipped_files,
    )


def read_valid_sales(outputs: Outputs) -> DataFrame:
    """Read the successfully parsed rows of the last ingest, with their source file names."""
    return csv_files.filter_valid_rows(
        outputs.table("typed_sales").read(col("kind") == "readable")
    )


def sales_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the uploaded monthly sales files by column name and aggregate them to daily demand.

    Files are deduplicated by shop and file name, keeping the latest. Also writes `typed_sales`
    with each row's source file, and `quarantined_rows` and `skipped_files` with rejection reasons.
    """
    files = read_table(spark, data_dir, "upload_files").filter("file_role = 'sales'")
    _require_monthly_file(files)
    id_cols = ["shop_id", "file_id", "file_name"]
    header_checks = materialize(
        csv_files.with_header(files).select(
            *id_cols,
            "uploaded_at",
            csv_files.missing_columns_reason(csv_files.SALES_COLUMNS).alias("fault"),
        )
    )
    latest_files = get_latest_files(
        header_checks, [*SHOP_KEYS, "file_name"]
    ).selectExpr("file_id", "true is_newest")
    skip_reason = (
        when(~csv_files.is_monthly_file("file_name"), csv_files.INVALID_NAME_REASON)
        .when(isnull("is_newest"), "a later file has the same name")
        .otherwise(col("fault"))
    )
    file_statuses = header_checks.join(latest_files, "file_id", "left").select(
        *id_cols, skip_reason.alias("reason")
    )
    valid_files = select_file_contents(
        files.select(*id_cols, "csv_text"), file_statuses.filter("reason IS NULL")
    )
    typed_sales = csv_files.typed_sales(
        csv_files.explode_records(csv_files.with_header(valid_files))
    )
    return _store_sales(typed_sales, file_statuses.dropna(), Outputs(spark, output_dir))


def sales_folder_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shop_id: int | None = None,
) -> DataFrame:
    """Like `sales_csv_ingest`, for a folder of CSV files instead of the upload table.

    `data_dir` has a subfolder like `shop_id=7` per shop, or holds the files of shop `shop_id`.
    """
    folder = CsvFolder(spark, data_dir, shop_id)
    _require_monthly_file(folder.files)
    return _store_sales(
        folder.sales_records(), folder.skipped_files(), Outputs(spark, output_dir)
    )


def open_stock_snapshots(outputs: Outputs) -> LandedFiles:
    """Open the stock snapshot store, which holds the rows of one stock file per shop."""
    return LandedFiles(outputs, "landed_stock", SHOP_KEYS)


def stock_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace each shop's stock snapshot with its latest valid stock file.

    Shops without a valid file keep their existing snapshot. Files missing a required column are
    listed in `refused_stock_files`.
    """
    outputs = Outputs(spark, output_dir)
    files = read_table(spark, data_dir, "upload_files").filter("file_role = 'stock'")
    header_checks = materialize(
        csv_files.with_header(files)
        .withColumn("reason", csv_files.missing_columns_reason(csv_files.STOCK_COLUMNS))
        .drop("csv_text", "header")
    )
    snapshots = open_stock_snapshots(outputs)
    run_concurrently(
        spark,
        lambda: snapshots.land(
            header_checks.filter("reason IS NULL"), files, csv_files.parse_stock_rows
        ),
        lambda: outputs.table("refused_stock_files").replace(
            header_checks.filter("reason IS NOT NULL")
        ),
    )
    return snapshots.rows()
