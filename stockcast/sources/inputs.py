"""The input tables and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockcast.session import compute_partitions
from stockcast.sources.filesystem import Folder

SCHEMAS = {
    "till_rows": """
        transaction_id string, shop_id bigint, sale_date date, item_id string, item_name string,
        quantity int, source_file string, received_at timestamp_ntz""",
    "stock_counts": """
        stock_row_id bigint, shop_id bigint, run_date date, item_id string, item_name string,
        current_stock int, snapshot_date string""",
    "issued_forecasts": """
        shop_id bigint, run_date date, item_id string, item_name string, forecast_date date,
        temp_avg double, precipitation double, condition_text string,
        forecast_baseline decimal(9,1), forecast_weather decimal(9,1)""",
    "weather_days": """
        shop_id bigint, weather_date date, temp_avg double, temp_min double, temp_max double,
        precipitation double, condition_text string, source_name string""",
    "weather_replies": """
        reply_id bigint, shop_id bigint, weather_date date, fetched_at timestamp_ntz,
        http_status int, payload string""",
    "upload_files": """
        file_id bigint, upload_id bigint, shop_id bigint, uploaded_at timestamp_ntz,
        file_role string, file_name string, csv_text string""",
    "upload_vectors": "file_id bigint, column_vector array<float>, item_vector array<float>",
    "item_profiles": """
        profile_id bigint, shop_id bigint, item_id string, doc_text string,
        embedding array<float>, base_txn int, weather_sensitivity double""",
    "domain_notes": "note_id bigint, category string, doc_text string, embedding array<float>",
    "shop_files": "shop_id bigint, file_name string, csv_text string",
}


class NoSalesError(ValueError):
    """Raised when no sales data is available."""


@dataclass(frozen=True)
class Inputs:
    """An input folder that stores each table as `NAME.parquet`, either a file or a folder."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes when the table's files change."""
        return Folder(self.spark, self.folder).fingerprint(f"{name}.parquet")

    def spread(self, name: str, *partition_cols: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning if it has fewer files than cores.

        A table with enough files already has sufficient read parallelism and is not shuffled.
        """
        df = self[name]
        n_files = Folder(self.spark, self.path(name)).count_files()
        if n_files >= self.spark.sparkContext.defaultParallelism:
            return df
        return df.repartition(compute_partitions(self.spark, df), *partition_cols)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return Inputs(spark, data_dir)[name]
