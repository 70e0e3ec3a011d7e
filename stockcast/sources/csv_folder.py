"""Read per-shop CSV files as pipeline input.

    shop_id=7/sales_mar_2026.csv    transaction_id, date, item_id, item_name, quantity
    shop_id=7/stock_snapshot.csv    item_id, item_name, current_stock; optional: snapshot_date
    shop_id=7/weather.csv           date, temp_avg, precipitation; optional: temp_min, temp_max,
                                    condition, source

A single shop's files may be placed directly in the root folder. Files are read line by line, so
large files are split across tasks. They can also be supplied as rows of the `shop_files` table.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    format_string,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from stockcast.functions import csv_text
from stockcast.keys import SHOP_KEYS, WEATHER_DAY_KEYS
from stockcast.operators.skew import limit_per_group, number_rows
from stockcast.operators.weather import MEASURES
from stockcast.session import run_concurrently, stage
from stockcast.settings import DEFAULT_CALENDAR
from stockcast.sources import csv_files
from stockcast.sources.filesystem import Folder
from stockcast.sources.inputs import SCHEMAS, Inputs

STOCK_FILE = "stock_snapshot.csv"
WEATHER_FILE = "weather.csv"
FILE_TABLE = "shop_files"

REQUIRED_COLUMNS = {
    "sales": csv_files.SALES_COLUMNS,
    "stock": csv_files.STOCK_COLUMNS,
    "weather": ("date", "temp_avg", "precipitation"),
}


def _file_role() -> Column:
    file_name = col("file_name")
    role = when(csv_files.is_monthly_file("file_name"), "sales")
    return role.when(file_name == STOCK_FILE, "stock").when(
        file_name == WEATHER_FILE, "weather"
    )


def _skip_reason() -> Column:
    reason = when(isnull("file_role"), csv_files.INVALID_NAME_REASON)
    reason = reason.when(isnull("shop_id"), "the file lies in no shop's folder")
    for role, required_columns in REQUIRED_COLUMNS.items():
        reason = reason.when(
            col("file_role") == role, csv_files.missing_columns_reason(required_columns)
        )
    return reason


@dataclass(frozen=True)
class ShopFiles(Inputs, ABC):
    """Expose CSV files as `till_rows`, `stock_counts` and `weather_days`; other tables are empty.

    If `shop_id` is set, all files belong to that shop. Stock counts are dated `counted_on`.
    """

    shop_id: int | None = None
    counted_on: date = DEFAULT_CALENDAR.today

    @property
    @abstractmethod
    def files(self) -> DataFrame:
        """File metadata: shop, `path`, `file_name` and skip `reason`, if any."""

    @abstractmethod
    def _records(self, role: str, path_glob: str = "*") -> DataFrame:
        """Return each `line` of the valid files for `role`, with `header`, `path` and `place`."""

    def spread(self, name: str, *partition_cols: str) -> DataFrame:
        """Return the table without repartitioning, since it is already parsed."""
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        empty_table = self.spark.createDataFrame([], SCHEMAS[name]).limit(0)
        if name == "till_rows":
            return csv_files.filter_valid_rows(self.typed_sales).select(
                empty_table.columns
            )
        return self._parsed.get(name, empty_table).select(empty_table.columns)

    def sales_records(self) -> DataFrame:
        """Parse the monthly sales files with `csv_files.typed_sales`."""
        return csv_files.typed_sales(self._records("sales").drop("path", "place"))

    @property
    def typed_sales(self) -> DataFrame:
        """The result of `sales_records`, staged so the files are parsed only once."""
        return self._parsed["typed_sales"]

    def skipped_files(self) -> DataFrame:
        """Return the skipped files and the reason for each."""
        return self.files.filter("reason IS NOT NULL").select(
            *SHOP_KEYS, "path", "file_name", "reason"
        )

    def incomplete_shops(self) -> DataFrame:
        """Return shops missing valid sales, stock or weather rows; `lacks` names the dataset."""
        required_tables = {
            "sales": self["till_rows"].dropna(
                subset=["sale_date", "item_id", "item_name"]
            ),
            "stock": self["stock_counts"].dropna(subset=["item_id", "current_stock"]),
            "weather": self["weather_days"].dropna(
                subset=["temp_avg", "precipitation"]
            ),
        }
        present_roles = (
            df.select(*SHOP_KEYS, lit(role)).distinct()
            for role, df in required_tables.items()
        )
        expected_roles = self.files.select(
            *SHOP_KEYS, explode(lit(list(required_tables))).alias("lacks")
        )
        return expected_roles.dropna().subtract(reduce(DataFrame.union, present_roles))

    @cached_property
    def _parsed(self) -> dict[str, DataFrame]:
        sales = self.sales_records()
        weather = self._weather_days()
        tables = run_concurrently(
            self.spark,
            partial(stage, sales),
            self._stock_counts,
            partial(stage, weather),
        )
        return dict(zip(["typed_sales", "stock_counts", "weather_days"], tables))

    def _stock_counts(self) -> DataFrame:
        counts = csv_files.with_fields(
            self._records("stock", STOCK_FILE),
            [*csv_files.STOCK_COLUMNS, "snapshot_date"],
        ).withColumn("current_stock", csv_text.parse_integer(col("current_stock")))
        dated_counts = counts.withColumn("run_date", lit(self.counted_on))
        return number_rows(
            dated_counts, ["run_date"], ["path", "place"], "stock_row_id", large=True
        )

    def _weather_days(self) -> DataFrame:
        """Parse weather records, dropping invalid dates and keeping the last per shop and date."""
        records = self._records("weather", WEATHER_FILE)
        weather_days = (
            csv_files.with_fields(records, ["date", *MEASURES, "condition", "source"])
            .withColumn("weather_date", csv_text.parse_date(col("date")))
            .withColumns({name: csv_text.parse_number(col(name)) for name in MEASURES})
            .withColumnsRenamed(
                {"condition": "condition_text", "source": "source_name"}
            )
            .filter("weather_date IS NOT NULL")
            .fillna({"source_name": "file"})
        )
        return limit_per_group(
            weather_days, WEATHER_DAY_KEYS, [desc("path"), desc("place")]
        )


class CsvFolder(ShopFiles):
    """CSV files stored in one folder per shop."""

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes when any file in the folder changes."""
        return self._listing

    @cached_property
    def files(self) -> DataFrame:
        """Metadata for each non-blank file: `header`, `file_role` and skip `reason`, if any."""
        shop_id = regexp_extract("path", r"/shop_id=(-?[0-9]+)/", 1)
        shop_id = shop_id if self.shop_id is None else lit(self.shop_id)
        encoded_name = replace(substring_index("path", "/", -1), lit("+"), lit("%2B"))
        headers = (
            self._lines()
            .groupBy("path")
            .agg(min_by("line", "place").alias("header_line"))
        )
        return stage(
            headers.withColumn("shop_id", shop_id.try_cast("bigint"))
            .withColumn("file_name", url_decode(encoded_name))
            .withColumn("header", csv_text.column_names(col("header_line")))
            .withColumn("file_role", _file_role())
            .withColumn("reason", _skip_reason())
        )

    @cached_property
    def _listing(self) -> str:
        files = self.spark.read.load(
            self.folder, "binaryFile", recursiveFileLookup=True
        )
        (digest,) = files.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
        return f"shop {self.shop_id}, files {digest}"

    def _lines(self, path_glob: str = "*") -> DataFrame:
        raw_lines = self.spark.read.text(
            self.folder,
            lineSep="\n",
            recursiveFileLookup=True,
            pathGlobFilter=path_glob,
        )
        line = csv_text.clean_line(col("value"))
        return raw_lines.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("received_at"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
            line.alias("line"),
        ).filter(csv_text.has_content(col("line")))

    def _records(self, role: str, path_glob: str = "*") -> DataFrame:
        valid_files = self.files.filter(isnull("reason") & (col("file_role") == role))
        records = (
            self._lines(path_glob)
            .join(valid_files, "path")
            .filter("line != header_line")
        )
        return records.drop("header_line", "file_role", "reason")


class CsvTable(ShopFiles):
    """CSV files stored in the `shop_files` table, one row per file with its full text."""

    def fingerprint(self, name: str) -> str:
        """Return a fingerprint that changes when the table's files change."""
        return super().fingerprint(FILE_TABLE)

    @cached_property
    def files(self) -> DataFrame:
        """Metadata for each file: `header`, `file_role` and skip `reason`, if any."""
        return stage(
            self._checked(Inputs(self.spark, self.folder)[FILE_TABLE]).drop("csv_text")
        )

    def _records(self, role: str, path_glob: str = "*") -> DataFrame:
        raw_files = Inputs(self.spark, self.folder).spread(
            FILE_TABLE, "shop_id", "file_name"
        )
        valid_files = self._checked(raw_files).filter(
            isnull("reason") & (col("file_role") == role)
        )
        records = csv_files.explode_records(valid_files.drop("file_role", "reason"))
        null_timestamp = lit(None).cast("timestamp_ntz")
        return records.withColumnRenamed("record_no", "place").withColumn(
            "received_at", null_timestamp
        )

    @staticmethod
    def _checked(raw_files: DataFrame) -> DataFrame:
        path = format_string("shop_id=%d/%s", "shop_id", "file_name")
        with_metadata = csv_files.with_header(raw_files).withColumns(
            {"path": path, "file_role": _file_role()}
        )
        return with_metadata.withColumn("reason", _skip_reason())


def open_shop_files(
    spark: SparkSession, folder: str, shop_id: int | None, counted_on: date
) -> ShopFiles:
    """Open the `shop_files` table if it exists and `shop_id` is None, otherwise the CSV folder."""
    use_table = shop_id is None and Folder(spark, folder).has(f"{FILE_TABLE}.parquet")
    return (CsvTable if use_table else CsvFolder)(spark, folder, shop_id, counted_on)
