"""Parse sales and stock CSV files by column name, and export sales partitioned by month.

Files come either as rows of the upload table, with their text in `csv_text`, or from `csv_folder`.
Both are split into one row per data line, then parsed into typed columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    size,
    to_json,
    when,
)

from stockcast.functions import csv_text
from stockcast.sources.store import Layout

# Required columns for each file type.
SALES_COLUMNS = ("transaction_id", "date", "item_id", "item_name", "quantity")
STOCK_COLUMNS = ("item_id", "item_name", "current_stock")

# Only file names matching this pattern are ingested, for example `sales_mar_2026.csv`.
MONTHLY_FILE_NAME = r"(?s)\Asales_.*_[0-9]{4}\.csv\z"
INVALID_NAME_REASON = "the name is not like sales_mar_2026.csv"

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
}

CSV = Layout(
    format="csv",
    write_options={
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Cap the file size: names may contain line breaks, and multiline CSV is not splittable.
        "maxRecordsPerFile": "2000000",
    },
    # Null is written as an empty field and an empty string as two quotes. The reader only
    # distinguishes them if `nullValue` is a sentinel that never occurs in the data.
    read_options={
        **_CSV_OPTIONS,
        "multiLine": "true",
        "nullValue": "\0",
        "mode": "FAILFAST",
    },
)
MONTHLY_EXPORT = replace(CSV, partition_by=("sale_year", "sale_month"))


def prepare_for_export(df: DataFrame) -> DataFrame:
    """Serialize arrays and structs as JSON and sort rows deterministically for CSV export."""
    nested_columns = [
        name for name, dtype in df.dtypes if dtype.startswith(("array", "struct"))
    ]
    return df.withColumns({name: to_json(name) for name in nested_columns}).sort(
        df.columns
    )


def is_monthly_file(file_name_col: str) -> Column:
    """Check whether the file name matches the monthly sales pattern required for ingestion."""
    return col(file_name_col).rlike(MONTHLY_FILE_NAME)


def missing_columns(required_columns: Sequence[str]) -> Column:
    """Return the required columns missing from `header` as a sorted, comma-separated string."""
    return array_join(array_except(lit(sorted(required_columns)), "header"), ", ")


def missing_columns_reason(required_columns: Sequence[str]) -> Column:
    """Return a rejection reason listing the missing columns, or null if the header is complete."""
    return concat(
        lit("missing columns: "), nullif(missing_columns(required_columns), lit(""))
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add a `header` array with the column names parsed from each file's `csv_text`."""
    with_header_line = files.withColumn(
        "header", csv_text.extract_header_line(col("csv_text"))
    )
    return with_header_line.withColumn("header", csv_text.column_names(col("header")))


def explode_records(files: DataFrame) -> DataFrame:
    """Explode files with a `header` into one row per data `line`, with a 1-based `record_no`."""
    exploded_lines = posexplode(csv_text.extract_data_lines(col("csv_text"))).alias(
        "record_no", "line"
    )
    records = files.select(*files.drop("csv_text").columns, exploded_lines)
    return records.withColumn("record_no", col("record_no") + 1)


def with_fields(lines: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Add each field as a string column, null if missing; `has_surplus` flags extra fields."""
    fields, header = col("fields"), col("header")
    # Use separate projections so each expression is not duplicated inside the next.
    return (
        lines.withColumn("fields", csv_text.split_raw_fields(col("line")))
        .withColumn("has_surplus", size(fields) > size(header))
        .withColumns(
            {name: csv_text.get_raw_field(fields, header, name) for name in field_names}
        )
        .withColumns({name: csv_text.unquote_field(col(name)) for name in field_names})
        .withColumns(
            {name: csv_text.null_if_missing(col(name)) for name in field_names}
        )
        .drop("fields", "header")
    )


def typed_sales(lines: DataFrame) -> DataFrame:
    """Parse sales records into typed columns. Only malformed rows have a `reason` and `line`."""
    records = with_fields(lines, SALES_COLUMNS).withColumnsRenamed(
        {"date": "date_text", "quantity": "quantity_text", "file_name": "source_file"}
    )
    typed_columns = {
        "sale_date": csv_text.parse_date(col("date_text")),
        "quantity": csv_text.parse_integer(col("quantity_text")),
    }
    reason = (
        when(col("has_surplus"), "more fields than the header")
        .when(isnotnull("date_text") & isnull("sale_date"), "date is not a real day")
        .when(
            isnotnull("quantity_text") & isnull("quantity"),
            "quantity is not an integer",
        )
    )
    # The explode blocks predicate pushdown on `reason`, which would parse each row again.
    validated = records.withColumns(typed_columns).withColumn(
        "reason", explode(array(reason))
    )
    malformed_line = when(isnotnull("reason"), col("line"))
    return validated.withColumn("line", malformed_line).drop(
        "date_text", "quantity_text", "has_surplus"
    )


def filter_valid_rows(parsed_sales: DataFrame) -> DataFrame:
    """Return the sales rows that parsed successfully."""
    return parsed_sales.filter("reason IS NULL").drop("reason", "line")


def filter_malformed_rows(parsed_sales: DataFrame) -> DataFrame:
    """Return malformed rows for quarantine, with their source file, raw line and reason."""
    return parsed_sales.filter("reason IS NOT NULL").drop("sale_date", *SALES_COLUMNS)


def parse_sales_rows(files: DataFrame) -> DataFrame:
    """Parse uploaded sales files into the `till_rows` schema, dropping malformed rows."""
    valid_rows = filter_valid_rows(typed_sales(explode_records(with_header(files))))
    return valid_rows.selectExpr(
        "transaction_id",
        "shop_id",
        "sale_date",
        "item_id",
        "item_name",
        "quantity",
        "source_file",
        "uploaded_at AS received_at",
    )


def parse_stock_rows(files: DataFrame) -> DataFrame:
    """Parse uploaded stock files into typed records. Unparseable values become null."""
    return with_fields(
        explode_records(with_header(files)), [*STOCK_COLUMNS, "snapshot_date"]
    ).select(
        "shop_id",
        "record_no",
        "file_id",
        "item_id",
        "item_name",
        csv_text.parse_integer(col("current_stock")).alias("current_stock"),
        csv_text.parse_date(col("snapshot_date")).alias("snapshot_date"),
    )
