"""Upload validation: schema checks, per-file results and per-upload verdicts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    format_string,
    isnotnull,
    lit,
    octet_length,
    replace,
    size,
    transform,
    when,
)

from stockcast.functions import csv_text
from stockcast.functions.labels import ACCEPTED, REJECTED, WARNING
from stockcast.sources.csv_files import (
    SALES_COLUMNS,
    STOCK_COLUMNS,
    missing_columns,
    explode_records,
    with_fields,
    with_header,
)

# Templates for the text encoder's input sentences, and limits on the records and items sampled.
COLUMN_SENTENCE_PREFIX = "CSV file with columns: "
ITEM_SENTENCE_PREFIX = "items sold in this dataset: "
NO_ITEMS_PLACEHOLDER = "unknown products"
SENTENCE_RECORDS, SENTENCE_ITEMS = 50, 5

NAME_WARNING = "the name should start with sales_ and end with .csv"


def validate_schema(files: DataFrame) -> DataFrame:
    """Check each file for required columns.

    Replaces `csv_text` with `status`, `missing_columns`, `n_rows` and `name_warning`.
    """
    text = col("csv_text")
    file_name = col("file_name")
    is_sales = col("file_role") == "sales"
    missing_sales_cols = when(is_sales, missing_columns(SALES_COLUMNS))
    has_required_cols = col("missing_columns") == ""
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    n_data_lines = n_newlines - text.endswith("\n").cast("int")
    return (
        with_header(files)
        .withColumn(
            "missing_columns",
            missing_sales_cols.otherwise(missing_columns(STOCK_COLUMNS)),
        )
        .select(
            *files.drop("csv_text").columns,
            when(has_required_cols, ACCEPTED).otherwise(REJECTED).alias("status"),
            "missing_columns",
            when(has_required_cols, n_data_lines)
            .otherwise(0)
            .cast("bigint")
            .alias("n_rows"),
            (
                is_sales
                & ~(file_name.startswith("sales_") & file_name.endswith(".csv"))
            ).alias("name_warning"),
        )
    )


def build_query_sentences(files: DataFrame) -> DataFrame:
    """Build two query sentences per sales file, listing its columns and its first item names."""

    def extract_raw_item_name(line: Column) -> Column:
        return csv_text.get_raw_field(
            csv_text.split_raw_fields(line), col("header"), "item_name"
        )

    item_names = F.slice(
        csv_text.extract_data_lines(col("csv_text")), 1, SENTENCE_RECORDS
    )
    for parse_step in (
        extract_raw_item_name,
        csv_text.unquote_field,
        csv_text.null_if_missing,
    ):
        item_names = transform(item_names, parse_step)
    first_items = F.slice(array_distinct(array_compact(item_names)), 1, SENTENCE_ITEMS)
    items_text = when(size("items") > 0, array_join("items", ", ")).otherwise(
        NO_ITEMS_PLACEHOLDER
    )
    return (
        with_header(files.filter("file_role = 'sales'"))
        .filter("size(header) > 0")
        .withColumn("items", first_items)
        .select(
            "file_id",
            concat(lit(COLUMN_SENTENCE_PREFIX), array_join("header", ", ")).alias(
                "column_sentence"
            ),
            concat(lit(ITEM_SENTENCE_PREFIX), items_text).alias("item_sentence"),
        )
    )


def item_names(files: DataFrame) -> DataFrame:
    """Count rows per non-null `item_name` in each sales file."""
    records = explode_records(with_header(files.filter("file_role = 'sales'")))
    grouped = with_fields(records, ["item_name"]).groupBy(
        "file_id", "shop_id", "item_name"
    )
    return grouped.agg(count("item_name").alias("n_rows")).filter("n_rows > 0")


def file_results(schema_results: DataFrame, domain_results: DataFrame) -> DataFrame:
    """Combine the schema, domain and file name checks into a `status` and `message` per file.

    `stage` identifies the check that rejected the file. `warnings` lists issues to review, with
    separate entries for an uncertain domain match and a nonstandard file name.
    """
    domain_status = col("domain_status")
    is_schema_rejected = col("status") == REJECTED
    score_suffix = format_string(
        " (items %.2f, columns %.2f)", "item_sim", "schema_sim"
    )
    domain_message = (
        when(~col("is_checked"), "the domain check could not be made")
        .when(col("boundary_hit"), concat(lit("like another trade: "), "foreign_note"))
        .when(
            domain_status == REJECTED,
            concat(lit("unlike this shop's sales"), score_suffix),
        )
        .when(
            domain_status == WARNING,
            concat(lit("only loosely like this shop's sales"), score_suffix),
        )
        .when(
            domain_status == ACCEPTED,
            concat(lit("like this shop's sales"), score_suffix),
        )
    )
    warnings = array_compact(
        array(
            when(domain_status == WARNING, domain_message),
            when(col("name_warning"), NAME_WARNING),
        )
    )
    failed_stage = when(is_schema_rejected, "schema").when(
        domain_status == REJECTED, "domain"
    )
    status = when(failed_stage.isNotNull(), REJECTED).when(size(warnings) > 0, WARNING)
    schema_message = when(
        is_schema_rejected, concat(lit("missing columns: "), "missing_columns")
    )
    joined = schema_results.join(
        domain_results.withColumnRenamed("status", "domain_status"), "file_id", "left"
    )
    return joined.select(
        "file_id",
        "upload_id",
        "shop_id",
        "file_role",
        "file_name",
        status.otherwise(ACCEPTED).alias("status"),
        failed_stage.alias("stage"),
        coalesce(schema_message, domain_message, lit("has all required columns")).alias(
            "message"
        ),
        warnings.alias("warnings"),
        "n_rows",
        col("item_sim").alias("similarity"),
        "top_matches",
    )


def list_warnings(file_results: DataFrame) -> DataFrame:
    """Return one row per warning for uploads that passed schema validation."""
    schema_failures = file_results.filter("stage = 'schema'").select("upload_id")
    return file_results.join(schema_failures, "upload_id", "left_anti").select(
        "upload_id",
        "shop_id",
        "file_id",
        "file_name",
        explode("warnings").alias("warning"),
    )


def upload_verdicts(file_results: DataFrame) -> DataFrame:
    """Return one verdict per upload. Schema failures take precedence and zero out its counts."""
    first_failure = expr(
        """min(if(stage IS NULL, NULL, struct(
            stage != 'schema', file_role != 'sales', file_id, stage, file_name, message)))"""
    )
    uploads = file_results.groupBy("upload_id", "shop_id").agg(
        first_failure.alias("failure"),
        F.sum(size("warnings")).cast("int").alias("n_warnings"),
        F.sum("n_rows").alias("n_rows"),
    )
    is_rejected = isnotnull("failure")
    has_warnings = col("n_warnings") > 0
    status = when(is_rejected, REJECTED).when(has_warnings, WARNING).otherwise(ACCEPTED)
    message = (
        when(is_rejected, concat_ws(": ", "failure.file_name", "failure.message"))
        .when(
            has_warnings,
            format_string("Usable, with %d warning(s) to review.", "n_warnings"),
        )
        .otherwise("Every file passed.")
    )
    return uploads.select(
        "upload_id",
        "shop_id",
        status.alias("status"),
        "failure.stage",
        col("failure.file_id").alias("rejected_file_id"),
        expr("if(failure.stage = 'schema', 0, n_warnings) n_warnings"),
        expr("if(failure.stage = 'schema', 0, n_rows) n_rows"),
        message.alias("message"),
    )
