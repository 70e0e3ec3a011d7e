"""Jobs that audit raw sales rows, and build, merge and export the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    isnull,
    length,
    lit,
    lower,
    when,
    zeroifnull,
)

from stockcast.functions.dates import month_name
from stockcast.keys import DAILY_DEMAND_KEYS
from stockcast.operators import demand, sales_audit, sketches
from stockcast.session import run_concurrently, clone_session, stage
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources.csv_files import MONTHLY_EXPORT
from stockcast.sources.deliveries import IncrementalBatch, read_next_batch
from stockcast.sources.inputs import Inputs, NoSalesError, read_table
from stockcast.sources.store import (
    KeyedTable,
    Outputs,
    monthly_layout,
    aggregate_by_key,
)

_DEMAND_AGGREGATES = {"daily_demand": "sum(daily_demand)", "n_rows": "sum(n_rows)"}

# Max concurrent file writers (one per month) per export task before Spark falls back to sorting.
OPEN_MONTHS = 256


def read_required_sales(inputs: Inputs) -> DataFrame:
    """Read `till_rows`, raising if it is empty so that no table is overwritten with empty data."""
    sales = inputs["till_rows"]
    if sales.isEmpty():
        raise NoSalesError("there are no till rows")
    return sales


def store_daily_demand(sales: DataFrame, outputs: Outputs) -> DataFrame:
    """Overwrite `daily_demand` (partitioned by month) and `rows_per_file` from a single scan."""
    file_week_totals = stage(demand.aggregate_by_file_and_week(sales))
    daily_demand = demand.daily_demand_in_date_order(file_week_totals)
    return run_concurrently(
        outputs.spark,
        lambda: outputs.store(
            "daily_demand", daily_demand, monthly_layout("sale_date")
        ),
        lambda: outputs.store(
            "rows_per_file", sales_audit.rows_per_file(file_week_totals)
        ),
    )[0]


def open_merged_demand(outputs: Outputs) -> KeyedTable:
    """Open the daily demand table that accumulates incremental sales batches.

    `n_rows` counts the source rows behind each total, and is 0 once all have been retracted.
    `batch_no` is the last batch to modify the row; `last_demand` and `last_rows` are its deltas.
    """
    return outputs.keyed_table(
        "merged_daily_demand", DAILY_DEMAND_KEYS, _DEMAND_AGGREGATES
    )


def _with_batch_columns(changes: DataFrame, batch_no: int) -> DataFrame:
    delta_exprs = ["daily_demand last_demand", "n_rows last_rows"]
    return changes.selectExpr("*", f"{batch_no} batch_no", *delta_exprs)


def merge_incremental_batch(table: KeyedTable, increment: IncrementalBatch) -> None:
    """Merge a batch into the table returned by `open_merged_demand`.

    The merge is idempotent: repeated or interrupted runs never double-count. For new files, cost
    depends only on their size. If a file was rewritten, all rows are re-aggregated and only the
    deltas are written.
    """
    changes = demand.aggregate_daily_demand_with_counts(increment.rows)
    if increment.is_everything and table.exists():
        retractions = table.read_unmerged().selectExpr(
            *DAILY_DEMAND_KEYS, "-daily_demand", "-n_rows"
        )
        deltas = aggregate_by_key(
            changes.union(retractions), DAILY_DEMAND_KEYS, _DEMAND_AGGREGATES
        )
        changes = deltas.filter("daily_demand != 0 OR n_rows != 0")
    table.merge(_with_batch_columns(changes, int(increment.batch)), increment.batch)


def daily_demand_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate all sales rows to daily demand per item and save the result.

    Duplicate and late-arriving rows are included, returns are subtracted, and rows missing a date,
    item ID or name are dropped. Also writes row counts per source file.
    """
    return store_daily_demand(
        read_required_sales(Inputs(spark, data_dir)), Outputs(spark, output_dir)
    )


def daily_demand_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Merge new and late-arriving sales rows into the daily demand table without a full rebuild.

    A missing table is first seeded from the rows received before this month. New data is detected
    by source file, so no row is skipped because of its timestamp. Returns the full table, with
    each row marked as inserted, updated or unchanged by the last batch that changed anything.
    """
    table = open_merged_demand(Outputs(spark, output_dir))
    increment = read_next_batch(Inputs(spark, data_dir), "till_rows", table)
    if not table.exists():
        month_start = lit(calendar.today.replace(day=1)).cast("timestamp_ntz")
        is_historical = (col("received_at") < month_start).eqNullSafe(True)
        table.write(
            _with_batch_columns(
                demand.aggregate_daily_demand_with_counts(
                    increment.rows.filter(is_historical)
                ),
                0,
            )
        )
        increment = IncrementalBatch(
            increment.rows.filter(~is_historical), increment.batch, is_everything=False
        )
    if increment:
        merge_incremental_batch(table, increment)

    (last_batch_no,) = (
        table.read_unmerged().selectExpr("greatest(max(batch_no), 1)").first()
    )
    is_unchanged = col("batch_no") < last_batch_no
    existed_before = expr("n_rows > last_rows")
    current_demand = col("daily_demand")
    previous_demand = when(is_unchanged, current_demand).when(
        existed_before, current_demand - col("last_demand")
    )
    action = (
        when(is_unchanged, "unchanged")
        .when(existed_before, "updated")
        .otherwise("inserted")
    )
    return (
        table.read()
        .filter("n_rows > 0")
        .select(
            *DAILY_DEMAND_KEYS,
            current_demand,
            previous_demand.alias("previous_demand"),
            action.alias("merge_action"),
        )
    )


def monthly_sales_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export sales rows as CSV partitioned by month, and return totals read back from the export.

    Rows with a null date have no month partition and are written to `undated_sales`.
    """
    export_session = clone_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": OPEN_MONTHS}
    )
    sales = read_table(export_session, data_dir, "till_rows")
    outputs = Outputs(spark, output_dir)
    dated_sales = sales.filter("sale_date IS NOT NULL").selectExpr(
        "shop_id",
        "transaction_id",
        "sale_date AS date",
        "item_id",
        "item_name",
        "quantity",
        "year(sale_date) AS sale_year",
        "month(sale_date) AS sale_month",
    )
    exported, _ = run_concurrently(
        spark,
        lambda: outputs.table("monthly_sales", MONTHLY_EXPORT).replace(dated_sales),
        lambda: outputs.table("undated_sales").replace(
            sales.filter("sale_date IS NULL")
        ),
    )
    month_abbr = lower(month_name("sale_month", "MMM"))
    return exported.groupBy("sale_year", "sale_month").agg(
        format_string("sales_%s_%04d", month_abbr, "sale_year").alias("export_name"),
        count("*").alias("n_rows"),
        count_distinct("shop_id").alias("n_shops"),
        demand.total_units().alias("total_quantity"),
        count_if(isnull("item_name")).alias("n_null_names"),
        F.sum(zeroifnull(length("item_name"))).alias("name_chars"),
    )


def source_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, incomplete, duplicate and late-arriving rows per landed sales file."""
    return sales_audit.audit_files(read_table(spark, data_dir, "till_rows"))


def sales_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each shop's sales: rows, dates, items, and the density of its item-by-day grid."""
    return sales_audit.profile_shops(read_table(spark, data_dir, "till_rows"))


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile monthly sales across all shops, estimating distinct counts to within about 2%."""
    return sketches.profile_monthly_sales(read_table(spark, data_dir, "till_rows"))


def sales_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's first eight sales rows as a deterministic preview of new data."""
    return sales_audit.preview(read_table(spark, data_dir, "till_rows"))


def item_first_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sold item with its earliest name and its number of distinct name variants."""
    return sales_audit.get_first_item_names(read_table(spark, data_dir, "till_rows"))


def transaction_numbering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to each shop's sales rows by date, as source IDs are not unique."""
    sales = read_table(spark, data_dir, "till_rows")
    return sales_audit.renumber_transactions(
        sales, spread_by=col("_metadata.row_index")
    )
