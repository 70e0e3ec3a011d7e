"""Exploratory analysis jobs for demand and its relation to weather, run separately or together."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from stockcast.keys import DAILY_DEMAND_KEYS, ITEM_DAY_KEYS
from stockcast.operators import (
    demand,
    demand_summaries,
    depletion,
    evaluation,
    modeling,
    risk,
    sales_audit,
    sketches,
    stock,
    weather,
    weeks,
)
from stockcast.session import run_concurrently, stage
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources.inputs import Inputs, read_table
from stockcast.sources.store import Outputs

TREND_DAYS = 28


def _read_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.aggregate_daily_demand(read_table(spark, data_dir, "till_rows"))


def _read_item_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.build_item_series(read_table(spark, data_dir, "till_rows"))


def _read_modeling_table(
    spark: SparkSession, data_dir: str, calendar: Calendar
) -> DataFrame:
    daily_weather = read_table(spark, data_dir, "weather_days")
    return modeling.build_modeling_table(
        _read_daily_rows(spark, data_dir), daily_weather, calendar
    )


def _read_current_year_sales(
    spark: SparkSession, data_dir: str, calendar: Calendar
) -> DataFrame:
    sales = read_table(spark, data_dir, "till_rows")
    return sales_audit.filter_by_file_year(sales, calendar.today.year)


def transactions_by_month(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count each shop's transactions in this year's sales files, for every month to date."""
    months = range(1, calendar.today.month + 1)
    return sales_audit.count_transactions_by_month(
        _read_current_year_sales(spark, data_dir, calendar), months
    )


def transactions_by_item(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count total and weekend transactions per item name in this year's sales files."""
    return sales_audit.count_transactions_by_item(
        _read_current_year_sales(spark, data_dir, calendar)
    )


def item_demand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, mean, min and max daily demand per item name, best sellers first."""
    return demand_summaries.summarize_by_item(_read_daily_rows(spark, data_dir))


def weekly_demand_trend(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Sum each shop's demand per week over the last four weeks."""
    sales = demand.filter_since(
        read_table(spark, data_dir, "till_rows"), calendar.days_ago(TREND_DAYS)
    )
    return demand_summaries.compute_weekly_trend(demand.aggregate_daily_demand(sales))


def weekday_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shop's mean daily item demand by day of the week, and flag the peak day."""
    return demand_summaries.compute_weekday_profile(
        read_table(spark, data_dir, "till_rows")
    )


def item_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean demand per item name into one column per weekday, for a heat map."""
    return demand_summaries.pivot_by_weekday(read_table(spark, data_dir, "till_rows"))


def demand_box_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily demand box plot statistics per item name: quartiles, whiskers and outliers."""
    return demand_summaries.compute_demand_boxplot_stats(
        _read_daily_rows(spark, data_dir)
    )


def demand_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact descriptive statistics of daily demand over all shops and items."""
    return demand_summaries.describe_demand(_read_daily_rows(spark, data_dir))


def approx_demand_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each product's daily demand across all shops."""
    return sketches.estimate_product_quartiles(
        demand.aggregate_item_days(read_table(spark, data_dir, "till_rows"))
    )


def demand_rolling_7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each item's daily demand with a centered rolling mean over seven days with sales."""
    return demand.with_rolling_mean(_read_item_series(spark, data_dir))


def demand_calendar_filled(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build a continuous daily series per item through yesterday, filling missing dates with 0."""
    history = demand.history_days(read_table(spark, data_dir, "till_rows"), calendar)
    return demand.fill_missing_dates(history, calendar.history_end)


def history_and_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union smoothed history with the latest run's forecasts into one chart series per item."""
    latest_forecasts = risk.filter_latest_runs(
        read_table(spark, data_dir, "issued_forecasts")
    )
    return risk.union_history_and_forecast(
        _read_item_series(spark, data_dir), latest_forecasts
    )


def modeling_null_profile(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Report per shop which weather columns of the modeling table have missing values."""
    return modeling.profile_nulls(_read_modeling_table(spark, data_dir, calendar))


def demand_weather_correlation_pooled(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Correlate each shop's daily demand with four weather variables, pooled across items."""
    return modeling.compute_pooled_correlations(
        _read_modeling_table(spark, data_dir, calendar)
    )


def demand_weather_correlation_by_item(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Correlate each item name's daily demand with temperature and with precipitation."""
    return modeling.compute_item_correlations(
        _read_modeling_table(spark, data_dir, calendar)
    )


def demand_temperature_line(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Regress demand on temperature per item name, and return 60 points on each fitted line."""
    return modeling.fit_temperature_lines(
        _read_modeling_table(spark, data_dir, calendar)
    )


def planned_vs_actual_transactions(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compare the transaction counts expected from each item's planning figures with actuals."""
    inputs = Inputs(spark, data_dir)
    return modeling.compare_planned_to_actual(
        inputs["till_rows"], inputs["weather_days"], inputs["item_profiles"], calendar
    )


def _build_figure_datasets(
    spark: SparkSession, data_dir: str, calendar: Calendar
) -> dict[str, dict[str, DataFrame]]:
    """Build each figure's datasets, in figure order, computing shared inputs only once."""
    inputs = Inputs(spark, data_dir)
    plot_cols = [*DAILY_DEMAND_KEYS, "daily_demand", *modeling.REGRESSORS]
    # Partition by item so that per-item aggregations reduce the data before any further shuffle.
    partitioned = weeks.repartition_by_item(
        _read_modeling_table(spark, data_dir, calendar).select(plot_cols)
    )
    modeling_table, forecasts = run_concurrently(
        spark,
        partial(stage, partitioned.sortWithinPartitions(ITEM_DAY_KEYS)),
        partial(stage, risk.filter_latest_runs(inputs["issued_forecasts"])),
    )
    sales = modeling_table.withColumnRenamed("daily_demand", "quantity")
    item_series = demand.build_item_series(sales)
    errors = evaluation.item_errors(forecasts, evaluation.actual_days(sales, forecasts))
    observed_weather = weather.filter_observed(inputs["weather_days"], calendar)
    on_hand = stock.deduplicate_stock_counts(
        inputs["stock_counts"], first_count_wins=True
    )
    stockouts = depletion.compute_item_stockouts(forecasts, on_hand)
    return {
        "Transaction volume": {
            "transactions_by_month": transactions_by_month(spark, data_dir, calendar),
            "transactions_by_item": transactions_by_item(spark, data_dir, calendar),
        },
        "Daily demand over time": {
            "rolling_demand": demand.with_rolling_mean(item_series)
        },
        "Spread and weekday pattern of demand": {
            "demand_statistics": demand_summaries.describe_demand(modeling_table),
            "demand_boxes": demand_summaries.compute_demand_boxplot_stats(
                modeling_table
            ),
            "weekday_profile": demand_summaries.compute_weekday_profile(sales),
            "weekday_pivot": demand_summaries.pivot_by_weekday(sales),
        },
        "Temperature and precipitation": {
            "weather_series": weather.build_calendar_series(
                inputs["weather_days"], calendar
            )
        },
        "Weather conditions": {
            "condition_shares": weather.compute_condition_shares(observed_weather),
            "temperature_boxes": weather.compute_temperature_boxplot_stats(
                observed_weather
            ),
        },
        "Demand against weather": {
            "item_correlations": modeling.compute_item_correlations(modeling_table),
            "temperature_points": modeling_table.select(
                *DAILY_DEMAND_KEYS, "temp_avg", "daily_demand"
            ).dropna(),
            "temperature_lines": modeling.fit_temperature_lines(modeling_table),
        },
        "Forecast errors": {"forecast_errors": errors},
        "History and forecast": {
            "history_and_forecast": risk.union_history_and_forecast(
                item_series, forecasts
            ),
            "forecast_means": risk.compute_forecast_means_by_name(forecasts),
        },
        "Stock-out risk": {
            "days_until_stockout": depletion.build_horizon_list(stockouts),
            "depletion_curves": depletion.build_at_risk_curves(
                forecasts, on_hand, calendar.horizon_days
            ),
        },
    }


def exploration_datasets_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Write the datasets for all nine exploration figures, and return their row counts.

    The forecast and risk figures use each shop's latest run.
    """
    outputs = Outputs(spark, output_dir)

    def refresh_dataset(
        figure_no: int, figure: str, dataset: str, df: DataFrame
    ) -> DataFrame:
        saved_df = outputs.table(f"figure_{figure_no}/{dataset}").replace(df)
        labels = {"figure_no": figure_no, "figure": figure, "dataset": dataset}
        label_cols = [lit(value).alias(name) for name, value in labels.items()]
        return saved_df.agg(*label_cols, count("*").alias("n_rows"))

    figures = _build_figure_datasets(spark, data_dir, calendar)
    write_tasks = [
        partial(refresh_dataset, figure_no, figure, dataset, df)
        for figure_no, (figure, datasets) in enumerate(figures.items(), start=1)
        for dataset, df in datasets.items()
    ]
    return reduce(DataFrame.union, run_concurrently(spark, *write_tasks))
