"""Jobs on published forecasts: stock depletion, risk reports and forecast evaluation.

A *run* is identified by shop and run date, and covers that day's stock counts and forecasts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add

from stockcast.operators import demand, depletion, evaluation, report_text, risk, stock
from stockcast.session import materialize, run_concurrently
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources import reports
from stockcast.sources.inputs import Inputs, read_table
from stockcast.sources.store import Outputs


def _read_runs(
    spark: SparkSession, data_dir: str, first_count_wins: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the issued forecasts and the deduplicated stock counts for each run."""
    inputs = Inputs(spark, data_dir)
    on_hand = stock.deduplicate_stock_counts(inputs["stock_counts"], first_count_wins)
    return inputs["issued_forecasts"], on_hand


def _read_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return depletion.build_item_outlook(*_read_runs(spark, data_dir))


def _read_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return evaluation.actual_days(inputs["till_rows"], inputs["issued_forecasts"])


def _read_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts, on_hand = _read_runs(spark, data_dir)
    errors = evaluation.item_errors(forecasts, _read_actuals(spark, data_dir))
    return evaluation.evaluate(errors, depletion.build_item_outlook(forecasts, on_hand))


def publish_risk(
    outlook: DataFrame,
    outputs: Outputs,
    persist_ranking: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Publish the risk reports for one run per shop and return the report index.

    `persist_ranking` materializes or saves the risk ranking.
    """
    ranking, report_index = run_concurrently(
        outputs.spark,
        lambda: persist_ranking(risk.build_risk_ranking(outlook)),
        lambda: materialize(risk.build_report_index(outlook)),
    )
    return reports.publish_reports(
        outputs, report_text.at_risk_lines(report_index, ranking), report_index
    )


def stock_depletion_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save each item's remaining stock per day under both forecasts."""
    forecasts, on_hand = _read_runs(spark, data_dir)
    return Outputs(spark, output_dir).save(
        "depletion",
        depletion.compute_daily_depletion(forecasts, on_hand),
        items_without_stock=stock.items_without_stock(forecasts, on_hand),
    )


def stockout_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each item's days until stock-out under both models, and the shift due to weather."""
    outlook = _read_outlook(spark, data_dir)
    return Outputs(spark, output_dir).save(
        "summary",
        depletion.summarize_stockouts(outlook),
        items_without_stock=depletion.get_uncounted_item_keys(outlook),
    )


def stockout_horizon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each item's days until stock-out under the weather model, earliest first.

    Uses each item's first stock count and numbers days from the run date.
    """
    forecasts, on_hand = _read_runs(spark, data_dir, first_count_wins=True)
    item_stockouts = materialize(depletion.compute_item_stockouts(forecasts, on_hand))
    return Outputs(spark, output_dir).save(
        "stockout_horizon",
        depletion.build_horizon_list(item_stockouts),
        items_without_stock=depletion.get_uncounted_item_keys(item_stockouts),
    )


def at_risk_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each run's items by days until stock-out and write a text report per run.

    The status is ALERT up to day 5, Caution up to day 10, and OK otherwise.
    """
    outputs = Outputs(spark, output_dir)
    outlook = materialize(_read_outlook(spark, data_dir))
    ranking = outputs.save(
        "risk_ranking",
        risk.build_risk_ranking(outlook),
        items_without_stock=depletion.get_uncounted_item_keys(outlook),
    )
    report_lines = report_text.at_risk_lines(risk.build_report_index(outlook), ranking)
    reports.archive_reports(outputs, "at_risk_reports", report_lines)
    return ranking.drop("avg_weather")


def latest_report_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each shop's latest at-risk report, replacing its previous one.

    An existing report from a later run is not overwritten. Returns the index of the reports
    generated by this call; use `sources.reports.fetch_report` to read a shop's report text.
    """
    forecasts, on_hand = _read_runs(spark, data_dir)
    outlook = materialize(
        depletion.build_item_outlook(risk.filter_latest_runs(forecasts), on_hand)
    )
    return publish_risk(outlook, Outputs(spark, output_dir)).drop("n_uncounted")


def risk_status_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each run's item names by risk status, most urgent first, with recommendations."""
    return risk.build_status_narrative(_read_outlook(spark, data_dir))


def forecast_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stocked item's mean forecast under both models, ranked by urgency and demand."""
    return risk.compute_forecast_means(_read_outlook(spark, data_dir))


def forecast_summary_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' mean daily forecast by run and item name, including unstocked items."""
    return risk.compute_forecast_means_by_name(
        read_table(spark, data_dir, "issued_forecasts")
    )


def risk_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stock-out summary to capped bar heights and colour bands."""
    return risk.build_chart_bars(
        depletion.summarize_stockouts(_read_outlook(spark, data_dir))
    )


def at_risk_depletion_curves(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build depletion curves for items that run out of stock within the forecast window.

    Each curve starts from the item's first stock count.
    """
    forecasts, on_hand = _read_runs(spark, data_dir, first_count_wins=True)
    return depletion.build_at_risk_curves(forecasts, on_hand, calendar.horizon_days)


def chain_item_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the number of at-risk shops and the unit shortfall for each product."""
    return risk.build_chain_rollup(_read_outlook(spark, data_dir))


def model_evaluation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine each item's forecast errors and stock-out timing, and report whether weather helps.

    Also writes a text report per run with accuracy, timing and key findings.
    """
    outputs = Outputs(spark, output_dir)
    item_evaluations = outputs.store("evaluation", _read_evaluation(spark, data_dir))
    reports.archive_reports(
        outputs, "evaluation_reports", report_text.evaluation_lines(item_evaluations)
    )
    return item_evaluations.drop("item_name")


def model_gain_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data showing how much weather improves each item's forecast."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    return evaluation.gain_bars(
        evaluation.item_errors(forecasts, _read_actuals(spark, data_dir))
    )


def evaluation_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per run, the items where weather improves accuracy or shifts the stock-out day."""
    return evaluation.key_findings(materialize(_read_evaluation(spark, data_dir)))


def forecast_error_by_lead_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each shop's published forecasts with its actual sales, by lead day."""
    forecasts = read_table(spark, data_dir, "issued_forecasts")
    return evaluation.errors_by_lead_day(forecasts, _read_actuals(spark, data_dir))


def stockout_alert_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use actual sales to determine which model better predicted each item's stock-out day."""
    return evaluation.alert_timing(
        _read_outlook(spark, data_dir), _read_actuals(spark, data_dir)
    )


def stock_drawdown_with_returns(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Replay actual sales and returns against each past stock count, flooring stock at zero."""
    inputs = Inputs(spark, data_dir)
    past_counts = inputs["stock_counts"].filter(col("run_date") < calendar.today)
    end_date_expr = date_add(F.max("run_date"), calendar.horizon_days - 1)
    start_date, end_date = past_counts.agg(F.min("run_date"), end_date_expr).first()
    daily_sales = demand.aggregate_item_days_between(
        inputs["till_rows"], start_date, end_date
    )
    return depletion.replay_sales(
        stock.deduplicate_stock_counts(past_counts), daily_sales, calendar.horizon_days
    )
