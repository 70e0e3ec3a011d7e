"""Backtesting jobs that forecast from past cutoffs and compare the results with actual sales."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockcast.functions.labels import ALERT_DAYS, CAUTION_DAYS
from stockcast.models import holdout, pooled, stockout_chance
from stockcast.operators import demand, stock
from stockcast.plans.forecasting import read_series
from stockcast.session import stage
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import Outputs

BACKTEST_WINDOWS = 3


def _cutoff(calendar: Calendar, holdout_windows: int = 1) -> date:
    """Return the last training date when `holdout_windows` forecast horizons are held out."""
    return calendar.rewound(holdout_windows * calendar.horizon_days).history_end


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Backtest both seasonal models at three past cutoffs against a weekday-mean forecast.

    Covers items with a year of sales before the cutoff. Writes `backtest_predictions`.
    """
    series = read_series(Inputs(spark, data_dir), calendar)
    cutoffs = [
        _cutoff(calendar, n_windows) for n_windows in range(BACKTEST_WINDOWS, 0, -1)
    ]
    predictions = holdout.backtest_predictions(series, cutoffs, calendar.horizon_days)
    saved_predictions = Outputs(spark, output_dir).save(
        "backtest_predictions", predictions
    )
    return holdout.backtest_errors(saved_predictions)


def history_length_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compare per-item forecast errors when training on full history vs. the last three months.

    Writes `history_length_predictions`.
    """
    series = read_series(Inputs(spark, data_dir), calendar)
    cutoff = _cutoff(calendar)
    predictions = holdout.history_length_predictions(
        series, cutoff, calendar.horizon_days
    )
    saved_predictions = Outputs(spark, output_dir).save(
        "history_length_predictions", predictions
    )
    return holdout.history_length_errors(saved_predictions)


def forecast_intervals(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Forecast the last two weeks with 80% prediction intervals, alongside actual demand."""
    series = read_series(Inputs(spark, data_dir), calendar)
    return holdout.interval_predictions(
        series, _cutoff(calendar), calendar.horizon_days
    )


def pooled_demand_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Train one model across all shops and items, and forecast the last two weeks with it.

    Items need only one day of prior history. Predictions use the model saved as `pooled_model`.
    """
    series = read_series(Inputs(spark, data_dir), calendar)
    item_summaries = stage(
        pooled.summarise_items(series, _cutoff(calendar), calendar.horizon_days)
    )
    model = Outputs(spark, output_dir).save(
        "pooled_model", pooled.train(item_summaries)
    )
    return pooled.predict(item_summaries, model)


def stockout_probability(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Estimate per-item stockout probability within 5, 10 and 14 days of the previous stock count.

    Items need four weeks of sales before that count. `ran_out` holds the actual outcome.
    """
    inputs = Inputs(spark, data_dir)
    calendar_at_count = calendar.rewound(calendar.days_since_count)
    return stockout_chance.estimate_stockout_probabilities(
        read_series(inputs, calendar_at_count),
        demand.aggregate_item_days_between(
            inputs["till_rows"], calendar_at_count.today, calendar.history_end
        ),
        stock.get_opening_stock(inputs["stock_counts"], calendar_at_count.today),
        inputs["weather_days"],
        calendar_at_count,
        within_days=sorted({ALERT_DAYS, CAUTION_DAYS, calendar.horizon_days}),
    )
