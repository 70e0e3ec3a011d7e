"""Jobs that fit and save demand models and generate forecasts from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from stockcast.keys import ITEM_KEYS, SHOP_KEYS
from stockcast.models import features, holdout, seasonal, weekday
from stockcast.operators import demand, modeling, stock
from stockcast.operators.skew import broadcast_if_small
from stockcast.session import materialize, run_concurrently, stage
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources.inputs import Inputs, read_table
from stockcast.sources.store import KeyedTable, Outputs

# Evaluation window in days, and how far recent MAE may exceed training MAE before a model is stale.
FEEDBACK_DAYS, STALE_MARGIN = 14, 0.5


def read_series(inputs: Inputs, calendar: Calendar) -> DataFrame:
    """Read each item's daily demand history, joined with weather."""
    return modeling.build_training_series(
        inputs["till_rows"], inputs["weather_days"], calendar
    )


def _read_history(spark: SparkSession, data_dir: str, calendar: Calendar) -> DataFrame:
    return demand.history_days(read_table(spark, data_dir, "till_rows"), calendar)


def _fit_weekday_means(
    spark: SparkSession, data_dir: str, calendar: Calendar
) -> DataFrame:
    return weekday.fit_means(
        demand.filter_to_history(read_table(spark, data_dir, "till_rows"), calendar)
    )


def open_model_store(outputs: Outputs) -> KeyedTable:
    """Open the seasonal model table, which has one row per item and one curve per variant."""
    return outputs.keyed_table("models", ITEM_KEYS)


def update_models(
    rows: DataFrame,
    items: DataFrame,
    outputs: Outputs,
    retrain: bool = False,
    keep_others: bool = False,
    uploads: DataFrame | None = None,
    to_series: Callable[[DataFrame], DataFrame] = lambda series: series,
) -> DataFrame:
    """Fit missing models from `rows`, or all with `retrain`, and return the models for `items`.

    If `rows` is not yet a training series, `to_series` converts it, for the fitted items only.
    Retraining drops the models of other items unless `keep_others` is set. Items with one day of
    history get no model and are written to `items_too_short`. If `uploads` (one row per shop) is
    given, each newly fitted model is tagged with its shop's `upload_id`.
    """
    store = open_model_store(outputs)
    reuse_existing = store.exists() and not retrain
    if reuse_existing:
        new_items = items.select(ITEM_KEYS).join(
            store.read_unmerged(), ITEM_KEYS, "left_anti"
        )
        rows = rows.join(broadcast_if_small(new_items), ITEM_KEYS, "left_semi")
    fit_results = materialize(seasonal.fit_models(to_series(rows)))
    short_history_items = fit_results.filter("baseline IS NULL").select(
        *ITEM_KEYS, "n_days"
    )
    if uploads is None:
        fit_results = fit_results.withColumn("upload_id", lit(None).cast("bigint"))
    else:
        fit_results = fit_results.join(uploads, SHOP_KEYS)
    write_models = store.merge if reuse_existing or keep_others else store.replace
    saved_models, _ = run_concurrently(
        outputs.spark,
        lambda: write_models(fit_results.filter("baseline IS NOT NULL")),
        lambda: outputs.save("items_too_short", short_history_items),
    )
    return (
        store.read().join(items, ITEM_KEYS, "left_semi")
        if reuse_existing
        else saved_models
    )


def store_comparison(
    models: DataFrame, items: DataFrame, outputs: Outputs
) -> DataFrame:
    """Overwrite and return `model_comparison`: model errors joined with the names from `items`."""
    comparison = seasonal.compare_variants(models)
    with_item_names = comparison.join(items, ITEM_KEYS, "left")
    columns = [*ITEM_KEYS, "item_name", *comparison.drop(*ITEM_KEYS).columns]
    return outputs.save("model_comparison", with_item_names.select(columns))


def _prepare_models_and_items(
    inputs: Inputs, outputs: Outputs, calendar: Calendar, retrain: bool
) -> tuple[DataFrame, DataFrame]:
    """Return up-to-date models for the items in `till_rows`, and those items with their names."""
    sales = inputs["till_rows"]
    items = demand.get_history_items(sales, calendar).drop("history_demand")
    to_series = partial(
        modeling.build_training_series,
        weather=inputs["weather_days"],
        calendar=calendar,
    )
    update = partial(
        update_models, sales, outputs=outputs, retrain=retrain, to_series=to_series
    )
    if open_model_store(outputs).exists() and not retrain:
        items = materialize(items)
        return update(items), items
    return tuple(
        run_concurrently(
            inputs.spark, partial(update, items), partial(materialize, items)
        )
    )


def demand_models_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Fit and save a baseline and a weather-aware model per item, and compare their errors."""
    outputs = Outputs(spark, output_dir)
    models, items = _prepare_models_and_items(
        Inputs(spark, data_dir), outputs, calendar, retrain=True
    )
    return store_comparison(models, items, outputs).drop("item_name")


def demand_models_reuse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    retrain: bool = False,
) -> DataFrame:
    """Update the model store incrementally by fitting only the items that have no model yet.

    An empty store is first seeded with models as of the previous run. The result labels each
    stored model as reused or newly fitted; `retrain` refits them all.
    """
    outputs = Outputs(spark, output_dir)
    series = stage(read_series(Inputs(spark, data_dir), calendar))
    items = series.select(ITEM_KEYS).distinct()
    if not open_model_store(outputs).exists():
        previous_run_date = calendar.days_ago(calendar.days_since_count)
        update_models(
            series.filter(col("sale_date") < previous_run_date), items, outputs
        )
    existing_models = (
        open_model_store(outputs)
        .read()
        .select(*ITEM_KEYS, lit(not retrain).alias("is_reused"))
    )
    update_models(series, items, outputs, retrain)
    action = when(col("is_reused"), "reused").otherwise("fitted")
    current_models = (
        open_model_store(outputs).read().join(existing_models, ITEM_KEYS, "left")
    )
    return current_models.select(
        *ITEM_KEYS, action.alias("action"), "n_days", "trained_through"
    )


def demand_models_feedback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Evaluate the stored models on post-training sales, and refit the stale ones.

    A model is stale if its weather variant's recent MAE exceeds its training MAE by more than 0.5
    units. An empty store is first seeded with models trained on data up to two weeks ago.
    Writes predictions and actual demand to `feedback_predictions`.
    """
    outputs = Outputs(spark, output_dir)
    store = open_model_store(outputs)
    series = stage(read_series(Inputs(spark, data_dir), calendar))
    if not store.exists():
        training_series = series.filter(
            col("sale_date") < calendar.days_ago(FEEDBACK_DAYS)
        )
        update_models(
            training_series, training_series.select(ITEM_KEYS).distinct(), outputs
        )
    models = store.read()
    predictions = outputs.save(
        "feedback_predictions", holdout.post_training_predictions(models, series)
    )
    is_stale = col("mae_recent") - col("mae_train") > STALE_MARGIN
    metrics = materialize(
        seasonal.compare_variants(models)
        .selectExpr(*ITEM_KEYS, "mae_weather mae_train")
        .join(holdout.post_training_errors(predictions), ITEM_KEYS, "left")
        .selectExpr(
            *ITEM_KEYS,
            "coalesce(n_test, 0) n_recent",
            "mae_naive",
            "mae_train",
            "mae_recent",
        )
        .withColumn("action", when(is_stale, "refitted").otherwise("kept"))
    )
    stale_items = broadcast_if_small(
        metrics.filter("action = 'refitted'").select(ITEM_KEYS)
    )
    update_models(
        series.join(stale_items, ITEM_KEYS),
        stale_items,
        outputs,
        retrain=True,
        keep_others=True,
    )
    return metrics.join(
        store.read().select(*ITEM_KEYS, "n_days", "trained_through"), ITEM_KEYS
    )


def demand_forecast_14d(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Forecast each item's demand over the horizon from the stored models, and save the result.

    Items that have no model yet are fitted first. Negative predictions are clipped to 0 and no
    other adjustment is made. Forecasts that need review are listed in `doubtful_forecasts`.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    models, items = _prepare_models_and_items(inputs, outputs, calendar, retrain=False)
    predictions = seasonal.forecast(
        models.join(items, ITEM_KEYS), inputs["weather_days"], calendar
    )
    forecasts = outputs.save("forecasts", predictions)
    outputs.save("doubtful_forecasts", seasonal.doubtful_forecasts(forecasts, models))
    return forecasts.drop("item_name")


def seasonal_model_features(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the seasonal model's time, hinge, Fourier and weather features per item and day."""
    return features.build_feature_table(
        read_series(Inputs(spark, data_dir), calendar), calendar
    )


def demand_decomposition(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Decompose demand into trend, weekly and yearly components for items with a year of sales.

    Iterates until the squared error changes by less than 1e-6, up to 100 iterations. Writes each
    item's iteration count and convergence status to `decomposition_fits`.
    """
    history = _read_history(spark, data_dir, calendar)
    decompositions = materialize(seasonal.decompose(history, holdout.ESTABLISHED_DAYS))
    convergence_stats = decompositions.select(*ITEM_KEYS, "iterations", "converged")
    Outputs(spark, output_dir).save("decomposition_fits", convergence_stats)
    return seasonal.daily_components(decompositions)


def trend_changepoints(
    spark: SparkSession,
    data_dir: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    min_significance: float = seasonal.MIN_SIGNIFICANCE,
) -> DataFrame:
    """List the date and magnitude of the changepoints in each item's demand trend.

    A change must be at least `min_significance` standard errors; pass 0 to list all changepoints.
    """
    return seasonal.detect_changepoints(
        _read_history(spark, data_dir, calendar), min_significance
    )


def weekday_baseline_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Fit and save each item's mean demand and day-of-week indices."""
    means = _fit_weekday_means(spark, data_dir, calendar)
    coefficients = weekday.baseline_coefficients(means)
    return Outputs(spark, output_dir).save("weekday_coefficients", coefficients)


def weather_effect_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Fit and save each item's temperature and precipitation coefficients.

    They measure the lift over the weekday mean per degree and per millimeter, respectively.
    """
    models = weekday.fit(read_series(Inputs(spark, data_dir), calendar))
    return Outputs(spark, output_dir).save(
        "weather_effects", weekday.effect_coefficients(models)
    )


def weekday_model_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Compute and save a fast, deterministic forecast from weekday means and weather effects."""
    inputs = Inputs(spark, data_dir)
    models = weekday.fit(read_series(inputs, calendar))
    forecasts = weekday.forecast(models, inputs["weather_days"], calendar)
    return Outputs(spark, output_dir).save("weekday_forecasts", forecasts)


def weekday_model_accuracy(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute each item's in-sample errors for the weekday model, with and without weather."""
    return weekday.in_sample_errors(read_series(Inputs(spark, data_dir), calendar))


def weekday_stockout_ranking(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Rank each shop's items by projected stockout day, directly from sales and today's stock.

    Items with sales but no stock count are written to `sold_without_stock`.
    """
    means = materialize(_fit_weekday_means(spark, data_dir, calendar))
    on_hand = stock.get_opening_stock(
        read_table(spark, data_dir, "stock_counts"), calendar.today
    )
    uncounted_items = means.select(ITEM_KEYS).join(on_hand, ITEM_KEYS, "left_anti")
    ranking, _ = run_concurrently(
        spark,
        lambda: weekday.rank_by_stockout_day(means, on_hand, calendar),
        lambda: Outputs(spark, output_dir).save("sold_without_stock", uncounted_items),
    )
    return ranking
