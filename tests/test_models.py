"""Tests for the demand models: pattern recovery, edge-case series and holdout accuracy."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from stockcast.models import pooled, seasonal
from stockcast.models.curve import CurveSpec, fit_curve
from stockcast.plans import backtests, forecasting
from stockcast.settings import DEFAULT_CALENDAR
from stockcast.sources.inputs import Inputs
from stockcast.statements import build_statement
from tests.support import (
    get_physical_plan,
    sample_dir,
    run_duckdb_query,
    make_till_row,
    collect_sorted_tuples,
    write_inputs,
)

ITEM_KEY = ["shop_id", "item_id"]
SERIES_SCHEMA = "shop_id long, item_id string, sale_date date, daily_demand long, "
SERIES_SCHEMA += "temp_avg double, precipitation double"


def synthetic_demand(elapsed_days, temperature):
    """Return demand whose trend peaks on day 400, with Saturday, spring and warm-weather uplifts."""
    trend = 1000 + elapsed_days - 1.5 * np.maximum(elapsed_days - 400, 0)
    seasonality = 0.3 * (elapsed_days % 7 == 5) + 0.2 * np.sin(
        2 * np.pi * elapsed_days / 365.25
    )
    return trend * (1 + seasonality + 0.01 * temperature)


@pytest.fixture(scope="module")
def known_series(spark):
    temperatures = np.random.default_rng(1).normal(0, 5, 831)
    rows = [
        (
            1,
            "A",
            date(2024, 1, 1) + timedelta(day),
            int(synthetic_demand(day, temp)),
            float(temp),
            0.0,
        )
        for day, temp in enumerate(temperatures)
    ]
    return spark.createDataFrame(rows, SERIES_SCHEMA)


@pytest.fixture(scope="module")
def history(sample):
    return read_history(sample)


def read_history(data_dir):
    history = run_duckdb_query(data_dir, build_statement("history_days")).to_pandas()
    return history.assign(weekday=[day.weekday() for day in history.sale_date])


def weekday_mean_rmse(history):
    means = history.groupby([*ITEM_KEY, "weekday"]).daily_demand.transform("mean")
    return (
        history.assign(loss=(history.daily_demand - means) ** 2)
        .groupby(ITEM_KEY)
        .loss.mean()
        ** 0.5
    )


def naive_forecasts(history, cutoff, min_days):
    """Forecast the 14 days after the cutoff using weekday means from the training period."""
    train = history[history.sale_date <= cutoff]
    test = history[
        history.sale_date.between(cutoff + timedelta(1), cutoff + timedelta(14))
    ]
    item_stats = train.groupby(ITEM_KEY).daily_demand.agg(
        n_train="size", overall="mean"
    )
    weekday_means = (
        train.groupby([*ITEM_KEY, "weekday"]).daily_demand.mean().rename("naive")
    )
    test = test.join(item_stats, on=ITEM_KEY).join(
        weekday_means, on=[*ITEM_KEY, "weekday"]
    )
    test = test[test.n_train >= min_days].fillna({"naive": test.overall})
    abs_error = (test.naive - test.daily_demand).abs()
    return test.assign(miss=abs_error).sort_values([*ITEM_KEY, "sale_date"])


def write_sample_with_sales_surge(output_dir, start_date):
    """Write the smallest sample with sales quantities multiplied by 50 from `start_date` onward."""
    source_dir = sample_dir("sf0.001")
    surge_expr = f"if(sale_date >= DATE '{start_date}', 50, 1) * quantity AS quantity"
    return write_inputs(
        output_dir,
        till_rows=run_duckdb_query(
            source_dir, f"SELECT * REPLACE ({surge_expr}) FROM till_rows"
        ).to_pylist(),
        weather_days=run_duckdb_query(source_dir, "FROM weather_days").to_pylist(),
        stock_counts=run_duckdb_query(source_dir, "FROM stock_counts").to_pylist(),
    )


def weighted_mean_error(errors, column):
    return np.average(errors[column], weights=errors.n_test)


def test_stored_model_extrapolates_known_pattern(known_series):
    is_train = col("sale_date") < date(2026, 3, 28)
    models = seasonal.fit_models(known_series.where(is_train))
    holdout = known_series.where(~is_train).join(models, ITEM_KEY)
    forecasts = seasonal.predict(holdout, "sale_date").toPandas()
    np.testing.assert_allclose(
        forecasts.forecast_weather, forecasts.daily_demand, rtol=0.01
    )
    elapsed_days = np.array(
        [(day - date(2024, 1, 1)).days for day in forecasts.sale_date]
    )
    np.testing.assert_allclose(
        forecasts.forecast_baseline, synthetic_demand(elapsed_days, 0), rtol=0.04
    )


def test_detects_known_changepoint(known_series):
    changepoints = seasonal.detect_changepoints(known_series).toPandas()
    largest = changepoints.loc[changepoints.slope_change.abs().idxmax()]
    assert abs((largest.change_date - date(2024, 1, 1)).days - 400) <= 27
    assert changepoints.slope_change.sum() == pytest.approx(-1.5, rel=0.15)
    np.testing.assert_allclose(
        changepoints.slope_after - changepoints.slope_before, changepoints.slope_change
    )


def test_significance_threshold_filters_changepoints_in_flat_series(spark):
    noise = np.random.default_rng(5).poisson(20, (100, 500))
    rows = [
        (1, str(item), date(2024, 1, 1) + timedelta(day), int(units), None, None)
        for (item, day), units in np.ndenumerate(noise)
    ]
    flat_series = spark.createDataFrame(rows, SERIES_SCHEMA)
    assert seasonal.detect_changepoints(flat_series).count() <= 2
    assert (
        seasonal.detect_changepoints(flat_series, min_significance=0).count()
        == 100 * 25
    )


@pytest.mark.parametrize(
    "days, demand",
    [
        ([0, 1], [1, 3]),
        ([0, 800], [5, 5]),
        (range(400), [0] * 400),
        (range(400), [-2, 2] * 200),
        (range(0, 700, 7), [4] * 100),
        (range(30), [1] * 29 + [2**31]),
    ],
)
@pytest.mark.parametrize("spec", [CurveSpec(), seasonal.TREND_SPEC])
def test_edge_case_series_fit_no_worse_than_their_mean(days, demand, spec):
    days = 20000 + np.array(days)
    demand = np.array(demand, float)
    curve = fit_curve(days, demand, spec, weather=np.full((len(days), 2), 7.7))
    assert np.sqrt(np.mean((curve.fitted - demand) ** 2)) <= 1.01 * demand.std() + 1e-6
    assert list(curve.terms["weather_effects"]) == [0, 0]


def evaluate_terms(curve, day, weather=()):
    """Compute a reference prediction directly from a stored curve's coefficients."""

    def evaluate_fourier_series(period, weights):
        phases = (
            (day - date(1970, 1, 1)).days / period * np.arange(1, len(weights) // 2 + 1)
        )
        return (
            np.sin(2 * np.pi * phases) @ weights[::2]
            + np.cos(2 * np.pi * phases) @ weights[1::2]
        )

    effects = evaluate_fourier_series(365.25, curve.yearly) + evaluate_fourier_series(
        7, curve.weekly
    )
    effects += np.subtract(weather, curve.weather_means) @ curve.weather_effects
    trend = curve.last_level + curve.last_slope * (day - curve.last_date).days
    return max(trend * (1 + effects), 0)


def test_forecasts_match_stored_terms_clipped_only_at_zero(spark, tmp_path, outputs):
    histories = {
        "short": (date(2026, 3, 18), [4, 6, 5, 4, 7, 5, 6, 4, 5, 6]),
        "stopped": (date(2025, 1, 1), [2, 4, 6]),
        "growing": (date(2024, 1, 1), range(10, 3900, 10)),
        "steady": (date(2024, 1, 1), [5] * 817),
        "once": (date(2026, 3, 2), [1]),
    }
    rows = [
        make_till_row(
            item_id=item, sale_date=start_date + timedelta(day), quantity=units
        )
        for item, (start_date, quantities) in histories.items()
        for day, units in enumerate(quantities)
    ]
    data_dir = write_inputs(tmp_path / "input", till_rows=rows)
    forecasts = forecasting.demand_forecast_14d(
        spark, data_dir, outputs.folder
    ).collect()
    curves = dict(collect_sorted_tuples(outputs["models"], "item_id", "baseline"))
    assert len(forecasts) == 4 * 14 and all(
        len(curve.yearly) == 20 for curve in curves.values()
    )
    for row in forecasts:
        expected = evaluate_terms(curves[row.item_id], row.forecast_date)
        assert float(row.forecast_baseline) == pytest.approx(expected, abs=0.0501)
        assert row.forecast_weather == row.forecast_baseline
    assert collect_sorted_tuples(outputs["items_too_short"]) == [(1, "once", 1)]
    assert set(collect_sorted_tuples(outputs["forecasts"], "item_name")) == {("Tea",)}
    flagged = outputs["doubtful_forecasts"]
    assert collect_sorted_tuples(
        flagged, "item_id", "beyond_history", "under_a_year"
    ) == [
        ("growing", True, False),
        ("short", True, True),
        ("stopped", True, True),
    ]
    assert ("growing",) in collect_sorted_tuples(
        flagged.where("above_best_day"), "item_id"
    )


def test_forecast_for_out_of_range_weather_is_flagged_but_unchanged(spark):
    observations = [(3, 0.0), (6, 0.1), (3, 0.0)] * 7 + [(0, 30.0)]
    rows = [
        (1, "A", date(2026, 3, n), units, 8.0, rain)
        for n, (units, rain) in enumerate(observations, 1)
    ]
    series = spark.createDataFrame(rows, SERIES_SCHEMA)
    models = seasonal.fit_models(series.where("precipitation < 1"))
    predictions = seasonal.predict(
        series.where("precipitation > 1").join(models, ITEM_KEY), "sale_date"
    )
    (row,) = predictions.collect()
    expected = evaluate_terms(row.weather, row.sale_date, [8, 30])
    assert row.forecast_weather == pytest.approx(expected)
    forecasts = predictions.selectExpr(
        "*", "sale_date forecast_date", "'Tea' item_name"
    )
    assert collect_sorted_tuples(
        seasonal.doubtful_forecasts(forecasts, models), "above_best_day"
    ) == [(True,)]


@pytest.mark.usefixtures("as_if_large")
def test_training_series_excludes_items_with_stored_models(
    spark, odd, outputs, monkeypatch
):
    forecasting.demand_models_fit(spark, odd, outputs.folder)
    fit_inputs, fit_models = [], seasonal.fit_models
    monkeypatch.setattr(
        seasonal, "fit_models", lambda df: fit_inputs.append(df) or fit_models(df)
    )
    forecasting.demand_forecast_14d(spark, odd, outputs.folder)
    (series,) = fit_inputs
    assert (
        "LeftSemi"
        in get_physical_plan(series).partition("till_rows")[0].rpartition("Exchange")[2]
    )
    assert collect_sorted_tuples(series, *ITEM_KEY) == collect_sorted_tuples(
        outputs["items_too_short"], *ITEM_KEY
    )


def test_feedback_refits_exactly_the_stale_models(spark, sample, history, outputs):
    scores = forecasting.demand_models_feedback(
        spark, sample, outputs.folder
    ).toPandas()
    scores = scores.set_index(ITEM_KEY).sort_index()
    cutoff = date(2026, 3, 13)
    train_stats = (
        history[history.sale_date <= cutoff]
        .groupby(ITEM_KEY)
        .sale_date.agg(["size", "max"])
    )
    train_stats = train_stats[train_stats["size"] >= 2]
    assert list(scores.index) == list(train_stats.index)
    naive = (
        naive_forecasts(history, cutoff, 2).groupby(ITEM_KEY).miss.agg(["size", "mean"])
    )
    expected = naive.reindex(train_stats.index).fillna({"size": 0})
    np.testing.assert_allclose(scores[["n_recent", "mae_naive"]], expected)
    predictions = outputs["feedback_predictions"].toPandas().set_index(ITEM_KEY)
    mae = (
        (predictions.forecast_weather - predictions.actual)
        .abs()
        .groupby(ITEM_KEY)
        .mean()
    )
    np.testing.assert_allclose(scores.mae_recent, mae.reindex(train_stats.index))

    is_stale = scores.mae_recent - scores.mae_train > 0.5
    assert (
        0 < is_stale.sum() < len(is_stale)
        and ((scores.action == "refitted") == is_stale).all()
    )
    train_stats[is_stale] = (
        history.groupby(ITEM_KEY)
        .sale_date.agg(["size", "max"])
        .loc[train_stats.index][is_stale]
    )
    assert (
        scores[["n_days", "trained_through"]].values.tolist()
        == train_stats.values.tolist()
    )
    established = (
        scores[scores.n_days >= 379].dropna().rename(columns={"n_recent": "n_test"})
    )
    assert weighted_mean_error(established, "mae_recent") <= weighted_mean_error(
        established, "mae_naive"
    )
    rerun_scores = forecasting.demand_models_feedback(spark, sample, outputs.folder)
    assert set(collect_sorted_tuples(rerun_scores, "action")) == {("kept",)}


def test_fitted_models_outperform_weekday_mean(spark, sample, history):
    errors = (
        forecasting.demand_models_fit(spark, sample)
        .toPandas()
        .set_index(ITEM_KEY)
        .sort_index()
    )
    has_weather = history.temp_avg.notna() & history.precipitation.notna()
    counts = (
        history.assign(known=has_weather).groupby(ITEM_KEY).known.agg(["size", "sum"])
    )
    expected = counts[counts["size"] >= 2]
    assert list(errors.index) == list(expected.index)
    assert (
        errors[["n_days", "n_weather_days"]].values.tolist() == expected.values.tolist()
    )
    assert (errors.rmse_baseline >= errors.mae_baseline).all()
    assert (errors.rmse_weather >= errors.mae_weather).all()
    established = errors[errors.n_days >= 365]
    assert (
        established.rmse_baseline.sum()
        <= 0.95 * weekday_mean_rmse(history)[established.index].sum()
    )
    assert established.rmse_weather.sum() <= 0.99 * established.rmse_baseline.sum()


def test_forecasts_stay_near_recent_demand(spark, sample, history):
    forecasts = forecasting.demand_forecast_14d(spark, sample).toPandas()
    lengths = history.groupby(ITEM_KEY).size()
    assert forecasts.groupby(ITEM_KEY).size().to_dict() == dict.fromkeys(
        lengths.index[lengths > 1], 14
    )
    missing_weather = forecasts[
        forecasts.temp_avg.isna() | forecasts.precipitation.isna()
    ]
    assert len(missing_weather) > 0
    assert list(missing_weather.forecast_weather) == list(
        missing_weather.forecast_baseline
    )
    recent_history = history[history.sale_date >= date(2026, 2, 28)]
    recent_stats = recent_history.groupby(ITEM_KEY).daily_demand.agg(["size", "mean"])
    recent_stats = recent_stats[
        (recent_stats["size"] >= 14) & (lengths[recent_stats.index] >= 365)
    ]
    for variant in ("forecast_baseline", "forecast_weather"):
        assert forecasts[variant].min() >= 0
        means = (
            forecasts.groupby(ITEM_KEY)[variant]
            .mean()[recent_stats.index]
            .astype(float)
        )
        assert (means / recent_stats["mean"]).between(0.5, 2).mean() >= 0.9


def test_stored_models_are_reused_until_retraining(spark, tmp_path, outputs):
    def update_and_forecast(items, quantity, **options):
        rows = [
            make_till_row(item_id=item, sale_date=date(2026, 1, day), quantity=quantity)
            for item in items
            for day in (5, 6, 7)
        ]
        data_dir = write_inputs(tmp_path / f"sold{quantity}", till_rows=rows)
        actions = forecasting.demand_models_reuse(
            spark, data_dir, outputs.folder, **options
        )
        forecasts = forecasting.demand_forecast_14d(spark, data_dir, outputs.folder)
        levels = forecasts.select("item_id", "forecast_baseline").distinct()
        return dict(
            collect_sorted_tuples(actions, "item_id", "action")
        ), collect_sorted_tuples(levels)

    assert update_and_forecast("A", 4) == ({"A": "reused"}, [("A", 4)])
    assert update_and_forecast("AB", 9) == (
        {"A": "reused", "B": "fitted"},
        [("A", 4), ("B", 9)],
    )
    assert update_and_forecast("AB", 7, retrain=True) == (
        {"A": "fitted", "B": "fitted"},
        [("A", 7), ("B", 7)],
    )


def test_decomposition_matches_schema_and_model_spec(spark, sample, history, outputs):
    components = forecasting.demand_decomposition(
        spark, sample, outputs.folder
    ).toPandas()
    assert list(components) == [
        *ITEM_KEY,
        *"sale_date daily_demand trend weekly yearly fitted".split(),
    ]
    lengths = history.groupby(ITEM_KEY).size()
    assert components.groupby(ITEM_KEY).size().equals(lengths[lengths >= 365])
    np.testing.assert_allclose(
        components.fitted,
        components.trend * (1 + components.weekly + components.yearly),
    )
    for _, item in components.sort_values("sale_date").groupby(ITEM_KEY):
        days = np.array([day.toordinal() for day in item.sale_date])
        changepoints = (
            np.flatnonzero(np.abs(np.diff(np.diff(item.trend) / np.diff(days))) > 1e-10)
            + 1
        )
        assert len(changepoints) <= 25
        assert (changepoints < 0.8 * len(days)).all()
        assert (days[changepoints] - days[0] <= 0.8 * (days[-1] - days[0])).all()
        for seasonality, period, harmonics in (
            ("weekly", 7, 3),
            ("yearly", 365.25, 10),
        ):
            angles = (
                2 * np.pi * np.outer(days - days[0], range(1, harmonics + 1)) / period
            )
            _, residuals, *_ = np.linalg.lstsq(
                np.c_[np.sin(angles), np.cos(angles)], item[seasonality]
            )
            assert residuals[0] < 1e-12
    losses = components.assign(loss=(components.fitted - components.daily_demand) ** 2)
    rmse = losses.groupby(ITEM_KEY).loss.mean() ** 0.5
    naive_rmse = weekday_mean_rmse(history)[rmse.index]
    assert (rmse <= 1.01 * naive_rmse).all()
    assert rmse.sum() <= 0.95 * naive_rmse.sum()
    fits = outputs["decomposition_fits"].toPandas()
    assert len(fits) == len(rmse)
    assert (fits.converged | (fits.iterations == 100)).all()


def test_backtest_outperforms_weekday_mean(spark, sample, history, outputs):
    errors = backtests.forecast_backtest(spark, sample, outputs.folder).toPandas()
    cutoffs = [date(2026, 2, 13), date(2026, 2, 27), date(2026, 3, 13)]
    naive = pd.concat(
        naive_forecasts(history, day, 365).assign(cutoff_date=day) for day in cutoffs
    )
    folds = naive.groupby([*ITEM_KEY, "cutoff_date"])
    expected = folds.agg(
        n_train=("n_train", "max"), n_test=("miss", "size"), mae=("miss", "mean")
    )
    actual = errors.sort_values([*ITEM_KEY, "cutoff_date"])[
        ["n_train", "n_test", "mae_naive"]
    ]
    np.testing.assert_allclose(actual, expected)
    assert weighted_mean_error(errors, "mae_weather") < weighted_mean_error(
        errors, "mae_baseline"
    )
    assert weighted_mean_error(errors, "mae_baseline") < weighted_mean_error(
        errors, "mae_naive"
    )
    assert outputs["backtest_predictions"].count() == len(naive)


def test_both_history_lengths_outperform_weekday_mean(spark, sample, history, outputs):
    errors = backtests.history_length_comparison(
        spark, sample, outputs.folder
    ).toPandas()
    short_history = history[
        history.sale_date.between(date(2025, 12, 18), date(2026, 3, 13))
    ]
    naive = naive_forecasts(history, date(2026, 3, 13), 365)
    naive = naive.join(
        short_history.groupby(ITEM_KEY).size().rename("n_short"), on=ITEM_KEY
    ).query("n_short >= 28")
    expected = naive.groupby(ITEM_KEY)[["n_train", "n_short", "miss"]].mean()
    actual = errors.sort_values(ITEM_KEY)[["n_long", "n_short", "mae_naive"]]
    np.testing.assert_allclose(actual, expected)
    assert ((errors.better == "long") == (errors.mae_long < errors.mae_short)).all()
    assert weighted_mean_error(errors, "mae_long") < weighted_mean_error(
        errors, "mae_naive"
    )
    assert weighted_mean_error(errors, "mae_short") < weighted_mean_error(
        errors, "mae_naive"
    )
    assert outputs["history_length_predictions"].count() == len(naive)


def test_prediction_intervals_have_about_80_percent_coverage(spark, sample, history):
    intervals = (
        backtests.forecast_intervals(spark, sample)
        .toPandas()
        .sort_values([*ITEM_KEY, "sale_date"])
    )
    assert list(intervals.actual) == list(
        naive_forecasts(history, date(2026, 3, 13), 365).daily_demand
    )
    assert (intervals.lower_80 >= 0).all()
    assert intervals.forecast.between(intervals.lower_80, intervals.upper_80).all()
    assert (
        0.74
        <= intervals.actual.between(intervals.lower_80, intervals.upper_80).mean()
        <= 0.86
    )
    demand_std = (
        history[history.sale_date <= date(2026, 3, 13)]
        .groupby(ITEM_KEY)
        .daily_demand.std()
    )
    naive_width = 2.56 * intervals.join(demand_std, on=ITEM_KEY).daily_demand.mean()
    assert (intervals.upper_80 - intervals.lower_80).mean() <= naive_width


def test_pooled_model_outperforms_weekday_mean(spark, sample, history, outputs):
    forecasts = backtests.pooled_demand_model(spark, sample, outputs.folder).toPandas()
    forecasts = forecasts.sort_values([*ITEM_KEY, "sale_date"])
    expected = naive_forecasts(history, date(2026, 3, 13), 1)
    np.testing.assert_allclose(
        forecasts[["actual", "naive"]], expected[["daily_demand", "naive"]]
    )
    assert (forecasts.forecast >= 0).all()
    assert (
        forecasts.forecast - forecasts.actual
    ).abs().mean() < 0.95 * expected.miss.mean()
    assert "intercept" in dict(outputs["pooled_model"].collect())


def test_pooled_model_is_robust_to_single_outlier(spark, sample):
    def fit_coefficients(series):
        model = pooled.train(pooled.summarise_items(series, date(2026, 3, 13), 14))
        return model.toPandas().coefficient

    series = forecasting.read_series(Inputs(spark, sample), DEFAULT_CALENDAR)
    shop_id, item_id, day, *_ = (
        series.where("sale_date = DATE '2025-06-07'").sort(ITEM_KEY).first()
    )
    is_outlier = (
        f"shop_id = {shop_id} AND item_id = '{item_id}' AND sale_date = DATE '{day}'"
    )
    with_outlier = series.withColumn(
        "daily_demand", expr(f"if({is_outlier}, 1000000, daily_demand)")
    )
    np.testing.assert_allclose(
        fit_coefficients(with_outlier), fit_coefficients(series), atol=0.02
    )


def test_pooled_model_adapts_to_level_shift(spark, sample):
    series = forecasting.read_series(Inputs(spark, sample), DEFAULT_CALENDAR)
    end_date = date(2026, 3, 27)
    rows = [
        (0, "A", end_date - timedelta(n), 100 if n < 104 else 1, None, None)
        for n in range(500)
    ]
    with_level_shift = series.union(spark.createDataFrame(rows, SERIES_SCHEMA))
    items = pooled.summarise_items(with_level_shift, date(2026, 3, 13), 14)
    forecasts = pooled.predict(
        items.where("shop_id = 0"), pooled.train(items)
    ).toPandas()
    assert len(forecasts) == 14 and forecasts.forecast.between(80, 120).all()


def test_pooled_model_outperforms_weekday_mean_on_short_histories(spark):
    """Only the largest sample has over 1,000 test rows for items with under 90 days of sales."""
    data_dir = sample_dir("sf0.1")
    naive = naive_forecasts(read_history(data_dir), date(2026, 3, 13), 1).query(
        "n_train < 90"
    )
    forecasts = backtests.pooled_demand_model(spark, data_dir).toPandas()
    forecasts = forecasts.merge(naive, on=[*ITEM_KEY, "sale_date"])
    assert len(forecasts) == len(naive) > 1000
    assert (forecasts.forecast - forecasts.actual).abs().mean() < forecasts.miss.mean()


@pytest.mark.parametrize(
    "job, first_unseen, predictions",
    [
        (
            backtests.forecast_intervals,
            "2026-03-14",
            ["forecast", "lower_80", "upper_80"],
        ),
        (backtests.pooled_demand_model, "2026-03-14", ["forecast", "naive"]),
        (backtests.stockout_probability, "2026-02-28", ["probability"]),
    ],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, tmp_path, job, first_unseen, predictions
):
    data_dirs = sample_dir("sf0.001"), write_sample_with_sales_surge(
        tmp_path, first_unseen
    )
    before, after = (
        job(spark, data_dir).sort(1, 2, 3).toPandas() for data_dir in data_dirs
    )
    assert not before.equals(after)
    np.testing.assert_allclose(before[predictions], after[predictions], atol=1e-9)


def test_backtest_folds_do_not_train_on_data_after_cutoff(spark, tmp_path, outputs):
    def run_backtest(data_dir):
        backtests.forecast_backtest(spark, data_dir, outputs.folder)
        return outputs["backtest_predictions"].sort(*ITEM_KEY, "sale_date").toPandas()

    before, after = map(
        run_backtest,
        [sample_dir("sf0.001"), write_sample_with_sales_surge(tmp_path, "2026-02-28")],
    )
    has_changed = (before.forecast_weather - after.forecast_weather).abs() > 1e-9
    assert set(before.cutoff_date[has_changed]) == {date(2026, 3, 13)}
