"""Jobs that validate uploaded files, land them and refresh their shops' forecasts."""

from __future__ import annotations

from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, size

from stockcast.functions.labels import REJECTED
from stockcast.keys import ITEM_KEYS, ITEM_NAME_KEYS, SALES_FILE_KEYS, SHOP_KEYS
from stockcast.operators import (
    approximate_search,
    demand,
    domain,
    risk,
    text_encoding,
    validation,
)
from stockcast.operators.domain import (
    DEFAULT_THRESHOLDS,
    LEXICAL_THRESHOLDS,
    Thresholds,
)
from stockcast.operators.skew import broadcast_if_small
from stockcast.operators.text_encoding import Encoder
from stockcast.plans import steps
from stockcast.plans.forecasting import open_model_store, store_comparison
from stockcast.plans.ingest import open_stock_snapshots
from stockcast.plans.run import finished_run
from stockcast.plans.sales import store_daily_demand
from stockcast.session import run_concurrently, stage
from stockcast.settings import DEFAULT_CALENDAR, Calendar
from stockcast.sources import csv_files
from stockcast.sources.inputs import Inputs, read_table
from stockcast.sources.landing import LandedSales
from stockcast.sources.store import Outputs, ShopOutputs

SWEPT_WARN_THRESHOLDS = (0.30, 0.35, 0.40, 0.45)
SWEPT_ACCEPT_THRESHOLDS = (0.55, 0.60, 0.65, 0.70)

_DECISION_COLUMNS = ["file_id", "item_sim", "schema_sim", "boundary_hit", "status"]


def _read_validation_inputs(inputs: Inputs) -> list[DataFrame]:
    """Read the uploaded files, their embeddings, and the reference profiles and domain notes."""
    table_names = ("upload_files", "upload_vectors", "item_profiles", "domain_notes")
    return [inputs[name] for name in table_names]


def _read_descriptions(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.spread("item_profiles", "profile_id"), inputs["domain_notes"]


def _fit_lexical_encoder(profiles: DataFrame, notes: DataFrame) -> Encoder:
    return text_encoding.fit_encoder(
        profiles.select("doc_text").union(notes.select("doc_text"))
    )


def validate_files(
    files: DataFrame,
    vectors: DataFrame,
    profiles: DataFrame,
    notes: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each file's combined result from schema, domain and file name validation."""
    decisions = domain.classify_files(
        domain.score_files(files, vectors, profiles, notes), thresholds
    )
    return validation.file_results(validation.validate_schema(files), decisions)


def validate_uploads(
    inputs: Inputs, outputs: Outputs, thresholds: Thresholds
) -> DataFrame:
    """Overwrite `file_results`, `upload_warnings` and `upload_verdicts`; return the verdicts."""
    file_results = outputs.save(
        "file_results", validate_files(*_read_validation_inputs(inputs), thresholds)
    )
    verdicts = validation.upload_verdicts(file_results)
    warnings = validation.list_warnings(file_results)
    return outputs.save("upload_verdicts", verdicts, upload_warnings=warnings)


def land_uploads(inputs: Inputs, outputs: Outputs, thresholds: Thresholds) -> DataFrame:
    """Validate all uploads, then land those that are not rejected and return their verdicts.

    Also ingests newly arrived till rows. Rejections are written to `rejected_uploads`.
    """
    spark = inputs.spark
    uploads = inputs["upload_files"]
    landed_sales = LandedSales(outputs)
    verdicts, _ = run_concurrently(
        spark,
        lambda: validate_uploads(inputs, outputs, thresholds),
        lambda: landed_sales.take_in_till_rows(inputs),
    )
    is_rejected = col("status") == REJECTED
    valid_uploads = verdicts.filter(~is_rejected)
    valid_files = uploads.join(valid_uploads, "upload_id", "left_semi")
    sales_files = valid_files.filter("file_role = 'sales'").withColumnRenamed(
        "file_name", "source_file"
    )
    stock_files = valid_files.filter("file_role = 'stock'")
    run_concurrently(
        spark,
        lambda: landed_sales.land(sales_files, uploads, csv_files.parse_sales_rows),
        lambda: open_stock_snapshots(outputs).land(
            stock_files, uploads, csv_files.parse_stock_rows
        ),
        lambda: outputs.save("rejected_uploads", verdicts.filter(is_rejected)),
    )
    return valid_uploads


def refresh_shops(
    valid_uploads: DataFrame,
    weather: DataFrame,
    outputs: Outputs,
    calendar: Calendar,
    retrain: bool,
) -> ShopOutputs:
    """Rerun the pipeline from the landed files, only for the shops in `valid_uploads`.

    If `retrain` is false, all of their stored models are reused and only items without a model
    are fitted. The result's `shops` holds the `upload_id` of each shop's stock snapshot.
    """
    snapshots = open_stock_snapshots(outputs)
    shops = broadcast_if_small(valid_uploads.select(SHOP_KEYS).distinct())
    shop_outputs = ShopOutputs(
        outputs, snapshots.files(shops).select(*SHOP_KEYS, "upload_id")
    )
    weather = weather.join(shops, SHOP_KEYS, "left_semi")
    sales = (
        LandedSales(outputs)
        .rows(shops)
        .filter(csv_files.is_monthly_file("source_file"))
    )
    daily_demand = store_daily_demand(sales, shop_outputs)
    stock_counts = _to_stock_counts(snapshots.rows(shops), calendar)
    run_concurrently(
        outputs.spark,
        lambda: steps.store_stock(stock_counts, daily_demand, shop_outputs, calendar),
        lambda: steps.join_weather(weather, shop_outputs, calendar),
    )
    models = steps.fit(shop_outputs, calendar, retrain, shop_outputs.shops)
    if not retrain:
        models = open_model_store(outputs).read().join(shops, SHOP_KEYS, "left_semi")
    store_comparison(models, shop_outputs["items"], shop_outputs)
    steps.forecast(models, weather, shop_outputs, calendar)
    steps.summarise(models, shop_outputs, calendar)
    run_concurrently(
        outputs.spark,
        lambda: steps.evaluate(shop_outputs, calendar),
        lambda: steps.report(shop_outputs),
    )
    return shop_outputs


def _to_stock_counts(records: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert stock file records to the `stock_counts` schema, with today as the run date."""
    return records.select(
        col("record_no").cast("bigint").alias("stock_row_id"),
        *SHOP_KEYS,
        lit(calendar.today).alias("run_date"),
        "item_id",
        "item_name",
        "current_stock",
        col("snapshot_date").cast("string"),
    )


def upload_schema_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's required columns and file name, and count its rows."""
    schema_results = validation.validate_schema(
        read_table(spark, data_dir, "upload_files")
    )
    return schema_results.drop("shop_id", "uploaded_at", "file_role", "file_name")


def upload_query_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each uploaded sales file in two sentences, as input for a text encoder."""
    return validation.build_query_sentences(read_table(spark, data_dir, "upload_files"))


def domain_text_embedding(
    spark: SparkSession, data_dir: str, encode: Encoder | None = None
) -> DataFrame:
    """Compute embeddings for the item profiles, domain notes and upload query sentences.

    `encode` defaults to a lexical encoder fitted on the profiles and notes.
    """
    inputs = Inputs(spark, data_dir)
    profiles, notes = _read_descriptions(inputs)
    sentences = validation.build_query_sentences(inputs["upload_files"])
    encode = encode or _fit_lexical_encoder(profiles, notes)
    return text_encoding.encode_domain_texts(sentences, profiles, notes, encode)


def domain_decision_from_text(
    spark: SparkSession,
    data_dir: str,
    thresholds: Thresholds = LEXICAL_THRESHOLDS,
    encode: Encoder | None = None,
) -> DataFrame:
    """Run the domain check on raw file text, for files without precomputed embeddings.

    Each item name is scored once per shop and weighted by its frequency in the file. Only item
    names affect the decision: column names share no vocabulary with the prose notes, and schema
    validation already covers them. A file with no item names cannot be checked and gets a warning.
    """
    inputs = Inputs(spark, data_dir)
    descriptions = _read_descriptions(inputs)
    encode = encode or _fit_lexical_encoder(*descriptions)
    name_counts = stage(validation.item_names(inputs.spread("upload_files", "file_id")))
    # Score each distinct item name as a separate synthetic sales file.
    queries = (
        name_counts.select(ITEM_NAME_KEYS)
        .distinct()
        .withColumn("item_vector", encode("item_name"))
    )
    queries = queries.selectExpr(
        "*", "monotonically_increasing_id() file_id", "'sales' file_role"
    )
    corpus = [df.withColumn("embedding", encode("doc_text")) for df in descriptions]
    queries, *corpus = run_concurrently(
        spark, *[partial(stage, df) for df in (queries, *corpus)]
    )
    name_scores = domain.score_files(
        queries, queries.select("file_id", "item_vector"), *corpus
    )
    name_scores = (
        queries.select(*ITEM_NAME_KEYS, "file_id")
        .join(name_scores, "file_id")
        .drop("file_id")
    )
    file_scores = domain.average_scores(
        inputs["upload_files"], name_counts.join(name_scores, ITEM_NAME_KEYS)
    )
    return (
        domain.classify_files(file_scores, thresholds)
        .select(_DECISION_COLUMNS)
        .drop("schema_sim")
    )


def domain_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sales file's three most similar item profiles within the same shop."""
    inputs = Inputs(spark, data_dir)
    vectors = inputs["upload_vectors"]
    profiles = inputs["item_profiles"]
    return domain.top_matches(inputs["upload_files"], vectors, profiles)


def approx_profile_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sales file's three approximate nearest neighbours in all shops' item profiles."""
    inputs = Inputs(spark, data_dir)
    queries = (
        inputs["upload_vectors"].selectExpr("file_id", "item_vector AS vector").dropna()
    )
    corpus = inputs["item_profiles"].selectExpr("profile_id", "embedding AS vector")
    return approximate_search.find_approximate_neighbours(
        queries, corpus, "profile_id", domain.TOP_MATCHES
    )


def domain_decision(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Accept, warn about or reject each sales file based on its similarity to its shop's domain."""
    inputs = Inputs(spark, data_dir)
    file_scores = domain.score_files(*_read_validation_inputs(inputs))
    return domain.classify_files(file_scores, thresholds).select(_DECISION_COLUMNS)


def domain_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count domain check decisions for each of 16 threshold pairs, for threshold tuning."""
    inputs = Inputs(spark, data_dir)
    threshold_grid = [
        Thresholds(*pair)
        for pair in product(SWEPT_WARN_THRESHOLDS, SWEPT_ACCEPT_THRESHOLDS)
    ]
    return domain.sweep_thresholds(
        domain.score_files(*_read_validation_inputs(inputs)), threshold_grid
    )


def upload_file_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's validation status, reason, row count and best match."""
    inputs = Inputs(spark, data_dir)
    detail_columns = {
        "n_warnings": size("warnings"),
        "best_match": get("top_matches", 0).getField("excerpt"),
    }
    file_results = validate_files(*_read_validation_inputs(inputs))
    return file_results.withColumns(detail_columns).drop("warnings", "top_matches")


def upload_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one verdict per upload from schema, domain and file name validation.

    Also saves each file's result with its top three matches, and the list of warnings.
    """
    return validate_uploads(
        Inputs(spark, data_dir), Outputs(spark, output_dir), thresholds
    )


def upload_landing_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Land the uploads that pass validation, then list the sales files in the store.

    A sales file fully replaces the shop's file of the same name, and a stock file replaces the
    shop's snapshot. Landing is idempotent.
    """
    outputs = Outputs(spark, output_dir)
    land_uploads(Inputs(spark, data_dir), outputs, thresholds)
    file_totals = LandedSales(outputs).totals(
        n_rows=count("*"), total_quantity=demand.total_units()
    )
    is_ingested = csv_files.is_monthly_file("source_file").alias("is_ingested")
    return file_totals.select(
        *SALES_FILE_KEYS, "file_id", "n_rows", "total_quantity", is_ingested
    )


def upload_to_forecast_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    retrain: bool = True,
) -> DataFrame:
    """Land the uploads, then retrain, forecast and publish risk reports for the affected shops.

    Results for shops without a valid upload are unchanged. If `retrain` is false, the affected
    shops reuse their stored models and only new items are fitted.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    valid_uploads = land_uploads(inputs, outputs, thresholds)
    shop_outputs = refresh_shops(
        valid_uploads, inputs["weather_days"], outputs, calendar, retrain
    )
    return (
        shop_outputs["risk_ranking"]
        .join(
            demand.compute_history_totals(steps.stored_series(shop_outputs, calendar)),
            ITEM_KEYS,
        )
        .join(shop_outputs.shops, SHOP_KEYS)
        .selectExpr(
            *ITEM_KEYS,
            "upload_id",
            "on_hand AS current_stock",
            "n_days",
            "history_demand",
            "days_left",
            "status",
        )
    )


def upload_report_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Land the uploads and refresh only the affected shops, using the stored models and weather.

    Runs the full pipeline first if the output folder has no completed run. Returns the ranking
    for all shops, where `action` indicates whether an item's result was kept, its model was
    reused, or a new model was fitted.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    valid_uploads, _ = run_concurrently(
        spark,
        lambda: land_uploads(inputs, outputs, thresholds),
        lambda: finished_run(inputs, outputs, calendar),
    )
    shop_outputs = refresh_shops(
        valid_uploads, outputs["weather"], outputs, calendar, retrain=False
    )
    return (
        outputs["risk_ranking"]
        .join(
            outputs["models"].selectExpr(
                *ITEM_KEYS, "n_days n_train", "upload_id fitted_for"
            ),
            ITEM_KEYS,
        )
        .join(risk.collect_forecast_lists(outputs["forecasts"]), ITEM_KEYS)
        .join(outputs["items"].drop("item_name"), ITEM_KEYS, "left")
        .join(shop_outputs.shops, SHOP_KEYS, "left")
        .selectExpr(
            *ITEM_KEYS,
            "upload_id",
            "if(upload_id IS NULL, 'kept', if(fitted_for = upload_id, 'fitted', 'reused')) action",
            "on_hand current_stock",
            "n_train",
            "coalesce(history_demand, 0) history_demand",
            "weather_forecasts",
            "days_left days_weather",
            "status",
            "risk_rank",
        )
    )
