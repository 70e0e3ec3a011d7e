"""Streaming validation of uploaded files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockcast.functions.labels import ACCEPTED, REJECTED, WARNING
from stockcast.operators.domain import DEFAULT_THRESHOLDS, Thresholds
from stockcast.operators.skew import broadcast_if_small
from stockcast.plans.uploads import validate_files
from stockcast.session import materialize, run_concurrently
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import KeyedTable, Outputs, aggregate_by_key
from stockcast.streaming.runner import (
    process_available_batches,
    open_stream,
    size_partitions_for,
)

FILE_COUNTS = {"n_accepted": ACCEPTED, "n_warning": WARNING, "n_rejected": REJECTED}

# An upload takes the most severe status among its files.
VERDICT_AGGREGATES = {name: f"sum({name})" for name in FILE_COUNTS} | {
    "status": f"""CASE WHEN sum(n_rejected) > 0 THEN '{REJECTED}'
                       WHEN sum(n_warning) > 0 THEN '{WARNING}' ELSE '{ACCEPTED}' END"""
}


def _filter_to_batch_keys(df: DataFrame, key: str, batch_df: DataFrame) -> DataFrame:
    """Materialize the rows whose `key` is in the batch, skipping files outside its key range."""
    keys_df = broadcast_if_small(batch_df.select(key).distinct())
    in_range = col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
    return materialize(df.filter(in_range).join(keys_df, key, "left_semi"))


def track_verdicts(
    files: DataFrame,
    inputs: Inputs,
    outputs: Outputs,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> KeyedTable:
    """Validate each new file once and update its upload's verdict in `live_upload_verdicts`.

    Per-file results are written to `file_verdicts`. Rejected files are also written to
    `quarantined_files` with their text and rejection reason. An upload may span multiple batches.
    """
    verdicts = outputs.keyed_table("file_verdicts", ["file_id"])
    quarantine = outputs.keyed_table("quarantined_files", ["file_id"])
    uploads = outputs.keyed_table(
        "live_upload_verdicts", ["upload_id"], VERDICT_AGGREGATES
    )
    status_flags = {
        name: (col("status") == status).cast("int")
        for name, status in FILE_COUNTS.items()
    }

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        vectors_df, profiles_df = run_concurrently(
            outputs.spark,
            lambda: _filter_to_batch_keys(
                inputs["upload_vectors"], "file_id", batch_df
            ),
            lambda: _filter_to_batch_keys(inputs["item_profiles"], "shop_id", batch_df),
        )
        validated_df = validate_files(
            batch_df, vectors_df, profiles_df, inputs["domain_notes"], thresholds
        )
        results_df = verdicts.merge(validated_df, batch_id)
        reasons_df = results_df.filter(col("status") == REJECTED).selectExpr(
            "file_id", "message reason"
        )
        counts_df = aggregate_by_key(
            results_df.withColumns(status_flags), ["upload_id"], VERDICT_AGGREGATES
        )
        run_concurrently(
            outputs.spark,
            lambda: quarantine.merge(batch_df.join(reasons_df, "file_id"), batch_id),
            lambda: uploads.merge(counts_df, batch_id),
        )

    process_available_batches(files, outputs, "live_upload_verdicts", process_batch)
    return uploads


def stream_upload_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Validate files as they arrive, and keep a running verdict for each upload."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    files = open_stream(inputs, "upload_files", outputs)
    with size_partitions_for(inputs["upload_files"]):
        return track_verdicts(files, inputs, outputs, thresholds).read()
