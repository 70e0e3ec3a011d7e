"""Helpers to read input tables as streams and process all available data."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from stockcast.session import compute_partitions
from stockcast.sources.filesystem import Folder
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import Layout, Outputs

# Target number of micro-batches for a backlog, and the file limit per micro-batch.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# A single-file table is split into chunks of at most this many rows.
MAX_ROWS_PER_CHUNK = 100_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def _split_file_into_chunks(
    inputs: Inputs, name: str, columns: Sequence[str], outputs: Outputs, min_chunks: int
) -> str:
    """Split a file into chunks, preserving its rows and their order, and return their folder.

    The streaming file source cannot split one file across micro-batches.
    """
    backlog_name = f"_backlog/{name}/{'-'.join(columns)}"
    fingerprint = inputs.fingerprint(name)
    chunks = outputs.table(backlog_name)
    if not chunks.exists():
        df = inputs[name].select(*columns)
        rows_per_chunk = min(math.ceil(df.count() / min_chunks), MAX_ROWS_PER_CHUNK)
        layout = Layout(write_options={"maxRecordsPerFile": str(rows_per_chunk)})
        outputs.table(backlog_name, layout).write(df, batch=fingerprint)
    elif chunks.last_batch() != fingerprint:
        raise ValueError(
            f"{inputs.path(name)} was rewritten; a stream needs new rows in new files"
        )
    return chunks.folders()[0]


def open_stream(
    inputs: Inputs,
    name: str,
    outputs: Outputs,
    columns: Sequence[str] = ("*",),
    batches: int = BACKLOG_BATCHES,
) -> DataFrame:
    """Read the given `columns` of an input table as a stream, using the declared schema.

    A table stored as a folder is streamed in place, so files added later are picked up on the
    next run. Existing data is processed in about `batches` micro-batches.
    """
    spark = inputs.spark
    schema = inputs[name].select(*columns).schema
    if Folder(spark, inputs.folder).has_folder(f"{name}.parquet"):
        folder = inputs.path(name)
    else:
        folder = _split_file_into_chunks(inputs, name, schema.names, outputs, batches)
    max_files = min(
        max(Folder(spark, folder).count_files() / batches, 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", math.ceil(max_files)
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def size_partitions_for(backlog: DataFrame) -> AbstractContextManager[None]:
    """Size the default shuffle partitions from `backlog` for streams started in this context.

    A stateful stream's partition count is fixed permanently on its first run.
    """
    spark = backlog.sparkSession
    return _with_default_settings(
        spark, {_PARTITIONS_SETTING: str(compute_partitions(spark, backlog))}
    )


def process_available_batches(
    stream: DataFrame,
    outputs: Outputs,
    name: str,
    batch_fn: Callable[[DataFrame, str], object],
) -> None:
    """Call `batch_fn` on each micro-batch of the data received since the last run, then stop.

    `batch_fn` receives the updated rows and a batch name. After a crash, the last batch is
    replayed under the same name, so a table that accumulates batches can skip the duplicate.
    """
    # Without a watermark, state grows unbounded, so keep it on disk in RocksDB, off the heap.
    settings = {
        f"{_STATE_STORE_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
        f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        _PARTITIONS_SETTING: str(compute_partitions(outputs.spark)),
    }
    with _with_default_settings(outputs.spark, settings):
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(
                lambda batch_df, batch_id: batch_fn(batch_df, f"{name} {batch_id}")
            )
            .option("checkpointLocation", outputs.path(f"_checkpoints/{name}"))
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()
