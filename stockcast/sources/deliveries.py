"""Incremental, file-based ingestion that loads each input row into a stored table exactly once.

Row timestamps cannot guarantee this: a late file may repeat or precede timestamps already seen.
Instead, each batch saves a snapshot of the input's file listing, and the stored table's last
batch name identifies the current snapshot. If a batch never commits, the previous one applies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from stockcast.operators.skew import broadcast_if_small
from stockcast.session import materialize
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import Table


@dataclass(frozen=True)
class IncrementalBatch:
    """Rows to write under the name `batch`. `is_everything` marks a full load of the input."""

    rows: DataFrame
    batch: str
    is_everything: bool


def read_next_batch(inputs: Inputs, name: str, table: Table) -> IncrementalBatch | None:
    """Read the files not yet ingested into `table`, or return None if there are none.

    Falls back to a full reload if a previously ingested file was rewritten or removed.
    """
    spark = inputs.spark
    last_id = int(table.last_batch() or 0)
    listing = spark.read.load(inputs.path(name), "binaryFile", recursiveFileLookup=True)
    modified = unix_micros("modificationTime")
    files = new_files = materialize(
        listing.select("_metadata.file_path", "length", modified.alias("modified"))
    )
    is_full_load = True
    if last_id:
        ingested_files = Table(spark, f"{table.path}/_deliveries/{last_id}").read()
        is_full_load = not ingested_files.exceptAll(files).isEmpty()
        new_files = files if is_full_load else files.exceptAll(ingested_files)
    (cutoff,) = new_files.agg(F.min("modified")).first()
    if cutoff is None and not is_full_load:
        return None

    Table(spark, f"{table.path}/_deliveries/{last_id + 1}").write(files)
    # The modification time filter prunes older files; the semi join selects the exact set.
    is_recent = col("_metadata.file_modification_time") >= timestamp_micros(
        lit(cutoff or 0)
    )
    recent_df = inputs[name].filter(is_recent)
    new_paths = broadcast_if_small(new_files.select("file_path"))
    df = recent_df.select("*", "_metadata.file_path").join(
        new_paths, "file_path", "left_semi"
    )
    return IncrementalBatch(df.drop("file_path"), str(last_id + 1), is_full_load)
