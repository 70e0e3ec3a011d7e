"""Shared helpers for identifying, filtering and staging rows.

Ids may be null or duplicated, so a row is identified by its id together with its text digest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    unhex,
    xxhash64,
)

from stockcast.operators.skew import (
    MAX_BROADCAST_ROWS,
    prepare_skew_lookup,
    broadcast_if_small,
    limit_per_group,
)
from stockcast.session import materialize, new_scratch_folder


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def text_digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of `text`, treating null as empty."""
    return unhex(sha2(null_to_empty(text), 256))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic value in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2**52


def broadcast_heavy_hitters(df: DataFrame, weight_col: str) -> DataFrame:
    """Broadcast rows with over 1/`MAX_BROADCAST_ROWS` of the total weight, bounding their count."""
    (threshold,) = df.agg(F.sum(weight_col) / MAX_BROADCAST_ROWS).first()
    return broadcast(df.filter(col(weight_col) > threshold))


def filter_kept_rows(documents: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `documents` flagged as kept, deduplicated and with all their columns.

    `keep_flags` has `doc_id`, `digest` and `kept` for every row. Only the rows to be removed are
    joined to the documents, which avoids shuffling the texts as long as those rows are few.
    """
    dropped_or_duplicate_keys = materialize(
        keep_flags.groupBy(col("doc_id").alias("id"), col("digest").alias("content"))
        .agg(F.max("kept").alias("stays"), count("*").alias("n_rows"))
        .filter("NOT stays OR n_rows > 1")
    )

    def join_documents(keys_df: DataFrame, how: str) -> DataFrame:
        keys_df = broadcast_if_small(prepare_skew_lookup(keys_df))
        same_text = text_digest(documents["text"]) == keys_df["content"]
        return documents.join(
            keys_df, same_text & documents["doc_id"].eqNullSafe(keys_df["id"]), how
        )

    if dropped_or_duplicate_keys.filter("stays").isEmpty():
        return join_documents(dropped_or_duplicate_keys, "left_anti")
    duplicates = join_documents(dropped_or_duplicate_keys.filter("stays"), "left_semi")
    deduplicated = limit_per_group(
        duplicates.select(struct("*").alias("row")),
        ["row.doc_id", text_digest("row.text")],
        [col("row").cast("string")],
    )
    return join_documents(dropped_or_duplicate_keys, "left_anti").union(
        deduplicated.select("row.*")
    )


class ScratchDirectory:
    """A temporary directory on shared storage for intermediate tables, deleted on context exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_folder(spark, "scratch")

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *exc_info: object) -> None:
        folder = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            folder, True
        )

    def new_path(self) -> str:
        """Return a unique path inside the directory."""
        return f"{self._folder}/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> DataFrame:
        """Write `df` to Parquet and read it back. The result is valid until the context exits."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)
