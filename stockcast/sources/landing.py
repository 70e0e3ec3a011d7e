"""Landing tables for ingested files, where a newer file fully replaces an older one."""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from stockcast.keys import SALES_FILE_KEYS, SHOP_KEYS
from stockcast.operators.skew import broadcast_if_small, limit_per_group
from stockcast.session import (
    SORTED_BYTES_PER_TASK,
    compute_partitions,
    input_bytes,
    materialize,
    clone_session,
)
from stockcast.sources.deliveries import read_next_batch
from stockcast.sources.inputs import Inputs
from stockcast.sources.store import COMPACT, Outputs, Table

LINEAGE_COLUMNS = {
    "file_id": "bigint",
    "upload_id": "bigint",
    "uploaded_at": "timestamp_ntz",
}

# Target bucket size and bounds on the bucket count, which is set by a table's initial load.
BYTES_PER_BUCKET = 256 << 20
FEWEST_BUCKETS = 8
MOST_BUCKETS = 4096

# Up to this many shop IDs are pushed down to the scan, which then skips other shops' row groups.
FEW_SHOPS = 1000


def get_latest_files(files: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently uploaded file for each key."""
    return limit_per_group(files, keys, [desc("uploaded_at"), desc("file_id")])


def select_file_contents(uploads: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Filter `uploads` to the files in `selected_df` and repartition them evenly for parsing."""
    files = uploads.join(
        broadcast_if_small(selected_df.select("file_id")), "file_id", "left_semi"
    )
    return files.repartition(
        compute_partitions(uploads.sparkSession, uploads), "file_id"
    )


def _new_landing_id() -> Column:
    return lit(secrets.randbits(63)).cast("bigint")


def _with_bucket_layout(table: Table, df: DataFrame, gather: bool = True) -> Table:
    """Return the table configured to write `df` partitioned by shop `bucket` and sorted by shop.

    Without `gather`, every task may write a file to every bucket, so the bucket count is kept low.
    """
    if table.exists():
        return Table(
            table.spark, table.path, replace(table.stored_layout(), gather=gather)
        )
    target_buckets = input_bytes(df) // BYTES_PER_BUCKET if gather else 0
    n_buckets = min(max(target_buckets, FEWEST_BUCKETS), MOST_BUCKETS)
    bucket = {"bucket": f"int(pmod(xxhash64(shop_id), {n_buckets}))"}
    layout = replace(
        COMPACT,
        partition_by=["bucket"],
        derived=bucket,
        sort_by=SHOP_KEYS,
        gather=gather,
    )
    return Table(table.spark, table.path, layout)


def _read_shops(table: Table, shops: DataFrame | None) -> DataFrame:
    """Read `shops` (all if None) from a `_with_bucket_layout` table, pruning other buckets."""
    if shops is None:
        return table.read()
    shops = broadcast_if_small(shops.select(SHOP_KEYS))
    buckets = (
        shops.selectExpr(table.stored_layout().derived["bucket"]).distinct().collect()
    )
    df = table.read(col("bucket").isin([bucket for (bucket,) in buckets]))
    shop_ids = [shop_id for (shop_id,) in shops.take(FEW_SHOPS + 1)]
    if len(shop_ids) <= FEW_SHOPS:
        return df.filter(col("shop_id").isin(shop_ids))
    return df.join(shops, SHOP_KEYS, "left_semi")


class LandedFiles:
    """A landing table with the rows of one file per key, such as shop and file name.

    Each load appends its own rows, then registers its files in a catalog. The catalog entry
    commits the new rows and supersedes those of the replaced file. As a result, a load never
    rewrites other files, an interrupted load is invisible, and empty files are supported.
    """

    def __init__(self, outputs: Outputs, name: str, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self._file_key = [*keys, "landing_id"]
        self._rows = outputs.table(f"{name}_rows")
        self._catalog = outputs.keyed_table(f"{name}_files", keys)

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._catalog.exists()

    def files(self, shops: DataFrame | None = None) -> DataFrame:
        """List the current uploaded files and their `LINEAGE_COLUMNS` for `shops` (all if None)."""
        files = self._catalog.read()
        return files if shops is None else files.join(shops, SHOP_KEYS, "left_semi")

    def rows(self, shops: DataFrame | None = None) -> DataFrame:
        """Return the rows of the current files for `shops` (all if None)."""
        return self._within(_read_shops(self._rows, shops), self.files(shops)).drop(
            "landing_id"
        )

    def land(
        self,
        files: DataFrame,
        uploads: DataFrame,
        parse_files: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Ingest the latest of `files` for each key, unless the stored file is at least as recent.

        Only the selected files' contents are fetched from `uploads` and passed to `parse_files`.
        """
        has_files = self.exists()
        new_files = get_latest_files(
            files.select(*self.keys, *LINEAGE_COLUMNS), self.keys
        )
        if has_files:
            landed = self.files().selectExpr(
                *self.keys, "struct(uploaded_at, file_id) landed"
            )
            is_newer = "landed IS NULL OR struct(uploaded_at, file_id) > landed"
            new_files = (
                new_files.join(landed, self.keys, "left")
                .filter(is_newer)
                .drop("landed")
            )
        new_files = materialize(new_files)
        if has_files and new_files.isEmpty():
            return
        table = _with_bucket_layout(self._rows, uploads)
        if has_files:
            table.compact_if_due(lambda df: self._within(df, self.files()))
        landing_id = _new_landing_id()
        parsed_df = parse_files(select_file_contents(uploads, new_files))
        table.append(parsed_df.withColumn("landing_id", landing_id))
        self._catalog.merge(new_files.withColumn("landing_id", landing_id))

    def _within(self, df: DataFrame, files: DataFrame) -> DataFrame:
        file_keys_df = broadcast_if_small(files.select(self._file_key))
        return df.join(file_keys_df, self._file_key, "left_semi")


class LandedSales(LandedFiles):
    """Uploaded sales files, plus the till rows whose source file no upload has replaced."""

    def __init__(self, outputs: Outputs) -> None:
        super().__init__(outputs, "landed_sales", SALES_FILE_KEYS)
        self._till_rows = outputs.table("landed_till_rows")

    def take_in_till_rows(self, inputs: Inputs) -> None:
        """Ingest the till rows received since the last call, for new or existing source files.

        To avoid a shuffle, the rows are read in partitions small enough to sort in memory.
        """
        read_conf = {"spark.sql.files.maxPartitionBytes": SORTED_BYTES_PER_TASK}
        inputs = replace(inputs, spark=clone_session(inputs.spark, read_conf))
        if increment := read_next_batch(inputs, "till_rows", self._till_rows):
            _with_bucket_layout(self._till_rows, increment.rows).compact_if_due()
            table = _with_bucket_layout(self._till_rows, increment.rows, gather=False)
            retained_parts = None if increment.is_everything else table.parts()
            table.write(increment.rows, increment.batch, retained_parts)

    def rows(self, shops: DataFrame | None = None) -> DataFrame:
        """Return the rows of the current files for `shops` (all if None)."""
        if not self._till_rows.exists():
            return super().rows(shops)
        uploaded_files = broadcast_if_small(self.files(shops).select(self.keys))
        till_df = _read_shops(self._till_rows, shops).join(
            uploaded_files, self.keys, "left_anti"
        )
        return till_df.unionByName(super().rows(shops))

    def totals(self, **aggregates: Column) -> DataFrame:
        """Return the current files with per-file aggregates, which are 0 for an empty file.

        The `LINEAGE_COLUMNS` are null for a file that was not uploaded.
        """
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        totals = self.rows().groupBy(self.keys).agg(*agg_exprs)
        return self.files().join(totals, self.keys, "full").fillna(0, list(aggregates))
