"""Output tables with atomic overwrite and merge.

Spark's overwrite mode deletes the old files before the new ones exist, and cannot write to a
table that it is reading. Each write here is therefore a regular Spark write to a new folder (a
part), committed by a small versioned manifest that lists the parts making up the table:

    daily_demand/_manifests/000002.json    {"parts": ["v000002-9f1c03aa"], ...}
    daily_demand/v000001-52b7e0d4/         replaced; listed by `obsolete_folders`
    daily_demand/v000002-9f1c03aa/         plain Parquet

An interrupted write commits no manifest and leaves the table unchanged. Nothing is ever deleted.
Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from stockcast.keys import SHOP_KEYS
from stockcast.session import run_concurrently, new_scratch_folder
from stockcast.sources.filesystem import Folder

log = logging.getLogger(__name__)

MANIFESTS, BATCHES = "_manifests", "_batches"

# A table with this many parts is compacted before more are added.
MAX_PARTS = 16


@dataclass(frozen=True)
class Layout:
    """A table's storage layout. It is recorded in the manifest, so only writers need to know it.

    `derived` maps generated partition columns to their SQL expressions. With `sort_by`, rows are
    rebalanced by partition and sorted before writing. Without `gather`, each task sorts and
    writes its own rows, which avoids the shuffle but produces more files.
    """

    format: str = "parquet"
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()
    combine: Mapping[str, str] = field(default_factory=dict)
    derived: Mapping[str, str] = field(default_factory=dict)
    sort_by: Sequence[str] = ()
    gather: bool = True


PARQUET = Layout()

# For tables as large as the sales data, where stronger compression is worth the cost.
COMPACT = Layout(write_options={"compression": "zstd"})


def monthly_layout(day: str, sort_by: Sequence[str] = ()) -> Layout:
    """Return a layout partitioned by the `month` of the date column `day` (see `month_of`)."""
    month = {"month": f"year({day}) * 100 + month({day})"}
    return replace(COMPACT, partition_by=list(month), derived=month, sort_by=sort_by)


def month_of(day: date) -> int:
    """Return a date's `month` partition value (YYYYMM) in a `monthly_layout` table."""
    return day.year * 100 + day.month


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    parts: Sequence[str] = ()
    batches: Mapping[str, str] = field(default_factory=dict)
    schema: Mapping | None = None
    layout: Layout = PARQUET
    last_replaced: int = 0
    # Maps each part that overwrites a subset of shops to the path of its shop list.
    shop_lists: Mapping[str, str] = field(default_factory=dict)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], combine: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute one column for each SQL aggregate in `combine`."""
    return df.groupBy(*keys).agg(
        *[expr(sql).alias(name) for name, sql in combine.items()]
    )


def _hash_batch_name(batch: str) -> str:
    return hashlib.sha256(batch.encode()).hexdigest()


class Table:
    """A stored table with atomic writes."""

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = PARQUET
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._manifests = Folder(spark, f"{self.path}/{MANIFESTS}")
        self._batches = Folder(spark, f"{self.path}/{BATCHES}")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._manifest().version > 0

    def versions(self) -> tuple[int, int]:
        """Return the versions of the last full overwrite and of the latest write."""
        manifest = self._manifest()
        return manifest.last_replaced, manifest.version

    def stored_layout(self) -> Layout:
        """Return the layout used by the latest write."""
        return self._manifest().layout

    def last_batch(self) -> str | None:
        """Return the most recently committed batch name, if any."""
        return next(reversed(self._manifest().batches), None)

    def has_batch(self, batch: str | None) -> bool:
        """Return whether a batch with this name has been committed."""
        return self._part_of(batch) is not None

    def parts(self) -> list[str]:
        """Return the names of the table's current data folders, oldest first."""
        return list(self._manifest().parts)

    def folders(self) -> list[str]:
        """Return the full paths of `parts`."""
        return [f"{self.path}/{part}" for part in self.parts()]

    def obsolete_folders(self) -> list[str]:
        """List the folders of superseded and aborted writes, for the owner's retention policy."""
        manifest = self._manifest()
        next_version_prefix = f"v{manifest.version + 1:06d}"
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names("v[0-9]*-*")
            if name not in manifest.parts and name < next_version_prefix
        ]

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the table's current snapshot; later writes do not affect the result.

        A predicate on key or partition columns, including derived ones, prunes the files read.
        """
        manifest = self._manifest()
        if not manifest.parts:
            raise FileNotFoundError(f"nothing has been written to {self.path} yet")
        return self._read(manifest, manifest.parts, predicate)

    def replace(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Overwrite the table with `df` and read back the written rows."""
        return self._as_stored(self.write(df, batch), df)

    def append(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append `df` to the table and read back the written rows."""
        return self._as_stored(self.write(df, batch, keep=self.parts()), df)

    def replace_shops(self, df: DataFrame, shop_list: str) -> DataFrame:
        """Overwrite the shops listed at `shop_list`, a path relative to the table, with `df`.

        Other shops' rows are rewritten only when the table reaches `MAX_PARTS` parts.
        """
        if len(self.parts()) >= MAX_PARTS:
            self.write(self.read(), keep=())
        return self._as_stored(
            self.write(df, keep=self.parts(), shop_list=shop_list), df
        )

    def register(self, name: str) -> None:
        """Point the external catalog table `name` at the data last written by `replace`."""
        (folder,) = self.folders()
        location = Folder(self.spark, folder).uri()
        if self.spark.catalog.tableExists(name):
            self.spark.sql("ALTER TABLE IDENTIFIER(?) SET LOCATION ?", [name, location])
        else:
            self.spark.catalog.createTable(
                name, location, self.layout.format, self.read().schema
            )

    def write(
        self,
        df: DataFrame,
        batch: str | None = None,
        keep: Sequence[str] | None = None,
        shop_list: str | None = None,
    ) -> str:
        """Commit `df` as the only part, or after the parts in `keep`, and return the part name."""
        previous, layout = self._manifest(), self.layout
        version = previous.version + 1
        part = f"v{version:06d}-{uuid.uuid4().hex[:8]}"
        df = df.withColumns({name: expr(sql) for name, sql in layout.derived.items()})
        if layout.sort_by:
            partitioned_df = (
                df.hint("rebalance", *layout.partition_by) if layout.gather else df
            )
            df = partitioned_df.sortWithinPartitions(
                *layout.partition_by, *layout.sort_by
            )
        df.write.save(
            f"{self.path}/{part}",
            format=layout.format,
            partitionBy=list(layout.partition_by) or None,
            **layout.write_options,
        )
        # The manifest records only the latest batch. Each earlier batch gets its own marker file.
        for name, batch_part in previous.batches.items():
            if batch and not self._batches.has(_hash_batch_name(name)):
                self._batches.create_text(_hash_batch_name(name), batch_part)
        parts = [*(keep or ()), part]
        shop_lists = {**previous.shop_lists, part: shop_list}
        manifest = _Manifest(
            version,
            parts,
            {batch: part} if batch else previous.batches,
            df.schema.jsonValue(),
            layout,
            version if keep is None else previous.last_replaced,
            {name: shop_lists[name] for name in parts[1:] if shop_lists.get(name)},
        )
        self._manifests.create_text(f"{version:06d}.json", json.dumps(asdict(manifest)))
        log.info("wrote %s/%s", self.path, part)
        return part

    def compact_if_due(
        self, row_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """At `MAX_PARTS` parts, compact the newest ones into one, applying `row_filter`.

        An older part that is larger than all newer parts combined is not rewritten.
        """
        manifest = self._manifest()
        if len(manifest.parts) < MAX_PARTS:
            return
        sizes = [Folder(self.spark, folder).size() for folder in self.folders()]
        start = len(sizes) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        self.write(
            row_filter(self._read(manifest, manifest.parts[start:])),
            keep=manifest.parts[:start],
        )

    def _part_of(self, batch: str | None) -> str | None:
        """Look up the part that a batch was written to, across the table's full history."""
        if batch and self._batches.has(_hash_batch_name(batch)):
            return self._batches.read_text(_hash_batch_name(batch))
        return self._manifest().batches.get(batch)

    def _read(
        self, manifest: _Manifest, parts: Sequence[str], predicate: Column | None = None
    ) -> DataFrame:
        df = self._stacked(manifest, parts, predicate)
        keys = manifest.layout.keys
        columns = df.drop("_part").columns
        if keys and len(parts) > 1:
            latest = {
                name: f"max_by({name}, _part)" for name in columns if name not in keys
            }
            # Keys are unique within a part, so partial aggregation before the shuffle cannot help.
            df = aggregate_by_key(
                df.repartition(*keys), keys, latest | manifest.layout.combine
            )
        return df.select(columns)

    def _stacked(
        self, manifest: _Manifest, parts: Sequence[str], predicate: Column | None
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        df = None
        for index, part in enumerate(parts):
            if part in manifest.shop_lists:
                shop_list_path = f"{self.path}/{manifest.shop_lists[part]}"
                shops = self.spark.read.schema(df.select(SHOP_KEYS).schema).parquet(
                    shop_list_path
                )
                df = df.join(shops, SHOP_KEYS, "left_anti").select(df.columns)
            part_df = self._load(part, manifest.layout, schema).withColumn(
                "_part", lit(index)
            )
            df = part_df if df is None else df.unionByName(part_df)
        return (df if predicate is None else df.filter(predicate)).drop(
            *manifest.layout.derived
        )

    def _as_stored(self, part: str, df: DataFrame) -> DataFrame:
        return self._load(part, self.layout, df.schema).drop(*self.layout.derived)

    def _load(self, part: str, layout: Layout, schema: StructType) -> DataFrame:
        folder = f"{self.path}/{part}"
        return self.spark.read.load(
            folder, layout.format, schema, **layout.read_options
        )

    def _manifest(self) -> _Manifest:
        name = self._manifests.last_name("[0-9]*.json")
        if name is None:
            return _Manifest()
        payload = json.loads(self._manifests.read_text(name))
        return _Manifest(**payload | {"layout": Layout(**payload["layout"])})


class KeyedTable(Table):
    """A merge-on-read table with one row per key.

    A merge writes only the batch, so its cost is independent of the table size. Reads combine
    the rows of each key, and filters on key columns are pushed down to the files. Columns in
    `combine` use the given SQL aggregate, which must be associative, such as sum or max. All
    other columns take the most recently merged value, which makes a merge an upsert.
    """

    def merge(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Merge `df`, whose keys must be unique, and read back the written rows.

        Named batches are idempotent: a batch that was already merged is not recomputed.
        """
        if part := self._part_of(batch):
            return self._as_stored(part, df)
        self.compact_if_due()
        return self.append(df, batch)

    def read_unmerged(self, predicate: Column | None = None) -> DataFrame:
        """Read the stored rows without a shuffle; a key may appear once per part."""
        manifest = self._manifest()
        return self._stacked(manifest, manifest.parts, predicate).drop("_part")


class Outputs:
    """A job's output folder. Defaults to a new folder under the shared scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder or new_scratch_folder(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of an output."""
        return f"{self.folder}/{name}"

    def table(self, name: str, layout: Layout = PARQUET) -> Table:
        """Open the named table."""
        return Table(self.spark, self.path(name), layout)

    def keyed_table(
        self,
        name: str,
        keys: Sequence[str],
        combine: Mapping[str, str] | None = None,
        layout: Layout = PARQUET,
    ) -> KeyedTable:
        """Open the named table for merging on `keys`."""
        layout = replace(layout, keys=keys, combine=combine or {})
        return KeyedTable(self.spark, self.path(name), layout)

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name).read()

    def store(self, name: str, df: DataFrame, layout: Layout = PARQUET) -> DataFrame:
        """Overwrite a table and read back the written rows."""
        return self.table(name, layout).replace(df)

    def save(self, name: str, df: DataFrame, **side_tables: DataFrame) -> DataFrame:
        """Overwrite a table and any side tables concurrently, and read back the main table."""
        writes = [
            partial(self.store, *table) for table in {name: df, **side_tables}.items()
        ]
        return run_concurrently(self.spark, *writes)[0]


class ShopOutputs(Outputs):
    """An output folder scoped to a subset of `shops`.

    Writes overwrite only those shops' rows, and reading a table written here returns only those.
    """

    def __init__(self, outputs: Outputs, shops: DataFrame) -> None:
        super().__init__(outputs.spark, outputs.folder)
        self._shop_list = f"_shops/{uuid.uuid4().hex}"
        self._stored = {}
        shops.write.parquet(self.path(self._shop_list))
        self.shops = self.spark.read.schema(shops.schema).parquet(
            self.path(self._shop_list)
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._stored[name]

    def store(self, name: str, df: DataFrame, layout: Layout = PARQUET) -> DataFrame:
        """Overwrite the selected shops' rows in a table and read back the written rows."""
        self._stored[name] = self.table(name, layout).replace_shops(
            df, f"../{self._shop_list}"
        )
        return self._stored[name]
