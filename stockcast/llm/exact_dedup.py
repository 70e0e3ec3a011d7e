"""Exact deduplication using an extendible hash index on shared storage.

Based on Fagin et al., "Extendible Hashing" (1979). Each bucket covers the hashes with a given
bit prefix. Its id is a 1 bit followed by that prefix, so bucket `b` splits into `2b` and
`2b + 1`. The directory has one slot for every prefix at the maximum bucket depth.

    buckets/                           bucket metadata table; writing it commits an insert
    pages/generation=g.../bucket=5/    a bucket's distinct texts, sorted by hash

An insert rewrites only the affected buckets, as a new generation. Hash collisions are resolved
by chaining and comparing the full text, so correctness does not depend on hash uniqueness.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    least,
    lit,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from stockcast.llm.rows import (
    ScratchDirectory,
    broadcast_heavy_hitters,
    filter_kept_rows,
    null_to_empty,
)
from stockcast.operators.skew import broadcast_if_small
from stockcast.session import compute_partitions, materialize, stage
from stockcast.sources.store import Table

# 2 ** 24 buckets of the default size hold a petabyte. Beyond that, buckets grow without splitting.
MAX_DEPTH = 24
BUCKET_BYTES = 64 << 20

# Keys with more rows than this are pre-aggregated before the shuffle by bucket.
HOT_KEY_THRESHOLD = 64

# Maximum directory depth to broadcast: about 200 MB, enough for 100 TB of distinct texts.
_BROADCAST_DEPTH = 22

_SMALLEST_BUCKET_BYTES = 64 << 10
_ENTRY_BYTES = "octet_length(text) + 64L"
_ENTRY_SCHEMA = """
    hash bigint, text string, keep_id bigint, group_size bigint, n_bytes bigint,
    text_sha256 string, chain_place int, chain_length bigint, generation string, bucket bigint"""


def exact_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents with identical text and mark the largest id in each group as kept.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Full texts are compared without normalization, and null is treated as empty. Duplicate rows
    all count toward `group_size` and get the same result. A null id is kept only if its group has
    no non-null id. Other columns are ignored. Empty input produces empty output.
    """
    spark = documents.sparkSession
    with ScratchDirectory(spark) as scratch:
        return stage(HashIndex(spark, scratch.new_path()).add(documents))


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per distinct text, chosen by `exact_duplicates`, with all its columns."""
    dedup_results = exact_duplicates(documents).withColumn(
        "digest", unhex("text_sha256")
    )
    return filter_kept_rows(documents, dedup_results)


class HashIndex:
    """Persistent index of distinct texts across batches. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        index_dir: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_of: Callable[[Column], Column] = xxhash64,
    ) -> None:
        self._spark = spark
        self._buckets = Table(spark, f"{index_dir}/buckets")
        self._pages = f"{index_dir}/pages"
        self._bucket_bytes = bucket_bytes
        self._hash_of = hash_of

    def add(self, documents: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Insert documents and return their duplicate groups, counting earlier batches too.

        The output has the same columns as `exact_duplicates`. If `batch_id` is already
        committed, the insert is skipped and only the lookup runs, so retries are idempotent.
        """
        text = null_to_empty("text")
        rows = documents.select(
            "doc_id", text.alias("text"), self._hash_of(text).alias("hash")
        )
        agg_exprs = F.expr(f"max({_ENTRY_BYTES}) n_bytes"), F.expr("count(*) n")
        key_stats = stage(rows.groupBy("hash").agg(*agg_exprs))
        if not self._buckets.has_batch(batch_id):
            self._insert(rows, key_stats, batch_id)
        return _join_index_entries(
            rows, self.entries(self._reached_by(key_stats))
        ).selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id kept", "text_sha256"
        )

    def buckets(self) -> DataFrame:
        """Return each `bucket`, its local `depth`, and the `generation` that holds its page."""
        if self._buckets.exists():
            return self._buckets.read()
        return self._spark.sql("SELECT 1L bucket, 0 depth, string(NULL) generation")

    def entries(self, buckets: DataFrame | None = None) -> DataFrame:
        """Read the index entries for `buckets` (all by default), pruning other partitions."""
        partitions = (self.buckets() if buckets is None else buckets).select(
            "generation", "bucket"
        )
        pages = self._spark.read.schema(_ENTRY_SCHEMA).parquet(self._pages)
        # Dynamic partition pruning needs a filter on the other side of the join, even a no-op one.
        return pages.join(
            broadcast_if_small(partitions).filter("bucket > 0"), partitions.columns
        )

    def _reached_by(self, key_stats: DataFrame) -> DataFrame:
        bucket_ids = (
            _assign_buckets(key_stats, self.buckets()).select("bucket").distinct()
        )
        return materialize(self.buckets().join(bucket_ids, "bucket", "left_semi"))

    def _insert(
        self, rows: DataFrame, key_stats: DataFrame, batch_id: str | None
    ) -> None:
        entries = _preaggregate_hot_keys(rows, key_stats)
        key_sizes = key_stats.drop("n")
        current_buckets = self.buckets()
        if self._buckets.exists():
            affected = self._reached_by(key_stats)
            existing_entries = self.entries(affected)
            entries = entries.union(existing_entries.select(entries.columns))
            key_sizes = key_sizes.union(
                existing_entries.select(key_sizes.columns)
            ).distinct()
            capacity = self._bucket_bytes
        else:
            # Split a small initial batch into enough buckets to use the available parallelism.
            task_bytes = (
                key_sizes.agg(F.sum("n_bytes")).first()[0] or 0
            ) // compute_partitions(self._spark)
            affected = current_buckets
            capacity = min(self._bucket_bytes, max(task_bytes, _SMALLEST_BUCKET_BYTES))

        generation = f"g{uuid.uuid4().hex}"
        split_buckets = _split_overflowing_buckets(affected, key_sizes, capacity)
        new_buckets = split_buckets.withColumn("generation", lit(generation))
        pages = _pages(_assign_buckets(entries, new_buckets))
        output_dir = f"{self._pages}/generation={generation}"
        pages.write.parquet(output_dir, partitionBy="bucket", compression="zstd")
        unaffected = current_buckets.join(
            affected.select("bucket"), "bucket", "left_anti"
        )
        self._buckets.replace(unaffected.unionByName(new_buckets), batch_id)


def _join_index_entries(rows: DataFrame, entries: DataFrame) -> DataFrame:
    """Join inserted rows to their index entries.

    The insert already compared full texts, so the hash is a sufficient join key for chains of
    length one. Colliding entries are joined on both hash and text.
    """
    result_cols = ["keep_id", "group_size", "text_sha256"]
    non_colliding = entries.filter("chain_length = 1").select("hash", *result_cols)
    hash_matches = (
        rows.drop("text").join(non_colliding, "hash").select("doc_id", *result_cols)
    )
    collisions = broadcast_if_small(entries.filter("chain_place = 2").select("hash"))
    if collisions.isEmpty():
        return hash_matches
    text_matches = rows.join(collisions, "hash", "left_semi").join(
        entries.filter("chain_length > 1"), ["hash", "text"]
    )
    return hash_matches.union(text_matches.select("doc_id", *result_cols))


def _hash_prefix(depth: int) -> Column:
    """Return the bucket id for the `hash` column at the given depth."""
    leaf_bucket = shiftrightunsigned("hash", 64 - MAX_DEPTH) + (1 << MAX_DEPTH)
    return shiftright(leaf_bucket, MAX_DEPTH - depth)


def _assign_buckets(rows: DataFrame, buckets: DataFrame) -> DataFrame:
    """Look up `bucket` and `depth` in the directory, which doubles in size with each level."""
    global_depth = buckets.agg(F.max("depth")).first()[0] or 0
    start, end = (
        f"shiftleft({expr}, {global_depth} - depth)"
        for expr in ("bucket", "bucket + 1")
    )
    directory = buckets.select("bucket", "depth").withColumn(
        "slot", F.expr(f"explode(sequence({start}, {end} - 1))")
    )
    lookup = broadcast(directory) if global_depth <= _BROADCAST_DEPTH else directory
    return rows.withColumn("slot", _hash_prefix(global_depth)).join(lookup, "slot")


def _split_overflowing_buckets(
    buckets: DataFrame, key_sizes: DataFrame, capacity: int
) -> DataFrame:
    """Split buckets until each fits within `capacity` or reaches `MAX_DEPTH`.

    A child is never larger than its parent, so one aggregation over all prefixes finds every split.
    """
    # Cap entry sizes: splitting cannot make an oversized text fit and only deepens the directory.
    capped_size = least("n_bytes", lit(max(capacity // 4, 1)))
    overflowing = materialize(
        _assign_buckets(key_sizes, buckets)
        .groupBy(_hash_prefix(MAX_DEPTH).alias("leaf"), "depth")
        .agg(F.sum(capped_size).alias("load"))
        .selectExpr("leaf", "load", f"explode(sequence(depth, {MAX_DEPTH})) depth")
        .groupBy(
            F.expr(f"shiftright(leaf, {MAX_DEPTH} - depth)").alias("bucket"), "depth"
        )
        .agg(F.sum("load").alias("load"))
        .filter(f"load > {capacity} AND depth < {MAX_DEPTH}")
    )
    children = overflowing.selectExpr(
        "explode(array(2 * bucket, 2 * bucket + 1))", "depth + 1"
    )
    all_buckets = buckets.select("bucket", "depth").union(children)
    return stage(all_buckets.join(overflowing.select("bucket"), "bucket", "left_anti"))


def _merge_duplicate_entries(entries: DataFrame, *group_cols: str) -> DataFrame:
    return entries.groupBy(*group_cols, "hash", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _pages(bucketed_entries: DataFrame) -> DataFrame:
    """Build index pages: repartition by bucket, merge duplicates and chain hash collisions."""
    chain_window = Window.partitionBy("bucket", "hash").orderBy("text")
    full_window = chain_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _merge_duplicate_entries(
        bucketed_entries.repartition("bucket"), "bucket"
    ).withColumns(
        {
            "n_bytes": F.expr(_ENTRY_BYTES),
            "text_sha256": sha2("text", 256),
            "chain_place": row_number().over(chain_window),
            "chain_length": count("*").over(full_window),
        }
    )


def _preaggregate_hot_keys(rows: DataFrame, key_stats: DataFrame) -> DataFrame:
    """Convert rows to index entries, pre-aggregating hot keys to avoid partition skew."""
    entries = rows.selectExpr("hash", "text", "bigint(doc_id) keep_id", "1L group_size")
    hot_keys = broadcast_heavy_hitters(
        key_stats.filter(col("n") > HOT_KEY_THRESHOLD), "n"
    )
    merged = _merge_duplicate_entries(entries.join(hot_keys, "hash", "left_semi"))
    return entries.join(hot_keys, "hash", "left_anti").unionByName(merged)
