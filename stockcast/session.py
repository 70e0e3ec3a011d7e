"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

INPUT_BYTES_PER_TASK = 128 << 20

# Sales compress to a few bytes per row, so one task can only sort this much on-disk data.
SORTED_BYTES_PER_TASK = 8 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting join partitions skewed by a high-volume shop is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Till rows compress to a few bytes each, so even small files should be split across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # A run compiles several hundred generated classes, many of which are reused.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended configuration, overridden by `settings`."""
    builder = SparkSession.builder.appName("stockcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Copy `spark`'s config to a new session, isolating `settings` from concurrent jobs."""
    new_session = spark.newSession()
    initial_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if initial_conf.get(key) != value:
            new_session.conf.set(key, str(value))
    return new_session


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the source files of `rows`, using Spark's existing file listing."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sources = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        source.relation().sizeInBytes()
        for source in sources
        if _is_file_relation(source)
    )


def _is_file_relation(leaf: Any) -> bool:
    is_relation = leaf.nodeName() == "LogicalRelation"
    return (
        is_relation and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def compute_partitions(spark: SparkSession, rows: DataFrame | None = None) -> int:
    """Return a partition count for work that adaptive execution cannot size by shuffle bytes.

    Uses `spark.sql.shuffle.partitions` if explicitly set. Otherwise the count scales with the
    size of the source files of `rows`, with at least one partition per core.
    """
    if configured_partitions := spark.conf.get("spark.sql.shuffle.partitions", None):
        return int(configured_partitions)
    estimated_partitions = (
        0 if rows is None else input_bytes(rows) // INPUT_BYTES_PER_TASK
    )
    return max(estimated_partitions, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    It may only be left unset in local mode, where a temporary folder is used instead.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="stockcast-")
    if checkpoint_dir is None or not urlparse(checkpoint_dir).path.startswith(
        urlparse(folder).path
    ):
        context.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/stockcast/{purpose}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a reliable checkpoint, which survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet.

    Prefer this to `materialize` for large results that benefit from column pruning or
    predicate pushdown.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "staged")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(wrap_target(action)) for action in actions]
        return [future.result() for future in futures]
