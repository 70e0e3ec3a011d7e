"""Approximate nearest neighbour search for large query sets against a large corpus.

Uses an inverted file (IVF) index. k-means partitions the corpus into about sqrt(n) cells, and
each query is compared exhaustively with the vectors in the cells with the nearest centroids.
Returned similarities are exact, but neighbours in other cells can be missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, struct, xxhash64

from stockcast.operators.similarity import (
    top_k_indices,
    find_candidate_matches,
    rank_matches,
    to_normalized_matrix,
)
from stockcast.operators.skew import prepare_skew_lookup, limit_per_group
from stockcast.session import stage

# Caps the size of the centroid broadcast: 50 MB at 384 dimensions.
MAX_CELLS = 16_384

# Score vectors against the centroids in batches to keep the score matrix within 64 MB.
BATCH_ROWS = 512

TRAINING_ITERATIONS = 4
CELLS_SEARCHED = 8
SEED = 7


def _fit_centroids(corpus: DataFrame, n_cells: int) -> np.ndarray:
    """Fit k-means on the full corpus and return the L2-normalised centroids."""
    k_means = KMeans(
        k=n_cells,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=TRAINING_ITERATIONS,
        seed=SEED,
        solver="block",
    )
    model = k_means.fit(corpus.select(array_to_vector("vector").alias("features")))
    centroids = np.array(model.clusterCenters())
    return centroids / np.linalg.norm(centroids, axis=1, keepdims=True)


def _nearest_cells(centroids: Broadcast, n_cells: int) -> Column:
    @arrow_udf("array<bigint>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        cell_ids = []
        for start in range(0, len(vectors), BATCH_ROWS):
            unit_vectors = to_normalized_matrix(vectors.slice(start, BATCH_ROWS))
            cell_ids.extend(
                top_k_indices(unit_vectors @ centroids.value.T, n_cells).tolist()
            )
        return pa.array(cell_ids, pa.list_(pa.int64()))

    return assign_cells("vector")


def _explode_by_cell(df: DataFrame, cell_ids: Column) -> DataFrame:
    """Explode each row into one row per assigned cell.

    Staging before the explode computes the assignments once and duplicates vectors only on read.
    """
    assigned_df = stage(df.withColumn("cell", cell_ids))
    return assigned_df.withColumn("cell", explode("cell"))


def _vector_hash() -> Column:
    """Return a 128-bit hash of the vector, used as a deduplication key."""
    return struct(
        xxhash64("vector").alias("high"), xxhash64(lit(1), "vector").alias("low")
    )


def find_approximate_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    corpus_id: str,
    k: int,
    n_probe: int = CELLS_SEARCHED,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return up to `k` neighbours per query, with `match_rank`, `corpus_id` and `similarity`.

    Duplicates add no search cost: query vectors are deduplicated, and among identical corpus
    vectors only the `k` with the lowest IDs are indexed, since ties are broken by ID. Once
    `max_cells` is reached, cells grow larger. They are still scanned in full, in tiles, which
    increases runtime without reducing recall.
    """
    n_cells = min(math.isqrt(corpus.count()), max_cells)
    if n_cells <= n_probe:
        corpus_cell = query_cells = lit([0])
    else:
        sc = corpus.sparkSession.sparkContext
        centroids = sc.broadcast(_fit_centroids(corpus, n_cells))
        corpus_cell, query_cells = (_nearest_cells(centroids, n) for n in (1, n_probe))

    queries = queries.withColumn("vector_id", _vector_hash())
    distinct_queries = queries.select("vector_id", "vector").dropDuplicates(
        ["vector_id"]
    )
    indexed_corpus = limit_per_group(
        corpus.select(corpus_id, "vector"), [_vector_hash()], [corpus_id], k
    )
    candidates = find_candidate_matches(
        _explode_by_cell(distinct_queries, query_cells),
        _explode_by_cell(indexed_corpus, corpus_cell),
        ["cell"],
        corpus_id,
        k,
    )
    matches = queries.join(
        prepare_skew_lookup(rank_matches(candidates, ["vector_id"], corpus_id, k)),
        "vector_id",
    )
    query_cols = queries.drop("vector", "vector_id").columns
    return matches.select(*query_cols, "match_rank", corpus_id, "similarity")
