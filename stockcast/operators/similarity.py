"""Exact nearest neighbour search by cosine similarity.

Each row in *queries* is matched against the rows in *corpus*. Both have an array column
`vector`, which need not be normalized. Similarities are computed in double precision and
rounded to four decimals before ranking. Pairwise scores are computed by matrix multiplication
within each task; only the top matches per query are emitted as rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    desc_nulls_last,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from stockcast.operators.skew import broadcast_if_small, limit_per_group

DECIMALS = 4

# Rows per side of a tile. The score matrix for a full tile takes 32 MB.
TILE_ROWS = 2048


def to_normalized_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of vectors of equal dimension to a matrix with L2-normalized rows."""
    vectors = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores in each row, in no particular order."""
    k = min(k, scores.shape[1])
    return np.argpartition(scores, -k, axis=1)[:, -k:]


def _top_matches(
    queries: pa.Table, corpus: pa.Table, corpus_id_col: str, k: int
) -> dict:
    """Return each query's top `k` matches as a dict of columns. Ties go to the lower corpus ID."""
    corpus = corpus.sort_by(corpus_id_col)
    similarities = (
        to_normalized_matrix(queries["vector"])
        @ to_normalized_matrix(corpus["vector"]).T
    )
    scores = np.rint(similarities * 10**DECIMALS)
    top_indices = top_k_indices(scores - np.arange(len(corpus)) / len(corpus), k)
    query_indices = np.repeat(np.arange(len(queries)), top_indices.shape[1])
    corpus_indices = top_indices.ravel()
    columns = {"similarity": scores[query_indices, corpus_indices] / 10**DECIMALS + 0.0}
    for table, indices in ((corpus, corpus_indices), (queries, query_indices)):
        matched = table.drop_columns("vector").take(indices)
        columns.update(zip(matched.column_names, matched.columns))
    return columns


def _pair_schema(queries: DataFrame, corpus: DataFrame) -> StructType:
    types = {
        column.name: column.dataType for column in (*queries.schema, *corpus.schema)
    }
    del types["vector"]
    fields = [StructField(name, data_type) for name, data_type in types.items()]
    return StructType(fields).add("similarity", DoubleType())


def _split_into_tiles(
    queries: DataFrame,
    corpus: DataFrame,
    keys: Sequence[str],
    corpus_id_col: str,
    tile_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Hash large groups into blocks and replicate rows to cover every query-corpus block pair."""
    tagged_keys = queries.selectExpr(*keys, "true is_probe").union(
        corpus.selectExpr(*keys, "false")
    )
    large_groups = (
        tagged_keys.groupBy(*keys)
        .agg(
            expr(f"greatest(ceil(count_if(is_probe) / {tile_rows}), 1) _probe_blocks"),
            expr(
                f"greatest(ceil(count_if(NOT is_probe) / {tile_rows}), 1) _corpus_blocks"
            ),
        )
        .where("_probe_blocks > 1 OR _corpus_blocks > 1")
    )
    if large_groups.isEmpty():
        single_tile_cols = {"_probe_block": lit(0), "_corpus_block": lit(0)}
        return queries.withColumns(single_tile_cols), corpus.withColumns(
            single_tile_cols
        )
    large_groups = broadcast_if_small(large_groups)

    def assign_tiles(
        rows: DataFrame, id_cols: Sequence[str], side: str, other_side: str
    ) -> DataFrame:
        block_id = pmod(xxhash64(*id_cols), expr(f"nvl(_{side}_blocks, 1)"))
        return rows.join(large_groups, list(keys), "left").select(
            *rows.columns,
            block_id.alias(f"_{side}_block"),
            expr(
                f"explode(sequence(0L, nvl(_{other_side}_blocks, 1) - 1)) _{other_side}_block"
            ),
        )

    return (
        assign_tiles(queries, queries.drop("vector").columns, "probe", "corpus"),
        assign_tiles(corpus, [corpus_id_col], "corpus", "probe"),
    )


def find_candidate_matches(
    queries: DataFrame,
    corpus: DataFrame,
    keys: Sequence[str],
    corpus_id_col: str,
    k: int,
    keep_unmatched: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top `k` matches per tile, a superset of its overall top `k`.

    Matches share the same `keys` and hold both rows' non-vector columns plus `similarity`. Groups
    are split into tiles of about `tile_rows` per side, and a task holds only one tile at a time.
    """
    schema = _pair_schema(queries, corpus)
    arrow_schema = to_arrow_schema(schema)

    def match_tile(tile_queries: pa.Table, tile_corpus: pa.Table) -> pa.Table:
        if len(tile_queries) and len(tile_corpus):
            return pa.table(
                _top_matches(tile_queries, tile_corpus, corpus_id_col, k), arrow_schema
            )
        if len(tile_queries) and keep_unmatched:
            columns = {name: pa.nulls(len(tile_queries)) for name in arrow_schema.names}
            columns.update(zip(tile_queries.column_names, tile_queries.columns))
            return pa.table(columns, arrow_schema)
        return arrow_schema.empty_table()

    tile_keys = [*keys, "_probe_block", "_corpus_block"]
    left, right = _split_into_tiles(queries, corpus, keys, corpus_id_col, tile_rows)
    # Re-alias the columns to avoid ambiguous references when both sides share a source DataFrame.
    right = right.toDF(*right.columns)
    return (
        left.groupBy(tile_keys)
        .cogroup(right.groupBy(tile_keys))
        .applyInArrow(match_tile, schema)
    )


def rank_matches(
    candidates: DataFrame, query_keys: Sequence[str], corpus_id_col: str, k: int
) -> DataFrame:
    """Keep each query's top `k` matches and add their `match_rank`."""
    return limit_per_group(
        candidates,
        query_keys,
        [desc_nulls_last("similarity"), corpus_id_col],
        k,
        "match_rank",
    )


def find_nearest_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    keys: Sequence[str],
    corpus_id_col: str,
    k: int,
    keep_unmatched: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's `k` most similar corpus rows among those with the same `keys`.

    A query is identified by its non-vector columns. With `keep_unmatched`, a query whose group
    has no corpus rows is returned as a single row with null match columns.
    """
    candidates = find_candidate_matches(
        queries, corpus, keys, corpus_id_col, k, keep_unmatched, tile_rows
    )
    ranked = rank_matches(candidates, queries.drop("vector").columns, corpus_id_col, k)
    return ranked.where("similarity IS NOT NULL OR match_rank = 1")


def find_candidates_by_category(
    queries: DataFrame,
    corpus: DataFrame,
    corpus_id_col: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return candidates that include each query's best match per `category` of a shared corpus.

    A corpus that fits in one tile is captured in the task closure to avoid shuffling the
    queries. A larger corpus falls back to tiled matching.
    """
    corpus_head = corpus.limit(tile_rows + 1).toArrow()
    if len(corpus_head) > tile_rows:
        categories = corpus.select(collect_set("category")).scalar()
        category_queries = queries.withColumn("category", categories)
        category_queries = category_queries.withColumn("category", explode("category"))
        return find_candidate_matches(
            category_queries,
            corpus,
            ["category"],
            corpus_id_col,
            1,
            tile_rows=tile_rows,
        )

    schema = _pair_schema(queries, corpus)
    arrow_schema = to_arrow_schema(schema)
    labels = corpus_head["category"].to_numpy()
    category_tables = [
        corpus_head.filter(labels == category) for category in np.unique(labels)
    ]

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for category_table in category_tables:
                columns = _top_matches(
                    pa.table(batch), category_table, corpus_id_col, 1
                )
                yield from pa.table(columns, arrow_schema).to_batches()

    return queries.mapInArrow(match_batches, schema)
