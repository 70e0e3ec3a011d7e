"""Group candidate similar sets into blocks and link them without materializing all pairs.

`sets` has `set_id`, `size`, `n_rows` (the number of rows with that set) and `shingles` (only
those shared with other sets, rarest first). Links are returned as rows of `set_id`, a `root` that
it is connected to, and `n_links`, the number of similar rows found in that tile or dense core.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from stockcast.llm.rows import ScratchDirectory
from stockcast.llm.skipping_index import SkippingIndex
from stockcast.operators.skew import prepare_skew_lookup, broadcast_if_small

# A fixed overhead of 100 shingles per set bounds the number of small sets in a chunk.
_LOAD_ESTIMATE_SQL = "sum(n_listed + 100)"
_LINK_SCHEMA = "set_id bigint, root bigint, n_links bigint"


def find_links(
    sets: DataFrame, percent: int, chunk_shingles: int, scratch: ScratchDirectory
) -> DataFrame:
    """Return the links between all sets with a Jaccard similarity of at least `percent` %."""
    assignments = scratch.stage(_assign_candidate_blocks(sets, percent))
    oversized_blocks = assignments.groupBy("place").agg(
        expr(f"{_LOAD_ESTIMATE_SQL} load"), expr("count(*) n_sets")
    )
    oversized_blocks = scratch.stage(
        oversized_blocks.filter(col("load") > chunk_shingles)
    )
    if oversized_blocks.isEmpty():
        return _search_tiles(
            sets, assignments.selectExpr("*", "false in_core"), percent, chunk_shingles
        )
    cores = scratch.stage(
        _find_dense_cores(
            sets, assignments.join(oversized_blocks, "place"), percent, scratch
        )
    )
    core_flags = cores.selectExpr("place", "set_id", "true in_core")
    assignments = assignments.join(core_flags, ["place", "set_id"], "left").fillna(
        False, ["in_core"]
    )
    return _search_tiles(sets, assignments, percent, chunk_shingles).union(
        _count_core_links(cores)
    )


def _assign_candidate_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Assign each set to its candidate blocks (`place`); `at_home` flags its primary block."""
    prefix_length = f"greatest(size(shingles) - ({percent} * size + 99) div 100 + 1, 0)"
    prefixes = sets.selectExpr(
        "set_id",
        "size",
        "bigint(size(shingles)) n_listed",
        f"posexplode(slice(shingles, 1, int({prefix_length}))) AS (position, shingle)",
    ).selectExpr(
        "set_id",
        "size",
        "n_listed",
        "shingle",
        # Positional filter: the maximum size of a match if this is the first shared shingle.
        f"(n_listed - position) * {100 + percent} div {percent} - size reach",
    )
    posting_stats = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("head"), count("*").alias("n")
    )
    primary_blocks = broadcast_if_small(
        prefixes.join(prepare_skew_lookup(posting_stats.filter("n > 1")), "shingle")
        .groupBy("set_id", "n_listed")
        .agg(F.min("head").alias("home"))
    )
    assigned_prefixes = prefixes.join(primary_blocks.drop("n_listed"), "set_id")
    block_bounds = assigned_prefixes.groupBy("shingle", col("home").alias("place")).agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    secondary_blocks = (
        assigned_prefixes.join(block_bounds, "shingle")
        .filter("place < home AND size <= most_reach AND least_size <= reach")
        .selectExpr("set_id", "n_listed", "place", "false at_home")
        .distinct()
    )
    return secondary_blocks.union(
        primary_blocks.selectExpr("set_id", "n_listed", "home", "true")
    )


def _find_dense_cores(
    sets: DataFrame, assignments: DataFrame, percent: int, scratch: ScratchDirectory
) -> DataFrame:
    """Find the sets close enough to their oversized block's consensus to be pairwise similar.

    The consensus is the shingles present in a majority of the block's sets. The overlap of two
    sets is at least the sum of their overlaps with the consensus, minus the consensus size.
    """
    assigned_sets = sets.join(broadcast_if_small(assignments), "set_id")
    exploded = assigned_sets.withColumn("shingle", explode("shingles"))
    shingle_counts = exploded.groupBy("place", "n_sets", "shingle").count()
    consensus = scratch.stage(
        shingle_counts.filter("2 * count > n_sets").select("place", "shingle")
    )
    return (
        exploded.join(consensus, ["place", "shingle"])
        .groupBy("place", "set_id", "at_home", "size", "n_rows")
        .agg(count("*").alias("held"))
        .join(prepare_skew_lookup(consensus.groupBy("place").count()), "place")
        .filter(f"{100 + percent} * (2 * held - count) >= {2 * percent} * size")
    )


def _count_core_links(cores: DataFrame) -> DataFrame:
    """Count the links within each core. Pairs of non-primary sets belong to another block."""
    totals = cores.groupBy("place").agg(
        expr("min(set_id) FILTER (WHERE at_home) root"),
        expr("sum(n_rows) FILTER (WHERE at_home) home_rows"),
        expr("sum(n_rows) all_rows"),
    )
    return (
        cores.join(prepare_skew_lookup(totals), "place")
        .selectExpr(
            "set_id", "root", "if(at_home, all_rows - n_rows, home_rows) n_links"
        )
        .filter("n_links > 0")
    )


def _search_tiles(
    sets: DataFrame, assignments: DataFrame, percent: int, chunk_shingles: int
) -> DataFrame:
    """Split each block into chunks and search every chunk pair (tile) except core-core pairs."""

    def build_chunk_count_sql(condition: str) -> str:
        load, n_sets = (
            f"{aggregate} FILTER (WHERE {condition})"
            for aggregate in (_LOAD_ESTIMATE_SQL, "count(*)")
        )
        return f"least(ceil({load} / {chunk_shingles}), {n_sets})"

    chunk_counts = assignments.groupBy("place").agg(
        expr(f"{build_chunk_count_sql('NOT in_core')} n_outer"),
        expr(f"{build_chunk_count_sql('in_core')} n_core"),
    )
    chunked = assignments.join(
        prepare_skew_lookup(chunk_counts.filter("n_outer > 0")), "place"
    ).selectExpr(
        "set_id",
        "place",
        "at_home",
        "pmod(xxhash64(set_id), if(in_core, n_core, n_outer)) + if(in_core, n_outer, 0) chunk",
        "n_outer + if(in_core, 0, n_core) n_partners",
    )
    return (
        sets.join(broadcast_if_small(chunked), "set_id")
        .withColumn("partner", expr("explode(sequence(0, n_partners - 1))"))
        .selectExpr("*", "least(chunk, partner) low", "greatest(chunk, partner) high")
        .groupBy("place", "low", "high")
        .applyInArrow(lambda tile: _search_tile(tile, percent), _LINK_SCHEMA)
    )


def _search_tile(tile: pa.Table, percent: int) -> pa.Table:
    ids, sizes, n_rows, is_primary, chunk = (
        tile[name].to_numpy()
        for name in ("set_id", "size", "n_rows", "at_home", "chunk")
    )
    offsets = np.concatenate(
        [[0], np.cumsum(pc.list_value_length(tile["shingles"]).to_numpy())]
    )
    index = SkippingIndex(
        pc.list_flatten(tile["shingles"]).to_numpy(), offsets, sizes, percent
    )
    # Count each pair once, from its lower rank. Cross-chunk tiles leave same-chunk pairs to others.
    rank = np.arange(len(ids)) if tile["low"][0] == tile["high"][0] else chunk
    roots = np.arange(len(ids))
    n_links = np.zeros(len(ids), np.int64)
    for probe, similar in index.answers(rank < rank.max()):
        linked = similar[
            (rank[similar] > rank[probe]) & (is_primary[similar] | is_primary[probe])
        ]
        n_links[probe] += n_rows[linked].sum()
        n_links[linked] += n_rows[probe]
        if (roots[linked] != roots[probe]).any():
            roots_to_merge = np.append(roots[linked], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[
                ids[roots_to_merge].argmin()
            ]
    return pa.table({"set_id": ids, "root": ids[roots], "n_links": n_links}).filter(
        n_links > 0
    )
