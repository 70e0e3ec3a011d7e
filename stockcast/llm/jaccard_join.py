"""Exact Jaccard self-join on word shingles, reduced to connected components and link counts.

1. Deduplicate identical texts. Prune texts that have too many unshared shingles to reach the
   similarity threshold, which typically removes most of the corpus.
2. Sort each remaining set by ascending shingle frequency for prefix filtering: any two similar
   sets must share a shingle in their prefixes.
3. Assign each set to a home neighbourhood, that of the first set it shares a prefix shingle
   with, and probe the earlier neighbourhoods that pass the length and positional filters. Any
   two similar sets co-occur in exactly one neighbourhood that is the home of one of them.
4. Split neighbourhoods into tiles of bounded size and search them with `SkippingIndex`. A tile
   returns one row per set rather than per pair. In a cluster of near duplicates, sets that are
   provably all similar to each other are only counted; the cost for the rest is pairwise.

Shingles are compared by 64-bit hashes; nothing else is approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)

from stockcast.llm.components import connected_components
from stockcast.llm.neighbourhoods import find_links
from stockcast.llm.rows import (
    ScratchDirectory,
    broadcast_heavy_hitters,
    filter_kept_rows,
    text_digest,
)
from stockcast.llm.shingles import count_shared_shingles, with_shingles
from stockcast.operators.skew import prepare_skew_lookup, broadcast_if_small
from stockcast.session import stage


def jaccard_components(
    documents: DataFrame,
    percent: int = 80,
    width: int = 5,
    chunk_shingles: int = 250_000,
) -> DataFrame:
    """Link documents whose `width`-word shingle sets have Jaccard similarity >= `percent` %.

    Returns one row per input row: `doc_id`; `n_shingles`; `component_id`, the smallest id in its
    connected component; `n_links`, the number of other rows it is linked to; the text `digest`;
    and `kept`, true for the component's representative. Each task holds two chunks of sets, each
    with about `chunk_shingles` shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Texts are not truncated. A text with
    fewer than `width` words is a single shingle, and a null or blank text has no links. Duplicate
    rows are linked like any other identical texts. Null ids sort last, and ties on id are broken
    by digest. Other columns are ignored. Empty input produces empty output.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    texts = documents.select("doc_id", "text", text_digest("text").alias("digest"))
    with ScratchDirectory(documents.sparkSession) as scratch:
        rows = scratch.stage(
            texts.selectExpr("doc_id", "digest", "octet_length(text) n_bytes")
        )
        n_bytes, has_unique_int_ids = rows.selectExpr(
            "coalesce(sum(n_bytes), 0)",
            "count(DISTINCT try_cast(doc_id AS bigint)) = count(*)",
        ).first()
        duplicates = scratch.stage(
            rows.groupBy("digest")
            .agg(
                F.min("doc_id").alias("first_id"),
                count("*").alias("copies"),
                F.sum("n_bytes").alias("load"),
            )
            .filter("copies > 1")
        )
        # Deduplicate only heavy hitters here. Other duplicates are merged later as identical sets.
        deduped = texts.join(
            broadcast_heavy_hitters(duplicates, "load"), "digest", "left"
        ).filter("copies IS NULL OR doc_id <=> first_id")
        doc_key = (
            col("doc_id").cast("bigint") if has_unique_int_ids else xxhash64("digest")
        )
        counts = scratch.stage(
            count_shared_shingles(deduped.withColumn("owner", doc_key), width, n_bytes)
        )
        candidates = counts.filter(
            f"n_shingles > 0 AND 100 * n_shared >= {percent} * n_shingles"
        )
        candidate_texts = deduped.join(
            broadcast_if_small(candidates.select("digest")), "digest", "left_semi"
        )

        members, sets = _deduplicate_shingle_sets(
            with_shingles(candidate_texts, width), rows, scratch
        )
        sorted_sets = scratch.stage(_sort_shingles_by_frequency(sets))
        links = scratch.stage(find_links(sorted_sets, percent, chunk_shingles, scratch))
        components = _assign_text_components(members, links, scratch)
        # Keep the final join standalone, or Spark will not split partitions skewed by duplicates.
        text_stats = counts.join(duplicates, "digest", "left").join(
            components, "digest", "left"
        )
        return stage(
            rows.join(prepare_skew_lookup(text_stats), "digest").selectExpr(
                "doc_id",
                "n_shingles",
                "if(n_shingles = 0, doc_id, coalesce(head.doc_id, first_id, doc_id)) component_id",
                "if(n_shingles = 0, 0, coalesce(n_links, copies - 1, 0)) n_links",
                "digest",
                "doc_id <=> component_id AND digest = coalesce(head.digest, digest) kept",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each component from `jaccard_components`.

    All columns are preserved. Documents without words have no links, so they are kept.
    """
    return filter_kept_rows(documents, jaccard_components(documents, percent, width))


def _deduplicate_shingle_sets(
    shingled: DataFrame, rows: DataFrame, scratch: ScratchDirectory
) -> tuple[DataFrame, DataFrame]:
    """Return the `set_id` of each row with a shingle set, and the distinct sets with row counts."""
    with_ids = scratch.stage(
        shingled.withColumn("set_id", monotonically_increasing_id())
    )
    set_ids = prepare_skew_lookup(
        with_ids.groupBy("set_key").agg(F.min("set_id").alias("set_id"))
    )
    digest_to_set = (
        with_ids.select("digest", "set_key").distinct().join(set_ids, "set_key")
    )
    members = scratch.stage(
        rows.join(digest_to_set, "digest").select("doc_id", "digest", "set_id")
    )
    row_counts = broadcast_if_small(
        members.groupBy("set_id").agg(count("*").alias("n_rows"))
    )
    sets = with_ids.join(row_counts, "set_id")
    return members, sets.selectExpr(
        "set_id", "n_rows", "bigint(size(shingles)) size", "shingles"
    )


def _sort_shingles_by_frequency(sets: DataFrame) -> DataFrame:
    """Sort each set's shingles by ascending frequency, dropping those found in only one set."""
    exploded = sets.selectExpr("set_id", "n_rows", "size", "explode(shingles) shingle")
    shared_counts = prepare_skew_lookup(
        exploded.groupBy("shingle").count().filter("count > 1")
    )
    sorted_shingles = sort_array(collect_list(struct("count", "shingle")))
    return (
        exploded.join(shared_counts, "shingle")
        .repartition("set_id")
        .groupBy("set_id", "n_rows", "size")
        .agg(sorted_shingles["shingle"].alias("shingles"))
    )


def _assign_text_components(
    members: DataFrame, links: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Return `n_links` and the component representative (`head`) for each `digest` in `members`."""
    components = connected_components(links.select("set_id", "root")).toDF(
        "set_id", "component"
    )
    first_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
    sets = scratch.stage(
        members.groupBy("set_id")
        .agg(first_row.alias("first"), count("*").alias("n_rows"))
        .join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_others")),
            "set_id",
            "left",
        )
        .join(components, "set_id", "left")
        .withColumn("component", coalesce("component", "set_id"))
    )
    representatives = prepare_skew_lookup(
        sets.groupBy("component").agg(F.min("first").alias("head"))
    )
    return (
        members.select("digest", "set_id")
        .distinct()
        .join(sets.join(representatives, "component"), "set_id")
        .selectExpr("digest", "head", "n_rows - 1 + coalesce(n_others, 0) n_links")
    )
