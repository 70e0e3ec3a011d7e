"""Domain validation: check that an uploaded sales file contains the kind of goods its shop sells.

Each file has two embeddings, one for its column names and one for its first item names, so that
a valid schema cannot mask out-of-domain items. They are compared with the shop's item profiles
and with notes describing valid layouts (`schema`) and other business domains (`boundary`).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    sort_array,
    when,
)

from stockcast.functions.labels import ACCEPTED, REJECTED, WARNING
from stockcast.keys import SHOP_KEYS
from stockcast.operators.similarity import (
    find_candidates_by_category,
    find_nearest_neighbours,
)

TOP_MATCHES = 3
EXCERPT_LENGTH = 80

# Sentinel similarity for a file that could not be checked.
UNCHECKED_SCORE = -1.0


@dataclass(frozen=True)
class Thresholds:
    """Minimum similarities for a file to pass with a warning (`warn`) or be accepted (`accept`)."""

    warn: float = 0.40
    accept: float = 0.60


DEFAULT_THRESHOLDS = Thresholds()

# The lexical encoder scores a name about 0.7 if it appears in a profile, and under 0.2 otherwise.
LEXICAL_THRESHOLDS = Thresholds(warn=0.25, accept=0.45)


def _filter_sales_files(files: DataFrame) -> DataFrame:
    return files.filter("file_role = 'sales'").select("file_id", *SHOP_KEYS)


def _build_corpus(documents: DataFrame, *keys: str) -> DataFrame:
    excerpt = f"left(doc_text, {EXCERPT_LENGTH}) AS excerpt"
    return documents.selectExpr(*keys, excerpt, "embedding AS vector")


def _find_nearest_profiles(queries: DataFrame, profiles: DataFrame) -> DataFrame:
    return find_nearest_neighbours(
        queries,
        _build_corpus(profiles, *SHOP_KEYS, "profile_id"),
        SHOP_KEYS,
        "profile_id",
        TOP_MATCHES,
    )


def top_matches(files: DataFrame, vectors: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the item profiles most similar to each sales file's items, within the same shop."""
    item_vectors = vectors.selectExpr("file_id", "item_vector vector").dropna()
    matches = _find_nearest_profiles(
        _filter_sales_files(files).join(item_vectors, "file_id"), profiles
    )
    return matches.select(
        "file_id", "match_rank", "profile_id", "similarity", "excerpt"
    )


def score_files(
    files: DataFrame, vectors: DataFrame, profiles: DataFrame, notes: DataFrame
) -> DataFrame:
    """Return one row per sales file with the threshold-independent scores used to classify it.

    is_checked    false if a vector is missing or there is nothing to compare with
    item_sim      the items' highest similarity to a profile
    schema_sim    the columns' highest similarity to a profile or schema note
    foreign_sim   the items' similarity to a boundary note if it exceeds all others, else null
    foreign_note  an excerpt of the boundary note most similar to the items
    top_matches   the profiles most similar to the items
    """
    sales_files = _filter_sales_files(files)
    embedded_files = sales_files.join(vectors.dropna(), "file_id")
    queries = embedded_files.unpivot(sales_files.columns, None, "part", "vector")
    note_pairs = find_candidates_by_category(
        queries, _build_corpus(notes, "note_id", "category"), "note_id"
    )
    pairs = (
        _find_nearest_profiles(queries, profiles)
        .withColumn("category", lit("profile"))
        .unionByName(note_pairs, allowMissingColumns=True)
        .unionByName(sales_files, allowMissingColumns=True)
    )

    def max_similarity(part: str, *categories: str) -> Column:
        is_candidate = (col("part") == part) & col("category").isin(*categories)
        return F.max(when(is_candidate, col("similarity")))

    is_checked = count("similarity") > 0
    default_score = when(is_checked, 0.0).otherwise(UNCHECKED_SCORE)
    out_of_domain_sim = max_similarity("item_vector", "boundary")
    in_domain_sim = max_similarity("item_vector", "profile", "schema")
    matches = expr(
        "collect_list(struct(match_rank, profile_id, similarity, excerpt))"
        " FILTER (WHERE part = 'item_vector' AND category = 'profile')"
    )
    boundary_excerpt = expr(
        "max_by(excerpt, struct(similarity, -note_id))"
        " FILTER (WHERE part = 'item_vector' AND category = 'boundary')"
    )
    return pairs.groupBy("file_id").agg(
        is_checked.alias("is_checked"),
        coalesce(max_similarity("item_vector", "profile"), default_score).alias(
            "item_sim"
        ),
        coalesce(
            max_similarity("column_vector", "profile", "schema"), default_score
        ).alias("schema_sim"),
        when(
            in_domain_sim.isNull() | (out_of_domain_sim > in_domain_sim),
            out_of_domain_sim,
        ).alias("foreign_sim"),
        boundary_excerpt.alias("foreign_note"),
        sort_array(matches).alias("top_matches"),
    )


def average_scores(files: DataFrame, scored_names: DataFrame) -> DataFrame:
    """Score each sales file by averaging the scores of its item names, weighted by `n_rows`.

    `item_sim` is the mean over the rows. A file is out of domain only if most of its rows are, and
    `foreign_sim` is then the mean over those. Names that could not be checked are excluded.
    """
    out_of_domain_count = "sum(n_rows) FILTER (WHERE foreign_sim IS NOT NULL)"
    out_of_domain_mean = f"sum(foreign_sim * n_rows) / {out_of_domain_count}"
    mean_if_majority = (
        f"if(2 * {out_of_domain_count} > sum(n_rows), {out_of_domain_mean}, NULL)"
    )
    means = (
        scored_names.filter("is_checked")
        .groupBy("file_id")
        .agg(
            expr("round(sum(item_sim * n_rows) / sum(n_rows), 4) item_sim"),
            expr(f"round({mean_if_majority}, 4) foreign_sim"),
        )
    )
    return (
        _filter_sales_files(files)
        .join(means, "file_id", "left")
        .withColumns({"is_checked": isnotnull("item_sim"), "schema_sim": lit(None)})
        .fillna(UNCHECKED_SCORE, ["item_sim"])
    )


def _boundary_hit(warn_threshold: float | Column) -> Column:
    return coalesce(col("foreign_sim") >= warn_threshold, lit(False))


def _status(warn_threshold: float | Column, accept_threshold: float | Column) -> Column:
    min_similarity = least("item_sim", "schema_sim")
    return (
        when(~col("is_checked"), WARNING)
        .when(_boundary_hit(warn_threshold), REJECTED)
        .when(min_similarity >= accept_threshold, ACCEPTED)
        .when(min_similarity >= warn_threshold, WARNING)
        .otherwise(REJECTED)
    )


def classify_files(
    scores: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add `boundary_hit` and `status`. A file that could not be checked gets a warning."""
    return scores.withColumns(
        {
            "boundary_hit": _boundary_hit(thresholds.warn),
            "status": _status(thresholds.warn, thresholds.accept),
        }
    )


def sweep_thresholds(
    scores: DataFrame, threshold_pairs: Sequence[Thresholds]
) -> DataFrame:
    """Return one row per threshold pair, counting the files that would get each status."""
    structs_sql = ", ".join(
        f"struct({pair.warn}D warn, {pair.accept}D accept)" for pair in threshold_pairs
    )
    exploded_thresholds = expr(f"inline(array({structs_sql}))")
    warn, accept = col("warn"), col("accept")
    decisions = scores.select("*", exploded_thresholds).select(
        warn,
        accept,
        _status(warn, accept).alias("status"),
        _boundary_hit(warn).alias("hit"),
    )
    # A placeholder row keeps each threshold pair in the result even when there are no files.
    placeholders = scores.sparkSession.range(1, numPartitions=1).select(
        exploded_thresholds
    )
    statuses = (ACCEPTED, WARNING, REJECTED)
    return (
        decisions.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(
            warn.cast("decimal(3,2)").alias("warn_threshold"),
            accept.cast("decimal(3,2)").alias("accept_threshold"),
        )
        .agg(
            *[
                count_if(col("status") == status).alias(f"n_{status}")
                for status in statuses
            ],
            count_if("hit").alias("n_boundary_hits"),
        )
    )
