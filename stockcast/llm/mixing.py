"""Mix sources to target weights by weighted sampling without replacement.

Each source's target is first filled with full epochs. The remainder is sampled as in Efraimidis
and Spirakis, "Weighted Random Sampling with a Reservoir" (2006): each document gets an
exponential key divided by its quality, and documents are selected in key order until their
cumulative size reaches the remainder.

The sample reduces to an epoch count and a key threshold per source, so applying it does not
shuffle the texts. Keys are derived from row hashes, so reruns are deterministic.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)

from stockcast.llm.rows import hash_to_uniform
from stockcast.llm.running_totals import with_exclusive_running_totals
from stockcast.operators.skew import broadcast_if_small
from stockcast.session import stage

WORD_COUNT = r"regexp_count(text, r'[^\x20\x09-\x0D]+')"

# Prose scores about 0.9; text that is one third digits and symbols scores about 0.2.
PROSE_QUALITY = (
    r"pow(1 - try_divide(regexp_count(text, r'[^\p{L}\p{M}\s]'), length(text)), 4)"
)

_MIN_QUALITY = 1e-12


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to sources in code point order, nulls last. `share` is the fraction of the
    corpus size to allocate across sources by weight. Each target is capped at `max_epochs` times
    its source's size, and the excess is redistributed to the other sources by weight. `size` and
    `quality` are SQL expressions over the document columns.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    size: str = WORD_COUNT
    quality: str = PROSE_QUALITY
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.weights or self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "a recipe needs weights, a share of 0 or more and at least one epoch"
            )


def build_mix_plan(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns `doc_id`, `size`, `source_size`, `target`, `taken`, `source` and `copies` per input row.

    Documents are never split, so a source misses its target by at most half a document. A null
    text has size 0, and null is treated as its own source. Rows with null, NaN or non-positive
    quality are sampled last. Rows with equal sampling keys, such as those with the same id and
    text, are sampled together as one document. Ids may be null. Other columns are ignored. Empty
    input produces empty output.
    """
    doc_stats = _compute_sizes_and_keys(documents, config)
    thresholds = _compute_sampling_thresholds(doc_stats, config)
    copies = _copy_count(doc_stats["key"], thresholds)
    return doc_stats.join(
        thresholds, doc_stats["source"].eqNullSafe(thresholds["name"])
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix described by `build_mix_plan`: one row per copy, with a 1-based `epoch`.

    All columns are preserved, except that an existing `epoch` column is overwritten.
    """
    thresholds = _compute_sampling_thresholds(
        _compute_sizes_and_keys(documents, config), config
    )
    keyed = documents.select(
        struct("*").alias("row"), "source", _sampling_key(config).alias("key")
    )
    return (
        keyed.join(thresholds, keyed["source"].eqNullSafe(thresholds["name"]))
        .select(
            "row",
            explode(sequence(lit(0), _copy_count(keyed["key"], thresholds))).alias(
                "epoch"
            ),
        )
        .filter("epoch > 0")
        .select(col("row").withField("epoch", col("epoch")).alias("row"))
        .select("row.*")
    )


def _sampling_key(config: MixConfig) -> Column:
    quality = greatest(expr(f"nanvl(double({config.quality}), 0D)"), lit(_MIN_QUALITY))
    return -log(hash_to_uniform(lit(config.seed), "doc_id", "text")) / quality


def _copy_count(key: Column, thresholds: DataFrame) -> Column:
    return thresholds["epochs"] + when(key <= thresholds["last_key"], 1).otherwise(0)


def _compute_sizes_and_keys(documents: DataFrame, config: MixConfig) -> DataFrame:
    size = expr(f"greatest(bigint({config.size}), 0)")
    key = _sampling_key(config)
    return stage(
        documents.select("doc_id", "source", size.alias("size"), key.alias("key"))
    )


def _compute_sampling_thresholds(doc_stats: DataFrame, config: MixConfig) -> DataFrame:
    """Return `source_size`, `target`, full `epochs` and the `last_key` cutoff per source `name`."""
    sources = doc_stats.groupBy(col("source").alias("name")).agg(
        F.sum("size").alias("source_size")
    )
    targets = broadcast_if_small(
        _allocate_targets(_assign_source_weights(sources, config.weights), config)
    )
    key_sizes = doc_stats.groupBy("source", "key").agg(F.sum("size").alias("size"))
    cutoff_keys = (
        with_exclusive_running_totals(
            key_sizes, ["source"], ["key"], {"size_before": "size"}
        )
        .join(targets, expr("source <=> name"))
        .filter("size_before + size / 2 < target - epochs * source_size")
        .groupBy("source")
        .agg(F.max("key").alias("last_key"))
    )
    return broadcast_if_small(
        targets.join(cutoff_keys, expr("source <=> name"), "left").drop("source")
    )


def _assign_source_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("name").eqNullSafe(name), float(w)) for name, w in weights.items()
        ]
        return sources.withColumn("weight", greatest(*cases, lit(0.0)))
    ranked = with_exclusive_running_totals(
        sources.withColumn("one", lit(1)), [], [asc_nulls_last("name")], {"rank": "one"}
    )
    weight_array = lit([max(float(weight), 0.0) for weight in weights])
    return ranked.withColumn(
        "weight", get(weight_array, (col("rank") % len(weights)).cast("int"))
    )


def _allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute `target` and `epochs` by water-filling: `target = min(level * weight, cap)`.

    With sources in descending order of cap / weight, each gives a candidate level assuming all
    preceding sources are capped. The highest candidate is the level reached by redistributing
    the excess until no target exceeds its cap.
    """
    cap = expr(f"if(weight > 0, {config.max_epochs} * source_size, 0)")
    with_caps = stage(sources.withColumn("cap", cap))
    total_size, total_cap = with_caps.agg(F.sum("source_size"), F.sum("cap")).first()
    order_by = [desc(col("cap") / col("weight")), "name"]
    sum_cols = {"caps_before": "cap", "weights_before": "weight"}
    excess = config.share * (total_size or 0) - (total_cap or 0)
    level = (
        with_exclusive_running_totals(
            with_caps.filter("weight > 0"), [], order_by, sum_cols
        )
        .agg(
            F.max(
                (expr("caps_before + cap") + excess) / expr("weights_before + weight")
            )
        )
        .first()[0]
    )
    target = least(col("weight") * (level or 0.0), col("cap").cast("double"))
    epochs = coalesce(floor(try_divide(target, col("source_size"))), lit(0))
    return with_caps.select(
        "name", "source_size", target.alias("target"), epochs.alias("epochs")
    )
