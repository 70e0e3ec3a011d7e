"""Detect benchmark contamination in documents, using only DataFrame operations.

The metric is containment: the fraction of an item's word shingles found in a document. Unlike
Jaccard similarity, it is not diluted when a short item appears in a long document.

The search uses bottom-k MinHash sketches, tuned per size partition as in Zhu et al., "LSH
Ensemble" (2016):

* Items are partitioned by size, in powers of two. A partition's `k` exceeds the number of missing
  shingles allowed for its largest item, so a document containing an item must hit its sketch.
* Documents are partitioned by which item partitions they are long enough to contain. A document's
  sketch holds its smallest hashes, up to the maximum hash in those partitions' sketches. It
  therefore grows with the document, whereas a fixed-length sketch would miss short items.

Candidate pairs that share enough min-hashes are then verified against the actual shingles, so
there are no false negatives, and no false positives from hash collisions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    asc_nulls_first,
    broadcast,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    least,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stockcast.llm.rows import null_to_empty, text_digest
from stockcast.operators.skew import prepare_skew_lookup, broadcast_if_small
from stockcast.session import stage

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Shared min-hashes required for a candidate pair, so that one common phrase is not enough.
MIN_HITS = 2

# Shingles found in more items than this are question templates, sketched only as a last resort.
TEMPLATE_ITEM_THRESHOLD = 16

# Maximum number of 64-bit rows in the broadcast Bloom filter, regardless of benchmark size.
_BLOOM_FILTER_WORDS = 1 << 21


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Find distinct texts that contain at least `percent` % of an item's `width`-word shingles.

    Returns the text's `digest`, `item_id` and `containment`. Words are lowercased runs of letters
    and digits, so quoted or reformatted items still match. An item shorter than `width` words must
    occur as a whole phrase. Texts and items that are null or have no words match nothing. For items
    that share an id, which may be null, the highest containment is reported.
    """
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    keyed_items = benchmark.select("item_id", "text", text_digest("text").alias("item"))
    items = stage(
        _build_item_shingle_sets(
            keyed_items.drop("item_id").dropDuplicates(["item"]), percent, width
        )
    )
    texts = documents.select("text", text_digest("text").alias("digest"))
    candidates = stage(
        _candidates(texts, stage(_build_item_sketches(items, percent, width)), width)
    )
    return (
        _verify_candidates(texts, candidates, items)
        .join(keyed_items.select("item", "item_id").distinct(), "item")
        .groupBy("digest", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def detect_contamination(
    documents: DataFrame, benchmark: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the best-matching item for each input row.

    The best match is the `item_id` with the highest `containment`, with ties broken by smallest id.
    Both are null for clean rows. See `find_benchmark_matches` for the matching rules. Each text is
    evaluated independently and in full, even for null ids or duplicate rows. Other columns are
    ignored. Empty input returns empty output, and an empty benchmark marks every row clean.
    """
    match_order = struct(-col("containment"), isnull("item_id"), "item_id")
    matches = (
        find_benchmark_matches(documents, benchmark, percent, width)
        .groupBy("digest")
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", match_order).alias("item_id"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        documents.select("doc_id", text_digest("text").alias("digest"))
        .join(broadcast_if_small(prepare_skew_lookup(matches)), "digest", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL contaminated",
            "coalesce(n_items, 0) n_items",
            "item_id",
            "containment",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, percent: int = 80, width: int = 5
) -> DataFrame:
    """Return the rows that `detect_contamination` marks clean, keeping duplicates and all columns."""
    matches = find_benchmark_matches(documents, benchmark, percent, width)
    contaminated = broadcast_if_small(
        prepare_skew_lookup(matches.select("digest").distinct())
    )
    return documents.join(
        contaminated,
        text_digest(documents["text"]) == contaminated["digest"],
        "left_anti",
    )


def _extract_words(text: str) -> Column:
    return regexp_extract_all(lower(null_to_empty(text)), lit(WORD_PATTERN), 0)


def _shingle_starts(words: Column, width: Column | int) -> Column:
    return when(size(words) >= width, sequence(lit(0), size(words) - width))


def _build_shingles(words: Column, width: Column) -> Column:
    def build_shingle(start: Column) -> Column:
        return array_join(F.slice(words, start + 1, width), " ")

    return array_distinct(transform(_shingle_starts(words, width), build_shingle))


def _shingle_hash(words: Column, start: Column, width: int) -> Column:
    """Hash the shingle at `start`. Out-of-range words are null, which `xxhash64` skips."""
    return xxhash64(*[get(words, start + offset) for offset in range(width)])


def _build_item_shingle_sets(items: DataFrame, percent: int, width: int) -> DataFrame:
    """Return each `item` with its shingle `width`, `shingles` and the count `needed` to match."""
    return (
        items.select("item", _extract_words("text").alias("words"))
        .withColumn("width", least(size("words"), lit(width)))
        .filter("width > 0")
        .select(
            "item",
            "width",
            _build_shingles(col("words"), col("width")).alias("shingles"),
        )
        .withColumn("needed", expr(f"({percent}L * size(shingles) + 99) div 100"))
    )


def _build_item_sketches(items: DataFrame, percent: int, width: int) -> DataFrame:
    """Return one row per `hash` in each item's sketch, with the `hits_needed` for a candidate."""
    hashed_shingles = items.selectExpr(
        "item",
        "width",
        "needed",
        "size(shingles) size",
        "shiftleft(1L, int(ceil(log2(size(shingles))))) size_bound",
        "explode(shingles) shingle",
    ).withColumn("hash", _shingle_hash(split("shingle", " "), lit(0), width))
    template_hashes = (
        hashed_shingles.groupBy("hash")
        .count()
        .filter(col("count") > TEMPLATE_ITEM_THRESHOLD)
    )
    rank_window = Window.partitionBy("item").orderBy(asc_nulls_first("count"), "hash")
    return (
        hashed_shingles.join(prepare_skew_lookup(template_hashes), "hash", "left")
        .withColumn(
            "k", expr(f"least(size_bound * {100 - percent} div 100 + {MIN_HITS}, size)")
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter("rank <= k")
        .withColumn("hits_needed", expr("k - (size - needed)"))
        .select("hash", "item", "width", "size_bound", "needed", "hits_needed")
    )


def _candidates(texts: DataFrame, sketches: DataFrame, width: int) -> DataFrame:
    """Return the `digest` and `item` pairs, with `width`, whose sketches share enough hashes."""
    # Safe to collect: at most one row per power of two and width.
    partitions = (
        sketches.groupBy("width", "size_bound")
        .agg(F.min("needed").alias("needed"), F.max("hash").alias("ceiling"))
        .collect()
    )
    text_sketches = (
        _build_text_sketches(
            texts, item_width, [row for row in partitions if row.width == item_width]
        )
        for item_width in sorted({row.width for row in partitions} or {width})
    )
    return (
        _apply_bloom_filter(reduce(DataFrame.union, text_sketches), sketches, "hash")
        .distinct()
        .join(sketches, "hash")
        .groupBy("digest", "item", "width", "hits_needed")
        .agg(count("*").alias("hits"))
        .filter("hits >= hits_needed")
        .select("digest", "item", "width")
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the candidates that meet the shingle threshold, with their exact `containment`.

    The join is on individual shingles, so each text is processed once however many items it matches.
    """
    candidate_keys = broadcast_if_small(candidates.select("digest", "width").distinct())
    text_shingles = (
        texts.join(candidate_keys, "digest")
        .dropDuplicates(["digest", "width"])
        .select("digest", "width", _extract_words("text").alias("words"))
        .select(
            "digest",
            explode(_build_shingles(col("words"), col("width"))).alias("shingle"),
        )
    )
    filtered_shingles = _apply_bloom_filter(
        text_shingles,
        items.selectExpr("explode(shingles) shingle"),
        "xxhash64(shingle)",
    )
    return (
        candidates.join(items, "item")
        .selectExpr("digest", "item", "needed", "size(shingles) size", "shingles")
        .selectExpr("digest", "item", "needed", "size", "explode(shingles) shingle")
        .join(filtered_shingles, ["digest", "shingle"], "left_semi")
        .groupBy("digest", "item", "needed", "size")
        .agg(count("*").alias("n_common"))
        .filter("n_common >= needed")
        .selectExpr("digest", "item", "n_common / size containment")
    )


def _apply_bloom_filter(
    probe_side: DataFrame, build_side: DataFrame, hash_sql: str
) -> DataFrame:
    """Keep the `probe_side` rows whose `hash_sql` value may occur in `build_side`.

    This single-hash Bloom filter drops nearly all non-matching rows before any shuffle.
    """
    word_sql = f"(shiftright({hash_sql}, 6) & {_BLOOM_FILTER_WORDS - 1})"
    bit_sql = f"shiftleft(1L, int({hash_sql} & 63))"
    bloom_filter = build_side.groupBy(expr(f"{word_sql} word")).agg(
        expr(f"bit_or({bit_sql}) bits")
    )
    might_contain = expr(f"word = {word_sql} AND (bits & {bit_sql}) != 0")
    return probe_side.join(broadcast(bloom_filter), might_contain).select(
        probe_side.columns
    )


def _build_text_sketches(
    texts: DataFrame, width: int, partitions: list[Row]
) -> DataFrame:
    """Return `digest` and each `hash` up to the maximum of the item partitions the text can contain."""
    words = col("words")
    max_hash = lit(None).cast("bigint")
    for partition in sorted(partitions, key=lambda row: row.ceiling):
        is_long_enough = size(words) - width + 1 >= partition.needed
        max_hash = when(is_long_enough, lit(partition.ceiling)).otherwise(max_hash)
    return (
        texts.select("digest", _extract_words("text").alias("words"))
        .select("*", explode(_shingle_starts(words, width)).alias("start"))
        .withColumn("hash", _shingle_hash(words, col("start"), width))
        .filter(col("hash") <= max_hash)
        .select("digest", "hash")
    )
