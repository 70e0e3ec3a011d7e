"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
returns the retained documents with all their columns. Cheap filters run first. Source mixing
runs last so that its targets are met on the filtered corpus.

Every stage processes texts without truncation, accepts nulls in any column, passes extra columns
through regardless of their names, and returns empty output for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockcast.llm.decontamination import drop_contaminated
from stockcast.llm.exact_dedup import drop_exact_duplicates
from stockcast.llm.jaccard_join import drop_near_duplicates
from stockcast.llm.jobs import DEFAULT_MIX_CONFIG, read_table
from stockcast.llm.language_id import drop_unidentified, train_language_model
from stockcast.llm.mixing import mix_documents
from stockcast.llm.rows import ScratchDirectory
from stockcast.session import stage


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no letters or match no language learned from the labelled rows.

    Null and empty texts are dropped. If no row has a `lang`, all other documents are kept.
    Duplicate rows get the same result.
    """
    return drop_unidentified(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, including duplicate rows, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per cluster at 80% five-word shingle similarity.

    Texts without words match nothing and are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 80% of the five-word shingles of any `benchmark` item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to source weights 5, 2, 1; `epoch` numbers the copies.

    Null is treated as its own source. An existing `epoch` column is overwritten.
    """
    return mix_documents(docs, DEFAULT_MIX_CONFIG)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet.

    Files are written to the shared directory. Only the final stage's output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage_fn) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage_fn in intermediate_stages:
            docs = scratch.stage(stage_fn(spark, docs, sf_dir))
        return stage(final_stage_fn(spark, docs, sf_dir))
