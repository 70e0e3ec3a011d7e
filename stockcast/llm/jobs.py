"""Job entry points for the corpus operators, each callable as `job(spark, data_dir)`.

`data_dir` must contain `NAME.parquet` for each table the job reads:

    documents       doc_id, text, lang, source
    benchmark       item_id, text
    pages           page_id, url, html
    conversations   conv_id, turn, role, text
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from stockcast.llm.decontamination import detect_contamination
from stockcast.llm.exact_dedup import exact_duplicates
from stockcast.llm.jaccard_join import jaccard_components
from stockcast.llm.language_id import identify_languages, train_language_model
from stockcast.llm.mixing import MixConfig, build_mix_plan
from stockcast.llm.secret_scan import BASE_RULES, scan_secrets
from stockcast.llm.token_counts import count_document_tokens
from stockcast.llm.warc_reader import read_index, read_records, resolve_revisits
from stockcast.llm.warc_writer import write_packages
from stockcast.session import new_scratch_folder, stage
from stockcast.sources.inputs import Inputs

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.0, max_epochs=3)
TOKENIZER_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns."""
    return spark.read.parquet(Inputs(spark, data_dir).path(name))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 80% Jaccard similarity over five-word shingles."""
    components = jaccard_components(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return detect_contamination(documents, read_table(spark, data_dir, "benchmark"))


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of sources."""
    return build_mix_plan(read_table(spark, data_dir, "documents"), config)


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    If `model_path` is omitted, load the model from the directory in `$TOKENIZER_DIR`.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_document_tokens(read_table(spark, data_dir, "documents"), path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding a 20% `held_out` split from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(binary(string(doc_id))) % 5 <=> 0")
    predictions = identify_languages(
        documents, train_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC packages, then read them back and return each page's payload metadata."""
    archive_dir = output_dir or new_scratch_folder(spark, "archive")
    packages = write_packages(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_records(read_index(packages)).selectExpr(
        "bigint(page_id) page_id",
        "record_id",
        "record_type",
        "refers_to",
        "bigint(length(payload)) payload_bytes",
        "sha1(payload) payload_digest",
    )
    return resolve_revisits(
        stage(records), ["payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id refers_to",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and mark which one to keep in each group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest for base rules."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_findings(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )
