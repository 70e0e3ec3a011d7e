"""Tests that compare token counts with the result of encoding each text in full."""

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from stockcast.llm import jobs
from stockcast.llm.token_counts import find_frequent_pre_tokens, count_document_tokens
from tests.llm.support import count_rows, create_documents_df, random_text
from tests.support import capture_executed_plans


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


def compute_expected_token_counts(rows, model_path):
    encode = SentencePieceProcessor(model_file=model_path).encode
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    ("table_entries", "cache_entries"), [(0, 0), (20, 50), (100_000, 100_000)]
)
def test_counts_are_independent_of_table_and_cache_size(
    spark, model_path, table_entries, cache_entries
):
    rng = random.Random(6)
    fragments = ["   ", "the", "</s>", "<0x0A>", *"  ▁\n\r\té漢😀;\0"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 25)))) for n in range(2000)
    ]
    rows += [(-1, None), (None, " "), (-2, "twice"), (-2, "twice"), (-3, " " * 300)]
    rows += [(-4, random_text("long", 50_000)), (-5, "漢字" * 20_000)]
    counts_df = count_document_tokens(
        create_documents_df(spark, rows), model_path, table_entries, cache_entries
    )
    assert count_rows(counts_df) == Counter(
        compute_expected_token_counts(rows, model_path)
    )


def test_chunked_encoding_matches_full_text_counts(spark, model_path):
    rng = random.Random(7)
    alphabets = [
        "abcdefghijklmnopqrstuvwxyz",
        "漢字。😀é\n",
        "=-",
        "a",
        "Ab3+/",
        ["the", "ing", "7"],
    ]
    unspaced_texts = [
        "".join(rng.choices(alphabet, k=30_000)) for alphabet in alphabets
    ]
    texts = [
        *unspaced_texts,
        " ".join(unspaced_texts),
        " " * 9000 + unspaced_texts[1],
        f"{random_text('many', 1000)} " * 600,
    ]
    rows = list(enumerate(texts))
    counts_df = count_document_tokens(create_documents_df(spark, rows), model_path)
    assert count_rows(counts_df) == Counter(
        compute_expected_token_counts(rows, model_path)
    )


def test_finds_frequent_pre_tokens_across_all_partitions(spark):
    rows = [
        (n, f"{random_text(n, 20)} often often often {'late ' * 9 * (n >= 250)}")
        for n in range(300)
    ]
    pre_tokens = find_frequent_pre_tokens(create_documents_df(spark, rows), limit=20)
    assert {b" often", b" late"} <= set(pre_tokens) and len(pre_tokens) <= 20


def test_handles_empty_input_and_null_text(spark, model_path):
    assert (
        count_document_tokens(create_documents_df(spark, []), model_path).collect()
        == []
    )
    assert count_rows(
        count_document_tokens(create_documents_df(spark, [(1, None)]), model_path)
    ) == Counter([(1, 0, 0)])


def test_job_counts_sample_tokens_without_shuffle(spark, sample, model_path):
    documents = pq.read_table(
        f"{sample}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    expected = compute_expected_token_counts(zip(*documents.values()), model_path)
    with capture_executed_plans(spark) as plans:
        actual = count_rows(jobs.document_tokens(spark, sample))
    assert actual == Counter((*row, row[2] > 4096) for row in expected)
    assert not [plan for plan in plans if "hashpartitioning" in plan]
