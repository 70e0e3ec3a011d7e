"""Test exact deduplication with the extendible hash index against a group-by-text reference."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import length, xxhash64

from stockcast.llm import jobs
from stockcast.llm.exact_dedup import HashIndex, drop_exact_duplicates, exact_duplicates
from tests.llm.support import (
    assert_matches_sql,
    assert_no_python_udfs,
    count_rows,
    create_documents_df,
    random_text,
)
from tests.support import capture_executed_plans

LONG_TEXT = "x" * 3_000_000
EDGE_CASE_ROWS = [
    *[(1, None), (2, ""), (3, " "), (4, "Tea"), (5, "tea"), (6, "é"), (7, "e\u0301")],
    *[(8, f"{LONG_TEXT}a"), (9, f"{LONG_TEXT}b"), (10, f"{LONG_TEXT}a")],
    *[(11, "twice"), (11, "twice"), (11, "same id"), (None, "twice"), (None, "no id")],
    *((100 + n, "a crowd") for n in range(500)),
]


def compute_expected_dedup(rows, previous_rows=()):
    ids_by_text = {}
    for doc_id, text in [*previous_rows, *rows]:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    expected = Counter()
    for doc_id, text in rows:
        ids, digest = (
            ids_by_text[text or ""],
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        keep_id = max((x for x in ids if x is not None), default=None)
        expected[doc_id, keep_id, len(ids), doc_id == keep_id, digest] += 1
    return expected


def test_handles_edge_case_rows(spark, as_if_huge):
    assert count_rows(
        exact_duplicates(create_documents_df(spark, EDGE_CASE_ROWS))
    ) == compute_expected_dedup(EDGE_CASE_ROWS)


def test_keeps_one_row_per_distinct_text(spark, as_if_huge):
    input_df = create_documents_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    expected_ids = [2, 3, 4, 5, 6, 7, 9, 10, 11, 11, None, 599]
    assert count_rows(deduped_df, "doc_id", "digest") == Counter(
        (doc_id, "digest") for doc_id in expected_ids
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []


def test_hash_collisions_are_resolved_by_chaining(spark, tmp_path):
    index = HashIndex(spark, str(tmp_path), hash_of=lambda text: xxhash64(length(text)))
    rows = [(n, f"text {n % 30}") for n in range(100)] + [(100, "alone in its chain")]
    assert count_rows(
        index.add(create_documents_df(spark, rows))
    ) == compute_expected_dedup(rows)
    assert set(count_rows(index.entries(), "chain_length")) == {(1,), (10,), (20,)}


def test_batches_split_and_rewrite_only_affected_buckets(spark, tmp_path):
    def open_index():
        return HashIndex(spark, str(tmp_path), bucket_bytes=4000)

    first_batch = [(n, random_text(n, 10)) for n in range(40)]
    second_batch = [(1000 + n, random_text(n, 10)) for n in range(30, 250)]
    open_index().add(create_documents_df(spark, first_batch), "first")
    depth_before = max(count_rows(open_index().buckets(), "depth"))
    assert count_rows(
        open_index().add(create_documents_df(spark, second_batch), "second")
    ) == compute_expected_dedup(second_batch, first_batch)

    buckets = count_rows(open_index().buckets(), "depth", "bucket", "generation")
    assert max(buckets)[:1] > depth_before
    assert sum(2.0**-depth for depth, _, _ in buckets) == 1
    bucket_sizes_df = (
        open_index().entries().groupBy("bucket").agg(F.sum("n_bytes").alias("load"))
    )
    assert max(count_rows(bucket_sizes_df, "load")) <= (4000,)

    third_batch = [(-1, random_text(0, 10))]
    for _ in ("added", "sent again"):
        result_df = open_index().add(create_documents_df(spark, third_batch), "third")
        assert count_rows(result_df) == compute_expected_dedup(
            third_batch, first_batch + second_batch
        )
    ((_, bucket, _),) = (
        count_rows(open_index().buckets(), "depth", "bucket", "generation") - buckets
    )

    # Corrupt the pages of all other buckets to verify that the lookup never reads them.
    for page in tmp_path.glob("pages/*/*/*.parquet"):
        if page.parent.name != f"bucket={bucket}":
            page.write_bytes(b"not to be opened")
    assert count_rows(
        open_index().add(create_documents_df(spark, third_batch))
    ) == compute_expected_dedup(third_batch, first_batch + second_batch + third_batch)


def test_job_matches_reference_sql_without_python_udfs(spark, sample):
    with capture_executed_plans(spark) as plans:
        assert_matches_sql(jobs.exact_dedup(spark, sample), sample, "exact_duplicates")
    assert_no_python_udfs(plans)
