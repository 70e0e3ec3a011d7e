"""Test source mixing against iterative budget redistribution and expected sampling statistics."""

import random
from collections import Counter
from itertools import cycle

import pytest

from stockcast.llm import jobs
from stockcast.llm.mixing import MixConfig, build_mix_plan, mix_documents
from tests.llm.support import count_rows, create_documents_df, random_text, split_words

EDGE_CASE_ROWS = [
    *[
        (1, None, "empty"),
        (2, "", "empty"),
        (3, "one two", None),
        (None, "no id", None),
    ],
    *[
        (4, "same row", "Z"),
        (4, "same row", "Z"),
        (5, random_text(5, 100_000), "😀"),
        (6, "x", "\uffff"),
    ],
    *((10 + n, random_text(n, 1 + n % 90), "abbbbcd"[n % 7]) for n in range(2000)),
]


def compute_expected_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle([5, 2, 1])))
    capped = {}
    while True:
        remaining = sum(source_sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source, share in shares.items()
            if share > 3 * source_sizes[source]
        ]
        if not over_cap:
            return capped | shares
        for source in over_cap:
            capped[source] = 3 * source_sizes[source]
            del weights[source]


def assert_meets_targets(plan):
    source_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {source_sizes[source]}
        assert [row.target for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_edge_case_rows_meet_redistributed_targets_regardless_of_partitioning(
    spark, as_if_huge
):
    input_df = create_documents_df(spark, EDGE_CASE_ROWS, "source string")
    plan = build_mix_plan(input_df, jobs.DEFAULT_MIX_CONFIG).collect()
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert_meets_targets(plan)

    mixed_df = mix_documents(
        input_df.repartition(5).selectExpr("*", "'old' epoch"), jobs.DEFAULT_MIX_CONFIG
    )
    assert mixed_df.columns == [*input_df.columns, "epoch"]
    expected_copies = Counter(
        (row.doc_id, n + 1, "key") for row in plan for n in range(row.copies)
    )
    assert count_rows(mixed_df, "doc_id", "epoch", "key") == expected_copies


def test_higher_quality_increases_sampling_probability(spark):
    qualities = [4.0, 1.0, 0.0, None, float("nan")]
    rows = [(n, "word", "web", qualities[n % 5]) for n in range(5000)]
    rows += [(-1, "word " * 5000, "unwanted", 1.0)]
    random.Random(5).shuffle(rows)
    config = MixConfig({"web": 1, "absent": 9}, share=0.08, quality="grade")
    plan_df = build_mix_plan(
        create_documents_df(spark, rows, "source string, grade double"), config
    )
    sampled_counts = Counter(
        row.doc_id % 5 for row in plan_df.filter("taken > 0").collect()
    )
    assert sampled_counts.keys() == {0, 1} and sampled_counts.total() == 800
    # With exponential sampling keys, an unsampled fraction p at quality 1 gives p**4 at quality 4.
    assert 1 - sampled_counts[0] / 1000 == pytest.approx(
        (1 - sampled_counts[1] / 1000) ** 4, abs=0.08
    )


def test_empty_input(spark):
    assert (
        build_mix_plan(
            create_documents_df(spark, [], "source string"), jobs.DEFAULT_MIX_CONFIG
        ).collect()
        == []
    )


def test_job_meets_source_targets(spark, sample):
    assert_meets_targets(jobs.source_mix(spark, sample).collect())
