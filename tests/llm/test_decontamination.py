"""Test containment search against a brute-force comparison of documents and benchmark items."""

import random
import re
from collections import Counter

import pytest

from stockcast.llm import jobs
from stockcast.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.support import (
    assert_matches_sql,
    assert_no_python_udfs,
    count_rows,
    create_documents_df,
    replace_words,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import capture_executed_plans


def create_benchmark_df(spark, items):
    return with_clashing_columns(table(spark, items, "item_id bigint, text string"))


def compute_expected_contamination(rows, items, percent):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    def get_shingles(text, width):
        return set(zip(*(tokenize(text)[start:] for start in range(width))))

    widths = [min(len(tokenize(text)), 5) for _, text in items]
    item_shingles = [
        (i, width, get_shingles(text, width))
        for (i, text), width in zip(items, widths)
        if width
    ]
    expected = Counter()
    for doc_id, text in rows:
        doc_shingles = {width: get_shingles(text, width) for width in set(widths)}
        overlaps = [
            (item_id, len(shingles & doc_shingles[width]), len(shingles))
            for item_id, width, shingles in item_shingles
        ]
        matches = sorted(
            {
                (-n / size, item_id)
                for item_id, n, size in overlaps
                if 100 * n >= percent * size
            }
        )
        best_match = (matches[0][1], -matches[0][0]) if matches else (None, None)
        expected[(doc_id, bool(matches), len(matches), *best_match)] += 1
    return expected


@pytest.mark.parametrize("percent", [50, 80])
def test_detects_contained_items_of_any_length(spark, as_if_huge, percent):
    rng = random.Random(percent)
    template = "which of the following statements is true"
    lengths = rng.choices([0, 1, 5, 13, 30, 70, 200], k=40)
    items = [
        (n, f"{template} {random_text(n, length)}") for n, length in enumerate(lengths)
    ]
    rows = []
    for n in range(300):
        text = rng.choice(items)[1]
        leaked_text = replace_words(
            text, *rng.sample(range(len(text.split())), rng.randint(0, 4))
        )
        rows.append(
            (
                n,
                f"{random_text(-n - 1, rng.choice([0, 10, 900]))} {leaked_text} {random_text(n + 0.5, 5)}",
            )
        )
    expected = compute_expected_contamination(rows, items, percent)
    assert {row[1] for row in expected} == {True, False}
    assert (
        count_rows(
            detect_contamination(
                create_documents_df(spark, rows),
                create_benchmark_df(spark, items),
                percent,
            )
        )
        == expected
    )


def test_handles_edge_case_rows_and_items(spark):
    item = random_text("item", 14)
    items = [
        (1, item),
        (1, item),
        (0, item.upper()),
        (2, "Tiny phrase"),
        (3, None),
        (4, " ?! "),
    ]
    rows = [
        *[
            (1, None),
            (2, ""),
            (None, item),
            (3, item),
            (3, item),
            (3, random_text("clean", 30)),
        ],
        (4, f"{random_text('long', 200_000)} “{item.title().replace(' ', ', ')}”"),
        *[(5, " ".join(item.split()[:12])), (6, " ".join(item.split()[:11]))],
        *[(7, "a tiny phrase."), (8, "phrase tiny"), (9, f"{item} " * 5000)],
    ]
    input_df = create_documents_df(spark, rows)
    benchmark_df = create_benchmark_df(spark, items)
    assert count_rows(
        detect_contamination(input_df, benchmark_df)
    ) == compute_expected_contamination(rows, items, 80)
    clean_df = drop_contaminated(input_df, benchmark_df)
    assert clean_df.columns == input_df.columns
    assert count_rows(clean_df, "doc_id") == Counter([(1,), (2,), (3,), (6,), (8,)])


def test_handles_document_quoting_entire_benchmark(spark):
    items = [(n, random_text(n, 40)) for n in range(4000)]
    quoted = [replace_words(text, 10, 20) if n % 4 == 0 else text for n, text in items]
    result_df = detect_contamination(
        create_documents_df(spark, [(1, " ".join(quoted))]),
        create_benchmark_df(spark, items),
    )
    assert count_rows(result_df) == Counter([(1, True, 3000, 1, 1.0)])


def test_empty_tables(spark):
    rows, empty_rows = [(1, random_text(1, 9))], []
    assert (
        detect_contamination(
            create_documents_df(spark, empty_rows), create_benchmark_df(spark, rows)
        ).collect()
        == []
    )
    result_df = detect_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, empty_rows)
    )
    assert count_rows(result_df) == Counter([(1, False, 0, None, None)])


def test_job_matches_reference_sql_without_python_udfs(spark, sample):
    with capture_executed_plans(spark) as plans:
        assert_matches_sql(jobs.decontamination(spark, sample), sample, "contamination")
    assert_no_python_udfs(plans)
