"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import string
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockcast.llm import jobs, neighbourhoods
from stockcast.llm.jaccard_join import drop_near_duplicates, jaccard_components
from stockcast.llm.shingles import compute_shingle_sets
from stockcast.llm.skipping_index import SkippingIndex
from tests.llm.support import (
    assert_matches_sql,
    count_rows,
    create_documents_df,
    replace_words,
    groups_of,
    random_text,
    split_words,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def get_shingles(text, width=5):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def compute_expected_components(rows, percent=80, width=5):
    sets = [get_shingles(text, width) for _, text in rows]
    nodes = range(len(rows))
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if is_similar(sets[a], sets[b], percent)
    ]
    components = groups_of(nodes, edges)
    degrees = Counter(node for edge in edges for node in edge)

    def get_min_id(component):
        return min(
            (rows[i][0] for i in component if rows[i][0] is not None), default=None
        )

    return Counter(
        (rows[i][0], len(sets[i]), get_min_id(components[i]), degrees[i]) for i in nodes
    )


def build_index(sets, percent):
    counts = Counter(token for token_set in sets for token in token_set)
    rarest_first = sorted(
        (token for token in counts if counts[token] > 1), key=counts.get
    )
    token_lists = [
        [token for token in rarest_first if token in token_set] for token_set in sets
    ]
    tokens = np.array(
        [token for token_list in token_lists for token in token_list], np.int64
    )
    offsets = np.cumsum([0, *map(len, token_lists)])
    return SkippingIndex(
        tokens, offsets, np.array([len(token_set) for token_set in sets]), percent
    )


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=30), min_size=1))
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed = [
        set(hashes.tolist())
        for hashes in compute_shingle_sets(pa.array(texts, pa.string()), 5)
    ]
    unhashed = [get_shingles(text) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@pytest.mark.parametrize("percent", [10, 50, 80, 90, 100])
def test_index_matches_brute_force_search(percent):
    rng = random.Random(percent)
    for _ in range(40):
        bases = [set(rng.sample(range(80), rng.randint(1, 50))) for _ in range(3)]
        changes = (set(rng.sample(range(90), rng.randint(0, 6))) for _ in range(40))
        variants = (rng.choice(bases) ^ change for change in changes)
        sets = [variant for variant in variants if variant]
        query_mask = np.array([rng.random() < 0.8 for _ in sets])
        actual = [
            (query, matches.tolist())
            for query, matches in build_index(sets, percent).answers(query_mask)
        ]
        assert sorted(actual) == [
            (
                a,
                [
                    b
                    for b in range(len(sets))
                    if a != b and is_similar(sets[a], sets[b], percent)
                ],
            )
            for a in np.flatnonzero(query_mask)
        ]


def test_near_identical_sets_reuse_search_results(monkeypatch):
    index = build_index([set(range(100)) - {excluded} for excluded in range(50)], 80)
    probes, search = [], index.search
    monkeypatch.setattr(
        index, "search", lambda n, **kwargs: probes.append(n) or search(n, **kwargs)
    )
    assert [len(matches) for _, matches in index.answers(np.ones(50, bool))] == [
        49
    ] * 50
    assert set(probes) == {0}


def test_large_near_duplicate_cluster_keeps_edges_across_tiles(spark, as_if_huge):
    rng = random.Random(2)
    base = random_text("base", 150)
    footer = random_text("footer", 60)
    texts = [
        replace_words(base, *rng.sample(range(150), rng.randint(0, 4)))
        for _ in range(200)
    ]
    texts += [f"{random_text(n, rng.randint(0, 20))} {footer}" for n in range(100)]
    chain = random_text("chain", 400).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 8)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = jaccard_components(
        create_documents_df(spark, rows), chunk_shingles=8000
    )
    assert count_rows(result_df, *COLUMNS) == compute_expected_components(rows)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(neighbourhoods, "SkippingIndex", None)
    base = random_text("template", 100)
    rows = [(n, replace_words(base, 50, word=f"visitor{n}")) for n in range(5000)]
    result_df = jaccard_components(create_documents_df(spark, rows))
    assert count_rows(result_df, *COLUMNS) == Counter(
        (n, 96, 0, 4999) for n in range(5000)
    )


def test_custom_threshold_and_shingle_width_with_small_vocabulary(spark):
    rng = random.Random(3)
    rows = [
        (n, " ".join(rng.choices("abcd", k=rng.randint(0, 14)))) for n in range(250)
    ]
    result_df = jaccard_components(
        create_documents_df(spark, rows), percent=70, width=2, chunk_shingles=3000
    )
    assert count_rows(result_df, *COLUMNS) == compute_expected_components(rows, 70, 2)


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 400_000)
    boundary_words = random_text("edge", 14).split()
    duplicate_text = random_text("twin", 80)
    rows = [
        *[(1, None), (2, None), (3, ""), (4, " \t\n"), (5, " \t\n")],
        *[
            (6, "One two"),
            (7, "one\nTWO "),
            (8, "one two three"),
            (9, "Éa"),
            (10, "éa"),
        ],
        *[(11, long_text), (12, f"{long_text} end"), (13, long_text[:1_000_000])],
        # Sets of 10, 8 and 6 shingles: the first two are exactly at the similarity threshold.
        *[
            (14, " ".join(boundary_words)),
            (15, " ".join(boundary_words[:12])),
            (16, " ".join(boundary_words[:10])),
        ],
        *[
            (17, duplicate_text),
            (17, duplicate_text),
            (None, replace_words(duplicate_text, 0)),
            (17, random_text("same id", 9)),
        ],
        *[(None, random_text("no id", 9)), (2**63 - 1, "a b c"), (-(2**63), "A b c")],
    ]
    assert count_rows(
        jaccard_components(create_documents_df(spark, rows)), *COLUMNS
    ) == compute_expected_components(rows)


def test_keeps_one_row_per_component(spark):
    text = random_text("a", 100)
    other_text = random_text("b", 100)
    rows = [
        (5, text),
        (3, replace_words(text, 0)),
        (3, replace_words(text, 0)),
        (None, text),
        (9, other_text),
    ]
    input_df = create_documents_df(
        spark, [*rows, (9, replace_words(other_text, 0)), (7, None), (8, "")]
    )
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert count_rows(deduped_df) <= count_rows(input_df)
    assert count_rows(deduped_df, "doc_id") == Counter([(3,), (7,), (8,), (9,)])


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample):
    assert_matches_sql(jobs.jaccard_join(spark, sample), sample, "jaccard_components")
