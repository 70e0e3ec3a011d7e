"""Test connected components and prefix sums against pure-Python reference implementations."""

import random
from collections import Counter

from stockcast.llm.components import connected_components
from stockcast.llm.running_totals import with_exclusive_running_totals
from tests.llm.support import count_rows, groups_of, table


def test_components_handle_chains_hubs_and_degenerate_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1100), 100)
    edges = [*zip(chain, chain[1:]), *((2999, leaf) for leaf in range(2000, 2300))]
    edges += [(rng.randrange(300), rng.randrange(300, 500)) for _ in range(200)]
    degenerate_edges = [
        (9001, 9001),
        (9002, None),
        (None, None),
        edges[0],
        edges[0][::-1],
    ]
    result_df = connected_components(
        table(spark, edges + degenerate_edges, "node bigint, component bigint")
    )
    components = groups_of({node for edge in edges for node in edge}, edges)
    assert count_rows(result_df) == Counter(
        (node, min(component)) for node, component in components.items()
    )


def test_empty_graph_has_no_components(spark):
    assert connected_components(table(spark, [], "a string, b string")).collect() == []


def test_running_totals_handle_skewed_and_null_keys(spark, as_if_large):
    rows = [
        (("hot", "hot", None, "cold")[position % 4], position, position % 7)
        for position in range(600)
    ]
    result_df = with_exclusive_running_totals(
        table(spark, rows, "key string, place int, n bigint"),
        ["key"],
        ["place"],
        {"before": "n"},
    )
    expected = Counter(
        (key, position, n, sum(row[2] for row in rows[:position] if row[0] == key))
        for key, position, n in rows
    )
    assert count_rows(result_df) == expected
