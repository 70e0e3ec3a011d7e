"""Tests that compare URL verdicts with a pure-Python reference. All URLs are synthetic."""

import random
import re
from collections import Counter
from urllib.parse import urljoin

import pytest

from stockcast.llm.url_filter import (
    classify_pages,
    classify_urls,
    extract_page_links,
    create_rule_table,
)
from tests.llm.support import (
    assert_no_python_udfs,
    count_rows,
    groups_of,
    table,
    with_clashing_columns,
)
from tests.support import capture_executed_plans

RULES = [
    ("allow", "org", "/"),
    ("block", "bad.org", "/a"),
    ("allow", "www.bad.org", "/a/1"),
    ("block", "bad.test", ""),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
]


def create_pages_df(spark, rows):
    return with_clashing_columns(
        table(spark, rows, "page_id bigint, url string, html string")
    )


def parts(url):
    match = re.search(r"://([^/?#]*)([^?#]*)([^#]*)", url or "")
    host, path, query = match.groups() if match else ("", "", "")
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), host), path, query


def find_matching_rule(host, path):
    matching_rules = [
        (-len(domain + prefix), action, domain + prefix)
        for action, domain, prefix in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return min(matching_rules)[1:] if matching_rules else None


def compute_expected_filter_results(rows, links):
    edges = [
        (parts(src), parts(dst))
        for src, dst in links
        if parts(src)[0] and parts(dst)[0]
    ]
    components = groups_of({node for edge in edges for node in edge}, edges)
    expected = Counter()
    for page_id, url, _ in rows:
        host, path, _ = url_parts = parts(url)
        direct_match = find_matching_rule(host, path)
        alias_matches = filter(
            None,
            (find_matching_rule(*alias[:2]) for alias in components.get(url_parts, [])),
        )
        action, rule = direct_match or min(alias_matches, default=("allow", None))
        expected[
            page_id,
            host,
            path,
            direct_match and rule,
            action,
            None if direct_match else rule,
        ] += 1
    return expected


def test_verdicts_follow_rules_and_aliases(spark, as_if_huge):
    rng = random.Random(11)
    hosts = ["bad.org", "WWW.Bad.org", "notbad.org", "bad.test", "tie.test"]
    hosts += ["x.test", "y.test"] * 9
    urls = [
        f"{rng.choice(['http', 'https'])}://{rng.choice(hosts)}/{rng.choice('aAb')}/{n % 20}"
        + rng.choice(["", "?q=1", "#top"])
        for n in range(400)
    ]
    edge_case_urls = [
        None,
        "",
        "bad.org/a",
        "://",
        "http://org",
        "http://bad.test?x=/a",
        "h://a\n.org/",
    ]
    edge_case_urls += ["http://BAD.org:80/a", "x://É.org/?u=http://bad.org/a"]
    edge_case_urls += [f"http://{'a.' * 50_000}org/{'b' * 500_000}"]
    rows = [(n, url, None) for n, url in enumerate(urls + edge_case_urls)] + [
        (None, urls[0], None)
    ] * 2
    links = [tuple(rng.sample(urls + edge_case_urls, 2)) for _ in range(120)]
    links += [
        (urls[0], "http://unseen.test/"),
        ("https://unseen.test/#x", "http://bad.test"),
    ]
    expected = compute_expected_filter_results(rows, links)
    assert {row[4] for row in expected if row[5]} == {"allow", "block"}
    links_df = table(spark, links, "url string, target string")
    assert (
        count_rows(
            classify_urls(
                create_pages_df(spark, rows), create_rule_table(spark, RULES), links_df
            )
        )
        == expected
    )


def test_block_propagates_to_aliases_unless_one_is_allowed(spark):
    def make_canonical_tag(url):
        return f'<link href="{url}" REL=canonical>'

    rows = [
        (1, "http://mirror.test/1", make_canonical_tag("//bad.test/1")),
        (
            2,
            "http://short.test/2",
            '<meta http-equiv="refresh" content="0; url=http://hop.test/">',
        ),
        (3, "http://bad.test/3", make_canonical_tag("http://good.org/")),
        (4, "http://friend.test/4", make_canonical_tag("http://good.org/")),
        (
            5,
            "http://quoting.test/5",
            f"<!-- {make_canonical_tag('http://bad.test/1')} -->",
        ),
    ]
    redirects_df = table(
        spark,
        [("http://hop.test/", "http://mirror.test/1")],
        "url string, target string",
    )
    with capture_executed_plans(spark) as plans:
        classified_df = classify_pages(
            create_pages_df(spark, rows), create_rule_table(spark, RULES), redirects_df
        )
        actual = count_rows(classified_df, "page_id", "verdict")
    assert sorted(actual) == [
        (1, "block"),
        (2, "block"),
        (3, "block"),
        (4, "allow"),
        (5, "allow"),
    ]
    assert_no_python_udfs(plans)


def test_relative_links_are_resolved(spark):
    expected_paths = {
        "g": "/b/c/g",
        "./g/": "/b/c/g/",
        "../g?x=1&amp;y=../2": "/b/g?x=1&y=../2",
        "../../../g": "/g",
        "..": "/b/",
        "/g": "/g",
        "?y": "/b/c/d?y",
        "#s": "/b/c/d?q",
    }
    rows = [
        (1, "http://a.test/b/c/d?q", f"<link rel='canonical' href='{href}'>")
        for href in expected_paths
    ]
    actual = count_rows(extract_page_links(create_pages_df(spark, rows)), "target")
    assert actual == Counter(
        (f"http://a.test{path}",) for path in expected_paths.values()
    )


def test_dot_segments_are_resolved_in_links_of_any_length(spark):
    rng = random.Random(3)
    base_url = "http://a.test/b/c/d"
    segments = ["x", "yy", ".", "..", "..", "...", ".z"]
    links = ["/".join(rng.choices(segments, k=rng.randint(1, 9))) for _ in range(500)]
    links += ["x/" * 100_000, "x/" * 20_000 + "../" * 19_999, "x/y/../" * 20_000]
    rows = [(1, base_url, f"<link rel='canonical' href='{link}'>") for link in links]
    actual = count_rows(extract_page_links(create_pages_df(spark, rows)), "target")
    assert actual == Counter((urljoin(base_url, link),) for link in links)


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    assert (
        classify_pages(
            create_pages_df(spark, []), create_rule_table(spark, RULES)
        ).collect()
        == []
    )
    single_page_df = create_pages_df(spark, [(1, "http://a.test/", None)])
    assert (
        classify_pages(single_page_df, create_rule_table(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    with pytest.raises(ValueError, match="'deny'"):
        classify_pages(
            single_page_df, create_rule_table(spark, [("deny", "test", "/")])
        )
