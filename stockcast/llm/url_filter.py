"""Allow or block pages by URL, following redirects, using only DataFrame operations.

Blocked sites can reappear behind mirrors or short links, so URLs connected by redirects or
canonical links are treated as aliases of one page, and a rule matching one propagates to all.

A page's own rule always takes precedence. Otherwise, an explicit allow on any alias overrides a
block on another: anyone can point a blocked page at an allowed one, which must not get it blocked.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from stockcast.llm.components import connected_components
from stockcast.llm.rows import null_to_empty
from stockcast.operators.skew import prepare_skew_lookup, broadcast_if_small
from stockcast.session import stage

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
_INERT_HTML = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"

# For each link type: a pattern that matches the tag and one that extracts its target URL.
_LINK_PATTERNS = (
    (
        r"""(?i)<link(?=[^<>]*?\srel\s*=\s*["']?canonical\b)[^<>]*+>""",
        r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)""",
    ),
    (
        r"""(?i)<meta(?=[^<>]*?\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*+>""",
        r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s>]+)""",
    ),
)


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rule table for `classify_urls` from a small set of (action, host, path) tuples."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<action: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(inline(typed_rules))


def classify_pages(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Run `classify_urls` with the links in each page's `html` and any crawler `redirects`."""
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    return classify_urls(pages, rules, links, default)


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return `url` and absolute `target` of each page's first canonical link and meta refresh."""
    html = regexp_replace("html", _INERT_HTML, "")
    links = [
        regexp_extract(regexp_extract("html", tag, 0), link, 1)
        for tag, link in _LINK_PATTERNS
    ]
    target = _resolve_url(col("url"), expr("replace(link, '&amp;', '&')"))
    return (
        pages.filter(col("html").rlike("(?i)canonical|refresh"))
        .select("url", html.alias("html"))
        .select("url", explode(array_remove(array(*links), "")).alias("link"))
        .select("url", target.alias("target"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, links: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict` and `alias_rule` for each (`page_id`, `url`) row.

    `rules` has `action`, `host` and `path`. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match, formatted as host plus path, is the
    page's `rule`; allow wins ties. `links` has `url` and `target`. A page without a rule
    inherits `alias_rule`, the rule of one of its aliases, or falls back to `default`. URLs that
    differ only in scheme, fragment or host case are treated as equal.

    The host runs from the first `://` to `/`, `?` or `#`, with A-Z lower-cased, and the path from
    there to `?` or `#`. A URL that is null or has no `://` has an empty host and path and no
    aliases. Rules and links containing nulls are ignored, except that a null rule path is treated
    as empty. IDs are passed through, so they may be null or duplicated. Other columns are ignored;
    empty input produces empty output.
    """
    parsed_pages = pages.select(
        "page_id", *_parse_host_and_path("url"), _normalise_url("url").alias("node")
    )
    edges = links.select(_normalise_url("url"), _normalise_url("target"))
    aliases = connected_components(edges).select(
        "*", *_parse_host_and_path(expr("'://' || node"))
    )
    host_paths = (
        parsed_pages.select("host", "path")
        .union(aliases.select("host", "path"))
        .distinct()
    )
    matched_rules = stage(_match_longest_rules(host_paths, rules))

    # `allow` sorts before `block`.
    component_rules = (
        aliases.join(matched_rules, ["host", "path"])
        .groupBy("component")
        .agg(F.min(struct("action", "rule")).alias("inherited"))
    )
    inherited_rules = aliases.join(
        prepare_skew_lookup(component_rules), "component"
    ).select("node", "inherited")
    return (
        parsed_pages.join(matched_rules, ["host", "path"], "left")
        .join(inherited_rules, "node", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce("action", "inherited.action", lit(default)).alias("verdict"),
            when(isnull("rule"), col("inherited.rule")).alias("alias_rule"),
        )
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(url: Column | str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(null_to_empty(url), _HOST_PATH_QUERY, group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _normalise_url(url: str) -> Column:
    host, path = _parse_host_and_path(url)
    return when(
        host != "", concat(host, path, regexp_extract(url, _HOST_PATH_QUERY, 3))
    )


def _resolve_url(base: Column, link: Column) -> Column:
    """Resolve `link` against `base` to an absolute URL, following RFC 3986."""
    scheme = concat(substring_index(base, "://", 1), lit(":"))
    host, base_path = _parse_host_and_path(base)
    path, suffix = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    joined_path = concat(regexp_replace(base_path, r"/[^/]*+\z", ""), lit("/"), path)
    target_path = (
        when(path == "", base_path)
        .when(path.startswith("/"), path)
        .otherwise(joined_path)
    )
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(scheme, link))
        .when(link.startswith("#"), base)
        .otherwise(
            concat(scheme, lit("//"), host, _remove_dot_segments(target_path), suffix)
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Resolve `.` and `..` by splitting on `..` and dropping parent segments from right to left."""

    def prepend_part(acc: Column, part: Column) -> Column:
        n_retained = regexp_count(part, lit("/")) - acc["owed"]
        prefix = call_function("substring_index", part, lit("/"), n_retained + 1)
        tail = when(n_retained > 0, concat(prefix, acc["tail"])).otherwise(acc["tail"])
        return struct(
            greatest(1 - n_retained, lit(1)).alias("owed"), tail.alias("tail")
        )

    terminated_path = regexp_replace(path, r"/\.\.?\z", "$0/")
    parts = split(regexp_replace(terminated_path, r"/\.(?=/)", ""), r"/\.\.(?=/)")
    return aggregate(reverse(parts), expr("struct(0 owed, '' tail)"), prepend_part)[
        "tail"
    ]


def _match_longest_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching `rule` and its `action` for each matched `host` and `path`.

    Each URL is expanded to the domains and path prefix lengths that have rules, then matched with
    an equi-join. This avoids a Cartesian product for hosts with many pages and many rules.
    """
    normalised_rules = rules.select(
        "action",
        _ascii_lower("host").alias("domain"),
        null_to_empty("path").alias("prefix"),
    )
    distinct_rules = stage(normalised_rules.dropna().filter("domain <> ''").distinct())
    max_depth, invalid_action = distinct_rules.agg(
        F.max(size(split("domain", r"\."))),
        F.max(when(~col("action").isin(ALLOW, BLOCK), col("action"))),
    ).first()
    if invalid_action is not None:
        raise ValueError(
            f"a rule's action must be {ALLOW} or {BLOCK}, not {invalid_action!r}"
        )
    prefix_lengths = distinct_rules.groupBy("domain").agg(
        collect_set(length("prefix")).alias("lengths")
    )
    domains_sql = (
        f"transform(sequence(1, {max_depth or 1}), n -> substring_index(host, '.', -n))"
    )
    rule = concat("domain", "prefix")
    return (
        host_paths.withColumn("domain", explode(array_distinct(expr(domains_sql))))
        .join(broadcast_if_small(prepare_skew_lookup(prefix_lengths)), "domain")
        .withColumn("prefix", expr("explode(transform(lengths, n -> left(path, n)))"))
        .join(distinct_rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(F.min(struct(-length(rule), "action", rule.alias("rule"))).alias("best"))
        .select("host", "path", "best.rule", "best.action")
    )
