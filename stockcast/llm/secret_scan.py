"""Incrementally scan all file versions for secrets, without rescanning identical content.

Each version's text is a *blob*, addressed by its SHA-256. A ledger records which rule versions
each blob was scanned with, along with the findings. A scan processes only the (blob, rule) pairs
missing from the ledger, then joins the findings back to every path and version with that blob.
The ledger stores offsets, never the secrets. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    isnotnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from stockcast.llm.rows import null_to_empty, text_digest
from stockcast.operators.skew import (
    MAX_BROADCAST_ROWS,
    prepare_skew_lookup,
    broadcast_if_small,
)
from stockcast.session import new_scratch_folder
from stockcast.sources.store import Table


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects secrets as the leftmost, non-overlapping matches of a Java regex.

    `pattern` must not match the empty string. The secret is capture group `group`, which must
    end the match, and is ignored if shorter than `min_length`. A finding spans only the secret
    unless `whole_match` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]}"


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
        whole_match=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials with a recognizable standard format: PEM keys, JSON web tokens, passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@]++)(?=@)", group=1),
)

RULES = BASE_RULES + FORMAT_RULES


def scan_secrets(
    versions: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Run `BlobLedger.scan` with a new ledger in the shared scratch directory."""
    spark = versions.sparkSession
    return BlobLedger(spark, new_scratch_folder(spark, "ledger")).scan(
        versions, keys, rules
    )


class BlobLedger:
    """Tracks the rules each blob was scanned with. Updates are atomic; single writer only."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = Table(spark, folder)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str],
        rules: Sequence[SecretRule] = RULES,
    ) -> DataFrame:
        """Return `keys` (e.g. path and commit), `blob` and `findings` for each row of `versions`.

        A finding is the `kind`, `start` and `end` of a secret in `text`, as zero-based code point
        offsets with an exclusive end. Findings are sorted by start, then by the order of `rules`,
        and different kinds may overlap. Stored findings from rules not in `rules` are omitted.

        Texts are scanned in full, with null treated as empty. Keys are passed through, so they may
        be null or duplicated. Other columns are ignored; empty input produces empty output.
        """
        self.update(versions, rules)
        rule_position = array_position(
            lit([rule.version for rule in rules]), col("rule")
        )
        finding = struct(substring_index("rule", "@", 1).alias("kind"), "start", "end")
        sorted_findings = sort_array(
            collect_list(struct("start", rule_position, finding.alias("finding")))
        )
        findings_by_blob = (
            self._table.read()
            .select("blob", inline("spans"))
            .filter(rule_position > 0)
            .groupBy("blob")
            .agg(sorted_findings["finding"].alias("findings"))
        )
        return (
            versions.select(
                struct(*keys).alias("path"), text_digest("text").alias("blob")
            )
            .join(prepare_skew_lookup(findings_by_blob), "blob", "left")
            .select(
                "path.*",
                lower(F.hex("blob")).alias("blob"),
                coalesce("findings", array()).alias("findings"),
            )
        )

    def update(
        self, versions: DataFrame, rules: Sequence[SecretRule] = RULES
    ) -> DataFrame:
        """Scan the pending (blob, rule) pairs; return the new `blob`, `rules` and `spans` rows."""
        if not rules or len({rule.kind for rule in rules}) < len(rules):
            raise ValueError("give one or more rules, each of its own kind")
        blobs = versions.select(
            text_digest("text").alias("blob"), null_to_empty("text").alias("text")
        )
        rule_versions = lit([rule.version for rule in rules])
        if self._table.exists():
            self._table.compact_if_due()
            pending = prepare_skew_lookup(self._unseen(blobs, rule_versions))
            blobs = blobs.join(
                broadcast_if_small(pending, MAX_BROADCAST_ROWS // len(rules)), "blob"
            )
        else:
            blobs = blobs.withColumn("rules", rule_versions)
        return self._table.append(_scan_blobs(blobs.dropDuplicates(["blob"]), rules))

    def _unseen(self, blobs: DataFrame, rule_versions: Column) -> DataFrame:
        """Return each `blob` not yet scanned with all `rule_versions`, and its pending `rules`."""
        scans = self._table.read().groupBy("blob")
        applied_rules = scans.agg(flatten(collect_list("rules")).alias("seen"))
        return (
            blobs.select("blob")
            .distinct()
            .join(applied_rules, "blob", "left")
            .select(
                "blob",
                array_except(rule_versions, coalesce("seen", array())).alias("rules"),
            )
            .filter("size(rules) > 0")
        )


def _matches(rule: SecretRule) -> Column:
    """Return the lengths of a pending rule's matches and their preceding gaps, or null if none."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def measure_segment(segment: Column) -> Column:
        span_length = length(segment["whole" if rule.whole_match else "secret"])
        return struct(
            lit(rule.version).alias("rule"),
            length(segment["gap"]).alias("gap"),
            length(segment["whole"]).alias("length"),
            when(length(segment["secret"]) >= rule.min_length, span_length).alias(
                "span_length"
            ),
        )

    is_pending = array_contains("rules", rule.version)
    return when(
        is_pending & text.rlike(rule.pattern), transform(segments, measure_segment)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Build ledger rows for distinct blobs. Offsets are running sums of match and gap lengths."""
    matches = concat(*[coalesce(_matches(rule), array()) for rule in rules])
    running_window = Window.partitionBy("blob", "rule").orderBy("place")
    span = struct("rule", expr("end - span_length").alias("start"), "end")
    return (
        blobs.select("blob", "rules", posexplode_outer(matches).alias("place", "match"))
        .select("blob", "rules", "place", "match.*")
        .withColumn("end", F.sum(expr("gap + length")).over(running_window))
        .groupBy("blob", "rules")
        .agg(collect_list(when(isnotnull("span_length"), span)).alias("spans"))
    )
