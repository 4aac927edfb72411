"""Incremental secret scanning across all document versions, scanning each distinct text only once.

Each text is a *blob*, addressed by its SHA-256. A ledger records which rule versions have scanned which
blobs, along with their findings. A run scans only the (blob, rule version) pairs missing from the ledger,
and joins the findings back to every row with that blob. Only built-in functions are used, and the ledger
stores offsets, never the secrets themselves.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.documents import (
    attach_results,
    restore_columns,
    update_text,
    to_working_table,
)
from feedloom.llm.spans import replace_byte_spans, merge_spans
from feedloom.operators.joins import fits_broadcast
from feedloom.sources.warehouse import Warehouse

SCANS_TABLE = "scanned_blobs"
FINDINGS_TABLE = "blob_findings"

MASK = "[REDACTED]"

_FINDINGS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclasses.dataclass(frozen=True)
class SecretRule:
    """A rule that reports leftmost non-overlapping matches of ``pattern``, unless capture ``group`` is too short.

    The pattern must not match the empty string. A finding spans the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule definition, which changes whenever the rule does."""
        return hashlib.sha256(
            json.dumps(dataclasses.astuple(self)).encode()
        ).hexdigest()[:16]


# Assignments to credential-like names, access key ids of 16 or more characters, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)

# Well-known formats: PEM private keys, JSON Web Tokens, prefixed service tokens, and passwords in URLs.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----|[A-Za-z0-9+/=\r\n]*+)",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_)[A-Za-z0-9-]{20,}"
    ),
    SecretRule("url_password", r"://[^\s/:@]{1,128}+:[^\s/@]{3,128}+@"),
)

RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame,
    ledger: Warehouse | None = None,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Add each text's ``blob`` hash and ``findings`` to ``docs``, and update ``ledger``.

    Each row is one version at one path; columns such as a path or a commit pass through. A finding has a
    ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are sorted by start, then by rule
    order, and findings from different rules may overlap. If no ledger is given, a new one is created.

    Null and empty texts map to the empty blob and have no findings. Document ids are ignored, and every
    duplicate row gets the findings of its blob.
    """
    df = _with_blob_hash(docs)
    rule_position = F.array_position(
        F.lit([rule.version for rule in rules]), F.col("rule_version")
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", rule_position, "kind", "end"))
    )
    finding_structs = F.transform(
        sorted_findings, lambda x: F.struct(x["kind"], x["start"], x["end"])
    )
    findings_df = (
        _scan_incrementally(df, ledger, rules)
        .groupBy("blob")
        .agg(finding_structs.cast(_FINDINGS_TYPE).alias("findings"))
    )
    findings = F.coalesce("findings", F.array().cast(_FINDINGS_TYPE))
    df = attach_results(df, findings_df, ["blob"]).withColumn("findings", findings)
    return restore_columns(df, docs, "blob", "findings")


def redact_secrets(
    docs: DataFrame,
    ledger: Warehouse | None = None,
    rules: Sequence[SecretRule] = RULES,
    mask: str = MASK,
) -> DataFrame:
    """Replace secrets detected by :func:`find_secrets` with ``mask``, merging overlapping or adjacent findings.

    All rows and columns are preserved, and ``n_chars`` is updated. Texts without findings are unchanged.
    """
    df = _with_blob_hash(docs)
    spans_df = _scan_incrementally(df, ledger, rules).selectExpr(
        "blob", "start_byte AS begin", "end_byte AS end"
    )
    df = attach_results(df, merge_spans(spans_df, ["blob"]), ["blob"])
    return restore_columns(
        update_text(
            df,
            F.col("spans").isNotNull(),
            replace_byte_spans(F.col("content"), F.col("spans"), mask),
        ),
        docs,
    )


def _with_blob_hash(docs: DataFrame) -> DataFrame:
    return to_working_table(docs).withColumn("blob", F.sha2("content", 256))


def _scan_incrementally(
    df: DataFrame, ledger: Warehouse | None, rules: Sequence[SecretRule]
) -> DataFrame:
    """Run pending scans, commit scan records and findings atomically, and return all findings for ``rules``."""
    versions = [rule.version for rule in rules]
    if not versions or len(set(versions)) < len(versions):
        raise ValueError("a scan needs at least one rule, and no rule twice")
    ledger = ledger or Warehouse(df.sparkSession)
    with ledger.release() as release:
        pending_df = (
            df.select("blob").distinct().withColumn("rule_versions", F.lit(versions))
        )
        if SCANS_TABLE in release:
            scans_by_blob = release.read(SCANS_TABLE).groupBy("blob")
            scanned_df = scans_by_blob.agg(
                F.flatten(F.collect_list("rule_versions")).alias("done")
            )
            pending_versions = F.coalesce(
                F.array_except("rule_versions", "done"), "rule_versions"
            )
            pending_df = pending_df.join(scanned_df, "blob", "left").select(
                "blob", pending_versions.alias("rule_versions")
            )
        pending_df = release.append(
            SCANS_TABLE, pending_df.filter(F.size("rule_versions") > 0)
        )
        release.append(FINDINGS_TABLE, _scan(_with_content(pending_df, df), rules))
    return release.read(FINDINGS_TABLE).filter(F.col("rule_version").isin(versions))


def _with_content(pending_df: DataFrame, df: DataFrame) -> DataFrame:
    """Join pending blobs to their content, dropping duplicates (and scanned blobs, if broadcasting) pre-shuffle."""
    texts_df = df.select("blob", "content")
    if fits_broadcast(pending_df):
        return texts_df.join(F.broadcast(pending_df), "blob").dropDuplicates(["blob"])
    return texts_df.dropDuplicates(["blob"]).join(pending_df.hint("merge"), "blob")


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Compute match offsets in linear time from a running sum of match lengths and preceding gap lengths."""
    per_rule_df = blobs.select("blob", F.inline(F.array(*map(_match_rule, rules))))
    matches_df = per_rule_df.select(
        "*", F.posexplode("matches").alias("number", "match")
    ).drop("matches")
    window = Window.partitionBy("blob", "rule_version").orderBy("number")
    end, end_byte = (
        F.sum(f"match.{name}").over(window).cast("int")
        for name in ("advance", "advance_bytes")
    )
    return (
        matches_df.withColumns({"end": end, "end_byte": end_byte})
        .filter("match.long_enough")
        .withColumns(
            {
                "start": F.expr("end - match.size"),
                "start_byte": F.expr("end_byte - match.size_bytes"),
            }
        )
        .select(
            "blob", "rule_version", "kind", "start", "end", "start_byte", "end_byte"
        )
    )


def _match_rule(rule: SecretRule) -> Column:
    text = F.col("content")
    pattern = F.lit(rule.pattern)

    def measure_match(part: Column) -> Column:
        gap = part["gap"]
        match = part["match"]
        value = part["value"]
        return F.struct(
            (F.length(gap) + F.length(match)).alias("advance"),
            (F.octet_length(gap) + F.octet_length(match)).alias("advance_bytes"),
            F.length(match).alias("size"),
            F.octet_length(match).alias("size_bytes"),
            (F.length(value) >= rule.least_length).alias("long_enough"),
        )

    parts = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.group).alias("value"),
    )
    should_scan = F.array_contains("rule_versions", rule.version) & text.rlike(
        rule.pattern
    )
    return F.struct(
        F.lit(rule.version).alias("rule_version"),
        F.lit(rule.kind).alias("kind"),
        F.when(should_scan, F.transform(parts, measure_match)).alias("matches"),
    )
