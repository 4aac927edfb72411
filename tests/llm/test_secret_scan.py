"""All credentials in this file are fake test values."""

import dataclasses
import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from feedloom.llm import secret_scan
from feedloom.llm.queries import secret_findings
from feedloom.llm.secret_scan import (
    BASE_RULES,
    FINDINGS_TABLE,
    SCANS_TABLE,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import (
    make_docs_df,
    make_documents,
    edge_case_documents,
    records,
    sample_documents,
)
from tests.support import collect_sorted

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def brute_force_findings(text):
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def findings_of(row):
    return [tuple(finding.values()) for finding in row["findings"]]


def test_findings_match_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
    ]
    fragments += ["AKIA", "MADEUP", "0123456789abcdef", "x"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(600)
    ]
    edge_case_texts = [
        "token=token: madeupvalue",
        "AKIA" + "X" * 11,
        "AKIA" + "X" * 12,
        "a" * 31,
        "😀" + "a" * 32,
    ]
    edge_case_texts.append("é token=madeup00 " * 20_000)
    rows = [*make_documents([*random_texts, *edge_case_texts]), *edge_case_documents()]
    result = records(find_secrets(make_docs_df(spark, rows), rules=BASE_RULES))
    assert len(result) == len(rows)
    assert {kind for row in result for kind, *_ in findings_of(row)} == {
        "assign",
        "access",
        "hex",
    }
    for row in result:
        assert findings_of(row) == brute_force_findings(row["text"])


def test_detects_known_secret_formats(spark):
    secrets = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP+/==\n-----END RSA PRIVATE KEY-----",
        "web_token": "eyJmadeup00.eyJmadeup11.madeup2222",
        "service_token": "ghp_" + "MadeUp" * 6,
        "url_password": "://nobody:madeup@",
    }
    docs = make_docs_df(
        spark, make_documents(f"see {secret} here" for secret in secrets.values())
    )
    result = records(find_secrets(docs).orderBy("doc_id"))
    assert [findings_of(row) for row in result] == [
        [(kind, 4, 4 + len(secret))] for kind, secret in secrets.items()
    ]


def test_scans_only_new_blob_rule_pairs(spark, warehouse, monkeypatch):
    scan_calls, original_scan = [], secret_scan._scan

    def scan_spy(blobs, rules):
        scan_calls.append(
            collect_sorted(blobs.select("content", F.size("rule_versions")))
        )
        return original_scan(blobs, rules)

    def find_secret_kinds(texts, rules):
        result = find_secrets(
            make_docs_df(spark, make_documents(texts)), warehouse, rules
        )
        return [
            row[1] for row in collect_sorted(result.select("doc_id", "findings.kind"))
        ]

    monkeypatch.setattr(secret_scan, "_scan", scan_spy)
    old_text = "token=madeup00 pin 1234"
    new_text = "AKIAMADEUPMADEUP"
    clean_text = "nothing here"
    updated_rules = [
        dataclasses.replace(BASE_RULES[0], least_length=9),
        *BASE_RULES[1:],
        SecretRule("pin", r"pin \d+"),
    ]
    assert find_secret_kinds([old_text, old_text, clean_text], BASE_RULES) == [
        ["assign"],
        ["assign"],
        [],
    ]
    assert find_secret_kinds([clean_text, new_text, old_text], BASE_RULES) == [
        [],
        ["access"],
        ["assign"],
    ]
    assert find_secret_kinds([old_text, new_text], updated_rules) == [
        ["pin"],
        ["access"],
    ]
    assert find_secret_kinds([old_text], BASE_RULES) == [["assign"]]
    assert scan_calls == [
        [(clean_text, 3), (old_text, 3)],
        [(new_text, 3)],
        [(new_text, 2), (old_text, 2)],
        [],
    ]
    assert "madeup" not in str(collect_sorted(warehouse.read(FINDINGS_TABLE))).lower()


def test_failed_scan_does_not_mark_blobs_as_scanned(spark, warehouse, monkeypatch):
    docs = make_docs_df(spark, make_documents(["token=madeup00"]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(secret_scan, "_scan", lambda *_: 1 / 0)
        find_secrets(docs, warehouse)
    assert SCANS_TABLE not in warehouse.current()
    assert findings_of(records(find_secrets(docs, warehouse))[0]) == [("assign", 0, 14)]


def test_redaction_masks_overlapping_findings_once(spark):
    texts = [
        'añ😀 token = "' + "ab12" * 10 + '" end',
        "AKIAMADEUPMADEUP é AKIAMADEUPMADEUP",
        "clean",
        None,
    ]
    redacted = redact_secrets(make_docs_df(spark, make_documents(texts)), mask="#")
    assert collect_sorted(redacted) == make_documents(
        ['añ😀 #" end', "# é #", "clean", None]
    )


def test_query_returns_counts_and_digests_of_base_rule_findings(spark, data_dir):
    expected = []
    for doc_id, text, *_ in sample_documents(data_dir):
        findings = brute_force_findings(text)
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        counts = (
            sum(finding[0] == kind for finding in findings)
            for kind, *_ in REFERENCE_RULES
        )
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert collect_sorted(secret_findings(spark, data_dir)) == sorted(expected)
