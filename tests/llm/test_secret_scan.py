"""Test secret scanning against Python's re module, and incremental reuse of stored results."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from random import Random

from pyspark.sql.functions import col

from panelcast.llm.queries import secret_findings
from panelcast.llm.secret_scan import BASE_RULES, ScanResultStore, SecretRule, redact
from tests.llm.support import to_multiset, edge_case_documents, write_corpus
from tests.support import executed_plan

# All credentials in this file are fake test data.
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "EXAMPLE0" * 2
FRAGMENTS = [
    *"=:'\" \n😀é",
    *"token Password api_key APIKEY ſecret abc abcdef AKIA".split(),
]
OTHER_KINDS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nTUFERSBVUA==\n-----END TEST PRIVATE KEY-----",
    "web_token": "eyJmadeupxx.eyJmadeupxx.signature",
    "prefixed_token": "ghp_" + "X" * 36,
    "bearer": "Bearer " + "made-up-" * 3,
    "url_password": "https://user:madeup@example.org/",
}
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
BASE = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for *_, span in findings)
    counts = [
        sum(finding[1] == rule_index for finding in findings) for rule_index in range(3)
    ]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_findings_match_python_regex_reference(spark, tmp_path):
    rng = Random(1)
    texts = ["".join(rng.choices([*FRAGMENTS, HEX, ACCESS], k=60)) for _ in range(200)]
    texts += [
        "token: token: abcdefgh",
        HEX,
        f"😀 token={HEX} " * 5_000,
        *[f"x {ACCESS}"] * 1_200,
    ]
    rows = [
        (1000 + n, text, "en", "web") for n, text in enumerate(texts)
    ] + edge_case_documents()

    result = secret_findings(spark, write_corpus(tmp_path, documents=rows))

    assert to_multiset(result) == Counter(expected_row(*row[:2]) for row in rows)
    assert not re.search("Python|Arrow|Pandas", executed_plan(result))


def test_assignment_span_starts_at_key_and_requires_min_value_length(spark, tmp_path):
    rows = [(1, f"😀 token = {HEX} password=short", "en", "web")]

    (findings,) = secret_findings(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()

    assert (findings.n_assign, findings.spans) == (1, "assign:2:42,hex:10:42")


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    def run_scan(rules, *texts):
        versions_df = spark.createDataFrame(
            list(enumerate(texts)), "blob int, text string"
        )
        store = ScanResultStore(spark, str(tmp_path), rules)
        findings_df = store.scan(versions_df).orderBy("blob").select(col("spans.kind"))
        return [row[0] for row in findings_df.collect()], store.entries().count()

    assert run_scan(BASE_RULES, HEX, "clean", HEX) == ([["hex"], [], ["hex"]], 6)
    assert run_scan(BASE_RULES, "clean", HEX) == ([[], ["hex"]], 6)
    assert run_scan(BASE_RULES, HEX, ACCESS) == ([["hex"], ["access"]], 9)
    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{40,}")]
    assert run_scan(stricter_rules, HEX, ACCESS) == ([[], ["access"]], 11)


def test_compaction_drops_obsolete_rules_without_triggering_rescan(spark, tmp_path):
    versions_df = spark.createDataFrame(
        [("a", HEX), ("b", ACCESS)], "path string, text string"
    )
    ScanResultStore(spark, str(tmp_path), BASE_RULES).scan(
        versions_df.where("path = 'a'")
    )
    store = ScanResultStore(spark, str(tmp_path), BASE_RULES[1:])
    store.scan(versions_df)

    store.compact()

    findings_df = store.scan(versions_df).select("path", "spans.kind")
    assert dict(findings_df.collect()) == {"a": ["hex"], "b": ["access"]}
    assert store.entries().count() == 4
    assert all("/v000003/" in file for file in store.entries().inputFiles())


def test_redacts_all_secret_kinds_and_merges_overlapping_spans(spark, tmp_path):
    texts = {
        **OTHER_KINDS,
        "assign": f"﻿😀 token='{HEX}xyz', {HEX}{ACCESS} é",
        "none": None,
    }
    texts_df = spark.createDataFrame(list(texts.items()), "salt string, text string")

    scanned_df = ScanResultStore(spark, str(tmp_path)).scan(texts_df)
    redacted_df = scanned_df.select("salt", redact(col("text"), col("spans")))

    assert dict(redacted_df.collect()) == dict.fromkeys(OTHER_KINDS, "[SECRET]") | {
        "bearer": "Bearer [SECRET]",
        "url_password": "https://user:[SECRET]@example.org/",
        "assign": "﻿😀 token='[SECRET]', [SECRET] é",
        "none": None,
    }


def test_empty_input_returns_no_findings(spark, empty_dir):
    assert secret_findings(spark, empty_dir).isEmpty()
