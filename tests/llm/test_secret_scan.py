"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

import re
from collections import Counter
from dataclasses import replace
from hashlib import sha256

from kerbledger.llm import queries
from kerbledger.llm.secret_scan import BASE_RULES, read_ledger, scan_secrets
from tests.llm.support import make_documents_df, load_sample_texts
from tests.support import make_df, collect_sorted_rows, disable_broadcast_joins

FILE_VERSION_SCHEMA = {
    "file": "string",
    "revision": "int",
    "text": "string",
    "blob": "string",
}
ASSIGN, ACCESS, HEX = BASE_RULES


def test_detects_expected_secret_spans(spark, tmp_path):
    cases = {
        None: [],
        "": [],
        "🙂 PassWord\" : 'abcdef'": [("assign", 2, 21)],
        "token=abcde secret:\tabcdef toKen=abcdef ſecret=abcdef".replace(
            "K", "\u212a"
        ): [],
        "token=token: abcdefg": [],
        "AKIA" + "X" * 15 + " AKIA" + "X" * 16: [("access", 20, 40)],
        "f" * 23 + "g" + "0" * 24: [("hex", 24, 48)],
        "apikey=" + "a" * 24: [("assign", 0, 31), ("hex", 7, 31)],
        "-----BEGIN RSA PRIVATE KEY-----": [("private_key", 0, 31)],
        "ghp_" + "x" * 36: [("github", 0, 40)],
        "xoxb-" + "x" * 10: [("slack", 0, 15)],
        "Bearer "
        + ".".join(["eyJ" + "x" * 8] * 3): [("bearer", 0, 42), ("jwt", 7, 42)],
        "db://user:nothing@example.org": [("url_login", 2, 18)],
        "é" * 2_000_000 + "secret=abcdef": [("assign", 2_000_000, 2_000_013)],
    }
    findings_df = scan_secrets(make_documents_df(spark, cases), f"{tmp_path}/ledger")
    assert collect_sorted_rows(findings_df) == [
        (n, sha256((text or "").encode()).hexdigest(), spans)
        for n, (text, spans) in enumerate(cases.items())
    ]


def test_scans_only_new_blob_rule_pairs_and_reports_findings_for_all_paths(
    spark, tmp_path
):
    ledger_path = f"{tmp_path}/ledger"
    secret = "token=abcdef"

    def run_scan(rows, rules):
        findings_df = scan_secrets(
            make_df(spark, FILE_VERSION_SCHEMA, rows),
            ledger_path,
            rules,
            ["file", "revision"],
        )
        scans = read_ledger(spark, ledger_path).collect()
        pair_counts = Counter(
            (scan.blob, version) for scan in scans for version in scan.rule_versions
        )
        assert set(pair_counts.values()) == {1}
        return [
            (*row[:2], len(row[3])) for row in collect_sorted_rows(findings_df)
        ], len(pair_counts)

    initial_rows = [
        ("a", 1, secret, "x"),
        ("a", 2, "clean", "x"),
        ("b", 1, secret, None),
    ]
    assert run_scan(initial_rows, [ASSIGN, HEX]) == (
        [("a", 1, 1), ("a", 2, 0), ("b", 1, 1)],
        4,
    )

    updated_rows = [
        *initial_rows,
        ("a", 3, "new", "x"),
        *[(None, None, secret, "x")] * 2,
    ]
    counts = [
        ("a", 1, 1),
        ("a", 2, 0),
        ("a", 3, 0),
        ("b", 1, 1),
        *[(None, None, 1)] * 2,
    ]
    with disable_broadcast_joins(spark):
        assert run_scan(updated_rows, [ASSIGN, HEX]) == (counts, 6)

    stricter_rule = replace(ASSIGN, min_length=7)
    assert run_scan(updated_rows, [stricter_rule, HEX]) == (
        [(*row[:2], 0) for row in counts],
        9,
    )
    assert run_scan(updated_rows, [ASSIGN]) == (counts, 9)


def test_empty_input_returns_no_findings(spark, tmp_path):
    assert (
        scan_secrets(make_documents_df(spark, []), f"{tmp_path}/ledger").collect() == []
    )


def test_query_matches_regex_reference(spark, data_root):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]

    def build_expected_row(doc_id, text):
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in rules)
        return doc_id, *counts, sha256(serialized.encode()).hexdigest()

    expected = sorted(
        build_expected_row(*row)
        for row in load_sample_texts(f"{data_root}/sf0.01").items()
    )
    assert any(row[1] for row in expected)
    assert (
        collect_sorted_rows(
            queries.find_secret_spans(spark, f"{data_root}/sf0.01").drop("spans")
        )
        == expected
    )
