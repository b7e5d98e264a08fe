"""Tests for the algebraic properties of paragraph fingerprints."""

from hashlib import shake_128

import numpy as np
import pytest
from pyspark.sql.functions import concat_ws, lit

from kerbledger.llm.fingerprints import (
    IDENTITY_LANES,
    LANES,
    add,
    change,
    fingerprint,
    aggregate_fingerprints,
    estimate_similarity,
    subtract,
    to_hex,
    with_fingerprint,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_words
from tests.support import make_df, collect_sorted_rows

PAIR_SCHEMA = {"n": "int", "one": "string", "other": "string"}


def compute_fingerprints(spark, texts):
    documents_df = make_documents_df(spark, texts).withColumn(
        "fingerprint", lit("clashes")
    )
    return [row[-1] for row in collect_sorted_rows(with_fingerprint(documents_df))]


def evaluate_pairs(spark, pairs, *columns):
    pairs_df = make_df(spark, PAIR_SCHEMA, [(n, *pair) for n, pair in enumerate(pairs)])
    return [row[1:] for row in collect_sorted_rows(pairs_df, "n", *columns)]


def test_identity_lanes_equal_sum_of_paragraph_digests(spark):
    paragraphs = generate_words(0, 10_000) * 2
    digests = (
        shake_128(paragraph.encode()).digest(2 * IDENTITY_LANES)
        for paragraph in paragraphs
    )
    total = sum(np.frombuffer(digest, "<u2").astype(int) for digest in digests) % 2**16
    assert (
        compute_fingerprints(spark, ["\n".join(paragraphs)])[0][:IDENTITY_LANES]
        == total.tolist()
    )


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates_or_edits(spark):
    texts = ["a\nb", "\nb\n\na\n", "a\nb\nb", "a\nB", "a b", None, "", "\n"]
    original, reordered, *different, null, empty, blank = compute_fingerprints(
        spark, texts
    )
    assert original == reordered and original not in different
    assert null == empty == blank == [0] * LANES


def test_incremental_updates_match_full_recomputation(spark):
    pairs = [
        (left, right)
        for left in EDGE_CASE_TEXTS
        for right in (*EDGE_CASE_TEXTS, "x\nx\nh")
    ]
    left = fingerprint("one")
    right = fingerprint("other")
    combined = fingerprint(concat_ws("\n", "one", "other"))
    edited = add(left, change("one", "other"))
    invariants = (
        add(left, right) == combined,
        subtract(combined, right) == left,
        edited == right,
    )
    assert set(evaluate_pairs(spark, pairs, *invariants)) == {(True, True, True)}


def test_similarity_approximates_fraction_of_shared_paragraphs(spark):
    overlaps = [0, 0.5, 0.9] * 40
    pairs = [(None, ""), ("a", None), ("a\nb", "b\na")]
    for seed, overlap in enumerate(overlaps):
        lines = generate_words(seed, 200)
        pairs.append(
            ("\n".join(lines[:100]), "\n".join(lines[100 - int(100 * overlap) :][:100]))
        )
    scores = evaluate_pairs(
        spark, pairs, estimate_similarity(fingerprint("one"), fingerprint("other"))
    )
    assert scores[:3] == [(1.0,), (0.0,), (1.0,)]
    assert np.reshape(scores[3:], (40, 3)).mean(axis=0) == pytest.approx(
        [0, 0.5, 0.9], abs=0.05
    )


def test_aggregated_fingerprint_matches_concatenated_texts(spark):
    rows = [
        ("x", "a\nb"),
        ("x", "a\nb"),
        ("x", None),
        (None, "b\nb\na"),
        (None, "a"),
        ("y", "a"),
    ]
    fingerprinted_df = with_fingerprint(
        make_df(spark, {"source": "string", "text": "string"}, rows)
    )
    concatenated, single = compute_fingerprints(spark, ["a\na\nb\nb", "a"])
    groups = collect_sorted_rows(aggregate_fingerprints(fingerprinted_df, "source"))
    assert groups == [("x", concatenated), ("y", single), (None, concatenated)]


def test_hex_encoding_and_empty_input(spark):
    assert (
        spark.range(1).select(to_hex(lit([0, 171, 65535]))).first()[0] == "000000abffff"
    )
    assert compute_fingerprints(spark, []) == []
