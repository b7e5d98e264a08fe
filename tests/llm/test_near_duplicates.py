"""Tests for near-duplicate grouping against a brute-force reference, and for HyperMinHash."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from kerbledger.llm import hyperminhash, near_duplicates, queries
from kerbledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    assert_query_matches_sql,
    make_documents_df,
    generate_words,
)
from tests.support import make_df, collect_sorted_rows, disable_broadcast_joins


def shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_groups(texts):
    sets, labels = list(map(shingles, texts)), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(sets[i]), label, i == label) for i, label in enumerate(labels)]


def family(seed, num_variants, edit_limit):
    """Yield edited, truncated and extended variants of a text, above and below the threshold."""
    rng = random.Random(seed)
    base = generate_words(seed, 120)
    for _ in range(num_variants):
        words = base[: rng.choice([120, 120, 110, 90])] + rng.choice(
            [[], generate_words(-1, 15)]
        )
        for _ in range(rng.randrange(edit_limit)):
            words[rng.randrange(len(words))] = rng.choice(["the", str(rng.random())])
        yield " ".join(words)


def make_mixed_corpus():
    chain_words = generate_words("chain", 700)
    long_doc_words = generate_words("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *family("large", 150, 8),
        *family("small", 8, 4),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)),
        *(
            " ".join(generate_words("banner", 14) + generate_words(seed, seed % 6))
            for seed in range(80)
        ),
        *["One and the SAME short text"] * 150,
        "one  and\tthe same\nshort text",
        "ÉCOLE",
        "école",
        " ".join(long_doc_words),
        " ".join(long_doc_words[:50_000]),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_groups_match_brute_force(spark):
    texts = make_mixed_corpus()
    assert collect_sorted_rows(
        find_near_duplicate_groups(make_documents_df(spark, texts))
    ) == brute_force_groups(texts)


def test_groups_match_brute_force_with_no_broadcast_and_low_bucket_size_threshold(
    spark,
):
    texts = make_mixed_corpus()
    with disable_broadcast_joins(spark):
        groups_df = find_near_duplicate_groups(
            make_documents_df(spark, texts), SimilarityConfig(crowded_from=3)
        )
        assert collect_sorted_rows(groups_df) == brute_force_groups(texts)


def test_jaccard_threshold_is_inclusive_at_75_percent(spark):
    texts = []
    for seed, (intersection_size, union_size) in enumerate(
        [(3, 4), (75, 100), (74, 99), (2, 3)] * 25
    ):
        words = generate_words(seed, union_size + 4)
        texts += [" ".join(words), " ".join(words[: intersection_size + 4])]
    keep_flags = [
        row[-1]
        for row in collect_sorted_rows(
            find_near_duplicate_groups(make_documents_df(spark, texts))
        )
    ]
    assert keep_flags == [True, False, True, False, True, True, True, True] * 25


def test_large_group_requires_few_pairwise_comparisons(spark, monkeypatch):
    base = generate_words(0, 200)
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    texts = [
        " ".join([*base[: n % 200], str(n), *base[n % 200 + 1 :]]) for n in range(1000)
    ]
    groups_df = find_near_duplicate_groups(make_documents_df(spark, texts))
    assert collect_sorted_rows(groups_df.groupBy("component_id").count()) == [(0, 1000)]
    assert sum(pair_counts) < 2000


def test_deduplication_preserves_columns_and_handles_null_and_duplicate_ids(spark):
    schema = {**DOCUMENT_SCHEMA, "id": "string", "row": "string", "kept": "string"}
    rows = [
        (None, "no id", "a", "b", "c"),
        *[(1, "twice", "d", None, "f")] * 2,
        (2, "TWICE", "g", "h", "i"),
        (3, "one text", "j", "k", "l"),
        (3, "other text", "m", "n", "o"),
        (4, None, None, None, None),
        (5, None, None, None, None),
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, schema, rows))
    assert deduplicated_df.columns == list(schema)
    assert collect_sorted_rows(deduplicated_df) == [rows[1], *rows[-3:]]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(
        spark, queries.near_duplicates, f"{data_root}/sf0.01", "documents"
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    smallest = 7 << 56 | 0b0001_1010000000 << 42
    larger = 7 << 56 | 1 << 55
    registers = hyperminhash.registers_of(np.array([smallest, larger], np.uint64))
    assert (np.count_nonzero(registers), registers[7]) == (1, 4 << 10 | 0b1010000000)


@pytest.mark.parametrize("size", [40, 3000])
@pytest.mark.parametrize("jaccard", [0, 0.75])
def test_corrected_jaccard_estimate_is_unbiased(size, jaccard):
    rng = np.random.default_rng(1)
    num_exclusive = round(size * (1 - jaccard) / 2)
    trials = 2000
    hashes = rng.integers(2**64, size=(trials, size), dtype=np.uint64)
    sides = (np.sort(hashes[:, num_exclusive:]), np.sort(hashes[:, :-num_exclusive]))
    sketches = [np.array(list(map(hyperminhash.registers_of, side))) for side in sides]
    estimates, _ = hyperminhash.estimate_jaccard(
        *sketches, *np.full((2, trials), size - num_exclusive)
    )
    assert estimates.mean() == pytest.approx(jaccard, abs=0.003 if jaccard else 0.0001)
