"""Tests for SimHash fingerprints and for detecting benchmark items injected into synthetic text."""

import random
import re

import pytest
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    sequence,
    size,
    split,
    transform,
    xxhash64,
)

from kerbledger.llm import decontamination, queries, simhash
from kerbledger.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_benchmark_items,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_words,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows, disable_broadcast_joins

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(words)) for item_id, words in enumerate(items)],
    )


def edited_in_the_middle(words):
    # Simulate an edit by replacing the middle word.
    return [*words[: len(words) // 2], "edited", *words[len(words) // 2 + 1 :]]


def make_edited_leaks(spark, passages):
    """Build documents that contain an edited copy of each passage after a prefix of 0 to 3 words.

    Return the documents and the (doc_id, item_id) pairs within the Hamming radius.
    """
    config = SearchConfig()
    edited_passages = list(map(edited_in_the_middle, passages))
    texts = [
        " ".join([*generate_words("before", offset), *passage])
        for passage in edited_passages
        for offset in range(4)
    ]

    def compute_fingerprints(items):
        hashes = transform(split("text", " "), lambda word: xxhash64(word))
        starts_df = (
            make_benchmark_df(spark, items)
            .withColumns({"hashes": hashes, "own": config.width(size(hashes) - 1)})
            .withColumn("start", expr("explode(sequence(0, size(hashes) - 1 - own))"))
        )
        windows_df = simhash.compute_window_fingerprints(starts_df, [11]).filter(
            "width = own"
        )
        return {
            (row.item_id, row.start): row.fingerprint % 2**64
            for row in windows_df.collect()
        }

    original_fps = compute_fingerprints(passages)
    edited_fps = compute_fingerprints(edited_passages)
    ids_within_radius = {
        key[0]
        for key in original_fps
        if (original_fps[key] ^ edited_fps[key]).bit_count() <= config.radius
    }
    assert len(ids_within_radius) >= 0.8 * len(passages)
    return make_documents_df(spark, texts), {
        (4 * n + offset, n) for n in ids_within_radius for offset in range(4)
    }


def test_fingerprint_is_bitwise_majority_of_shingles(spark):
    hashes = transform(sequence(lit(0), lit(40)), lambda word: xxhash64(word))
    windows_df = spark.range(9).select(
        col("id").cast("int").alias("start"), hashes.alias("hashes")
    )
    bigram_hashes = transform(
        "hashes", lambda word, i: xxhash64(word, get("hashes", i + 1))
    )
    shingles = windows_df.select(bigram_hashes).first()[0]
    fingerprint_rows = simhash.compute_window_fingerprints(
        windows_df, [1, 3, 9, 27]
    ).collect()
    assert len(fingerprint_rows) == 36
    for row in fingerprint_rows:
        window_shingles = shingles[row.start : row.start + row.width]
        majority = [
            2 * sum(shingle >> bit & 1 for shingle in window_shingles) > row.width
            for bit in range(64)
        ]
        assert [row.fingerprint >> bit & 1 for bit in range(64)] == majority


@pytest.mark.parametrize("radius", [0, 3, 4, 7, 11])
def test_fingerprints_within_radius_share_probed_block_key(spark, radius):
    rng, rows = random.Random(radius), []
    evenly_spread_bits = [16 * (i % 4) + i // 4 for i in range(radius)]
    for flipped_bits in [
        evenly_spread_bits,
        *(rng.sample(range(64), radius) for _ in range(300)),
    ]:
        fingerprint = rng.getrandbits(64)
        rows.append(
            (
                fingerprint - 2**63,
                (fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63,
            )
        )
    key_exprs = (
        simhash.compute_block_keys(col(name), lit(7)) for name in ("one", "other")
    )
    probe_masks = set(simhash.generate_probe_masks(radius))
    pairs_df = make_df(spark, {"one": "bigint", "other": "bigint"}, rows)
    for left_keys, right_keys in pairs_df.select(*key_exprs).collect():
        assert any(
            left ^ right in probe_masks for left, right in zip(left_keys, right_keys)
        )


def test_finds_verbatim_items_at_every_length_and_offset(spark):
    items = [
        generate_words(length, length) for length in (8, 9, 10, 11, 12, 30, 66, 67, 300)
    ]
    texts, expected = list(EDGE_CASE_TEXTS), []
    for item_id, item in enumerate(items):
        for offset in (0, 1, 2, 3, 50_001 if item_id == 5 else 4):
            expected.append((len(texts), item_id, offset, len(item), 1.0))
            suffix = generate_words("after", offset % 2 * 9)
            texts.append(
                " ".join(
                    [
                        *generate_words("before", offset),
                        ",\n".join(item).upper(),
                        *suffix,
                    ]
                )
            )
    matches_df = find_benchmark_items(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(matches_df) == expected


def test_matches_minor_edits_but_not_fragments_or_boilerplate(spark):
    item = generate_words("item", 40)
    instruction = generate_words("instruction", 36)
    items = [item, *(instruction + generate_words(seed, 4) for seed in range(40))]
    texts = [
        [*generate_words(100, 9), *item[:-1], "edited", *generate_words(101, 9)],
        item[2:],
        item[:15] + generate_words(102, 40),
        item[::-1],
        instruction + generate_words(103, 4),
        items[7],
    ]
    documents_df = make_documents_df(spark, map(" ".join, texts))
    with disable_broadcast_joins(spark):
        two_pass_config = SearchConfig(index_rows=70_000)
        matches_df = find_benchmark_items(
            documents_df, make_benchmark_df(spark, items), two_pass_config
        )
        # In the first text, the span that starts one word early ties with the edited item.
        expected = [(0, 0, 8, 40, 38 / 40), (1, 0, 0, 40, 37 / 39), (5, 7, 0, 40, 1.0)]
        assert collect_sorted_rows(matches_df) == expected


def test_finds_edited_short_items_at_every_offset(spark):
    items = [generate_words(seed, 15 + seed % 4) for seed in range(40)]
    documents_df, expected = make_edited_leaks(spark, items)
    matches_df = find_benchmark_items(documents_df, make_benchmark_df(spark, items))
    assert expected - set(collect_sorted_rows(matches_df, "doc_id", "item_id")) == set()


def test_prefiltering_clean_texts_does_not_change_results(spark, monkeypatch):
    # Synthetic items use a small vocabulary so that weights differ. Each text replaces 0 to 5 words.
    rng = random.Random(0)
    vocabulary = generate_words("words", 12)
    items = [rng.choices(vocabulary, k=8 + i % 15) for i in range(30)]
    texts = []
    for i in range(600):
        text = list(items[i // 20])
        for position in rng.sample(range(len(text)), i % 6):
            text[position] = rng.choice(vocabulary)
        texts.append(" ".join(text[i % 4 :]))
    input_dfs = make_documents_df(spark, texts), make_benchmark_df(spark, items)
    matches = collect_sorted_rows(find_benchmark_items(*input_dfs))
    monkeypatch.setattr(decontamination, "_suspects", lambda texts, *_: texts)
    assert 0 < len(matches) < len(texts) and matches == collect_sorted_rows(
        find_benchmark_items(*input_dfs)
    )


def test_matches_item_on_unique_lines_but_not_shared_lines(spark):
    instruction, question = (
        " ".join(generate_words(seed, 12)) for seed in ("instruction", "question")
    )
    start, inner, end = (
        " ".join(generate_words(seed, 5)) for seed in ("start", "inner", "end")
    )
    items = [
        f"{instruction}\n{question}",
        f"{instruction}\nyes",
        f"{start}\n{inner}\n{end}",
    ]
    texts = [
        f"so {items[0]}",
        f"so {question}",
        f"{inner} {instruction}",
        f"{start}\n{end}",
    ]
    matches_df = find_benchmark_items(
        make_documents_df(spark, texts),
        make_df(spark, ITEM_SCHEMA, list(enumerate(items))),
        SearchConfig(similarity=1),
    )
    assert collect_sorted_rows(matches_df) == [
        (0, 0, 1, 24, 1.0),
        (1, 0, 1, 12, 1.0),
        (3, 2, 0, 10, 1.0),
    ]


def test_finds_edited_item_parts_within_full_radius(spark):
    parts = [generate_words(seed, 15 + seed % 4) for seed in range(40)]
    remainders = [generate_words(f"rest {seed}", 12) for seed in range(40)]
    items_with_leading_part = [
        [*part, "\n", *remainder] for part, remainder in zip(parts, remainders)
    ]
    items_with_split_part = [
        [*part[:7], "\n", *remainder, "\n", *part[7:]]
        for part, remainder in zip(parts, remainders)
    ]
    documents_df, expected = make_edited_leaks(spark, parts)
    benchmark_df = make_benchmark_df(
        spark, items_with_leading_part[:20] + items_with_split_part[20:]
    )
    matches_df = find_benchmark_items(
        documents_df, benchmark_df, SearchConfig(index_rows=250_000)
    )
    assert (
        expected
        - set(
            collect_sorted_rows(matches_df.filter("n_words >= 15"), "doc_id", "item_id")
        )
        == set()
    )


def test_drop_contaminated_handles_edge_case_rows_and_short_items(spark):
    schema = {**DOCUMENT_SCHEMA, "id": "int", "words": "string"}
    contaminated_rows = [
        (None, "say two words", 1, "a"),
        *[(1, "Two, words!", 2, "b")] * 2,
    ]
    clean_rows = [
        (1, "two other words", 3, None),
        (2, None, 4, "d"),
        (None, "", None, "e"),
    ]
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [*[(None, "two words")] * 2, (1, None), (2, ""), (3, "other")],
    )
    result_df = drop_contaminated(
        make_df(spark, schema, contaminated_rows + clean_rows),
        benchmark_df,
        SearchConfig(min_words=2),
    )
    assert result_df.columns == list(schema)
    assert collect_sorted_rows(result_df) == clean_rows


@pytest.mark.parametrize(
    "texts, items",
    [([], [generate_words(0, 9)]), ([" ".join(generate_words(0, 9))], [])],
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, texts, items):
    assert find_benchmark_items(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    ).isEmpty()


def test_contamination_query_matches_naive_substring_search(spark, data_root):
    def load_normalized_texts(table):
        texts = load_sample_texts(f"{data_root}/sf0.01", table).items()
        return {key: re.sub(r"[\W_]+", " ", f" {text.lower()} ") for key, text in texts}

    documents = load_normalized_texts("documents")
    items = load_normalized_texts("benchmark")
    expected = [
        (doc_id, item_id)
        for doc_id in documents
        for item_id in items
        if items[item_id] in documents[doc_id]
    ]
    matches_df = queries.find_benchmark_contamination(spark, f"{data_root}/sf0.01")
    assert expected and collect_sorted_rows(matches_df, "doc_id", "item_id") == sorted(
        expected
    )
