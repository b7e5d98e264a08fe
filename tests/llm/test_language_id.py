"""Tests for language identification on held-out documents and synthetic languages."""

import random
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from kerbledger.llm import language_id, queries
from kerbledger.llm.language_id import (
    LanguageModel,
    build_codewords,
    fit_language_model,
    identify_languages,
)
from kerbledger.llm.tables import read_corpus_table
from tests.llm.support import make_documents_df
from tests.support import make_df, collect_sorted_rows

LABELLED_SCHEMA = {"text": "string", "lang": "string"}
ALPHABETS = [
    "abcde",
    "cdefg",
    "fghij",
    "klmno",
    "nopqr",
    "αβγδε",
    "абвгд",
    "東京大阪府",
    "אבגדה",
]


def generate_text(language: int, seed: int, length: int = 200) -> str:
    return "".join(random.Random(seed).choices(ALPHABETS[language] + " ", k=length))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(lang, seed), f"l{lang}")
        for lang in range(9)
        for seed in range(20)
    ]
    edge_cases = [
        (None, "l0"),
        ("", "l1"),
        ("123", "l2"),
        (generate_text(3, 0), None),
        *rows[:1] * 300,
    ]
    return fit_language_model(make_df(spark, LABELLED_SCHEMA, rows + edge_cases))


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 8, 9, 100])
def test_codewords_differ_in_most_bits_and_no_bit_is_constant(languages):
    codewords = build_codewords(languages)
    assert all(
        2 * (a != b).sum() > codewords.shape[1] for a, b in combinations(codewords, 2)
    )
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decode_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codewords(4)
    reliable_model = LanguageModel(tuple("abcd"), np.zeros(0), np.ones(codewords.shape))
    for language in range(4):
        flipped = 3 * codewords[language] * (1 - 2 * np.eye(7))
        assert (reliable_model.decode(flipped).argmax(axis=1) == language).all()

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])[:2]
    midpoint = 3 * codewords[1:2].copy()
    reliability = np.ones(codewords.shape)
    midpoint[0, differing_bits], reliability[1, differing_bits] = (
        3 * codewords[0, differing_bits],
        0.5,
    )
    assert reliable_model.decode(midpoint)[0, 0] == pytest.approx(
        reliable_model.decode(midpoint)[0, 1]
    )
    assert (
        LanguageModel(tuple("abcd"), np.zeros(0), reliability).decode(midpoint)[0, 1]
        > 0.8
    )


def test_features_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(0, 0, 3000) + generate_text(5, 0, 50)
    expected = language_id.features(text)
    monkeypatch.setattr(language_id, "CHUNK", 100)
    assert all(map(np.array_equal, language_id.features(text), expected))


def test_predicts_language_of_unseen_texts(spark, model):
    mixed_language_text = generate_text(0, 1, 300) + generate_text(6, 1, 10**6)
    texts = [*(generate_text(lang, 99) for lang in range(9)), mixed_language_text]
    predictions_df = identify_languages(make_documents_df(spark, texts), model)
    expected = [(n, f"l{lang}", False) for n, lang in enumerate([*range(9), 6])]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "ambiguous")
        == expected
    )


def test_non_alphabetic_texts_are_undetermined_and_unknown_languages_ambiguous(
    spark, model
):
    texts = [None, "", "12 + 3 = ½ 🙂", "ไม่มีใครรู้จัก"]
    documents_df = make_documents_df(spark, texts).withColumn("Score", lit("clashes"))
    predictions_df = identify_languages(documents_df.union(documents_df), model)
    assert predictions_df.columns == [
        "doc_id",
        "text",
        "lang_pred",
        "score",
        "ambiguous",
    ]
    rows = collect_sorted_rows(predictions_df)
    assert [row[2:] for row in rows[:6]] == [("und", 0.0, True)] * 6
    assert rows[6] == rows[7] and rows[6][2] in model.languages and rows[6][4]


@pytest.mark.parametrize(
    "rows, verdict",
    [
        ([], ("und", 0.0, True)),
        ([("abc", None)], ("und", 0.0, True)),
        ([("abc", "x")], ("x", 1.0, False)),
        ([(None, "y"), ("", "x")], ("x", 0.5, True)),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, rows, verdict):
    fitted_model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows))
    predictions_df = identify_languages(make_documents_df(spark, ["abc"]), fitted_model)
    assert collect_sorted_rows(predictions_df) == [(0, "abc", *verdict)]
    assert (
        identify_languages(make_documents_df(spark, []), fitted_model).collect() == []
    )


def test_query_is_accurate_without_leaking_held_out_labels(spark, data_root, tmp_path):
    documents_df = read_corpus_table(spark, f"{data_root}/sf0.01", "documents")
    labels = dict(documents_df.select("doc_id", "lang").collect())
    held_out_ids = [doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 5 == 0]
    masked_lang = when(col("doc_id").isin(held_out_ids), "decoy").otherwise(col("lang"))
    documents_df.withColumn("lang", masked_lang).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    predictions = queries.predict_document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in predictions if row.held_out) == sorted(
        held_out_ids
    )
    assert all(0 <= row.score <= 1 and row.lang_pred != "decoy" for row in predictions)
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
