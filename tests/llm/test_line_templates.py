"""Tests for template line removal, using hand-written cases and a local reference implementation."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from math import ceil

from kerbledger.llm import queries
from kerbledger.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    find_recurring_templates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    DOCUMENT_SCHEMA,
    make_documents_df,
    generate_words,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows, disable_broadcast_joins

MIN_THREE_DOCS_CONFIG = TemplateConfig(min_documents=3)


def body(seed):
    return " ".join(generate_words(seed, 12))


def clean_texts_locally(texts):
    def tokenize(line):
        return tuple(
            "<*>" if re.search("[0-9]", t) else t
            for t in re.findall(r"\S+", line, re.A)
        )

    def get_token_keys(tokens):
        return [
            (len(tokens), tokens[:3], *indexed_token)
            for indexed_token in enumerate(tokens)
        ]

    def to_template(line):
        counts = [token_counts[key] for key in get_token_keys(tokenize(line))]
        threshold = (
            sorted(counts, reverse=True)[ceil(len(counts) * 70 / 100) - 1]
            if counts
            else 0
        )
        return " ".join(
            t if n >= threshold else "<*>" for t, n in zip(tokenize(line), counts)
        )

    unique_lines = {
        tokenize(line) for text in texts.values() for line in text.split("\n")
    }
    token_counts = Counter(
        key for tokens in unique_lines for key in get_token_keys(tokens)
    )
    template_docs = defaultdict(set)
    for text in texts.values():
        for line in text.split("\n"):
            template_docs[to_template(line)].add(text)
    recurring = {
        t
        for t in template_docs
        if len(template_docs[t]) >= 5 and any(map(str.isalpha, t))
    }
    for doc_id, text in texts.items():
        retained_lines = [
            line for line in text.split("\n") if to_template(line) not in recurring
        ]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


def test_masks_variable_fields_and_drops_matching_lines(spark):
    texts = [
        f"Page {n} of 1{n}\n{body(n)}\nThis article was  written by {name} for\tthe blog\r"
        for n, name in enumerate(["Ada", "Bo", "Cy"])
    ] + ["This article was never meant to be read aloud"]
    documents_df = make_documents_df(spark, texts)
    assert collect_sorted_rows(
        find_recurring_templates(documents_df, MIN_THREE_DOCS_CONFIG)
    ) == [
        ("Page <*> of <*>", 3, 3),
        ("This article was written by <*> for the blog", 3, 3),
    ]
    expected = [*((n, body(n), 2) for n in range(3)), (3, texts[3], 0)]
    assert (
        collect_sorted_rows(drop_template_lines(documents_df, MIN_THREE_DOCS_CONFIG))
        == expected
    )


def test_preserves_exact_duplicates_intra_document_repeats_and_non_alphabetic_lines(
    spark,
):
    texts = [
        *[f"{body('copied')}\n{body('too')}"] * 5,
        "the chorus again\n" * 5,
        *(f"{body(n)}\nseen just twice" for n in range(2)),
        *(f"{body(n)}\n\n}}\n{n} 17 4.5" for n in range(2, 7)),
        *EDGE_CASE_TEXTS,
    ]
    cleaned_df = drop_template_lines(
        make_documents_df(spark, texts), MIN_THREE_DOCS_CONFIG
    )
    assert collect_sorted_rows(cleaned_df) == [
        (n, text, 0) for n, text in enumerate(texts)
    ]


def test_can_preserve_near_duplicate_content_while_dropping_boilerplate(spark):
    near_duplicates = [
        f"A title\n{body('copied')} {suffix}" for suffix in ("a", "a b", "a b c")
    ]
    unique_texts = [body(n) for n in range(3)]
    documents_df = make_documents_df(
        spark,
        [f"{text}\nAll rights reserved" for text in near_duplicates + unique_texts],
    )
    cleaned_df = drop_template_lines(
        documents_df, replace(MIN_THREE_DOCS_CONFIG, spare_near_copies=True)
    )
    assert collect_sorted_rows(cleaned_df) == [
        (n, text, 1) for n, text in enumerate(near_duplicates + unique_texts)
    ]


def test_drops_boilerplate_from_large_near_duplicate_group(spark):
    shared_text = " ".join(generate_words("copied", 80))
    texts = [
        *(f"{shared_text}\n{word}" for word in generate_words("endings", 12)),
        *map(body, range(5)),
    ]
    with_footer = [f"{text}\nAll rights reserved" for text in texts]
    unique_text = " ".join(generate_words("own", 80))
    documents_df = make_documents_df(
        spark, [*with_footer, f"{shared_text}\n{unique_text}", with_footer[-1], None]
    )
    cleaned_df = drop_template_lines(
        documents_df, TemplateConfig(spare_near_copies=True)
    )
    expected = [(n, text, 1) for n, text in enumerate([*texts, unique_text, texts[-1]])]
    assert collect_sorted_rows(cleaned_df) == [*expected, (19, None, 0)]


def test_preserves_two_line_passage_only_in_near_duplicates(spark):
    def generate_passage(*seeds):
        return "\n".join(" ".join(generate_words(seed, 100)) for seed in seeds)

    notice = generate_passage("terms", "conditions")
    article = generate_passage("start", "end")
    distinct_texts = [
        f"{notice if n < 6 else article}\n{' '.join(generate_words(n, 80))}"
        for n in range(12)
    ]
    near_duplicates = [f"{article}\n{word}" for word in generate_words("endings", 8)]
    with disable_broadcast_joins(spark):
        documents_df = make_documents_df(spark, distinct_texts + near_duplicates)
        assert collect_sorted_rows(
            drop_template_lines(documents_df, TemplateConfig(spare_near_copies=True))
        ) == [
            *((n, " ".join(generate_words(n, 80)), 2) for n in range(12)),
            *((n, text, 0) for n, text in enumerate(near_duplicates, 12)),
        ]


def test_handles_nulls_duplicates_and_very_long_lines(spark):
    schema = {**DOCUMENT_SCHEMA, "line": "int", "lines_dropped": "string"}
    long_line = " ".join(generate_words(0, 20_000))
    rows = [
        *[(4, f"{long_line}\nfour", 1, "x")] * 2,
        (5, long_line, None, "x"),
        (6, f"six\n{long_line}\n{long_line}\n", 3, None),
        (8, None, 5, "x"),
        (None, f"none\n{long_line}", 6, "x"),
    ]
    with disable_broadcast_joins(spark):
        cleaned_df = drop_template_lines(
            make_df(spark, schema, rows), MIN_THREE_DOCS_CONFIG
        )
        assert cleaned_df.columns == list(schema)
        assert collect_sorted_rows(cleaned_df) == [
            *[(4, "four", 1, 1)] * 2,
            (5, "", None, 1),
            (6, "six\n", 3, 2),
            (8, None, 5, 0),
            (None, "none", 6, 1),
        ]


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_implementation(spark, data_root):
    expected = sorted(clean_texts_locally(load_sample_texts(f"{data_root}/sf0.01")))
    assert any(lines_dropped for *_, lines_dropped in expected)
    assert (
        collect_sorted_rows(queries.remove_boilerplate(spark, f"{data_root}/sf0.01"))
        == expected
    )
