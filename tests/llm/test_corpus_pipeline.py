"""End-to-end pipeline tests on a synthetic corpus that gives each stage something to remove."""

import pytest

import corpus_pipeline
from kerbledger.llm import byte_bpe
from kerbledger.llm.tables import RANK_FILE, resolve_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, generate_words
from tests.support import make_df, write_parquet

CONFLICTING_COLUMNS = ("score", "ambiguous", "lines_dropped", "id", "row", "count")
CORPUS_SCHEMA = {
    **DOCUMENT_SCHEMA,
    "lang": "string",
    "n_chars": "bigint",
    **dict.fromkeys(CONFLICTING_COLUMNS, "int"),
}
ITEM = " ".join(generate_words("item", 20))
BANNER = "Subscribe to our newsletter today"
LATIN_TO_GREEK = str.maketrans(
    "abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψωάέ"
)


@pytest.fixture
def data_dir(tmp_path):
    schema = {"item_id": "bigint", "text": "string"}
    write_parquet(tmp_path / "benchmark.parquet", schema, [(1, ITEM)])
    return tmp_path


def test_pipeline_applies_every_stage_and_keeps_clean_documents(spark, data_dir):
    clean_texts = {
        n: " ".join(generate_words(n, 30_000 if n == 9 else 80)) for n in range(30)
    }
    clean_texts |= {n: clean_texts[n].translate(LATIN_TO_GREEK) for n in range(20, 30)}
    rows = [
        *((n, f"{BANNER}\n{clean_texts[n]}", "la") for n in range(6)),
        *((n, clean_texts[n], "la" if n < 20 else "el") for n in range(6, 30)),
        (8, clean_texts[8], "la"),
        (None, " ".join(generate_words("no id", 50)), None),
        (40, None, "la"),
        (41, "", None),
        (42, "1 2 3", "el"),
        (43, clean_texts[3].upper(), None),
        (44, clean_texts[7] + " and a little more", "la"),
        (45, " ".join([*generate_words("leak", 50), ITEM]), "la"),
    ]
    write_parquet(
        data_dir / "documents.parquet",
        CORPUS_SCHEMA,
        [(*row, None, *[7] * 6) for row in rows],
    )

    tokens_df = corpus_pipeline.run(spark, str(data_dir))
    decoded_rows = sorted(
        byte_bpe.decode(tokens_df, resolve_tokenizer_path(RANK_FILE)).collect()
    )
    assert [(row.doc_id, row.decoded.decode()) for row in decoded_rows] == list(
        clean_texts.items()
    )
    for row in decoded_rows:
        assert row.lossless and row.n_chars == len(clean_texts[row.doc_id])
        assert [row[name] for name in CONFLICTING_COLUMNS] == [7] * 6


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, data_dir, name, stage):
    result_df = stage(spark, make_df(spark, CORPUS_SCHEMA, []), str(data_dir))
    assert result_df.collect() == []
    assert name == "byte_bpe" or result_df.dtypes == list(CORPUS_SCHEMA.items())
