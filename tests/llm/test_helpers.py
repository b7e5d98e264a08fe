"""Tests for the helpers shared by the corpus operators."""

from bisect import bisect_right

import pyarrow as pa
from pyspark.sql.functions import col

from kerbledger.llm import batches
from kerbledger.llm.id_ranges import find_range_index, compute_range_boundaries
from tests.support import make_df


def test_split_batch_respects_size_limit_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    texts = ["a" * 30] * 9 + ["b" * 500, None, ""]
    parts = list(batches.split_batch(pa.record_batch({"text": texts})))
    assert [text for part in parts for text in part["text"].to_pylist()] == texts
    assert all(part.nbytes <= 100 or part.num_rows == 1 for part in parts)


def test_with_arrow_columns_overwrites_existing_columns_and_preserves_special_names(
    spark,
):
    df = spark.sql("SELECT 'abc' AS text, 1 AS `a.b`, 2 AS SIZE, map(1, 2) AS _0")
    result_df = batches.with_arrow_columns(
        df,
        lambda texts: [list(map(len, batches.iter_strings(texts)))],
        ["text"],
        {"size": "int"},
    )
    assert result_df.first().asDict() == {
        "text": "abc",
        "a.b": 1,
        "_0": {1: 2},
        "size": 3,
    }


def test_range_boundaries_are_existing_ids(spark):
    ids = [None, -(2**63), 2**63 - 1, *range(2**60, 2**60 + 2000)]
    df = make_df(spark, {"id": "bigint"}, [(value,) for value in ids])
    boundaries = compute_range_boundaries(df, "id")
    assert (
        boundaries[0] == -(2**63)
        and len(boundaries) > 8
        and set(boundaries) <= set(ids)
    )
    range_by_id = dict(
        df.select("id", find_range_index(col("id"), boundaries)).collect()
    )
    assert range_by_id == {
        key: 0 if key is None else bisect_right(boundaries, key) for key in ids
    }
