"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow.parquet as pq

from kerbledger.queries import duckdb_sql
from tests.support import assert_same_rows, make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "it's  they'll\t\tgo \n \n now ",
    "'s'S''d 12ab3 a.b,c!?",
    "Größe ÉCOLE İstanbul 東京タワー、すごい。 🙂🙂 e\u0301",
    "a\u00a0 b \u2003c\u3000\u3000d \u0085e \x1c f\x0b\x0cg\r\nh",
    "<|endoftext|> nul\x00byte",
]


def generate_words(seed, num_words: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(num_words)]


def make_documents_df(spark, texts):
    """Create a multi-partition DataFrame of the texts, with document IDs starting at 0."""
    return make_df(spark, DOCUMENT_SCHEMA, list(enumerate(texts))).repartition(
        3, "doc_id"
    )


def load_sample_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table[0].to_pylist(), arrow_table["text"].to_pylist()))


def assert_query_matches_sql(spark, query, data_dir: str, table: str) -> None:
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    cursor = connection.execute(duckdb_sql(query))
    result_df = query(spark, data_dir)
    assert result_df.columns == [name for name, *_ in cursor.description]
    assert_same_rows(result_df.collect(), cursor.fetchall())
