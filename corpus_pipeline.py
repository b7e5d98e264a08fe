"""Five-stage pipeline that converts raw documents to token ids.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables. All
stages except the last preserve the input columns. The first stage filters out null and empty texts,
and every stage returns an empty DataFrame for empty input. See the operators' docstrings for how
other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from kerbledger.llm import byte_bpe
from kerbledger.llm.decontamination import drop_contaminated
from kerbledger.llm.language_id import fit_language_model, identify_languages
from kerbledger.llm.line_templates import TemplateConfig, drop_template_lines
from kerbledger.llm.near_duplicates import drop_near_duplicates
from kerbledger.llm.rows import unpack_rows
from kerbledger.llm.tables import RANK_FILE, read_corpus_table, resolve_tokenizer_path
from kerbledger.sources.scratch import create_scratch_folder, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts it finds ambiguous.

    If no document is labelled, only texts that contain no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    # Rename the columns by position so that the prediction columns cannot overwrite them.
    renamed_df = docs.toDF(*(f"column_{index}" for index in range(len(docs.columns))))
    text_column = renamed_df.columns[docs.columns.index("text")]
    predictions_df = identify_languages(renamed_df, model, text_column=text_column)
    return (
        predictions_df.filter("not ambiguous")
        .select(*renamed_df.columns)
        .toDF(*docs.columns)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and documents left blank. The next stage handles near-duplicates."""
    packed_row = struct("*").withField("text", lit("")).alias("row")
    packed_df = docs.select(packed_row, "doc_id", "text")
    cleaned_df = drop_template_lines(packed_df, TemplateConfig(spare_near_copies=True))
    filtered_df = cleaned_df.filter(
        (col("lines_dropped") == 0) | col("text").rlike(r"\S")
    )
    return unpack_rows(
        filtered_df, text=col("text"), n_chars=length("text").cast("bigint")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its `ids` and `n_tokens`; `lossless` flags an exact round trip."""
    return byte_bpe.encode(docs, resolve_tokenizer_path(RANK_FILE), verify=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each output to Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
