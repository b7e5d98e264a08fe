"""Predefined `(spark, data_dir)` queries that run the corpus operators on full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from kerbledger.llm import byte_bpe
from kerbledger.llm.decontamination import find_benchmark_items
from kerbledger.llm.language_id import fit_language_model, identify_languages
from kerbledger.llm.line_templates import drop_template_lines
from kerbledger.llm.near_duplicates import find_near_duplicate_groups
from kerbledger.llm.secret_scan import BASE_RULES, scan_secrets
from kerbledger.llm.tables import (
    RANK_FILE,
    TOKENIZER_FILE,
    read_corpus_table,
    resolve_tokenizer_path,
)
from kerbledger.llm.token_files import read_token_files, write_token_files
from kerbledger.llm.tokenizing import tokenize
from kerbledger.llm.url_filter import RULE_COLUMNS, apply_url_rules
from kerbledger.sources.scratch import create_scratch_folder
from kerbledger.sources.tables import literal_table

END_OF_DOCUMENT = 2
FOLDS = 5
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return find_near_duplicate_groups(_read_document_texts(spark, data_dir))


def round_trip_token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files and read them back, returning offsets and checksums."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    output_dir = create_scratch_folder(spark, "tokens")
    write_token_files(
        tokenize(
            _read_document_texts(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
        ),
        output_dir,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return each page's allow or block decision and matching rule."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, literal_table(spark, RULE_COLUMNS, URL_RULES)).drop(
        "url"
    )


def find_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest for base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        _read_document_texts(spark, data_dir),
        f"{create_scratch_folder(spark, 'secrets')}/ledger",
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def round_trip_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    ranks_path = resolve_tokenizer_path(RANK_FILE, tokenizer_dir)
    tokens = byte_bpe.encode(
        _read_document_texts(spark, data_dir), ranks_path, packed=True
    )
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return byte_bpe.decode(tokens, ranks_path).select("doc_id", "n_tokens", *digests)


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose templates recur across the corpus from each document."""
    return drop_template_lines(_read_document_texts(spark, data_dir))


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents containing a benchmark item, with the item, position and match quality."""
    return find_benchmark_items(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of five folds held out."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS == 0
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(documents.filter(~is_held_out))
    texts = documents.select("doc_id", is_held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")
