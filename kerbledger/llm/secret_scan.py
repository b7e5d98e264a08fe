"""Incrementally scan every version of every text for credentials.

Each version's text is a blob, content-addressed by its SHA-256 digest. The ledger is a Parquet
directory that records the rule versions each blob was scanned with and the match offsets; it stores
no text. A run scans only the (blob, rule version) pairs missing from the ledger, appends the
results, and reports findings for every path that references the blob. Ledger rows are
self-contained and duplicates are harmless, so an interrupted run can safely be retried.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from hashlib import sha256

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    element_at,
    flatten,
    inline,
    isnull,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from kerbledger.llm.batches import with_arrow_columns
from kerbledger.llm.rows import unpack_rows
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.schemas import to_ddl
from kerbledger.sources import files
from kerbledger.sources.scratch import truncate_lineage
from kerbledger.sources.tables import literal_table

SCAN_SCHEMA = {
    "rule_versions": "array<bigint>",
    "matches": "array<struct<rule_version: bigint, start: bigint, end: bigint>>",
}
LEDGER_SCHEMA = {"blob": "binary", **SCAN_SCHEMA}


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one `kind` of secret. `pattern` must be valid in both `re` and RE2.

    Matches are found left to right without overlap, then discarded if their capture `group` is
    shorter than `min_length`. Character classes and case folding are ASCII-only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields that changes whenever the rule changes."""
        return int.from_bytes(
            sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Return the start and end offsets of each match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Credential assignments, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# The base rules plus the published formats of common keys and tokens.
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY( BLOCK)?-----"),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"\beyJ[\w-]{8,500}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer +[\w.~+/-]{32,}=*"),
    SecretRule("url_login", r"://[^\s:/@]{1,100}:[^\s/@]{3,100}@"),
)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the scan ledger, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, ledger_dir):
        return literal_table(spark, LEDGER_SCHEMA)
    return spark.read.schema(to_ddl(LEDGER_SCHEMA)).parquet(ledger_dir)


def _scan(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan each blob's `text` with the rule versions not in `seen` and return new ledger rows."""
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batch(texts, scanned_versions):
        pending_versions = [
            sorted(rules_by_version.keys() - set(scanned or ()))
            for scanned in scanned_versions.to_pylist()
        ]
        matches = [[] for _ in pending_versions]
        for version, rule in rules_by_version.items():
            if row_indices := [
                index
                for index, pending in enumerate(pending_versions)
                if version in pending
            ]:
                # Use RE2 as a fast prefilter, then `re` to get the match offsets.
                hits = pc.match_substring_regex(
                    texts.take(row_indices), rule.pattern
                ).to_pylist()
                for index in (index for index, hit in zip(row_indices, hits) if hit):
                    matches[index] += [
                        (version, *span) for span in rule.spans(texts[index].as_py())
                    ]
        return pending_versions, matches

    inputs = ["text", "seen"]
    return with_arrow_columns(
        blobs.select("blob", *inputs), scan_batch, inputs, SCAN_SCHEMA, drops=inputs
    )


def _get_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return `findings` for each blob matching any of `rules`, sorted by start offset, then rule."""
    versions = lit([rule.version for rule in rules]).cast("array<bigint>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def to_finding(match):
        kind = element_at(kinds, match.rule).alias("kind")
        return struct(kind, match.start.alias("start"), match.end.alias("end"))

    sorted_matches = sort_array(collect_set(struct("start", "rule", "end")))
    return (
        ledger.select("blob", inline("matches"))
        .withColumn("rule", array_position(versions, col("rule_version")).cast("int"))
        .filter("rule > 0")
        .groupBy("blob")
        .agg(transform(sorted_matches, to_finding).alias("findings"))
    )


def scan_secrets(
    text_versions: DataFrame,
    ledger_dir: str,
    rules: Sequence[SecretRule] = RULES,
    path_columns: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Update the ledger and return each row's path columns, `blob` and `findings`.

    `path_columns` identify where a version came from, such as a file name and revision. `blob` is
    the text's hex digest. `findings` lists `kind`, `start` and `end` (in code points, end
    exclusive), sorted by start offset and then rule order. Spans of different kinds may overlap.

    Texts are scanned in full, and null text is treated as empty. Null and duplicate paths are
    reported like any other. Other columns are ignored. Empty input returns an empty result.
    """
    spark = text_versions.sparkSession
    text = coalesce(text_column, lit(""))
    hashed = text_versions.select(
        struct(*path_columns).alias("row"),
        xxhash64(*path_columns).alias("holder"),
        unhex(sha2(text, 256)).alias("blob"),
        text.alias("text"),
    )
    paths = truncate_lineage(hashed.drop("text"))
    blobs = paths.groupBy("blob").agg(
        F.min("holder").alias("holder"), count("*").alias("count")
    )

    scanned_versions = array_distinct(flatten(collect_set("rule_versions"))).alias(
        "seen"
    )
    scanned_blobs = read_ledger(spark, ledger_dir).groupBy("blob").agg(scanned_versions)
    pending_versions = array_except(
        lit([rule.version for rule in rules]).cast("array<bigint>"), "seen"
    )
    pending = blobs.join(scanned_blobs, "blob", "left").filter(
        isnull("seen") | (size(pending_versions) > 0)
    )
    row_bytes = 128 + 8 * coalesce(array_size("seen"), lit(0))
    # Take each blob's text from a single path to avoid grouping or scanning duplicates.
    blobs_to_scan = join_lookup_table(
        hashed,
        truncate_lineage(pending.drop("count")),
        ["blob", "holder"],
        "inner",
        row_bytes,
    )
    _scan(blobs_to_scan, rules).write.mode("append").parquet(ledger_dir)

    blob_findings = _get_findings(read_ledger(spark, ledger_dir), rules).join(
        blobs.drop("holder"), "blob"
    )
    row_bytes = 128 + 64 * size("findings")
    return unpack_rows(
        join_lookup_table(
            paths,
            truncate_lineage(blob_findings),
            ["blob"],
            "left",
            row_bytes,
            frequency="count",
        ),
        blob=lower(F.hex("blob")),
        findings=coalesce("findings", array()),
    )
