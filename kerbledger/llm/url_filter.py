"""Match URLs against allowlists and blocklists by hashed expression, using only Spark built-ins.

An expression is a host followed by a path prefix, such as `example.org/en/`. Each URL is expanded
into candidate expressions. A semi join on short SHA-256 digest prefixes discards most candidates
using a table far smaller than the rules, and the full digests confirm the remaining matches.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    expr,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    sha2,
    struct,
    substring,
    translate,
    unhex,
)

from kerbledger.llm.rows import pack_rows, unpack_rows
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.sources.scratch import truncate_lineage

RULE_COLUMNS = {"verdict": "string", "host": "string", "path": "string"}
VERDICTS = ("allow", "block")
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _count_host_labels(host_column: str) -> Column:
    return regexp_count(host_column, lit(r"\.")) + 1


def _with_digest(df: DataFrame, expression: Column, prefix_bytes: int) -> DataFrame:
    prefix = conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("bigint")
    return df.withColumn("digest", unhex(sha2(expression, 256))).withColumn(
        "prefix", prefix
    )


def _hash_rules(rules_df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate and hash the valid rules, adding a `claim` struct that sorts by precedence."""
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    valid_df = (
        rules_df.select(host.alias("host"), path.alias("path"), "verdict")
        .filter((col("host") != "") & col("verdict").isin(*VERDICTS))
        .filter(col("path").rlike(r"^(/|\z)"))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("rule", concat("host", "path"))
    )
    lengths = (length(name).alias(f"{name}_length") for name in ("rule", "host"))
    return _with_digest(valid_df, col("rule"), prefix_bytes).select(
        "prefix",
        "digest",
        _count_host_labels("host").alias("labels"),
        length("path").alias("path_length"),
        struct(*lengths, "rule", "verdict").alias("claim"),
    )


def _build_lookup_expressions(
    urls_df: DataFrame, rules_df: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Expand each host and path into digests of its host suffix and path prefix combinations.

    Only label counts and path lengths that occur in the rules are generated, so the longest rule
    bounds the fan-out.
    """
    label_counts, path_lengths = rules_df.select(
        collect_set("labels"), collect_set("path_length")
    ).first()

    def explode_up_to(values, limit):
        return explode(
            F.filter(lit(values).cast("array<int>"), lambda value: value <= limit)
        )

    expanded_df = urls_df.withColumn(
        "labels", explode_up_to(label_counts, _count_host_labels("host"))
    ).withColumn("path_length", explode_up_to(path_lengths, length("path")))
    expression = expr(
        "concat(substring_index(host, '.', -labels), left(path, path_length))"
    )
    return _with_digest(expanded_df, expression, prefix_bytes).drop(
        "labels", "path_length"
    )


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default: str = "allow",
    url_column: str = "url",
    prefix_bytes: int = 4,
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` and `verdict`.

    The host runs from the first `://` to `/`, `?`, `#` or the end, with ASCII letters lowercased;
    the path continues to `?`, `#` or the end. A rule (`verdict`, `host`, `path`) matches its host
    and all subdomains if its path is a prefix of the URL's. The longest rule takes precedence, then
    the longer host, then `block`. With no match, `rule` is null and the verdict is `default`.

    A URL that is null or lacks `://` has an empty host and path. A null rule path is treated as
    empty. Rules with no host, an unknown verdict or a non-empty path without a leading slash are
    ignored. All rows are kept, including duplicates, as are all columns that are not overwritten.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"Expected a default among {VERDICTS} and a prefix of 1 to 7 bytes."
        )
    url = coalesce(url_column, lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2))
    packed_df = pack_rows(pages_df, host=_lower_ascii(host), path=path)

    hashed_rules_df = truncate_lineage(_hash_rules(rules_df, prefix_bytes))
    candidates_df = _build_lookup_expressions(
        packed_df.groupBy("host", "path").count(), hashed_rules_df, prefix_bytes
    )
    hits_df = truncate_lineage(
        join_lookup_table(
            candidates_df, hashed_rules_df.select("prefix"), ["prefix"], "left_semi", 32
        )
    )
    hit_counts_df = hits_df.groupBy("digest").agg(count("*").alias("hits"))
    matched_rules_df = truncate_lineage(
        hit_counts_df.join(hashed_rules_df.select("digest", "claim"), "digest")
    )
    rule_bytes = 160 + octet_length("claim.rule")
    best_matches_df = truncate_lineage(
        join_lookup_table(
            hits_df,
            matched_rules_df,
            ["digest"],
            row_bytes=rule_bytes,
            frequency="hits",
        )
        .groupBy("host", "path", "count")
        .agg(F.max("claim").alias("claim"))
    )
    match_bytes = rule_bytes + octet_length("host") + octet_length("path")
    return unpack_rows(
        join_lookup_table(
            packed_df,
            best_matches_df,
            ["host", "path"],
            "left",
            match_bytes,
            frequency="count",
        ),
        host=col("host"),
        path=col("path"),
        rule=col("claim.rule"),
        verdict=coalesce("claim.verdict", lit(default)),
    )
