"""Detect and remove boilerplate lines using log-parser-style template mining.

The parse tree has a fixed depth, as in He et al., "Drain" (2017): tokens containing a digit are
masked as `<*>`, then each line is assigned to a leaf by its token count and leading tokens. Drain
merges a leaf's lines sequentially. This module uses token voting instead, so the result is
order-independent and a skewed leaf is spread across many tasks: each line keeps the tokens that
occur most often at the same position within its leaf, and the rest become `<*>`. Lines whose
template recurs across documents are dropped.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    isnotnull,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from kerbledger.llm.near_duplicates import find_near_duplicate_groups
from kerbledger.llm.rows import pack_rows, unpack_rows
from kerbledger.operators.large_groups import join_lookup_table
from kerbledger.sources.scratch import truncate_lineage

WILDCARD = "<*>"
# Patterns for whitespace other than a single space, and for tokens that contain a digit.
IRREGULAR_WHITESPACE_PATTERN = r"\s{2,}|[^\S ]"
NUMERIC_TOKEN_PATTERN = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for template extraction and the recurrence threshold.

    The first `depth` tokens select the leaf. Lines with the same template match in at least
    `percent` of their tokens. A template is recurring if it appears in at least `min_documents`
    distinct texts. Exact duplicates count once, since exact deduplication is a separate step.

    Near-duplicates count separately, and removing their shared lines leaves fragments that are no
    longer similar. Set `spare_near_copies` if near-duplicate removal runs downstream: each cluster
    of near-duplicates then keeps its cluster-specific lines. Those lines are still removed from
    every text outside the cluster.
    """

    depth: int = 3
    percent: int = 70
    min_documents: int = 5
    spare_near_copies: bool = False

    def __post_init__(self):
        if self.depth < 1 or not 0 < self.percent <= 100 or self.min_documents < 2:
            raise ValueError(
                "Expected depth >= 1, percent in 1..100 and min_documents >= 2."
            )


def _hash_text(text: Column) -> Column:
    return unhex(md5(text))


def _mask_numeric_tokens(line: Column) -> Column:
    return regexp_replace(line, NUMERIC_TOKEN_PATTERN, WILDCARD)


def _explode_lines(texts: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return one row per whitespace-normalized `line`, with its `number` and parse tree `leaf`."""
    space_count = octet_length("line") - octet_length(replace("line", lit(" ")))
    leaf = xxhash64(
        space_count, _mask_numeric_tokens(substring_index("line", " ", config.depth))
    )
    return (
        texts.withColumns(
            {"text_key": _hash_text(col("text")), "parts": split("text", "\n")}
        )
        .select("text_key", posexplode_outer("parts").alias("number", "line"))
        .withColumn(
            "line", trim(regexp_replace("line", IRREGULAR_WHITESPACE_PATTERN, " "))
        )
        .withColumns({"leaf": leaf, "line_bytes": octet_length("line")})
    )


def _suspects(texts: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return masked candidate lines from leaves with enough lines for a template to recur."""
    lines = _explode_lines(texts, config)
    leaves = lines.groupBy("leaf").count().filter(col("count") >= config.min_documents)
    return (
        join_lookup_table(
            lines, truncate_lineage(leaves), ["leaf"], "left_semi", frequency="count"
        )
        .withColumn("line", _mask_numeric_tokens(col("line")))
        .withColumn("wording", xxhash64("line"))
    )


def _extract_templates(candidates: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the `template` and line count (`lines`) for each distinct masked line (`wording`)."""
    line_counts = candidates.groupBy("leaf", "wording", "line").agg(
        count("*").alias("lines")
    )
    exploded_tokens = posexplode(split("line", " ")).alias("place", "token")
    tokens = (
        truncate_lineage(line_counts)
        .select("leaf", "wording", "lines", exploded_tokens)
        .withColumn("slot", xxhash64("leaf", "place", "token"))
    )
    shared_slots = truncate_lineage(tokens.groupBy("slot").count().filter("count > 1"))
    shared_slots = shared_slots.withColumn("votes", col("count"))
    token_votes = struct("place", "token", coalesce("votes", lit(1)).alias("votes"))
    min_constant_tokens = ceil(
        size("tokens").cast("bigint") * config.percent / 100
    ).cast("int")
    # Without the explode, Spark would inline the sort into `mask_rare_token` and rerun it per token.
    min_votes = explode(
        F.slice(sort_array("tokens.votes", asc=False), min_constant_tokens, 1)
    )

    def mask_rare_token(entry):
        return when(entry.votes >= col("enough"), entry.token).otherwise(WILDCARD)

    return (
        join_lookup_table(
            tokens, shared_slots, ["slot"], "left", row_bytes=48, frequency="count"
        )
        .groupBy("wording", "lines")
        .agg(sort_array(collect_list(token_votes)).alias("tokens"))
        .withColumn("enough", min_votes)
        .withColumn("template", array_join(transform("tokens", mask_rare_token), " "))
        .select(
            "wording", "lines", "template", xxhash64("template").alias("template_key")
        )
    )


def _mine_templates(
    texts: DataFrame, config: TemplateConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the templates, their occurrences in each distinct text, and the recurring subset."""
    candidates = truncate_lineage(_suspects(texts.toDF("text").dropna(), config))
    templates = truncate_lineage(_extract_templates(candidates, config)).filter(
        col("template").rlike(r"\p{L}")
    )
    occurrences = truncate_lineage(
        join_lookup_table(
            candidates, templates.drop("template"), ["wording"], frequency="lines"
        )
        .groupBy("template_key", "text_key", "number", "line_bytes")
        .agg(count("*").alias("copies"))
    )
    recurring = (
        occurrences.groupBy("template_key")
        .agg(
            count_distinct("text_key").alias("documents"),
            F.sum("copies").alias("lines"),
        )
        .filter(col("documents") >= config.min_documents)
    )
    return templates, occurrences, truncate_lineage(recurring)


def _with_remaining_text(
    documents: DataFrame, lines_to_drop: DataFrame, text_column: str
) -> DataFrame:
    """Pack each row and add its dropped line `numbers` (null if none) and remaining text (`rest`)."""
    drops_by_text = lines_to_drop.groupBy("text_key", "copies").agg(
        collect_list("number").alias("numbers")
    )
    packed = pack_rows(documents, text_key=_hash_text(col(text_column)))
    row_bytes = 96 + 4 * size("numbers")
    joined = join_lookup_table(
        packed,
        truncate_lineage(drops_by_text),
        ["text_key"],
        "left",
        row_bytes,
        frequency="copies",
    )
    text = col("row")[text_column]
    has_dropped_lines = isnotnull("numbers")
    retained_numbers = array_except(sequence(lit(0), size("parts") - 1), "numbers")
    remaining_text = array_join(
        transform(retained_numbers, lambda number: get("parts", number)), "\n"
    )
    with_parts = joined.withColumn("parts", when(has_dropped_lines, split(text, "\n")))
    return with_parts.withColumn(
        "rest", when(has_dropped_lines, remaining_text).otherwise(text)
    )


def _cluster_near_duplicates(texts: DataFrame, lines_to_drop: DataFrame) -> DataFrame:
    """Return `text_bytes` and the cluster id (`family`) per `view` for texts with recurring lines.

    The original texts are always compared. Because boilerplate can mask similarity, they are also
    compared with their recurring lines removed, provided more than half of the text remains.
    """
    text = col("row")["text"]
    remaining_text = col("rest")
    # Reversing preserves similarity between stripped texts and stops them matching their originals.
    reversed_text = when(
        octet_length(remaining_text) > octet_length(text) / 2, reverse(remaining_text)
    )
    exploded_views = posexplode(array(text, reversed_text)).alias("view", "text")
    views = truncate_lineage(
        _with_remaining_text(texts.toDF("text"), lines_to_drop, "text")
        .filter(isnotnull("numbers"))
        .select("text_key", octet_length(text).alias("text_bytes"), exploded_views)
        .withColumn("id", monotonically_increasing_id())
    )
    return truncate_lineage(
        views.join(find_near_duplicate_groups(views, id_column="id"), "id")
        .select("text_key", "text_bytes", "view", col("component_id").alias("family"))
        .distinct()
    )


def _find_exempt_lines(
    lines_to_drop: DataFrame, members: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return the `text_key` and `number` of lines specific to their text's near-duplicate cluster.

    A line shared within a cluster is exempt if it stops recurring when each cluster counts as one
    text. Lines that still recur are exempt only if the cluster has most of the texts containing
    them and they make up most of its bytes, as when other texts quote a heavily duplicated one.
    """
    member_lines = lines_to_drop.join(members, "text_key")
    line_bytes = F.sum("line_bytes").alias("line_bytes")
    cluster_stats = truncate_lineage(
        member_lines.groupBy("template_key", "view", "family").agg(
            count_distinct("text_key").alias("texts"), line_bytes
        )
    )
    template_stats = cluster_stats.groupBy("template_key", "view").agg(
        (count("*") >= config.min_documents).alias("recurs"),
        F.sum("texts").alias("holders"),
    )
    shared = cluster_stats.filter("texts > 1").join(
        template_stats, ["template_key", "view"]
    )
    quoted = shared.filter("recurs and 2 * texts > holders")
    source_clusters = (
        quoted.groupBy("family")
        .agg(line_bytes)
        .join(
            members.groupBy("family").agg(F.sum("text_bytes").alias("text_bytes")),
            "family",
        )
        .filter("2 * line_bytes > text_bytes")
    )
    exempt = shared.filter("not recurs").unionByName(
        quoted.join(source_clusters, "family", "left_semi")
    )
    join_keys = ["template_key", "family"]
    lines = join_lookup_table(
        member_lines,
        truncate_lineage(exempt.select(*join_keys, "texts")),
        join_keys,
        frequency="texts",
    )
    return lines.select("text_key", "number")


def find_recurring_templates(
    documents: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Return each `template` that `drop_template_lines` would drop, with document and line counts."""
    templates, _, recurring = _mine_templates(documents.select(text_column), config)
    distinct_templates = templates.select("template_key", "template").distinct()
    return recurring.join(distinct_templates, "template_key").select(
        "template", "documents", "lines"
    )


def drop_template_lines(
    documents: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Remove lines matching recurring templates from each row's text and add `lines_dropped`.

    Lines are delimited by line feeds and can be any length. Retained lines are unchanged, and
    templates with no letters, such as blank lines and numeric rows, are never dropped. Null text
    stays null, and a text whose lines are all dropped becomes empty. Tokens with tied votes are all
    kept in the template, and duplicate rows get the same result. Other columns pass through, except
    that an existing `lines_dropped` is replaced. Empty input returns an empty result.
    """
    texts = documents.select(text_column)
    _, occurrences, recurring = _mine_templates(texts, config)
    lines_to_drop = join_lookup_table(
        occurrences, recurring, ["template_key"], "left_semi", frequency="lines"
    )
    if config.spare_near_copies and not recurring.isEmpty():
        exempt_lines = _find_exempt_lines(
            lines_to_drop, _cluster_near_duplicates(texts, lines_to_drop), config
        )
        lines_to_drop = lines_to_drop.join(
            exempt_lines, ["text_key", "number"], "left_anti"
        )

    has_dropped_lines = isnotnull("numbers")
    return unpack_rows(
        _with_remaining_text(documents, lines_to_drop, text_column),
        **{text_column: col("rest")},
        lines_dropped=when(has_dropped_lines, size("numbers"))
        .otherwise(0)
        .cast("bigint"),
    )
