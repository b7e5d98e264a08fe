"""Detect exact and near-duplicate benchmark items in documents using only built-in Spark functions.

1. Filter out documents that share too few shingles with any item to reach the similarity threshold.
2. Scan the rest with sliding windows that start at every word, using the items' window widths.
3. Index each item by all of its windows of its assigned width.
4. Join on blocks of the windows' SimHash fingerprints to find all pairs within a Hamming radius.
5. Verify each candidate by comparing the shingles of the item and the aligned document span.

Multi-line items are also searched for by their parts, since a document may quote only the
question, or boilerplate removal may have dropped the inner lines.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log1p,
    lower,
    md5,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from kerbledger.llm.rows import pack_rows, unpack_rows
from kerbledger.llm.simhash import (
    BLOCKS,
    generate_probe_masks,
    compute_block_keys,
    compute_window_fingerprints,
)
from kerbledger.operators.large_groups import join_lookup_table, with_overall_place
from kerbledger.sources.scratch import truncate_lineage

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SearchConfig:
    """Thresholds and limits for matching benchmark items.

    `similarity` is the minimum weighted Jaccard similarity. `radius` is the maximum Hamming
    distance between 64-bit fingerprints, for both items and their parts; an edited copy is missed
    only if none of its windows is within that distance. Passages shorter than `min_words` words are
    ignored because they can match any text by chance. Items longer than `widest` shingles are
    searched for by all their windows of that width. About `index_rows` keys are broadcast per
    pass; a larger index takes multiple passes.
    """

    radius: int = 11
    similarity: float = 0.75
    min_words: int = 8
    widest: int = 63
    index_rows: int = 1_000_000

    def __post_init__(self):
        if self.min_words < 2 or self.radius < 0 or self.widest < self.places:
            raise ValueError(
                "Expected min_words >= 2, radius >= 0 and widest >= places."
            )

    @property
    def places(self) -> int:
        """The minimum number of windows per item. Each is a chance to match an edited copy."""
        return 4 if self.min_words >= 7 else 1

    def width(self, shingles: Column) -> Column:
        """Return the widest odd window that fits an item at `places` consecutive word offsets."""
        step = max(self.places, 2)
        max_width = least(shingles - self.places + 1, lit(self.widest))
        return max_width - pmod(max_width + 1, lit(step))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def _build_shingles(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return array_distinct(array_compact(bigrams))


def _with_word_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn("hashes", transform("words", lambda word: xxhash64(word)))


def _extract_passages(benchmark: DataFrame, config: SearchConfig) -> DataFrame:
    """Extract the search passages per `item_id`: `words`, their hash (`item`) and `is_whole`.

    Passages are the full item, each of its lines, and its first and last lines combined. Partial
    passages shared by several items, such as an instruction, identify no item and are dropped.
    """
    lines = split("text", "\n")
    outer_lines = when(size(lines) > 2, concat_ws(" ", lines[0], element_at(lines, -1)))
    passages = truncate_lineage(
        benchmark.select("item_id", "text")
        .withColumn("origin", xxhash64(_extract_words(col("text"))))
        .withColumn("text", explode(concat(array("text", outer_lines), lines)))
        .select("item_id", "origin", _extract_words(col("text")).alias("words"))
        .filter(size("words") >= config.min_words)
        .withColumn("item", xxhash64("words"))
    )
    is_unique = (F.min("origin") == F.max("origin")).alias("is_unique")
    return (
        passages.join(passages.groupBy("item").agg(is_unique), "item")
        .withColumn("is_whole", col("item") == col("origin"))
        .filter("is_whole or is_unique")
        .select("item_id", "item", "words", "is_whole")
        .distinct()
    )


def _build_item_windows(
    items: DataFrame, config: SearchConfig
) -> tuple[DataFrame, list[int]]:
    """Return all item windows with a `running_total` of index keys, and the distinct widths."""
    sized_items = _with_word_hashes(items).withColumns(
        {"length": size("words"), "own_width": config.width(size("words") - 1)}
    )
    widths = sorted(
        row.own_width for row in sized_items.select("own_width").distinct().collect()
    ) or [1]
    last_start = col("length") - 1 - col("own_width")
    window_starts = sized_items.withColumn(
        "start", explode(sequence(lit(0), last_start))
    )
    keys_per_window = lit(BLOCKS * len(generate_probe_masks(config.radius)))
    windows = (
        compute_window_fingerprints(window_starts, widths)
        .filter("width = own_width")
        .select("item", "length", "width", "start", "fingerprint", keys_per_window)
        .toDF("item", "length", "width", "offset", "item_fingerprint", "keys")
    )
    return (
        with_overall_place(
            truncate_lineage(windows), ["item", "offset"], weight="keys"
        ),
        widths,
    )


def _find_candidate_spans(
    texts: DataFrame, items: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the `id`, `item`, `position` and words (`span`) of each candidate match."""
    item_windows, widths = _build_item_windows(items, config)
    probe_masks = lit(generate_probe_masks(config.radius))
    index = (
        item_windows.withColumn(
            "key", explode(compute_block_keys(col("item_fingerprint"), col("width")))
        )
        .withColumn("flip", explode(probe_masks))
        .withColumn("key", col("key").bitwiseXOR(col("flip")))
    )

    last_start = greatest(size("hashes") - 1 - widths[0], lit(0))
    window_starts = _with_word_hashes(
        texts.select("id", _extract_words(col("text")).alias("words"))
    ).withColumn("start", explode(sequence(lit(0), last_start)))
    probes = compute_window_fingerprints(window_starts, widths).withColumn(
        "key", explode(compute_block_keys(col("fingerprint"), col("width")))
    )
    hamming_distance = bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint")))
    aligned_start = col("start") - col("offset")
    position = greatest(aligned_start, lit(0))
    span = F.slice("words", position + 1, aligned_start + col("length") - position)

    def probe_index_batch(batch_start):
        index_batch = index.filter(
            col("running_total").between(
                batch_start, batch_start + config.index_rows - 1
            )
        )
        candidates = probes.join(broadcast(index_batch), "key").filter(
            hamming_distance <= config.radius
        )
        spans = candidates.select(
            "id", "item", position.alias("position"), span.alias("span")
        )
        return truncate_lineage(spans)

    num_keys = item_windows.select(F.sum("keys")).first()[0] or 1
    batch_results = map(probe_index_batch, range(1, num_keys + 1, config.index_rows))
    return reduce(DataFrame.union, batch_results).distinct()


def _compute_shingle_weights(items: DataFrame) -> DataFrame:
    """Compute each item's shingle `weights` and the weight of shingles not in it (`foreign`).

    Weights are inverse document frequencies (IDF) across items, stored as integer thousandths so
    that sums are exact. This downweights wording shared by many items, such as an instruction.
    """
    num_items = items.filter("is_whole").count()

    def compute_idf(doc_frequency):
        return F.round(1000 * log1p(num_items / doc_frequency)).cast("bigint")

    shingles = items.withColumn("shingle", explode(_build_shingles(col("words")))).drop(
        "words"
    )
    idf = compute_idf(greatest(count_if("is_whole"), lit(1))).alias("weight")
    shingle_stats = shingles.groupBy("shingle").agg(count("*").alias("count"), idf)
    row_bytes = 64 + octet_length("shingle")
    return (
        join_lookup_table(
            shingles,
            truncate_lineage(shingle_stats),
            ["shingle"],
            row_bytes=row_bytes,
            frequency="count",
        )
        .groupBy("item")
        .agg(
            collect_list(struct("shingle", "weight")).alias("weights"),
            F.sum(row_bytes).alias("bytes"),
        )
        .withColumn("foreign", compute_idf(lit(1)))
    )


def _select_rare_shingles(weights: DataFrame, config: SearchConfig) -> DataFrame:
    """Return each item's rarer shingles as hashes, and the total `weight` `needed` for a match.

    A span that reaches the similarity threshold contains at least that fraction of the item's
    weight. The most common shingles, up to half of that fraction, are assumed to be in every text.
    """
    item_window = Window.partitionBy("item")
    total_weight = F.sum("weight").over(item_window)
    min_weight = floor(total_weight * config.similarity)
    cumulative_weight = F.sum("weight").over(item_window.orderBy("weight", "shingle"))
    return (
        weights.select("item", inline("weights"))
        .withColumns(
            {
                "slack": total_weight - min_weight,
                "is_telling": 2 * cumulative_weight > min_weight,
            }
        )
        .filter("is_telling")
        .withColumns(
            {"shingle": xxhash64("shingle"), "needed": total_weight - col("slack")}
        )
        .select("shingle", "item", "weight", "needed")
    )


def _suspects(texts: DataFrame, weights: DataFrame, config: SearchConfig) -> DataFrame:
    """Prefilter to texts with enough shingle overlap with an item. No others can contain a match."""
    if config.similarity <= 0:
        return texts
    rare_shingles = truncate_lineage(_select_rare_shingles(weights, config))
    keyed_texts = texts.withColumn("text_key", xxhash64("text"))
    bigram = concat("word", lit(" "), get("words", col("at") + 1))
    shingles = (
        keyed_texts.select("text_key", _extract_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("at", "word"))
        .select("text_key", xxhash64(bigram).alias("shingle"))
    )
    matched_shingles = join_lookup_table(
        shingles, rare_shingles, ["shingle"], "left_semi", row_bytes=32
    )
    min_count = F.min("count").alias("count")
    candidate_keys = truncate_lineage(
        join_lookup_table(
            matched_shingles.groupBy("text_key", "shingle").count(),
            rare_shingles,
            ["shingle"],
        )
        .groupBy("text_key", "item", "needed")
        .agg(F.sum("weight").alias("weight"), min_count)
        .filter("weight >= needed")
        .groupBy("text_key")
        .agg(min_count)
    )
    candidate_texts = join_lookup_table(
        keyed_texts, candidate_keys, ["text_key"], "left_semi", frequency="count"
    )
    return truncate_lineage(candidate_texts.drop("text_key"))


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, config: SearchConfig
) -> DataFrame:
    """Return the best match per `id` and `item_id`, with `position`, `n_words` and `similarity`."""
    passages = truncate_lineage(_extract_passages(benchmark, config))
    items = truncate_lineage(passages.drop("item_id").distinct())

    def sum_weights(weights):
        return aggregate(weights, expr("0L"), lambda acc, entry: acc + entry.weight)

    weights = truncate_lineage(_compute_shingle_weights(items))
    candidate_texts = _suspects(texts, weights, config)
    spans = _find_candidate_spans(candidate_texts, items, config).withColumn(
        "found", _build_shingles(col("span"))
    )
    overlaps = join_lookup_table(
        spans, weights, ["item"], row_bytes=col("bytes")
    ).withColumn(
        "shared",
        F.filter("weights", lambda entry: array_contains("found", entry.shingle)),
    )
    union_weight = sum_weights("weights") + (size("found") - size("shared")) * col(
        "foreign"
    )
    similarity = sum_weights("shared") / union_weight
    item_lookup = passages.select("item", "item_id", size("words").alias("n_words"))
    sort_key = struct("n_words", "similarity", -col("position"), "position")
    best_match = F.max(when(col("similarity") >= config.similarity, sort_key)).alias(
        "best"
    )
    return (
        join_lookup_table(
            overlaps.withColumn("similarity", similarity), item_lookup, ["item"]
        )
        .groupBy("id", "item_id")
        .agg(best_match)
        .filter(isnotnull("best"))
        .select("id", "item_id", "best.position", "best.n_words", "best.similarity")
    )


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document id and matched `item_id`. Clean documents produce no rows.

    `benchmark` has the columns `item_id` and `text`. Words are lowercased runs of letters and
    digits, so matching ignores punctuation and spacing. A verbatim occurrence is always found,
    however long the item or the text. `n_words` is the length of the item or, for a partial match,
    of its longest matched part. `similarity` is the best span's score and `position` its zero-based
    word offset; ties go to the earliest span.

    Null and empty texts never match. Rows with the same id, including null, are reported together.
    Other columns are ignored. If either input is empty, the result is empty.
    """
    texts = documents.select(id_column, text_column).toDF("id", "text")
    return _find_matches(texts, benchmark, config).withColumnRenamed("id", id_column)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: SearchConfig = SearchConfig(),
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose text has a match according to `find_benchmark_items`, regardless of id."""
    text = col(text_column)
    packed_rows = pack_rows(documents, id=unhex(md5(text)), text=text)
    matches = _find_matches(packed_rows.select("id", "text"), benchmark, config)
    contaminated_ids = truncate_lineage(matches.select("id").distinct())
    return unpack_rows(
        join_lookup_table(packed_rows, contaminated_ids, ["id"], "left_anti")
    )
