"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1 and -1 bits. For each bit, a logistic regression on hashed
character n-grams separates the +1 languages from the rest. A text is assigned the language whose
codeword has the lowest loss, with each bit weighted by its reliability for that language
(Escalera et al., "On the Decoding Process in Ternary Error-Correcting Output Codes", 2010).
"""

from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from kerbledger.llm.batches import iter_strings, with_arrow_columns
from kerbledger.sources.scratch import truncate_lineage

UNDETERMINED = "und"
FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 3
# Long texts are hashed in chunks of this many characters.
CHUNK = 1 << 18
# With this many languages the model takes 64 MB, and every task gets a copy.
MAX_LANGUAGES = 256
# Up to this many languages, use an exhaustive code with one bit per binary split.
MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
ROWS_PER_SHARD = 2000
EPOCHS = 6
LEARNING_RATE = 2.0


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword row per language. Any two differ in over half of their bits."""
    if num_languages <= MAX_EXHAUSTIVE_CODE_LANGUAGES:
        rows = [(1 << i) >> 1 for i in range(num_languages)]
    else:
        rows = list(range(num_languages))
    columns = np.arange(1, 1 << max([1, *rows]).bit_length())
    parities = np.bitwise_count(np.array(rows, int)[:, None] & columns) % 2
    return 1 - 2 * parities.astype(np.float32)


def _hash_ngrams(text: str, num_starts: int) -> np.ndarray:
    """Return the feature indices of the n-grams that start in the first `num_starts` characters."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    hashes, buckets = np.zeros_like(code_points), []
    for offset in range(MAX_NGRAM_LENGTH):
        shifted = code_points[offset:]
        hashes = (hashes[: shifted.size] + shifted) * 0x9E3779B1
        buckets.append(hashes[:num_starts] >> 32 - FEATURE_BITS)
    return np.concatenate(buckets)


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Convert a full text to a sparse unit vector of hashed n-grams.

    Returns the feature indices and the square roots of their relative frequencies.
    """
    text = f" {text.lower()} "
    if len(text) <= CHUNK:
        indices, counts = np.unique(_hash_ngrams(text, CHUNK), return_counts=True)
    else:
        chunks = (
            text[start : start + CHUNK + MAX_NGRAM_LENGTH]
            for start in range(0, len(text), CHUNK)
        )
        histogram = sum(
            np.bincount(_hash_ngrams(chunk, CHUNK), None, 1 << FEATURE_BITS)
            for chunk in chunks
        )
        indices = np.flatnonzero(histogram)
        counts = histogram[histogram > 0]
    return indices.astype(np.int32), np.sqrt(counts / counts.sum(), dtype=np.float32)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """An ECOC model: `languages`, classifier `weights` (features x bits) and `reliability`.

    `reliability` is the training accuracy of each bit's classifier for each language.
    """

    languages: tuple[str, ...]
    weights: np.ndarray
    reliability: np.ndarray

    def margins(self, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each classifier's log odds of +1, given feature indices (`numbers`) and values."""
        return values @ self.weights.take(numbers, axis=0)

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language probabilities using weighted logistic loss."""
        bit_weights = self.reliability / self.reliability.mean(axis=1, keepdims=True)
        is_positive = build_codewords(len(self.languages)) > 0
        loss = np.logaddexp(0, -margins) @ (bit_weights * is_positive).T
        loss += np.logaddexp(0, margins) @ (bit_weights * ~is_positive).T
        likelihoods = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def _sample_training_data(
    labelled: DataFrame, language_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample up to `per_language` distinct texts per language by hash and extract their features."""

    def featurize_batch(texts):
        return zip(*map(features, iter_strings(texts)))

    label = array_position(lit(list(language_counts)), col("language")).cast("int") - 1
    label_count = lit(list(language_counts.values()))[col("label")]
    sample = (
        labelled.select(label.alias("label"), xxhash64("text").alias("lot"), "text")
        .filter(pmod("lot", label_count) < 2 * per_language)
        .filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        .filter(col("place") <= per_language)
    )
    output_types = {"numbers": "array<int>", "values": "array<float>"}
    return with_arrow_columns(
        sample, featurize_batch, ["text"], output_types, drops=["text"]
    )


def _to_sparse_vectors(
    numbers: pa.Array, values: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    return [
        (indices.values.to_numpy(), data.values.to_numpy())
        for indices, data in zip(numbers, values)
    ]


def _fit_bit_classifiers(sample: DataFrame, code: np.ndarray) -> np.ndarray:
    """Train all classifiers with SGD on each shard of the sample, then average the weights."""
    num_shards = ceil(sample.count() / ROWS_PER_SHARD) or 1
    shape = (1 << FEATURE_BITS, code.shape[1])

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("lot", "ascending"), ("label", "ascending")])
        examples = list(
            zip(
                _to_sparse_vectors(shard["numbers"], shard["values"]),
                code[shard["label"]],
            )
        )
        weights = np.zeros(shape, np.float32)
        for _ in range(EPOCHS):
            for (indices, values), target in examples:
                error = (target - np.tanh(values @ weights[indices] / 2)) / 2
                weights[indices] += LEARNING_RATE * np.outer(values, error)
        nonzero_indices = np.flatnonzero(weights)
        return pa.table(
            {"cell": nonzero_indices, "weight": weights.ravel()[nonzero_indices]}
        )

    weight_sums = (
        sample.withColumn("shard", col("place") % num_shards)
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "cell bigint, weight float")
        .groupBy("cell")
        .agg(F.sum(col("weight").cast("decimal(18,8)")).cast("float").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(shape, np.float32)
    weights.ravel()[weight_sums["cell"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_shards
    )
    return weights


def _compute_bit_reliability(
    sample: DataFrame, model: LanguageModel, code: np.ndarray
) -> np.ndarray:
    def evaluate_batch(numbers, values, labels):
        margins = np.array(
            [model.margins(*vector) for vector in _to_sparse_vectors(numbers, values)]
        )
        return [list(margins * code[labels.to_numpy()] > 0)]

    input_columns = ["numbers", "values", "label"]
    evaluated = with_arrow_columns(
        sample,
        evaluate_batch,
        input_columns,
        {"bits": "array<boolean>"},
        drops=input_columns[:2],
    )
    accuracies = (
        evaluated.select("label", posexplode("bits").alias("bit", "right"))
        .groupBy("label", "bit")
        .agg((count_if("right") + 1) / (count("*") + 2))
    )
    reliability = np.full(code.shape, 0.5)
    for label, bit, accuracy in accuracies.collect():
        reliability[label, bit] = accuracy
    return reliability


def fit_language_model(
    documents: DataFrame,
    per_language: int = 2000,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Train a model on up to `per_language` labelled texts per language, without truncation.

    Rows with a null label or no letters are skipped, and duplicate rows count once. Only the text
    and label columns are read. If no row is labelled, the returned model has no languages.
    """
    labelled = documents.select(col(label_column).cast("string"), text_column)
    labelled = labelled.toDF("language", "text").dropna(subset="language")
    count_rows = (
        labelled.groupBy("language").count().orderBy("language").take(MAX_LANGUAGES + 1)
    )
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} holds more than {MAX_LANGUAGES} languages.")
    language_counts = dict(count_rows)
    code = build_codewords(len(count_rows))
    model = LanguageModel(
        tuple(language_counts), np.zeros((0, code.shape[1])), np.ones(code.shape)
    )
    if not language_counts:
        return model
    sample = truncate_lineage(
        _sample_training_data(labelled, language_counts, per_language)
    )
    model = replace(model, weights=_fit_bit_classifiers(sample, code))
    return replace(model, reliability=_compute_bit_reliability(sample, model, code))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    min_score_gap: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Add the predicted language (`lang_pred`), its `score` from 0 to 1, and an `ambiguous` flag.

    A prediction is ambiguous if the top two scores differ by less than `min_score_gap`; ties go to
    the language that sorts first. Null texts and texts with no letters are labelled `und` with
    score 0 and flagged as ambiguous, as are all texts if the model has no languages. Each row is
    classified independently on its full text. Other columns are preserved unless an output column
    has the same name.
    """

    def predict_batch(texts):
        predictions = np.full(len(texts), UNDETERMINED, object)
        top_scores = np.zeros((len(texts), 2))
        margins = {
            row_index: model.margins(*features(text))
            for row_index, text in enumerate(iter_strings(texts))
            if model.languages and any(map(str.isalpha, text))
        }
        if row_indices := list(margins):
            probabilities = model.decode(np.array(list(margins.values())))
            predictions[row_indices] = np.array(model.languages, object)[
                probabilities.argmax(axis=1)
            ]
            top_scores[row_indices] = np.sort(np.pad(probabilities, [(0, 0), (1, 0)]))[
                :, -2:
            ]
        second_score, best_score = top_scores.T
        return (
            predictions,
            best_score,
            (best_score - second_score < min_score_gap) | (best_score == 0),
        )

    output_types = {"lang_pred": "string", "score": "double", "ambiguous": "boolean"}
    return with_arrow_columns(documents, predict_batch, [text_column], output_types)
