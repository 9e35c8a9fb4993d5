"""A toxicity classifier on character n-grams scaled by naive Bayes (Wang and Manning, 2012).

Training counts hashed n-grams in every labelled text, selects those that are significantly more
frequent in toxic text, scales each by its log-count ratio and fits a logistic regression. The model
stores one weight per selected n-gram, so scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardrisk.llm.blocks import text_blocks
from cardrisk.llm.frames import (
    limit_arrow_batch_size,
    repartition_small_input,
    materialize,
)
from cardrisk.operators.arrow_arrays import to_list_array
from cardrisk.operators.joins import broadcast_if_small

NGRAM_SIZES = (3, 4, 5)
_FEATURE_BITS = 22
N_FEATURES = 1 << _FEATURE_BITS
# The row index within a block and the feature index are packed into one 32-bit key.
_BLOCK_ROWS = 1 << (32 - _FEATURE_BITS)
_BLOCK_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Critical value of the likelihood-ratio statistic at p = 0.001.
_MIN_SIGNIFICANCE = 10.83
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model of toxicity log-odds: ``bias`` plus weighted, log-scaled hashed n-gram counts."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

        The score depends only on the full text, so ids may be null or duplicated. A null or empty
        text is scored from the bias alone. Empty input produces empty output. Other columns are
        preserved unless their names collide with an output column.
        """

        @F.arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_mask = _build_feature_mask(self.features)
            for texts in batches:
                for block in text_blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS):
                    rows, features, values = count_ngrams(block, feature_mask)
                    terms = (
                        values * self.weights[np.searchsorted(self.features, features)]
                    )
                    log_odds = self.bias + np.bincount(rows, terms, len(block))
                    yield pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        limit_arrow_batch_size(docs.sparkSession)
        scored = repartition_small_input(docs).withColumn(
            "score", predict_probability("text")
        )
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    min_log_ratio: float = 1.0,
    max_features: int = 1 << 16,
    regularization: float = 0.01,
) -> ToxicityModel:
    """Fit a model on all documents with a ``toxic`` label of 1 or 0, joined on ``doc_id``.

    Class weights are balanced. The model keeps the ``max_features`` most significant n-grams with
    a log-count ratio of at least ``min_log_ratio``. Null ids and labels are ignored, an id with
    conflicting labels is treated as toxic, and documents are not deduplicated. If either class is
    missing or no n-gram is selected, the model predicts the smoothed toxic rate for every text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("label")
    )
    doc_labels = broadcast_if_small(
        materialize(doc_labels.filter(F.col("label").isin(0, 1)), "toxic-labels")
    )
    examples = (
        repartition_small_input(docs.select("doc_id", "text"))
        .join(doc_labels, "doc_id")
        .select("label", "text")
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    n_clean = class_counts.get(0, 0)
    n_toxic = class_counts.get(1, 0)

    features = np.empty(0, np.int64)
    ratios = np.empty(0)
    if n_clean and n_toxic:
        features, ratios = _compute_log_count_ratios(
            examples, min_log_ratio, max_features
        )
    if not len(features):
        return ToxicityModel(
            features, ratios, math.log((n_toxic + 0.1) / (n_clean + 0.9))
        )

    # Materialize because MLlib evaluates its input several times.
    vectors = materialize(
        _build_scaled_vectors(examples, features, ratios), "toxic-examples"
    )
    weight = F.when(F.col("label") == 1, n_clean / n_toxic).otherwise(1.0)
    n_tasks = math.ceil((n_clean + n_toxic) / _EXAMPLES_PER_TASK)
    # Standardizing the features would undo the naive Bayes scaling.
    estimator = LogisticRegression(
        regParam=regularization,
        standardization=False,
        weightCol="weight",
        maxIter=100,
        tol=1e-4,
    )
    model = estimator.fit(vectors.withColumn("weight", weight).repartition(n_tasks))
    return ToxicityModel(
        features, model.coefficients.toArray() * ratios, model.intercept
    )


def count_ngrams(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature index and ``1 + log(count)`` of each n-gram in a block.

    If ``feature_mask`` is given, only the features it selects are counted. Texts are lowercased
    and normalized to a single space between words and at both ends.
    """
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalized = [
        f" {' '.join(text.decode(errors='replace').lower().split())} " for text in raw
    ]
    chars = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    row_bits = np.arange(len(normalized), dtype=np.uint32) << _FEATURE_BITS
    char_row_bits = np.repeat(row_bits, [len(text) for text in normalized])
    hashes = np.zeros(len(chars) + 1, np.uint32)
    packed_keys = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        hashes = (hashes[:-1] ^ chars[size - 1 :]) * _HASH_MULTIPLIER
        hashes ^= hashes >> 15
        if size in NGRAM_SIZES:
            features = hashes >> (32 - _FEATURE_BITS)
            rows = char_row_bits[: len(hashes)]
            is_valid = rows == char_row_bits[size - 1 :]
            if feature_mask is not None:
                is_valid &= feature_mask.take(features)
            packed_keys.append(rows[is_valid] | features[is_valid])
    keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    return keys >> _FEATURE_BITS, keys & (N_FEATURES - 1), 1 + np.log(counts)


def _build_feature_mask(features: np.ndarray) -> np.ndarray:
    mask = np.zeros(N_FEATURES, bool)
    mask[features] = True
    return mask


def _count_by_class(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate feature totals by class, so a frequent n-gram is shuffled once per task."""
    totals = np.zeros((2, N_FEATURES))
    for batch in batches:
        for label in (0, 1):
            texts = batch["text"].filter(batch["label"].to_numpy() == label)
            for block in text_blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS):
                _, features, values = count_ngrams(block)
                np.add.at(totals[label], features, values)
    seen = np.flatnonzero(totals.any(axis=0))
    yield pa.record_batch(
        {"feature": seen, "clean": totals[0, seen], "toxic": totals[1, seen]}
    )


def _compute_log_count_ratios(
    examples: DataFrame, min_log_ratio: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected features in ascending order and their log-count ratios."""
    partial_counts = examples.mapInArrow(
        _count_by_class, "feature bigint, clean double, toxic double"
    )
    sums = [F.sum(name).alias(name) for name in ("clean", "toxic")]
    counts = materialize(partial_counts.groupBy("feature").agg(*sums), "ngram-counts")
    total_clean, total_toxic = (
        (total or 0.0) + 1 for total in counts.agg(*sums).first()
    )
    toxic_fraction = total_toxic / (total_clean + total_toxic)

    # Smooth with one pseudocount, split in proportion to each class's n-gram total, to shrink the
    # log ratios of rare features towards 0.
    clean, toxic = F.col("clean"), F.col("toxic")
    ratio = F.log1p(toxic / toxic_fraction) - F.log1p(clean / (1 - toxic_fraction))
    g_statistic = 2 * sum(
        count * F.log(F.greatest(count, F.lit(1.0)) / ((clean + toxic) * expected))
        for count, expected in ((toxic, toxic_fraction), (clean, 1 - toxic_fraction))
    )
    selected = (
        counts.filter((g_statistic >= _MIN_SIGNIFICANCE) & (ratio >= min_log_ratio))
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature", ratio.alias("ratio"))
        .toArrow()
        .sort_by("feature")
    )
    return selected["feature"].to_numpy(), selected["ratio"].to_numpy()


def _build_scaled_vectors(
    examples: DataFrame, selected_features: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return ``label`` and sparse ``features``: selected n-grams' log-scaled counts times ratios."""
    fields = VectorUDT.sqlType().names

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = _build_feature_mask(selected_features)
        for batch in batches:
            vectors = []
            for block in text_blocks(batch["text"], _BLOCK_BYTES, _BLOCK_ROWS):
                rows, features, values = count_ngrams(block, feature_mask)
                columns = np.searchsorted(selected_features, features).astype(np.int32)
                lengths = np.bincount(rows, minlength=len(block))
                sparse = [
                    np.zeros(len(block), np.int8),
                    np.full(len(block), len(selected_features), np.int32),
                    to_list_array(columns, lengths),
                    to_list_array(values * ratios[columns], lengths),
                ]
                vectors.append(pa.StructArray.from_arrays(sparse, fields))
            yield pa.record_batch(
                {"label": batch["label"], "features": pa.concat_arrays(vectors)}
            )

    schema = StructType().add("label", "integer").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)
