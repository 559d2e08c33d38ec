"""A toxicity classifier: logistic regression on character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012, "Baselines and Bigrams"). Each feature is an n-gram's ratio times its sublinear
term frequency, ``1 + log(count)``. Text length is a separate feature rather than a normaliser, so a long clean
text can contain an occasional borderline word, while a toxic passage is not diluted by the surrounding text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from math import log, log1p, tanh

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.batches import (
    HASH_MULTIPLIER,
    Batches,
    broadcast,
    iter_texts,
    numbers,
    find_run_boundaries,
)
from orderlens.llm.documents import text_bytes
from orderlens.sources.scratch import drop_materialized, materialize

CHUNK_CHARACTERS = 1 << 18
HASH_BUFFER_SIZE = 1 << 21
FILTER_BITS = 20
LENGTH_UNIT = 1000
# Critical value of the G-test at p = 1e-5.
MIN_LIKELIHOOD_RATIO_STATISTIC = 19.5


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted hashes of the selected n-grams and their log-count ratios. The last weight is for the length feature."""

    ngram_sizes: range
    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: bytes) -> float:
        """Return the probability that the text is toxic."""
        indices, values = self.features(text)
        return (1 + tanh((self.intercept + values @ self.weights[indices]) / 2)) / 2

    def features(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's sparse feature vector as sorted indices and their values."""
        matched_indices = []
        for hashes in iter_ngram_hashes(text, self.ngram_sizes):
            hashes = hashes[self._filter[_filter_slots(hashes)]]
            indices = np.searchsorted(self.ngrams[:-1], hashes)
            matched_indices.append(indices[self.ngrams[indices] == hashes])
        indices, counts = _count_unique(matched_indices)
        values = self.ratios[indices] * _sublinear_tf(counts)
        return np.append(indices, len(self.ngrams)), np.append(
            values, log1p(len(text) / LENGTH_UNIT)
        )

    @cached_property
    def _filter(self) -> np.ndarray:
        """Single-hash Bloom filter that rejects nearly all of a text's n-grams before the binary search."""
        return np.bincount(_filter_slots(self.ngrams), minlength=1 << FILTER_BITS) > 0


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    ngram_sizes: range = range(3, 6),
    max_features: int = 8192,
    min_ratio: float = 1.0,
    l2_penalty: float = 1.0,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model to the documents labelled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Trains on the full texts of a seeded sample of at most ``max_examples`` labelled ids. The features are the
    ``max_features`` n-grams most significantly associated with the label, among those with an absolute log-count
    ratio of at least ``min_ratio``. ``l2_penalty`` is the regularisation strength.

    Labels with a null id, a null or invalid value, or no matching document are ignored. An id with conflicting
    labels counts as toxic. If no n-gram separates the classes, as with a single class or no examples, every text
    is scored with the smoothed fraction of toxic examples, which is 0 if there are none.
    """
    doc_labels = labels.select(
        "doc_id", F.col("toxic").try_cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = doc_labels.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_bytes().alias("text"))
    examples = materialize(
        texts.join(F.broadcast(sample), "doc_id").select("label", "text"), "examples"
    )

    n_toxic, n_total = examples.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    counts = materialize(_count_ngrams_by_label(examples, ngram_sizes), "ngrams")
    selected = sorted(
        _select_informative_ngrams(counts, min_ratio).limit(max_features).collect()
    )
    ngrams = np.array([row.ngram for row in selected], np.int64)
    ratios = np.array([row.ratio for row in selected], float)
    prior_log_odds = log(n_toxic / (n_total - n_toxic + 0.5)) if n_toxic else -np.inf
    model = ToxicityModel(
        ngram_sizes, ngrams, ratios, np.zeros(len(selected) + 1), prior_log_odds
    )
    if selected:
        vectors = materialize(_build_feature_vectors(examples, model), "features")
        # Standardisation would undo the scaling by log-count ratios.
        lr_model = LogisticRegression(
            regParam=l2_penalty / n_total, standardization=False, tol=1e-5
        ).fit(vectors)
        model = replace(
            model, weights=lr_model.coefficients.toArray(), intercept=lr_model.intercept
        )
        drop_materialized(vectors)
    drop_materialized(examples, counts)
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Annotate documents with a ``score`` from 0 to 1 and a ``predicted`` label, which is 1 if ``score >= threshold``.

    Scoring uses only the text and needs no shuffle, so null ids and duplicate rows have no effect. Null and empty
    texts are scored on the intercept alone. Texts are never truncated. Result columns overwrite input columns of
    the same name, other columns pass through, and empty input returns no rows.
    """
    scored = docs.withColumn("score", _toxicity_score(docs, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_toxicity_score(docs, model) < threshold)


def iter_ngram_hashes(text: bytes, ngram_sizes: range) -> Iterator[np.ndarray]:
    """Yield chunks of 64-bit hashes of all character n-grams, after lowercasing and collapsing whitespace."""
    decoded = f" {text.decode(errors='replace').lower()} "
    overlap = np.empty(0, np.uint32)
    for start in range(0, len(decoded), CHUNK_CHARACTERS):
        code_points = np.frombuffer(
            decoded[start : start + CHUNK_CHARACTERS].encode("utf-32-le"), "<u4"
        )
        code_points = np.concatenate([overlap, np.maximum(code_points, ord(" "))])
        is_space = code_points == ord(" ")
        code_points = np.delete(
            code_points, np.flatnonzero(is_space[1:] & is_space[:-1])
        )

        hashes = np.zeros(len(code_points) + 1, np.uint64)
        hashes_by_size = []
        for size in range(1, max(ngram_sizes) + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * HASH_MULTIPLIER
            if size in ngram_sizes:
                hashes_by_size.append(hashes[max(len(overlap) - size + 1, 0) :])
        overlap = code_points[-max(ngram_sizes) :]
        yield np.concatenate(hashes_by_size).view(np.int64)


def _toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    model_bc = broadcast(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model_bc.value.score(text.as_py()) for text in texts], pa.float64()
        )

    return score(text_bytes())


def _count_ngrams_by_label(examples: DataFrame, ngram_sizes: range) -> DataFrame:
    """Sum each ``ngram``'s rounded sublinear term frequencies over the ``toxic`` and the ``clean`` examples."""

    def aggregate_buffer(label: int, buffer: list[np.ndarray]) -> pa.RecordBatch:
        ngrams, counts = _count_unique(buffer)
        return pa.record_batch(
            {"ngram": ngrams, "toxic": counts * label, "clean": counts * (1 - label)}
        )

    def count_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffers, buffer_sizes = [[], []], [0, 0]
        for batch in batches:
            for label, text in zip(
                numbers(batch, "label").astype(int), iter_texts(batch)
            ):
                for hashes in iter_ngram_hashes(text, ngram_sizes):
                    ngrams, counts = _count_unique([hashes])
                    buffers[label].append(
                        np.repeat(ngrams, _sublinear_tf(counts).round().astype(int))
                    )
                    buffer_sizes[label] += len(buffers[label][-1])
                    if buffer_sizes[label] >= HASH_BUFFER_SIZE:
                        yield aggregate_buffer(label, buffers[label])
                        buffers[label], buffer_sizes[label] = [], 0
        yield from (
            aggregate_buffer(label, buffer)
            for label, buffer in enumerate(buffers)
            if buffer
        )

    partial_counts = examples.mapInArrow(
        count_ngrams, "ngram long, toxic long, clean long"
    )
    return partial_counts.groupBy("ngram").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _select_informative_ngrams(counts: DataFrame, min_ratio: float) -> DataFrame:
    """Return ``ngram, ratio`` for n-grams that a G-test associates with the label, most significant first."""
    toxic, clean = F.col("toxic"), F.col("clean")
    toxic_rate = counts.agg(F.sum(toxic) / F.sum(toxic + clean)).first()[0] or 0.0
    cells = [
        (toxic, (toxic + clean) * toxic_rate),
        (clean, (toxic + clean) * (1 - toxic_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(
            observed > 0, observed * F.log(F.try_divide(observed, expected))
        ).otherwise(0.0)
        for observed, expected in cells
    )
    # Additive smoothing: one pseudo-count, split by class proportion, shrinks the ratio of a rare n-gram towards 0.
    ratio = F.log(
        F.try_divide(
            (toxic + toxic_rate) * (1 - toxic_rate),
            (clean + 1 - toxic_rate) * toxic_rate,
        )
    )
    informative = counts.filter(
        (g_statistic >= MIN_LIKELIHOOD_RATIO_STATISTIC) & (F.abs(ratio) >= min_ratio)
    )
    return informative.orderBy(g_statistic.desc(), "ngram").select(
        "ngram", ratio.alias("ratio")
    )


def _build_feature_vectors(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    model_bc = broadcast(examples.sparkSession, model)

    def vectorise(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            indices, values = zip(*map(model_bc.value.features, iter_texts(batch)))
            vector_fields = {
                "type": np.zeros(len(batch), np.int8),
                "size": np.full(len(batch), len(model_bc.value.weights), np.int32),
                "indices": pa.array(indices, pa.list_(pa.int32())),
                "values": pa.array(values, pa.list_(pa.float64())),
            }
            yield pa.record_batch(
                {
                    "label": batch["label"],
                    "features": pa.record_batch(vector_fields).to_struct_array(),
                }
            )

    return examples.mapInArrow(
        vectorise, StructType().add("label", "double").add("features", VectorUDT())
    )


def _count_unique(arrays: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values across the arrays and their counts."""
    values = np.sort(np.concatenate(arrays))
    bounds = find_run_boundaries(values)
    return values[bounds[:-1]], np.diff(bounds)


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - FILTER_BITS)) & ((1 << FILTER_BITS) - 1)
