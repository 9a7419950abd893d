"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches". Each
feature has its own learning rate, and L1 regularisation leaves most weights at exactly zero. Shards
of the training set are trained in parallel, and their states are averaged after every epoch.

Each word is encoded both as text and as a word shape (the character classes it contains, and whether
it repeats the previous word). Shape features help the model generalise to unseen words.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from tripstrata.llm.batches import (
    EncodedWords,
    count_cells,
    hash_strings,
    lists_by_row,
    map_texts,
    hash_ngrams,
    splitmix64_mix,
    sigmoid,
    split_words,
    utf8_bytes,
)
from tripstrata.llm.training import sample_labelled_docs
from tripstrata.session import cached

_CHARACTER_CLASSES = (string.ascii_uppercase, string.digits, *string.punctuation)


@dataclass(frozen=True)
class HashedNgrams:
    """A feature hasher for word and shape n-grams up to length ``longest``, with ``2**bits`` buckets."""

    bits: int = 18
    longest: int = 2

    def of(
        self, texts: pa.LargeStringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse ``(row, feature, value)`` arrays. Values are square roots of relative frequencies."""
        words = split_words(texts)
        token_hashes = hash_strings(words.vocabulary)[words.entry], _hash_word_shapes(
            words
        )
        ngrams = [
            hash_ngrams(words.row, x, n)
            for x in token_hashes
            for n in range(1, self.longest + 1)
        ]
        all_rows, hashes = map(np.concatenate, zip(*ngrams, strict=True))
        row, feature, count = count_cells(all_rows, hashes >> 64 - self.bits)
        return row, feature, np.sqrt(count / np.bincount(row, count)[row])


@dataclass(frozen=True)
class Ftrl:
    """The FTRL-Proximal optimiser. Its state has two rows: adjusted and squared gradient sums."""

    alpha: float = 10.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the cumulative loss plus the regularisation term."""
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update ``state`` in place for the active features of one example."""
        z, n = active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (sigmoid(weights @ values) - label) * values
        updated_n = n + gradient**2
        state[0, features] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, features] = updated_n


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per bucket of ``features``, followed by the intercept."""

    features: HashedNgrams
    weights: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 20_000,
    examples_per_shard: int = 2_000,
    epochs: int = 4,
    features: HashedNgrams | None = None,
    rule: Ftrl | None = None,
) -> QualityModel:
    """Train on the full text of at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Shard assignment and example order derive from document IDs, so the model is independent of input
    partitioning. Null labels are ignored. With no training examples, every text scores 0.5.
    """
    features, rule = features or HashedNgrams(), rule or Ftrl()
    examples = sample_labelled_docs(docs, labels, label_col, max_examples)
    n_shards = max(1, math.ceil(examples.count() / examples_per_shard))

    def build_sparse_vectors(texts: pa.LargeStringArray) -> pa.StructArray:
        row, feature, value = features.of(texts)
        columns = feature.astype(np.int32), value.astype(np.float32)
        list_arrays = [lists_by_row(row, column, len(texts)) for column in columns]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    id_hash = xxhash64("doc_id")
    shard_id = pmod(id_hash, n_shards).cast("int")
    partitioned = examples.repartitionById(n_shards, shard_id).sortWithinPartitions(
        id_hash
    )
    vector = map_texts(
        build_sparse_vectors, "struct<features: array<int>, values: array<float>>"
    )
    state = np.zeros((2, (1 << features.bits) + 1), np.float32)
    with cached(
        partitioned.select("label", vector.alias("vector")).select("label", "vector.*")
    ) as vectors:
        for _ in range(epochs if vectors.count() else 0):
            results = vectors.mapInArrow(
                partial(_train_shard, rule, state), "state binary"
            ).collect()
            shard_states = [
                np.frombuffer(row.state, np.float32).reshape(state.shape)
                for row in results
            ]
            state = np.mean(shard_states, axis=0)
    return QualityModel(features, rule.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, computed from a sparse dot product over the full text.

    Null or blank text is scored using only the intercept.
    """

    def predict_proba(texts: pa.LargeStringArray) -> np.ndarray:
        row, feature, value = model.features.of(texts)
        return sigmoid(
            np.bincount(row, value * model.weights[feature], len(texts))
            + model.weights[-1]
        )

    return docs.withColumn("score", map_texts(predict_proba, "double"))


def _train_shard(
    rule: Ftrl, start: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one epoch on a shard's ``(label, features, values)`` rows, appending 1 for the intercept."""
    state = start.astype(np.float64)
    for batch in batches:
        for label, features, values in zip(*batch.columns, strict=True):
            with_intercept = np.append(features.values.to_numpy(), -1)
            rule.update(
                state,
                with_intercept,
                np.append(values.values.to_numpy(), 1.0),
                label.as_py(),
            )
    yield pa.record_batch({"state": [state.astype(np.float32).tobytes()]})


def _hash_word_shapes(words: EncodedWords) -> np.ndarray:
    """Hash each word's shape bitmask. Bit 0 flags unclassified characters and bit 1 a repeated word."""
    class_masks = np.ones(256, np.uint64)
    for bit, characters in enumerate(_CHARACTER_CLASSES, start=2):
        class_masks[list(characters.encode())] = 1 << bit
    data, offsets = utf8_bytes(words.vocabulary)
    shapes = np.bitwise_or.reduceat(class_masks[data], offsets[:-1])[words.entry]
    shapes[1:][(np.diff(words.entry) == 0) & (np.diff(words.row) == 0)] |= 2
    return splitmix64_mix(shapes)
