"""A toxicity classifier with counterfactual logit pairing (Garg et al., "Counterfactual Fairness").

Identity terms are frequent in abusive text, so a naive classifier learns to flag harmless mentions.
To reduce this bias, each labelled sentence with an identity term is paired with copies in which the
term is swapped, and adds ``pairing`` times its mean squared logit difference to the loss.

The model is a sparse logistic regression on unigrams, word stems and bigrams. Weights are
constrained to be non-negative, so benign words cannot offset toxic ones.

Spark counts the features, selects those associated with label 1, builds the pairs and scores the
corpus. The design matrix is at most ``max_examples`` by ``max_features``, so the fit runs in NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    when,
)

from tripstrata.llm.batches import (
    EncodedWords,
    combine_hashes,
    count_cells,
    hash_strings,
    lists_by_row,
    map_texts,
    hash_ngrams,
    normalize_texts,
    sigmoid,
    split_words,
)
from tripstrata.llm.columns import MAX_BROADCAST_ROWS, broadcast_if_small
from tripstrata.llm.identities import IDENTITY_TERMS, counterfactuals, mention_pattern
from tripstrata.llm.near_dedup import min_max_hashes, shingle_sets
from tripstrata.llm.training import sample_labelled_docs
from tripstrata.session import cached, materialized, run_concurrently

# Prefix lengths for language-independent stemming, so inflected forms of a word share features.
_STEM_LENGTHS = (4, 5, 6, 7)
# Feature counts are scaled down in texts longer than this, since spurious matches grow with length.
_TYPICAL_WORD_COUNT = 100
# Matches a sentence, or up to 50 words of a longer one.
_SENTENCE_PATTERN = r"(?:[^\s.!?]++[^\S\n]*+){1,50}"
_SPARSE_ROW_TYPE = "array<struct<column: long, value: double>>"
_SPARSE_ENTRY_TYPE = pa.struct({"column": pa.int64(), "value": pa.float64()})
_SWAP_DELTAS_TYPE = pa.list_(
    pa.struct({"cells": pa.list_(_SPARSE_ENTRY_TYPE), "weight": pa.float64()})
)


@dataclass(frozen=True)
class ToxicityModel:
    """The sorted hashes of the active features, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    *,
    identities: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    max_examples: int = 20_000,
    max_features: int = 2_000,
    l1: float = 0.01,
) -> ToxicityModel:
    """Train on the full text of at most ``max_examples`` documents labelled 0 or 1 in ``labels``.

    Near-duplicates with the same label count once, so a frequently copied insult does not make its
    harmless words look toxic. Null labels are ignored. Without toxic examples, all scores are below 0.5.
    """
    sample = sample_labelled_docs(docs, labels, label_col, max_examples)
    with cached(_drop_near_duplicates(sample)) as examples:
        features, g_stats = _select_features(examples, max_features)
        vectors = map_texts(
            partial(_build_sparse_rows, features=features), _SPARSE_ROW_TYPE
        )
        rows = examples.select("doc_id", "label", vectors.alias("cells"))
        swaps = _compute_swap_deltas(examples, features, identities)
        rows, swaps = run_concurrently(docs.sparkSession, [rows.toArrow, swaps.toArrow])
    # Each feature's L1 penalty is inversely proportional to its G statistic.
    penalties = l1 * g_stats.max(initial=0) / g_stats
    weights, intercept = _fit_coordinate_descent(
        rows.sort_by("doc_id"), swaps, penalties, pairing
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic. Null text is treated as empty."""
    return docs.withColumn("score", _predict_probability(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return docs.filter(_predict_probability(model) < threshold)


def _predict_probability(model: ToxicityModel) -> Column:
    def predict_batch(texts: pa.LargeStringArray) -> np.ndarray:
        row, column, value = _build_sparse_matrix(texts, model.features)
        return sigmoid(
            np.bincount(row, value * model.weights[column], len(texts))
            + model.intercept
        )

    return map_texts(predict_batch, "double")


def _iter_feature_hashes(
    words: EncodedWords,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and hashes of all feature occurrences, one feature type at a time."""
    hashes = hash_strings(words.vocabulary)[words.entry]
    yield words.row, hashes
    yield hash_ngrams(words.row, hashes, 2)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.entry]
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(
            words.vocabulary, 0, stem_length
        ).dictionary_encode()
        stem_hashes = combine_hashes(hash_strings(stems.dictionary), stem_length)[
            stems.indices.to_numpy()
        ]
        has_stem = word_lengths >= stem_length
        yield words.row[has_stem], stem_hashes[words.entry[has_stem]]


def _build_sparse_matrix(
    texts: pa.LargeStringArray, features: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text-by-feature matrix in COO format, as row, column and value arrays."""
    words = split_words(normalize_texts(texts, digits=True))
    rows, columns = [], []
    for row, hashes in _iter_feature_hashes(words):
        column = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
        rows.append(row[column >= 0])
        columns.append(column[column >= 0])
    row, column, count = count_cells(np.concatenate(rows), np.concatenate(columns))
    length_norm = np.sqrt(
        np.maximum(1, np.bincount(words.row)[row] / _TYPICAL_WORD_COUNT)
    )
    return row, column, np.log1p(count / length_norm)


def _build_sparse_rows(
    texts: pa.LargeStringArray, features: np.ndarray
) -> pa.ListArray:
    row, column, value = _build_sparse_matrix(texts, features)
    entries = pa.StructArray.from_arrays([column, value], ["column", "value"])
    return lists_by_row(row, entries, len(texts))


def _drop_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate by label and min/max shingle hash, keeping the lowest ``doc_id``."""
    signature = map_texts(
        lambda x: min_max_hashes(shingle_sets(x, 5), 1).view(np.int64).ravel(), "long"
    )
    ids_to_keep = sample.groupBy("label", signature.alias("extremes")).agg(
        F.min("doc_id").alias("doc_id")
    )
    return sample.join(broadcast(ids_to_keep), "doc_id", "left_semi")


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of the features most associated with label 1, and their G statistics."""

    def extract_features(texts: pa.LargeStringArray) -> pa.ListArray:
        words = split_words(normalize_texts(texts, digits=True))
        row, hashes = map(
            np.concatenate, zip(*_iter_feature_hashes(words), strict=True)
        )
        order = np.argsort(row, kind="stable")
        return lists_by_row(row[order], hashes[order].view(np.int64), len(texts))

    def log_likelihood(hits: Column, trials: Column) -> Column:
        return sum(
            when(k > 0, k * log(k / trials)).otherwise(0) for k in (hits, trials - hits)
        )

    distinct_features = array_distinct(map_texts(extract_features, "array<long>"))
    occurrences = examples.select("label", explode(distinct_features).alias("feature"))
    toxic_counts = occurrences.filter(col("label") == 1).groupBy("feature").count()
    recurring = materialized(
        toxic_counts.filter(col("count") > 1), "recurring-features"
    )
    counts = occurrences.join(
        broadcast_if_small(recurring, MAX_BROADCAST_ROWS), "feature", "left_semi"
    )
    counts = counts.groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("docs")
    )

    total_toxic, total_docs = map(
        lit, examples.agg(count_if(col("label") == 1), F.count("*")).first()
    )
    toxic, docs = col("toxic"), col("docs")
    split_loglik = log_likelihood(toxic, docs) + log_likelihood(
        total_toxic - toxic, total_docs - docs
    )
    g_stat = (2 * (split_loglik - log_likelihood(total_toxic, total_docs))).alias(
        "evidence"
    )
    candidates = counts.filter(toxic * total_docs > docs * total_toxic).select(
        "feature", g_stat
    )
    ranked = candidates.filter(col("evidence") > 0).orderBy(desc("evidence"), "feature")
    top_features = ranked.limit(max_features).toArrow()
    features = top_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], top_features["evidence"].to_numpy()[order]


def _compute_swap_deltas(
    examples: DataFrame, features: np.ndarray, identities: Sequence[Sequence[str]]
) -> DataFrame:
    """Return each distinct feature delta (``cells``) from an identity swap, with its total ``weight``.

    The swap weights of each sentence sum to 1.
    """

    def iter_deltas(sentence: str) -> Iterator[dict]:
        variants = [sentence, *counterfactuals(sentence, identities)]
        matrix = np.zeros((len(variants), len(features)))
        row, column, value = _build_sparse_matrix(
            pa.array(variants, pa.large_string()), features
        )
        matrix[row, column] = value
        for delta in matrix[1:] - matrix[0]:
            entries = [
                {"column": column, "value": delta[column]}
                for column in np.flatnonzero(delta)
            ]
            yield {"cells": entries, "weight": 1 / (len(variants) - 1)}

    deltas = map_texts(
        lambda sentences: pa.array(
            [list(iter_deltas(x)) for x in sentences.to_pylist()], _SWAP_DELTAS_TYPE
        ),
        f"array<struct<cells: {_SPARSE_ROW_TYPE}, weight: double>>",
    )
    sentence = explode(
        regexp_extract_all(lower("text"), lit(_SENTENCE_PATTERN), 0)
    ).alias("text")
    mentions = examples.select(sentence).filter(
        col("text").rlike(mention_pattern(identities))
    )
    return (
        mentions.select(inline(deltas))
        .groupBy("cells")
        .agg(F.sum("weight").alias("weight"))
    )


def _to_sparse_columns(
    table: pa.Table, num_columns: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Convert the sparse rows in ``cells`` to a (row indices, values) pair per column."""
    sparse_rows = table["cells"].combine_chunks()
    column, value = (field.to_numpy() for field in sparse_rows.flatten().flatten())
    order = np.argsort(column, kind="stable")
    ends = np.searchsorted(column[order], np.arange(1, num_columns + 1))
    row = pc.list_parent_indices(sparse_rows).to_numpy()
    return [
        (row[indices], value[indices])
        for indices in np.split(order, ends)[:num_columns]
    ]


def _fit_coordinate_descent(
    examples: pa.Table,
    swaps: pa.Table,
    penalties: np.ndarray,
    pairing: float,
    l2: float = 0.02,
) -> tuple[np.ndarray, float]:
    """Minimise the loss with coordinate-wise Newton steps and return the weights and intercept."""
    label = examples["label"].to_numpy()
    swap_weight = 2 * pairing * swaps["weight"].to_numpy()
    example_cols = _to_sparse_columns(examples, len(penalties))
    swap_cols = _to_sparse_columns(swaps, len(penalties))
    weights, intercept = np.zeros(len(penalties)), 0.0
    margin = np.zeros(len(label))
    logit_delta = np.zeros(len(swap_weight))
    for iteration in range(200):
        # A synthetic empty, non-toxic example keeps the intercept negative when there are no others.
        p = sigmoid(np.append(margin, 0) + intercept)
        intercept -= np.clip(
            (p.sum() - label.sum() + l2 * intercept) / (p @ (1 - p) + l2), -1, 1
        )
        # Most weights stay at zero, so update only the active set, with a full pass every 20 iterations.
        for j in (
            np.flatnonzero(weights)
            if iteration % 20
            else np.argsort(penalties, kind="stable")
        ):
            (rows, x), (pairs, dx) = example_cols[j], swap_cols[j]
            p = sigmoid(margin[rows] + intercept)
            weighted_dx = swap_weight[pairs] * dx
            gradient = (
                x @ (p - label[rows])
                + weighted_dx @ logit_delta[pairs]
                + penalties[j]
                + l2 * weights[j]
            )
            curvature = x**2 @ (p * (1 - p)) + weighted_dx @ dx + l2
            step = max(min(-gradient / curvature, 1.0), -min(weights[j], 1.0))
            weights[j] += step
            margin[rows] += step * x
            logit_delta[pairs] += step * dx
    return weights, float(intercept)
