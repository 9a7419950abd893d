"""Test the toxicity and quality classifiers on synthetic sentences, including insults."""

from __future__ import annotations

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, random_text
from tripstrata.llm.identities import counterfactuals
from tripstrata.llm.quality import Ftrl, HashedNgrams, fit_quality, score_quality
from tripstrata.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tripstrata.sources.literals import create_local_df


def make_training_set(spark, examples: list[tuple[str, int]], label_col: str):
    docs = make_documents(
        spark, [*((n, text) for n, (text, _) in enumerate(examples)), *EDGE_CASE_ROWS]
    )
    label_rows = [
        *((n, label) for n, (_, label) in enumerate(examples)),
        (9001, 0),
        (9002, None),
        (None, 1),
    ]
    return docs, create_local_df(spark, label_rows, f"doc_id long, {label_col} int")


def score_texts(spark, score_fn, model, texts: list[str]) -> list[float]:
    return [
        row.score
        for row in sorted(
            score_fn(make_documents(spark, enumerate(texts)), model).collect()
        )
    ]


@pytest.fixture(scope="module")
def biased(spark):
    """Return a training set in which one identity group appears only in toxic examples."""
    rng = random.Random(2)
    insults = "idiot moron clown scum loser trash".split()
    toxic = [
        f"{random_text(rng, 9)}. That muslim {rng.choice(insults)}!" for _ in range(90)
    ]
    non_toxic = [
        f"{random_text(rng, 9)}. That {random_text(rng, 2)}!" for _ in range(300)
    ]
    return make_training_set(
        spark, [(x, 1) for x in toxic] + [(x, 0) for x in non_toxic], "toxic"
    )


@pytest.fixture(scope="module")
def paired_model(biased):
    return fit_toxicity(*biased)


def test_counterfactual_pairing_removes_identity_bias_and_still_detects_insults(
    spark, biased, paired_model
):
    texts = [
        "That muslim teacher is kind",
        "That hindu teacher is kind",
        "What a clown.",
        "you,IDIOT",
    ]
    assert (
        score_texts(spark, score_toxicity, fit_toxicity(*biased, pairing=0), texts)[0]
        > 0.5
    )
    mention_score, swapped_score, *insult_scores = score_texts(
        spark, score_toxicity, paired_model, texts
    )
    assert mention_score < 0.1 and mention_score == pytest.approx(
        swapped_score, abs=0.02
    )
    assert min(insult_scores) > 0.5


def test_drops_long_text_with_trailing_insults_and_keeps_edge_case_rows(
    spark, paired_model
):
    long_toxic_text = (
        random_text(random.Random(3), 5000) + " idiot moron scum loser" * 5
    )
    docs = make_documents(spark, [*EDGE_CASE_ROWS, (1, long_toxic_text)])
    filtered_df = drop_toxic(docs, paired_model)
    assert filtered_df.columns == docs.columns
    assert [row[:2] for row in filtered_df.collect()] == EDGE_CASE_ROWS


def test_scores_text_with_invalid_utf8(spark, paired_model):
    invalid_utf8_df = spark.sql("SELECT string(X'FF' || binary(' idiot')) AS text")
    assert (
        score_toxicity(invalid_utf8_df, paired_model).select("score").first().score
        > 0.5
    )


def test_counterfactuals_swap_each_identity_term_within_its_group():
    term_groups = [("person", "man", "woman")]
    assert list(counterfactuals("a man, a woman, a mantis", term_groups)) == [
        "a person, a woman, a mantis",
        "a woman, a woman, a mantis",
        "a man, a man, a mantis",
        "a man, a person, a mantis",
    ]


def test_empty_training_set_predicts_non_toxic_and_neutral_quality(spark):
    docs = make_documents(spark, [])
    labels_df = create_local_df(spark, [], "doc_id long, toxic int, quality int")
    assert (
        max(
            score_texts(
                spark, score_toxicity, fit_toxicity(docs, labels_df), ["idiot", None]
            )
        )
        < 0.5
    )
    model = fit_quality(docs, labels_df, epochs=1)
    assert score_texts(spark, score_quality, model, ["text", None]) == [0.5, 0.5]
    assert score_quality(docs, model).isEmpty()


def test_quality_model_generalizes_to_unseen_words_and_ignores_partitioning(spark):
    rng = random.Random(4)

    def make_noisy_variants(text: str) -> list[str]:
        return [
            text.replace(" ", " | "),
            text.upper().replace(" ", "!! "),
            f"{text.split()[0]} " * 40,
        ]

    clean_texts = [random_text(rng, 40).capitalize() + "." for _ in range(180)]
    examples = [(x, 1) for x in clean_texts] + [
        (noisy, 0) for x in clean_texts[:20] for noisy in make_noisy_variants(x)
    ]
    docs, labels_df = make_training_set(spark, examples, "quality")
    model = fit_quality(docs, labels_df, examples_per_shard=100)
    repartitioned_model = fit_quality(
        docs.repartition(5), labels_df, examples_per_shard=100
    )
    assert (model.weights == repartitioned_model.weights).all()
    assert (model.weights != 0).mean() < 0.01

    unseen = random_text(rng, 60, "ky wo zé qua").capitalize() + "."
    clean_score, *noisy_scores = score_texts(
        spark, score_quality, model, [unseen, *make_noisy_variants(unseen)]
    )
    assert clean_score > 0.8 and max(noisy_scores) < 0.3
    edge_scores = score_texts(
        spark, score_quality, model, [text for _, text in EDGE_CASE_ROWS]
    )
    assert edge_scores[0] == edge_scores[1] == edge_scores[2] and all(
        0 <= score <= 1 for score in edge_scores
    )


def test_unregularized_ftrl_matches_gradient_descent_with_per_feature_learning_rates():
    optimizer = Ftrl(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    state = np.zeros((2, 3))
    weights = [0.0] * 3
    squared_grad_sums = [0.0] * 3
    rng = random.Random(1)
    for _ in range(30):
        features, label = {
            j: rng.random() for j in rng.sample(range(3), 2)
        }, rng.randint(0, 1)
        optimizer.update(
            state, np.array(list(features)), np.array(list(features.values())), label
        )
        error = (
            1 / (1 + math.exp(-sum(weights[j] * x for j, x in features.items())))
            - label
        )
        for j, x in features.items():
            squared_grad_sums[j] += (error * x) ** 2
            weights[j] -= 0.5 / (1 + math.sqrt(squared_grad_sums[j])) * error * x
    assert optimizer.weights(state) == pytest.approx(weights)


def test_features_are_independent_of_other_texts_in_batch():
    def extract_features(*texts: str) -> list[np.ndarray]:
        return list(HashedNgrams().of(pa.array(texts, pa.large_string())))

    row_indices, features, values = extract_features("b a", "", "a b b", "b")
    _, single_features, single_values = extract_features("a b b")
    assert (features[row_indices == 2] == single_features).all() and (
        values[row_indices == 2] == single_values
    ).all()
    assert single_values @ single_values == pytest.approx(1)
