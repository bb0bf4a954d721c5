"""Tests for the quality and toxicity classifiers and their components. All abusive text is synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sightmill.common.sizing import create_small_df
from sightmill.llm.factorisation import FactorisationMachine
from sightmill.llm.label_model import LabelModel
from sightmill.llm.quality_classifier import QualityClassifier
from sightmill.llm.sparse import SparseRows
from sightmill.llm.toxicity import ToxicityClassifier
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_text,
    with_conflicting_columns,
)

ENGLISH_INSULTS = ["idiot", "moron", "stupid", "pathetic", "scum", "trash"]
SYNTHETIC_INSULTS = ["grolk", "snivvet", "wazzor"]


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows.of(matrix, np.empty(0, np.int64), np.empty(0, np.uint64), 1)


def make_labels(spark, labels):
    return create_small_df(spark, enumerate(labels), "doc_id bigint, label int")


def make_abusive_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = make_text(seed).split()
    for insult in rng.choices(insults, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def collect_scores(model, docs) -> np.ndarray:
    return model.score(docs).orderBy("doc_id").toArrow()["score"].to_numpy()


def test_linear_time_margins_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(5, 6))
    weights = rng.normal(size=6)
    factors = rng.normal(size=(3, 6))
    pair_weights = factors.T @ factors
    interactions = sum(
        pair_weights[i, j] * x[:, i] * x[:, j] for i, j in combinations(range(6), 2)
    )
    margins = FactorisationMachine(weights, factors).margins(to_sparse_rows(x))
    np.testing.assert_allclose(margins, x @ weights + interactions, atol=1e-5)


def test_factorisation_machine_learns_interaction_that_linear_model_cannot():
    x = np.random.default_rng(0).choice([-1.0, 1.0], (400, 3))
    targets = x[:, 0] == x[:, 1]
    linear_preds, factorised_preds = (
        FactorisationMachine.fit(to_sparse_rows(x), targets, 3, rank).probabilities(
            to_sparse_rows(x)
        )
        > 0.5
        for rank in (0, 2)
    )
    assert np.mean(linear_preds == targets) < 0.8 and np.array_equal(
        factorised_preds, targets
    )


def test_label_model_learns_accuracies_and_correlated_votes_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(40_000) < 0.2
    vote_rates = np.where(
        y_true[:, None], [0.7, 0.6, 0.5, 0.4, 0.1], [0.02, 0.03, 0.02, 0.3, 0.8]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(y_true)) < 0.02)])
    polarity = np.array([1, 1, 1, 1, 0, 1])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, polarity, np.full(len(counts), np.nan))
    accuracies = [
        np.mean(y_true[vote_mask] == label)
        for vote_mask, label in zip(votes.T, polarity)
    ]
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.05)
    assert model.parents[5] == 3 or model.parents[3] == 5
    majority_vote = votes @ polarity > votes @ (1 - polarity)
    assert (
        np.mean((model.posteriors(votes) > 0.5) == y_true)
        > np.mean(majority_vote == y_true) + 0.1
    )


def test_toxicity_classifier_learns_unknown_language_insults_from_labels(spark):
    is_toxic = [seed % 5 == 0 for seed in range(500)]
    texts = [
        (
            make_abusive_text(n, [SYNTHETIC_INSULTS, ENGLISH_INSULTS][n % 2])
            if t
            else make_text(n)
        )
        for n, t in enumerate(is_toxic)
    ]
    docs = make_documents(spark, texts)
    labels = make_labels(spark, map(int, is_toxic[:250]))
    model = ToxicityClassifier.fit(docs, labels, max_training_rows=300)
    assert (collect_scores(model, docs) >= 0.5).tolist() == is_toxic
    long_docs = make_documents(
        spark,
        [make_text(1, 3000), f"{make_text(1, 3000)} {' '.join(ENGLISH_INSULTS * 3)}"],
    )
    assert [row.doc_id for row in model.drop_toxic(long_docs).collect()] == [0]


def test_toxicity_classifier_trains_without_labels(spark):
    is_toxic = [seed % 8 == 0 for seed in range(400)]
    docs = make_documents(
        spark,
        [
            make_abusive_text(n, ENGLISH_INSULTS) if t else make_text(n)
            for n, t in enumerate(is_toxic)
        ],
    )
    assert (
        collect_scores(ToxicityClassifier.fit(docs), docs) >= 0.5
    ).tolist() == is_toxic


def test_quality_classifier_learns_from_words_structure_and_metadata(spark):
    transforms = [
        str.upper,
        lambda text: f"{text} casino bonus jackpot",
        str,
        str,
        str,
        str,
    ]
    docs = make_documents(
        spark, [transforms[n % 6](make_text(n, 40)) for n in range(900)]
    )
    docs = docs.withColumn("reports", when(col("doc_id") % 6 == 2, 500))
    is_high_quality = np.arange(900) % 6 > 2
    labels = make_labels(spark, map(int, is_high_quality[:700]))
    model = QualityClassifier.fit(docs, labels, ["reports"], max_training_rows=600)
    assert (
        np.mean((collect_scores(model, docs) >= 0.5)[700:] == is_high_quality[700:])
        > 0.95
    )


@pytest.mark.parametrize("classifier", [QualityClassifier, ToxicityClassifier])
def test_classifier_handles_edge_case_rows(spark, classifier):
    rows = [*enumerate(EDGE_CASE_TEXTS), (7, EDGE_CASE_TEXTS[7]), (None, "no id")]
    docs = create_small_df(spark, rows, "doc_id bigint, text string")
    docs = with_conflicting_columns(docs, "score", "label", "lot", "votes")
    labels = make_labels(spark, [1, 0, None, 1, 0, 0, 1, 1, 0, 0])
    model = classifier.fit(docs, labels.union(labels))
    _, *scores = collect_scores(model, docs)
    assert len(scores) == len(rows) - 1 and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] and scores[6] == scores[7] == scores[8]
    assert (
        collect_scores(classifier.fit(docs.repartition(5), labels), docs)[1:].tolist()
        == scores
    )
    assert set(collect_scores(classifier.fit(docs.limit(0), labels), docs)) == {0.5}
    assert model.score(docs.limit(0)).collect() == []
