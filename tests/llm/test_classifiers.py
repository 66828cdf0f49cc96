"""Tests for the quality and toxicity classifiers. Nonsense words stand in for toxic terms."""

import random

import numpy as np
import pytest

from panelworks.llm.quality_classifier import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from panelworks.llm.toxicity import (
    fit_toxicity_model,
    compute_risk_gradients,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, junk, prose
from tests.llm.plain_scores import (
    reference_quality_features,
    reference_score,
    reference_toxicity_features,
)


def insulting(seed, words=120):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for index in rng.sample(range(words), words // 30):
        tokens[index] = rng.choice(
            ["Zorp!", "blivet", "gronk" + rng.choice(SYLLABLES) + rng.choice(SYLLABLES)]
        )
    return " ".join(tokens)


def test_label_model_recovers_accuracies_and_outperforms_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.65, 0.6, 0.6, 0.55])
    is_good = rng.random(60_000) < 0.7
    votes = np.where(
        (rng.random((len(is_good), 6)) < accuracies) == is_good[:, None], GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.1] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_good)
        > np.mean((votes.mean(axis=1) >= ABSTAIN) == is_good) + 0.03
    )


def test_quality_model_classifies_held_out_texts_and_handles_edge_cases(spark):
    train_texts = (
        [prose(seed) for seed in range(300)]
        + [junk(seed) for seed in range(60)]
        + EDGE_CASE_TEXTS
    )
    model = fit_quality_model(documents(spark, train_texts))
    clean_texts = [prose(seed, 20 * seed - 7950) for seed in range(400, 430)] + [
        prose(400, 50)
    ]
    held_out_df = documents(
        spark, clean_texts + [junk(seed) for seed in range(400, 420)] + EDGE_CASE_TEXTS
    )
    scored = sorted(
        score_quality(
            held_out_df.selectExpr("*", "'x' AS kept", "'y' AS pattern"), model
        ).collect()
    )
    assert [row.kept for row in scored[:51]] == [True] * 31 + [False] * 20
    assert all(0 <= row.quality_score <= 1 for row in scored) and len(
        scored
    ) == 51 + len(EDGE_CASE_TEXTS)
    assert (
        scored[0].quality_score == scored[30].quality_score
        and scored[51].quality_score == scored[52].quality_score
    )
    short_docs_df = documents(
        spark, [None, " ", "$$$ ### |||", "win$$$", "Kalo mi.", prose(9, 7)]
    )
    assert [
        row.kept for row in sorted(score_quality(short_docs_df, model).collect())
    ] == [False] * 4 + [True] * 2
    expected = [
        reference_score(model.scorer, reference_quality_features(row.text))
        for row in scored[54:] + scored[:51]
    ]
    assert [row.quality_score for row in scored[54:] + scored[:51]] == pytest.approx(
        expected, abs=1e-5
    )


def test_quality_model_keeps_all_documents_in_clean_corpus(spark):
    docs_df = documents(spark, [prose(seed, 5 + 3 * seed) for seed in range(100)])
    assert (
        score_quality(docs_df, fit_quality_model(docs_df)).filter("NOT kept").count()
        == 0
    )


def test_quality_model_fit_on_empty_input_returns_neutral_score(spark):
    model = fit_quality_model(documents(spark, []))
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(
        documents(spark, [prose(1)]), model
    ).first().quality_score == pytest.approx(0.5)


@pytest.mark.parametrize(("shift", "is_negative"), [(0, False), (6, True)])
def test_non_negative_pu_risk_gradients_match_finite_differences(shift, is_negative):
    margins = np.array(
        [0.5 + shift, -0.2 + shift, 0.3 - shift, -1.0 - shift, 0.1 - shift]
    )
    prior = 0.3

    def objective(logits):
        non_toxic_risk = (
            np.logaddexp(0, logits[2:]).mean()
            - prior * np.logaddexp(0, logits[:2]).mean()
        )
        assert (non_toxic_risk < 0) == is_negative
        return (
            -non_toxic_risk
            if is_negative
            else non_toxic_risk + prior * np.logaddexp(0, -logits[:2]).mean()
        )

    expected = [
        (objective(margins + step) - objective(margins - step)) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert np.concatenate(
        compute_risk_gradients(margins[:2], margins[2:], prior)
    ) == pytest.approx(expected, abs=1e-6)


def test_detects_toxic_texts_without_negative_labels(spark):
    positive_df = documents(
        spark, [insulting(seed) for seed in range(80)] + [insulting(0), None]
    )
    unlabelled = (
        [prose(seed) for seed in range(100, 420)]
        + [insulting(seed) for seed in range(420, 500)]
        + EDGE_CASE_TEXTS
    )
    model = fit_toxicity_model(
        positive_df.selectExpr("*", "0 AS toxic"),
        documents(spark, unlabelled),
        prior=0.2,
    )
    toxic = [insulting(seed) for seed in range(500, 549)] + [insulting(549, 50_000)]
    non_toxic = [prose(seed) for seed in range(550, 700)] + [
        prose(700, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    scored = sorted(
        score_toxicity(
            documents(spark, toxic + non_toxic).selectExpr("*", "'x' AS score"), model
        ).collect()
    )
    assert (
        sum(row.score >= 0.5 for row in scored[:50]) >= 48 and scored[49].score >= 0.5
    )
    assert all(0 <= row.score < 0.5 for row in scored[50:]) and len(scored) == 50 + len(
        non_toxic
    )
    sample_rows = scored[:20] + scored[-len(EDGE_CASE_TEXTS) :]
    expected = [
        reference_score(model, reference_toxicity_features(row.text or ""))
        for row in sample_rows
    ]
    assert [row.score for row in sample_rows] == pytest.approx(expected, abs=1e-5)


def test_toxicity_score_falls_back_to_prior_when_either_training_set_is_empty(spark):
    docs_df = documents(spark, [prose(1), None])
    empty_df = documents(spark, [])
    for positive_df, unlabelled_df in (
        (empty_df, docs_df),
        (docs_df, empty_df),
        (empty_df, empty_df),
    ):
        model = fit_toxicity_model(positive_df, unlabelled_df, prior=0.1)
        assert [
            row.score for row in score_toxicity(docs_df, model).collect()
        ] == pytest.approx([0.1, 0.1])
    assert score_toxicity(empty_df, model).collect() == []
