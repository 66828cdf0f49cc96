"""Compare classifier training with reference implementations that process one text at a time. All texts are synthetic."""

import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from panelworks.llm.measures import TextStats
from panelworks.llm.quality_classifier import (
    BAD,
    QualitySettings,
    fit_label_model,
    fit_quality_model,
)
from panelworks.llm.toxicity import ToxicitySettings, fit_toxicity_model
from tests.llm.corpus import documents, junk, prose
from tests.llm.plain_scores import (
    reference_quality_features,
    reference_score,
    reference_toxicity_features,
)
from tests.llm.test_classifiers import insulting

# Pseudocounts that smooth the label model's vote probabilities, equivalent to one bad text and one good text.
SMOOTHING = ((0.5, 0.3, 0.2), (0.01, 0.29, 0.7))


def reference_posteriors(label_matrix, steps=200):
    posteriors = [float(BAD not in votes) for votes in label_matrix]
    for _ in range(steps):
        class_scores = []
        for weights, pseudocounts in zip(
            ([1 - prob for prob in posteriors], posteriors), SMOOTHING
        ):
            counts, total = Counter(), sum(weights) + 1
            for votes, weight in zip(label_matrix, weights):
                counts.update(dict.fromkeys(enumerate(votes), weight))
            rates = {
                (labeller, vote): (count + pseudocounts[vote]) / total
                for (labeller, vote), count in counts.items()
            }
            class_scores.append(
                [
                    total * math.prod(map(rates.get, enumerate(votes)))
                    for votes in label_matrix
                ]
            )
        posteriors = [
            good / (bad + good) if BAD in votes else 1.0
            for votes, bad, good in zip(label_matrix, *class_scores)
        ]
    return posteriors


def reference_informative_buckets(toxic, unlabelled, min_deviance):
    toxic_fraction = len("".join(toxic).encode()) / len(
        "".join(toxic + unlabelled).encode()
    )
    toxic_counts, unlabelled_counts = (
        Counter(
            bucket for text in texts for bucket, _ in reference_toxicity_features(text)
        )
        for texts in (toxic, unlabelled)
    )
    for bucket, observed in toxic_counts.items():
        expected = (observed + unlabelled_counts[bucket] + 1) * toxic_fraction
        log_ratio = math.log(observed / expected)
        if (
            log_ratio > 0
            and 2 * (observed * log_ratio - observed + expected) >= min_deviance
        ):
            yield bucket, log_ratio


def reference_risk_gradient(weights, toxic, unlabelled, prior):
    def loss_and_grad(rows, sign):
        """Return the mean logistic loss and its gradient for rows labelled non-toxic (sign=1) or toxic (sign=-1)."""
        margins = [sign * float(row @ weights) for row in rows]
        grad = sum(
            sign * row / (1 + math.exp(-margin)) for row, margin in zip(rows, margins)
        ) / len(rows)
        return np.append(
            fmean(math.log1p(math.exp(margin)) for margin in margins), grad
        )

    nontoxic_risk = loss_and_grad(unlabelled, 1) - prior * loss_and_grad(toxic, 1)
    return (
        -nontoxic_risk
        if nontoxic_risk[0] < 0
        else nontoxic_risk + prior * loss_and_grad(toxic, -1)
    )[1:]


def test_label_model_on_aggregated_votes_matches_per_text_reference():
    rng = random.Random(0)
    label_matrix = [
        rng.choices(range(3), (1, 2, 7) if i % 3 else (6, 2, 2), k=5)
        for i in range(300)
    ]
    model = fit_label_model(*np.unique(label_matrix, axis=0, return_counts=True))
    expected = reference_posteriors(label_matrix)
    assert model.posterior(np.array(label_matrix)) == pytest.approx(expected, abs=1e-4)
    assert sum(0.05 < prob < 0.95 for prob in expected) > 20


def test_quality_scorer_minimizes_reference_loss_on_posterior_labels(spark):
    texts = [*map(prose, range(60)), *map(junk, range(20))]
    settings = QualitySettings()
    stats = TextStats(pa.array([text.encode() for text in texts]))
    targets = reference_posteriors(
        list(zip(*(labeller.votes(stats).tolist() for labeller in settings.labellers)))
    )
    features = [list(reference_quality_features(text)) for text in texts]
    scorer = fit_quality_model(documents(spark, texts), settings).scorer
    doc_freq = Counter(bucket for row in features for bucket, _ in row)
    assert scorer.slots.tolist() == sorted(
        bucket for bucket in doc_freq if doc_freq[bucket] >= settings.least_texts
    )
    grad = Counter(dict(zip(scorer.slots.tolist(), settings.penalty * scorer.weights)))
    for row, target in zip(features, targets):
        error = (reference_score(scorer, row) - target) / len(texts)
        for bucket, value in [*row, ("bias", 1)]:
            grad[bucket] += error * value
    assert max(abs(grad[bucket]) for bucket in [*scorer.slots.tolist(), "bias"]) < 2e-5


def test_toxicity_model_matches_reference_adam_on_non_negative_pu_risk(spark):
    toxic = list(map(insulting, range(40)))
    unlabelled = [*map(prose, range(100, 260)), *map(insulting, range(40, 60))]
    settings, prior = ToxicitySettings(steps=60), 0.15
    log_ratios = dict(
        reference_informative_buckets(toxic, unlabelled, settings.least_evidence)
    )

    def vectorize(text):
        features = dict(reference_toxicity_features(text))
        return np.array(
            [
                *(
                    features.get(bucket, 0) * log_ratio
                    for bucket, log_ratio in log_ratios.items()
                ),
                1,
            ]
        )

    feature_matrices = [list(map(vectorize, texts)) for texts in (toxic, unlabelled)]
    weights, avg_grad, avg_sq_grad = (
        np.array([0.0] * len(log_ratios) + [math.log(prior / (1 - prior))]),
        0,
        0,
    )
    for step in range(1, settings.steps + 1):
        grad = reference_risk_gradient(
            weights, *feature_matrices, prior
        ) + settings.penalty * np.append(weights[:-1], 0)
        avg_grad = 0.9 * avg_grad + 0.1 * grad
        avg_sq_grad = 0.99 * avg_sq_grad + 0.01 * grad**2
        learning_rate = settings.rate * (1 - step / (settings.steps + 1))
        weights -= (
            learning_rate
            * avg_grad
            / (1 - 0.9**step)
            / (np.sqrt(avg_sq_grad / (1 - 0.99**step)) + 1e-8)
        )

    model = fit_toxicity_model(
        documents(spark, toxic), documents(spark, unlabelled), prior, settings
    )
    expected = {
        bucket: weight * log_ratio
        for (bucket, log_ratio), weight in zip(log_ratios.items(), weights)
    }
    assert expected and dict(zip(model.slots.tolist(), model.weights)) == pytest.approx(
        expected, abs=1e-3
    )
    assert model.bias == pytest.approx(weights[-1], abs=1e-3)
