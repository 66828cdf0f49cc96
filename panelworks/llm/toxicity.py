"""A toxicity classifier trained by positive-unlabelled (PU) learning: confirmed toxic texts, but no known negatives.

Unlabelled text is a mixture in which a fraction ``prior`` is toxic. The negative-class risk can therefore be estimated
as the risk of labelling all unlabelled texts negative, minus ``prior`` times the same risk on the toxic examples. A
flexible model can overfit and drive this estimate below zero; when it does, training switches to gradient ascent on it
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    xxhash64,
)

from panelworks.folders import materialize
from panelworks.llm.arrays import mix64, owners_of
from panelworks.llm.batches import Kernel, column, with_kernel_columns
from panelworks.llm.linear import (
    FEATURE_COLUMNS,
    SparseFeatures,
    LinearScorer,
    minimize_adam,
    build_slot_index,
    sigmoid,
)
from panelworks.llm.samples import SampleSize, sample_texts
from panelworks.llm.words import Words

# Word prefix lengths, in bytes, used as a language-independent approximation of stemming.
STEM_LENGTHS = (4, 5, 6, 7, 8, 10, 12)
# Added to each text's word count so that one word in a very short text does not get a high term frequency.
LENGTH_SMOOTHING_WORDS = 50


@dataclass(frozen=True)
class ToxicitySettings:
    """Maximum sample sizes and hyperparameters for training.

    Up to ``most_features`` features are selected from those overrepresented in the toxic sample with a likelihood-ratio
    statistic of at least ``least_evidence``; only these are optimized. ``penalty`` is the L2 regularization strength.
    """

    toxic_sample: SampleSize = SampleSize(texts=10_000, text_bytes=16 << 20)
    unlabelled_sample: SampleSize = SampleSize(texts=20_000, text_bytes=32 << 20)
    most_features: int = 8192
    least_evidence: float = 12.0
    penalty: float = 1e-4
    steps: int = 300
    rate: float = 0.1


def extract_word_features(texts: pa.Array) -> SparseFeatures:
    """Return log-scaled frequencies, per hundred words, of the lowercased words and stems in each full text."""
    words = Words(texts, lower_case=True, punctuation=False)
    (starts, lengths), row_ids = words.spans, owners_of(words.counts)
    families = [(row_ids, words.hashes)]
    for length in STEM_LENGTHS:
        starts, lengths, row_ids = (
            values[lengths >= length] for values in (starts, lengths, row_ids)
        )
        stems = mix64(words.leading_bytes(starts, length))
        families.append(
            (
                row_ids,
                (
                    mix64(stems + words.leading_bytes(starts + 8, length - 8))
                    if length > 8
                    else stems
                ),
            )
        )
    counts = SparseFeatures.count(len(texts), families)
    frequencies = (
        100
        * counts.values
        / np.repeat(words.counts + LENGTH_SMOOTHING_WORDS, counts.sizes)
    )
    return counts._replace(values=np.log1p(frequencies.astype(np.float32)))


def compute_risk_gradients(
    toxic: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-negative PU gradients with respect to the toxic and unlabelled margins, using logistic loss."""
    negative_grads = -prior * sigmoid(toxic) / len(toxic), sigmoid(unlabelled) / len(
        unlabelled
    )
    negative_risk = (
        np.logaddexp(0, unlabelled).mean() - prior * np.logaddexp(0, toxic).mean()
    )
    if negative_risk < 0:
        return -negative_grads[0], -negative_grads[1]
    return negative_grads[0] - prior * sigmoid(-toxic) / len(toxic), negative_grads[1]


def _select_features(
    examples: DataFrame, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots overrepresented in toxic texts, given their share of sample bytes, and each slot's log lift."""
    share = examples.selectExpr(
        "try_divide(sum(IF(toxic, octet_length(text), 0)), sum(octet_length(text)))"
    ).first()[0]
    featurized = with_kernel_columns(
        examples,
        "text",
        lambda: lambda texts: extract_word_features(texts).to_columns(),
        {"slots": FEATURE_COLUMNS["slots"]},
    )
    by_slot = featurized.select("toxic", explode("slots").alias("slot")).groupBy("slot")
    selected = (
        by_slot.agg(
            count_if("toxic").alias("seen"),
            ((count("*") + 1) * lit(share)).alias("expected"),
        )
        .filter("seen > expected")
        .selectExpr(
            "slot",
            "ln(seen) - ln(expected) AS excess",
            "2 * (seen * excess - seen + expected) AS evidence",
        )
        .filter(col("evidence") >= settings.least_evidence)
        .orderBy(desc("evidence"), "slot")
        .limit(settings.most_features)
        .collect()
    )
    return np.array([row.slot for row in selected], int), np.array(
        [row.excess for row in selected]
    )


def sample_toxic_examples(
    documents: DataFrame,
    toxic_ids: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the documents matching ``toxic_ids``, a table of join keys, up to the toxic sample size.

    Matching ids are sampled by hash before any text is joined. This bounds their count, so they can be broadcast and no
    text is shuffled. Unmatched ids are ignored.
    """
    join_keys = [column(name) for name in toxic_ids.columns]
    matched_ids = toxic_ids.join(
        documents.select(*join_keys), toxic_ids.columns, "left_semi"
    )
    sampled_ids = (
        matched_ids.distinct()
        .orderBy(xxhash64(*join_keys), *join_keys)
        .limit(settings.toxic_sample.texts)
    )
    return documents.join(broadcast(sampled_ids), toxic_ids.columns, "left_semi")


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
    text_col: str = "text",
) -> LinearScorer:
    """Train on ``toxic`` and ``unlabelled`` texts, where ``prior`` is the assumed toxic fraction of ``unlabelled``.

    Only ``text_col`` is read. Texts are deduplicated, and nulls are treated as empty strings. If either input is empty,
    optimization is skipped and the model scores every text as ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie between 0 and 1")
    positives = sample_texts(toxic, text_col, settings.toxic_sample).withColumn(
        "toxic", lit(True)
    )
    mixture = sample_texts(
        unlabelled, text_col, settings.unlabelled_sample, seed=1
    ).withColumn("toxic", lit(False))
    examples = materialize(positives.union(mixture), "examples")
    slots, scales = _select_features(examples, settings)

    def make_kernel() -> Kernel:
        slot_index = build_slot_index(slots)
        return (
            lambda texts: extract_word_features(texts)
            .renumbered(slot_index)
            .to_columns()
        )

    featurized = with_kernel_columns(examples, "text", make_kernel, FEATURE_COLUMNS)
    table = (
        featurized.select(xxhash64("text").alias("order"), "toxic", *FEATURE_COLUMNS)
        .toArrow()
        .sort_by("order")
    )
    matrices = [
        SparseFeatures.from_columns(table.filter(pc.field("toxic") == label))
        for label in (True, False)
    ]
    params = np.append(np.zeros(len(slots)), math.log(prior / (1 - prior)))

    def compute_gradient(theta: np.ndarray) -> np.ndarray:
        margin_grads = compute_risk_gradients(
            *(x.times(theta[:-1] * scales) + theta[-1] for x in matrices), prior
        )
        slot_grads = sum(
            x.weighted_sum(grad, len(slots)) for x, grad in zip(matrices, margin_grads)
        )
        return np.append(
            slot_grads * scales + settings.penalty * theta[:-1],
            sum(grad.sum() for grad in margin_grads),
        )

    if all(len(x.sizes) for x in matrices):
        params = minimize_adam(compute_gradient, params, settings.steps, settings.rate)
    return LinearScorer(slots, params[:-1] * scales, float(params[-1]))


def score_toxicity(
    documents: DataFrame, model: LinearScorer, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column from 0 to 1, where higher means more likely toxic. Requires no shuffle.

    Texts are scored in full. A null or empty text scores the same as one with no selected features. Duplicate rows get
    the same score, empty input gives empty output, and an existing ``score`` column is overwritten.
    """

    def make_kernel() -> Kernel:
        score = model.start()
        return lambda texts: {"score": score(extract_word_features(texts))}

    return with_kernel_columns(
        documents, text_col, make_kernel, {"score": pa.float64()}
    )
