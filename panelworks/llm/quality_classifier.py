"""A weakly supervised quality classifier, trained on votes from overlapping heuristics instead of manual labels.

Each labeller votes good or bad on a text, or abstains. Votes are counted by pattern across the corpus, and
expectation-maximisation over those counts estimates each labeller's class-conditional vote rates (Dawid and Skene,
1979). Each pattern's posterior is then used as a soft label to train a linear scorer on hashed features, including
words and word shapes that no labeller uses (Ratner et al., "Data Programming", 2016).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from panelworks.llm.arrays import mix64, owners_of, concat_ranges
from panelworks.llm.batches import Kernel, with_kernel_columns
from panelworks.llm.linear import (
    FEATURE_COLUMNS,
    SparseFeatures,
    LinearScorer,
    minimize_lbfgs,
    build_slot_index,
    sigmoid,
)
from panelworks.llm.measures import TextStats
from panelworks.llm.samples import SampleSize, sample_texts
from panelworks.llm.words import in_ascii_range

BAD, ABSTAIN, GOOD = 0, 1, 2
# Each labeller triples the number of vote patterns that may be collected to the driver.
MAX_LABELLERS = 12
# Most ratios are unreliable below this word count, so shorter texts use only the symbol ratio.
MIN_WORDS = 10
# ``TextStats`` ratios used as features, each thermometer-encoded into bins between 0 and 1.
RATIOS = (
    ("n_symbols", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_sentences", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_distinct_words", "n_words"),
)
RATIO_BINS = 20


class Labeller(NamedTuple):
    """A labelling function. ``votes`` returns ``BAD``, ``ABSTAIN`` or ``GOOD`` for each text in a batch."""

    name: str
    votes: Callable[[TextStats], np.ndarray]


def make_ratio_labeller(
    name: str,
    numerator: str,
    denominator: str,
    good: tuple[float, float],
    tolerable: tuple[float, float],
    least_words: int = MIN_WORDS,
) -> Labeller:
    """Build a labeller that votes good if a count ratio is within ``good``, and bad if it is outside ``tolerable``."""

    def vote(stats: TextStats) -> np.ndarray:
        ratio = stats.ratio(numerator, denominator)
        conditions = [
            stats.n_words < least_words,
            np.clip(ratio, *good) == ratio,
            np.clip(ratio, *tolerable) != ratio,
        ]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN)

    return Labeller(name, vote)


STANDARD_LABELLERS = (
    make_ratio_labeller(
        "symbols",
        "n_symbols",
        "n_words",
        good=(0, 0.02),
        tolerable=(0, 0.2),
        least_words=1,
    ),
    make_ratio_labeller(
        "punctuation",
        "n_punctuation",
        "word_chars",
        good=(0, 0.07),
        tolerable=(0, 0.11),
    ),
    make_ratio_labeller(
        "capitals", "n_capitals", "word_chars", good=(0, 0.1), tolerable=(0, 0.3)
    ),
    make_ratio_labeller(
        "digits", "n_digits", "word_chars", good=(0, 0.05), tolerable=(0, 0.4)
    ),
    make_ratio_labeller(
        "sentences", "n_sentences", "n_words", good=(0.04, 0.25), tolerable=(0.025, 0.6)
    ),
    make_ratio_labeller(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        good=(0, 0.2),
        tolerable=(0, 0.4),
    ),
    make_ratio_labeller(
        "repeated_lines", "n_dup_lines", "n_lines", good=(0, 0.15), tolerable=(0, 0.35)
    ),
    make_ratio_labeller(
        "vocabulary", "n_distinct_words", "n_words", good=(0.5, 1), tolerable=(0.2, 1)
    ),
)


@dataclass(frozen=True)
class QualitySettings:
    """Training settings. The scorer is fitted on ``sample``, using features found in at least ``least_texts`` texts."""

    labellers: Sequence[Labeller] = STANDARD_LABELLERS
    sample: SampleSize = SampleSize(texts=10_000, text_bytes=16 << 20)
    least_texts: int = 3
    penalty: float = 1e-4
    most_steps: int = 500


class LabelModel(NamedTuple):
    """The class prior ``good_share`` and the class-conditional ``vote_rates[is_good, labeller, vote]``."""

    good_share: float
    vote_rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a text is good, for each row of votes.

        Texts with no bad votes get probability 1. Otherwise, on a clean corpus, two unconstrained classes would split
        the good texts between them.
        """
        log_ratios = np.log(self.vote_rates[1] / self.vote_rates[0])[
            np.arange(votes.shape[1]), votes
        ]
        p_good = sigmoid(
            np.log(self.good_share / (1 - self.good_share)) + log_ratios.sum(axis=1)
        )
        return np.where((votes == BAD).any(axis=1), p_good, 1.0)

    def accuracies(self) -> np.ndarray:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint_bad = self.vote_rates[0] * (1 - self.good_share)
        joint_good = self.vote_rates[1] * self.good_share
        return (joint_bad[:, BAD] + joint_good[:, GOOD]) / (
            1 - joint_bad[:, ABSTAIN] - joint_good[:, ABSTAIN]
        )


class QualityModel(NamedTuple):
    labels: LabelModel
    scorer: LinearScorer


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    tolerance: float = 1e-7,
    max_iterations: int = 1000,
) -> LabelModel:
    """Fit the label model by expectation-maximisation over distinct rows of ``votes``, weighted by ``counts``.

    Every text with at least one bad vote is initially labelled bad.
    """
    one_hot_votes = np.eye(3)[votes]
    # Smooth with one pseudo-observation per class, on which labellers are mostly right, to keep every rate above zero.
    pseudocounts = np.array([[[0.5, 0.3, 0.2]], [[0.01, 0.29, 0.7]]])
    p_good = np.where((votes == BAD).any(axis=1), 0.0, 1.0)
    for _ in range(max_iterations):
        weights = np.stack([1 - p_good, p_good]) * counts
        vote_counts = np.einsum("kp,plv->klv", weights, one_hot_votes) + pseudocounts
        model = LabelModel(
            (weights[1].sum() + 1) / (counts.sum() + 2),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        previous, p_good = p_good, model.posterior(votes)
        if np.abs(p_good - previous).max(initial=0) < tolerance:
            break
    return model


def _encode_vote_patterns(
    stats: TextStats, labellers: Sequence[Labeller]
) -> np.ndarray:
    """Encode each text's votes as a base-3 integer with one digit per labeller."""
    return sum(labeller.votes(stats) * 3**i for i, labeller in enumerate(labellers))


def _decode_vote_patterns(
    patterns: pa.ChunkedArray, labellers: Sequence[Labeller]
) -> np.ndarray:
    return patterns.to_numpy()[:, None] // 3 ** np.arange(len(labellers)) % 3


def extract_quality_features(stats: TextStats) -> SparseFeatures:
    """Extract hashed word, suffix shape and binned ``RATIOS`` features from each full text."""
    words, num_texts = stats.words, len(stats)
    (starts, lengths), text_indices = words.spans, owners_of(words.counts)
    suffixes = (
        words.leading_bytes(starts + np.maximum(lengths - 4, 0), np.minimum(lengths, 4))
        .astype("<u4")
        .view("u1")
    )
    char_classes = [
        in_ascii_range(suffixes, "a", "z") | (suffixes > 127),
        in_ascii_range(suffixes, "A", "Z"),
        in_ascii_range(suffixes, "0", "9"),
    ]
    shapes = np.select(char_classes, list(np.frombuffer(b"aA0", "u1")), suffixes).view(
        "<u4"
    )
    term_counts = SparseFeatures.count(
        num_texts, [(text_indices, words.hashes), (text_indices, mix64(shapes))]
    )
    # Shrink the features of very short texts so that they score close to an empty text.
    scaled_counts = np.sqrt(
        term_counts.values / np.repeat(words.counts + MIN_WORDS, term_counts.sizes)
    )

    ratios = (
        stats.ratio(*ratio) * ("n_symbols" in ratio or words.counts >= MIN_WORDS)
        for ratio in RATIOS
    )
    bin_counts = [(np.minimum(ratio, 1) * RATIO_BINS).astype(int) for ratio in ratios]
    bin_hashes = [
        mix64(concat_ranges(-RATIO_BINS * (i + 1), counts))
        for i, counts in enumerate(bin_counts)
    ]
    ratio_features = SparseFeatures.count(
        num_texts, zip(map(owners_of, bin_counts), bin_hashes)
    )
    ratio_features = ratio_features._replace(
        values=np.full(len(ratio_features.slots), 2 / np.sqrt(RATIO_BINS))
    )
    return term_counts._replace(values=scaled_counts).beside(ratio_features)


def fit_quality_model(
    documents: DataFrame,
    settings: QualitySettings = QualitySettings(),
    text_column: str = "text",
) -> QualityModel:
    """Fit the label model on all rows, and train the scorer on a bounded sample of distinct texts.

    Only vote pattern counts and the sample's features are collected to the driver. Only the text column is read, and
    nulls are treated as empty strings. Texts on which every labeller abstains are excluded from scorer training. Empty
    input yields a scorer that predicts 0.5.
    """
    labellers = tuple(settings.labellers)
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"give between 1 and {MAX_LABELLERS} labellers")

    def vote(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"pattern": _encode_vote_patterns(TextStats(texts), labellers)}

    def featurize(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        stats = TextStats(texts)
        return {
            "pattern": _encode_vote_patterns(stats, labellers)
        } | extract_quality_features(stats).to_columns()

    votes = with_kernel_columns(
        documents, text_column, lambda: vote, {"pattern": pa.int64()}
    )
    pattern_counts = votes.groupBy("pattern").count().toArrow().sort_by("pattern")
    label_model = fit_label_model(
        _decode_vote_patterns(pattern_counts["pattern"], labellers),
        pattern_counts["count"].to_numpy(),
    )

    sample = sample_texts(documents, text_column, settings.sample)
    featurized = with_kernel_columns(
        sample, "text", lambda: featurize, {"pattern": pa.int64()} | FEATURE_COLUMNS
    )
    table = (
        featurized.select(xxhash64("text").alias("order"), "pattern", *FEATURE_COLUMNS)
        .toArrow()
        .sort_by("order")
    )
    table = table.filter(
        (_decode_vote_patterns(table["pattern"], labellers) != ABSTAIN).any(axis=1)
    )
    targets, features = label_model.posterior(
        _decode_vote_patterns(table["pattern"], labellers)
    ), SparseFeatures.from_columns(table)
    slots = np.flatnonzero(np.bincount(features.slots) >= settings.least_texts)
    features = features.renumbered(build_slot_index(slots))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = features.times(params) + params[-1]
        num_texts = max(len(targets), 1)
        loss = (
            np.logaddexp(0, logits) - targets * logits
        ).sum() / num_texts + settings.penalty / 2 * weights @ weights
        errors = (sigmoid(logits) - targets) / num_texts
        return loss, np.append(
            features.weighted_sum(errors, len(slots)) + settings.penalty * weights,
            errors.sum(),
        )

    initial_params = np.append(
        np.zeros(len(slots)),
        np.log(label_model.good_share / (1 - label_model.good_share)),
    )
    fitted_params = minimize_lbfgs(
        loss_and_gradient, initial_params, settings.most_steps
    )
    return QualityModel(
        label_model, LinearScorer(slots, fitted_params[:-1], float(fitted_params[-1]))
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``kept`` (score at or above ``threshold``) without a shuffle.

    Texts are not truncated. Null texts and texts with no words score 0. Duplicate rows get the same score, empty input
    returns no rows, and existing columns with the same names as the output columns are replaced.
    """

    def make_kernel() -> Kernel:
        predict = model.scorer.start()

        def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
            stats = TextStats(texts)
            scores = np.where(
                stats.n_words > 0, predict(extract_quality_features(stats)), 0
            )
            return {"quality_score": scores, "kept": scores >= threshold}

        return score_batch

    return with_kernel_columns(
        documents,
        text_column,
        make_kernel,
        {"quality_score": pa.float64(), "kept": pa.bool_()},
    )
