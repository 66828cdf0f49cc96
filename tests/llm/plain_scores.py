"""Pure-Python, word-by-word reference implementations of the quality and toxicity features and scores."""

import math
import re
from collections import Counter

from panelworks.llm.linear import FEATURE_BITS
from panelworks.llm.quality_classifier import MIN_WORDS, RATIO_BINS, RATIOS
from panelworks.llm.toxicity import LENGTH_SMOOTHING_WORDS, STEM_LENGTHS
from tests.llm.test_quality_rules import reference_measures


def mix_hash(value):
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def number(data):
    return int.from_bytes(data, "little")


def word_hash(word):
    tail_hash = sum(
        mix_hash(number(word[start : start + 8]) ^ mix_hash(start))
        for start in range(8, len(word), 8)
    )
    return mix_hash(mix_hash(number(word[:8])) + tail_hash + len(word))


def count_hash_buckets(hashes):
    return Counter(value >> 64 - FEATURE_BITS for value in hashes).items()


def shape(word):
    suffix = word[-4:]
    for pattern, replacement in (
        (rb"[a-z\x80-\xff]", b"a"),
        (rb"[A-Z]", b"A"),
        (rb"[0-9]", b"0"),
    ):
        suffix = re.sub(pattern, replacement, suffix)
    return suffix


def reference_quality_features(text):
    words, counts, bin_hashes = text.encode().split(), reference_measures(text), []
    for bucket, count in count_hash_buckets(
        [*map(word_hash, words), *(mix_hash(number(shape(word))) for word in words)]
    ):
        yield bucket, math.sqrt(count / (len(words) + MIN_WORDS))
    for ratio_index, (numerator, denominator) in enumerate(RATIOS, 1):
        if numerator == "n_symbols" or len(words) >= MIN_WORDS:
            n_active_bins = int(
                min(counts[numerator] / max(counts[denominator], 1), 1) * RATIO_BINS
            )
            bin_hashes += [
                mix_hash(bin_index - RATIO_BINS * ratio_index)
                for bin_index in range(n_active_bins)
            ]
    yield from (
        (bucket, 2 / math.sqrt(RATIO_BINS))
        for bucket, _ in count_hash_buckets(bin_hashes)
    )


def reference_toxicity_features(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", text.encode().lower())
    hashes = list(map(word_hash, words))
    for stem in (
        word[:length]
        for word in words
        for length in STEM_LENGTHS
        if len(word) >= length
    ):
        head_hash = mix_hash(number(stem[:8]))
        hashes.append(
            mix_hash(head_hash + number(stem[8:])) if len(stem) > 8 else head_hash
        )
    return [
        (bucket, math.log1p(100 * count / (len(words) + LENGTH_SMOOTHING_WORDS)))
        for bucket, count in count_hash_buckets(hashes)
    ]


def reference_score(scorer, features):
    weights = dict(zip(scorer.slots.tolist(), scorer.weights.tolist()))
    return 1 / (
        1
        + math.exp(
            -scorer.bias
            - sum(weights.get(bucket, 0) * value for bucket, value in features)
        )
    )
