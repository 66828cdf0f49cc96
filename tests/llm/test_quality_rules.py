import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm.batches import balanced_slices
from panelworks.llm.measures import TextStats
from panelworks.llm.quality_rules import (
    STANDARD_RULES,
    Rule,
    apply_cascade,
    find_first_rejection,
    order_rules,
    plan_cascade,
)
from panelworks.llm.samples import SampleSize, sample_texts
from panelworks.llm.words import Words
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, junk, prose

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def reference_measures(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_punctuation": len(re.findall(r"[!-/:-@\[-`{-~]", text)),
        "n_capitals": len(re.findall("[A-Z]", text)),
        "n_digits": len(re.findall("[0-9]", text)),
        "n_sentences": sum(word[-1] in ".!?" for word in words),
        "n_distinct_words": len(set(words)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    }


def assert_measures_match_reference(texts):
    stats = TextStats(pa.array(texts, pa.string()))
    expected = [reference_measures(text) for text in texts]
    for name in reference_measures(""):
        assert getattr(stats, name).tolist() == [
            counts[name] for counts in expected
        ], name


def test_text_stats_match_reference_on_edge_cases():
    assert_measures_match_reference(
        [text or "" for text in EDGE_CASE_TEXTS] + [prose(1), *map(junk, range(4))]
    )


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("ab \n\r.É#7A\x00", max_size=40), min_size=1, max_size=6))
def test_text_stats_match_reference_on_generated_texts(texts):
    assert_measures_match_reference(texts)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.text("ab \n\r.É#7A\x00", max_size=40), st.integers(0, 3)),
        max_size=8,
    )
)
def test_text_stats_match_reference_after_subsetting(tagged_texts):
    texts, tags = zip(*tagged_texts, ("a b a\na b a", 2), ("b\nb", 1))
    stats, tags = TextStats(pa.array(texts)), np.array(tags)
    assert len(stats.n_words) == len(texts)
    subset_stats = stats.subset(tags > 0).subset(tags[tags > 0] > 1)
    expected = [reference_measures(text) for text, tag in zip(texts, tags) if tag > 1]
    for name in reference_measures(""):
        assert getattr(subset_stats, name).tolist() == [
            counts[name] for counts in expected
        ], name


def test_cascade_tokenizes_once_and_skips_hashing_rejected_texts(monkeypatch):
    text_counts = []
    hash_counts = []
    init = Words.__init__
    windows = Words.windows
    monkeypatch.setattr(
        Words,
        "__init__",
        lambda self, texts: text_counts.append(len(texts)) or init(self, texts),
    )
    monkeypatch.setattr(
        Words,
        "windows",
        lambda self, size: hash_counts.append(len(self.hashes)) or windows(self, size),
    )
    texts = ["short", "#$% " * 500, prose(1), "LOUD " * 500]
    rules = sorted(STANDARD_RULES, key=lambda rule: rule.name == "repeated_phrases")
    assert find_first_rejection(TextStats(pa.array(texts)), rules).tolist() == [
        0,
        1,
        -1,
        4,
    ]
    assert text_counts == [4] and hash_counts == [len(WORD.findall(prose(1)))]


def test_rules_are_ordered_by_conditional_rejection_rate_per_cost():
    rules = [Rule(name, None) for name in ("slow", "cheap", "shadowed", "idle")]
    outcomes = {
        (True, False, False, False): 50,
        (False, True, True, False): 20,
        (False, False, False, False): 30,
    }
    cascade = order_rules(rules, [10.0, 1.0, 1.5, 0.1], outcomes)
    assert [(step.rule.name, step.rejected_share) for step in cascade] == [
        ("cheap", 0.2),
        ("slow", 0.625),
        ("idle", 0),
        ("shadowed", 0),
    ]


def test_cascade_short_circuits_on_first_rejection():
    evaluated_texts = []

    def spy_has_digits(stats):
        evaluated_texts.extend(stats.texts.to_pylist())
        return stats.n_digits > 0

    rules = [
        Rule("short", lambda stats: stats.n_words < 2),
        Rule("digits", spy_has_digits),
    ]
    assert find_first_rejection(
        TextStats(pa.array(["1", "a b", "1 2"])), rules
    ).tolist() == [0, -1, 1]
    assert evaluated_texts == ["a b", "1 2"]


def test_cascade_keeps_only_clean_texts_regardless_of_rule_order(spark):
    clean = [prose(seed) for seed in range(20)] + [prose(0), prose(99, 60_000)]
    docs_df = documents(
        spark, clean + [junk(seed) for seed in range(8)] + EDGE_CASE_TEXTS
    ).selectExpr("*", "'x' AS KEPT")
    cascade = plan_cascade(docs_df)
    assert sorted(step.rule.name for step in cascade) == sorted(
        rule.name for rule in STANDARD_RULES
    )
    assert cascade[0].rejected_share > 0 and all(step.seconds > 0 for step in cascade)
    for steps in (cascade, cascade[::-1]):
        rows = apply_cascade(docs_df, steps, report=["n_words"]).collect()
        assert sorted(row.doc_id for row in rows if row.kept) == list(range(len(clean)))
        assert all((row.rejected_by is None) == row.kept for row in rows)
        assert [row.n_words for row in rows] == [
            len(WORD.findall(row.text or "")) for row in rows
        ]


def test_empty_input_preserves_rule_order_and_returns_no_rows(spark):
    cascade = plan_cascade(documents(spark, []))
    assert tuple(step.rule for step in cascade) == STANDARD_RULES
    assert apply_cascade(documents(spark, []), cascade).collect() == []


def test_sample_is_bounded_distinct_and_independent_of_row_order(spark):
    texts = [f"text {number:05}" for number in range(100)]
    sample = sample_texts(
        documents(spark, texts), "text", SampleSize(10, 10**6)
    ).collect()
    assert len(set(sample)) == 10
    assert_same_rows(
        sample_texts(documents(spark, texts[::-1] * 30), "text", SampleSize(10, 10**6)),
        sample,
    )
    assert (
        sample_texts(documents(spark, texts), "text", SampleSize(10, 35)).count() == 4
    )


def test_batches_are_balanced_by_bytes():
    sizes = np.array([1] * 90 + [500] + [30] * 10)
    batches = balanced_slices(sizes, 100)
    assert (
        np.concatenate([sizes[batch] for batch in batches]).tolist() == sizes.tolist()
    )
    assert all(sizes[batch][:-1].sum() <= 100 for batch in batches)
    assert balanced_slices(sizes[:0], 100) == []
