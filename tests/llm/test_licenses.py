"""Tests for license scanning. All copyright holders and projects in the test texts are fictional."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelworks.llm.license_templates import STANDARD_TEMPLATES, Template
from panelworks.llm.licenses import LicenseScanner, scan_licenses
from panelworks.llm.word_automata import Automaton
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

ISC = """/*
 * Copyright (c) 2004-2010 Example Widgets, Inc.
 *
 * Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted,
 * provided that the above copyright notice and this permission notice appear in all copies.
 *
 * The software is provided "as is" and Example Widgets disclaims all warranties with regard to this software including
 * all implied warranties of merchantability and fitness. In no event shall the author be liable for any special,
 * direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits,
 * whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use
 * or performance of this software.
 */"""

# A template piece is a tuple of its markup and every word list it expands to. None represents a wildcard word.
WORDS = st.sampled_from("abc").map(lambda word: (word, [[word]]))
CHOICES = st.just(('<<var;match="a b|c">>', [["a", "b"], ["c"]]))
WILDCARDS = st.sampled_from(
    [
        ('<<var;match=".+";words="2">>', [[None], [None, None]]),
        ('<<var;name="x";match=".*";words="1">>', [[], [None]]),
    ]
)


def in_a_row(pieces):
    expansions = [[]]
    for _, suffixes in pieces:
        expansions = [prefix + suffix for prefix in expansions for suffix in suffixes]
    return " ".join(markup for markup, _ in pieces), expansions


def optional(piece):
    return f"<<beginOptional>>{piece[0]}<<endOptional>>", [[], *piece[1]]


PIECES = st.recursive(
    WORDS | CHOICES | WILDCARDS,
    lambda inner: st.lists(inner, max_size=3).map(in_a_row).map(optional),
    max_leaves=4,
)
TEMPLATES = st.tuples(
    WORDS.map(optional) | CHOICES, WORDS, st.lists(PIECES, max_size=3).map(in_a_row)
).map(in_a_row)


def reference_matches(expansions, words):
    """Match every expansion at every offset, keeping the best match per end position, then per start position."""
    matches = sorted(
        (-sum(map(bool, expansion)), len(expansion), start)
        for expansion in expansions
        for start in range(len(words) - len(expansion) + 1)
        if all(
            expected in (None, word) for expected, word in zip(expansion, words[start:])
        )
    )
    for key in (lambda match: match[2] + match[1], lambda match: match[2]):
        matches = sorted({key(match): match for match in reversed(matches)}.values())
    return sorted(
        (start, length, -neg_literal_count / length)
        for neg_literal_count, length, start in matches
    )


def scan_matches(texts, templates=STANDARD_TEMPLATES):
    return LicenseScanner(templates)(
        pa.array([text.encode() for text in texts], pa.large_binary())
    )["matches"].to_pylist()


def scan_labels(text):
    return {match["label"] for match in scan_matches([text])[0]}


@settings(deadline=None, max_examples=300, database=None)
@given(
    TEMPLATES,
    st.lists(st.lists(st.sampled_from("aabbcd"), max_size=14), min_size=1, max_size=4),
)
def test_automaton_matches_brute_force_reference(template, texts):
    results = scan_matches(
        [" ".join(words) for words in texts], [Template("t", "t", template[0])]
    )
    for matches, words in zip(results, texts, strict=True):
        spans = [
            (match["first_word"], match["n_words"], match["fidelity"])
            for match in matches
        ]
        assert spans == reference_matches(template[1], words)


def test_match_allows_variable_holder_but_requires_mandatory_text():
    text = f"Voilà. {ISC} int main()"
    (match,) = scan_matches([text])[0]
    matched_text = text.encode()[match["start_byte"] : match["end_byte"]].decode()
    assert (
        match["label"] == "isc"
        and matched_text == ISC.strip("/*. \n")
        and 0.85 < match["fidelity"] < 1
    )
    assert scan_labels(ISC[ISC.index("Permission") :]) == {"isc"}
    for old, new in (
        ("any purpose", "any peaceful purpose"),
        ("with or without", "with"),
        ("modify", "adapt"),
    ):
        assert scan_labels(ISC.replace(old, new)) == set()
    assert scan_labels(ISC.replace("the author", "word " * 25)) == set()


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the MIT License.", {"mit"}),
        ("Distributed under the terms of the MIT licence", {"mit"}),
        ("Licensed under the Apache License, Version 2.0.", {"apache-2"}),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            {"gpl-3"},
        ),
        (
            "under the terms of the GNU Lesser General Public License as published by the\n# Free Software",
            set(),
        ),
        (
            "under the GNU Lesser General Public License as published by the Free Software Foundation; v2.1",
            {"lgpl-2"},
        ),
        ("Licensed under CC BY-NC 4.0.", {"cc-by-nc"}),
        ("CC BY-NC-SA 3.0", {"cc-by-nc", "cc-by-nc-sa"}),
        ("Creative Commons Attribution-ShareAlike License", {"cc-by-sa"}),
        ("// SPDX-License-Identifier: BSD-3-Clause", {"bsd-3-clause"}),
        ("© Example. All Rights Reserved", {"all-rights-reserved"}),
        (
            "We met at MIT, flew an Apache, version 2, and got a cc by mail: all rights, reserved\xa0or not.",
            set(),
        ),
    ],
)
def test_labels_license_notices(text, labels):
    assert scan_labels(text) == labels


@pytest.mark.parametrize(
    "template", STANDARD_TEMPLATES, ids=lambda template: template.name
)
def test_each_template_matches_its_own_text(template):
    filled = re.sub(r'<<var[^>]*match="\.[+*]"[^>]*>>', "someone", template.markup)
    assert template.label in scan_labels(
        re.sub(r'<<var;match="([^"|]*)[^>]*>>|<<\w+>>', r" \1 ", filled)
    )


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<var>> a",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>",
        "a <<endOptional>>",
        "a <<b>>",
    ]
    + ["a <<var;match=b>>", 'a <<var;match="b?">>'],
)
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        Automaton(markup)


def test_scan_licenses_handles_edge_cases(spark):
    long_text = "copyright " * 100_000 + prose(0, 100_000) + " cc by nc"
    texts = [
        *EDGE_CASE_TEXTS,
        "under the",
        "mit license",
        "cc by nc CC_BY_NC",
        "cc by nc CC_BY_NC",
        long_text,
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "'mine' AS matches", "1 AS Labels", "2 AS score", "3 AS base"
    )
    rows = sorted(scan_licenses(docs_df).collect())
    assert [row.n_words for row in rows] == [
        len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", t or "")) for t in texts
    ]
    assert all(
        (row.matches, row.labels, row.score, row.base) == ([], [], 0, 3)
        for row in rows[:-3]
    )
    assert all((row.labels, row.score) == (["cc-by-nc"], 1) for row in rows[-3:])
    assert [[match.first_word for match in row.matches] for row in rows[-3:]] == [
        [0, 3],
        [0, 3],
        [200_000],
    ]
    assert scan_licenses(documents(spark, [])).collect() == []
    assert scan_licenses(documents(spark, [None]), templates=[]).first().labels == []
