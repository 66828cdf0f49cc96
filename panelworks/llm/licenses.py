"""Detect licenses and license notices in text using templates whose required words must match exactly."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from panelworks.llm.arrays import to_binary
from panelworks.llm.batches import with_kernel_columns
from panelworks.llm.license_templates import STANDARD_TEMPLATES, Template
from panelworks.llm.word_automata import Automaton
from panelworks.llm.words import Words

MATCH_TYPE = pa.struct(
    dict.fromkeys(["template", "label"], pa.string())
    | dict.fromkeys(["first_word", "n_words", "start_byte", "end_byte"], pa.int64())
    | {"fidelity": pa.float64()}
)


class LicenseScanner:
    """Matches compiled license templates against batches of texts."""

    def __init__(self, templates: Sequence[Template]) -> None:
        self._names = [template.name for template in templates]
        self._labels = [template.label for template in templates]
        self._automata = [Automaton(template.markup) for template in templates]
        vocab_words = sorted(
            set().union(*(automaton.words for automaton in self._automata))
        )
        self._vocabulary = {word: token_id for token_id, word in enumerate(vocab_words)}
        self._unknown = len(vocab_words)
        self._stop = len(vocab_words) + 1
        self._begins = np.zeros((len(templates), self._stop + 1), bool)
        for start_mask, automaton in zip(self._begins, self._automata):
            start_mask[[self._vocabulary[word] for word in automaton.first_words]] = (
                True
            )

    def _codes(self, words: Words) -> np.ndarray:
        """Encode words as token ids by exact byte match, appending a stop token after each text."""
        starts, lengths = words.spans
        offsets = np.append(
            np.column_stack([starts, starts + lengths]), len(words.data)
        )
        tokens = to_binary(words.data, offsets).take(np.arange(0, 2 * len(starts), 2))
        token_ids = pc.index_in(
            tokens, pa.array(list(self._vocabulary), pa.large_binary())
        ).fill_null(self._unknown)
        return np.insert(token_ids.to_numpy(), words.word_bounds[1:], self._stop)

    def _runs(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the template index, start, end and exact word count of every match, sorted by start position."""
        candidate_starts = np.flatnonzero(self._begins.any(axis=0)[token_ids])
        match_arrays = [np.zeros((4, 0), np.int64)]
        start_tokens = token_ids[candidate_starts]
        for template_idx, automaton in enumerate(self._automata):
            if len(
                starts := candidate_starts[self._begins[template_idx, start_tokens]]
            ):
                spans = automaton.find(token_ids, starts, self._vocabulary, self._stop)
                match_arrays.append(
                    np.array([np.full(len(spans.start), template_idx), *spans])
                )
        matches = np.hstack(match_arrays)
        return matches[:, np.argsort(matches[1], kind="stable")]

    def __call__(self, texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        words = Words(texts, lower_case=True, punctuation=False)
        template_idx, start, end, n_exact = self._runs(self._codes(words))
        # Token positions are offset from word positions by one stop token per preceding text.
        text_idx = (
            np.searchsorted(
                words.word_bounds + np.arange(len(texts) + 1), start, "right"
            )
            - 1
        )
        first_word, last_word, (byte_starts, byte_lengths) = (
            start - text_idx,
            end - text_idx - 1,
            words.spans,
        )
        fields = [
            *(
                pa.array(values, pa.string()).take(template_idx)
                for values in (self._names, self._labels)
            ),
            first_word - words.word_bounds[text_idx],
            end - start,
            byte_starts[first_word] - words.bounds[text_idx],
            byte_starts[last_word] + byte_lengths[last_word] - words.bounds[text_idx],
            n_exact / (end - start),
        ]
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1)).astype(np.int32)
        matches = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, fields=list(MATCH_TYPE))
        )
        return {"n_words": words.counts, "matches": matches}


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = STANDARD_TEMPLATES,
    text_column: str = "text",
) -> DataFrame:
    """Scan documents for licenses, adding ``n_words``, ``matches``, sorted distinct ``labels`` and ``score`` columns.

    Each match contains its ``template``, ``label``, ``first_word`` (0-based), ``n_words`` and UTF-8 byte range from
    ``start_byte`` to ``end_byte`` (exclusive). Its ``fidelity`` is the fraction of its words that match template
    literals, which is 1 unless a wildcard matched free text such as a copyright holder's name. Matches are sorted by
    start position and may overlap. ``score`` is the maximum fidelity, or 0 if there are no matches.

    Texts are scanned in full, in linear time and memory, without a shuffle. Null or empty texts have no words or
    matches. Duplicate rows get identical results, empty input produces empty output, and existing columns with the
    same names as the added ones are overwritten.
    """
    scanner = LicenseScanner(templates)
    scanned_df = with_kernel_columns(
        documents,
        text_column,
        lambda: scanner,
        {"n_words": pa.int64(), "matches": pa.list_(MATCH_TYPE)},
    )
    labels_sql = "array_sort(array_distinct(matches.label))"
    score_sql = "coalesce(array_max(matches.fidelity), 0)"
    return scanned_df.withColumns(
        {"labels": expr(labels_sql), "score": expr(score_sql)}
    )
