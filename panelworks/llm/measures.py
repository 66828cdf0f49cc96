"""Text statistics used by quality rules and labellers."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from panelworks.llm.arrays import list_sums, owners_of, run_starts
from panelworks.llm.words import Words, in_ascii_range

# Characters that are common in markup and spam and rare in prose.
SYMBOLS = b"#*$%&|<>"
SENTENCE_TERMINATORS = b".!?"
REPEAT_WINDOW = 3


def _is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])


def _find_duplicate_pairs(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two aligned index arrays that chain duplicates within each text. n equal items yield n - 1 pairs."""
    keys = hashes + row_indices.astype(np.uint64)
    order = np.argsort(keys)
    duplicate_positions = np.flatnonzero(~run_starts(keys[order]))
    return order[duplicate_positions - 1], order[duplicate_positions]


class TextStats:
    """Statistics for a batch of texts. Each holds one count per text, computed on first access and cached."""

    def __init__(self, texts: pa.Array, indices: np.ndarray | None = None) -> None:
        self._batch = texts
        self._places = np.arange(len(texts)) if indices is None else indices

    def __len__(self) -> int:
        return len(self._places)

    @cached_property
    def texts(self) -> pa.Array:
        return (
            self._batch
            if len(self) == len(self._batch)
            else self._batch.take(self._places)
        )

    def subset(self, keep: np.ndarray) -> TextStats:
        """Filter the texts by the ``keep`` mask, preserving cached words and counts."""
        filtered = TextStats(self._batch, self._places[keep])
        vars(filtered).update(
            {
                name: cached[keep]
                for name, cached in vars(self).items()
                if isinstance(cached, np.ndarray)
            }
        )
        if "words" in vars(self):
            filtered.words = self.words.subset(keep)
        return filtered

    def ratio(self, numerator: str, denominator: str) -> np.ndarray:
        """Divide one named count by another, treating a zero ``denominator`` as 1."""
        return getattr(self, numerator) / np.maximum(getattr(self, denominator), 1)

    @cached_property
    def words(self) -> Words:
        return Words(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Number of code points in words."""
        continuation_bytes = self.words.count_bytes(self.words.data & 0xC0 == 0x80)
        return (
            list_sums(self.words.spans[1], self.words.word_bounds) - continuation_bytes
        )

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.words.count_bytes(_is_any_of(self.words.data, SYMBOLS))

    @cached_property
    def n_punctuation(self) -> np.ndarray:
        """Number of visible ASCII characters other than letters and digits."""
        data = self.words.data
        return self.words.count_bytes(
            in_ascii_range(data, "!", "~")
            & ~in_ascii_range(data | 32, "a", "z")
            & ~in_ascii_range(data, "0", "9")
        )

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self.words.count_bytes(in_ascii_range(self.words.data, "A", "Z"))

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self.words.count_bytes(in_ascii_range(self.words.data, "0", "9"))

    @cached_property
    def n_sentences(self) -> np.ndarray:
        """Number of words that end in a full stop, an exclamation mark or a question mark."""
        starts, lengths = self.words.spans
        return list_sums(
            _is_any_of(self.words.data[starts + lengths - 1], SENTENCE_TERMINATORS),
            self.words.word_bounds,
        )

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        row_indices = owners_of(self.n_words)
        return self.n_words - np.bincount(
            row_indices[_find_duplicate_pairs(self.words.hashes, row_indices)[1]],
            minlength=len(self),
        )

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row index, start byte offset and length of each non-blank line."""
        ends = np.flatnonzero(self.words.data == ord("\n"))
        lengths = np.diff(ends, prepend=-1) - 1
        has_word = np.diff(np.searchsorted(self.words.spans[0], ends), prepend=0) > 0
        starts = (ends - lengths)[has_word]
        return (
            np.searchsorted(self.words.bounds, starts, "right") - 1,
            starts,
            lengths[has_word],
        )

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines (those with at least one word)."""
        return np.bincount(self._lines[0], minlength=len(self))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line."""
        row_indices, starts, lengths = self._lines
        return np.bincount(
            row_indices[
                _find_duplicate_pairs(
                    self.words.hash_spans(starts, lengths), row_indices
                )[1]
            ],
            minlength=len(self),
        )

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a trigram that repeats within the text, including its first occurrence."""
        hashes, ngram_starts = self.words.windows(REPEAT_WINDOW)
        repeated_starts = ngram_starts[
            np.concatenate(
                _find_duplicate_pairs(hashes, owners_of(self.n_words)[ngram_starts])
            )
        ]
        covered = np.zeros(self.words.word_bounds[-1], bool)
        for offset in range(REPEAT_WINDOW):
            covered[repeated_starts + offset] = True
        return np.diff(np.searchsorted(np.flatnonzero(covered), self.words.word_bounds))
