"""Vectorized tokenization and hashing for a batch of texts, without a Python object per word.

Words are delimited by ASCII whitespace (the space and control characters 9 to 13). Words, lines and n-grams are
compared by 64-bit hashes.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelworks.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    list_sums,
    mix64,
    concat_ranges,
)

# Entry n keeps the first n bytes of a little-endian 64-bit integer.
PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between the ASCII characters ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


class Words:
    """Newline-terminated texts concatenated in ``data``, with their byte offsets in ``bounds``.

    ``lower_case`` only affects A to Z. If ``punctuation`` is false, ASCII punctuation is treated as whitespace.
    """

    def __init__(
        self, texts: pa.Array, lower_case: bool = False, punctuation: bool = True
    ) -> None:
        empty, newline = pa.array([b"", b"\n"], pa.large_binary())
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, newline
        )
        self.data, self.bounds = from_binary(terminated)
        if lower_case:
            self.data = self.data + in_ascii_range(self.data, "A", "Z") * np.uint8(32)
        if not punctuation:
            in_word = (
                in_ascii_range(self.data | 32, "a", "z")
                | in_ascii_range(self.data, "0", "9")
                | (self.data > 127)
            )
            self.data = np.where(in_word, self.data, np.uint8(ord(" ")))

    def subset(self, keep: np.ndarray) -> Words:
        """Return a view of the texts selected by the ``keep`` mask, without copying or retokenizing them."""
        return _WordsSubset(self, np.flatnonzero(keep))

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """The start offset and length of each word, in bytes."""
        is_whitespace = (self.data == ord(" ")) | in_ascii_range(self.data, "\t", "\r")
        boundaries = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        starts = boundaries[::2].copy()
        return starts, boundaries[1::2] - starts

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.spans[0], self.bounds)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_spans(*self.spans)

    @cached_property
    def _eight_bytes_from(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data), "<u8", padded, strides=(1,))

    def leading_bytes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Pack up to the first eight bytes of each span into one integer."""
        return (
            self._eight_bytes_from[starts] & PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span in eight-byte chunks."""
        hashes = mix64(self.leading_bytes(starts, lengths))
        long_spans = np.flatnonzero(lengths > 8)
        num_extra_chunks = (lengths[long_spans] - 1) // 8
        span_idx = np.repeat(long_spans, num_extra_chunks)
        chunk_offsets = 8 * concat_ranges(1, num_extra_chunks)
        chunks = self.leading_bytes(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_spans] += list_sums(
            mix64(chunks ^ mix64(chunk_offsets)), offsets_from_sizes(num_extra_chunks)
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram of ``size`` words, never crossing a text boundary."""
        ngram_starts = concat_ranges(
            self.word_bounds[:-1], np.maximum(self.counts - size + 1, 0)
        )
        num_windows = max(len(self.hashes) - size + 1, 0)
        rolling_hashes = np.zeros(num_windows, np.uint64)
        for offset in range(size):
            rolling_hashes *= HASH_MULTIPLIER
            rolling_hashes += self.hashes[offset : offset + num_windows]
        return mix64(rolling_hashes[ngram_starts]), ngram_starts


class _WordsSubset(Words):
    """A view of the texts at ``indices`` in a batch. Excluded texts remain in ``data`` but contribute no words."""

    def __init__(self, parent: Words, indices: np.ndarray) -> None:
        self._whole, self._places = parent, indices
        self.data = parent.data
        self.bounds = np.append(parent.bounds[indices], len(parent.data))

    def subset(self, keep: np.ndarray) -> Words:
        return _WordsSubset(self._whole, self._places[keep])

    def count_bytes(self, mask: np.ndarray) -> np.ndarray:
        return self._whole.count_bytes(mask)[self._places]

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        text_mask = np.zeros(len(self._whole.counts), bool)
        text_mask[self._places] = True
        word_mask = np.repeat(text_mask, self._whole.counts)
        starts, lengths = self._whole.spans
        return starts[word_mask], lengths[word_mask]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        return offsets_from_sizes(self._whole.counts[self._places])
