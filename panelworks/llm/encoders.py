"""Load tokenizer files and encode texts in cached segments, producing the same tokens as encoding each text whole.

Subword tokenizers never merge a word with the space that follows it, so a text can be split before such a space.
Splitting at all of them breaks a corpus into short segments, most of which are repeats, so only cache misses reach the
tokenizer.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers

from panelworks.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    list_sums,
    concat_ranges,
    to_binary,
)
from panelworks.llm.batches import ROW_BYTES, balanced_slices

# Unicode whitespace and the SentencePiece space marker. A space that follows one of these may be in the same token.
_WHITE_SPACE = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
BLANKS = "".join(map(chr, _WHITE_SPACE)) + "▁"
# The regex that a byte-level pre-tokenizer uses to split its input.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Splitting is enabled only if the tokenizer produces the same ids for these texts with and without it.
PROBE_TEXTS = (
    "It's one of the two,  three\n\n 4 5 . six ",
    " é \t中 文   x ▁ y \r\n",
    "a b",
)

ENCODER_BATCH_BYTES = 4 << 20
# Limit the input per tokenizer call: the returned Python lists use about 40 times as much memory as the text.
CALL_BYTES = 1 << 20
REMEMBERED_BYTES = 16 << 20
# tiktoken's regex engine overflows its stack on very long runs of whitespace.
LONGEST_FAST_SEGMENT = 4096

BatchEncode = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer that is serialized with each task, so executors do not need the tokenizer file.

    ``start`` loads the tokenizer. ``adds_space`` means it prepends a space to every text, which replaces the space
    removed at a split point.
    """

    start: Callable[[], BatchEncode]
    cuts_at_spaces: bool
    adds_space: bool = False


def find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte positions of spaces that neither follow a character in ``BLANKS`` nor start or end a text."""
    is_space = np.append(data == ord(" "), False)
    is_space[offsets] = is_space[offsets - 1] = False
    spaces = np.flatnonzero(is_space)
    blanks = [blank.encode() for blank in BLANKS]
    maybe_after_blank = np.flatnonzero(
        np.isin(np.arange(256), [blank[-1] for blank in blanks])[data[spaces - 1]]
    )
    preceding = data.take(
        spaces[maybe_after_blank, None] + np.arange(-3, 0), mode="clip"
    )
    after_blank = np.logical_or.reduce(
        [(preceding[:, -len(blank) :] == list(blank)).all(axis=1) for blank in blanks]
    )
    return np.delete(spaces, maybe_after_blank[after_blank])


class Encoder:
    """Encodes one task's batches of UTF-8 texts, with a segment cache that is cleared above ``REMEMBERED_BYTES``."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._encode = vocabulary.start()
        self._forget()

    def _forget(self) -> None:
        self._known = pa.array([], pa.large_binary())
        self._ids, self._sizes = np.zeros(0, "<u4"), np.zeros(0, np.int64)

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts and return all segments, along with each text's offsets into them."""
        data, offsets = from_binary(texts)
        splits = (
            find_safe_split_points(data, offsets)
            if self._vocabulary.cuts_at_spaces
            else offsets[:0]
        )
        splits_before = np.searchsorted(splits, offsets)
        if self._vocabulary.adds_space:
            data = np.delete(data, splits)
            splits = splits - np.arange(len(splits))
            offsets = offsets - splits_before
        return to_binary(
            data, np.insert(splits, splits_before, offsets)
        ), splits_before + np.arange(len(offsets))

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached segments, then return each segment's cache index and each text's segment offsets."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        segments, offsets = self._cut(texts)
        n_cached = len(self._known)
        # Dictionary encoding orders values by first appearance, so cached segments keep their indices.
        dict_array = pa.concat_arrays([self._known, segments]).dictionary_encode()
        uncached = dict_array.dictionary[n_cached:]
        ids = [self._ids]
        sizes = [self._sizes]
        for batch in balanced_slices(
            np.diff(from_binary(uncached)[1]) + ROW_BYTES, CALL_BYTES
        ):
            encoded = self._encode(
                [
                    segment.decode(errors="replace")
                    for segment in uncached[batch].to_numpy(False)
                ]
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), "<u4"))
            sizes.append(np.fromiter(map(len, encoded), np.int64))
        self._known, self._ids, self._sizes = (
            dict_array.dictionary,
            np.concatenate(ids),
            np.concatenate(sizes),
        )
        return dict_array.indices.to_numpy()[n_cached:], offsets

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        indices, offsets = self._look_up(texts)
        return list_sums(self._sizes[indices], offsets)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        indices, offsets = self._look_up(texts)
        sizes = self._sizes[indices]
        return self._ids[
            concat_ranges(offsets_from_sizes(self._sizes)[indices], sizes)
        ], list_sums(sizes, offsets)


def _load_sentencepiece(model: bytes) -> Vocabulary:
    def load_encoder() -> BatchEncode:
        task_processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: task_processor.encode(texts, num_threads=1)

    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
    merges_words = any("▁" in piece.lstrip("▁") for piece in pieces)
    return Vocabulary(
        load_encoder,
        not merges_words,
        adds_space=processor.normalize("a").startswith("▁"),
    )


def _byte_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to merge ranks, or return None unless this is a plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and spec["normalizer"] is None
        and [
            pre_tokenizer.get(name)
            for name in ("type", "use_regex", "add_prefix_space")
        ]
        == ["ByteLevel", True, False]
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
    if not is_plain_bpe or [model["vocab"][a + b] for a, b in model["merges"]] != list(
        range(256, 256 + len(model["merges"]))
    ):
        return None
    # The vocabulary stores printable bytes as themselves and maps the rest, in order, to code points starting at 256.
    alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), start=256)
    )
    token_ranks = {
        token: rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(model["merges"])
    }
    if not alphabet <= token_ranks.keys():
        return None
    return {
        token.translate(to_byte).encode("latin-1"): rank
        for token, rank in token_ranks.items()
    }


def _load_hf_tokenizer(source: str) -> Vocabulary:
    tokenizer = tokenizers.Tokenizer.from_str(source)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    source = tokenizer.to_str()
    spec = json.loads(source)
    ranks = _byte_ranks(spec)
    added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

    def load_hf_encoder() -> BatchEncode:
        task_tokenizer = tokenizers.Tokenizer.from_str(source)
        return lambda texts: [
            encoded.ids
            for encoded in task_tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def load_tiktoken_encoder() -> BatchEncode:
        """Load the same merges into tiktoken, which is about 5x faster. Long segments fall back to ``tokenizers``."""
        encoding = tiktoken.Encoding(
            "bytes",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        get_fallback_encoder = cache(load_hf_encoder)

        def encode_one(text: str) -> list[int]:
            if len(text) > LONGEST_FAST_SEGMENT:
                return get_fallback_encoder()([text])[0]
            return encoding.encode(text, allowed_special="all")

        def encode_batch(texts: list[str]) -> list[list[int]]:
            joined = "".join(texts)
            if (
                any(token in joined for token in added_tokens)
                or max(map(len, texts)) > LONGEST_FAST_SEGMENT
            ):
                return list(map(encode_one, texts))
            return list(map(encoding.encode_ordinary, texts))

        return encode_batch

    splits_words = (
        tokenizer.pre_tokenizer is not None
        and len(tokenizer.pre_tokenizer.pre_tokenize_str("a b")) > 1
    )
    consumes_spaces = any(
        " " in token["content"] or token["rstrip"] for token in spec["added_tokens"]
    )
    return Vocabulary(
        load_tiktoken_encoder if ranks else load_hf_encoder,
        splits_words and not consumes_spaces,
    )


def load_vocabulary(path: str) -> Vocabulary:
    """Load a SentencePiece ``.model`` or ``tokenizers`` ``.json`` file, resolving relative paths in ``TOKENIZER_DIR``.

    No BOS, EOS or padding tokens are added, and nothing is truncated. Special token strings within a text follow the
    tokenizer library's default behaviour. Splitting is disabled for tokenizers that can merge across words.
    """
    file = Path(os.environ.get("TOKENIZER_DIR", ""), path)
    if file.suffix == ".model":
        vocabulary = _load_sentencepiece(file.read_bytes())
    elif file.suffix == ".json":
        vocabulary = _load_hf_tokenizer(file.read_text(encoding="utf-8"))
    else:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    expected_ids = list(chain.from_iterable(vocabulary.start()(list(PROBE_TEXTS))))
    segmented_ids = Encoder(vocabulary).ids(pa.array(PROBE_TEXTS))[0].tolist()
    return (
        vocabulary
        if segmented_ids == expected_ids
        else replace(vocabulary, cuts_at_spaces=False)
    )
