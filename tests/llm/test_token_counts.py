import os
from functools import cache
from itertools import chain

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from panelworks.llm import encoders
from panelworks.llm.encoders import BLANKS, Encoder, Vocabulary, load_vocabulary
from panelworks.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

FILES = ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
FRAGMENTS = [
    *BLANKS,
    *[" "] * 12,
    "a",
    "the",
    "'s",
    "'",
    "7",
    "é",
    "à",
    "ё",
    "́",
    "中",
    "😀",
    "\x1c",
    "<|endoftext|>",
]


@cache
def whole_text_encoder(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def segment_encoder(name):
    vocabulary = load_vocabulary(name)
    assert vocabulary.cuts_at_spaces
    return Encoder(vocabulary)


def assert_whole_text_ids(name, texts):
    expected = [whole_text_encoder(name)(text) for text in texts]
    ids, lengths = segment_encoder(name).ids(pa.array(texts, pa.string()))
    assert lengths.tolist() == [len(token_ids) for token_ids in expected]
    assert ids.tolist() == list(chain.from_iterable(expected))


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_segmented_encoding_matches_whole_text_encoding(name, texts):
    assert_whole_text_ids(name, texts)


def test_fast_byte_level_encoder_matches_reference_across_unicode_scripts():
    code_points = [
        point for point in range(0, 0x32500, 11) if not 0xD800 <= point < 0xE000
    ]
    assert_whole_text_ids(
        "byte_bpe_50k.json", [f"{chr(point)}'s  {chr(point)}1" for point in code_points]
    )


@pytest.mark.parametrize("blank", [" ", "\n"])
def test_encodes_very_long_whitespace_runs(blank):
    assert_whole_text_ids(
        "byte_bpe_50k.json", [f"before{blank * 2_000_000}after <|endoftext|>", "short"]
    )


def test_segment_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "REMEMBERED_BYTES", 100)
    for seed in range(3):
        assert_whole_text_ids(FILES[0], [prose(seed), prose(0)])


def test_long_text_is_tokenized_in_bounded_batches(monkeypatch):
    batch_sizes = []

    def fake_encode(texts):
        batch_sizes.append(sum(map(len, texts)))
        return [[0]] * len(texts)

    monkeypatch.setattr(encoders, "CALL_BYTES", 10_000)
    text = " ".join(map(str, range(50_000)))
    assert Encoder(Vocabulary(lambda: fake_encode, cuts_at_spaces=True)).lengths(
        pa.array([text])
    ).tolist() == [50_000]
    assert max(batch_sizes) <= 10_000


def test_tokenizer_with_cross_word_merges_receives_unsegmented_text(tmp_path):
    tokenizer = Tokenizer(
        models.BPE({"x": 0, " ": 1, "x ": 2, "x x": 3}, [("x", " "), ("x ", "x")])
    )
    tokenizer.save(str(tmp_path / "joining.json"))
    assert Encoder(load_vocabulary(str(tmp_path / "joining.json"))).lengths(
        pa.array(["x x"])
    ).tolist() == [1]
    with pytest.raises(ValueError, match="neither"):
        load_vocabulary("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("name", FILES)
def test_count_tokens_handles_edge_cases_long_texts_and_duplicates(spark, name):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, prose(1, 30_000)]).selectExpr(
        "*", "'clash' AS n_tokens"
    )
    rows = count_tokens(docs_df.union(docs_df), name, batch_bytes=5_000).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) + 2
    assert [row.n_tokens for row in rows] == [
        len(whole_text_encoder(name)(row.text or "")) for row in rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), FILES[0]).collect() == []
