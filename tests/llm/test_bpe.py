"""Test that byte-level BPE matches tiktoken and round-trips losslessly."""

import sys
import unicodedata
from contextlib import closing
from random import Random

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.llm.bpe import (
    MAX_QUERY_WORD_BYTES,
    BpeCodec,
    build_codec_tables,
    decode_tokens,
    encode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    as_if_large,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain import bpe_library, bpe_ranks
from tests.support import assert_rows


@pytest.fixture(scope="module")
def codec():
    with closing(BpeCodec(*build_codec_tables(bpe_ranks()))) as bpe_codec:
        yield bpe_codec


def assert_matches_reference_tokenizer(codec: BpeCodec, texts: list[str]) -> None:
    token_ids = codec.encode(pa.array(texts, pa.string()))
    assert [
        text
        for text, ids in zip(texts, token_ids.to_pylist())
        if ids != bpe_library().encode_ordinary(text)
    ] == []
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("   \n\t\r\x1c\x85   　'sdlt1٣.é—あ😀", max_size=40), max_size=20)
)
def test_encodes_mixed_whitespace_letters_and_digits(codec, texts):
    assert_matches_reference_tokenizer(codec, texts)


def test_encodes_characters_across_unicode_range(codec):
    chars = [
        chr(code_point)
        for code_point in (*range(0x3100), *range(0x3100, sys.maxunicode, 41))
    ]
    assigned_chars = [
        char for char in chars if unicodedata.category(char) not in ("Cs", "Cn")
    ]
    assert_matches_reference_tokenizer(
        codec, [f"a{char}'s {char}1  {char}" for char in assigned_chars]
    )


def test_encodes_letters_and_digits_from_recent_unicode_versions(codec):
    alphanumeric_chars = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    recent_chars = [
        char for char in alphanumeric_chars if unicodedata.category(char) == "Cn"
    ]
    assert_matches_reference_tokenizer(
        codec, [f"a{char}'s 1{char}'t {char}a" for char in recent_chars]
    )


def test_encodes_words_at_and_above_query_byte_limit(codec):
    letters = "".join(Random(1).choices("etaoinsh", k=20_000))
    lengths = (MAX_QUERY_WORD_BYTES, MAX_QUERY_WORD_BYTES + 1, 20_000)
    assert_matches_reference_tokenizer(
        codec, [word[:length] for word in (letters, " " * 20_000) for length in lengths]
    )


def test_merges_leftmost_pair_first_on_rank_tie():
    ranks = {bytes([byte]): byte for byte in range(256)} | {
        b"aa": 256,
        b"ab": 257,
        b"aab": 258,
        b"xyz": 259,
    }
    with closing(BpeCodec(*build_codec_tables(ranks))) as codec:
        actual = codec.encode(
            pa.array(["aaa", "aaab", "aaaab", "xyz", "xyzz"])
        ).to_pylist()
    assert actual == [[256, 97], [256, 257], [256, 258], [259], [120, 121, 122, 122]]


def test_decodes_all_tokens_without_interpreting_escape_sequences(codec):
    ranks = bpe_ranks()
    sequences = [
        *([rank] for rank in ranks.values()),
        [ranks[bytes([byte])] for byte in b"\\x41\xff'"],
    ]
    assert codec.decode(pa.array(sequences, pa.list_(pa.int32()))).to_pylist() == [
        *ranks,
        b"\\x41\xff'",
    ]


def test_documents_match_reference_and_round_trip(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *["a repeated row"] * 3,
        *(generate_text(Random(seed), 50) for seed in range(200)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    )
    with as_if_large(spark):
        actual = decode_tokens(
            encode_texts(docs_df, bpe_ranks()), bpe_ranks()
        ).collect()
    expected = [
        (text, tuple(bpe_library().encode_ordinary(text or "")), (text or "").encode())
        for text in texts
    ]
    assert_rows(
        [(row.text, tuple(row.token_ids), bytes(row.decoded)) for row in actual],
        expected,
    )


@pytest.mark.parametrize("token", [None, -1, 10**6])
def test_decode_rejects_unknown_token_ids(codec, token):
    assert codec.decode(pa.array([None, []], pa.list_(pa.int32()))).to_pylist() == [
        b"",
        b"",
    ]
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, token]], pa.list_(pa.int32())))


def test_rejects_vocabulary_missing_single_byte_tokens():
    with pytest.raises(ValueError, match="256 single bytes"):
        build_codec_tables({b"a": 0})
