"""Caching wrappers for pretrained tokenizers that encode each distinct word once instead of once per occurrence.

A *segment* starts at a space or line feed that follows a visible character, or at a comma or full stop that follows a
Latin-1 letter. These tokenizers never produce a token that crosses such a boundary, so a text's token ids are the
concatenated ids of its segments, and most segments are cache hits.

Tables store token ids as binary, four little-endian bytes per id, which is the format that a trainer memory-maps.
"""

import json
import re
from array import array
from collections.abc import Iterable
from functools import cached_property
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from candlemill.llm.texts import TextBuffer, to_binary_array

ID_BYTES = 4

# When a worker's segment cache exceeds this size, the newer half is evicted; the older half has the frequent segments.
MAX_CACHE_BYTES = 160 << 20
_CACHE_ENTRY_OVERHEAD_BYTES = 130

# Non-ASCII Unicode whitespace, plus SentencePiece's space marker.
_MULTIBYTE_SPACES = "\x85\xa0\u1680\u180e\u2028\u2029\u202f\u205f\u3000▁" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES
]

# ASCII and Latin-1 letters, which Unicode normalisation never combines with each other.
_LATIN1_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(128), *range(192, 256)]))
)
_LATIN1_LETTER_SUFFIXES = [
    int.from_bytes(letter.encode()) for letter in _LATIN1_LETTERS
]
_LATIN1_WORD_PATTERN = re.compile(f"[ \n][{_LATIN1_LETTERS}]+")

# Serialized `normalizer_spec { add_dummy_prefix: false }`. Appended to a model, since later protobuf fields override.
_NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"

_PROBE_TEXT = " One ÉTÉ e.g. in iPhone.com\nOf thé, the  words,\n\nand it's 12 345 .\r\n\tx   y \n"


class Tokens(NamedTuple):
    """Concatenated token ids of several texts. ``offsets`` holds each text's start, followed by the total count."""

    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, id_bytes: int = ID_BYTES) -> "Tokens":
        """Deserialize token ids from a binary column, treating nulls as empty."""
        buffer = TextBuffer(column)
        return cls(buffer.data.view(f"<u{id_bytes}"), buffer.offsets // id_bytes)

    def column(self, id_bytes: int = ID_BYTES) -> pa.Array:
        """Serialize the token ids to a binary column with one value per text."""
        return to_binary_array(
            self.offsets * id_bytes, self.ids.astype(f"<u{id_bytes}", copy=False)
        )


class Segments(NamedTuple):
    """Dictionary-encoded text segments. ``codes`` index into ``distinct``, and ``offsets`` mark each text's start."""

    distinct: list[str]
    codes: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Segments":
        """Split texts into dictionary-encoded segments. A null text has no segments."""
        buffer = TextBuffer(texts)
        segment_offsets = _find_segment_offsets(buffer)
        encoded = (
            to_binary_array(segment_offsets, buffer.data)
            .view(pa.large_string())
            .dictionary_encode()
        )
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct, encoded.indices, np.searchsorted(segment_offsets, buffer.offsets)
        )


class Encoder:
    """A tokenizer whose file is read on the driver. Raises ``ValueError`` if a probe finds tokens spanning segments."""

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0
        if self.encode(
            Segments.of(pa.array([_PROBE_TEXT]))
        ).ids.tolist() != self._ids_of_text(_PROBE_TEXT):
            raise ValueError(
                f"the tokenizer {path} does not encode each word on its own"
            )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    def encode(self, segments: Segments) -> Tokens:
        """Encode segmented texts without adding special tokens or a prefix space."""
        ids, offsets = Tokens.of(
            pa.array(self._recall(segments.distinct), pa.large_binary()).take(
                segments.codes
            )
        )
        return Tokens(ids, offsets[segments.offsets])

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id."""
        raise NotImplementedError

    def _ids_of_text(self, text: str) -> list[int]:
        raise NotImplementedError

    def _ids_of_segments(self, segments: list[str]) -> Iterable[list[int]]:
        raise NotImplementedError

    def _recall(self, segments: list[str]) -> list[bytes]:
        """Return the serialized token ids of distinct segments, tokenizing only cache misses."""
        while self._known_bytes > MAX_CACHE_BYTES:
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_bytes = _estimate_cache_bytes(self._known)
        cached_ids = list(map(self._known.get, segments))
        misses = [segment for segment, ids in zip(segments, cached_ids) if ids is None]
        new_entries = {
            segment: array("I", ids).tobytes()
            for segment, ids in zip(misses, self._ids_of_segments(misses))
        }
        self._known |= new_entries
        self._known_bytes += _estimate_cache_bytes(new_entries)
        return [
            new_entries[segment] if ids is None else ids
            for segment, ids in zip(segments, cached_ids)
        ]


class ByteLevelEncoder(Encoder):
    """A byte-level tokenizer in the JSON format of the ``tokenizers`` library.

    With ``plain_specials``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(self, path: str | Path, plain_specials: bool = False):
        self._plain_specials = plain_specials
        super().__init__(path)

    def token_bytes(self) -> list[bytes]:
        """Decode the vocabulary: printable Latin-1 maps to itself, and U+0100 onwards to the other bytes in order."""
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != 32
        ]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        config = json.loads(self._model)
        vocab_items = config["model"]["vocab"].items()
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab_items
        }
        tokens |= {
            added["id"]: added["content"].encode() for added in config["added_tokens"]
        }
        return [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._model)
        tokenizer.encode_special_tokens = self._plain_specials
        return tokenizer

    @cached_property
    def _plain_spellings(self) -> dict[int, str]:
        """Translation table from Latin-1 letters and the leading space to their normalised, pre-tokenized forms."""

        def preprocess(text: str) -> str:
            normalizer = self._tokenizer.normalizer
            pre_tokenizer = self._tokenizer.pre_tokenizer
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                text
                if pre_tokenizer is None
                else "".join(word for word, _ in pre_tokenizer.pre_tokenize_str(text))
            )

        return {ord(letter): preprocess(letter) for letter in _LATIN1_LETTERS} | {
            32: preprocess(" a").removesuffix("a")
        }

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_segments(self, segments: list[str]) -> Iterable[list[int]]:
        """Tokenize segments. Preprocessing dominates the library's runtime, so Latin-1 words go straight to the model."""
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._plain_spellings
        newline_ids = self._ids_of_text("\n")
        for segment in segments:
            if not _LATIN1_WORD_PATTERN.fullmatch(segment):
                yield self._ids_of_text(segment)
            elif segment[0] == " ":
                yield [
                    token.id for token in tokenize(segment.translate(translation_table))
                ]
            else:
                yield newline_ids + [
                    token.id
                    for token in tokenize(segment[1:].translate(translation_table))
                ]


class SentencePieceEncoder(Encoder):
    """A SentencePiece model with the dummy prefix disabled. The caller is responsible for any leading space."""

    def token_bytes(self) -> list[bytes]:
        """Return each piece as UTF-8 with U+2581 replaced by a space. Byte pieces like ``<0x0A>`` become one byte."""
        model = self._tokenizer
        pieces = enumerate(
            model.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(len(model))
        )
        return [
            bytes.fromhex(piece[3:5]) if model.is_byte(token_id) else piece.encode()
            for token_id, piece in pieces
        ]

    @cached_property
    def _tokenizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model + _NO_DUMMY_PREFIX_PROTO)

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text)

    def _ids_of_segments(self, segments: list[str]) -> Iterable[list[int]]:
        return self._tokenizer.encode(segments, num_threads=1) if segments else []


def _estimate_cache_bytes(cache: dict[str, bytes]) -> int:
    return (
        _CACHE_ENTRY_OVERHEAD_BYTES * len(cache)
        + sum(map(len, cache))
        + sum(map(len, cache.values()))
    )


def _find_segment_offsets(texts: TextBuffer) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    data = texts.data
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    space_positions = (
        np.flatnonzero(((data[1:] == 32) | (data[1:] == 10)) & (data[:-1] > 32)) + 1
    )
    spaces_after_multibyte = space_positions[data[space_positions - 1] > 127]
    is_boundary[space_positions] = True
    is_boundary[
        spaces_after_multibyte[
            np.isin(
                _preceding_char_suffixes(data, spaces_after_multibyte),
                _MULTIBYTE_SPACE_SUFFIXES,
            )
        ]
    ] = False
    punct_positions = (
        np.flatnonzero((data[2:] == ord(",")) | (data[2:] == ord("."))) + 2
    )
    is_boundary[
        punct_positions[
            np.isin(
                _preceding_char_suffixes(data, punct_positions), _LATIN1_LETTER_SUFFIXES
            )
        ]
    ] = True
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _preceding_char_suffixes(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the character before each position as an integer: its byte if ASCII, otherwise its last two bytes."""
    last_byte = data[positions - 1]
    return np.where(
        last_byte > 127,
        data[positions - 2].astype(np.int64) << 8 | last_byte,
        last_byte,
    )
