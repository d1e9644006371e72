"""Sentence splitting and word normalization for character-level classifiers."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from candlemill.llm.texts import TextBuffer

SENTENCE_TERMINATORS = b".!?"
# Sentences with more words than this are split into several.
MAX_SENTENCE_WORDS = 32
# A run of at least this many single letters is merged into one spelled-out word.
MIN_SPELLED_OUT_LETTERS = 3


class WordSequence(NamedTuple):
    """The ``word`` and ``sentence`` ids of all words that contain a letter or digit, in text order.

    ``opens`` marks the first word of each sentence, ignoring splits at ``MAX_SENTENCE_WORDS``.
    """

    word: np.ndarray
    sentence: np.ndarray
    opens: np.ndarray


class Sentences(NamedTuple):
    """Distinct (``sentence``, ``word``) id pairs, the ``vocabulary``, and each sentence's source ``text`` index."""

    sentence: np.ndarray
    word: np.ndarray
    vocabulary: pa.Array
    text: np.ndarray
    sequence: WordSequence


def split_sentences(column: pa.Array) -> Sentences:
    """Split texts into sentences at line breaks and after ``.``, ``!`` or ``?``.

    Words are lowercased and stripped of everything but letters, marks and digits, so ``F.o.o`` and ``f o o`` both
    normalize to ``foo``.
    """
    texts = TextBuffer(column)
    starts, stops, text_ids = _find_word_spans(texts)
    raw = texts.strings(starts, stops).dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw.dictionary), r"[^\pL\pM\pN]+", ""
    ).dictionary_encode()

    line_ids = np.searchsorted(np.flatnonzero(texts.data == ord("\n")), starts)
    is_start = run_start_mask(text_ids, line_ids)
    is_start[1:] |= np.isin(texts.data[stops[:-1] - 1], list(SENTENCE_TERMINATORS))
    word_ids = normalized.indices.take(raw.indices).to_numpy()
    unsplit_sentence_ids = np.cumsum(is_start)
    is_start = concat_ranges(0, run_lengths(is_start)) % MAX_SENTENCE_WORDS == 0
    sentence_ids = np.cumsum(is_start) - 1
    nonempty = np.flatnonzero(
        pc.binary_length(normalized.dictionary).to_numpy()[word_ids]
    )
    sequence = WordSequence(
        word_ids[nonempty],
        sentence_ids[nonempty],
        run_start_mask(unsplit_sentence_ids[nonempty]),
    )
    pairs = np.sort(sentence_ids << 32 | word_ids)
    pairs = pairs[run_start_mask(pairs)]
    return Sentences(
        pairs >> 32,
        pairs & 0xFFFFFFFF,
        normalized.dictionary,
        text_ids[is_start],
        sequence,
    )


def _find_word_spans(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's start offset, stop offset and text index, merging runs of single characters."""
    starts, stops, offsets = texts.words()
    text_ids = lengths_to_parent_indices(np.diff(offsets))
    first_bytes = texts.data[starts]
    first_char_length = (
        1 + (first_bytes >= 0xC0) + (first_bytes >= 0xE0) + (first_bytes >= 0xF0)
    )
    is_single = (
        stops
        - starts
        - np.isin(texts.data[stops - 1], list(SENTENCE_TERMINATORS + b","))
        == first_char_length
    )
    is_start = run_start_mask(text_ids, is_single)
    lengths = run_lengths(is_start)
    is_start |= ~is_single | np.repeat(lengths < MIN_SPELLED_OUT_LETTERS, lengths)
    return starts[is_start], stops[np.roll(is_start, -1)], text_ids[is_start]
