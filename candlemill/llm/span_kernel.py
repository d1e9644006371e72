"""Higher-order gap-weighted subsequence kernels between whole sentences and landmark spans.

A sentence is represented as its words with a space on either side of each. Its feature for a string is that string's
decay raised to the minimum number of characters skipped to match it. Spaces are skipped like letters, so subsequences
cross word boundaries. The order-p kernel uses spans of p characters as landmarks. Each is its own only subsequence of
that length, so their Gram matrix is the identity and the Nystroem coordinates equal these features.
"""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import lengths_to_offsets, run_start_mask
from candlemill.llm.sentences import Sentences
from candlemill.llm.texts import TextBuffer, to_binary_array, to_code_points

# The maximum number of characters skipped between two letters. No skips are allowed next to a space in the span.
MAX_SKIP = 2
SPAN_LENGTHS = range(3, 65)

# The weight of a match with as many gaps as the near matches that occur by chance in non-toxic sentences.
_CHANCE_WEIGHT = 1 / 3

_SYMBOLS = 256
_OTHER, _SPACE, _FIRST_LETTER = range(3)
_CHARACTERS_AT_ONCE = 1 << 18
# Search states are deduplicated from this trie depth onward, where few remain.
_MERGING_DEPTH = 4


class SpanOccurrences(NamedTuple):
    """The minimum ``gaps`` for each matching (``sentence``, ``span``) pair, sorted by sentence and span."""

    sentence: np.ndarray
    span: np.ndarray
    gaps: np.ndarray

    def weights(self, decays: Sequence[float]) -> np.ndarray:
        """Return the kernel value of each (sentence, span) pair."""
        return np.array(decays, float)[self.span] ** self.gaps


class SpanTrie:
    """A trie of distinct spans of at least two characters, with matching vectorized over all start positions."""

    def __init__(self, spans: Sequence[str]):
        # Symbols are one byte, so some letters collide in alphabets with hundreds of letters.
        self._letters = np.array(sorted({0, *map(ord, "".join(spans))}))
        edges, terminals = {}, []
        for span in spans:
            node = 0
            for symbol in self._symbols(np.array([*map(ord, span)])).tolist():
                node = edges.setdefault(node + symbol, (len(edges) + 1) * _SYMBOLS)
            terminals.append(node // _SYMBOLS)
        # A node is its row offset in the transition tables. No edge leads to the root, so 0 means no transition.
        self._steps = np.zeros((len(edges) + 1) * _SYMBOLS, np.int32)
        self._spans = np.full(len(edges) + 1, -1)
        self._steps[list(edges)], self._spans[terminals] = list(
            edges.values()
        ), np.arange(len(spans))
        skip_transitions = self._steps.reshape(-1, _SYMBOLS).copy()
        skip_transitions[skip_transitions[:, _SPACE] // _SYMBOLS] = skip_transitions[
            :, _SPACE
        ] = 0
        self._leaps = skip_transitions.ravel()

    def occurrences(self, sentences: Sentences) -> SpanOccurrences:
        """Find the spans in each sentence. A match crossing a split in a long sentence belongs to the later part."""
        encoded, sentence_ids = self._spelt(sentences)
        block_starts = range(0, len(encoded.data), _CHARACTERS_AT_ONCE)
        matches = (
            batch for start in block_starts for batch in self._walk(encoded.data, start)
        )
        positions, span_ids, gaps = np.hstack([np.empty((3, 0), int), *matches])
        return SpanOccurrences(
            *_deduplicate_by_min_gaps(
                sentence_ids[encoded.text_at(positions)], span_ids, gaps
            )
        )

    def _symbols(self, codes: np.ndarray) -> np.ndarray:
        ranks = np.searchsorted(self._letters, codes, "right") - 1
        symbols = np.where(
            self._letters[ranks] == codes,
            _FIRST_LETTER + ranks % (_SYMBOLS - _FIRST_LETTER),
            _OTHER,
        )
        return np.where(codes == ord(" "), _SPACE, symbols).astype(np.uint8)

    def _spelt(self, sentences: Sentences) -> tuple[TextBuffer, np.ndarray]:
        """Return each word's space-terminated symbols and sentence id, with separators around the sentences."""
        codes, lengths = to_code_points(sentences.vocabulary)
        symbols = np.append(self._symbols(codes), np.uint8([_OTHER] * MAX_SKIP))
        lengths = np.append(lengths, MAX_SKIP)
        vocab = to_binary_array(
            lengths_to_offsets(lengths + 1),
            np.insert(symbols, np.cumsum(lengths), _SPACE),
        )
        word_ids, sentence_ids, is_start = sentences.sequence
        bounds = np.append(np.flatnonzero(is_start), len(word_ids))
        return TextBuffer(
            vocab.take(np.insert(word_ids, bounds, len(vocab) - 1))
        ), np.insert(sentence_ids, bounds, -1)

    def _walk(self, symbols: np.ndarray, low: int) -> Iterator[np.ndarray]:
        """Yield the end positions, span ids and gap counts of matches that start in the block at offset ``low``."""
        nodes = self._steps.take(symbols[low : low + _CHARACTERS_AT_ONCE])
        positions = np.flatnonzero(nodes > 0)
        positions, nodes, gaps = (
            positions + low,
            nodes[positions],
            np.zeros(len(positions), np.int16),
        )
        for depth in count(2):
            next_states = []
            for skipped, transitions in enumerate(
                [self._steps, *[self._leaps] * MAX_SKIP]
            ):
                positions += 1
                children = transitions.take(
                    nodes + symbols.take(positions, mode="clip")
                )
                active = np.flatnonzero(children > 0)
                next_states.append(
                    (positions[active], children[active], gaps[active] + skipped)
                )
            positions, nodes, gaps = map(np.concatenate, zip(*next_states))
            if not len(positions):
                return
            if depth >= _MERGING_DEPTH:
                positions, nodes, gaps = _deduplicate_by_min_gaps(
                    positions, nodes, gaps
                )
            span_ids = self._spans.take(nodes // _SYMBOLS)
            matched = np.flatnonzero(span_ids >= 0)
            yield np.stack([positions[matched], span_ids[matched], gaps[matched]])


def select_landmark_spans(
    phrases: Sequence[str], sentences: Sentences, is_non_toxic: np.ndarray
) -> dict[str, float]:
    """Map the whole-word and space-free forms of each phrase to a decay calibrated on non-toxic sentences.

    A rare accidental match may not appear in a sample, but a match without the first or last letter is far more
    likely. The decay is therefore set by the minimum gaps with which any of these variants matches a non-toxic
    sentence. Spans for which that minimum is zero are dropped.
    """
    candidates = (phrase for phrase in phrases if len(phrase) in SPAN_LENGTHS)
    forms = (
        form
        for phrase in candidates
        for form in ((" ", phrase), ("", phrase.replace(" ", "")))
    )
    variants_by_span = {
        padding
        + text
        + padding: [
            padding + part.strip() + padding for part in (text, text[1:], text[:-1])
        ]
        for padding, text in forms
        if len(text) in SPAN_LENGTHS
    }
    patterns = sorted(
        {variant for variants in variants_by_span.values() for variant in variants}
    )
    sentence_ids, span_ids, gaps = SpanTrie(patterns).occurrences(sentences)
    min_gaps = np.array([MAX_SKIP * len(variant.strip()) for variant in patterns], int)
    np.minimum.at(
        min_gaps, span_ids[is_non_toxic[sentence_ids]], gaps[is_non_toxic[sentence_ids]]
    )
    min_gaps_by_variant = dict(zip(patterns, min_gaps.tolist()))
    gap_limits = {
        span: min(map(min_gaps_by_variant.get, variants))
        for span, variants in variants_by_span.items()
    }
    return {
        span: _CHANCE_WEIGHT ** (1 / limit)
        for span, limit in gap_limits.items()
        if limit
    }


def _deduplicate_by_min_gaps(
    first: np.ndarray, second: np.ndarray, gaps: np.ndarray
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((gaps, second, first))
    best = order[run_start_mask(first[order], second[order])]
    return first[best], second[best], gaps[best]
