"""Count greedy WordPiece tokens in linear time (Song et al., 2021) without materializing the tokens.

Greedy longest-match tokenisation normally requires lookahead and backtracking. Here the vocabulary is a trie in which
each state stores the precomputed result of backtracking: the number of tokens popped, and a failure link to the state
for the remaining characters. As a result, each character is read only once.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlemill.llm.arrays import segment_sums
from candlemill.llm.tables import document_text
from candlemill.llm.tasks import ColumnBatch, with_computed_columns
from candlemill.llm.texts import StringMemoizer, TextBuffer
from candlemill.llm.vocabularies import CONTINUATION_PREFIX

# Trie roots for word-initial and continuation pieces, and the sentinel for a missing failure link.
_WORD_START, _WORD_REST, _NOWHERE = 0, 1, -1

# For each state: its transitions by character, its failure link, and the number of tokens popped when following it.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def count_tokens(docs: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` counts for ``text`` using a WordPiece vocabulary.

    Words are split on ASCII whitespace and have no length limit; null text has no words. A word that cannot be
    tokenised counts as one unknown token. Continuation pieces start with ``##``, which has no special meaning in text.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def compute_counts(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        count_pieces_cached = StringMemoizer(
            lambda words: pa.array(
                count_word_pieces(automaton.value, words.to_pylist()), pa.int32()
            )
        )
        for chunk in chunks:
            texts = TextBuffer(chunk["text"])
            starts, stops, offsets = texts.words()
            piece_counts = count_pieces_cached(texts.strings(starts, stops)).to_numpy()
            yield {
                "n_words": np.diff(offsets),
                "n_tokens": segment_sums(np.maximum(piece_counts, 1), offsets),
                "n_unknown": segment_sums(piece_counts == 0, offsets),
            }

    return with_computed_columns(
        docs,
        {"text": document_text()},
        compute_counts,
        "n_words long, n_tokens long, n_unknown long",
    )


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """Build the vocabulary trie, then compute its failure links and pop counts in breadth-first order."""
    transitions, terminal_states = [{}, {}], set()
    for piece in vocabulary:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        state = _WORD_REST if is_continuation else _WORD_START
        for character in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            if character not in transitions[state]:
                transitions[state][character] = len(transitions)
                transitions.append({})
            state = transitions[state][character]
        terminal_states.add(state)

    failure_links = [_NOWHERE] * len(transitions)
    pop_counts = [0] * len(transitions)
    queue = deque([_WORD_START, _WORD_REST])
    while queue:
        parent = queue.popleft()
        for character, state in transitions[parent].items():
            queue.append(state)
            if state in terminal_states:
                failure_links[state], pop_counts[state] = _WORD_REST, 1
                continue
            link = failure_links[parent]
            num_popped = pop_counts[parent]
            while link != _NOWHERE and character not in transitions[link]:
                link, num_popped = failure_links[link], num_popped + pop_counts[link]
            if link != _NOWHERE:
                failure_links[state], pop_counts[state] = (
                    transitions[link][character],
                    num_popped,
                )
    return transitions, failure_links, pop_counts


def count_word_pieces(automaton: Automaton, words: Iterable[str]) -> list[int]:
    """Return the number of pieces in each word, or 0 for a word that cannot be tokenised."""
    transitions, failure_links, pop_counts = automaton

    def count_pieces(word: str) -> int:
        state, num_pieces = _WORD_START, 0
        for character in word:
            while (next_state := transitions[state].get(character)) is None:
                state, num_pieces = failure_links[state], num_pieces + pop_counts[state]
                if state == _NOWHERE:
                    return 0
            state = next_state
        while state != _WORD_REST:
            state, num_pieces = failure_links[state], num_pieces + pop_counts[state]
            if state == _NOWHERE:
                return 0
        return num_pieces

    return list(map(count_pieces, words))
