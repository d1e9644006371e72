"""Derive sentence-level labels from text-level labels using words and phrases associated with toxic texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    argmax_by_group,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    window_hashes,
)
from candlemill.llm.sentences import Sentences
from candlemill.llm.span_kernel import SPAN_LENGTHS

# Criteria for indicator words: the prefix lengths used as stems, the minimum odds ratio for toxic texts, and the
# margin, in nats, by which the score must exceed the highest score expected by chance across all words.
_STEM_LENGTHS = range(4, 9)
_MIN_ODDS_RATIO = 20
_EVIDENCE_MARGIN = 2.0

# Phrase lengths in words, and the minimum number of otherwise uncovered texts that a phrase must cover.
_PHRASE_LENGTHS = range(2, 7)
_MIN_PHRASE_TEXTS = 5


class ToxicIndicators(NamedTuple):
    """Indicator ``words`` as ids, ``phrases`` as text, and a mask of sentences containing any of them (``holds``)."""

    words: np.ndarray
    phrases: list[str]
    holds: np.ndarray


class _Phrase(NamedTuple):
    evidence: float
    width: int
    firsts: np.ndarray


def find_toxic_indicators(
    sentences: Sentences, is_toxic: np.ndarray
) -> ToxicIndicators:
    """Find the words and phrases that indicate toxicity. Both classes must include texts with words.

    A word is an indicator if it or one of its stems is significantly associated with toxic texts after correcting for
    multiple comparisons. Stems pool counts across variants of a word. Toxic texts with no indicator word are searched
    for phrases in the same way. In texts that no phrase covers, the top-scoring word needs only half the score.
    """
    text_word_pairs = np.sort(sentences.text[sentences.sentence] << 32 | sentences.word)
    text_ids, word_ids = np.divmod(
        text_word_pairs[run_start_mask(text_word_pairs)], 1 << 32
    )
    toxic_counts = np.bincount(word_ids, is_toxic[text_ids])
    total_counts = np.bincount(word_ids)
    scores = unstemmed_scores = _log_likelihood_ratio(toxic_counts, total_counts)
    for length in _STEM_LENGTHS:
        stem_ids = (
            pc.utf8_slice_codeunits(sentences.vocabulary, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        scores = np.maximum(
            scores,
            _log_likelihood_ratio(
                np.bincount(stem_ids, toxic_counts), np.bincount(stem_ids, total_counts)
            )[stem_ids],
        )

    chance_level = np.log(len(scores))
    is_indicator = (scores > chance_level + _EVIDENCE_MARGIN) & (unstemmed_scores > 0)
    phrases, has_indicator = _select_covering_phrases(
        sentences,
        is_toxic,
        is_toxic & (np.bincount(text_ids, is_indicator[word_ids], len(is_toxic)) == 0),
    )
    is_uncovered = (
        is_toxic & (np.bincount(sentences.text, has_indicator, len(is_toxic)) == 0)
    )[text_ids]
    top_word_ids = word_ids[is_uncovered][
        argmax_by_group(text_ids[is_uncovered], scores[word_ids[is_uncovered]])
    ]
    is_indicator[
        top_word_ids[scores[top_word_ids] >= min(chance_level / 2, scores.max())]
    ] = True
    indicator_ids = np.flatnonzero(is_indicator & (unstemmed_scores > 0))
    has_indicator[sentences.sentence[np.isin(sentences.word, indicator_ids)]] = True
    return ToxicIndicators(
        indicator_ids[
            np.lexsort((-scores[indicator_ids], -toxic_counts[indicator_ids]))
        ],
        phrases,
        has_indicator,
    )


def _select_covering_phrases(
    sentences: Sentences, is_toxic: np.ndarray, is_uncovered: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Greedily select phrases that cover the uncovered texts, by descending score and then length.

    Return the selected phrases and a mask of the sentences that contain one.
    """
    word_ids, sentence_ids, _ = sentences.sequence
    candidates = _find_toxic_phrases(sentences, is_toxic, is_uncovered | ~is_toxic)
    selected = []
    has_phrase = np.zeros(len(sentences.text), bool)
    is_uncovered = is_uncovered.copy()
    for _, width, starts in sorted(
        candidates, key=lambda phrase: (-phrase.evidence, -phrase.width)
    ):
        matched_sentence_ids = sentence_ids[starts + width - 1]
        matched_text_ids = np.unique(sentences.text[matched_sentence_ids])
        if is_uncovered[matched_text_ids].sum() >= _MIN_PHRASE_TEXTS:
            selected.append(
                " ".join(
                    sentences.vocabulary.take(word_ids[starts[0] :][:width]).to_pylist()
                )
            )
            has_phrase[matched_sentence_ids], is_uncovered[matched_text_ids] = (
                True,
                False,
            )
    return selected, has_phrase


def _find_toxic_phrases(
    sentences: Sentences, is_toxic: np.ndarray, is_included: np.ndarray
) -> Iterator[_Phrase]:
    """Yield within-sentence word n-grams significantly associated with toxicity among the included texts."""
    word_ids, sentence_ids, is_segment_start = sentences.sequence
    text_ids = sentences.text[sentence_ids]
    segment_ids = np.cumsum(is_segment_start)
    char_offsets = lengths_to_offsets(
        pc.utf8_length(sentences.vocabulary).to_numpy()[word_ids] + 1
    )
    for width in _PHRASE_LENGTHS:
        fits_span = char_offsets[width:] - char_offsets[:-width] <= SPAN_LENGTHS.stop
        starts = np.flatnonzero(
            fits_span
            & (segment_ids[: 1 - width] == segment_ids[width - 1 :])
            & is_included[text_ids[width - 1 :]]
        )
        hashes = window_hashes(mix64(word_ids), width)
        starts = starts[np.argsort(hashes[starts], kind="stable")]
        is_new_phrase = run_start_mask(hashes[starts])
        is_first_in_text = run_start_mask(hashes[starts], text_ids[starts])
        phrase_ids = np.cumsum(is_new_phrase)[is_first_in_text] - 1
        phrase_offsets = np.append(np.flatnonzero(is_new_phrase), len(starts))
        toxic_counts = np.bincount(
            phrase_ids, is_toxic[text_ids[starts[is_first_in_text]]]
        )
        total_counts = np.bincount(phrase_ids)
        if 0 < toxic_counts.sum() < total_counts.sum():
            scores = _log_likelihood_ratio(toxic_counts, total_counts)
            for phrase_id in np.flatnonzero(
                scores > np.log(len(scores) * len(_PHRASE_LENGTHS)) + _EVIDENCE_MARGIN
            ):
                yield _Phrase(
                    scores[phrase_id],
                    width,
                    starts[phrase_offsets[phrase_id] : phrase_offsets[phrase_id + 1]],
                )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, total_counts: np.ndarray
) -> np.ndarray:
    """Return each term's log-likelihood ratio against the toxic base rate, or 0 if its odds ratio is too low."""
    clean_counts = total_counts - toxic_counts
    base_rate = toxic_counts.sum() / total_counts.sum()
    toxic_llr = toxic_counts * np.log(
        np.maximum(toxic_counts, 1) / (total_counts * base_rate)
    )
    clean_llr = clean_counts * np.log(
        np.maximum(clean_counts, 1) / (total_counts * (1 - base_rate))
    )
    return np.where(
        toxic_counts * (1 - base_rate) > _MIN_ODDS_RATIO * clean_counts * base_rate,
        toxic_llr + clean_llr,
        0,
    )
