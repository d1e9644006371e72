"""Detect and collapse periodic word runs, such as generation loops, spam and repeated boilerplate.

A *run* is a maximal span of words with smallest period q: words q positions apart are equal, and the span cannot be
extended in either direction. Each text is compressed into a grammar. A run crosses the boundary between the two
symbols of the lowest rule that fully contains it. Spans crossing a rule's boundary are therefore computed once per
rule and copied to all its occurrences. Spans truncated at the ends of a rule are then merged into maximal runs.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from candlemill.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    run_lengths,
)
from candlemill.llm.grammar import Grammar, to_dense_ids, build_re_pair_grammar
from candlemill.llm.tables import document_text
from candlemill.llm.tasks import ColumnBatch, with_computed_columns
from candlemill.llm.texts import TextBuffer

MIN_WORDS = 6

# The search requires two full periods on one side of a rule boundary, which four or more periods guarantee.
MIN_PERIODS = 4

_CANDIDATES_PER_BATCH = 1 << 17
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


class PeriodicRuns(NamedTuple):
    """Periodic spans stored as parallel arrays, with positions and periods measured in words."""

    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray


def find_periodic_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Add the ``runs`` in ``text`` that meet ``min_words`` and ``min_periods``, and the ``collapsed`` text.

    Each run has a zero-based start word index, a length and a period. Runs are sorted by start, then period, and may
    overlap. Collapsing removes each run's words after its first period and joins the remaining words with single
    spaces. Null or blank text has no runs and collapses to an empty string.
    """
    if min_periods < MIN_PERIODS:
        raise ValueError(
            f"a run must have at least {MIN_PERIODS} periods, not {min_periods}"
        )

    def detect_runs(chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for chunk in chunks:
            texts = TextBuffer(chunk["text"])
            starts, stops, offsets = texts.words()
            words = texts.strings(starts, stops)
            runs = compute_runs(to_dense_ids(words), offsets, min_words, min_periods)
            yield {
                "runs": _runs_to_list_array(runs, offsets),
                "collapsed": _collapse_runs(words, offsets, runs),
            }

    return with_computed_columns(
        docs, {"text": document_text()}, detect_runs, _RESULT_SCHEMA
    )


def compute_runs(
    words: np.ndarray,
    offsets: np.ndarray,
    min_words: int = MIN_WORDS,
    min_periods: int = MIN_PERIODS,
) -> PeriodicRuns:
    """Return runs sorted by start, then period, for texts encoded by ``to_dense_ids`` and delimited by ``offsets``."""
    grammar = build_re_pair_grammar(words, offsets)
    rules, crossing_runs = _find_crossing_runs(words, grammar, min_words, min_periods)
    return _merge_overlapping_runs(
        _expand_to_rule_occurrences(grammar, rules, crossing_runs)
    )


class _SquareFilter:
    """Constant-time rolling hash test for squares (tandem repeats). Allows false positives but no false negatives."""

    def __init__(self, words: np.ndarray):
        self._powers = np.cumprod(
            np.append(np.uint64(1), np.full(len(words), GOLDEN_GAMMA, np.uint64))
        )
        self._sums = np.append(
            np.uint64(0), np.cumsum(mix64(words) * self._powers[:-1])
        )

    def at(self, starts: np.ndarray, periods: np.ndarray) -> np.ndarray:
        start_hash, middle_hash, stop_hash = (
            self._sums[starts + copies * periods] for copies in range(3)
        )
        return (middle_hash - start_hash) * self._powers[
            periods
        ] == stop_hash - middle_hash


def _find_crossing_runs(
    words: np.ndarray, grammar: Grammar, min_words: int, min_periods: int
) -> tuple[np.ndarray, PeriodicRuns]:
    """Return rule IDs and the sufficiently long periodic spans that cross their boundaries, clipped to each rule."""
    square_filter = _SquareFilter(words)
    results = [np.empty((4, 0), np.int64)]
    for search_left in (True, False):
        rules, periods = _find_candidate_periods(
            words, square_filter, grammar, search_left, min_words, min_periods
        )
        # Each pass extends the shortest remaining square per rule. A boundary has only O(log n) of them.
        while len(rules):
            is_shortest = run_start_mask(rules)
            rule = rules[is_shortest]
            period = periods[is_shortest]
            boundary = grammar.middles[rule]
            square_start = boundary - 2 * period if search_left else boundary
            right_extension = _longest_common_extension(
                words,
                square_start,
                period,
                grammar.stops[rule] - square_start - period,
                step=1,
            )
            start = square_start - _longest_common_extension(
                words,
                square_start - 1,
                period,
                square_start - grammar.starts[rule],
                step=-1,
            )
            stop = square_start + period + right_extension
            is_square = right_extension >= period
            is_long_enough = stop - start >= np.maximum(min_words, min_periods * period)
            crosses_boundary = (start < boundary) & (boundary < stop)
            results.append(
                np.stack([rule, start, stop, period])[
                    :, is_square & is_long_enough & crosses_boundary
                ]
            )
            # By the periodicity lemma, a longer period is a multiple of this one if their sum fits within the span.
            max_redundant_period = is_square * (
                (boundary - start if search_left else stop - boundary) - period
            )
            is_pending = ~is_shortest & (
                periods > np.repeat(max_redundant_period, run_lengths(is_shortest))
            )
            rules = rules[is_pending]
            periods = periods[is_pending]
    rules, *span_fields = np.concatenate(results, axis=1)
    return rules, PeriodicRuns(*span_fields)


def _find_candidate_periods(
    words: np.ndarray,
    square_filter: _SquareFilter,
    grammar: Grammar,
    search_left: bool,
    min_words: int,
    min_periods: int,
) -> np.ndarray:
    """Return rules and periods, sorted in that order, of candidate squares that end or start at a rule boundary."""
    rule_lengths = grammar.stops - grammar.starts
    side_lengths = (
        grammar.middles - grammar.starts
        if search_left
        else grammar.stops - grammar.middles
    )
    eligible_rules = np.flatnonzero(rule_lengths >= min_words)
    candidate_counts = np.minimum(
        side_lengths[eligible_rules] // 2, rule_lengths[eligible_rules] // min_periods
    )
    batch_splits = (
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _CANDIDATES_PER_BATCH))
        + 1
    )
    candidates = []
    for batch_rules, counts in zip(
        np.split(eligible_rules, batch_splits), np.split(candidate_counts, batch_splits)
    ):
        rules = np.repeat(batch_rules, counts)
        periods = concat_ranges(1, counts)
        starts = grammar.middles[rules] - 2 * periods * search_left
        matches = np.flatnonzero(words[starts] == words[starts + periods])
        matches = matches[square_filter.at(starts[matches], periods[matches])]
        candidates.append(np.stack([rules[matches], periods[matches]]))
    return np.concatenate(candidates, axis=1)


def _longest_common_extension(
    words: np.ndarray,
    starts: np.ndarray,
    shifts: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive words from each start, up to its limit, that match the word ``shifts`` positions ahead."""
    lengths = np.zeros_like(starts)
    active = np.flatnonzero(limits)
    block_size = 4
    while len(active):
        sizes = np.minimum(limits[active] - lengths[active], block_size)
        positions = np.repeat(starts[active], sizes) + step * concat_ranges(
            lengths[active], sizes
        )
        mismatches = np.flatnonzero(
            np.append(
                words[positions] != words[positions + np.repeat(shifts[active], sizes)],
                True,
            )
        )
        offsets = lengths_to_offsets(sizes)[:-1]
        match_lengths = np.minimum(
            mismatches[np.searchsorted(mismatches, offsets)] - offsets, sizes
        )
        lengths[active] += match_lengths
        active = active[match_lengths == block_size]
        block_size = 2 * block_size
    return lengths


def _expand_to_rule_occurrences(
    grammar: Grammar, rules: np.ndarray, crossing_runs: PeriodicRuns
) -> PeriodicRuns:
    """Copy each rule's spans to every occurrence of that rule, shifting their positions accordingly."""
    span_counts = np.bincount(rules, minlength=len(grammar.starts))
    occurrences = np.flatnonzero(span_counts[grammar.use_rules])
    occurrence_rules = grammar.use_rules[occurrences]
    indices = np.argsort(rules)[
        concat_ranges(
            lengths_to_offsets(span_counts)[occurrence_rules],
            span_counts[occurrence_rules],
        )
    ]
    shifts = np.repeat(
        grammar.use_starts[occurrences] - grammar.starts[occurrence_rules],
        span_counts[occurrence_rules],
    )
    return PeriodicRuns(
        crossing_runs.starts[indices] + shifts,
        crossing_runs.stops[indices] + shifts,
        crossing_runs.periods[indices],
    )


def _merge_overlapping_runs(spans: PeriodicRuns) -> PeriodicRuns:
    """Merge spans that have the same period and overlap by at least one full period."""
    starts, stops, periods = np.stack(spans)[
        :, np.lexsort((spans.starts, spans.periods))
    ]
    group_offsets = periods * (stops.max(initial=0) + 1)
    max_stops = np.maximum.accumulate(stops + group_offsets) - group_offsets
    is_run_start = run_start_mask(periods)
    is_run_start[1:] |= starts[1:] + periods[1:] > max_stops[:-1]
    runs = PeriodicRuns(
        starts[is_run_start],
        max_stops[np.roll(is_run_start, -1)],
        periods[is_run_start],
    )
    return PeriodicRuns(*np.stack(runs)[:, np.lexsort((runs.periods, runs.starts))])


def _runs_to_list_array(runs: PeriodicRuns, offsets: np.ndarray) -> pa.Array:
    run_offsets = np.searchsorted(runs.starts, offsets)
    fields = [
        runs.starts - np.repeat(offsets[:-1], np.diff(run_offsets)),
        runs.stops - runs.starts,
        runs.periods,
    ]
    return to_list_array(
        run_offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    )


def _collapse_runs(
    words: pa.Array, offsets: np.ndarray, runs: PeriodicRuns
) -> pa.Array:
    size = len(words) + 1
    coverage_deltas = np.bincount(
        runs.starts + runs.periods, minlength=size
    ) - np.bincount(runs.stops, minlength=size)
    keep_mask = np.cumsum(coverage_deltas[:-1]) == 0
    return pc.binary_join(
        to_list_array(lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)),
        pa.scalar(" ", words.type),
    )
