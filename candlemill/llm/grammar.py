"""Re-Pair grammar compression (Larsson and Moffat, 2000), vectorized over a batch of texts.

Re-Pair replaces a text's most frequent pair of adjacent symbols with a new symbol, until no pair repeats. A pair that
outranks every pair it overlaps cannot be broken by an earlier replacement, so all such pairs are replaced in one
round; the result is a grammar that the sequential algorithm could have produced. A pair that occurs once can never
become repeated, so later rounds scan only the few positions that held a repeated pair.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import GOLDEN_GAMMA, lengths_to_parent_indices


class Grammar(NamedTuple):
    """Binary production rules and all their uses in the derivations.

    Rule ``r`` expands to the words from ``starts[r]`` to ``stops[r]``, and its left symbol to those up to
    ``middles[r]``. Use ``u`` applies rule ``use_rules[u]`` at word position ``use_starts[u]``.
    """

    starts: np.ndarray
    middles: np.ndarray
    stops: np.ndarray
    use_rules: np.ndarray
    use_starts: np.ndarray


def to_dense_ids(items: np.ndarray | pa.Array) -> np.ndarray:
    """Dictionary-encode the items as zero-based ids in order of first appearance."""
    return pa.array(items).dictionary_encode().indices.to_numpy().astype(np.int64)


def build_re_pair_grammar(word_ids: np.ndarray, offsets: np.ndarray) -> Grammar:
    """Build a grammar per text from ``to_dense_ids`` word ids delimited by ``offsets``. Texts share no rules.

    Each text's remaining sequence is combined by a balanced tree of single-use rules, so every boundary between two
    words is the split point of exactly one rule use.
    """
    num_words = len(word_ids)
    terminals = to_dense_ids(
        lengths_to_parent_indices(np.diff(offsets)) * num_words + word_ids
    )
    # The symbols on either side of each boundary, and each symbol's length in words. Rule r is symbol num_words + r.
    left_symbols = np.append(0, terminals)
    right_symbols = np.append(terminals, 0)
    symbol_lengths = np.ones(2 * num_words, np.int64)
    is_boundary = np.ones(num_words + 1, bool)
    active = np.delete(np.arange(num_words + 1), offsets)
    parts, rule_count = [], 0
    while len(active):
        starts = active - symbol_lengths[left_symbols[active]]
        stops = active + symbol_lengths[right_symbols[active]]
        pair_ids = to_dense_ids(
            left_symbols[active] * (2 * num_words) + right_symbols[active]
        )
        is_repeated, is_replaced = _select_pair_replacements(
            pair_ids, overlapping=stops[:-1] == active[1:]
        )
        starts = starts[is_replaced]
        middles = active[is_replaced]
        stops = stops[is_replaced]
        _, first_indices, rule_ids = np.unique(
            pair_ids[is_replaced], return_index=True, return_inverse=True
        )
        rule_ids += rule_count
        right_symbols[starts] = left_symbols[stops] = num_words + rule_ids
        symbol_lengths[num_words + rule_ids] = stops - starts
        is_boundary[middles] = False
        parts.append(
            Grammar(
                starts[first_indices],
                middles[first_indices],
                stops[first_indices],
                rule_ids,
                starts,
            )
        )
        active = active[is_repeated & ~is_replaced]
        rule_count = rule_count + len(first_indices)
    parts.append(
        _build_balanced_rules(np.flatnonzero(is_boundary), offsets, rule_count)
    )
    return Grammar(*map(np.concatenate, zip(*parts)))


def _select_pair_replacements(
    pair_ids: np.ndarray, overlapping: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over pair occurrences: whether the pair repeats, and whether to replace it in this round."""
    positions = np.arange(len(pair_ids))
    differs_from_next = pair_ids[1:] != pair_ids[:-1]
    # In a run of identical symbols, only every other pair can be replaced.
    run_starts = np.maximum.accumulate(
        positions * np.append(True, differs_from_next | ~overlapping)
    )
    is_replaceable = (positions - run_starts) & 1 == 0
    counts = np.bincount(pair_ids[is_replaceable])
    # Break ties by hash. Breaking them by position would replace only one pair of a repeated passage per round.
    ranks = (counts << 32 | np.arange(len(counts)) * (GOLDEN_GAMMA >> 32) & 0xFFFFFFFF)[
        pair_ids
    ]
    is_selected = counts > 1
    is_repeated = is_selected[pair_ids]
    is_selected[
        np.where(ranks[:-1] < ranks[1:], pair_ids[:-1], pair_ids[1:])[
            overlapping & differs_from_next
        ]
    ] = False
    return is_repeated, is_selected[pair_ids] & is_replaceable


def _build_balanced_rules(
    boundaries: np.ndarray, offsets: np.ndarray, first_rule_id: int
) -> Grammar:
    """Build a balanced rule tree per text. The rule split after symbol j spans up to ``j & -j`` symbols per side."""
    text_bounds = np.searchsorted(boundaries, offsets)
    inner_indices = np.delete(np.arange(len(boundaries)), text_bounds)
    text_indices = lengths_to_parent_indices(np.maximum(np.diff(text_bounds) - 1, 0))
    positions = inner_indices - text_bounds[text_indices]
    half_widths = positions & -positions
    starts = boundaries[inner_indices - half_widths]
    stops = boundaries[
        np.minimum(inner_indices + half_widths, text_bounds[text_indices + 1])
    ]
    return Grammar(
        starts,
        boundaries[inner_indices],
        stops,
        first_rule_id + np.arange(len(inner_indices)),
        starts,
    )
