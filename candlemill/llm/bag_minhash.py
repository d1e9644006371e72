"""Word shingle bags (multisets), BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity.

A shingle's weight is its occurrence count in the text. The similarity of two bags is the sum of the element-wise
minimum weights divided by the sum of the maximums. It equals the probability that their signatures match in any
given slot.
"""

from typing import NamedTuple

import numpy as np

from candlemill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    run_lengths,
    window_hashes,
)
from candlemill.llm.texts import TextBuffer

# Arrival times are integer ticks, so their sums do not depend on how many points are sampled per batch.
_TICKS_PER_UNIT = 2.0**36
_MAX_ARRIVAL_TIME = np.iinfo(np.int64).max
_COLUMNS_PER_BATCH = 4096


class ShingleBags(NamedTuple):
    """Shingle weights for ``count`` texts, with one entry per distinct (text, shingle) pair."""

    text: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    count: int

    def sizes(self) -> np.ndarray:
        """Return the total shingle weight of each text."""
        return np.bincount(self.text, self.weight, self.count).astype(np.int64)


def build_shingle_bags(texts: TextBuffer, width: int) -> ShingleBags:
    """Hash and count each text's ``width``-word shingles. Shorter or empty texts yield one zero-padded shingle."""
    words = texts.words()
    word_counts = np.diff(words.offsets)
    padded_counts = np.maximum(word_counts, width)
    padded_starts = lengths_to_offsets(padded_counts)[:-1]
    padded_hashes = np.zeros(padded_counts.sum(), np.uint64)
    padded_hashes[concat_ranges(padded_starts, word_counts)] = texts.hashes(
        words.starts, words.stops - words.starts
    )
    shingle_counts = padded_counts - width + 1
    text_ids = lengths_to_parent_indices(shingle_counts)
    shingles = mix64(
        window_hashes(padded_hashes, width)[
            concat_ranges(padded_starts, shingle_counts)
        ]
    )
    group_keys = shingles + text_ids.view(np.uint64)
    order = np.argsort(group_keys)
    start_mask = run_start_mask(group_keys[order])
    return ShingleBags(
        text_ids[order[start_mask]],
        shingles[order[start_mask]],
        run_lengths(start_mask),
        len(texts),
    )


def compute_signatures(bags: ShingleBags, num_slots: int) -> np.ndarray:
    """Compute BagMinHash signatures: for each text and slot, the minimum arrival time of the bag's points.

    Each weight level 1, 2, 3, ... of a shingle is a rate-1 Poisson process whose points are assigned to random slots.
    A bag includes the levels up to the shingle's weight. Instead of simulating each level separately, the ranges
    (0, 1], (1, 2], (2, 4], (4, 8], ... each run as one process, and random bits bisect the range to select each
    point's level. A process stops once its time reaches the maximum of its text's signature, so the cost is about one
    point per shingle plus ``num_slots * log(num_slots)`` per text, regardless of the weights.
    """
    range_counts = np.frexp(bags.weight - 1)[1] + 1
    entry_ids = lengths_to_parent_indices(range_counts)
    range_ids = concat_ranges(0, range_counts)
    text_ids = bags.text[entry_ids]
    lower_bounds = (1 << range_ids) >> 1
    rates = np.maximum(lower_bounds, 1)
    included_levels = bags.weight[entry_ids] - lower_bounds
    rng_counters = bags.shingle[entry_ids] ^ mix64(range_ids)
    last_arrivals = np.zeros(len(entry_ids), np.int64)
    # Small bags need many points from each process, so sample several per iteration.
    batch_sizes = -(-rates * num_slots // bags.sizes()[text_ids])

    signatures = np.full((bags.count, num_slots), _MAX_ARRIVAL_TIME)
    active = np.arange(len(entry_ids))
    while len(active):
        counts = batch_sizes[active]
        process_ids = np.repeat(active, counts)
        offsets = lengths_to_offsets(counts)
        time_bits = mix64(
            rng_counters[process_ids] + concat_ranges(0, counts).view(np.uint64)
        )
        assignment_bits = (mix64(time_bits) >> 1).view(np.int64)
        uniform = ((time_bits >> 12).view(np.int64) + 0.5) * 2.0**-52
        elapsed = lengths_to_offsets(
            (np.log(uniform) * -_TICKS_PER_UNIT / rates[process_ids]).astype(np.int64)
        )
        arrivals = elapsed[1:] + np.repeat(
            last_arrivals[active] - elapsed[offsets[:-1]], counts
        )
        in_bag = (assignment_bits & (rates[process_ids] - 1)) < included_levels[
            process_ids
        ]
        slot_ids = (assignment_bits >> 32) * num_slots >> 31
        np.minimum.at(
            signatures.ravel(),
            text_ids[process_ids] * num_slots + slot_ids,
            np.where(in_bag, arrivals, _MAX_ARRIVAL_TIME),
        )
        last_arrivals[active] = arrivals[offsets[1:] - 1]
        rng_counters[active] += counts.view(np.uint64)
        active = active[
            last_arrivals[active] < signatures.max(axis=1)[text_ids[active]]
        ]
    return signatures


def to_occurrence_tokens(bags: ShingleBags) -> tuple[np.ndarray, np.ndarray]:
    """Expand the bags into token sets, returning (text ids, tokens) sorted by text.

    Each occurrence of a shingle becomes a distinct token, so the number of shared tokens equals the size of the
    multiset intersection.
    """
    order = np.argsort(bags.text)
    weights = bags.weight[order]
    tokens = np.repeat(bags.shingle[order], weights) + concat_ranges(0, weights).view(
        np.uint64
    )
    return np.repeat(bags.text[order], weights), tokens


def weighted_jaccard_similarities(
    text_ids: np.ndarray, tokens: np.ndarray, num_bags: int
) -> np.ndarray:
    """Compute the exact pairwise weighted Jaccard similarity matrix from the output of ``to_occurrence_tokens``."""
    sizes = np.bincount(text_ids, minlength=num_bags)
    order = np.argsort(tokens)
    doc_freqs = run_lengths(run_start_mask(tokens[order]))
    rows = text_ids[order[np.repeat(doc_freqs > 1, doc_freqs)]]
    columns = lengths_to_parent_indices(doc_freqs[doc_freqs > 1])
    intersection = np.zeros((num_bags, num_bags))
    for start in range(0, np.count_nonzero(doc_freqs > 1), _COLUMNS_PER_BATCH):
        batch_slice = slice(
            *np.searchsorted(columns, [start, start + _COLUMNS_PER_BATCH])
        )
        incidence = np.zeros(
            (num_bags, columns[batch_slice][-1] - start + 1), np.float32
        )
        incidence[rows[batch_slice], columns[batch_slice] - start] = 1
        intersection += incidence @ incidence.T
    np.fill_diagonal(intersection, sizes)
    return intersection / (sizes[:, None] + sizes - intersection)
