"""The gap-weighted subsequence kernel (Lodhi et al., 2002) between words.

Two words are similar if they share character trigrams, contiguous or not. Each character skipped within a trigram
reduces its weight, so an inserted letter lowers the similarity slightly instead of breaking the match.
"""

from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
)
from candlemill.llm.texts import to_code_points

# The maximum number of characters a trigram may skip in total. Each one multiplies its weight by DECAY.
MAX_GAPS = 3
DECAY = 0.7
# The normalized kernel is raised to two powers, each of which is also a kernel. The low power tolerates spelling
# variations, and the high power distinguishes a word from non-toxic words with nearly the same spelling.
KERNEL_POWERS = (3, 24)

_WORDS_PER_BLOCK = 1024
# Similarities below this threshold are negligible even at the low power.
_NEGLIGIBLE_THRESHOLD = 0.05


class SubsequenceVectors(NamedTuple):
    """L2-normalized sparse word vectors, with one entry per word and hashed trigram, sorted by trigram hash."""

    triple: np.ndarray
    word: np.ndarray
    weight: np.ndarray
    count: int


def vectorize_subsequences(words: pa.Array) -> SubsequenceVectors:
    """Build the gap-weighted trigram vector of each word, padded with a boundary character at both ends."""
    code_points, lengths = to_code_points(words)
    word_ids = lengths_to_parent_indices(lengths + 2)
    padded = np.zeros(len(word_ids), np.uint64)
    padded[concat_ranges(lengths_to_offsets(lengths + 2)[:-1] + 1, lengths)] = (
        code_points
    )
    third_hashes = mix64(padded)
    second_hashes = third_hashes * GOLDEN_GAMMA
    first_hashes = second_hashes * GOLDEN_GAMMA

    # Pack each occurrence as trigram hash (32 bits), word id (28) and gap count (4), so a single sort groups them.
    occurrences = []
    for left_gaps, right_gaps in product(range(MAX_GAPS + 1), repeat=2):
        if (gaps := left_gaps + right_gaps) <= MAX_GAPS:
            starts = np.flatnonzero(word_ids[: -gaps - 2] == word_ids[gaps + 2 :])
            trigrams = (
                first_hashes[starts]
                + second_hashes[starts + 1 + left_gaps]
                + third_hashes[starts + 2 + gaps]
            )
            occurrences.append(
                trigrams.view(np.int64) >> 32 << 32 | word_ids[starts] << 4 | gaps
            )
    packed = np.sort(np.concatenate(occurrences))
    run_starts = np.flatnonzero(run_start_mask(packed >> 4))
    weight = np.add.reduceat(
        (DECAY ** np.arange(MAX_GAPS + 1))[packed & 15], run_starts
    )
    hashes = packed[run_starts] >> 32
    word_ids = (packed[run_starts] & 0xFFFFFFFF) >> 4
    return SubsequenceVectors(
        hashes,
        word_ids,
        weight / np.sqrt(np.bincount(word_ids, weight**2))[word_ids],
        len(words),
    )


def iter_kernel_blocks(
    words: pa.Array, landmarks: SubsequenceVectors
) -> Iterator[np.ndarray]:
    """Yield kernel values in [0, 1] for consecutive blocks of words, with one column per power and landmark."""
    for block_start in range(0, max(len(words), 1), _WORDS_PER_BLOCK):
        block = vectorize_subsequences(
            words[block_start : block_start + _WORDS_PER_BLOCK]
        )
        starts = np.searchsorted(block.triple, landmarks.triple)
        match_counts = np.searchsorted(block.triple, landmarks.triple, "right") - starts
        match_indices = concat_ranges(starts, match_counts)
        flat_indices = block.word[match_indices] * landmarks.count + np.repeat(
            landmarks.word, match_counts
        )
        products = block.weight[match_indices] * np.repeat(
            landmarks.weight, match_counts
        )
        cosines = np.bincount(
            flat_indices, products, block.count * landmarks.count
        ).astype(np.float32)
        above_threshold = np.flatnonzero(cosines > _NEGLIGIBLE_THRESHOLD)
        kernels = np.zeros((len(KERNEL_POWERS), len(cosines)), np.float32)
        kernels[:, above_threshold] = (
            cosines[above_threshold] ** np.array(KERNEL_POWERS, np.float32)[:, None]
        )
        yield np.hstack(
            kernels.reshape(len(KERNEL_POWERS), block.count, landmarks.count)
        )


def kernel_matrix(words: pa.Array, landmarks: SubsequenceVectors) -> np.ndarray:
    """Concatenate the blocks from ``iter_kernel_blocks`` into a single matrix."""
    return np.concatenate(list(iter_kernel_blocks(words, landmarks)))


def nystroem_projection(words: pa.Array) -> np.ndarray:
    """Return the Nystroem projection matrix for the landmark ``words``.

    It maps rows of the kernel matrix to features whose inner products approximate the kernel.
    """
    gram = np.tile(
        kernel_matrix(words, vectorize_subsequences(words)), (len(KERNEL_POWERS), 1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram * np.kron(np.eye(len(KERNEL_POWERS)), np.ones((len(words), len(words))))
    )
    return (
        eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(eigenvalues[eigenvalues > 1e-4])
    ).astype(np.float32)
