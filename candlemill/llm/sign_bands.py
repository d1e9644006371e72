"""LSH banding on the sign bits of rotated vectors, to compare only likely neighbors (Charikar, 2002).

Two vectors differ in a sign bit with probability angle / pi. A band is a random sample of a few bits, and each of its
*buckets* holds the vectors that agree on all of them. Band width grows with the logarithm of the number of vectors to
keep the bucket size constant, and the number of bands is chosen to meet the target miss (false negative) rate.
"""

import math
from typing import NamedTuple

import numpy as np

from candlemill.llm.binary_codes import MIN_CODE_BITS

_MAX_BANDS = 4096


class LshBanding(NamedTuple):
    """An LSH banding scheme with ``count`` bands of ``width`` bits each."""

    count: int
    width: int
    seed: int = 0

    def buckets(self, bits: np.ndarray) -> np.ndarray:
        """Return the bucket id in each band for every row of packed bits."""
        bits = bits.reshape(len(bits), -1)
        buckets = np.zeros((len(bits), self.count), np.int64)
        for bit_indices in np.random.default_rng(self.seed).integers(
            8 * bits.shape[1], size=(self.width, self.count)
        ):
            buckets = buckets << 1 | bits[:, bit_indices >> 3] >> (bit_indices & 7) & 1
        return buckets


def plan_bands(
    num_vectors: int, bucket_size: int, cosine: float, miss_rate: float, seed: int = 0
) -> LshBanding:
    """Choose the fewest bands that meet ``miss_rate`` at similarity ``cosine``, targeting an average ``bucket_size``.

    If the miss rate is 0 or all vectors fit in one bucket, a single bucket is used and all pairs are compared.
    """
    band_counts = np.arange(1, _MAX_BANDS + 1)
    for width in range(
        math.ceil(math.log2(max(num_vectors / bucket_size, 1))) if miss_rate else 0,
        0,
        -1,
    ):
        if len(
            feasible_counts := band_counts[
                compute_miss_rates(band_counts, width, cosine) <= miss_rate
            ]
        ):
            return LshBanding(int(feasible_counts[0]), width, seed)
    return LshBanding(1, 0, seed)


def compute_miss_rates(
    band_counts: np.ndarray, width: int, cosine: float
) -> np.ndarray:
    """Return, for each band count, the probability that two vectors with this cosine similarity share no bucket.

    The bands sample from the same bits, so misses are only conditionally independent given the number of differing
    bits. The effect is largest for the shortest sketches, which are assumed here.
    """
    num_bits = 2 * MIN_CODE_BITS
    p_diff = math.acos(min(max(cosine, -1), 1)) / math.pi
    binomial_pmf = [
        math.comb(num_bits, k) * p_diff**k * (1 - p_diff) ** (num_bits - k)
        for k in range(num_bits + 1)
    ]
    return (1 - np.linspace(1, 0, num_bits + 1) ** width) ** band_counts[
        :, None
    ] @ binomial_pmf


def filter_first_collisions(
    pair_mask: np.ndarray, left: np.ndarray, right: np.ndarray, band: int
) -> np.ndarray:
    """Filter ``pair_mask`` to the pairs whose ``left`` and ``right`` buckets do not collide in any earlier band."""
    for earlier_band in range(band):
        if not pair_mask.any():
            break
        pair_mask = pair_mask & (
            left[:, earlier_band, None] != right[:, earlier_band].copy()
        )
    return pair_mask
