"""1-bit vector quantization with unbiased inner product estimates and an error bound (Gao and Long, 2024).

Each vector is randomly rotated and quantized to the signs of its coordinates. Two correction factors are stored with
the bits: the vector's norm and its cosine similarity to the sign vector. After a random rotation, the component of the
sign vector orthogonal to the vector has a uniformly random direction, so dividing by that cosine gives zero-mean error.

Errors from different rotations are independent. A *sketch* therefore stores one code for each of two rotations: the
first code of one vector and the second code of another give an unbiased cosine estimate without the original vectors.
"""

from typing import NamedTuple

import numpy as np

# Shorter vectors are zero-padded before rotation, which uses more bits but reduces the quantization error.
MIN_CODE_BITS = 128

# Above this width, rotations use rounds of random sign flips and a Hartley transform instead of a dense matrix.
MAX_MATRIX_WIDTH = 1024
_MIXING_ROUNDS = 3


class BinaryCodes(NamedTuple):
    """Each vector's packed sign ``bits``, ``norm`` and ``alignment`` (cosine similarity to its sign vector)."""

    bits: np.ndarray
    norm: np.ndarray
    alignment: np.ndarray


class RandomRotation:
    """A random rotation for fixed-length vectors, zero-padded to ``num_code_bits(length)`` dimensions."""

    def __init__(self, length: int, seed: int):
        self._length = length
        self._width = num_code_bits(length)
        self._matrix = (
            random_rotation_matrix(self._width, seed)[:length]
            if self._width <= MAX_MATRIX_WIDTH
            else None
        )
        self._flips = np.random.default_rng([seed, length]).choice(
            np.float32([-1, 1]), (_MIXING_ROUNDS, self._width)
        )

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate each row of ``vectors``."""
        if self._matrix is not None:
            return vectors @ self._matrix
        vectors = np.pad(vectors, [(0, 0), (0, self._width - self._length)])
        for sign_flips in self._flips:
            vectors = _hartley_transform(vectors * sign_flips)
        return vectors

    def undo(self, rotated: np.ndarray) -> np.ndarray:
        """Apply the inverse rotation to each row and drop the padding."""
        if self._matrix is not None:
            return rotated @ self._matrix.T
        for sign_flips in self._flips[::-1]:
            rotated = _hartley_transform(rotated) * sign_flips
        return rotated[:, : self._length]


class Sketcher:
    """Builds and compares sketches of fixed-length vectors. A sketch is a row of two records with dtype ``layout``."""

    def __init__(self, length: int, seed: int):
        self._width = num_code_bits(length)
        self._rotations = [RandomRotation(length, 2 * seed + i) for i in range(2)]
        self.layout = np.dtype(
            [("bits", np.uint8, (self._width // 8,)), ("alignment", "<f4")]
        )

    def sketch(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Compute a sketch for each unit vector."""
        sketches = np.empty((len(unit_vectors), 2), self.layout)
        for records, rotation in zip(sketches.T, self._rotations):
            records["bits"], _, records["alignment"] = encode(
                rotation.apply(unit_vectors.astype(np.float32))
            )
        return sketches

    def cosines(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate pairwise cosine similarities of left and right sketches, with standard deviation bounds."""
        first_rotation, second_rotation = self._rotations
        decoded, right_std_bounds = decode(_to_unit_codes(right[:, 1]), self._width)
        estimates, std_bounds = estimate_inner_products(
            _to_unit_codes(left[:, 0]),
            first_rotation.apply(second_rotation.undo(decoded)),
        )
        std_bounds **= 2
        std_bounds += right_std_bounds**2
        return estimates, np.sqrt(std_bounds, out=std_bounds)


def num_code_bits(length: int) -> int:
    """Return the code size in bits for a vector of this length, rounded up to whole bytes."""
    return max(MIN_CODE_BITS, -(-length // 8) * 8)


def random_rotation_matrix(length: int, seed: int) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(
        np.random.default_rng([seed, length]).standard_normal((length, length))
    )
    return (q * np.sign(np.diag(r))).astype(np.float32)


def encode(rotated: np.ndarray) -> BinaryCodes:
    """Quantize rotated vectors, one per row, to binary codes."""
    norm = np.linalg.norm(rotated, axis=1)
    sign_projection = np.abs(rotated).sum(axis=1) * rotated.shape[1] ** -0.5
    alignment = np.divide(sign_projection, norm, out=np.ones_like(norm), where=norm > 0)
    return BinaryCodes(np.packbits(rotated > 0, axis=1), norm, alignment)


def decode(codes: BinaryCodes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an unbiased estimate of each rotated vector and a bound on its standard deviation in any direction."""
    signs = np.unpackbits(codes.bits, axis=1, count=length).astype(np.float32) * 2 - 1
    scale = codes.norm / codes.alignment
    std_bounds = scale * np.sqrt(
        np.maximum(1 - codes.alignment**2, 0) / max(length - 1, 1)
    )
    return signs * (scale * length**-0.5)[:, None], std_bounds


def estimate_inner_products(
    codes: BinaryCodes, rotated: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate pairwise inner products of quantized and rotated vectors, with standard deviation bounds."""
    decoded, std_bounds = decode(codes, rotated.shape[1])
    return decoded @ rotated.T, np.outer(std_bounds, np.linalg.norm(rotated, axis=1))


def _to_unit_codes(records: np.ndarray) -> BinaryCodes:
    return BinaryCodes(
        records["bits"], np.ones(len(records), np.float32), records["alignment"]
    )


def _hartley_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the discrete Hartley transform, which is orthogonal and its own inverse."""
    spectrum = np.fft.fft(vectors, norm="ortho")
    return (spectrum.real - spectrum.imag).astype(np.float32)
