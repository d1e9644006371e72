"""Integer matrices in compressed sparse row (CSR) format, with row-wise multiplication (Gustavson, 1978)."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from candlemill.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    run_start_mask,
    segment_sums,
)

# Rows are multiplied in blocks of about this many terms, which keeps the working arrays in the CPU cache.
TERMS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Csr:
    """A CSR matrix. Row ``i`` is slice ``starts[i]:starts[i + 1]`` of ``columns`` and ``values``, sorted by column."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def incidence(cls, starts: np.ndarray) -> "Csr":
        """Build an incidence matrix whose row ``i`` has ones in columns ``starts[i]:starts[i + 1]``."""
        width = int(starts[-1])
        return cls(starts, np.arange(width), np.broadcast_to(np.int64(1), width), width)

    def __len__(self) -> int:
        return len(self.starts) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.starts)

    @cached_property
    def _one_per_row(self) -> bool:
        """Whether every row has exactly one entry, as in a byte-by-token matrix. If so, row ``i`` is entry ``i``."""
        return bool((self.lengths == 1).all())

    def rows(self) -> np.ndarray:
        """Return the row index of each entry."""
        return lengths_to_parent_indices(self.lengths)

    def transposed(self) -> "Csr":
        """Return the transpose."""
        order = _sort_index(self.columns)
        starts = lengths_to_offsets(np.bincount(self.columns, minlength=self.width))
        return Csr(starts, self.rows()[order], self.values[order], len(self))

    def terms(self, other: "Csr") -> np.ndarray:
        """Return the number of terms summed for each row of ``self @ other``."""
        return (
            self.lengths
            if other._one_per_row
            else segment_sums(other.lengths[self.columns], self.starts)
        )

    def product_blocks(self, other: "Csr") -> Iterator[tuple[int, "Csr"]]:
        """Yield ``self @ other`` as (first row index, row block) pairs to avoid materializing the full product."""
        if self.width != len(other):
            raise ValueError(
                f"{self.width} columns cannot be multiplied with {len(other)} rows"
            )
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(self.terms(other)) // TERMS_AT_ONCE)) + 1
        )
        for first, stop in pairwise([0, *boundaries, len(self)]):
            starts = self.starts[first : stop + 1]
            entries = slice(self.starts[first], self.starts[stop])
            yield first, Csr(
                starts - starts[0],
                self.columns[entries],
                self.values[entries],
                self.width,
            )._times(other)

    def __matmul__(self, other: "Csr") -> "Csr":
        blocks = (
            (block.lengths, block.columns, block.values)
            for _, block in self.product_blocks(other)
        )
        lengths, columns, values = map(np.concatenate, zip(*blocks))
        return Csr(lengths_to_offsets(lengths), columns, values, other.width)

    def _times(self, other: "Csr") -> "Csr":
        """Multiply by ``other``, computing each output row as a linear combination of the rows of ``other``."""
        left, right = slice(None), self.columns
        if not other._one_per_row:
            lengths = other.lengths[self.columns]
            left = lengths_to_parent_indices(lengths)
            right = concat_ranges(other.starts[self.columns], lengths)
        rows = self.rows()[left]
        columns = other.columns[right]
        terms = self.values[left] * other.values[right]
        flat_indices = rows * other.width + columns
        order = _sort_index(flat_indices)
        run_starts = np.flatnonzero(run_start_mask(flat_indices[order]))
        starts = lengths_to_offsets(
            np.bincount(rows[order][run_starts], minlength=len(self))
        )
        sums = segment_sums(terms[order], np.append(run_starts, len(terms)))
        return Csr(starts, columns[order][run_starts], sums, other.width)


def _sort_index(keys: np.ndarray) -> np.ndarray | slice:
    """Return an index that stably sorts the keys, or a full slice to avoid a copy if they are already sorted."""
    return (
        slice(None)
        if (keys[:-1] <= keys[1:]).all()
        else np.argsort(keys, kind="stable")
    )
