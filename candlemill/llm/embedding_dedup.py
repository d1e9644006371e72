"""Near-duplicate detection for embeddings by cosine similarity, prefiltered with one-bit quantization.

1. Identical vectors are deduplicated into one *node*, which is quantized to a much smaller sketch (``binary_codes``).
   Only the sketches are shuffled to the LSH buckets (``sign_bands``).
2. Each bucket is one *tile*; an oversized bucket is split into blocks, with one tile per block pair. A pair is a
   candidate if the upper confidence bound of its estimated cosine reaches the threshold and it did not collide in an
   earlier band.
3. Full vectors are joined back only for candidate pairs, and compared exactly. Each tile returns per-node link counts
   and a spanning forest, so pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    expr,
    first,
    forall,
    lit,
    when,
    zeroifnull,
)

from candlemill.llm.arrays import to_list_array, list_lengths
from candlemill.llm.binary_codes import Sketcher
from candlemill.llm.components import (
    connected_components,
    factorize_nodes,
    find_component_roots,
    with_class_ids,
)
from candlemill.llm.sign_bands import filter_first_collisions, plan_bands
from candlemill.llm.tables import fingerprint, stage, stage_result
from candlemill.llm.tasks import ColumnBatch, map_chunks, map_groups, values
from candlemill.llm.texts import TextBuffer, to_binary_array
from candlemill.operators.skew import find_hot_keys, salted_join

# Allowance for single-precision rounding error in cosine estimates.
_ROUNDING_TOLERANCE = 1e-4
_ROWS_PER_BATCH = 4096

_BUCKET_COLUMNS = ["length", "band", "bucket"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "tile"]
_INDEX_SCHEMA = "node binary, copies long, vector {vector_type}, length int, sketch binary, buckets array<long>"
_CANDIDATE_SCHEMA = (
    "length int, band int, bucket long, tile long, side int, node binary"
)
_MATCH_SCHEMA = "node binary, root binary, links long"


@dataclass(frozen=True)
class EmbeddingSettings:
    """Similarity threshold, recall and sizing parameters for the near-duplicate search.

    For any dataset size, a pair exactly at the threshold shares no bucket with probability at most ``miss_rate``, and
    a more similar pair far less often. A rate of 0 screens every pair, at quadratic cost. A pair is also missed if its
    cosine is underestimated by more than ``confidence_deviations`` standard deviations. Buckets hold at most
    ``bucket_vectors`` vectors on average, and those with more than ``block_vectors`` are split.
    """

    threshold: float = 0.9
    confidence_deviations: float = 2.5
    miss_rate: float = 0.001
    bucket_vectors: int = 1024
    block_vectors: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.miss_rate < 1:
            raise ValueError(
                f"the miss rate must be from 0 to below 1, not {self.miss_rate}"
            )
        if min(self.bucket_vectors, self.block_vectors) < 1:
            raise ValueError("buckets and blocks must hold at least one vector")


def find_near_duplicate_vectors(
    df: DataFrame, settings: EmbeddingSettings = EmbeddingSettings()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row with ``vec_id`` and ``embedding``.

    Two rows are linked only if their double-precision cosine similarity reaches the threshold. ``n_links`` counts the
    other directly linked rows, including exact duplicates. ``component_id`` is the smallest id in the connected
    component, and the row with that id is kept.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions never link. Very high-dimensional vectors are searched like any other, using memory
    proportional to their dimension. A row with a null id can have links, but never supplies the component id and is
    never kept.
    """
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector_type = "array<float>" if is_float32 else "array<double>"
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast(vector_type).alias("vector")
    )
    vectors = vectors.withColumn(
        "node", when(_is_valid_vector(col("vector")), fingerprint("vector"))
    )

    def build() -> DataFrame:
        members = stage(vectors)
        valid_members = members.filter("node IS NOT NULL")
        nodes = stage(
            valid_members.groupBy("node").agg(
                count("*").alias("copies"), first("vector").alias("vector")
            )
        )
        search = _SimilaritySearch(nodes.count(), settings)
        indexed = stage(
            map_chunks(
                nodes, search.index, _INDEX_SCHEMA.format(vector_type=vector_type)
            )
        )
        candidates = stage(
            map_groups(
                _assign_tiles(indexed, settings.block_vectors),
                _TILE_COLUMNS,
                search.screen,
                _CANDIDATE_SCHEMA,
            )
        )
        node_details = indexed.select("node", "copies", "vector", "sketch")
        matches = stage(
            map_groups(
                candidates.join(node_details, "node"),
                _TILE_COLUMNS,
                search.compare,
                _MATCH_SCHEMA,
            )
        )

        link_counts = matches.select("node", "links").unionByName(
            nodes.selectExpr("node", "copies - 1 AS links")
        )
        link_totals = (
            link_counts.filter("links > 0")
            .groupBy("node")
            .agg(F.sum("links").alias("n_links"))
        )
        members_with_counts = stage(
            salted_join(members.select("vec_id", "node"), link_totals, ["node"])
        )
        return with_class_ids(
            members_with_counts,
            connected_components(matches.filter("node != root")),
            "vec_id",
        )

    return stage_result(build).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        col("class_id").alias("component_id"),
        coalesce(col("vec_id") == col("class_id"), lit(False)).alias("kept"),
    )


class _SimilaritySearch:
    """Executor-side index, screen and compare steps. Caches the rotations for one vector dimension at a time."""

    def __init__(self, num_nodes: int, settings: EmbeddingSettings):
        self._bands = plan_bands(
            num_nodes,
            settings.bucket_vectors,
            settings.threshold,
            settings.miss_rate,
            settings.seed,
        )
        self._settings, self._sketchers = settings, {}

    def index(self, chunks: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        """Add the sketch and LSH buckets to each node."""
        batches = (
            chunk[start : start + _ROWS_PER_BATCH]
            for chunk in chunks
            for start in range(0, len(chunk), _ROWS_PER_BATCH)
        )
        return (
            self._index(batch.take(indices), length)
            for batch in batches
            for length, indices in _group_by_length(batch["vector"])
        )

    def screen(
        self, chunk: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        """Filter each tile to the nodes that belong to a candidate pair."""
        is_candidate = np.zeros(len(chunk), bool)
        for offset, tile, left, right in _iter_tile_sides(chunk, tile_offsets):
            sketcher, sketches = self._sketches(tile)
            upper_bounds, deviations = sketcher.cosines(sketches[left], sketches[right])
            deviations *= self._settings.confidence_deviations
            upper_bounds += deviations
            left, right, _ = self._own_pairs(
                tile,
                left,
                right,
                upper_bounds >= self._settings.threshold - _ROUNDING_TOLERANCE,
            )
            is_candidate[offset + left] = is_candidate[offset + right] = True
        yield chunk.filter(is_candidate)

    def compare(
        self, chunk: pa.RecordBatch, tile_offsets: np.ndarray
    ) -> Iterator[ColumnBatch]:
        """Yield each matched node's linked row count and component root (the smallest node) within each tile."""
        for _, tile, left, right in _iter_tile_sides(chunk, tile_offsets):
            vectors = _rescale_vectors(tile["vector"])
            copies = values(tile, "copies")
            norms = np.linalg.norm(vectors, axis=1)
            cosines = vectors[left] @ vectors[right].T
            cosines /= np.outer(norms[left], norms[right])
            left, right, adjacency = self._own_pairs(
                tile, left, right, cosines >= self._settings.threshold
            )
            if not len(left):
                continue
            nodes, node_indices = factorize_nodes(
                tile["node"].take(np.concatenate([left, right]))
            )
            link_counts = np.bincount(
                node_indices,
                np.concatenate([adjacency @ copies[right], copies[left] @ adjacency]),
            )
            src, dst = np.nonzero(adjacency)
            roots = find_component_roots(
                len(nodes), node_indices[src], node_indices[len(left) + dst]
            )
            yield {
                "node": nodes,
                "root": nodes.take(roots),
                "links": link_counts.astype(np.int64),
            }

    def _index(self, nodes: pa.RecordBatch, length: int) -> ColumnBatch:
        vectors = _rescale_vectors(nodes["vector"])
        row_offsets = np.arange(len(nodes) + 1)
        sketches = self._sketcher(length).sketch(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        )
        return {
            **dict(zip(nodes.column_names, nodes.columns)),
            "length": np.full(len(nodes), length),
            "sketch": to_binary_array(
                row_offsets * sketches[0].nbytes, sketches.ravel().view(np.uint8)
            ),
            "buckets": to_list_array(
                row_offsets * self._bands.count,
                self._bands.buckets(sketches["bits"]).ravel(),
            ),
        }

    def _own_pairs(
        self,
        tile: pa.RecordBatch,
        left: np.ndarray,
        right: np.ndarray,
        pair_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter this tile's pair mask so that each pair is counted once, in the first band where it collides."""
        if left is right:
            pair_mask = np.triu(pair_mask, 1)
        left, right, pair_mask = _compact_pair_matrix(left, right, pair_mask)
        buckets = self._bands.buckets(self._sketches(tile)[1]["bits"])
        return _compact_pair_matrix(
            left,
            right,
            filter_first_collisions(
                pair_mask, buckets[left], buckets[right], tile["band"][0].as_py()
            ),
        )

    def _sketches(self, tile: pa.RecordBatch) -> tuple[Sketcher, np.ndarray]:
        sketcher = self._sketcher(tile["length"][0].as_py())
        return sketcher, TextBuffer(tile["sketch"]).data.view(sketcher.layout).reshape(
            len(tile), 2
        )

    def _sketcher(self, length: int) -> Sketcher:
        if length not in self._sketchers:
            self._sketchers = {length: Sketcher(length, self._settings.seed)}
        return self._sketchers[length]


def _is_valid_vector(vector: Column) -> Column:
    # Spark orders NaN above infinity, so one comparison rules out both.
    all_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < math.inf, lit(False))
    )
    return all_finite & exists(vector, lambda value: value != 0)


def _assign_tiles(indexed: DataFrame, block_vectors: int) -> DataFrame:
    """Assign sketches to tiles so that every pair in a bucket is compared in exactly one ``tile``.

    ``side`` is -1 and 1 for the two blocks of a tile, or 0 when a block is compared with itself.
    """
    entries = indexed.selectExpr(
        "length", "node", "sketch", "posexplode(buckets) AS (band, bucket)"
    )
    oversized_buckets = stage(
        entries.groupBy(*_BUCKET_COLUMNS)
        .agg(count("*").alias("nodes"))
        .filter(col("nodes") > block_vectors)
    )
    (hot_keys,) = find_hot_keys(oversized_buckets, _BUCKET_COLUMNS, row_count="nodes")
    return (
        salted_join(
            entries,
            oversized_buckets,
            _BUCKET_COLUMNS,
            hot=hot_keys,
            spread_by=["node"],
        )
        .withColumn("blocks", expr(f"coalesce(ceil(nodes / {block_vectors}), 1)"))
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS partner",
        )
        .withColumn(
            "tile", expr("least(block, partner) * blocks + greatest(block, partner)")
        )
        .selectExpr(
            *_TILE_COLUMNS, "int(sign(block - partner)) AS side", "node", "sketch"
        )
    )


def _iter_tile_sides(
    chunk: pa.RecordBatch, tile_offsets: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the offset, rows, and left and right row indices of each tile with at least one pair.

    Within a single block the smaller node is on the left, so estimates do not depend on row order.
    """
    for start, stop in pairwise(tile_offsets):
        tile = chunk[start:stop]
        sides = values(tile, "side")
        if sides.min() < sides.max():
            yield start, tile, np.flatnonzero(sides < 0), np.flatnonzero(sides > 0)
        elif len(tile) > 1 and not sides.any():
            sorted_indices = np.argsort(factorize_nodes(tile["node"])[1])
            yield start, tile, sorted_indices, sorted_indices


def _compact_pair_matrix(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the empty rows and columns of a pair mask, along with their ``left`` and ``right`` indices."""
    row_mask = pair_mask.any(axis=1)
    column_mask = pair_mask.any(axis=0)
    return (
        left[row_mask],
        right[column_mask],
        pair_mask[row_mask].compress(column_mask, axis=1),
    )


def _group_by_length(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    lengths = list_lengths(vectors)
    return (
        (int(length), np.flatnonzero(lengths == length))
        for length in np.unique(lengths)
    )


def _rescale_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return float64 rows scaled so that squaring cannot overflow or underflow. Scaling by powers of two is exact."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
