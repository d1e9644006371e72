"""Random forest training on all features of overlapping windows, without materializing or shuffling the windows.

MLlib needs one row per example, so it shuffles and caches each time step once per window containing it. Here the steps
are binned once and sorted within each symbol, making every window a contiguous slice. Each pass grows all trees by one
level: tasks build a partial histogram per active node, and Spark groups them by node to choose the best split.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr, xxhash64

from candlemill.functions.formulas import to_aliased_columns
from candlemill.models.boosting import (
    BoostedTrees,
    compute_bin_edges,
    prepare_fit_rows,
    summarize_splits,
)
from candlemill.models.examples import FEATURES
from candlemill.models.histograms import (
    BLOCK_SCHEMA,
    MAX_BINS,
    Block,
    Tree,
    bin_features,
)
from candlemill.models.specs import SEED, RandomForestParams, ModelSpec
from candlemill.operators.sessions import SESSION_WINDOW_SPEC
from candlemill.operators.splits import Period
from candlemill.schemas import SESSION_KEY
from candlemill.sources.scratch import cached

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of time steps per task. Each step takes one byte per feature.
MAX_TASK_STEPS = 1_000_000

# Windows per batch, kept small so that their values fit in the CPU cache.
WINDOWS_AT_ONCE = 128

# Poisson(1) CDF: the probability that a bootstrap sample contains a given row at most 0, 1, 2, ... times.
_AT_MOST = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(10)])

_SUMS = "tree bigint, node bigint, sums binary"
_SPLIT = "tree bigint, node bigint, input bigint, cut bigint, gain double, answers array<array<double>>"


class AveragedTrees(BoostedTrees):
    """A fitted random forest. Leaf values are pre-divided by the tree count, so their sum is the mean prediction."""

    @staticmethod
    def chances_of(scores: np.ndarray) -> np.ndarray:
        """Return the scores as probabilities, clipped at 1 to guard against rounding error."""
        return np.minimum(scores, 1)


def fit_window_forest(
    spec: ModelSpec, steps: DataFrame, train: Period
) -> AveragedTrees:
    """Fit on every full window ending in ``train``. Each step has a key, ``features`` and its window's ``label``.

    The fitted trees do not depend on how the steps are stored or partitioned.
    """
    params = spec.ensemble
    steps = steps.filter(col("trading_date") <= train.end)
    fit_df = prepare_fit_rows(steps, held_out=False)
    summary, _ = summarize_splits(fit_df, 1)
    edges = compute_bin_edges(fit_df, summary, params.bins)
    length = len(spec.inputs) // len(edges)
    num_outputs = spec.classes or 1
    trees, gains = [Tree(values=np.zeros((num_outputs, 1)))] * params.trees, np.zeros(
        len(spec.inputs)
    )
    active_nodes = [[0]] * params.trees
    with cached(_build_blocks(steps, train, length, edges, summary)) as blocks_df:
        for _ in range(params.depth):
            level = _ForestLevel(
                trees,
                active_nodes,
                len(spec.inputs),
                spec.classes,
                params.bins,
                params.min_leaf_rows,
            )
            by_node = blocks_df.mapInArrow(level.histograms, _SUMS).groupBy(
                "tree", "node"
            )
            splits = sorted(
                by_node.applyInArrow(
                    lambda partials: level.best_split(partials), _SPLIT
                ).collect()
            )
            splits_by_tree = [
                [split for split in splits if split.tree == tree_idx]
                for tree_idx in range(params.trees)
            ]
            trees = [
                _deepened(tree, tree_splits, params)
                for tree, tree_splits in zip(trees, splits_by_tree)
            ]
            active_nodes = [
                [
                    2 * split.node + side
                    for split in tree_splits
                    if split.gain
                    for side in (0, 1)
                ]
                for tree_splits in splits_by_tree
            ]
            for split in splits:
                gains[split.input] += split.gain
    return AveragedTrees(
        spec.classes is not None,
        edges * length,
        [0.0] * num_outputs,
        trees,
        gains.tolist(),
        [],
    )


@dataclass(frozen=True)
class _ForestLevel:
    """Training state for one level: the current trees and their active nodes, which may still split.

    Classification histograms count rows by feature, class and bin. Regression histograms use complex cells so that
    one addition updates both the row count and the label sum.
    """

    trees: Sequence[Tree]
    open_nodes: Sequence[Sequence[int]]
    input_count: int
    classes: int | None
    bins: int
    min_leaf_rows: int

    def histograms(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a partial histogram for each active node reached by this partition's windows."""
        if (
            not (blocks := list(Block.read(batches)))
            or not (steps := Block.joined(blocks)).weights.any()
        ):
            return
        flat_bins = steps.bins.T.ravel()
        window_ends = np.flatnonzero(steps.weights)
        windows = sliding_window_view(flat_bins, self.input_count)
        row_hashes = steps.draws[window_ends]
        for tree_idx, tree in enumerate(self.trees):
            multiplier = np.uint64(
                2 * int(np.random.default_rng([SEED, tree_idx]).integers(2**63)) + 1
            )
            sample_counts = np.searchsorted(
                _AT_MOST, (row_hashes * multiplier >> np.uint64(40)) / 2**24
            )
            sampled_ends = window_ends[sample_counts > 0]
            sample_counts = sample_counts[sample_counts > 0]
            starts = (sampled_ends + 1) * len(steps.bins) - self.input_count
            nodes = np.zeros(len(sampled_ends), np.intp)
            for features, thresholds in zip(tree.inputs, tree.cuts):
                nodes += nodes + (
                    flat_bins[starts + features[nodes]] > thresholds[nodes]
                )
            for node in self.open_nodes[tree_idx]:
                if len(rows := np.flatnonzero(nodes == node)):
                    features = self._inputs(tree_idx, node)
                    sums = self._added(
                        windows,
                        features,
                        starts[rows],
                        sample_counts[rows],
                        steps.labels[sampled_ends[rows]],
                    )
                    yield pa.RecordBatch.from_pydict(
                        {"tree": [tree_idx], "node": [node], "sums": [sums.tobytes()]}
                    )

    def best_split(self, partials: pa.Table) -> pa.Table:
        """Merge a node's partial histograms and return the split that most reduces Gini impurity or squared error."""
        tree_idx = partials["tree"][0].as_py()
        node = partials["node"][0].as_py()
        sums = sum(
            np.frombuffer(blob.as_buffer(), float if self.classes else complex)
            for blob in partials["sums"]
        )
        left_sums = sums.reshape(-1, self.classes or 1, self.bins).cumsum(axis=2)
        child_sums = np.stack([left_sums, left_sums[..., -1:] - left_sums])
        counts = child_sums.real.sum(axis=2)
        totals = child_sums if self.classes else child_sums.imag
        split_scores = ((totals**2).sum(axis=2) / np.maximum(counts, 1)).sum(axis=0)
        gains = (split_scores - split_scores[0, -1]) * (
            counts.min(axis=0) >= self.min_leaf_rows
        )
        feature_pos, threshold = np.unravel_index(gains.argmax(), gains.shape)
        if (gain := gains[feature_pos, threshold]) > 0:
            leaf_values = (
                totals[:, feature_pos, :, threshold]
                / counts[:, feature_pos, threshold, None]
            )
        else:
            gain = 0.0
            threshold = MAX_BINS - 1
            leaf_values = np.tile(totals[0, 0, :, -1] / counts[0, 0, -1], (2, 1))
        split = {
            "input": int(self._inputs(tree_idx, node)[feature_pos]),
            "cut": int(threshold),
            "gain": float(gain),
        }
        return pa.Table.from_pylist(
            [{"tree": tree_idx, "node": node, **split, "answers": leaf_values.tolist()}]
        )

    def _inputs(self, tree_idx: int, node: int) -> np.ndarray:
        """Deterministically sample a third of the features as the node's split candidates."""
        rng = np.random.default_rng(
            [SEED, tree_idx, 2 ** len(self.trees[tree_idx].cuts) + node]
        )
        return np.sort(
            rng.permutation(self.input_count)[: math.ceil(self.input_count / 3)]
        )

    def _added(
        self,
        windows: np.ndarray,
        inputs: np.ndarray,
        starts: np.ndarray,
        sample_counts: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        increments = (
            sample_counts.astype(float)
            if self.classes
            else sample_counts * (1 + 1j * labels)
        )
        sums = np.zeros((self.classes or 1, len(inputs) * self.bins), increments.dtype)
        offsets = np.arange(len(inputs)) * self.bins
        for label, histogram in enumerate(sums):
            rows = (
                np.flatnonzero(labels == label)
                if self.classes
                else np.arange(len(labels))
            )
            for batch_start in range(0, len(rows), WINDOWS_AT_ONCE):
                batch_rows = rows[batch_start : batch_start + WINDOWS_AT_ONCE]
                cell_indices = (
                    windows[starts[batch_rows]].take(inputs, axis=1) + offsets
                )
                np.add.at(
                    histogram,
                    cell_indices.ravel(),
                    increments[batch_rows].repeat(len(inputs)),
                )
        return sums.reshape(-1, len(inputs), self.bins).swapaxes(0, 1)


def _build_blocks(
    steps: DataFrame, train: Period, length: int, edges: list[np.ndarray], summary: Row
) -> DataFrame:
    """Partition steps by symbol, then sort and bin them into blocks. Steps that end a training window get weight 1."""
    # Quantize labels to a power-of-two step coarse enough to make their sums exact in any summation order.
    quant_step = 2.0 ** (math.frexp(summary.weight * summary.magnitude)[1] - 48)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, *rest = (
                batch[name].to_numpy() for name in ("label", "weight", "draw")
            )
            yield Block(
                False,
                bin_features(batch["inputs"], edges),
                np.rint(labels / quant_step) * quant_step,
                *rest,
                np.empty(0),
            ).row()

    has_full_window = expr(f"row_number() OVER ({SESSION_WINDOW_SPEC}) >= {length}")
    columns = {
        "inputs": vector_to_array(col(FEATURES)),
        "label": "label",
        "weight": (has_full_window & (col("trading_date") >= train.start)).cast(
            "double"
        ),
        "draw": xxhash64(*SESSION_KEY),
    }
    parallelism = steps.sparkSession.sparkContext.defaultParallelism
    partitioned_df = steps.repartition(
        parallelism * math.ceil(summary.weight / MAX_TASK_STEPS / parallelism), "symbol"
    )
    sorted_df = partitioned_df.select(
        *SESSION_KEY, *to_aliased_columns(columns)
    ).sortWithinPartitions(*SESSION_KEY)
    return sorted_df.select(*columns).mapInArrow(encode_blocks, BLOCK_SCHEMA)


def _deepened(tree: Tree, splits: Sequence[Row], params: RandomForestParams) -> Tree:
    """Return the tree extended by one level. Children of an unsplit node inherit its prediction."""
    num_nodes = 2 ** len(tree.cuts)
    features = np.zeros(num_nodes, int)
    thresholds = np.full(num_nodes, MAX_BINS - 1)
    values = tree.values.repeat(2, axis=1)
    for split in splits:
        features[split.node], thresholds[split.node] = split.input, split.cut
        values[:, 2 * split.node : 2 * split.node + 2] = (
            np.transpose(split.answers) / params.trees
        )
    return Tree((*tree.inputs, features), (*tree.cuts, thresholds), values)
