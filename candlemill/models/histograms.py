"""NumPy kernels for gradient boosting: per-task losses and histograms over blocks of binned rows."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_BINS = 256
BLOCK_SCHEMA = "held_out boolean, bins binary, labels binary, weights binary, draws binary, scores binary"

# Target block size: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
WORKING_ROWS = 30_000

# Maximum number of cells per output in a joint histogram shared by several growing trees.
MAX_JOINT_CELLS = 500_000

# Up to this many nodes per level, evaluating every split on all rows is faster than looking up each row's split.
MAX_SCANNED_NODES = 32


@dataclass(frozen=True)
class Tree:
    """A binary tree with full levels. Node ``n`` routes a row to child ``2n + 1`` if its bin exceeds the threshold.

    Unsplit nodes have a threshold in ``cuts`` that no bin exceeds. ``values`` holds the leaf values per output.
    """

    inputs: tuple[np.ndarray, ...] = ()
    cuts: tuple[np.ndarray, ...] = ()
    values: np.ndarray | None = None

    def nodes(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        num_rows = bins.shape[1]
        nodes = np.zeros(num_rows, np.uint8)
        for features, thresholds in zip(self.inputs, self.cuts):
            if len(thresholds) <= MAX_SCANNED_NODES:
                goes_right = np.zeros(num_rows, bool)
                for node, (feature, threshold) in enumerate(
                    zip(features.tolist(), thresholds.tolist())
                ):
                    goes_right |= (nodes == node) & (bins[feature] > threshold)
            else:
                nodes = nodes.astype(np.intp)
                goes_right = bins.ravel().take(
                    (features * num_rows).take(nodes) + np.arange(num_rows)
                ) > thresholds.take(nodes)
            nodes += nodes + goes_right.view(np.uint8)
        return nodes


@dataclass(frozen=True)
class GrowingTree:
    """A tree under construction, with its candidate features and an odd hash multiplier for row sampling."""

    tree: Tree
    inputs: np.ndarray
    multiplier: int
    leaves: int = 1


@dataclass(frozen=True)
class Loss:
    """Squared error for regression, or natural log loss for zero-indexed class labels.

    Each row has one raw score per output. Binary classification uses a single output, the log-odds. Multiclass
    classification uses one output per class, with probabilities given by the softmax.

    Gradients and Hessians are quantized to power-of-two steps coarse enough to make all their sums exact, so the
    fitted trees do not depend on how the rows are partitioned.
    """

    classifies: bool
    outputs: int
    slope_unit: float
    curvature_unit: float

    def of(self, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Compute the loss of each row."""
        if not self.classifies:
            return (labels - scores[0]) ** 2
        log_normalizer = (
            np.logaddexp(0, scores[0])
            if self.outputs == 1
            else np.logaddexp.reduce(scores)
        )
        return log_normalizer - (self._targets(labels) * scores).sum(axis=0)

    def derivatives(self, block: "Block") -> tuple[np.ndarray, np.ndarray]:
        """Return the weighted negative gradients (residuals) and Hessians, indexed by output and row."""
        predictions = chances(block.scores) if self.classifies else block.scores
        neg_gradients = block.weights * (self._targets(block.labels) - predictions)
        hessians = (
            block.weights * predictions * (1 - predictions)
            if self.classifies
            else block.weights[None]
        )
        if self.outputs > 1:
            # Updating all classes at once would otherwise overshoot by this factor (Friedman, 2001).
            hessians *= self.outputs / (self.outputs - 1)
        return _quantize(neg_gradients, self.slope_unit), _quantize(
            hessians, self.curvature_unit
        )

    def _targets(self, labels: np.ndarray) -> np.ndarray:
        return (
            labels[None]
            if self.outputs == 1
            else labels == np.arange(self.outputs)[:, None]
        )


@dataclass(frozen=True)
class Block:
    """A batch of either training or validation rows. ``bins`` is indexed by feature and ``scores`` by output."""

    held_out: bool
    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    draws: np.ndarray
    scores: np.ndarray

    @classmethod
    def read(cls, batches: Iterable[pa.RecordBatch]) -> Iterable["Block"]:
        """Deserialize one block from each ``BLOCK_SCHEMA`` row."""
        dtypes = (np.uint8, np.float64, np.float64, np.uint64, np.float64)
        for held_out, *blobs in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            bins, labels, *rest, scores = (
                np.frombuffer(blob.as_buffer(), dtype)
                for blob, dtype in zip(blobs, dtypes)
            )
            yield cls(
                held_out.as_py(),
                bins.reshape(-1, len(labels)),
                labels,
                *rest,
                scores.reshape(-1, len(labels)),
            )

    @classmethod
    def joined(cls, blocks: Sequence["Block"]) -> "Block":
        """Concatenate blocks in order. All must have the same ``held_out`` value."""
        held_out, *arrays = zip(*(vars(block).values() for block in blocks))
        return cls(held_out[0], *(np.concatenate(chunks, axis=-1) for chunks in arrays))

    def row(self) -> pa.RecordBatch:
        """Serialize the block as a single ``BLOCK_SCHEMA`` row."""
        arrays = {
            name: [array.tobytes()]
            for name, array in vars(self).items()
            if name != "held_out"
        }
        return pa.RecordBatch.from_pydict({"held_out": [self.held_out], **arrays})

    def after(self, trees: Sequence[Tree]) -> "Block":
        """Return a copy of the block with the predictions of ``trees`` added to its scores."""
        return replace(self, scores=predict_raw_scores(trees, self.bins, self.scores))


class _JointHistogram:
    """Derivative sums by feature, bin and combination of nodes across several growing trees.

    Each row is accumulated once for the whole group, and per-tree histograms are recovered by marginalizing. The
    negative gradient and Hessian are packed into a complex number so that one addition updates both.
    """

    def __init__(
        self, growing_trees: Sequence[GrowingTree], outputs: int, num_bins: int
    ):
        self.saplings = growing_trees
        self.inputs = np.unique(
            np.concatenate([growing_tree.inputs for growing_tree in growing_trees])
        )
        self.sums = np.zeros(
            (
                len(self.inputs),
                outputs,
                *map(_count_node_slots, growing_trees),
                num_bins,
            ),
            complex,
        )

    def add(self, block: Block, derivatives: np.ndarray, sampling: float) -> None:
        """Accumulate a block's rows. Rows not sampled for a tree go in slot 0, before that tree's first node."""
        slots = np.zeros(len(block.labels), np.uint32)
        for growing_tree in self.saplings:
            is_sampled = block.draws * np.uint64(growing_tree.multiplier) >> np.uint64(
                40
            ) < math.ceil(sampling * 2**24)
            slots *= _count_node_slots(growing_tree)
            slots += ((growing_tree.tree.nodes(block.bins) + 1) * is_sampled).astype(
                np.uint32
            )
        offsets = slots.astype(np.intp) * self.sums.shape[-1]
        cell_indices = np.empty_like(offsets)
        for feature, sums_by_output in zip(
            self.inputs, self.sums.reshape(*self.sums.shape[:2], -1)
        ):
            np.add(offsets, block.bins[feature], out=cell_indices)
            for sums, output_derivatives in zip(sums_by_output, derivatives):
                np.add.at(sums, cell_indices, output_derivatives)

    def histograms(self) -> Iterator[np.ndarray]:
        """Yield each tree's flattened histogram, ordered by feature, derivative, output, node and bin."""
        axes = range(2, 2 + len(self.saplings))
        for tree_axis, growing_tree in zip(axes, self.saplings):
            marginal = self.sums.sum(
                axis=tuple(axis for axis in axes if axis != tree_axis)
            )
            sampled_sums = marginal[
                np.searchsorted(self.inputs, growing_tree.inputs), :, 1:
            ]
            yield np.stack([sampled_sums.real, sampled_sums.imag], axis=1).ravel()


def compute_losses_and_histograms(
    blocks: Iterable[Block],
    loss: Loss,
    growing_trees: Sequence[GrowingTree],
    sampling: float,
    bins: int,
) -> np.ndarray:
    """Return a flat array of the total training and validation losses, followed by each growing tree's histogram."""
    groups: list[list[GrowingTree]] = []
    for tree in growing_trees:
        if (
            not groups
            or math.prod(map(_count_node_slots, [*groups[-1], tree]))
            * bins
            * len(tree.inputs)
            > MAX_JOINT_CELLS
        ):
            groups.append([])
        groups[-1].append(tree)
    losses = np.zeros(2)
    joint_histograms = [_JointHistogram(group, loss.outputs, bins) for group in groups]
    for block in blocks:
        losses[int(block.held_out)] += (
            block.weights * loss.of(block.labels, block.scores)
        ).sum()
        if not block.held_out:
            derivatives = np.empty(block.scores.shape, complex)
            derivatives.real, derivatives.imag = loss.derivatives(block)
            for joint in joint_histograms:
                joint.add(block, derivatives, sampling)
    return np.concatenate(
        [
            losses,
            *(
                histogram
                for joint in joint_histograms
                for histogram in joint.histograms()
            ),
        ]
    )


def compute_staged_losses(
    block: Block, loss: Loss, trees: Sequence[Tree]
) -> np.ndarray:
    """Return the block's total loss after 0, 1, 2, ... additional trees, evaluating each tree only once."""
    stages = accumulate(
        trees,
        lambda scores, tree: predict_raw_scores([tree], block.bins, scores),
        initial=block.scores,
    )
    return np.array(
        [(block.weights * loss.of(block.labels, scores)).sum() for scores in stages]
    )


def coalesce_blocks(blocks: Iterable[Block]) -> Iterator[Block]:
    """Merge small blocks to about ``WORKING_ROWS`` rows each, keeping training and validation rows separate."""
    pending: dict[bool, list[Block]] = {}
    for block in blocks:
        pending.setdefault(block.held_out, []).append(block)
        if (
            sum(len(buffered.labels) for buffered in pending[block.held_out])
            >= WORKING_ROWS
        ):
            yield Block.joined(pending.pop(block.held_out))
    yield from map(Block.joined, pending.values())


def histogram_size(sapling: GrowingTree, loss: Loss, num_bins: int) -> int:
    """Return the length of the flattened histogram used to choose the tree's next level of splits."""
    return (
        len(sapling.inputs) * 2 * loss.outputs * 2 ** len(sapling.tree.cuts) * num_bins
    )


def bin_features(vectors: pa.Array, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return bin indices by feature and row. A value's bin index is the number of bin edges below it."""
    columns = vectors.flatten().to_numpy().reshape(-1, len(edges)).T
    return np.array(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, columns)
        ],
        np.uint8,
    )


def predict_raw_scores(
    trees: Sequence[Tree], bins: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return ``start`` plus the leaf values from all trees, indexed by output and row."""
    scores = start.copy()
    for tree in trees:
        scores += tree.values.take(tree.nodes(bins), axis=1)
    return scores


def initial_scores(base_scores: Sequence[float], rows: int) -> np.ndarray:
    """Repeat each output's base score for every row."""
    return np.outer(base_scores, np.ones(rows))


def chances(scores: np.ndarray) -> np.ndarray:
    """Convert raw scores to probabilities with an overflow-safe sigmoid (one output) or softmax (several)."""
    return (
        (1 + np.tanh(scores / 2)) / 2
        if len(scores) == 1
        else np.exp(scores - np.logaddexp.reduce(scores))
    )


def _count_node_slots(sapling: GrowingTree) -> int:
    """Count the tree's histogram slots: one per node below its last level, plus one for unsampled rows."""
    return 2 ** len(sapling.tree.cuts) + 1


def _quantize(values: np.ndarray, step_size: float) -> np.ndarray:
    return np.rint(values / step_size) * step_size
