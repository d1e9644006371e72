"""Tests comparing the histograms of a boosting pass with a naive per-tree aggregation."""

import numpy as np
import pytest

from candlemill.models import histograms
from candlemill.models.histograms import (
    Block,
    Loss,
    GrowingTree,
    Tree,
    coalesce_blocks,
    compute_losses_and_histograms,
)
from candlemill.models.specs import OUTPERFORMANCE_MODEL, RETURN_MODEL, RISK_MODEL

INPUTS, BINS = 5, 16


def make_random_tree(rng: np.random.Generator, depth: int) -> Tree:
    features, thresholds = (
        tuple(rng.integers(0, high, 2**level) for level in range(depth))
        for high in (INPUTS, BINS)
    )
    return Tree(features, thresholds)


def traverse_tree(tree: Tree, row: np.ndarray) -> int:
    node = 0
    for features, thresholds in zip(tree.inputs, tree.cuts):
        node = 2 * node + int(row[features[node]] > thresholds[node])
    return node


@pytest.mark.parametrize("depth", [0, 3, 6, 9])
def test_node_assignment_matches_naive_traversal(depth):
    rng = np.random.default_rng(depth)
    tree = make_random_tree(rng, depth)
    bins = rng.integers(0, BINS, (INPUTS, 300), np.uint8)
    assert tree.nodes(bins).tolist() == [traverse_tree(tree, row) for row in bins.T]


@pytest.mark.parametrize("outputs", [1, 3])
@pytest.mark.parametrize("joint_cells", [1, 3_000, 500_000])
def test_joint_histograms_exactly_match_per_tree_histograms(
    monkeypatch, outputs, joint_cells
):
    monkeypatch.setattr(histograms, "MAX_JOINT_CELLS", joint_cells)
    monkeypatch.setattr(histograms, "WORKING_ROWS", 70)
    rng = np.random.default_rng(0)
    loss = Loss(True, outputs, 2.0**-30, 2.0**-30)

    def make_random_block(is_holdout: bool) -> Block:
        bins = rng.integers(0, BINS, (INPUTS, 40), np.uint8)
        labels = rng.integers(0, max(outputs, 2), 40)
        draws = rng.integers(0, 2**64, 40, np.uint64)
        scores = rng.normal(size=(outputs, 40))
        return Block(
            is_holdout, bins, labels.astype(float), rng.uniform(1, 2, 40), draws, scores
        )

    blocks = list(map(make_random_block, (False, True, False, False, True)))
    growing_trees = [
        GrowingTree(
            make_random_tree(rng, depth),
            np.sort(rng.permutation(INPUTS)[:3]),
            2 * depth + 3,
        )
        for depth in (3, 2, 1, 0)
    ]
    expected = [
        np.zeros((3, 2, outputs, 2 ** len(growing_tree.tree.cuts), BINS))
        for growing_tree in growing_trees
    ]
    train, holdout = (
        Block.joined([block for block in blocks if block.held_out == is_holdout])
        for is_holdout in (False, True)
    )
    for row, draw, derivatives in zip(
        train.bins.T, train.draws.tolist(), np.moveaxis(loss.derivatives(train), -1, 0)
    ):
        for growing_tree, histogram in zip(growing_trees, expected):
            if draw * growing_tree.multiplier % 2**64 >> 40 < 0.7 * 2**24:
                for i, feature_index in enumerate(growing_tree.inputs):
                    histogram[
                        i,
                        :,
                        :,
                        traverse_tree(growing_tree.tree, row),
                        row[feature_index],
                    ] += derivatives

    actual = compute_losses_and_histograms(
        coalesce_blocks(blocks), loss, growing_trees, 0.7, BINS
    )
    assert (
        actual[2:].tolist()
        == np.concatenate([histogram.ravel() for histogram in expected]).tolist()
    )
    assert actual[:2] == pytest.approx(
        [
            split.weights @ loss.of(split.labels, split.scores)
            for split in (train, holdout)
        ]
    )


@pytest.mark.parametrize(
    ("spec", "tables"), [(RETURN_MODEL, 2), (OUTPERFORMANCE_MODEL, 1), (RISK_MODEL, 1)]
)
def test_learning_curve_pass_aggregates_rows_once_per_joint_histogram(
    monkeypatch, spec, tables
):
    rng = np.random.default_rng(0)
    params = spec.boosting
    row_counts = []
    monkeypatch.setattr(
        histograms._JointHistogram,
        "add",
        lambda _, block, *__: row_counts.append(len(block.labels)),
    )
    bins = rng.integers(0, BINS, (len(spec.inputs), 40), np.uint8)
    block = Block(
        False,
        bins,
        np.zeros(40),
        np.ones(40),
        np.zeros(40, np.uint64),
        np.zeros((1, 40)),
    )
    features = params.estimator()._sapling(0, len(spec.inputs)).inputs
    growing_trees = [
        GrowingTree(make_random_tree(rng, depth), features, 1)
        for depth in reversed(range(params.depth))
    ]
    compute_losses_and_histograms(
        [block], Loss(False, 1, 1.0, 1.0), growing_trees, params.sampling, params.bins
    )
    assert row_counts == [40] * tables
