"""Gradient-boosted trees trained from checkpointed residuals, with one pass over the data per tree.

Rows are binned once into a scratch table that also stores their scores. In each pass, tasks aggregate the loss and the
residual histograms, from which the splits are chosen. The table is periodically checkpointed with the updated scores,
so no tree is ever fitted twice, and losing an executor only requires rereading its part of that table.

Each tree level needs a pass, so trees are pipelined: several grow at once, each one level behind the previous one. A
tree's upper splits use stale residuals that omit the last few trees, which matters little at a small learning rate. Its
final splits and all its leaf values, which are Newton steps, are fitted on the residuals of all earlier trees.

Held-out rows are included in these passes only for early stopping. Otherwise one final pass computes their loss curve.

Multiclass models use shared trees with one leaf value per class. They need no more passes or stored tables than binary
models, and early stopping uses the joint loss of all classes.

MLlib's boosting takes several jobs per tree, cannot be resumed or truncated, and has no multiclass support.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from candlemill.functions.formulas import to_aliased_columns
from candlemill.models.histograms import (
    BLOCK_SCHEMA,
    MAX_BINS,
    Block,
    Loss,
    GrowingTree,
    Tree,
    bin_features,
    chances,
    initial_scores,
    coalesce_blocks,
    histogram_size,
    compute_staged_losses,
    predict_raw_scores,
    compute_losses_and_histograms,
)
from candlemill.sources.files import FileSystemClient
from candlemill.sources.scratch import materialize, rolling_table, scratch_scope

# Trees between score checkpoints. Every pass reapplies the trees added since the last checkpoint.
CHECKPOINT_INTERVAL = 25

# Bin edges are quantiles of a sample of at most this many values.
EDGE_SAMPLE_VALUES = 2_000_000

# Values per task: few enough to keep the cluster busy, but enough to amortize the per-task histogram overhead.
MIN_TASK_VALUES = 1_000_000
MAX_TASK_VALUES = 100_000_000

# Maximum number of partial sums merged by any one task or by the driver.
FAN_IN = 32

# Initial probability of a class that is absent from the training data.
UNSEEN_CLASS_PROBABILITY = 1e-12


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each tree fits the residuals on a ``sampling`` fraction of the rows and features.

    ``min_leaf_weight`` is the minimum Hessian sum per leaf, which for squared error is the total row weight. ``l2`` is
    added to that sum to shrink the leaf value. Given validation rows, training stops after ``patience`` trees without
    improvement and the model is truncated to the best iteration; if ``patience`` is unset, all trees are kept.
    """

    trees: int
    depth: int
    learning_rate: float
    max_leaves: int | None = None
    bins: int = MAX_BINS
    sampling: float = 0.8
    min_leaf_weight: float = 1.0
    l2: float = 1.0
    patience: int | None = 20
    seed: int = 42

    def __post_init__(self) -> None:
        if (
            min(self.trees, self.depth, self.sampling, self.min_leaf_weight, self.l2)
            <= 0
        ):
            raise ValueError(
                "trees, depth, sampling, min_leaf_weight and l2 must be positive"
            )
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"an input has from 2 to {MAX_BINS} bins, not {self.bins}")

    def estimator(self, classify: bool = False, classes: int = 2) -> "Booster":
        """Create an estimator with these settings. Class labels range from 0 to ``classes - 1``."""
        return Booster(self, classify, classes)


class BoostedTrees(Model):
    """A fitted ensemble. It adds a ``prediction``, or the ``probability`` of each class, to rows with ``features``.

    ``gains`` is each feature's reduction in training error. ``losses`` holds the mean training and held-out loss after
    0, 1, 2, ... trees, including those later discarded by early stopping.
    """

    chances_of = staticmethod(chances)

    def __init__(
        self,
        classifies: bool,
        edges: list[np.ndarray],
        base: list,
        trees: list[Tree],
        gains: list,
        losses: list,
    ):
        super().__init__()
        self.classifies = classifies
        self.edges = edges
        self.base = base
        self.trees = trees
        self.gains = gains
        self.losses = losses

    @classmethod
    def load(cls, folder: str) -> "BoostedTrees":
        """Load a model written by ``save``."""
        saved = FileSystemClient(SparkSession.active()).read_json(
            f"{folder}/trees.json"
        )
        trees = [
            Tree(
                tuple(map(np.array, split_features)),
                tuple(map(np.array, split_bins)),
                np.array(leaf_values),
            )
            for split_features, split_bins, leaf_values in saved["trees"]
        ]
        return cls(
            **saved | {"edges": list(map(np.array, saved["edges"])), "trees": trees}
        )

    def save(self, folder: str) -> None:
        """Write the model as JSON into a new folder."""
        trees = [
            (_to_lists(tree.inputs), _to_lists(tree.cuts), tree.values.tolist())
            for tree in self.trees
        ]
        fields = {
            name: getattr(self, name)
            for name in ("classifies", "base", "gains", "losses")
        }
        document = fields | {"edges": _to_lists(self.edges), "trees": trees}
        FileSystemClient(SparkSession.active()).write_json(
            f"{folder}/trees.json", document
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        is_classifier = self.classifies
        edges = self.edges
        base_scores = self.base
        trees = self.trees
        to_probabilities = self.chances_of

        @arrow_udf("array<double>")
        def predict(vectors: pa.Array) -> pa.Array:
            scores = predict_raw_scores(
                trees,
                bin_features(vectors, edges),
                initial_scores(base_scores, len(vectors)),
            )
            flat_outputs = (
                to_probabilities(scores) if is_classifier else scores
            ).T.ravel()
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat_outputs) + 1, len(base_scores)), flat_outputs
            )

        predicted = predict(vector_to_array(col("features")))
        if not is_classifier:
            return dataset.withColumn("prediction", predicted[0])
        probabilities = (
            predicted
            if len(base_scores) > 1
            else F.array(1 - predicted[0], predicted[0])
        )
        return dataset.withColumn("probability", array_to_vector(probabilities))


class Booster(Estimator):
    """Fits ``BoostedTrees`` on a ``features`` vector, a ``label`` and an optional ``weight`` column."""

    def __init__(
        self, settings: BoostingParams, classify: bool = False, classes: int = 2
    ):
        super().__init__()
        self.settings, self.classify = settings, classify
        self.outputs = classes if classify and classes > 2 else 1

    def fit_watching(
        self, train: DataFrame, held_out: DataFrame | None
    ) -> BoostedTrees:
        """Fit and record the ``held_out`` loss after every tree. Those rows affect the fit only via early stopping.

        Raises ``ValueError`` if the training set is empty or, for a classifier, contains only one class.
        """
        settings = self.settings
        df = prepare_fit_rows(train, held_out=False)
        df = (
            df
            if held_out is None
            else df.union(prepare_fit_rows(held_out, held_out=True))
        )
        train_stats, held_out_stats = summarize_splits(df, self.outputs)
        base_scores, loss = self._start(train_stats)
        edges = compute_bin_edges(df.filter("NOT held_out"), train_stats, settings.bins)
        early_stop_stats, eval_only_stats = (
            (held_out_stats, None) if settings.patience else (None, held_out_stats)
        )
        value_count = train_stats.value_count + (
            early_stop_stats.value_count if early_stop_stats else 0
        )
        trees, growing_trees, losses, gains = (
            [],
            [],
            [],
            np.zeros((settings.trees, len(edges))),
        )
        with rolling_table() as checkpoint:
            with scratch_scope():
                residuals = checkpoint(
                    _build_blocks(
                        df if early_stop_stats else df.filter("NOT held_out"),
                        edges,
                        base_scores,
                        value_count,
                    )
                )
            pending_trees = []
            while True:
                if len(trees) + len(growing_trees) < settings.trees:
                    growing_trees.append(
                        self._sapling(len(trees) + len(growing_trees), len(edges))
                    )
                (train_loss, held_out_loss), histograms = self._pass(
                    residuals, pending_trees, growing_trees, loss
                )
                if len(losses) == len(trees):
                    losses.append(
                        (
                            train_loss / train_stats.weight,
                            (
                                held_out_loss / early_stop_stats.weight
                                if early_stop_stats
                                else None
                            ),
                        )
                    )
                best_count = self._best_count(losses)
                if not growing_trees or len(trees) - best_count >= (
                    settings.patience or math.inf
                ):
                    break
                growing_trees = list(
                    map(self._deepened, growing_trees, histograms, gains[len(trees) :])
                )
                if len(growing_trees[0].tree.cuts) == settings.depth:
                    trees.append(growing_trees.pop(0).tree)
                    pending_trees.append(trees[-1])
                if len(pending_trees) == CHECKPOINT_INTERVAL and growing_trees:
                    residuals, pending_trees = (
                        checkpoint(_update_residuals(residuals, pending_trees)),
                        [],
                    )
        if eval_only_stats:
            with scratch_scope():
                blocks = materialize(
                    _build_blocks(
                        df.filter("held_out"),
                        edges,
                        base_scores,
                        eval_only_stats.value_count,
                    )
                )
                loss_curve = (
                    _compute_loss_curve(blocks, trees, loss) / eval_only_stats.weight
                )
            losses = [
                (train_loss, eval_loss)
                for (train_loss, _), eval_loss in zip(
                    losses, loss_curve.tolist(), strict=True
                )
            ]
        return BoostedTrees(
            self.classify,
            edges,
            base_scores,
            trees[:best_count],
            gains[:best_count].sum(0).tolist(),
            losses,
        )

    def _fit(self, dataset: DataFrame) -> BoostedTrees:
        return self.fit_watching(dataset, None)

    def _start(self, train_stats: Row | None) -> tuple[list[float], Loss]:
        """Return the optimal constant scores, rounded to remove summation-order noise, and the loss function."""
        if train_stats is None:
            raise ValueError("boosting needs training rows")
        base_scores = np.array(train_stats.means)
        if self.classify:
            if not 0 < base_scores.max() < 1:
                raise ValueError("the training rows hold only one class")
            base_scores = np.log(
                base_scores / (1 - base_scores)
                if self.outputs == 1
                else np.maximum(base_scores, UNSEEN_CLASS_PROBABILITY)
            )
        # Every sum stays well below 32 times its bound, so it fits in the 53-bit significand of a double.
        bounds = (
            train_stats.weight * (1 if self.classify else train_stats.magnitude),
            train_stats.weight,
        )
        quantization_steps = (2.0 ** (math.frexp(bound)[1] - 48) for bound in bounds)
        return base_scores.astype(np.float32).tolist(), Loss(
            self.classify, self.outputs, *quantization_steps
        )

    def _sapling(self, tree_index: int, feature_count: int) -> GrowingTree:
        rng = np.random.default_rng([self.settings.seed, tree_index])
        sampled_features = rng.permutation(feature_count)[
            : math.ceil(self.settings.sampling * feature_count)
        ]
        return GrowingTree(
            Tree(), np.sort(sampled_features), 2 * int(rng.integers(2**63)) + 1
        )

    def _pass(
        self,
        residuals: DataFrame,
        pending_trees: Sequence[Tree],
        growing_trees: Sequence[GrowingTree],
        loss: Loss,
    ) -> tuple[list[float], list[np.ndarray]]:
        """Compute the total training and held-out loss of the finished trees, and each growing tree's histograms."""
        sampling = self.settings.sampling
        bins = self.settings.bins

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            blocks = (
                block.after(pending_trees)
                for block in coalesce_blocks(Block.read(batches))
            )
            yield compute_losses_and_histograms(
                blocks, loss, growing_trees, sampling, bins
            )

        sums = _tree_sum(residuals, aggregate_partition)
        end_offsets = np.cumsum(
            [
                histogram_size(growing_tree, loss, bins)
                for growing_tree in growing_trees
            ],
            dtype=int,
        )
        return sums[:2].tolist(), np.split(sums[2:], end_offsets)

    def _deepened(
        self, growing_tree: GrowingTree, histograms: np.ndarray, gains: np.ndarray
    ) -> GrowingTree:
        """Return the tree grown by one level, and add its split gains to the per-feature ``gains`` in place."""
        settings, tree = self.settings, growing_tree.tree
        nodes = np.arange(2 ** len(tree.cuts))
        cumulative_sums = histograms.reshape(
            len(growing_tree.inputs), 2, self.outputs, len(nodes), settings.bins
        ).cumsum(axis=-1)
        left = np.moveaxis(cumulative_sums, 0, -2).reshape(
            2, self.outputs, len(nodes), -1
        )
        parent = left[..., -1:]
        right = parent - left

        def leaf_gain(sums: np.ndarray) -> np.ndarray:
            return (sums[0] ** 2 / (sums[1] + settings.l2)).sum(axis=0)

        is_valid_split = (
            np.minimum(left[1].sum(axis=0), right[1].sum(axis=0))
            >= settings.min_leaf_weight
        )
        candidate_gains = (
            leaf_gain(left) + leaf_gain(right) - leaf_gain(parent)
        ) * is_valid_split
        best_gains = candidate_gains.max(axis=1)
        remaining_leaves = (settings.max_leaves or math.inf) - growing_tree.leaves
        should_split = (best_gains > 0) & (
            np.argsort(np.argsort(-best_gains, kind="stable")) < remaining_leaves
        )
        best_splits = np.where(
            should_split, candidate_gains.argmax(axis=1), settings.bins - 1
        )
        split_features = growing_tree.inputs[best_splits // settings.bins]
        split_bins = best_splits % settings.bins
        np.add.at(gains, split_features, best_gains * should_split)
        children = np.stack(
            [left[..., nodes, best_splits], right[..., nodes, best_splits]], axis=-1
        )
        negative_gradients, hessians = children.reshape(2, self.outputs, -1)
        leaf_values = (
            settings.learning_rate * negative_gradients / (hessians + settings.l2)
        )
        grown_tree = Tree(
            (*tree.inputs, split_features), (*tree.cuts, split_bins), leaf_values
        )
        return replace(
            growing_tree,
            tree=grown_tree,
            leaves=growing_tree.leaves + int(should_split.sum()),
        )

    def _best_count(self, losses: list[tuple[float, float | None]]) -> int:
        """Return the number of finished trees to keep."""
        held_out_losses = [loss for _, loss in losses[1:] if loss is not None]
        return (
            1 + int(np.argmin(held_out_losses))
            if held_out_losses and self.settings.patience
            else len(losses) - 1
        )


def prepare_fit_rows(df: DataFrame, held_out: bool) -> DataFrame:
    """Select the columns needed for fitting. ``draw`` hashes a row's values, so it is independent of partitioning."""
    weight = col("weight") if "weight" in df.columns else lit(1)
    columns = {
        "label": col("label").cast("double"),
        "weight": weight.cast("double"),
        "held_out": lit(held_out),
    }
    projected = df.select(
        vector_to_array(col("features")).alias("inputs"), *to_aliased_columns(columns)
    )
    return projected.withColumn("draw", xxhash64("inputs", "label"))


def summarize_splits(df: DataFrame, output_count: int) -> tuple[Row | None, Row | None]:
    """Return the size, weighted target means and weighted label RMS of the training and held-out splits."""
    targets = (
        ["label"]
        if output_count == 1
        else [f"double(label = {class_id})" for class_id in range(output_count)]
    )
    aggregations = {
        "input_count": "max(size(inputs))",
        "value_count": "sum(size(inputs))",
        "weight": "sum(weight)",
        "means": F.array(
            *(expr(f"sum(weight * {target}) / sum(weight)") for target in targets)
        ),
        "magnitude": "sqrt(sum(weight * label * label) / sum(weight))",
    }
    stats = {
        row.held_out: row
        for row in df.groupBy("held_out")
        .agg(*to_aliased_columns(aggregations))
        .collect()
    }
    return stats.get(False), stats.get(True)


def compute_bin_edges(train: DataFrame, stats: Row, bins: int) -> list[np.ndarray]:
    """Compute quantile bin edges from the lowest-hash rows. A prefilter avoids a full sort, unless no row passes it."""

    def collect_sample(df: DataFrame) -> np.ndarray:
        vectors = (
            df.orderBy("draw")
            .limit(EDGE_SAMPLE_VALUES // stats.input_count)
            .toArrow()["inputs"]
        )
        return (
            vectors.combine_chunks().flatten().to_numpy().reshape(-1, stats.input_count)
        )

    sample = collect_sample(
        train.filter(
            col("draw") / 2.0**64 + 0.5 <= EDGE_SAMPLE_VALUES / stats.value_count
        )
    )
    sorted_sample = np.sort(
        (
            sample
            if len(sample)
            else collect_sample(train.select("inputs", "draw").distinct())
        ),
        axis=0,
    )
    return list(
        map(np.unique, sorted_sample[np.arange(1, bins) * len(sorted_sample) // bins].T)
    )


def _build_blocks(
    df: DataFrame, edges: list[np.ndarray], base_scores: list[float], value_count: int
) -> DataFrame:
    """Bin rows into blocks before repartitioning, which reduces the shuffle to a quarter of the bytes.

    The blocks are materialized first, since a retried task could split its rows into different blocks.
    """

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_held_out = batch["held_out"].to_numpy(zero_copy_only=False)
            for held_out in np.unique(is_held_out).tolist():
                subset = batch.filter(is_held_out == held_out)
                columns = (
                    subset[name].to_numpy() for name in ("label", "weight", "draw")
                )
                yield Block(
                    held_out,
                    bin_features(subset["inputs"], edges),
                    *columns,
                    initial_scores(base_scores, len(subset)),
                ).row()

    cores = df.sparkSession.sparkContext.defaultParallelism
    partition_count = math.ceil(
        max(value_count / MAX_TASK_VALUES, min(cores, value_count / MIN_TASK_VALUES))
    )
    return materialize(df.mapInArrow(to_blocks, BLOCK_SCHEMA)).repartition(
        partition_count
    )


def _compute_loss_curve(
    blocks: DataFrame, trees: Sequence[Tree], loss: Loss
) -> np.ndarray:
    """Compute the total loss after 0, 1, 2, ... trees in a single pass."""
    return _tree_sum(
        blocks,
        lambda batches: (
            compute_staged_losses(block, loss, trees)
            for block in coalesce_blocks(Block.read(batches))
        ),
    )


def _update_residuals(residuals: DataFrame, trees: Sequence[Tree]) -> DataFrame:
    return residuals.mapInArrow(
        lambda batches: (block.after(trees).row() for block in Block.read(batches)),
        BLOCK_SCHEMA,
    )


def _tree_sum(
    df: DataFrame,
    map_partition: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
) -> np.ndarray:
    """Sum the arrays computed from all partitions, using tree aggregation above ``FAN_IN`` partitions."""

    def deserialize_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(value.as_buffer())
            for batch in batches
            for value in batch["sums"]
        )

    def sum_per_partition(input_df: DataFrame, to_arrays: Callable) -> DataFrame:
        def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if isinstance(total := sum(to_arrays(batches)), np.ndarray):
                yield pa.RecordBatch.from_pydict({"sums": [total.tobytes()]})

        return input_df.mapInArrow(sum_batches, "sums binary")

    partial_sums, partition_count = (
        sum_per_partition(df, map_partition),
        df.rdd.getNumPartitions(),
    )
    while partition_count > FAN_IN:
        partition_count = math.ceil(partition_count / FAN_IN)
        repartitioned = partial_sums.withColumn(
            "adder", spark_partition_id() % partition_count
        ).repartitionById(partition_count, "adder")
        partial_sums = sum_per_partition(repartitioned, deserialize_sums)
    return sum(np.frombuffer(row.sums) for row in partial_sums.collect())


def _to_lists(arrays: Iterable[np.ndarray]) -> list[list]:
    return [array.tolist() for array in arrays]
