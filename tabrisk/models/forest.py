"""Random forests persisted to shared storage, because the size of deep trees grows with the training data.

A forest is divided into fixed-size *tree groups* ("groves" in field and column names). Each group is assigned its own
random sample of the training rows. Tasks train the groups for all hyperparameter settings and folds in parallel and
write them to a table, and scoring tasks read them back one at a time. No machine has to hold a whole forest in memory,
regardless of data size.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tabrisk.credit import LABEL_COLUMN, PROBABILITY_COLUMN
from tabrisk.errors import ModelError
from tabrisk.models.additive import SHARE
from tabrisk.models.bins import DEFAULT_NUM_BINS, FeatureBins, fit_bins
from tabrisk.models.classifiers import get_hyperparameters
from tabrisk.models.ensemble import MAX_NODES, Node, TreeEnsemble
from tabrisk.models.gini import (
    LEAF,
    FlatTree,
    TreeParams,
    grow_tree,
    predict_leaf_values,
)
from tabrisk.models.preprocessing import Preprocessor
from tabrisk.models.training_set import TrainingSet
from tabrisk.operators.reshape import replace_non_finite_with_null
from tabrisk.operators.sampling import SEED
from tabrisk.runtime import new_run_dir
from tabrisk.sources.storage import child, qualify_path
from tabrisk.sources.task_files import resolve_filesystem

TREES_PER_GROUP = 25

# Depth limit applied when depth is "unlimited".
MAX_DEPTH = 30

# A scoring task caches a forest in memory if its files total at most this size; otherwise it rereads them per batch.
CACHED_FILE_BYTES = 32 << 20

_TREE_SCHEMA = "tree_id int, split array<int>, child array<int>, cover array<int>, value array<double>, gains array<double>"


@dataclass(frozen=True)
class RandomForestLearner:
    """Learner for Gini trees on bootstrap samples; ``features`` is the fraction considered per node, or 'sqrt'.

    Numeric features are split at the edges of ``bins`` quantile bins. Each tree group trains on its own sample of at
    most ``grove_rows`` rows, which bounds tree size. Bins and class weights are computed from all rows.
    """

    trees: int = 300
    depth: int | str = "unlimited"
    min_leaf: int = 1
    features: float | str = "sqrt"
    class_weight: str = "none"
    bins: int = DEFAULT_NUM_BINS
    grove_rows: int = 200_000
    seed: int = SEED

    name = "random_forest"

    @property
    def settings(self) -> dict:
        return get_hyperparameters(self, unless_default=["bins", "grove_rows", "seed"])

    def rule(self, training_set: TrainingSet, num_features: int) -> TreeParams:
        """Resolve the per-tree training parameters for ``training_set``."""
        max_features = (
            math.isqrt(num_features)
            if self.features == "sqrt"
            else int(self.features * num_features)
        )
        class_weights = (
            training_set.balancing_weights
            if self.class_weight == "balanced"
            else (1.0, 1.0)
        )
        max_depth = MAX_DEPTH if self.depth == "unlimited" else self.depth
        return TreeParams(
            max_depth, self.min_leaf, max(max_features, 1), np.array(class_weights)
        )

    def fit(self, training_set: TrainingSet) -> "StoredForest":
        return fit_forests([training_set], [self])[0][0]


@dataclass(frozen=True)
class StoredForest:
    """A forest stored as one Parquet row per tree in ``folder``, which must be readable by PyArrow on the executors."""

    preprocessor: Preprocessor
    edges: dict[str, list[float]]
    trees: int
    folder: str

    importance_type = "impurity_importance"

    @property
    def columns(self) -> list[str]:
        return self.preprocessor.columns

    @cached_property
    def _bins(self) -> FeatureBins:
        return FeatureBins(self.preprocessor, self.edges)

    def _table(self) -> DataFrame:
        return SparkSession.active().read.schema(_TREE_SCHEMA).parquet(self.folder)

    @cached_property
    def importances(self) -> dict[str, float]:
        """Each feature's normalized mean decrease in impurity across trees."""
        grouped_gains = self._table().select(posexplode("gains")).groupBy("pos")
        gain_sums = dict(
            grouped_gains.agg(F.sum(col("col").cast("decimal(20, 18)"))).collect()
        )
        total_gain = sum(gain_sums.values()) or 1
        return {
            feature.name: float(gain_sums[index] / total_gain)
            for index, feature in enumerate(self._bins.features)
        }

    def copy_to(self, folder: str) -> None:
        """Write the trees to the new ``folder``, preserving their order."""
        partitioned_df = self._table().repartitionByRange(
            math.ceil(self.trees / TREES_PER_GROUP), "tree_id"
        )
        partitioned_df.sortWithinPartitions("tree_id").write.parquet(folder)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the probability of bad risk, computed as the mean leaf value across trees without a shuffle."""
        bins = self._bins
        num_trees = self.trees
        uri = qualify_path(df.sparkSession, self.folder)

        @arrow_udf("double")
        def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            filesystem, path = resolve_filesystem(uri)
            part_files = [
                info
                for info in filesystem.get_file_info(fs.FileSelector(path))
                if info.base_name.startswith("part-")
            ]
            load_trees = partial(
                _read_trees, filesystem, sorted(info.path for info in part_files)
            )
            cached_trees = (
                list(load_trees())
                if sum(info.size for info in part_files) <= CACHED_FILE_BYTES
                else None
            )
            for batch in batches:
                binned = bins.of(pa.RecordBatch.from_struct_array(batch))
                prediction_sum = np.zeros(len(batch))
                trees_read = 0
                for trees_read, tree in enumerate(cached_trees or load_trees(), 1):
                    prediction_sum += predict_leaf_values(binned, *tree, bins)
                if trees_read != num_trees:
                    raise ModelError(
                        f"The forest in {uri} has {trees_read} of its {num_trees} trees"
                    )
                yield pa.array(prediction_sum / num_trees)

        return self.preprocessor.inputs(df).withColumn(
            PROBABILITY_COLUMN, predict_probability(struct(*self.columns))
        )

    def explainer(self) -> TreeEnsemble:
        """Convert the forest to an equivalent :class:`TreeEnsemble`, or raise ``ModelError`` if it is too large."""
        trees_df = self._table()
        if (num_nodes := trees_df.agg(F.sum(size("split"))).first()[0]) > MAX_NODES:
            raise ModelError(
                f"A forest of {num_nodes:,} nodes is too large to be explained"
            )
        nodes = []
        for tree in trees_df.orderBy("tree_id").collect():
            node_numbers = {0: 1}
            for index, (split, left_child, cover, value) in enumerate(
                zip(tree.split, tree.child, tree.cover, tree.value)
            ):
                if split == LEAF:
                    nodes.append(
                        Node(
                            tree.tree_id,
                            node_numbers[index],
                            cover,
                            leaf_value=value / self.trees,
                        )
                    )
                else:
                    model_input, threshold = self._bins.tests[split]
                    nodes.append(
                        Node(
                            tree.tree_id,
                            node_numbers[index],
                            cover,
                            *model_input,
                            threshold,
                        )
                    )
                    node_numbers[left_child], node_numbers[left_child + 1] = (
                        2 * node_numbers[index],
                        2 * node_numbers[index] + 1,
                    )
        return TreeEnsemble(0.0, self._bins.fill_values, nodes, unit=SHARE).explainer()


def _read_trees(
    system: fs.FileSystem, paths: Sequence[str]
) -> Iterator[list[np.ndarray]]:
    for path in paths:
        with system.open_input_file(path) as file:
            tree_table = pq.ParquetFile(file).read(
                ["split", "child", "value"], use_threads=False
            )
        for tree in zip(*tree_table.columns, strict=True):
            yield [array.values.to_numpy() for array in tree]


def fit_forests(
    training_sets: Sequence[TrainingSet], learners: Sequence[RandomForestLearner]
) -> list[list[StoredForest]]:
    """Fit learners that share the same ``bins`` in one job; the result is indexed by training set, then by learner."""
    spark = training_sets[0].examples.sparkSession
    bins_by_set = fit_bins(training_sets, learners[0].bins)
    tree_params = [
        [learner.rule(training_set, len(bins.features)) for learner in learners]
        for training_set, bins in zip(training_sets, bins_by_set)
    ]
    num_groups = math.ceil(max(learner.trees for learner in learners) / TREES_PER_GROUP)
    forest_configs = [
        (learner.trees, learner.grove_rows, learner.seed) for learner in learners
    ]
    max_group_rows = max(learner.grove_rows for learner in learners)

    def sample_rows_per_group(set_index: int, training_set: TrainingSet) -> DataFrame:
        replicated_df = training_set.examples.withColumn(
            "_grove", explode(sequence(lit(0), lit(num_groups - 1)))
        )
        hashed_df = replicated_df.withColumn(
            "_draw", shiftrightunsigned(xxhash64("_grove", *training_set.keys), 1)
        )
        sampled_df = hashed_df.filter(
            col("_draw") <= 2.0**63 * max_group_rows / training_set.size
        )
        return sampled_df.withColumn(
            "_plot", set_index * num_groups + col("_grove")
        ).drop("_grove", *training_set.keys)

    def train_tree_group(group_key: tuple, table: pa.Table) -> pa.Table:
        set_index, group_index = divmod(group_key[0].as_py(), num_groups)
        sorted_table, trees = table.sort_by("_draw"), []
        binned = bins_by_set[set_index].of(sorted_table)
        labels = sorted_table[LABEL_COLUMN].to_numpy().astype(np.int32)
        for learner_index, (params, (num_trees, row_limit, seed)) in enumerate(
            zip(tree_params[set_index], forest_configs, strict=True)
        ):
            for tree_id in range(num_trees)[
                group_index * TREES_PER_GROUP : (group_index + 1) * TREES_PER_GROUP
            ]:
                rng = np.random.default_rng([seed, tree_id])
                tree = grow_tree(
                    binned[:row_limit],
                    labels[:row_limit],
                    bins_by_set[set_index],
                    params,
                    rng,
                )
                trees.append(
                    (
                        np.int32(set_index * len(learners) + learner_index),
                        np.int32(tree_id),
                        *tree,
                    )
                )
        return pa.table(
            list(map(list, zip(*trees, strict=True))),
            ["fit", "tree_id", *FlatTree._fields],
        )

    samples_df = replace_non_finite_with_null(
        reduce(
            DataFrame.union,
            [
                sample_rows_per_group(set_index, training_set)
                for set_index, training_set in enumerate(training_sets)
            ],
        )
    )
    grouped_samples = samples_df.repartitionById(
        len(training_sets) * num_groups, "_plot"
    ).groupBy("_plot")
    folder = new_run_dir(spark, "forests")
    trees_df = grouped_samples.applyInArrow(
        train_tree_group, f"fit int, {_TREE_SCHEMA}"
    ).sortWithinPartitions("fit", "tree_id")
    trees_df.write.partitionBy("fit").parquet(folder)
    partition_folders = (
        child(folder, f"fit={fit_id}")
        for fit_id in range(len(training_sets) * len(learners))
    )
    return [
        [
            StoredForest(
                training_set.preprocessor,
                bins.edges,
                learner.trees,
                next(partition_folders),
            )
            for learner in learners
        ]
        for training_set, bins in zip(training_sets, bins_by_set, strict=True)
    ]
