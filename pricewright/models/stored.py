"""Batch scoring for random forests stored as a table with one row per tree, independent of the training library.

Each tree is a list of nodes, root first. A row goes to ``left_pos`` if its ``feature`` value is at most ``threshold``,
or if the value is missing and ``missing_left`` is set; otherwise it goes to ``right_pos``. A regressor predicts the
mean ``leaf_price`` across trees. A classifier predicts the most frequent ``leaf_move``, with ties going to the first
class in sorted order.

Trees are broadcast, so the input is never shuffled. A SQL expression with tens of thousands of branches would be too
large for the JVM to compile, so tasks traverse the trees with NumPy on Arrow batches.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.functions.missing import finite_or_null
from pricewright.models.tree_arrays import predict_leaf_values, pack_tree
from pricewright.operators.frames import union_all, pad_positions
from pricewright.storage import checkpoint, rewrite_table

# Maximum number of nodes per broadcast (about 40 MB). Larger forests are scored in multiple passes over the data.
BROADCAST_NODES = 1_000_000


class StoredForest:
    """A forest loaded from a ``tree_id, model_name, nodes`` table. ``name`` is optional if the table has one model."""

    def __init__(
        self,
        table: DataFrame,
        name: str | None = None,
        broadcast_nodes: int = BROADCAST_NODES,
    ):
        self.trees = (
            table if name is None else table.filter(F.col("model_name") == name)
        )
        tree_metadata = self.trees.select(
            "tree_id",
            "model_name",
            F.size("nodes").alias("n_nodes"),
            F.array_compact(F.array_distinct("nodes.feature")).alias("features"),
            F.array_compact(F.array_distinct("nodes.leaf_move")).alias("classes"),
        ).collect()
        if not tree_metadata:
            raise ValueError(f"No trees are stored for the model {name!r}")
        if len(model_names := {tree.model_name for tree in tree_metadata}) > 1:
            raise ValueError(f"Name one of the stored models: {sorted(model_names)}")
        self.n_trees = len(tree_metadata)
        self.features = sorted(
            {feature for tree in tree_metadata for feature in tree.features}
        )
        self.classes = sorted(
            {label for tree in tree_metadata for label in tree.classes}
        )
        self._groups = _batch_trees(
            sorted((tree.tree_id, tree.n_nodes) for tree in tree_metadata),
            broadcast_nodes,
        )
        self._last_group = self._broadcast(self._groups[-1])

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a non-null ``prediction`` column. Rows with missing features are also scored."""
        scored_df = df.withColumn(
            "_tally", F.array_repeat(F.lit(0.0), len(self.classes) or 1)
        )
        for tree_ids in self._groups[:-1]:
            scored_df = self._finish_pass(scored_df, self._broadcast(tree_ids))
        totals = F.col("_tally")
        if self.classes:
            prediction = F.lit(self.classes)[
                F.array_position(totals, F.array_max(totals)) - 1
            ]
        else:
            prediction = totals[0] / self.n_trees
        return (
            self._add_tally(scored_df, self._last_group)
            .withColumn("prediction", prediction)
            .drop("_tally")
        )

    def error_by_tree_count(self, df: DataFrame, target: str) -> DataFrame:
        """Return ``n_trees, n_rows, mse`` for the first k trees, for every k up to the size of the forest.

        Each tree is traversed once per row with a finite target, and each task emits one partial sum per k.
        """
        if self.classes:
            raise ValueError("A classifier has no squared error")
        labeled_df = df.select(
            *cols(self.features),
            finite_or_null(col(target)).alias("_label"),
            F.lit([0.0]).alias("_tally"),
        )
        labeled_df = labeled_df.filter(F.col("_label").isNotNull())
        partial_sums = []
        tree_offset = 0
        for tree_ids in self._groups[:-1]:
            broadcast_trees = self._broadcast(tree_ids)
            partial_sums.append(
                checkpoint(self._error_sums(labeled_df, broadcast_trees, tree_offset))
            )
            labeled_df = self._finish_pass(labeled_df, broadcast_trees)
            tree_offset += len(tree_ids)
        partial_sums.append(self._error_sums(labeled_df, self._last_group, tree_offset))
        return (
            pad_positions(union_all(partial_sums), self.n_trees)
            .groupBy((F.col("position") + 1).alias("n_trees"))
            .agg(
                F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
                F.try_divide(F.sum("squares"), F.sum("n_rows")).alias("mse"),
            )
        )

    def save(self, path: str, n_trees: int | None = None) -> None:
        """Overwrite the table at ``path`` with this forest, optionally limited to its first ``n_trees`` trees."""
        tree_ids = [tree_id for group in self._groups for tree_id in group][:n_trees]
        rewrite_table(self.trees.filter(F.col("tree_id") <= tree_ids[-1]), path)

    def _broadcast(self, tree_ids: Sequence[int]) -> Broadcast:
        arrow_table = (
            self.trees.filter(F.col("tree_id").between(tree_ids[0], tree_ids[-1]))
            .select("tree_id", "nodes")
            .toArrow()
        )
        nodes = arrow_table.sort_by("tree_id")["nodes"]
        # Use plain tuples so that executors can unpickle them without this package installed.
        packed_trees = [
            tuple(pack_tree(tree.values, self.features, self.classes)) for tree in nodes
        ]
        return self.trees.sparkSession.sparkContext.broadcast(packed_trees)

    def _feature_values(self) -> list[Column]:
        """Cast the features to double. A leaf-only forest has none, so a dummy column supplies the row count."""
        values = [feature.cast("double") for feature in cols(self.features)] or [
            F.lit(0.0)
        ]
        return [
            value.alias(f"feature_{position}") for position, value in enumerate(values)
        ]

    def _add_tally(self, df: DataFrame, broadcast_trees: Broadcast) -> DataFrame:
        """Accumulate tree predictions in the ``_tally`` array: vote counts per class, or a single sum of prices."""
        n_classes = len(self.classes)

        @F.arrow_udf("array<double>")
        def aggregate_predictions(*features: pa.Array) -> pa.Array:
            totals = np.zeros((len(features[0]), n_classes or 1))
            for leaf_values in predict_leaf_values(broadcast_trees.value, features):
                if n_classes:
                    totals[np.arange(len(totals)), leaf_values] += 1
                else:
                    totals[:, 0] += leaf_values
            return pa.ListArray.from_arrays(
                np.arange(0, totals.size + 1, totals.shape[1]), totals.ravel()
            )

        scored_df = df.withColumn(
            "_added", aggregate_predictions(*self._feature_values())
        )
        updated_totals = [
            F.col("_tally")[index] + F.col("_added")[index]
            for index in range(n_classes or 1)
        ]
        return scored_df.withColumn("_tally", F.array(*updated_totals)).drop("_added")

    def _finish_pass(self, df: DataFrame, broadcast_trees: Broadcast) -> DataFrame:
        """Score one group of trees and checkpoint, so that its broadcast can be released before the next pass."""
        checkpointed_df = checkpoint(self._add_tally(df, broadcast_trees))
        broadcast_trees.destroy()
        return checkpointed_df

    def _error_sums(
        self, df: DataFrame, broadcast_trees: Broadcast, tree_offset: int
    ) -> DataFrame:
        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sse = np.zeros(len(broadcast_trees.value))
            n_rows = np.zeros(len(broadcast_trees.value), np.int64)
            for batch in batches:
                label = batch["_label"].to_numpy()
                prediction_sum = batch["_total"].to_numpy()
                n_rows += len(batch)
                for index, leaf_values in enumerate(
                    predict_leaf_values(broadcast_trees.value, batch.columns[2:])
                ):
                    prediction_sum = prediction_sum + leaf_values
                    sse[index] += np.square(
                        label - prediction_sum / (tree_offset + index + 1)
                    ).sum()
            position = np.arange(len(sse), dtype=np.int32) + tree_offset
            yield pa.record_batch(
                {"position": position, "n_rows": n_rows, "squares": sse}
            )

        input_df = df.select(
            "_label", F.col("_tally")[0].alias("_total"), *self._feature_values()
        )
        return input_df.mapInArrow(
            sum_squared_errors, "position int, n_rows bigint, squares double"
        )


def _batch_trees(
    tree_sizes: Sequence[tuple[int, int]], max_nodes: int
) -> list[list[int]]:
    """Group ``(tree_id, n_nodes)`` pairs into ID batches of up to ``max_nodes`` nodes. A larger tree gets its own."""
    batches = []
    remaining_capacity = 0
    for tree_id, n_nodes in tree_sizes:
        if not batches or n_nodes > remaining_capacity:
            batches.append([])
            remaining_capacity = max_nodes
        batches[-1].append(tree_id)
        remaining_capacity -= n_nodes
    return batches
