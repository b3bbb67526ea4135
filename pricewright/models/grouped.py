"""Train one forest per group, such as a product category, for groups of any size.

Training each group in a single task would fail on skewed data, such as a category with a third of all sales. Instead,
the rows are written once, partitioned by group, and each group gets a distributed fit that reads only its own files and
uses as many tasks as its size requires. Fits run concurrently, largest first. All other steps are batched across groups.
"""

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.models.examples import Summary, summary_columns
from pricewright.models.persistence import load_model
from pricewright.models.scoring import TableModel
from pricewright.models.stored import BROADCAST_NODES, StoredForest
from pricewright.models.training import ForestSettings, train_forest
from pricewright.models.tree_arrays import predict_leaf_values, pack_tree
from pricewright.operators.frames import create_local_table
from pricewright.operators.lookup import join_lookup_tables
from pricewright.operators.splitting import TRAIN
from pricewright.session import run_concurrently
from pricewright.sources.catalog import SCHEMAS
from pricewright.storage import checkpoint, materialise, create_scratch_path

_UNGROUPED = "ungrouped"


def train_per_group(
    df: DataFrame,
    group_col: str,
    features: Sequence[str],
    target: str,
    models_path: str,
    settings: ForestSettings = ForestSettings(),
    broadcast_nodes: int = BROADCAST_NODES,
) -> DataFrame:
    """Fit a forest on the training rows of each ``group_col`` value, treating null as its own group.

    Overwrites ``models_path`` with a single table of all trees. ``df`` must have the ``split`` column added by
    ``train_val_split``. Returns the validation rows with their group's ``n_train`` and a ``prediction``, which is null
    for groups with no training rows. Groups are processed in batches that fit within ``broadcast_nodes``, with one job
    to save and one job to score each batch.
    """
    spark = df.sparkSession
    model_name = F.col("_model")
    is_train = F.col("split") == TRAIN
    keyed_df = df.withColumn(
        "_model",
        F.coalesce(F.sha2(col(group_col).cast("string"), 256), F.lit(_UNGROUPED)),
    )
    partitioned_df = materialise(keyed_df.hint("rebalance", "_model"), "_model")
    summaries_df = checkpoint(
        partitioned_df.filter(is_train)
        .groupBy(model_name)
        .agg(*summary_columns(features, target))
    )
    if summaries_df.isEmpty():
        raise ValueError("No training row remains")
    validation_df = join_lookup_tables(
        partitioned_df.filter(~is_train),
        {"_model": summaries_df.select(model_name, F.col("n_rows").alias("n_train"))},
    )

    def fit_group(row: Row) -> list[dict]:
        model = train_forest(
            partitioned_df.filter(is_train & (model_name == row[0])),
            features,
            target,
            settings,
            Summary(*row[1:]),
        )
        return [
            {"tree_id": tree_id, "model_name": row[0], "nodes": nodes}
            for tree_id, nodes in enumerate(model.stored_trees())
        ]

    pending_groups = summaries_df.orderBy(F.desc("n_rows")).toLocalIterator()
    groups_per_batch = max(
        broadcast_nodes // (settings.n_trees * 2 ** (settings.max_depth + 1)), 1
    )
    scored_path = create_scratch_path(spark, "scored")
    mode = "overwrite"
    while batch := list(islice(pending_groups, groups_per_batch)):
        forests = run_concurrently(spark, [partial(fit_group, row) for row in batch])
        trees_df = create_local_table(
            spark,
            [tree for forest in forests for tree in forest],
            SCHEMAS["model_trees"],
        )
        batch_df = validation_df.filter(model_name.isin([row[0] for row in batch]))
        if len(batch) > 1:
            scored_df = _score_by_group(batch_df, trees_df, features)
        else:
            scored_df = StoredForest(
                trees_df, broadcast_nodes=broadcast_nodes
            ).transform(batch_df)
        trees_df.write.parquet(models_path, mode)
        scored_df.write.parquet(scored_path, mode)
        mode = "append"

    unscored_df = validation_df.filter(F.col("n_train").isNull()).fillna(0, ["n_train"])
    return (
        spark.read.parquet(scored_path)
        .unionByName(unscored_df, allowMissingColumns=True)
        .drop("_model", "split")
    )


def load_group_model(
    spark: SparkSession, models_path: str, group_value: str | int | None
) -> TableModel:
    """Load the forest that :func:`train_per_group` saved for one group, named by a path-safe hash of its value."""
    model_name = (
        _UNGROUPED
        if group_value is None
        else hashlib.sha256(str(group_value).encode()).hexdigest()
    )
    return load_model(spark, models_path, model_name)


def _score_by_group(
    df: DataFrame, trees_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` column, scoring each row with the forest named in its ``_model`` column."""
    trees_table = trees_df.toArrow()
    trees_by_model = {}
    for model_name, nodes in zip(
        trees_table["model_name"].to_pylist(), trees_table["nodes"]
    ):
        trees_by_model.setdefault(model_name, []).append(
            tuple(pack_tree(nodes.values, features, []))
        )
    broadcast_forests = df.sparkSession.sparkContext.broadcast(trees_by_model)

    @F.arrow_udf("double")
    def score(model_names: pa.Array, *feature_columns: pa.Array) -> pa.Array:
        encoded_names = model_names.dictionary_encode()
        predictions = np.empty(len(model_names))
        for code, model_name in enumerate(encoded_names.dictionary.to_pylist()):
            row_indices = np.flatnonzero(encoded_names.indices.to_numpy() == code)
            leaf_values = np.array(
                list(
                    predict_leaf_values(
                        broadcast_forests.value[model_name],
                        [column.take(row_indices) for column in feature_columns],
                    )
                )
            )
            predictions[row_indices] = leaf_values.mean(axis=0).clip(
                leaf_values.min(axis=0), leaf_values.max(axis=0)
            )
        return pa.array(predictions)

    return df.withColumn(
        "prediction",
        score("_model", *[feature.cast("double") for feature in cols(features)]),
    )
