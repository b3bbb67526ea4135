"""Reports that score the price observations with pre-built models."""

from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.jobs.scoring import evaluate_model, score_table
from pricewright.models.persistence import PreparedModel, load_model, save_model
from pricewright.models.scoring import (
    BlockModel,
    BlockScorer,
    LinearModel,
    TableModel,
    compare_models,
    predict,
)
from pricewright.models.stored import StoredForest
from pricewright.operators.features import fit_features
from pricewright.session import run_concurrently
from pricewright.sources.catalog import MODEL_FEATURES, load_table
from pricewright.storage import materialise, create_scratch_path

# A heuristic price model with hand-picked weights, and the features those weights apply to.
RULE_OF_THUMB = LinearModel(intercept=1.5, weights=(0.8, 0.4, 2.0, -4.0))
RULE_FEATURES = ("unit_cost", "rival_price", "demand_index", "discount")

# Minimum selling price, as a multiple of the unit cost.
MARKUP = 1.25


class RivalPriceModel:
    """A :class:`BlockModel` that applies our discount to the rival price, floored at ``MARKUP`` times the unit cost."""

    FEATURES = ("unit_cost", "rival_price", "discount")

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return (features.rival_price * (1 - features.discount)).clip(
            lower=MARKUP * features.unit_cost
        )


def load_stored_model(spark: SparkSession, tables: str, name: str) -> StoredForest:
    """Load the named forest from the ``model_trees`` table."""
    return StoredForest(load_table(spark, tables, "model_trees"), name)


def score_stored_forest(
    spark: SparkSession, tables: str, output: str | None = None, model: str = "price_v2"
) -> DataFrame:
    """Score every observation with a stored forest, write the predictions to ``output`` and return them.

    Observations with missing features are also scored, since each split defines a default branch for missing values.
    """
    observations = load_table(spark, tables, "price_observations")
    output = output or create_scratch_path(spark, "predictions")
    return score_table(
        load_stored_model(spark, tables, model), observations, output, keys=["obs_id"]
    )


def score_custom_model(
    spark: SparkSession,
    tables: str,
    model: BlockModel = RULE_OF_THUMB,
    features: tuple[str, ...] = RULE_FEATURES,
) -> DataFrame:
    """Score each observation with an in-memory model. The prediction is null if any feature is not finite."""
    return predict(
        model, load_table(spark, tables, "price_observations"), features
    ).select("obs_id", "prediction")


def score_saved_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = "2025-05-01",
) -> DataFrame:
    """Deploy four kinds of model to ``output`` and score each observation with them.

    Each model is saved to ``staging``, reloaded and promoted to ``live``; scoring uses the copy loaded from ``live``.
    The models are two stored forests, a cost markup, and a linear model on the standardised cost and encoded channel,
    which is saved with the scaling statistics and category codes fitted on the data before ``cutoff``.
    """
    output = output or create_scratch_path(spark, "models")
    columns = ["obs_id", "observed_at", "channel", *MODEL_FEATURES]
    observations = materialise(
        load_table(spark, tables, "price_observations").select(*columns).distinct()
    )
    train_df = observations.where(
        F.col("observed_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    linear_scorer = BlockScorer(
        LinearModel(24.0, (10.0, 1.0)), ["unit_cost", "channel"]
    )
    model_factories = {
        "forest_price": lambda: load_stored_model(spark, tables, "price_v1"),
        "predicted_move": lambda: load_stored_model(spark, tables, "move_v1"),
        "custom_price": lambda: BlockScorer(LinearModel(0.0, (MARKUP,)), ["unit_cost"]),
        "prepared_price": lambda: PreparedModel(
            fit_features(train_df, ["channel"], ["unit_cost"]), linear_scorer
        ),
    }

    def deploy(name: str) -> TableModel:
        save_model(model_factories[name](), f"{output}/staging/{name}")
        save_model(
            load_model(spark, f"{output}/staging/{name}"), f"{output}/live/{name}"
        )
        return load_model(spark, f"{output}/live/{name}")

    scored_df = observations
    for name, model in zip(
        model_factories,
        run_concurrently(spark, [partial(deploy, name) for name in model_factories]),
    ):
        scored_df = predict(model, scored_df, output=name)
    return scored_df.select("obs_id", *model_factories)


def evaluate_move_model(
    spark: SparkSession, tables: str, output: str | None = None, model: str = "move_v1"
) -> DataFrame:
    """Evaluate a stored classifier of the next price move. Return one row of metrics, which is also saved as JSON."""
    observations = load_table(spark, tables, "price_observations")
    output = output or create_scratch_path(spark, "metrics")
    return evaluate_model(
        load_stored_model(spark, tables, model), observations, "price_move", output
    )


def compare_model_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the predictions and errors of ``price_v1`` and ``price_v2`` per channel.

    Before a rollout, ``n_drifted`` shows how many prices would change by more than the drift threshold, and the two
    MSE columns show whether accuracy improves.
    """
    old_model = load_stored_model(spark, tables, "price_v1")
    new_model = load_stored_model(spark, tables, "price_v2")
    comparison = compare_models(
        old_model,
        new_model,
        load_table(spark, tables, "price_observations"),
        "unit_price",
        ["channel"],
    )
    return comparison.withColumnsRenamed({"mse_old": "mse_v1", "mse_new": "mse_v2"})


def forest_error_by_tree_count(
    spark: SparkSession, tables: str, model: str = "price_v2"
) -> DataFrame:
    """Compute a stored forest's error at each tree count, to help choose the ensemble size."""
    observations = load_table(spark, tables, "price_observations")
    return load_stored_model(spark, tables, model).error_by_tree_count(
        observations, "unit_price"
    )
