"""Jobs that split a dataset, train a model, evaluate it on the validation split and save it."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import col, cols
from pricewright.models.persistence import save_model
from pricewright.models.scoring import TableModel, predict
from pricewright.models.training import (
    ForestSettings,
    finite_rows,
    train_classifier,
    train_forest,
)
from pricewright.operators.frames import collect_to_local_table
from pricewright.operators.metrics import (
    CLASSIFICATION_METRICS,
    classification_metrics,
    mean_squared_error,
)
from pricewright.operators.splitting import resolve_features_and_target, split_sides
from pricewright.session import run_concurrently
from pricewright.sources.csv_files import read_csv
from pricewright.sources.metric_files import write_metrics
from pricewright.storage import materialise, require_disjoint_paths

logger = logging.getLogger(__name__)


def train_from_csv(
    spark: SparkSession,
    source_path: str,
    model_path: str,
    keys: Sequence[str] = (),
    schema: StructType | str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest price model on 80% of the finite rows of a CSV dataset and save it to ``model_path``.

    The last column is the target, and all other columns except ``keys`` are features. Without keys, a ``row_id`` is
    generated and the split is reproducible only for the same file layout. Returns the validation rows with
    ``prediction``, ``n_train`` and ``mse``. Raises ``ValueError`` if the training split is empty.
    """
    require_disjoint_paths(spark, source_path, model_path)
    source_df = read_csv(spark, source_path, schema)
    features, target = resolve_features_and_target(source_df.columns, keys)
    finite_df = finite_rows(source_df, [*features, target])
    if not keys:
        finite_df = finite_df.withColumn("row_id", F.monotonically_increasing_id())
        keys = ["row_id"]
    train_df, validation_df = split_sides(finite_df, keys)
    model = train_forest(train_df, features, target, settings)
    report_df, _ = run_concurrently(
        spark,
        [
            lambda: build_validation_report(
                model, train_df, validation_df, keys, target
            ),
            lambda: save_model(model, model_path),
        ],
    )
    return report_df


def build_validation_report(
    model: TableModel,
    train_df: DataFrame,
    validation_df: DataFrame,
    keys: Sequence[str],
    target: str,
) -> DataFrame:
    """Return the validation rows with ``prediction`` and the constant columns ``n_train`` and ``mse``."""
    scored_df = materialise(
        predict(model, validation_df).select(*cols([*keys, target]), "prediction")
    )
    n_train = train_df.count()
    metrics = mean_squared_error(scored_df, target).first()
    logger.info(
        "Validation MSE is %s on %d rows, after training on %d",
        metrics.mse,
        metrics.n_rows,
        n_train,
    )
    return scored_df.withColumns(
        {
            "n_train": F.lit(n_train).cast("bigint"),
            "mse": F.lit(metrics.mse).cast("double"),
        }
    )


def train_move_model(
    df: DataFrame,
    output_path: str,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a classifier on 80% of the deduplicated, labelled rows with finite features.

    Overwrites ``<output_path>/model`` with the model and its class names, and ``<output_path>/metrics`` with its four
    validation metrics. Returns the validation rows with ``prediction``, ``n_train`` and ``accuracy``.
    """
    labelled_df = finite_rows(df, features).filter(col(label).isNotNull())
    train_df, validation_df = split_sides(
        labelled_df.select(*cols([*keys, *features, label])).distinct(), keys
    )
    model = train_classifier(train_df, features, label, settings)

    def evaluate() -> DataFrame:
        scored_df = materialise(
            predict(model, validation_df).select(
                *cols(keys), col(label).cast("string"), "prediction"
            )
        )
        metrics_df = collect_to_local_table(
            classification_metrics(scored_df, label).select(*CLASSIFICATION_METRICS)
        )
        write_metrics(metrics_df, f"{output_path}/metrics")
        return scored_df.withColumns(
            {
                "n_train": F.lit(train_df.count()).cast("bigint"),
                "accuracy": F.lit(metrics_df.first().accuracy),
            }
        )

    report_df, _ = run_concurrently(
        df.sparkSession, [evaluate, lambda: save_model(model, f"{output_path}/model")]
    )
    return report_df
