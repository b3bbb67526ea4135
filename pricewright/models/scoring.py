"""Score DataFrames with any fitted model and evaluate the predictions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.functions.missing import finite_or_null, is_missing, nan_to_null
from pricewright.operators.drift import DEFAULT_THRESHOLD
from pricewright.operators.metrics import classification_metrics, squared_error


class TableModel(Protocol):
    """A model that scores a Spark DataFrame directly, such as a stored forest or an MLlib pipeline."""

    def transform(self, df: DataFrame, /) -> DataFrame:
        """Add a ``prediction`` column."""


class BlockModel(Protocol):
    """A scikit-learn-style model that scores rows in memory."""

    def predict(self, features: pd.DataFrame, /) -> Any:
        """Return one prediction per row."""


@dataclass(frozen=True)
class LinearModel:
    """A :class:`BlockModel` that predicts an intercept plus a weighted sum of the features."""

    intercept: float
    weights: Sequence[float]

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        return self.intercept + (features.to_numpy() * np.asarray(self.weights)).sum(
            axis=1
        )


@dataclass(frozen=True)
class BlockScorer:
    """Adapts a :class:`BlockModel` to the :class:`TableModel` interface by running it in a pandas UDF.

    The model receives ``features`` as doubles, in the given order. Rows with any missing or non-finite feature are not
    passed to it and get a null prediction.
    """

    model: BlockModel
    features: Sequence[str]
    prediction_type: str = "double"

    def transform(self, df: DataFrame) -> DataFrame:
        model = self.model

        @F.pandas_udf(self.prediction_type)
        def score(batch: pd.DataFrame) -> pd.Series:
            complete_rows = batch.dropna()
            predictions = (
                np.ravel(model.predict(complete_rows)) if len(complete_rows) else []
            )
            return pd.Series(predictions, index=complete_rows.index).reindex(
                batch.index
            )

        inputs = F.struct(
            *[finite_or_null(col(name)).alias(name) for name in self.features]
        )
        return df.withColumn("prediction", score(inputs))


def as_table_model(
    model: TableModel | BlockModel,
    features: Sequence[str] | None,
    prediction_type: str = "double",
) -> TableModel:
    """Wrap ``model`` in a :class:`BlockScorer` if ``features`` are given; otherwise return it unchanged."""
    if not features and not hasattr(model, "transform"):
        raise ValueError("Name the features that the model's predict method expects")
    return BlockScorer(model, features, prediction_type) if features else model


def predict(
    model: TableModel | BlockModel,
    df: DataFrame,
    features: Sequence[str] | None = None,
    output: str = "prediction",
) -> DataFrame:
    """Add the model's prediction to ``df`` as the column ``output``. A :class:`BlockModel` requires ``features``."""
    scorer = as_table_model(model, features)
    passthrough_cols = [name for name in df.columns if name != output]
    # Back up the caller's columns, since a model may overwrite its inputs or add intermediate columns.
    backup_cols = {
        f"_kept_{index}": col(name) for index, name in enumerate(passthrough_cols)
    }
    scored_df = scorer.transform(df.withColumns(backup_cols).drop("prediction"))
    return scored_df.select(*backup_cols, "prediction").toDF(*passthrough_cols, output)


def evaluate_classifier(
    model: TableModel | BlockModel,
    df: DataFrame,
    label: str,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Score the rows that have a ``label``; return ``n_rows``, accuracy and weighted precision, recall and F1.

    A :class:`BlockModel` requires ``features`` and must predict values of the label's type.
    """
    scorer = as_table_model(model, features, df.schema[label].dataType.simpleString())
    scored_df = predict(
        scorer, df.where(~is_missing(df.schema[label])), output="_class"
    )
    return classification_metrics(scored_df, label, "_class").drop("n_skipped")


def compare_models(
    old_model: TableModel,
    new_model: TableModel,
    df: DataFrame,
    target: str,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Report prediction drift between two price models, and each model's MSE on rows with a finite ``target``."""
    scored_df = predict(new_model, predict(old_model, df, output="_old"), output="_new")
    abs_change = nan_to_null(F.abs(F.col("_new") - F.col("_old")))
    return scored_df.groupBy(*cols(by)).agg(
        F.count("*").alias("n_rows"),
        F.count_if(abs_change > threshold).alias("n_drifted"),
        F.max(abs_change).alias("max_change"),
        F.count(finite_or_null(col(target))).alias("n_labelled"),
        F.avg(squared_error(target, "_old")).alias("mse_old"),
        F.avg(squared_error(target, "_new")).alias("mse_new"),
    )
