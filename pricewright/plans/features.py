"""Feature engineering reports that prepare tables for model training.

Categorical values are label-encoded as their index in the column's sorted distinct values, or -1 if missing. Numeric
values are standardised to z-scores using the population standard deviation; non-finite values become null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.missing import nan_to_null
from pricewright.jobs.features import apply_features, build_features
from pricewright.operators.encoding import (
    Dictionaries,
    encode_categorical,
    fit_categories,
)
from pricewright.operators.features import fit_features
from pricewright.operators.scaling import standard_scale
from pricewright.operators.splitting import (
    resolve_features_and_target,
    split_target,
    train_val_split,
)
from pricewright.operators.summaries import column_mean
from pricewright.sources.catalog import CATEGORICAL_COLUMNS, MODEL_FEATURES, load_table
from pricewright.storage import create_scratch_path


def feature_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the feature table: encoded categories, standardised numerics, mean cost and, last, the target price.

    Writes the table to ``<output>/table``, and the fitted encodings and scaling statistics to ``<output>/fitted`` for
    transforming new rows.
    """
    return build_features(
        load_table(spark, tables, "price_observations"),
        output or create_scratch_path(spark, "features"),
        categorical=CATEGORICAL_COLUMNS,
        numeric=("quantity", *MODEL_FEATURES),
        target="unit_price",
        keys=["obs_id"],
        mean_of="unit_cost",
    )


def mean_unit_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Return the mean unit cost of all observations as a single-row ``mean_column`` feature."""
    return column_mean(load_table(spark, tables, "price_observations"), "unit_cost")


def category_dictionary(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save label encodings for customer, market, channel and product, and return the saved mappings.

    Each row has a ``column_name``, the ``category`` as a string and its ``code``. Use ``Dictionaries.load`` to reload
    the mappings from ``output``.
    """
    output = output or create_scratch_path(spark, "dictionaries")
    fit_categories(
        load_table(spark, tables, "price_observations"),
        [*CATEGORICAL_COLUMNS, "product_id"],
    ).save(output)
    return Dictionaries.load(spark, output).as_text()


def encode_product_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Label-encode the product attributes. Strings, numbers and booleans each use their native sort order."""
    products_df = load_table(spark, tables, "products").drop("description")
    return encode_categorical(
        products_df,
        [column for column in products_df.columns if column != "product_id"],
    )


def standard_scale_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Standardise all training set features. Constant features become 0, and the target price is not scaled."""
    training_df = load_table(spark, tables, "training_set")
    feature_columns, target_column = resolve_features_and_target(
        training_df.columns, keys=["sample_id"]
    )
    return standard_scale(training_df, feature_columns).withColumn(
        target_column, nan_to_null(F.col(target_column))
    )


def apply_fitted_features(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = "2025-05-01",
) -> DataFrame:
    """Fit and save encodings and scaling statistics on observations before ``cutoff``, then transform the later ones.

    Rows at the cutoff are transformed too. This mirrors production inference: nothing is fitted on the new rows, and
    unseen categories are encoded as -1.
    """
    observations_df = load_table(spark, tables, "price_observations")
    output = output or create_scratch_path(spark, "fitted")
    is_before_cutoff = F.col("observed_at") < F.lit(cutoff).cast("timestamp_ntz")
    fit_features(
        observations_df.filter(is_before_cutoff), CATEGORICAL_COLUMNS, MODEL_FEATURES
    ).save(spark, output)
    return apply_features(observations_df.filter(~is_before_cutoff), output).select(
        "obs_id", *CATEGORICAL_COLUMNS, *MODEL_FEATURES
    )


def split_features_target(spark: SparkSession, tables: str) -> DataFrame:
    """Split the training set into a feature array and a label, using the last column as the label."""
    return split_target(load_table(spark, tables, "training_set"), keys=["sample_id"])


def train_validation_split(
    spark: SparkSession, tables: str, share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign each observation to the train or validation set using a deterministic, exact-size split.

    The split is keyed on ``obs_id``, so duplicate rows cannot leak across the two sets.
    """
    obs_ids_df = (
        load_table(spark, tables, "price_observations").select("obs_id").distinct()
    )
    return train_val_split(obs_ids_df, ["obs_id"], share, seed)
