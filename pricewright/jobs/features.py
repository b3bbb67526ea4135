"""Jobs that build a feature table and apply the same fitted transformations to new data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import cols
from pricewright.functions.missing import null_if_missing
from pricewright.operators.features import FittedFeatures, fit_features
from pricewright.storage import write_table


def build_features(
    df: DataFrame,
    output: str,
    categorical: Sequence[str],
    numeric: Sequence[str],
    target: str,
    keys: Sequence[str] = (),
    mean_of: str | None = None,
) -> DataFrame:
    """Encode the ``categorical`` columns, standardise the ``numeric`` columns and put the target column last.

    ``mean_of`` names a numeric column whose unscaled mean is added as the ``mean_column`` feature. Overwrites
    ``<output>/table`` with the feature table, and ``<output>/fitted`` with the encodings and scaler statistics used by
    :func:`apply_features`.
    """
    if mean_of is not None and mean_of not in numeric:
        raise ValueError(
            f"mean_of must name one of the numeric columns, not {mean_of!r}"
        )
    spark = df.sparkSession
    fit_features(df, categorical, numeric).save(spark, f"{output}/fitted")
    fitted = FittedFeatures.load(spark, f"{output}/fitted")
    columns = cols([*keys, *categorical, *numeric])
    if mean_of is not None:
        columns.append(
            F.lit(fitted.scaler.means[mean_of]).cast("double").alias("mean_column")
        )
    features_df = fitted.transform(df).select(
        *columns, null_if_missing(df.schema[target]).alias(target)
    )
    return write_table(features_df, f"{output}/table")


def apply_features(df: DataFrame, fitted_path: str) -> DataFrame:
    """Encode and scale ``df`` with saved encodings and scaler statistics, without refitting."""
    return FittedFeatures.load(df.sparkSession, fitted_path).transform(df)
