"""Regression and classification metrics, over a whole table or within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructField

from pricewright.functions.columns import col, cols
from pricewright.functions.missing import finite_or_null, null_if_missing

CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1_score")


def squared_error(label: str, prediction: str | Column = "prediction") -> Column:
    """Return the squared difference between the label and the prediction, or null unless both are finite."""
    error = finite_or_null(col(label)) - finite_or_null(
        col(prediction) if isinstance(prediction, str) else prediction
    )
    return error * error


def mean_squared_error(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mse`` over the ``n_rows`` rows with a finite label and prediction. ``n_skipped`` counts the rest."""
    error = F.col("_error")
    return (
        df.withColumn("_error", squared_error(label, prediction))
        .groupBy(*cols(by))
        .agg(
            F.count(error).alias("n_rows"),
            F.count_if(error.isNull()).alias("n_skipped"),
            F.avg(error).alias("mse"),
        )
    )


def error_by_segment(
    df: DataFrame,
    label: str,
    prediction: str,
    segments: DataFrame,
    key: str,
    by: Sequence[str],
) -> DataFrame:
    """Compute ``n_rows``, ``mse`` and ``error_share`` for each segment within each ``by`` group.

    ``segments`` maps each ``key`` to a segment defined by its other columns; unmatched keys go to the null segment.
    Errors are pre-aggregated by key, so hot keys such as best-selling products do not skew the join.
    """
    errors_df = df.withColumn("_error", squared_error(label, prediction)).filter(
        F.col("_error").isNotNull()
    )
    key_errors_df = errors_df.groupBy(*cols([*by, key])).agg(
        F.count("*").alias("n_rows"), F.sum("_error").alias("_error")
    )
    group_columns = cols([*by, *(name for name in segments.columns if name != key)])
    segment_errors_df = (
        key_errors_df.join(segments, key, "left")
        .groupBy(*group_columns)
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("_error").alias("_error"))
    )
    error_share = F.try_divide(
        "_error", F.sum("_error").over(Window.partitionBy(*cols(by)))
    )
    mse = F.col("_error") / F.col("n_rows")
    return segment_errors_df.select(
        *group_columns, "n_rows", mse.alias("mse"), error_share.alias("error_share")
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each observed (actual, predicted) class pair and its ``share`` of the actual class."""
    counts_df = _confusion_counts(df, label, prediction, by).dropna(
        subset=["_actual", "_predicted"]
    )
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*cols(by), "_actual"))
    class_columns = F.col("_actual").alias(label), F.col("_predicted").alias(prediction)
    return counts_df.select(*cols(by), *class_columns, "n", share.alias("share"))


def class_report(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_actual, n_predicted, n_correct, precision, recall, f1_score`` per class. Undefined ratios are 0."""
    return _class_scores(df, label, prediction, by).filter(F.col("class").isNotNull())


def classification_metrics(
    df: DataFrame, label: str, prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``accuracy`` and support-weighted ``precision``, ``recall`` and ``f1_score`` in one scan.

    ``n_rows`` counts rows with both a label and a prediction, and ``n_skipped`` counts the rest. The metrics are null
    if ``n_rows`` is 0. Non-integer numeric values are not valid class labels and fail the job.
    """
    support = F.when(F.col("class").isNotNull(), F.col("n_actual"))
    n_rows = F.coalesce(F.sum(support), F.lit(0))
    return (
        _class_scores(df, label, prediction, by)
        .groupBy(*cols(by))
        .agg(
            n_rows.alias("n_rows"),
            (F.coalesce(F.sum("n_actual"), F.lit(0)) - n_rows).alias("n_skipped"),
            F.try_divide(F.sum("n_correct"), n_rows).alias("accuracy"),
            *[
                F.try_divide(F.sum(support * F.col(name)), n_rows).alias(name)
                for name in CLASSIFICATION_METRICS[1:]
            ],
        )
    )


def unpivot_metrics(metrics_df: DataFrame, id_columns: Sequence[str] = ()) -> DataFrame:
    """Unpivot all columns except ``id_columns`` into ``metric, value`` rows, the format used for metric history."""
    metric_columns = [
        col(name).cast("double").alias(name)
        for name in metrics_df.columns
        if name not in id_columns
    ]
    return metrics_df.unpivot(cols(id_columns), metric_columns, "metric", "value")


def _validated_class_label(field: StructField) -> Column:
    value = null_if_missing(field)
    if not isinstance(field.dataType, FractionalType):
        return value
    error_message = f"Column {field.name} holds continuous values, not classes; use mean_squared_error"
    return F.when(value % 1 != 0, F.raise_error(error_message)).otherwise(value)


def _confusion_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    actual = _validated_class_label(df.schema[label])
    predicted = _validated_class_label(df.schema[prediction])
    return df.groupBy(
        *cols(by), actual.alias("_actual"), predicted.alias("_predicted")
    ).agg(F.count("*").alias("n"))


def _class_scores(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    """Compute per-class counts and scores. Rows missing a label or prediction are grouped under a null class."""
    actual = F.col("_actual")
    predicted = F.col("_predicted")
    is_actual = F.col("_role") == 0
    exploded_df = (
        _confusion_counts(df, label, prediction, by)
        .select("*", F.posexplode(F.array(actual, predicted)).alias("_role", "class"))
        .withColumn(
            "class", F.when(actual.isNotNull() & predicted.isNotNull(), F.col("class"))
        )
    )
    count_conditions = {
        "n_actual": is_actual,
        "n_predicted": ~is_actual,
        "n_correct": is_actual & (actual == predicted),
    }
    counts_df = exploded_df.groupBy(*cols(by), "class").agg(
        *[
            F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
            for name, condition in count_conditions.items()
        ]
    )

    def correct_ratio(denominator: Column) -> Column:
        return F.coalesce(F.try_divide("n_correct", denominator), F.lit(0.0))

    n_actual = F.col("n_actual")
    n_predicted = F.col("n_predicted")
    return counts_df.withColumns(
        {
            "precision": correct_ratio(n_predicted),
            "recall": correct_ratio(n_actual),
            "f1_score": correct_ratio((n_actual + n_predicted) / 2),
        }
    )
