"""Jobs that score tables or raw CSV files with a saved model, or evaluate it on labelled data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import cols
from pricewright.models.scoring import TableModel, evaluate_classifier, predict
from pricewright.operators.cleaning import drop_missing
from pricewright.operators.frames import collect_to_local_table
from pricewright.operators.metrics import CLASSIFICATION_METRICS
from pricewright.sources.csv_files import FILE, scan_with_schema, write_csv
from pricewright.sources.metric_files import write_metrics
from pricewright.storage import materialise, require_disjoint_paths, write_table


def score_table(
    model: TableModel, df: DataFrame, output_path: str, keys: Sequence[str]
) -> DataFrame:
    """Score ``df`` and overwrite ``output_path`` with a deduplicated table of ``keys`` and ``prediction``.

    Deduplication runs after scoring, so only keys and predictions are shuffled rather than features.
    """
    return write_table(
        predict(model, df).select(*cols(keys), "prediction").distinct(), output_path
    )


def score_csv(
    spark: SparkSession,
    source_path: str,
    model: TableModel,
    output_path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Score the complete records in raw CSV files, parsed the same way as in ``preprocess_csv``.

    Overwrites ``output_path`` with CSV files that have a header and contain ``file_name``, the input columns and
    ``prediction``, in that order.
    """
    require_disjoint_paths(spark, source_path, output_path)
    records, schema = scan_with_schema(spark, source_path, schema, multiline)
    complete_df = drop_missing(
        records.typed(schema).select(
            F.col(FILE).alias("file_name"), *cols(schema.names)
        )
    )
    scored_df = materialise(predict(model, complete_df))
    write_csv(scored_df, output_path)
    return scored_df


def evaluate_model(
    model: TableModel, df: DataFrame, label: str, output_path: str
) -> DataFrame:
    """Evaluate a classifier on labelled data and overwrite ``output_path`` with its metrics as one JSON object."""
    metrics_df = collect_to_local_table(evaluate_classifier(model, df, label))
    write_metrics(metrics_df.select(*CLASSIFICATION_METRICS), output_path)
    return metrics_df
