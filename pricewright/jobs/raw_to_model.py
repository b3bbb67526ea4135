"""Resumable training pipeline from raw CSV files to a saved model."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import cols
from pricewright.jobs.ingest import preprocess_csv
from pricewright.jobs.training import build_validation_report
from pricewright.models.persistence import PreparedModel, load_model, save_model
from pricewright.models.training import ForestSettings, finite_rows, train_forest
from pricewright.operators.cleaning import check_complete
from pricewright.operators.features import FittedFeatures, fit_features
from pricewright.operators.splitting import TRAIN, VALIDATION, train_val_split
from pricewright.sources.catalog import MODEL_FEATURES, RAW_SALE_SCHEMA
from pricewright.sources.csv_files import read_csv
from pricewright.sources.metric_files import write_metrics
from pricewright.storage import (
    fingerprint,
    read_json,
    require_disjoint_paths,
    require_path,
    write_json,
    write_table,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelRecipe:
    """Training pipeline configuration. ``ids`` lists the columns to pass through to the validation report."""

    schema: str = RAW_SALE_SCHEMA
    ids: Sequence[str] = ("record_id",)
    categorical: Sequence[str] = ("channel",)
    numeric: Sequence[str] = MODEL_FEATURES
    target: str = "unit_price"
    forest: ForestSettings = ForestSettings()


def run_training_pipeline(
    spark: SparkSession,
    source_path: str,
    output_path: str,
    config: ModelRecipe = ModelRecipe(),
) -> DataFrame:
    """Clean and validate raw CSV files, train a random forest on 80% of the rows, and evaluate it on the rest.

    Writes the following under ``output_path``: ``processed`` (cleaned CSV files), ``examples`` (the train/validation
    split), ``features`` (fitted category encodings and scaling statistics), ``model`` (including a copy of those),
    ``metrics`` (JSON) and ``validation`` (scored rows, which are also returned). A run resumes after the last stage
    completed with the same config, unless a source file has since been added, removed or modified.
    """
    require_path(spark, source_path)
    require_disjoint_paths(spark, source_path, output_path)
    pipeline = _PipelineStages(spark, source_path, output_path, config)
    input_signature = json.dumps(
        {
            "source": source_path,
            "files": fingerprint(spark, source_path),
            **asdict(config),
        }
    )
    stages = [
        pipeline.clean,
        pipeline.validate,
        pipeline.prepare,
        pipeline.train,
        pipeline.evaluate,
    ]
    _run_stages(spark, f"{output_path}/progress.json", input_signature, stages)
    return spark.read.parquet(f"{output_path}/validation")


@dataclass
class _PipelineStages:
    """Pipeline stages. They share data only through persisted outputs, so a run can resume from any stage."""

    spark: SparkSession
    source: str
    output: str
    recipe: ModelRecipe

    def clean(self) -> None:
        """Write the complete records as CSV, and persist the training columns with each row's split assignment."""
        config = self.recipe
        records_df = preprocess_csv(
            self.spark, self.source, f"{self.output}/processed", config.schema
        )
        required_columns = dict.fromkeys(
            [
                "row_index",
                *config.ids,
                *config.categorical,
                *config.numeric,
                config.target,
            ]
        )
        split_df = train_val_split(
            records_df.select(*cols(required_columns)), ["row_index"], is_stored=True
        )
        write_table(split_df, f"{self.output}/examples", "split")

    def validate(self) -> None:
        """Read the processed files back and raise ``ValueError`` if any record is incomplete."""
        result = check_complete(
            read_csv(self.spark, f"{self.output}/processed/records", self.recipe.schema)
        ).first()
        if not result.is_valid:
            raise ValueError(
                f"The processed data set still has {result.n_incomplete} incomplete records"
            )

    def prepare(self) -> None:
        """Fit category encodings and scaling statistics on the training split only."""
        fitted_features = fit_features(
            self._side(TRAIN), self.recipe.categorical, self.recipe.numeric
        )
        fitted_features.save(self.spark, f"{self.output}/features")

    def train(self) -> None:
        """Train the random forest and save it with the fitted encodings and scaling statistics."""
        features = [*self.recipe.categorical, *self.recipe.numeric]
        target = self.recipe.target
        fitted_features = FittedFeatures.load(self.spark, f"{self.output}/features")
        train_df = finite_rows(
            fitted_features.transform(self._side(TRAIN)), [*features, target]
        )
        forest = train_forest(train_df, features, target, self.recipe.forest)
        save_model(PreparedModel(fitted_features, forest), f"{self.output}/model")

    def evaluate(self) -> None:
        """Load the saved model and score the validation split."""
        model = load_model(self.spark, f"{self.output}/model")
        keys = ["row_index", *self.recipe.ids]
        report_df = build_validation_report(
            model, self._side(TRAIN), self._side(VALIDATION), keys, self.recipe.target
        )
        write_table(report_df, f"{self.output}/validation")
        write_metrics(
            report_df.select("n_train", "mse").limit(1), f"{self.output}/metrics"
        )

    def _side(self, split: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.output}/examples").filter(
            F.col("split") == split
        )


def _run_stages(
    spark: SparkSession,
    progress_path: str,
    input_signature: str,
    stages: Sequence[Callable[[], None]],
) -> None:
    """Run the stages not yet completed for ``input_signature``, checkpointing progress after each one."""
    try:
        progress = read_json(spark, progress_path)
    except (FileNotFoundError, json.JSONDecodeError):
        progress = {}
    completed_stages = (
        progress["finished"] if progress.get("inputs") == input_signature else []
    )
    # Write before any stage starts, to invalidate progress recorded for different inputs.
    write_json(
        spark, progress_path, {"inputs": input_signature, "finished": completed_stages}
    )
    for stage in stages[len(completed_stages) :]:
        logger.info("Running stage %s", stage.__name__)
        stage()
        completed_stages.append(stage.__name__)
        write_json(
            spark,
            progress_path,
            {"inputs": input_signature, "finished": completed_stages},
        )
