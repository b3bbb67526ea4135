"""Command-line interface. Run ``python -m pricewright <job> ...``, or pass the same arguments to ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.jobs import (
    explore,
    features,
    history,
    ingest,
    pricing,
    raw_to_model,
    scoring,
    training,
)
from pricewright.models.persistence import load_model
from pricewright.models.training import ForestSettings
from pricewright.operators.cleaning import check_complete
from pricewright.operators.drift import DEFAULT_THRESHOLD
from pricewright.operators.pricing import FLAT_UNIT_PRICE
from pricewright.plans.index import all_reports
from pricewright.session import build_session
from pricewright.sources.catalog import MEASURE_COLUMNS, RAW_SALE_SCHEMA, stream_table
from pricewright.sources.csv_files import file_completeness, scan_csv
from pricewright.sources.metric_files import log_metrics
from pricewright.storage import (
    checkpoint,
    require_disjoint_paths,
    require_path,
    write_table,
)
from pricewright.streaming.base import StreamJob
from pricewright.streaming.drift import DriftAlerts, DriftMonitor
from pricewright.streaming.model_metrics import SlidingModelMetrics
from pricewright.streaming.observations import (
    ColumnProfiler,
    CsvCleaner,
    ObservationScorer,
)
from pricewright.streaming.requests import HourlyRevenue, RequestResponder
from pricewright.streaming.retraining import DriftRetrainer

# Each command accepts the arguments whose names match its function parameters.
_ARGUMENTS = {
    "source": {"help": "input file or folder"},
    "output": {"help": "output folder"},
    "tables": {"help": "folder that holds the shop's tables"},
    "name": {
        "help": "one of: %(choices)s",
        "choices": sorted(all_reports()),
        "metavar": "name",
    },
    "model": {
        "help": "a saved model, or a table of trees; write PATH#NAME to pick one of its forests"
    },
    "move_model": {"help": "the classifier, given like the model"},
    "fitted": {"help": "folder of saved codes and statistics"},
    "observations": {"help": "table of observations to retrain on"},
    "--save": {
        "help": "write the result to this folder as Parquet instead of showing its first rows"
    },
    "--schema": {"help": "columns and types as DDL, such as 'id bigint, price double'"},
    "--multiline": {
        "action": "store_true",
        "help": "allow line feeds inside quotes; one task then reads each file",
    },
    "--keys": {"nargs": "+", "default": [], "help": "columns that identify a row"},
    "--categorical": {"nargs": "+", "default": [], "help": "columns to encode"},
    "--numeric": {"nargs": "+", "default": [], "help": "columns to standardise"},
    "--mean-of": {"help": "numeric column whose mean becomes a feature"},
    "--target": {"default": "unit_price", "help": "the price column"},
    "--label": {"default": "price_move", "help": "the column of true classes"},
    "--log-as": {
        "nargs": 2,
        "metavar": ("HISTORY", "RUN_ID"),
        "help": "also add the metrics to a history table",
    },
    "--trees": {
        "type": int,
        "default": ForestSettings.n_trees,
        "help": "number of trees",
    },
    "--depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "greatest depth of a tree",
    },
    "--unit-price": {
        "type": float,
        "default": FLAT_UNIT_PRICE,
        "help": "price of one unit",
    },
    "--threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "change beyond which a prediction drifts",
    },
    "--state-partitions": {
        "type": int,
        "help": "partitions for the remembered request ids; the first run fixes them",
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
}

_COMMANDS: list[Callable] = []


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = vars(_build_parser().parse_args(argv))
    run = args.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if "source" in args:
        require_path(spark, args["source"])
        if "output" in args:
            require_disjoint_paths(spark, args["source"], args["output"])
    return run(spark, **args) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pricewright", description="Pricing analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    flags = {flag.lstrip("-").replace("-", "_"): flag for flag in _ARGUMENTS}
    for run in _COMMANDS:
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for parameter in list(inspect.signature(run).parameters)[1:]:
            subparser.add_argument(flags[parameter], **_ARGUMENTS[flags[parameter]])
    return parser


def _command(run: Callable) -> Callable:
    _COMMANDS.append(run)
    return run


def _load_model_from_location(spark: SparkSession, location: str):
    path, _, name = location.partition("#")
    return load_model(spark, path, name or None)


def _run_streaming_job(
    job: StreamJob, stream_df: DataFrame, interval: str | None
) -> None:
    job.start(stream_df, interval).awaitTermination()


@_command
def report(spark, name, tables, save):
    """Run a built-in report over the shop's tables."""
    if save:
        require_disjoint_paths(spark, tables, save)
        write_table(all_reports()[name](spark, tables), save)
    else:
        all_reports()[name](spark, tables).show(40)


@_command
def check_files(spark, source):
    """Show the CSV files that have incomplete records or extra fields; exit with status 1 if there are any."""
    invalid_files_df = checkpoint(
        file_completeness(spark, source).filter("NOT is_valid")
    )
    invalid_files_df.show(100, truncate=False)
    return 0 if invalid_files_df.isEmpty() else 1


@_command
def infer_schema(spark, source):
    """Infer and show the narrowest data type for each column of CSV files."""
    scan_csv(spark, source).column_types().orderBy("position").show(
        1000, truncate=False
    )


@_command
def preprocess(spark, source, output, schema, multiline):
    """Drop the incomplete records of CSV files and write the rest as CSV."""
    ingest.preprocess_csv(spark, source, output, schema, multiline)


@_command
def load(spark, source, output, schema):
    """Load CSV files into a typed table and quarantine records that do not match the schema."""
    ingest.load_typed_csv(spark, source, output, schema or RAW_SALE_SCHEMA)


@_command
def profile(spark, source, output, target, multiline):
    """Profile CSV files of unknown schema."""
    explore.explore_dataset(spark, source, output, target, multiline).show(100)


@_command
def validate(spark, source):
    """Check a Parquet table for missing values; exit with status 1 if it has any."""
    result = check_complete(spark.read.parquet(source)).first()
    print(result.asDict())
    return 0 if result.is_valid else 1


@_command
def build_features(spark, source, output, categorical, numeric, target, keys, mean_of):
    """Encode and scale a Parquet table, and save the fitted encodings and scaler statistics."""
    features.build_features(
        spark.read.parquet(source), output, categorical, numeric, target, keys, mean_of
    )


@_command
def apply_features(spark, source, fitted, output):
    """Encode and scale a Parquet table with saved encodings and scaler statistics."""
    write_table(features.apply_features(spark.read.parquet(source), fitted), output)


@_command
def train(spark, source, output, keys, schema, trees, depth):
    """Train and save a random forest on CSV files whose last column is the target."""
    training.train_from_csv(
        spark, source, output, keys, schema, ForestSettings(trees, depth)
    )


@_command
def train_from_raw(spark, source, output, trees, depth):
    """Train and save a model from raw sales files, resuming after the last completed stage."""
    config = raw_to_model.ModelRecipe(forest=ForestSettings(trees, depth))
    raw_to_model.run_training_pipeline(spark, source, output, config)


@_command
def score(spark, source, model, output, keys):
    """Score a Parquet table and write the predictions with the key columns (default: the first column)."""
    df = spark.read.parquet(source)
    scoring.score_table(
        _load_model_from_location(spark, model), df, output, keys or df.columns[:1]
    )


@_command
def score_csv(spark, source, model, output, schema, multiline):
    """Score the complete records of CSV files and write them as CSV."""
    scoring.score_csv(
        spark,
        source,
        _load_model_from_location(spark, model),
        output,
        schema,
        multiline,
    )


@_command
def evaluate(spark, source, model, output, label, log_as):
    """Evaluate a classifier on a labelled Parquet table and save its metrics as JSON."""
    metrics = scoring.evaluate_model(
        _load_model_from_location(spark, model),
        spark.read.parquet(source),
        label,
        output,
    )
    if log_as:
        log_metrics(metrics, *log_as)
    metrics.show()


@_command
def price(spark, source, output, unit_price):
    """Process a log of JSON pricing requests and write the responses."""
    pricing.price_request_log(spark.read.parquet(source), output, unit_price)


@_command
def merge_predictions(spark, source, output):
    """Merge prediction log entries into the table of current prices."""
    pricing.merge_predictions(spark.read.parquet(source), output)


@_command
def log_reports(spark, source, output):
    """Append evaluation reports to the metric history and upsert each model's latest result."""
    history.append_metric_reports(spark.read.parquet(source), f"{output}/history")
    history.upsert_model_results(spark.read.parquet(source), f"{output}/results")


@_command
def daily_metrics(spark, source, output):
    """Compute and store daily metrics for each live model from a table of scored cases."""
    history.record_daily_metrics(spark.read.parquet(source), output)


@_command
def daily_summaries(spark, source, output):
    """Store daily summaries of a table of observations, and show the monthly profiles."""
    history.record_daily_summaries(spark.read.parquet(source), output).orderBy(
        "period"
    ).show(100)


@_command
def stream_files(spark, source, output, schema, interval):
    """Clean CSV files as they land in a folder."""
    job = CsvCleaner(spark, output, schema or RAW_SALE_SCHEMA)
    _run_streaming_job(job, job.watch(source), interval)


@_command
def stream_requests(spark, source, output, unit_price, state_partitions, interval):
    """Deduplicate and respond to a stream of JSON pricing requests."""
    job = RequestResponder(spark, output, unit_price, state_partitions)
    _run_streaming_job(job, stream_table(spark, source, "request_log"), interval)


@_command
def stream_revenue(spark, source, output, unit_price, state_partitions, interval):
    """Maintain hourly revenue totals for a stream of typed requests."""
    job = HourlyRevenue(spark, output, unit_price, state_partitions)
    _run_streaming_job(job, stream_table(spark, source, "bulk_requests"), interval)


@_command
def stream_profile(spark, source, output, interval):
    """Maintain column statistics for a stream of observations."""
    _run_streaming_job(
        ColumnProfiler(spark, output, MEASURE_COLUMNS),
        stream_table(spark, source, "price_observations"),
        interval,
    )


@_command
def stream_scores(spark, source, model, move_model, output, interval):
    """Score a stream of observations with a predicted price and price move."""
    job = ObservationScorer(
        spark,
        output,
        _load_model_from_location(spark, model),
        _load_model_from_location(spark, move_model),
    )
    _run_streaming_job(job, stream_table(spark, source, "price_observations"), interval)


@_command
def stream_metrics(spark, source, output, interval):
    """Track each live model's error and accuracy over a one-week sliding window."""
    _run_streaming_job(
        SlidingModelMetrics(spark, output),
        stream_table(spark, source, "scored_cases"),
        interval,
    )


@_command
def stream_alerts(spark, source, output, threshold, interval):
    """Maintain a table of product drift alerts from a stream of logged predictions."""
    _run_streaming_job(
        DriftAlerts(spark, output, threshold),
        stream_table(spark, source, "prediction_log"),
        interval,
    )


@_command
def monitor(spark, source, model, output, threshold, interval):
    """Score incoming batches and warn when a batch drifts from the previous one."""
    job = DriftMonitor(
        spark, output, _load_model_from_location(spark, model), threshold
    )
    _run_streaming_job(job, stream_table(spark, source, "scoring_batches"), interval)


@_command
def retrain(spark, source, observations, output, threshold, trees, depth, interval):
    """Monitor incoming batches and retrain the random forest whenever drift is detected."""
    read_observations = partial(spark.read.parquet, observations)
    job = DriftRetrainer(
        spark,
        output,
        read_observations,
        threshold=threshold,
        settings=ForestSettings(trees, depth),
    )
    _run_streaming_job(job, stream_table(spark, source, "scoring_batches"), interval)
