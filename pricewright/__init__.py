"""Pricing analytics on Apache Spark: clean, profile, train, score, price and monitor.

Commonly used operators are re-exported here. End-to-end jobs are in :mod:`pricewright.jobs` and
:mod:`pricewright.streaming`, and built-in reports are in :mod:`pricewright.plans`.
"""

import sys

from pyspark import cloudpickle
from pricewright.models.scoring import BlockScorer, evaluate_classifier, predict
from pricewright.operators.cleaning import check_complete, drop_missing, missing_counts
from pricewright.operators.correlation import correlation_matrix
from pricewright.operators.distributions import histogram, kernel_density
from pricewright.operators.metrics import classification_metrics, mean_squared_error
from pricewright.operators.ordering import head, row_index
from pricewright.operators.pricing import price_requests, validate_requests
from pricewright.operators.records import validate_records
from pricewright.operators.splitting import split_sides, split_target, train_val_split
from pricewright.operators.summaries import column_mean, describe
from pricewright.session import build_session
from pricewright.sources.csv_files import read_csv, write_csv
from pricewright.sources.metric_files import log_metrics, write_metrics

__version__ = "0.1.0"

__all__ = [
    "BlockScorer",
    "build_session",
    "check_complete",
    "classification_metrics",
    "column_mean",
    "correlation_matrix",
    "describe",
    "drop_missing",
    "evaluate_classifier",
    "head",
    "histogram",
    "kernel_density",
    "log_metrics",
    "mean_squared_error",
    "missing_counts",
    "predict",
    "price_requests",
    "read_csv",
    "row_index",
    "split_sides",
    "split_target",
    "train_val_split",
    "validate_records",
    "validate_requests",
    "write_csv",
    "write_metrics",
]

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
