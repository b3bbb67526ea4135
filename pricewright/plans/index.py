"""Registry for looking up reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans import (
    drift,
    evaluation,
    features,
    pricing,
    profiles,
    quality,
    scoring,
    training,
)


def all_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the report modules' public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in (
            drift,
            evaluation,
            features,
            pricing,
            profiles,
            quality,
            scoring,
            training,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
