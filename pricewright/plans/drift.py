"""Reports on drift between weekly batches of price predictions.

A product drifts when its prediction changes by more than 0.1, and a batch drifts when any of its products does. If a
product was logged more than once in a batch, only the latest entry is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators import drift
from pricewright.operators.frames import collect_to_local_table
from pricewright.operators.ordering import keep_latest
from pricewright.sources.catalog import MODEL_FEATURES, load_table

CANDIDATE_THRESHOLDS = (0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.0)

_KEYS = ["product_id"]


def _load_latest_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Load the prediction log, deduplicated to the latest entry per batch and product."""
    prediction_log = load_table(spark, tables, "prediction_log")
    return keep_latest(prediction_log, ["batch_id", *_KEYS], ["entry_id"]).select(
        "batch_id", *_KEYS, "prediction"
    )


def drift_latest_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Report which products drifted, were added or were removed between the two latest batches.

    Each product in either batch has both predictions, their signed ``change`` and a ``status``: ``new``, ``gone``,
    ``unusable`` (the difference cannot be computed), ``drifted`` or ``steady``.
    """
    return drift.align_predictions(
        *drift.newest_batches(_load_latest_predictions(spark, tables)), _KEYS
    )


def drift_latest_verdict(spark: SparkSession, tables: str) -> DataFrame:
    """Return a single row indicating whether the latest batch drifted, for use by schedulers and alerting.

    This is that batch's row from :func:`drift_history`, so ``batch_id`` distinguishes a new alert from the previous
    one. Only the two latest batches are compared, and an empty log returns no rows.
    """
    current_df, previous_df = drift.newest_batches(
        _load_latest_predictions(spark, tables)
    )
    return (
        drift.drift_history(current_df.union(previous_df), _KEYS)
        .orderBy(F.desc("batch_id"))
        .limit(1)
    )


def drift_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the drift check result for every batch, compared with the previous batch.

    ``n_compared`` counts products in both batches and ``n_unmatched`` those in only one. The first batch never drifts.
    """
    return drift.drift_history(_load_latest_predictions(spark, tables), _KEYS)


def drift_threshold_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Count the alerts each candidate threshold would have raised, to help choose one with a manageable alert volume.

    Of the ``n_differences`` between consecutive batches, ``n_drifted`` exceed the threshold, affecting
    ``n_products`` products and ``n_batches`` batches.
    """
    sweep_df = drift.threshold_sweep(
        _load_latest_predictions(spark, tables), _KEYS, CANDIDATE_THRESHOLDS
    )
    return sweep_df.withColumnRenamed("n_keys", "n_products")


def drift_held_baseline(spark: SparkSession, tables: str) -> DataFrame:
    """Check each batch against a baseline that stays fixed until drift is detected.

    Resetting the baseline every week misses gradual drift. Here small changes accumulate against
    ``baseline_batch_id`` until they exceed the threshold, at which point the drifted batch becomes the new baseline.
    """
    return drift.held_baseline_history(_load_latest_predictions(spark, tables), _KEYS)


def top_drifting_products(
    spark: SparkSession, tables: str, limit: int = 100
) -> DataFrame:
    """Return the ``limit`` products whose predicted price drifts most often, with their title and category.

    Ties are broken by larger ``max_change``, then by smaller id. Products missing from the catalog are included.
    """
    top_products = collect_to_local_table(
        drift.top_drifting(_load_latest_predictions(spark, tables), _KEYS, limit)
    )
    # Both broadcasts hold at most ``limit`` rows, so the catalog is scanned but never shuffled.
    product_details = load_table(spark, tables, "products").join(
        F.broadcast(top_products), _KEYS, "left_semi"
    )
    enriched_df = top_products.join(F.broadcast(product_details), _KEYS, "left")
    return enriched_df.select(
        "place", "product_id", "title", "category", "n_drifted", "max_change"
    )


def feature_changes_by_batch(spark: SparkSession, tables: str) -> DataFrame:
    """Report which model features changed in each scoring batch, to help explain or anticipate drift alerts.

    Returns one row per feature for every batch that shares products with the previous batch. A transition to or from
    a missing value counts as a change, since it also affects the prediction.
    """
    snapshots = keep_latest(
        load_table(spark, tables, "scoring_batches"), ["batch_id", *_KEYS], ["row_id"]
    )
    return drift.feature_changes(snapshots, _KEYS, MODEL_FEATURES)
