"""Evaluate and select models on held-out data."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import col, cols
from pricewright.models.persistence import export_forest, save_model
from pricewright.models.scoring import predict
from pricewright.models.training import (
    BoostingSettings,
    ForestSettings,
    boosting_errors,
    train_boosted,
    train_forest,
)
from pricewright.operators.frames import create_local_table, union_all
from pricewright.operators.metrics import mean_squared_error, squared_error
from pricewright.operators.splitting import fold_number
from pricewright.session import run_concurrently
from pricewright.storage import materialise

_BASELINE_SCHEMA = "n_train bigint, n_val bigint, baseline_mse double"


def baseline(train: DataFrame, validation: DataFrame, target: str) -> dict:
    """Return ``n_train``, ``n_val`` and ``baseline_mse``, the validation MSE of always predicting the training mean."""
    n_train, mean = train.agg(F.count("*"), F.avg(col(target))).first()
    n_val, mse = validation.agg(
        F.count("*"), F.avg(squared_error(target, F.lit(mean)))
    ).first()
    return {"n_train": n_train, "n_val": n_val, "baseline_mse": mse}


def search_tree_count(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    target: str,
    tree_counts: Sequence[int],
    model_path: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Report the validation ``mse`` for each tree count and save the best forest to ``model_path``.

    Ties go to the smallest forest, and counts below 1 are reported as invalid. Random forest trees are independent, so
    the first n trees of the largest forest form a forest of size n. One fit and one scan therefore cover all candidates.
    """
    valid_counts = sorted(n_trees for n_trees in tree_counts if n_trees > 0)
    if not valid_counts:
        raise ValueError(f"None of the forest sizes {list(tree_counts)} is positive")
    spark = train.sparkSession
    fit = partial(
        train_forest,
        train,
        features,
        target,
        replace(settings, n_trees=valid_counts[-1]),
    )
    largest_model, baseline_metrics = run_concurrently(
        spark, [fit, partial(baseline, train, validation, target)]
    )
    forest = export_forest(spark, largest_model, name=target)
    mse_by_count = {
        row.n_trees: row.mse
        for row in forest.error_by_tree_count(validation, target).collect()
    }
    best_count = min(valid_counts, key=mse_by_count.get)
    forest.save(model_path, n_trees=best_count)
    rows = [
        {
            "n_trees": n_trees,
            "is_valid": n_trees in valid_counts,
            **baseline_metrics,
            "mse": mse_by_count.get(n_trees),
            "is_best": n_trees == best_count,
        }
        for n_trees in tree_counts
    ]
    return create_local_table(
        spark,
        rows,
        f"n_trees int, is_valid boolean, {_BASELINE_SCHEMA}, mse double, is_best boolean",
    )


def boosting_curve(
    train: DataFrame,
    validation: DataFrame,
    features: Sequence[str],
    target: str,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Fit and save a boosted model, and report ``train_mse`` and ``val_mse`` after each boosting iteration."""
    spark = train.sparkSession
    model = train_boosted(train, features, target, settings)
    train_errors, val_errors, baseline_metrics, _ = run_concurrently(
        spark,
        [
            partial(boosting_errors, model, train, target),
            partial(boosting_errors, model, validation, target),
            partial(baseline, train, validation, target),
            partial(save_model, model, model_path),
        ],
    )
    rows = [
        {
            "n_trees": n_trees,
            **baseline_metrics,
            "train_mse": train_mse,
            "val_mse": val_mse,
        }
        for n_trees, (train_mse, val_mse) in enumerate(
            zip(train_errors, val_errors), start=1
        )
    ]
    return create_local_table(
        spark,
        rows,
        f"n_trees int, {_BASELINE_SCHEMA}, train_mse double, val_mse double",
    )


def cross_validate(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    n_folds: int = 5,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Cross-validate a forest and return each row's ``fold``, out-of-fold ``prediction`` and ``fold_mse``."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}")
    folds_df = materialise(
        df.withColumn("fold", fold_number(keys, n_folds, settings.seed)), "fold"
    )

    def score_fold(fold: int) -> DataFrame:
        model = train_forest(
            folds_df.filter(F.col("fold") != fold), features, target, settings
        )
        return predict(model, folds_df.filter(F.col("fold") == fold)).select(
            *cols([*keys, "fold", target, "prediction"])
        )

    scored_df = materialise(
        union_all(
            run_concurrently(
                df.sparkSession, [partial(score_fold, fold) for fold in range(n_folds)]
            )
        )
    )
    fold_mse_df = mean_squared_error(scored_df, target, by=["fold"]).select(
        "fold", F.col("mse").alias("fold_mse")
    )
    return scored_df.join(F.broadcast(fold_mse_df), "fold").select(
        *cols(scored_df.columns), "fold_mse"
    )


def monthly_backtest(
    df: DataFrame,
    time_col: str,
    features: Sequence[str],
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Run an expanding-window backtest, reporting forest and mean-baseline MSE for each month after the first."""
    spark = df.sparkSession
    month = F.col("_month")
    # Partition by month so that each fit and evaluation reads only the months it needs.
    partitioned_df = materialise(
        df.withColumn("_month", F.trunc(F.to_date(col(time_col)), "month")), "_month"
    )
    months = sorted(
        row[0] for row in partitioned_df.select(month).dropna().distinct().collect()
    )

    def evaluate_month(month_start: date) -> dict:
        train_df = partitioned_df.filter(month < month_start)
        test_df = partitioned_df.filter(month == month_start)
        model = train_forest(train_df, features, target, settings)
        metrics = mean_squared_error(predict(model, test_df), target).first()
        return {
            "month_start": month_start,
            **baseline(train_df, test_df, target),
            "mse": metrics.mse,
        }

    results = run_concurrently(
        spark, [partial(evaluate_month, month_start) for month_start in months[1:]]
    )
    report_df = create_local_table(
        spark, results, f"month_start date, {_BASELINE_SCHEMA}, mse double"
    )
    return report_df.withColumnRenamed("n_val", "n_test")
