"""Helpers for building decision trees in the stored forest format."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.sources.catalog import SCHEMAS
from tests.support import make_df


def leaf(value: float | str) -> dict:
    return {"leaf_move" if isinstance(value, str) else "leaf_price": value}


def split(
    feature: str, threshold: float, left: int, right: int, missing_left: bool = False
) -> dict:
    return dict(
        feature=feature,
        threshold=threshold,
        missing_left=missing_left,
        left_pos=left,
        right_pos=right,
    )


def stump(
    feature: str, threshold: float, left_value: float | str, right_value: float | str
) -> list[dict]:
    return [split(feature, threshold, 1, 2), leaf(left_value), leaf(right_value)]


def make_trees_df(
    spark: SparkSession, trees: list[list[dict]], name: str = "model"
) -> DataFrame:
    """Build a ``model_trees`` DataFrame with non-contiguous tree IDs and rows in reverse order."""
    return make_df(
        spark,
        SCHEMAS["model_trees"],
        reversed([(3 * n, name, nodes) for n, nodes in enumerate(trees)]),
    )
