import pytest

from pricewright.jobs.features import apply_features, build_features
from tests.support import NAN, assert_rows, make_df


def test_saved_feature_pipeline_transforms_new_rows_without_refitting(spark, tmp_path):
    schema = "id int, price double, shop string, cost double, tax double"
    train_df = make_df(
        spark, schema, [(1, NAN, "b", 1.0, 0.2), (2, 7.0, "a", 3.0, 0.2)]
    )
    features_df = build_features(
        train_df,
        str(tmp_path),
        ["shop"],
        ["cost", "tax"],
        "price",
        keys=["id"],
        mean_of="cost",
    )
    assert features_df.columns == ["id", "shop", "cost", "tax", "mean_column", "price"]
    assert_rows(features_df, [(1, 1, -1.0, 0.0, 2.0, None), (2, 0, 1.0, 0.0, 2.0, 7.0)])

    new_df = make_df(
        spark, schema, [(3, 1.0, "new", 12.0, 0.7), (4, 1.0, "b", None, 0.2)]
    )
    assert_rows(
        apply_features(new_df, f"{tmp_path}/fitted"),
        [(3, 1.0, -1, 10.0, 0.5), (4, 1.0, 1, None, 0.0)],
    )
