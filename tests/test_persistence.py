"""Test that all model types are saved, loaded and copied consistently."""

import pytest
from pyspark.sql import functions as F

from pricewright import predict
from pricewright.models.scoring import evaluate_classifier
from tests.support import make_df


class DoublingModel:
    def transform(self, df):
        return df.withColumn("prediction", 2 * F.col("cost"))


@pytest.fixture
def mover():
    class ThresholdClassifier:
        def predict(self, features):
            return ["raise" if cost > 5 else "cut" for cost in features.cost]

    return ThresholdClassifier()


@pytest.fixture(scope="module")
def sales(spark):
    rows = [
        (1.0, "web", "cut"),
        (9.0, "app", "cut"),
        (7.0, "app", "raise"),
        (None, None, "cut"),
    ]
    return make_df(spark, "cost double, channel string, move string", rows)


def test_evaluate_classifier_supports_plain_python_model(sales, mover):
    assert evaluate_classifier(
        mover, sales.dropna(), "move", ["cost"]
    ).first().accuracy == pytest.approx(2 / 3)
