"""Evaluate trained models on held-out synthetic data in which price depends only on cost."""

import json
import random

import pytest
from pricewright.jobs.training import train_from_csv
from pricewright.models.scoring import predict
from pricewright.operators.metrics import mean_squared_error
from pricewright.operators.splitting import split_sides, train_val_split
from tests.support import make_df, write_files

FEATURES = ["cost", "noise"]
PRICE_VARIANCE = 200**2 / 12


def generate_synthetic_sales() -> list[tuple]:
    rng = random.Random(10)
    costs = [rng.uniform(0, 100) for _ in range(500)]
    return [
        (n, cost, rng.random(), 2 * cost + rng.gauss(0, 1))
        for n, cost in enumerate(costs)
    ]


@pytest.fixture(scope="module")
def sales(spark):
    return make_df(
        spark,
        "id bigint, cost double, noise double, price double",
        generate_synthetic_sales(),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [("x,y\n1,NA\n2,3\n", "No training row"), ("x,y\na,1\n", "not numeric")],
)
def test_training_raises_descriptive_error_on_invalid_data(
    spark, tmp_path, text, complaint
):
    with pytest.raises(ValueError, match=complaint):
        train_from_csv(
            spark, write_files(tmp_path / "data", {"a.csv": text}), f"{tmp_path}/model"
        )
