import json
import math
import random
from statistics import fmean

import pytest

from pricewright.jobs.scoring import evaluate_model, score_csv
from pricewright.models.scoring import BlockScorer, predict
from pricewright.models.stored import StoredForest
from pricewright.sources.csv_files import read_csv
from tests.support import (
    INF,
    NAN,
    assert_rows,
    collect_column,
    make_df,
    physical_plan,
    write_files,
)
from tests.trees import leaf, split, stump, make_trees_df

VALUES = [None, NAN, -INF, INF, 0.0, 1.0, 2.0, 3.0]
ROWS = [
    dict(a=a, b=b, y=float(n % 5))
    for n, (a, b) in enumerate((a, b) for a in VALUES for b in VALUES)
]


def generate_random_trees(leaf_values: list) -> list[list[dict]]:
    rng = random.Random(9)

    def build_subtree(nodes: list, depth: int) -> int:
        position = len(nodes)
        nodes.append(leaf(rng.choice(leaf_values)))
        if depth and rng.random() < 0.8:
            right = build_subtree(nodes, depth - 1)
            left = build_subtree(nodes, depth - 1)
            nodes[position] = split(
                rng.choice("ab"),
                rng.choice(VALUES[2:]),
                left,
                right,
                rng.random() < 0.5,
            )
        return position

    trees = [[] for _ in range(8)]
    for nodes in trees:
        build_subtree(nodes, depth=4)
    return trees


def reference_tree_predict(nodes: list[dict], row: dict) -> float | str:
    node = nodes[0]
    while "feature" in node:
        value = row[node["feature"]]
        goes_left = (
            node["missing_left"]
            if value is None or math.isnan(value)
            else value <= node["threshold"]
        )
        node = nodes[node["left_pos" if goes_left else "right_pos"]]
    return next(iter(node.values()))


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "id int, a double, b double, y double",
        [(n, *row.values()) for n, row in enumerate(ROWS)],
    )


@pytest.mark.parametrize(
    "broadcast_nodes", [10_000, 45], ids=["one pass", "several passes"]
)
class TestStoredForest:
    def test_regression_averages_tree_predictions(self, spark, rows, broadcast_nodes):
        trees = generate_random_trees([0.5, 1.25, 7.0, 30.0])
        forest = StoredForest(
            make_trees_df(spark, trees), broadcast_nodes=broadcast_nodes
        )
        tree_preds = [
            [reference_tree_predict(nodes, row) for nodes in trees] for row in ROWS
        ]
        assert_rows(
            predict(forest, rows).select("id", "prediction"),
            enumerate(map(fmean, tree_preds)),
        )
        expected_errors = [
            (
                n_trees,
                len(ROWS),
                fmean(
                    (row["y"] - fmean(preds[:n_trees])) ** 2
                    for row, preds in zip(ROWS, tree_preds)
                ),
            )
            for n_trees in range(1, 9)
        ]
        assert_rows(forest.error_by_tree_count(rows, "y"), expected_errors)

    def test_classification_uses_majority_vote_with_ties_broken_by_label_order(
        self, spark, rows, broadcast_nodes
    ):
        trees = generate_random_trees(["cut", "Hold", "hold", ""])
        forest = StoredForest(
            make_trees_df(spark, trees), broadcast_nodes=broadcast_nodes
        )
        votes_by_row = [
            sorted(reference_tree_predict(nodes, row) for nodes in trees)
            for row in ROWS
        ]
        assert collect_column(predict(forest, rows), "prediction", "id") == [
            max(votes, key=votes.count) for votes in votes_by_row
        ]


def test_scoring_does_not_shuffle(spark, rows):
    forest = StoredForest(make_trees_df(spark, [stump("a", 1.0, 1.0, 2.0)]))
    assert "Exchange" not in physical_plan(predict(forest, rows))


def test_forest_handles_leaf_only_trees_and_empty_input(spark, rows):
    forest = StoredForest(make_trees_df(spark, [[leaf(1.0)], [leaf(2.0)]]))
    assert set(collect_column(predict(forest, rows), "prediction", "id")) == {1.5}
    assert_rows(
        forest.error_by_tree_count(rows.limit(0), "y"), [(1, 0, None), (2, 0, None)]
    )


@pytest.mark.parametrize(
    "nodes",
    [[], [split("a", 1.0, 1, 5), leaf(1.0)], [split("a", 1.0, 0, 1), leaf(1.0)]],
)
def test_rejects_malformed_trees(spark, nodes):
    with pytest.raises(ValueError, match="stored tree"):
        StoredForest(make_trees_df(spark, [nodes]))


def test_rejects_unknown_or_ambiguous_model(spark):
    trees_df = make_trees_df(spark, [[leaf(1.0)]], "first").union(
        make_trees_df(spark, [[leaf(2.0)]], "second")
    )
    for model_name in ("third", None):
        with pytest.raises(ValueError):
            StoredForest(trees_df, model_name)


def test_custom_model_receives_only_finite_rows_with_features_in_given_order(rows):
    class DifferenceModel:
        def predict(self, features):
            if features.empty or not features.abs().lt(math.inf).all(axis=None):
                raise ValueError("incomplete block")
            return features.iloc[:, 0] - features.iloc[:, 1]

    def expected(row: dict) -> float | None:
        return (
            row["b"] - row["a"]
            if all(row[name] in VALUES[4:] for name in "ab")
            else None
        )

    assert collect_column(
        predict(DifferenceModel(), rows, ["b", "a"]), "prediction", "id"
    ) == list(map(expected, ROWS))
    with pytest.raises(ValueError, match="features"):
        predict(DifferenceModel(), rows)


def test_evaluates_custom_classifier_and_saves_metrics(spark, tmp_path):
    class SignClassifier:
        def predict(self, features):
            return ["raise" if value > 0 else "cut" for value in features["x"]]

    test_df = make_df(
        spark, "x double, move string", [(1.0, "raise"), (-1.0, "cut"), (2.0, None)]
    )
    metrics_df = evaluate_model(
        BlockScorer(SignClassifier(), ["x"], "string"), test_df, "move", str(tmp_path)
    )
    assert metrics_df.first().n_rows == 2
    saved_metrics = [json.loads(file.read_text()) for file in tmp_path.glob("*.json")]
    assert saved_metrics == [
        {"accuracy": 1.0, "precision": 1.0, "recall": 1.0, "f1_score": 1.0}
    ]


def test_score_csv_writes_predictions_as_csv(spark, tmp_path):
    source = write_files(tmp_path / "raw", {"a.csv": "id,a\n1,0.5\n2,NA\n3,7\n"})
    score_csv(
        spark,
        source,
        StoredForest(make_trees_df(spark, [stump("a", 1.0, 10.0, 20.0)])),
        f"{tmp_path}/scored",
    )
    assert_rows(
        read_csv(spark, f"{tmp_path}/scored"),
        [("a.csv", 1, 0.5, 10.0), ("a.csv", 3, 7.0, 20.0)],
    )
