"""Tests for nearest-neighbour search against brute-force ranking by cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm import neighbours, queries
from pricewright.llm.corpus import load_table
from pricewright.llm.neighbours import (
    build_index,
    find_exact_neighbours,
    recall,
    search_index,
)
from pricewright.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from pricewright.storage import materialise
from tests.llm.corpora import with_clashing_columns
from tests.support import INF, NAN, assert_rows, make_df, sample_tables_dir

SCHEMA = "vec_id bigint, embedding array<double>"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def test_robust_prune_prefers_diverse_neighbours_to_closer_occluded_ones():
    angles = np.radians([0, 10, 12, -30, 170])
    vectors = l2_normalise(np.column_stack([np.cos(angles), np.sin(angles)]))
    candidates = np.array([[4, 2, NO_NODE, 1, 3]])
    assert robust_prune(
        vectors, np.array([0]), candidates, GraphSettings(3, relaxation=1)
    ).tolist() == [[1, 3, NO_NODE]]
    assert robust_prune(
        vectors, np.array([0]), candidates, GraphSettings(3, relaxation=1.2)
    ).tolist() == [[1, 3, 4]]


def test_beam_search_visits_few_nodes_and_keeps_high_recall_with_dense_cluster():
    points = np.random.default_rng(0).normal(size=(2100, 32))
    points[::3] = 1 + points[::3] / 20
    vectors = l2_normalise(points[:2000])
    query_vectors = l2_normalise(points[2000:])
    graph, entry_points = build_graph(vectors, GraphSettings())
    beams, visited = beam_search(vectors, graph, entry_points, query_vectors, 64)
    exact_neighbours = np.argsort(-query_vectors @ vectors.T)[:, :5]
    assert (
        np.mean(
            [
                np.isin(expected, beam[:5])
                for expected, beam in zip(exact_neighbours, beams)
            ]
        )
        > 0.95
    )
    assert visited.shape[1] < 150 and len(entry_points) < 50


def test_sharded_exact_search_matches_full_cosine_ranking(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_QUERIES_PER_TASK", 4)
    points = np.random.default_rng(1).normal(size=(120, 6))
    vectors_df = make_df(spark, SCHEMA, enumerate(points.tolist()))
    similarities = points @ points.T / np.outer(*[np.linalg.norm(points, axis=1)] * 2)
    expected = [
        (query_id, rank, neighbour_id, similarities[query_id, neighbour_id])
        for query_id in range(10)
        for rank, neighbour_id in enumerate(
            np.argsort(-similarities[query_id])[1:6].tolist(), 1
        )
    ]
    assert_rows(
        find_exact_neighbours(
            vectors_df, vectors_df.filter("vec_id < 10"), shard_rows=25
        ),
        expected,
    )


def test_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0.0, 0.0]),
        (4, [1.0, None]),
        (5, [NAN, 1.0]),
        (6, [-INF, 1.0]),
        (None, [1.0]),
    ]
    identical_vector_rows = [(vec_id, [2.0, 0.0]) for vec_id in range(100, 300)]
    edge_case_rows = [
        (7, [1e300, 1e300, 0.0]),
        (7, [1e300, 1e300, 0.0]),
        (8, [0.0, 1e-300, 0.0]),
        (9, [1.0]),
    ]
    vectors_df = with_clashing_columns(
        make_df(spark, SCHEMA, invalid_rows + identical_vector_rows + edge_case_rows)
    )
    index_df = materialise(build_index(vectors_df, shard_rows=60))
    assert index_df.count() == 203
    queries_df = vectors_df.filter("vec_id <= 101 AND vec_id != 100").unionByName(
        make_df(spark, SCHEMA, [(0, [1.0] * 4)]), True
    )
    expected_ties = [
        (101, rank, vec_id, 1.0)
        for rank, vec_id in enumerate([100, 102, 103, 104, 105], 1)
    ]
    assert_rows(
        search_index(index_df, queries_df),
        [*expected_ties, (7, 1, 8, math.sqrt(0.5)), (8, 1, 7, math.sqrt(0.5))],
    )


def test_empty_input_and_invalid_settings(spark):
    empty_df = make_df(spark, SCHEMA, [])
    assert search_index(materialise(build_index(empty_df)), empty_df).count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        GraphSettings(relaxation=0.5)


def test_recall_on_sample_embeddings(spark):
    tables_dir = sample_tables_dir("sf0.1")
    vectors_df = load_table(spark, tables_dir, "embeddings")
    neighbours_df = materialise(queries.nearest_embeddings(spark, tables_dir))
    queries_df = vectors_df.filter(F.col("vec_id") % 50 == 0)
    assert neighbours_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert neighbours_df.count() == 5 * queries_df.count()
    assert recall(neighbours_df, find_exact_neighbours(vectors_df, queries_df)) >= 0.95
