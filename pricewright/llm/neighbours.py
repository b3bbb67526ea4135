"""Nearest neighbour search by cosine similarity, using a sharded graph index or brute force.

Rows are ignored if their id is null, or if their vector is null, empty, all zeros, or has a null or non-finite
component. Duplicate ids are resolved by keeping the smallest vector. Only vectors of the same dimension are compared.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from pricewright.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from pricewright.llm.pruned_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
)
from pricewright.operators.lookup import join_lookup_tables
from pricewright.session import get_shuffle_partitions
from pricewright.storage import materialise

_QUERIES_PER_TASK = 8192
_VALUES_PER_STEP = 2**21

# Takes a batch of query vectors and returns the candidate pairs to score, as query indices and shard row indices.
_CandidateGenerator = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = 8192,
) -> DataFrame:
    """Build an index over rows of ``vec_id`` and ``embedding``, as a regular DataFrame that can be persisted.

    Rows are hash-partitioned by id into shards of about ``shard_rows``, so shards stay balanced however the vectors
    cluster. Each row has its ``node`` in the shard's graph, that node's ``neighbours`` and an ``is_entry`` flag.
    Vectors with the same direction share a node.
    """

    def build_shard_index(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        unit_vectors, nodes = np.unique(
            _l2_normalise(_to_scaled_matrix(shard)), axis=0, return_inverse=True
        )
        order = np.random.default_rng(0).permutation(len(unit_vectors))
        graph, entry_points = build_graph(unit_vectors[order], settings)
        nodes = order.argsort().astype(np.int32)[nodes]
        edge_mask = graph[nodes] != NO_NODE
        neighbours = pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(edge_mask.sum(axis=1)), pa.int32()),
            graph[nodes][edge_mask],
        )
        index_columns = {
            "node": nodes,
            "neighbours": neighbours,
            "is_entry": np.isin(nodes, entry_points),
        }
        return pa.table(
            {**dict(zip(shard.column_names, shard.columns)), **index_columns}
        )

    sharded = _assign_partitions(_prepare_vectors(vectors), "shard", shard_rows)
    schema = (
        f"{sharded.schema.toDDL()}, node int, neighbours array<int>, is_entry boolean"
    )
    return _repartition_and_group(sharded, "shard").applyInArrow(
        build_shard_index, schema
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 5, beam: int = 128
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours by beam search of every shard, excluding its own id.

    ``queries`` has the same columns as the indexed table. The result has ``query_id``, a 1-based ``rank``, ``vec_id``
    and ``score``, the cosine similarity of the original vectors in double precision. Ties go to the smaller id. Persist
    the index before searching it, because it is read more than once.
    """
    return _search_top_k(
        index, queries, k, partial(_make_graph_searcher, k, max(beam, k + 1))
    )


def find_exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192
) -> DataFrame:
    """Compute the exact result that :func:`search_index` approximates, by comparing blocks of queries with all rows."""
    return _search_top_k(
        _assign_partitions(_prepare_vectors(vectors), "shard", shard_rows),
        queries,
        k,
        partial(_make_brute_force_searcher, k),
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    with_hits = exact.join(
        retrieved.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.agg(F.coalesce(F.avg(F.zeroifnull("hit")), F.lit(1.0))).first()[0]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda component: component != 0
    )
    valid_rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_valid
    )
    deduplicated = valid_rows.groupBy("vec_id").agg(
        F.min("embedding").alias("embedding")
    )
    return materialise(deduplicated.withColumn("dimensions", F.size("embedding")))


def _assign_partitions(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> DataFrame:
    """Add ``partition_col``, hashing the vectors of each dimension into partitions of about the given size."""
    partition_counts = vectors.groupBy("dimensions").agg(
        F.ceil(F.count("*") / rows_per_partition).alias("n_parts")
    )
    with_counts = join_lookup_tables(vectors, {"dimensions": partition_counts})
    return with_counts.withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), "n_parts")
    ).drop("n_parts")


def _repartition_and_group(rows: DataFrame, *partition_cols: str) -> GroupedData:
    """Group with a fixed partition count. Groups are small but compute-heavy, so AQE must not coalesce them."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "dimensions", *partition_cols
    ).groupBy("dimensions", *partition_cols)


def _replicate_across_partitions(
    rows: DataFrame, other: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row once per ``partition_col`` value, up to the maximum in ``other`` for the same dimension."""
    max_partitions = other.groupBy("dimensions").agg(F.max(partition_col).alias("last"))
    return (
        join_lookup_tables(rows, {"dimensions": max_partitions})
        .withColumn(partition_col, F.explode(F.sequence(F.lit(0), "last")))
        .drop("last")
    )


def _search_top_k(
    shards: DataFrame,
    queries: DataFrame,
    k: int,
    make_searcher: Callable[[pa.Table, np.ndarray], _CandidateGenerator],
) -> DataFrame:
    """Cogroup every query block with every shard, then merge the per-shard results into a global top ``k``."""
    arrow_schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [arrow_schema.empty_table()]
        if len(shard) and len(query_block):
            vectors = _to_scaled_matrix(shard)
            vec_ids = shard["vec_id"].to_numpy()
            generate_candidates = make_searcher(shard, vectors)
            for batch in query_block.to_batches(256):
                query_vectors = _to_scaled_matrix(pa.table(batch))
                query_ids = batch["vec_id"].to_numpy()
                query_rows, candidate_rows = generate_candidates(query_vectors)
                is_not_self = query_ids[query_rows] != vec_ids[candidate_rows]
                query_rows = query_rows[is_not_self]
                candidate_rows = candidate_rows[is_not_self]
                scores = _cosine_similarities(
                    query_vectors, query_rows, vectors, candidate_rows
                )
                order = np.lexsort((vec_ids[candidate_rows], -scores, query_rows))
                query_offsets = find_run_offsets(query_rows[order])
                top_k = order[
                    concat_ranges(
                        query_offsets[:-1], np.diff(query_offsets).clip(max=k)
                    )
                ]
                columns = [
                    query_ids[query_rows[top_k]],
                    vec_ids[candidate_rows[top_k]],
                    scores[top_k],
                ]
                results.append(pa.table(columns, schema=arrow_schema))
        return pa.concat_tables(results)

    query_blocks = _assign_partitions(
        _prepare_vectors(queries), "block", _QUERIES_PER_TASK
    )
    left = _repartition_and_group(
        _replicate_across_partitions(shards, query_blocks, "block"), "shard", "block"
    )
    right = _repartition_and_group(
        _replicate_across_partitions(query_blocks, shards, "shard"), "shard", "block"
    )
    shard_results = left.cogroup(right).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _make_graph_searcher(
    k: int, beam: int, shard: pa.Table, vectors: np.ndarray
) -> _CandidateGenerator:
    rows_by_node = np.lexsort((shard["vec_id"].to_numpy(), shard["node"].to_numpy()))
    node_offsets = find_run_offsets(shard["node"].to_numpy()[rows_by_node])
    first_rows = rows_by_node[node_offsets[:-1]]
    adjacency_lists = shard["neighbours"].take(first_rows).combine_chunks()
    degrees = adjacency_lists.value_lengths().to_numpy()
    graph = np.full((len(first_rows), degrees.max()), NO_NODE, np.int32)
    graph[np.arange(degrees.max()) < degrees[:, None]] = (
        adjacency_lists.flatten().to_numpy()
    )
    unit_vectors = _l2_normalise(vectors[first_rows])
    entry_points = np.flatnonzero(shard["is_entry"].to_numpy()[first_rows])

    def generate_candidates(query_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        beams, _ = beam_search(
            unit_vectors, graph, entry_points, _l2_normalise(query_vectors), beam
        )
        query_rows = np.nonzero(beams != NO_NODE)[0]
        nodes = beams[beams != NO_NODE]
        # Rows that share a node tie, so only the smallest ids can rank. Take k + 1, as one may be the query's own id.
        counts = np.diff(node_offsets)[nodes].clip(max=k + 1)
        return (
            np.repeat(query_rows, counts),
            rows_by_node[concat_ranges(node_offsets[nodes], counts)],
        )

    return generate_candidates


def _make_brute_force_searcher(
    k: int, shard: pa.Table, vectors: np.ndarray
) -> _CandidateGenerator:
    unit_vectors = _l2_normalise(vectors, np.float64)
    cutoff_index = max(len(shard) - k - 1, 0)

    def generate_candidates(query_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        similarities = _l2_normalise(query_vectors, np.float64) @ unit_vectors.T
        return np.nonzero(
            similarities
            >= np.partition(similarities, cutoff_index, axis=1)[:, [cutoff_index]]
            - 1e-12
        )

    return generate_candidates


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as float64, each scaled by a power of two to prevent overflow without changing cosines."""
    vectors = (
        rows["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray, precision: type = np.float32) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(precision)


def _cosine_similarities(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute cosine similarities row by row, so equal vectors get bit-identical scores regardless of position."""
    scores = np.empty(len(left_rows))
    chunk_size = _VALUES_PER_STEP // left.shape[1] + 1
    for start in range(0, len(scores), chunk_size):
        a = left[left_rows[start : start + chunk_size]]
        b = right[right_rows[start : start + chunk_size]]
        scores[start : start + chunk_size] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        )
    return scores
