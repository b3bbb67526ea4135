"""Cluster near-duplicate documents using ProbMinHash signatures, LSH banding and exact verification.

No step enumerates all pairs in a bucket. Documents are compared in *tiles* of bounded size, and each tile emits only a
spanning forest of the links it finds. The steps are:

1. Deduplicate documents with identical weighted shingles, keeping one representative.
2. Assign representatives to the same bucket if their signatures match on a whole band.
3. Verify each one against its pivot, the smallest id it shares a bucket with. This takes linear time and gives a group
   of close copies a single *label*, regardless of the group's size.
4. In buckets that still contain multiple labels, compare all signatures with different labels. Pairs that might reach
   the threshold form *candidate components*.
5. In each candidate component, verify all candidate pairs that are not yet connected.
"""

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import lengths_to_offsets, segment_sums, concat_ranges
from pricewright.llm.batches import (
    Batches,
    Columns,
    group_sorted_batches,
    map_batches,
    map_blocks,
)
from pricewright.llm.components import connected_components
from pricewright.llm.corpus import (
    document_key,
    select_keyed_texts,
    semi_join_documents,
    sanitised_text,
    anti_join_documents,
)
from pricewright.llm.probminhash import (
    probability_jaccard,
    similarity_upper_bound,
    compute_minhash_signatures,
    extract_weighted_shingles,
)
from pricewright.operators.lookup import join_lookup_tables
from pricewright.session import get_shuffle_partitions
from pricewright.storage import materialise, scratch_tables

_Materialiser = Callable[[DataFrame], DataFrame]

# Takes a row index and an array of other row indices in a tile, and returns a mask of those linked to the row.
_LinkPredicate = Callable[[int, np.ndarray], np.ndarray]

_EPSILON = 1e-9


@dataclass(frozen=True)
class DedupSettings:
    """Similarity, LSH and block size settings for near-duplicate detection.

    With the default bands, the false negative rate for a pair exactly at the threshold is about 1 in 100,000. The two
    block sizes bound task memory and do not affect which documents are compared.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 5
    block_sketches: int = 1024
    block_text_bytes: int = 2**20

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_slots,
            self.block_sketches,
            self.block_text_bytes,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(
                "The threshold must lie above 0 and at most at 1, and all sizes must be positive"
            )

    @property
    def slots(self) -> int:
        """The number of slots in a signature."""
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching slots: five standard deviations below the mean for a pair at the threshold."""
        return self.slots * self.threshold - 5 * math.sqrt(
            self.slots * self.threshold * (1 - self.threshold)
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with its cluster ``class_id``, a ``keep`` flag and its input row count ``n_rows``.

    Two documents are linked if the probability Jaccard similarity of their weighted shingles is at least the threshold.
    A cluster is a connected component of these links. Its id is its smallest ``doc_id``, which is the document to keep.

    A null text, or one without words, forms a singleton cluster. A row with a null ``doc_id`` uses its negative
    surrogate key. Duplicate rows count once, and if an id has several texts, the one with the smallest hash is used.
    """
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(_compute_signatures(docs, settings))
        by_fingerprint = signatures.filter(F.col("fingerprint").isNotNull()).groupBy(
            "fingerprint"
        )
        representatives = store(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"),
                F.count("*").alias("copies"),
                F.min("sketch").alias("sketch"),
            )
        )
        with_components = representatives.join(
            connected_components(
                _find_duplicate_links(docs, representatives, settings, store), store
            ),
            "doc_id",
            "left",
        )
        duplicates = with_components.filter(
            (F.col("copies") > 1) | F.col("component").isNotNull()
        )
        clusters = store(
            duplicates.select(
                "fingerprint", F.coalesce("component", "doc_id").alias("class_id")
            )
        )
        cluster_id = F.coalesce("class_id", "doc_id")
        result = join_lookup_tables(signatures, {"fingerprint": clusters}).select(
            "doc_id",
            cluster_id.alias("class_id"),
            (cluster_id == F.col("doc_id")).alias("keep"),
            "n_rows",
        )
        return materialise(result)


def drop_near_duplicates(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per cluster found by :func:`cluster_near_duplicates`."""
    clusters = cluster_near_duplicates(docs, settings)
    keep = F.col("keep")
    has_duplicate_id = F.col("n_rows") > 1
    duplicate_id_rows = semi_join_documents(
        docs, clusters.filter(keep & has_duplicate_id)
    )
    min_hash_row = F.min_by(
        F.struct("*"), F.xxhash64(sanitised_text(duplicate_id_rows))
    ).alias("row")
    deduplicated = (
        duplicate_id_rows.groupBy(document_key(duplicate_id_rows))
        .agg(min_hash_row)
        .select("row.*")
    )
    return anti_join_documents(docs, clusters.filter(~keep | has_duplicate_id)).union(
        deduplicated
    )


def _compute_signatures(docs: DataFrame, settings: DedupSettings) -> DataFrame:
    def hash_block(block: pa.RecordBatch) -> Columns:
        shingles = extract_weighted_shingles(block["text"], settings.shingle_words)
        contents = (
            b"".join(shingles.of(text_index)) for text_index in range(len(block))
        )
        fingerprints = [
            hashlib.sha256(content).digest()[:16] if content else None
            for content in contents
        ]
        return [
            block["doc_id"],
            block["hash"],
            fingerprints,
            list(map(bytes, compute_minhash_signatures(shingles, settings.slots))),
        ]

    hashed = select_keyed_texts(docs).withColumn("hash", F.xxhash64("text"))
    signatures = map_blocks(
        hashed,
        hash_block,
        "doc_id bigint, hash bigint, fingerprint binary, sketch binary",
    )
    selected_signature = F.min_by(F.struct("fingerprint", "sketch"), "hash").alias(
        "chosen"
    )
    return (
        signatures.groupBy("doc_id")
        .agg(F.count("*").alias("n_rows"), selected_signature)
        .select("doc_id", "n_rows", "chosen.*")
    )


def _find_duplicate_links(
    docs: DataFrame,
    representatives: DataFrame,
    settings: DedupSettings,
    store: _Materialiser,
) -> DataFrame:
    """Return verified links that yield the same connected components as the full set of links."""
    members = store(_assign_lsh_buckets(representatives, settings, store))
    pivots = store(members.groupBy("doc_id").agg(F.min("pivot").alias("group")))
    texts_by_id = select_keyed_texts(semi_join_documents(docs, pivots)).groupBy(
        "doc_id"
    )
    candidates = texts_by_id.agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    candidates = store(
        candidates.join(representatives.select("doc_id", "sketch"), "doc_id")
    )
    text_load = (
        F.octet_length("text") + F.length("sketch")
    ) / settings.block_text_bytes

    pivot_groups = pivots.select(
        "group", F.explode(F.array("doc_id", "group")).alias("doc_id")
    ).distinct()
    pivot_groups = pivot_groups.join(candidates, "doc_id").withColumn(
        "label", F.col("doc_id")
    )
    tiles = _replicate_to_tiles(
        pivot_groups, F.col("doc_id") == F.col("group"), text_load, store
    )
    pivot_links = store(
        _find_spanning_links(tiles, partial(_make_exact_predicate, settings))
    )
    endpoints = pivot_links.select(
        F.explode(F.array("doc_id", "other_id")).alias("doc_id"), "other_id"
    )
    labels = (
        endpoints.union(pivots.select("doc_id", "doc_id"))
        .groupBy("doc_id")
        .agg(F.min("other_id").alias("label"))
    )
    labels = store(labels)

    unresolved = _filter_unresolved_members(
        store(members.join(labels, "doc_id")), candidates, settings, store
    )
    unresolved = unresolved.join(candidates.drop("text"), "doc_id")
    tiles = _replicate_to_tiles(
        unresolved, F.col("label"), F.lit(1 / settings.block_sketches), store
    )
    candidate_components = connected_components(
        _find_spanning_links(tiles, partial(_make_signature_predicate, settings)), store
    )

    component_members = (
        candidate_components.withColumnRenamed("component", "group")
        .join(labels, "doc_id")
        .join(candidates, "doc_id")
    )
    tiles = _replicate_to_tiles(component_members, F.col("label"), text_load, store)
    return pivot_links.union(
        _find_spanning_links(tiles, partial(_make_exact_predicate, settings))
    )


def _assign_lsh_buckets(
    representatives: DataFrame, settings: DedupSettings, store: _Materialiser
) -> DataFrame:
    """Return a row per ``doc_id`` and non-singleton bucket (``group``), with the bucket's smallest id as ``pivot``."""
    band_bytes = 2 * settings.band_slots
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", band * band_bytes + 1, band_bytes)
        )
        for band in range(settings.bands)
    ]
    entries = representatives.select(
        "doc_id", F.explode(F.array(*band_hashes)).alias("group")
    )
    buckets = entries.groupBy("group").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = store(buckets.filter(F.col("size") > 1).drop("size"))
    return join_lookup_tables(entries, {"group": shared_buckets}).filter(
        F.col("pivot").isNotNull()
    )


def _filter_unresolved_members(
    members: DataFrame,
    candidates: DataFrame,
    settings: DedupSettings,
    store: _Materialiser,
) -> DataFrame:
    """Return the members of buckets with multiple labels, pruning large buckets of those that cannot have a link.

    A widely quoted passage fills large buckets with otherwise unrelated documents. Comparing them all would take
    quadratic time, but a document can only be linked if enough of its shingle weight also occurs under another label.
    """
    is_mixed = F.min("label") < F.max("label")
    is_large = F.count("*") > settings.block_sketches
    buckets = members.groupBy("group").agg(
        is_mixed.alias("is_mixed"), is_large.alias("is_large")
    )
    mixed_buckets = store(buckets.filter("is_mixed").drop("is_mixed"))
    members = join_lookup_tables(members.drop("pivot"), {"group": mixed_buckets})
    small_bucket_members = members.filter(~F.col("is_large"))
    large_bucket_members = members.filter("is_large")
    if mixed_buckets.filter("is_large").isEmpty():
        return small_bucket_members.drop("is_large")

    def explode_shingles(block: pa.RecordBatch) -> Columns:
        hashes, weights, offsets = extract_weighted_shingles(
            block["text"], settings.shingle_words
        )
        ids = [
            np.repeat(block[name].to_numpy(), np.diff(offsets))
            for name in ("doc_id", "label")
        ]
        return [hashes.view(np.int64), weights, *ids]

    large_bucket_docs = candidates.drop("sketch").join(
        large_bucket_members.select("doc_id", "label").distinct(), "doc_id"
    )
    shingles = map_blocks(
        large_bucket_docs,
        explode_shingles,
        "shingle bigint, share double, doc_id bigint, label bigint",
    )
    shared_shingles = (
        shingles.groupBy("shingle")
        .agg(is_mixed.alias("is_mixed"))
        .filter("is_mixed")
        .hint("rebalance")
    )
    shared_weights = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(F.sum("share").alias("share"))
    )
    linkable = store(
        shared_weights.filter(F.col("share") >= settings.threshold - _EPSILON)
    )
    return small_bucket_members.unionByName(
        large_bucket_members.join(linkable, "doc_id", "left_semi")
    ).drop("is_large")


def _replicate_to_tiles(
    members: DataFrame, side: Column, load: Column, store: _Materialiser
) -> DataFrame:
    """Replicate members so that any two in the same ``group`` with different ``side`` values share a ``tile``.

    Each group is hash-partitioned into blocks with a total ``load`` of about 1, and a tile is a pair of blocks. The
    group's largest side gets its own blocks, which are not paired with each other. A very large group with only a few
    members on other sides therefore takes linear time.
    """
    members = members.withColumn("side", side)
    side_loads = members.groupBy("group", "side").agg(F.sum(load).alias("load"))
    block_counts = side_loads.groupBy("group").agg(
        F.max_by("side", "load").alias("main_side"),
        F.ceil(F.max("load")).alias("main_blocks"),
        F.ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
    )
    n_other_blocks = F.col("stray_blocks")
    n_main_blocks = F.col("main_blocks")
    is_main = F.col("side") == F.col("main_side")
    id_hash = F.xxhash64("doc_id")
    block = F.when(is_main, n_other_blocks + F.pmod(id_hash, n_main_blocks)).otherwise(
        F.pmod(id_hash, n_other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, n_other_blocks).otherwise(n_other_blocks + n_main_blocks) - 1,
    )
    with_block_counts = join_lookup_tables(
        members, {"group": store(block_counts.filter(n_other_blocks > 0))}
    ).filter(n_other_blocks.isNotNull())
    paired = with_block_counts.withColumn("partner", F.explode(partner_blocks)).filter(
        F.col("partner") != block
    )
    tile = F.xxhash64("group", F.least(block, "partner"), F.greatest(block, "partner"))
    return paired.select(tile.alias("tile"), *members.drop("group", "side").columns)


def _find_spanning_links(
    tiles: DataFrame, make_predicate: Callable[[pa.RecordBatch], _LinkPredicate]
) -> DataFrame:
    """Link each document to the smallest id in its connected component within each tile.

    The traversal only compares visited rows with unvisited ones, so a densely connected tile finishes in a few steps.
    """

    def traverse_tiles(batches: Batches) -> Iterator[Columns]:
        for _, tile_batches in group_sorted_batches(batches, "tile"):
            tile = pa.concat_batches(tile_batches)
            ids = tile["doc_id"].to_numpy()
            is_linked = make_predicate(tile)
            roots = ids.copy()
            unvisited = np.arange(len(tile))
            while len(unvisited) > 1:
                stack, unvisited = [unvisited[0]], unvisited[1:]
                while stack and len(unvisited):
                    row = stack.pop()
                    link_mask = is_linked(row, unvisited)
                    roots[unvisited[link_mask]] = roots[row]
                    stack.extend(unvisited[link_mask])
                    unvisited = unvisited[~link_mask]
            yield [ids[roots != ids], roots[roots != ids]]

    sorted_tiles = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    ).sortWithinPartitions("tile", "doc_id")
    return map_batches(sorted_tiles, traverse_tiles, "doc_id bigint, other_id bigint")


def _make_signature_predicate(
    settings: DedupSettings, tile: pa.RecordBatch
) -> _LinkPredicate:
    """Build a predicate that accepts pairs with different labels and enough matching signature slots."""
    labels = tile["label"].to_numpy()
    signatures = np.frombuffer(b"".join(tile["sketch"].to_pylist()), "<u2").reshape(
        len(tile), -1
    )

    def predicate(row: int, others: np.ndarray) -> np.ndarray:
        mask = labels[others] != labels[row]
        mask[mask] = (signatures[others[mask]] == signatures[row]).sum(
            axis=1
        ) >= settings.least_agreement
        return mask

    return predicate


def _make_exact_predicate(
    settings: DedupSettings, tile: pa.RecordBatch
) -> _LinkPredicate:
    """Build a predicate that accepts same-label pairs and candidates whose exact similarity reaches the threshold."""
    labels = tile["label"].to_numpy()
    is_candidate = _make_signature_predicate(settings, tile)
    min_similarity = settings.threshold - _EPSILON
    shingles = extract_weighted_shingles(tile["text"], settings.shingle_words)
    _, weights, offsets = shingles
    shingle_ids = np.unique_inverse(shingles.hashes).inverse_indices
    row_weights = np.zeros(len(shingle_ids))

    def compute_upper_bound(row: int, others: np.ndarray) -> np.ndarray:
        row_slice = slice(*offsets[row : row + 2])
        lengths = offsets[others + 1] - offsets[others]
        other_indices = concat_ranges(offsets[others], lengths)
        other_offsets = lengths_to_offsets(lengths)
        row_weights[shingle_ids[row_slice]] = weights[row_slice]
        matched_weights = row_weights[shingle_ids[other_indices]]
        row_weights[shingle_ids[row_slice]] = 0
        return similarity_upper_bound(
            segment_sums(matched_weights, other_offsets),
            segment_sums(weights[other_indices] * (matched_weights > 0), other_offsets),
        )

    def predicate(row: int, others: np.ndarray) -> np.ndarray:
        mask = is_candidate(row, others)
        if mask.sum() > 1:
            mask[mask] = compute_upper_bound(row, others[mask]) >= min_similarity
        mask[mask] = [
            probability_jaccard(shingles, row, other) >= min_similarity
            for other in others[mask]
        ]
        return mask | (labels[others] == labels[row])

    return predicate
