"""Flat array representation of trees for vectorized traversal on executors. See :mod:`pricewright.models.stored`."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Tree(NamedTuple):
    """A tree as per-node arrays. Leaves point to themselves, so extra traversal steps have no effect."""

    slot: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaf: np.ndarray
    depth: int


def pack_tree(
    nodes: pa.StructArray, features: Sequence[str], classes: Sequence[str]
) -> Tree:
    """Flatten a stored tree for :func:`predict_leaf_values`. Each leaf holds a price or an index into ``classes``."""

    def to_numpy(column: pa.Array, fill_value) -> np.ndarray:
        return column.fill_null(fill_value).to_numpy(zero_copy_only=False)

    def encode_field(field: str, categories: Sequence[str]) -> np.ndarray:
        return to_numpy(
            pc.index_in(nodes.field(field), pa.array(categories, pa.string())), 0
        ).astype(np.intp)

    is_split = to_numpy(nodes.field("feature").is_valid(), False)
    node_ids = np.arange(len(nodes))
    children = np.stack(
        [
            np.where(is_split, to_numpy(nodes.field(side), -1), node_ids)
            for side in ("right_pos", "left_pos")
        ],
        1,
    )
    return Tree(
        slot=encode_field("feature", features) * 2
        + to_numpy(nodes.field("missing_left"), False),
        threshold=to_numpy(nodes.field("threshold"), 0.0),
        children=children.ravel(),
        leaf=(
            encode_field("leaf_move", classes)
            if classes
            else to_numpy(nodes.field("leaf_price"), np.nan)
        ),
        depth=_compute_depth(children, is_split),
    )


def predict_leaf_values(
    trees: Sequence[tuple], features: Sequence[pa.Array]
) -> Iterator[np.ndarray]:
    """Yield one array per tree, containing the predicted leaf value for each row of the ``features`` columns."""
    feature_matrix = np.column_stack(
        [feature.to_numpy(zero_copy_only=False) for feature in features]
    )
    # Store each value in two slots. A missing value is NaN in the first (goes right), -inf in the second (goes left).
    slots = np.stack(
        [feature_matrix, np.where(np.isnan(feature_matrix), -np.inf, feature_matrix)],
        axis=2,
    ).ravel()
    row_offsets = np.arange(len(feature_matrix)) * 2 * feature_matrix.shape[1]
    # pack_tree has already validated the indices, and np.take is much faster without bounds checking.
    take = partial(np.take, mode="wrap")
    for slot, threshold, children, leaf, depth in trees:
        node = 0
        for _ in range(depth):
            goes_left = take(slots, row_offsets + take(slot, node)) <= take(
                threshold, node
            )
            node = take(children, node + node + goes_left)
        yield np.broadcast_to(take(leaf, node), len(feature_matrix))


def _compute_depth(children: np.ndarray, is_split: np.ndarray) -> int:
    """Return the maximum depth. Raise ``ValueError`` for an empty tree, an out-of-range child index or a cycle."""
    if not len(is_split) or children.min() < 0 or children.max() >= len(is_split):
        raise ValueError(
            "A stored tree is empty or points to a node that it does not have"
        )
    level_nodes = np.array([0])
    for depth in range(len(is_split)):
        level_nodes = np.unique(children[level_nodes[is_split[level_nodes]]])
        if not level_nodes.size:
            return depth
    raise ValueError("A stored tree has a cycle")
