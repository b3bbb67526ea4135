"""A skip-chain conditional random field (CRF), based on Sutton and McCallum, 2004.

Each token is a node with one label. Chain edges connect adjacent tokens, and skip edges connect distant mentions of the
same entity. Edges of the same type share one potential table. The graph has cycles, so marginals are approximated with
loopy belief propagation.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

MAX_ROUNDS = 60

_TOLERANCE = 0.01

# Left (earlier) and right (later) node indices of each edge.
Edges = tuple[np.ndarray, np.ndarray]


class TokenGraph(NamedTuple):
    """Model input: one row of hashed ``features`` per node, and the ``edges`` grouped by type.

    A node has at most one edge of each type in each direction.
    """

    features: np.ndarray
    edges: list[Edges]


class Weights(NamedTuple):
    """Model parameters: the ``features`` vocabulary, a ``unary`` row per feature and a ``pairwise`` table per edge type.

    ``unary`` ends with an extra row of zeros for out-of-vocabulary features.
    """

    features: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray


def compute_marginals(graph: TokenGraph, weights: Weights) -> np.ndarray:
    """Return the marginal probability of each label at each node."""
    return _propagate_beliefs(
        _lookup_feature_rows(graph, weights.features), graph, weights
    )[0]


def fit(
    graph: TokenGraph,
    labels: np.ndarray,
    features: np.ndarray,
    n_labels: int,
    n_steps: int = 70,
) -> Weights:
    """Maximise the likelihood of ``labels`` with Adam, under a Gaussian prior on the weights of ``features``.

    The gradient for each feature and label pair is its observed count minus its expected count under the beliefs.
    """
    shapes = (len(features) + 1, n_labels), (len(graph.edges), n_labels, n_labels)
    weights = Weights(features, *map(np.zeros, shapes))
    feature_rows = _lookup_feature_rows(graph, features)
    one_hot = np.eye(n_labels)[labels]
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights[1:]]
    for step in range(1, n_steps + 1):
        beliefs, expected_pairs = _propagate_beliefs(feature_rows, graph, weights)
        unary_grad = np.zeros_like(weights.unary)
        for label, errors in enumerate((one_hot - beliefs).T):
            unary_grad[:-1, label] = np.bincount(
                feature_rows.ravel(),
                np.tile(errors, len(feature_rows)),
                len(unary_grad),
            )[:-1]
        pairwise_grad = (
            np.array([one_hot[left].T @ one_hot[right] for left, right in graph.edges])
            - expected_pairs
        )
        for param, grad, (exp_avg, exp_avg_sq) in zip(
            weights[1:], (unary_grad, pairwise_grad), moments
        ):
            grad -= 0.2 * param
            exp_avg += 0.2 * (grad - exp_avg)
            exp_avg_sq += 0.1 * (grad**2 - exp_avg_sq)
            param += (
                0.5
                * (1.05 - step / n_steps)
                * exp_avg
                / (1 - 0.8**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.9**step)) + 0.5)
            )
    return weights


def _lookup_feature_rows(graph: TokenGraph, features: np.ndarray) -> np.ndarray:
    indices = pd.Index(features).get_indexer(graph.features.T.ravel())
    return np.where(indices < 0, len(features), indices).reshape(graph.features.T.shape)


def _normalise_rows(values: np.ndarray) -> np.ndarray:
    return values / (values @ np.ones(values.shape[1]))[:, None]


def _propagate_beliefs(
    feature_rows: np.ndarray, graph: TokenGraph, weights: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Run loopy belief propagation and return the node beliefs and the expected label-pair counts per edge type.

    A node resends its messages only after an incoming message changes by more than the tolerance. Most nodes converge
    in a few rounds, and the result for one document does not depend on the other documents in the graph.
    """
    scores = sum(weights.unary.take(row, axis=0) for row in feature_rows)
    beliefs = np.exp((scores - scores[:, :1]).clip(-60, 60))
    potentials = np.exp(weights.pairwise)
    messages = [np.ones((2, len(left), beliefs.shape[1])) for left, _ in graph.edges]
    changed = np.ones(len(beliefs), bool)
    for _ in range(MAX_ROUNDS):
        active = changed
        changed = np.zeros(len(beliefs), bool)
        for endpoints, potential, edge_messages in zip(
            graph.edges, potentials, messages
        ):
            for direction, transition in enumerate((potential, potential.T)):
                edges = np.flatnonzero(active[endpoints[direction]])
                sources = endpoints[direction][edges]
                targets = endpoints[1 - direction][edges]
                message = _normalise_rows(
                    (
                        beliefs.take(sources, axis=0)
                        / edge_messages[1 - direction].take(edges, axis=0)
                    )
                    @ transition
                )
                ratio = message / edge_messages[direction].take(edges, axis=0)
                old_beliefs = _normalise_rows(beliefs.take(targets, axis=0))
                edge_messages[direction][edges], beliefs[targets] = (
                    message,
                    old_beliefs * ratio,
                )
                changed[
                    targets[np.abs(ratio - 1) @ np.ones(len(transition)) > _TOLERANCE]
                ] = True
        if not changed.any():
            break

    expected_pairs = np.zeros_like(potentials)
    for edge_type, ((left, right), (forward, backward)) in enumerate(
        zip(graph.edges, messages)
    ):
        left_beliefs = beliefs[left] / backward
        right_beliefs = beliefs[right] / forward
        normalisers = np.einsum(
            "nk,nk->n", left_beliefs @ potentials[edge_type], right_beliefs
        )
        expected_pairs[edge_type] = (
            (left_beliefs / normalisers[:, None]).T
            @ right_beliefs
            * potentials[edge_type]
        )
    return _normalise_rows(beliefs), expected_pairs
