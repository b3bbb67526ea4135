"""Weighted word shingles, ProbMinHash signatures, and the probability Jaccard similarity that the signatures estimate.

See O. Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard similarity",
2020. When all weights are equal, the similarity reduces to the ordinary Jaccard index.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_sums,
    splitmix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    hash_spans,
    split_words,
)


class Shingles(NamedTuple):
    """Distinct shingle hashes for a batch of texts, sorted within each text, with normalised weights in ``shares``."""

    hashes: np.ndarray
    shares: np.ndarray
    bounds: np.ndarray

    def of(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and normalised weights of one text."""
        text_slice = slice(*self.bounds[text_index : text_index + 2])
        return self.hashes[text_slice], self.shares[text_slice]


def extract_weighted_shingles(texts: pa.Array, shingle_size: int) -> Shingles:
    """Extract weighted word n-grams from lowercased, whitespace-tokenised texts.

    A text with fewer than ``shingle_size`` words yields a single shingle. A shingle that occurs n times has weight
    1 + ln n, so that a repeated line does not dominate the rest of the text.
    """
    words = split_words(pc.utf8_lower(texts))
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    text_indices = offsets_to_parent_indices(offsets)
    hashes = hash_spans(
        words.hashes, starts, starts + np.minimum(n_words, shingle_size)[text_indices]
    )
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    run_offsets = find_run_offsets(hashes, text_indices)
    weights = 1 + np.log(np.diff(run_offsets))
    offsets = run_offsets.searchsorted(offsets)
    return Shingles(
        hashes[run_offsets[:-1]],
        weights / np.repeat(segment_sums(weights, offsets), np.diff(offsets)),
        offsets,
    )


def compute_minhash_signatures(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute a ProbMinHash signature of ``n_slots`` 16-bit values for each text.

    The probability that two signatures match in a slot equals the similarity of their texts.

    Each shingle is a Poisson process seeded by its hash, with its normalised weight as the rate. Every arrival is
    assigned to a random slot, and each slot keeps the earliest one. Sampling stops for a shingle once its arrival time
    passes the largest slot minimum of its text, so most shingles of a long text need only one draw.
    """
    hashes = shingles.hashes
    rates = shingles.shares
    text_indices = offsets_to_parent_indices(shingles.bounds)
    n_texts = len(shingles.bounds) - 1
    min_arrivals = np.full(n_texts * n_slots, np.inf)
    signatures = np.zeros(n_texts * n_slots, "<u2")
    last_arrivals, n_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        draws = np.arange(n_draws + 1, n_draws + n_draws // 3 + 2, dtype=np.uint64)
        random_bits = splitmix64(hashes + GOLDEN_GAMMA * draws[:, None])
        arrivals = (
            last_arrivals
            - np.log(((random_bits >> 40) + 0.5) / 2**24).cumsum(axis=0) / rates
        )
        slot_indices = text_indices * n_slots + (
            (random_bits >> 16 & 2**24 - 1) * n_slots >> 24
        ).view(np.int64)
        np.minimum.at(min_arrivals, slot_indices.ravel(), arrivals.ravel())
        is_min = arrivals == min_arrivals[slot_indices]
        signatures[slot_indices[is_min]] = random_bits[is_min]
        active = np.flatnonzero(
            arrivals[-1] < min_arrivals.reshape(-1, n_slots).max(axis=1)[text_indices]
        )
        hashes = hashes[active]
        rates = rates[active]
        text_indices = text_indices[active]
        last_arrivals = arrivals[-1, active]
        n_draws += len(draws)
    return signatures.reshape(n_texts, n_slots)


def probability_jaccard(shingles: Shingles, x_index: int, y_index: int) -> float:
    """Return the exact similarity of two texts: 1 / sum_j max(x_j / x_i, y_j / y_i), summed over common shingles i."""
    (x_hashes, x), (y_hashes, y) = shingles.of(x_index), shingles.of(y_index)
    positions = y_hashes.searchsorted(x_hashes).clip(max=len(y) - 1)
    is_common = y_hashes[positions] == x_hashes
    x, y = x[is_common], y[positions[is_common]]
    # After sorting by x / y, the max is the y term up to index i and the x term after it.
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y)))


def similarity_upper_bound(x_overlap: np.ndarray, y_overlap: np.ndarray) -> np.ndarray:
    """Return the maximum similarity of two texts, given the fraction of each one's weight in common shingles."""
    product = x_overlap * y_overlap
    return product / np.maximum(x_overlap + y_overlap - product, 1e-300)
