"""Utilities for representing texts, words and hashes as flat NumPy arrays.

Variable-length lists are stored contiguously with an *offsets* array, as in Arrow: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

CharPredicate = Callable[[np.ndarray], np.ndarray]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers to pseudorandom 64-bit values using the SplitMix64 finalizer."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= _SPLITMIX_MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _SPLITMIX_MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def hash_spans(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit polynomial hash of each ``values[start:stop]``."""

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(values) + 1, base, np.uint64))

    prefix_sums = compute_powers(GOLDEN_GAMMA)
    prefix_sums[1:] *= values
    np.cumsum(prefix_sums, out=prefix_sums)
    span_hashes = (prefix_sums[stops] - prefix_sums[starts]) * compute_powers(
        pow(int(GOLDEN_GAMMA), -1, 2**64)
    )[starts]
    return splitmix64(span_hashes + (stops - starts).astype(np.uint64))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of consecutive runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = keys[0][1:] != keys[0][:-1]
    for key in keys[1:]:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return is_boundary.nonzero()[0]


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop indices of each run of true values."""
    transitions = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return transitions[::2], transitions[1::2]


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each list using a 64-bit accumulator. Empty lists sum to 0."""
    is_nonempty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(is_nonempty), np.result_type(values, np.int64))
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def to_byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``string`` or ``binary`` Arrow array from bytes and offsets. Inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of texts, appending a newline to each so that no word spans two texts."""
    strings = texts.to_pylist()
    code_points = np.frombuffer(
        "\n".join([*strings, ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets([len(string) + 1 for string in strings])


def classify_code_points(
    code_points: np.ndarray, predicate: CharPredicate
) -> np.ndarray:
    """Apply a predicate such as ``np.strings.isalpha`` to code points using a lookup table."""
    return predicate(
        np.arange(code_points.max(initial=0) + 1, dtype=np.uint32).view("U1")
    ).take(code_points)


def is_visible(characters: np.ndarray) -> np.ndarray:
    """Return a mask of non-whitespace characters."""
    return ~np.strings.isspace(characters)


class TokenizedWords(NamedTuple):
    """Word hashes for a batch of texts, with per-text offsets (``bounds``) and each word's span in ``codes``."""

    hashes: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


def split_words(
    texts: pa.Array, is_word_char: CharPredicate = is_visible
) -> TokenizedWords:
    """Split texts into words, defined as maximal runs of characters that satisfy ``is_word_char``."""
    code_points, offsets = to_code_points(texts)
    starts, stops = find_true_runs(classify_code_points(code_points, is_word_char))
    return TokenizedWords(
        hash_spans(code_points, starts, stops),
        np.searchsorted(starts, offsets),
        code_points,
        starts,
        stops,
    )
