"""Shuffle billions of small integers as a few compressed rows.

Each task sends one ``payload`` of whole columns to each destination partition. This takes two or three bytes per
n-gram, whereas one row per n-gram would take ten times as much space and add per-row overhead in the JVM.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from pricewright.llm.arrays import find_run_offsets
from pricewright.llm.batches import Batches

_VALUES_PER_CHUNK = 2**19


def pack(*columns: np.ndarray) -> bytes:
    """Compress integer columns of any lengths. Values are split into byte planes, so zero bytes compress well."""
    header = np.array([len(columns), *map(len, columns)], "<u4").tobytes()
    byte_planes = (
        np.ascontiguousarray(column, "<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
        for column in columns
    )
    return zstandard.compress(b"".join([header, *byte_planes]), 1)


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decompress a :func:`pack` payload into its columns."""
    data = np.frombuffer(zstandard.decompress(payload), np.uint8)
    header = data[: 4 + 4 * int(data[:4].view("<u4")[0])]
    byte_planes = np.split(data[len(header) :], 8 * np.cumsum(header.view("<u4")[1:-1]))
    return [
        column.reshape(8, -1).T.copy().view("<i8").ravel() for column in byte_planes
    ]


def pack_sorted(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Like :func:`pack`, but delta-encode ``keys``, which should mostly ascend in small increments."""
    return pack(np.diff(keys, prepend=0), *values)


def unpack_sorted(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Decode a stream of :func:`pack_sorted` payloads and yield the concatenated columns in chunks of bounded size."""
    buffer, buffered_size = [], 0
    for batch in batches:
        for payload in batch["payload"]:
            deltas, *values = unpack(payload.as_py())
            buffer.append([deltas.cumsum(), *values])
            buffered_size += max(map(len, buffer[-1]))
            if buffered_size >= _VALUES_PER_CHUNK:
                yield list(map(np.concatenate, zip(*buffer)))
                buffer, buffered_size = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def sum_by_key(batches: Batches) -> list[np.ndarray]:
    """Return the sorted distinct keys of a stream of :func:`pack_sorted` payloads, and each value column's sums."""
    totals: list[np.ndarray] = []
    for chunk in unpack_sorted(batches):
        keys, *values = map(np.concatenate, zip(totals, chunk)) if totals else chunk
        order = keys.argsort(kind="stable")
        group_starts = find_run_offsets(keys[order])[:-1]
        totals = [
            keys[order[group_starts]],
            *(np.add.reduceat(column[order], group_starts) for column in values),
        ]
    return totals


def group_by_destination(destinations: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct destination with the indices at which it occurs, in ascending order."""
    composite_keys = np.sort(
        destinations.astype(np.int64) << 32 | np.arange(len(destinations))
    )
    for start, stop in pairwise(find_run_offsets(composite_keys >> 32)):
        yield int(composite_keys[start] >> 32), composite_keys[start:stop] & (2**32 - 1)


def partition_by_destination(
    df: DataFrame, n_destinations: int, *sort_cols: str
) -> DataFrame:
    """Repartition to one partition per ``destination``, sorting each by ``sort_cols`` if given."""
    partitioned = df.repartitionById(n_destinations, "destination")
    return partitioned.sortWithinPartitions(*sort_cols) if sort_cols else partitioned
