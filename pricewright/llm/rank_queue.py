"""A priority queue for small integer ranks that finds the minimum in a few word operations."""

from collections import defaultdict

import numpy as np

from pricewright.llm.arrays import find_run_offsets

_WORD_BITS = 64


class RankQueue:
    """A bucket queue with one bucket of positions per rank, indexed by a hierarchical bitmap.

    At the lowest level, a bit is set if its bucket is non-empty. At higher levels, a bit is set if the corresponding
    word one level down is non-zero. The top level is a single word.
    """

    def __init__(self, n_ranks: int):
        self._n_ranks = n_ranks
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._bitmaps = [[0] * -(-n_ranks // _WORD_BITS)]
        while len(self._bitmaps[-1]) > 1:
            self._bitmaps.append([0] * -(-len(self._bitmaps[-1]) // _WORD_BITS))

    def __bool__(self) -> bool:
        return self._bitmaps[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ranks of ``n_ranks`` or higher."""
        valid_indices = (ranks < self._n_ranks).nonzero()[0]
        order = valid_indices[ranks[valid_indices].argsort()]
        ranks, positions = ranks[order], positions[order]
        run_offsets = find_run_offsets(ranks)
        for rank, start, stop in zip(
            ranks[run_offsets[:-1]].tolist(),
            run_offsets.tolist(),
            run_offsets[1:].tolist(),
        ):
            if rank not in self._buckets:
                index = rank
                for bitmap in self._bitmaps:
                    index, bit = divmod(index, _WORD_BITS)
                    bitmap[index] |= 1 << bit
            self._buckets[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the minimum rank and all its positions."""
        rank = 0
        for bitmap in reversed(self._bitmaps):
            word = bitmap[rank]
            rank = rank * _WORD_BITS + (word & -word).bit_length() - 1
        index = rank
        for bitmap in self._bitmaps:
            index, bit = divmod(index, _WORD_BITS)
            bitmap[index] ^= 1 << bit
            if bitmap[index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))
