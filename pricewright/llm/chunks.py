"""Chunking and caching, so that each distinct word is tokenized once per worker rather than once per occurrence.

A *chunk* is a word with its leading whitespace. Tokenizers that split on whitespace never produce a token that crosses
the end of a word, so a text's tokens are the concatenation of its chunks' tokens.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import from_byte_buffers, to_byte_buffers

ChunkBoundaryFn = Callable[[np.ndarray], np.ndarray]

CHUNKED_BLOCK_BYTES = 6 * 2**20

_MEMO_BYTES = 32 * 2**20

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of chunk boundaries over all offsets in UTF-8 ``data``, including the end offset.

    A boundary precedes a space or newline that definitely follows a non-whitespace character. Ambiguous positions are
    skipped, which only makes a chunk longer.
    """
    candidates = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_bytes = data[candidates - 1]
    may_follow_space = (prev_bytes <= ord(" ")) | (
        (prev_bytes >= 0x80) & np.isin(data[candidates - 2], _WIDE_SPACE_BYTES)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates[~may_follow_space]] = True
    return is_boundary


def byte_level_ends(data: np.ndarray) -> np.ndarray:
    """Extend :func:`word_ends` with boundaries between an ASCII letter and a following comma or full stop.

    Byte-level tokenizers also split there, so a word is tokenized once regardless of which mark follows it.
    """
    is_boundary = word_ends(data)
    punct_indices = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
    prev_lowercase = data[punct_indices - 1] | 0x20
    is_boundary[
        punct_indices[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))]
    ] = True
    return is_boundary


def split_chunks(
    texts: pa.Array, boundary_fn: ChunkBoundaryFn = word_ends
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunks and the per-text offsets into them."""
    data, text_offsets = to_byte_buffers(texts)
    is_boundary = boundary_fn(data)
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, chunk_offsets, pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )


class ChunkCache:
    """Caches the result of ``compute_fn`` for each distinct chunk.

    When the cache is full, the newer half is evicted, since frequent chunks tend to be seen first.
    """

    def __init__(
        self,
        compute_fn: Callable[[pa.Array], pa.Array],
        boundary_fn: ChunkBoundaryFn = word_ends,
    ):
        self._compute = compute_fn
        self._ends = boundary_fn
        self._chunks = pa.array([], pa.string())
        self._results = compute_fn(self._chunks)

    def apply(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the result for every chunk of ``texts`` and the per-text offsets into those results."""
        cached_chunks = self._chunks
        cached_results = self._results
        while (
            len(cached_chunks)
            and cached_chunks.nbytes + cached_results.nbytes > _MEMO_BYTES
        ):
            cached_chunks, cached_results = (
                cached_chunks[: len(cached_chunks) // 2],
                cached_results[: len(cached_chunks) // 2],
            )
        chunks, offsets = split_chunks(texts, self._ends)
        dict_array = chunks.dictionary_encode()
        # Looking up cached chunks in the block's dictionary needs a smaller hash table than the reverse.
        dict_indices = (
            pc.index_in(cached_chunks, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_chunks) + np.arange(len(misses))
        self._chunks, self._results = pa.concat_arrays(
            [cached_chunks, misses]
        ), pa.concat_arrays([cached_results, self._compute(misses)])
        return self._results.take(cache_indices).take(dict_array.indices), offsets


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
