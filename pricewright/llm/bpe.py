"""Byte-level BPE encoding and decoding using a table of merge ranks."""

import base64
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffers,
    find_run_offsets,
    to_byte_buffers,
)
from pricewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    broadcast_worker_singleton,
    split_text_blocks,
)
from pricewright.llm.chunks import (
    CHUNKED_BLOCK_BYTES,
    ChunkCache,
    byte_level_ends,
    concat_lists,
)
from pricewright.llm.corpus import select_texts
from pricewright.llm.rank_queue import RankQueue

# The standard pre-tokenization pattern for byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TOMBSTONE = -1


class Ranks(NamedTuple):
    """A BPE vocabulary in which each token's id is also its merge rank."""

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def read(cls, path: str | Path) -> "Ranks":
        """Read a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls.of(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )

    @classmethod
    def of(cls, tokens: Sequence[bytes | None]) -> "Ranks":
        """Build a vocabulary from tokens in rank order. All 256 single-byte tokens must be present."""
        token_to_id = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in token_to_id for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        pairs = sorted(
            (token_to_id[token[:split]] << 32 | token_to_id[token[split:]], rank)
            for token, rank in token_to_id.items()
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        )
        keys, ranks = np.array([*pairs, (2**63 - 1, len(tokens))]).T
        byte_ids = np.array(
            [token_to_id[bytes([byte])] for byte in range(256)], np.int32
        )
        return cls(
            pa.array(tokens, pa.binary()), byte_ids, keys.copy(), ranks.astype(np.int32)
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or the vocabulary size if the pair cannot be merged."""
        keys = left.astype(np.int64) << 32 | right
        indices = self.pair_keys.searchsorted(keys)
        indices[self.pair_keys[indices] != keys] = -1
        return self.pair_ranks[indices]

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes. Out-of-vocabulary ids raise an error."""
        tokens = self.tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("A token id is null or not in the vocabulary")
        data, offsets = to_byte_buffers(tokens)
        return from_byte_buffers(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().to_numpy())],
            pa.binary(),
        )


def encode(docs_df: DataFrame, ranks: Ranks, round_trip: bool = False) -> DataFrame:
    """Tokenize each row of ``docs_df``, returning its ``doc_id`` and token ``ids`` without special tokens.

    ``round_trip`` adds a ``decoded`` column with the bytes decoded from those ids in the same pass. Null and empty
    texts produce empty lists; null ``doc_id`` values and duplicate rows are preserved. Among equally ranked pairs, the
    leftmost merges first. Requires no shuffle, and runtime is roughly linear in pre-token length.
    """
    get_encoder = broadcast_worker_singleton(
        docs_df.sparkSession, _build_encoder, *ranks
    )

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        vocab, cache = get_encoder()
        for block in split_text_blocks(batches, CHUNKED_BLOCK_BYTES):
            ids = concat_lists(*cache.apply(block["text"]))
            yield (
                [block["doc_id"], ids, vocab.decode(ids)]
                if round_trip
                else [block["doc_id"], ids]
            )

    schema = "doc_id bigint, ids array<int>"
    return map_batches(
        select_texts(docs_df),
        encode_batches,
        f"{schema}, decoded binary" if round_trip else schema,
    )


def decode(encoded_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode the ``ids`` in each row of ``encoded_df``, returning its ``doc_id`` and the ``decoded`` bytes.

    The result is binary because a slice of token ids may end mid-character. Null lists are treated as empty.
    """
    broadcast_ranks = encoded_df.sparkSession.sparkContext.broadcast(tuple(ranks))

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        vocab = Ranks(*broadcast_ranks.value)
        return ([batch["doc_id"], vocab.decode(batch["ids"])] for batch in batches)

    token_ids_df = encoded_df.select(
        "doc_id", F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    )
    return map_batches(token_ids_df, decode_batches, "doc_id bigint, decoded binary")


def _build_encoder(*fields) -> tuple[Ranks, ChunkCache]:
    ranks = Ranks(*fields)
    return ranks, ChunkCache(
        lambda chunks: _encode_chunks(chunks, ranks), byte_level_ends
    )


def _encode_chunks(chunks: pa.Array, ranks: Ranks) -> pa.ListArray:
    matches = list(map(regex.compile(SPLIT_PATTERN).findall, chunks.to_pylist()))
    offsets = lengths_to_offsets(list(map(len, matches)))
    dict_array = (
        pa.array(chain.from_iterable(matches), pa.string())
        .cast(pa.binary())
        .dictionary_encode()
    )
    del matches
    return concat_lists(
        merge_pre_tokens(dict_array.dictionary, ranks).take(dict_array.indices), offsets
    )


def merge_pre_tokens(pre_tokens: pa.BinaryArray, ranks: Ranks) -> pa.ListArray:
    """Apply BPE merges and return the token ids of each pre-token.

    All pre-tokens share one doubly linked list, with a node per byte and a sentinel between pre-tokens. A priority
    queue holds the nodes that can merge with their successor, and each iteration applies the lowest-ranked merge
    wherever it occurs. The queue uses lazy deletion: an entry whose pair has changed is skipped when it is popped.
    """
    sentinel = len(ranks.tokens)
    ids = _build_initial_nodes(pre_tokens, ranks, sentinel)
    nodes = np.arange(len(ids), dtype=np.int32)
    prev_node = nodes - 1
    next_node = nodes + 1
    parent_indices = np.cumsum(ids == sentinel, dtype=np.int32)
    pair_ranks = ranks.merged(ids, np.roll(ids, -1))
    queue = RankQueue(sentinel)
    queue.push(pair_ranks, nodes)

    def select_merges(rank: int, candidates: np.ndarray) -> np.ndarray:
        """Select the merges that sequential BPE would apply consecutively within a pre-token; requeue deferred ones."""
        positions = np.arange(len(candidates))
        chain_start = np.maximum.accumulate(
            np.where(prev_node[candidates] == np.roll(candidates, 1), 0, positions)
        )
        is_selected = (positions - chain_start) % 2 == 0
        merged_ids = np.full(len(candidates), rank)
        follows_merge = np.isin(
            prev_node[candidates], next_node[candidates[is_selected]]
        )
        left_ranks = ranks.merged(
            np.where(follows_merge, rank, ids[prev_node[candidates]]), merged_ids
        )
        # A merge may create a lower-ranked pair, which takes priority over the merges to its right.
        preempts = is_selected & (
            np.minimum(
                left_ranks,
                ranks.merged(merged_ids, ids[next_node[next_node[candidates]]]),
            )
            < rank
        )
        if preempts.any():
            prior_preemptions = np.cumsum(preempts) - preempts
            offsets = find_run_offsets(parent_indices[candidates])
            is_deferred = prior_preemptions > np.repeat(
                prior_preemptions[offsets[:-1]], np.diff(offsets)
            )
            queue.push(merged_ids[is_deferred], candidates[is_deferred])
            is_selected &= ~is_deferred
        return candidates[is_selected]

    while queue:
        rank, left = queue.pop()
        left = left[pair_ranks[left] == rank]
        if not len(left):
            continue
        left.sort()
        if (parent_indices[left[1:]] == parent_indices[left[:-1]]).any():
            left = select_merges(rank, left[find_run_offsets(left)[:-1]])
        right = next_node[left]
        ids[left], ids[right], pair_ranks[right] = rank, _TOMBSTONE, sentinel
        next_node[left] = next_node[right]
        prev_node[next_node[left]] = left
        changed_nodes = np.concatenate([prev_node[left], left])
        pair_ranks[changed_nodes] = new_ranks = ranks.merged(
            ids[changed_nodes], ids[next_node[changed_nodes]]
        )
        queue.push(new_ranks, changed_nodes)

    ids = ids[ids != _TOMBSTONE]
    sentinel_indices = np.flatnonzero(ids == sentinel)
    return pa.ListArray.from_arrays(
        pa.array(sentinel_indices - np.arange(len(sentinel_indices)), pa.int32()),
        ids[ids != sentinel],
    )


def _build_initial_nodes(
    pre_tokens: pa.BinaryArray, ranks: Ranks, sentinel: int
) -> np.ndarray:
    """Return the initial token id of each node, with sentinels delimiting the pre-tokens.

    A pre-token that is already in the vocabulary gets a single node, even if no sequence of merges would produce it.
    """
    data, offsets = to_byte_buffers(pre_tokens)
    vocab_ids = pc.index_in(pre_tokens, ranks.tokens).fill_null(-1).to_numpy()
    lengths = np.diff(offsets)
    in_vocab = vocab_ids >= 0
    ids = ranks.byte_ids[data]
    keep_mask = np.repeat(~in_vocab, lengths)
    ids[offsets[:-1][in_vocab]], keep_mask[offsets[:-1][in_vocab]] = (
        vocab_ids[in_vocab],
        True,
    )
    return np.insert(
        ids[keep_mask], lengths_to_offsets(np.where(in_vocab, 1, lengths)), sentinel
    )
