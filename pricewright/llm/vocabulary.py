"""Build a vocabulary as a sharded table and encode texts into its ids.

Words are hash-partitioned into shards, and a word's id modulo the number of shards equals its shard. Frequent words get
small ids, which pack compactly. Texts are looked up in batches, identified by the ``bundle`` column. Each batch
deduplicates its words before the lookup, so frequent words do not skew the load on their shards.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import lengths_to_offsets, segment_sums, split_words
from pricewright.llm.batches import (
    Batches,
    Columns,
    group_sorted_batches,
    map_batches,
    split_text_blocks,
)
from pricewright.llm.packed import (
    group_by_destination,
    partition_by_destination,
    pack,
    pack_sorted,
    sum_by_key,
    unpack,
)

START, END, UNKNOWN, FIRST_WORD = range(4)

# Two ids fit into one signed 64-bit integer.
ID_BITS = 32

_WORDS_PER_BATCH = 2**20

# Row kinds in a lookup, in the order a task must process them.
_ENTRIES, _WORDS, _TEXTS = range(3)


class Vocabulary(NamedTuple):
    """A sharded vocabulary. ``entries`` packs word hashes, ids and costs into a ``payload`` per ``destination`` shard.

    The cost of an out-of-vocabulary word is ``marker_costs[UNKNOWN]`` plus the ``character_costs`` of its spelling.
    """

    entries: DataFrame
    n_shards: int
    marker_costs: np.ndarray
    character_costs: np.ndarray


def assign_word_ids(word_counts: DataFrame, n_shards: int) -> DataFrame:
    """Build zero-cost vocabulary entries from ``word_counts``, which has a word hash as ``key`` and a ``count``."""

    def assign_shard_ids(batches: Batches) -> Iterator[Columns]:
        for shard, shard_batches in group_sorted_batches(batches, "destination"):
            table = pa.Table.from_batches(shard_batches).sort_by(
                [("count", "descending"), ("key", "ascending")]
            )
            ids = (np.arange(len(table)) + FIRST_WORD) * n_shards + shard
            if ids[-1] >> ID_BITS - 1:
                raise OverflowError(
                    f"The vocabulary needs more than {2 ** (ID_BITS - 1)} ids"
                )
            yield [[shard], [pack(table["key"].to_numpy(), ids, np.zeros_like(ids))]]

    sharded_df = word_counts.select(
        F.pmod("key", F.lit(n_shards)).cast("int").alias("destination"), "key", "count"
    )
    return map_batches(
        partition_by_destination(sharded_df, n_shards),
        assign_shard_ids,
        "destination int, payload binary",
    )


def encode(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode rows of ``doc_id`` and ``text`` by looking up each word in the vocabulary.

    Each output ``payload`` packs five columns. The first four have one value per text: its id, token count, total cost,
    and the number of words equal to both preceding words. The fifth has all token ids: each text's words, then ``END``.
    """
    entries, n_shards, marker_costs, character_costs = vocabulary

    def build_requests(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for batch_index, (*doc_columns, hashes, spelling_costs) in enumerate(
            _iter_word_batches(batches, character_costs)
        ):
            bundle_id, (word_indices, unique_hashes) = (
                partition_id << 32 | batch_index,
                pd.factorize(hashes),
            )
            oov_costs = np.zeros(len(unique_hashes), np.int64)
            oov_costs[word_indices] = spelling_costs
            yield [
                [(partition_id + batch_index) % n_shards],
                [_TEXTS],
                [bundle_id],
                [pack(*doc_columns, word_indices, oov_costs)],
            ]
            requests = {
                shard: pack_sorted(indices, unique_hashes[indices])
                for shard, indices in group_by_destination(unique_hashes % n_shards)
            }
            yield [
                list(requests),
                [_WORDS] * len(requests),
                [bundle_id] * len(requests),
                list(requests.values()),
            ]

    def look_up_words(batches: Batches) -> Iterator[Columns]:
        # Missing hashes get index -1, so the UNKNOWN id and cost must stay last in these arrays.
        hash_index, ids, costs = (
            pd.Index([], np.int64),
            np.array([UNKNOWN]),
            marker_costs[[UNKNOWN]],
        )
        for kind, kind_batches in group_sorted_batches(batches, "kind"):
            for batch in kind_batches:
                if kind == _ENTRIES:
                    hashes, shard_ids, shard_costs = unpack(batch["payload"][0].as_py())
                    hash_index, ids, costs = (
                        pd.Index(hashes),
                        np.append(shard_ids, ids),
                        np.append(shard_costs, costs),
                    )
                elif kind == _WORDS:
                    requests = (unpack(payload.as_py()) for payload in batch["payload"])
                    matches = (
                        (key_deltas, hash_index.get_indexer(hashes))
                        for key_deltas, hashes in requests
                    )
                    yield [
                        batch["kind"],
                        batch["bundle"],
                        [
                            pack(key_deltas, ids[indices], costs[indices])
                            for key_deltas, indices in matches
                        ],
                    ]
                else:
                    yield [batch["kind"], batch["bundle"], batch["payload"]]

    def merge_responses(batches: Batches) -> Iterator[Columns]:
        for _, bundle_batches in group_sorted_batches(batches, "bundle"):
            ids = costs = np.zeros(0, np.int64)
            for kind, kind_batches in group_sorted_batches(bundle_batches, "kind"):
                if kind == _WORDS:
                    _, ids, costs = sum_by_key(kind_batches)
                    continue
                doc_ids, n_words, repeat_counts, word_indices, oov_costs = unpack(
                    next(kind_batches)["payload"][0].as_py()
                )
                offsets = lengths_to_offsets(n_words)
                total_costs = (
                    segment_sums(
                        (costs + oov_costs * (ids == UNKNOWN))[word_indices], offsets
                    )
                    + marker_costs[END]
                )
                yield [
                    [
                        pack_sorted(
                            doc_ids,
                            n_words + 1,
                            total_costs,
                            repeat_counts,
                            np.insert(ids[word_indices], offsets[1:], END),
                        )
                    ]
                ]

    requests_df = map_batches(
        texts,
        build_requests,
        "destination int, kind int, bundle bigint, payload binary",
    )
    combined_df = requests_df.unionByName(
        entries.withColumn("kind", F.lit(_ENTRIES)), allowMissingColumns=True
    )
    responses_df = map_batches(
        partition_by_destination(combined_df, n_shards, "kind"),
        look_up_words,
        "kind int, bundle bigint, payload binary",
    )
    sorted_df = responses_df.repartition("bundle").sortWithinPartitions(
        "bundle", "kind"
    )
    return map_batches(sorted_df, merge_responses, "payload binary")


def _iter_word_batches(
    batches: Batches, character_costs: np.ndarray
) -> Iterator[list[np.ndarray]]:
    """Yield batches of whole texts: id, word count and triple-repeat count per text, hash and spelling cost per word."""
    buffer, buffer_size = [], 0
    for block in split_text_blocks(batches):
        words = split_words(block["text"])
        cumulative_costs = lengths_to_offsets(
            character_costs.take(words.codes, mode="wrap")
        )
        spelling_costs = (
            cumulative_costs[words.stops]
            - cumulative_costs[words.starts]
            + character_costs[ord(" ")]
        )
        is_repeat = words.hashes[1:] == words.hashes[:-1]
        triple_starts = np.flatnonzero(is_repeat[1:] & is_repeat[:-1])
        doc_indices = words.bounds.searchsorted(triple_starts, "right") - 1
        repeat_counts = np.bincount(
            doc_indices[triple_starts + 2 < words.bounds[doc_indices + 1]],
            minlength=len(block),
        )
        doc_ids = block["doc_id"].to_numpy().copy()
        buffer.append(
            [
                doc_ids,
                np.diff(words.bounds),
                repeat_counts,
                words.hashes.view(np.int64),
                spelling_costs,
            ]
        )
        buffer_size += len(block) + len(spelling_costs)
        if buffer_size >= _WORDS_PER_BATCH:
            yield list(map(np.concatenate, zip(*buffer)))
            buffer, buffer_size = [], 0
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))
