"""An interpolated modified Kneser-Ney trigram model with its vocabulary and counts stored in sharded tables.

Smoothing follows Chen and Goodman (1998). Text is tokenized on whitespace. An out-of-vocabulary word maps to the
unknown token and incurs an additional per-character cost, so gibberish never gets a high probability.

An n-gram consists of a context and a word. The context of "u v w" is the ids ``v, u`` packed into one integer, and
that of "v w" is ``v, 0``. N-grams are range-partitioned by context into shards of about equal total frequency, so a
frequent word spans many shards. Scoring first looks up each word's unigram cost in the vocabulary. It then routes each
trigram to its shard, which returns per-document adjustments to that cost based on the contexts.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    lengths_to_offsets,
    splitmix64,
    offsets_to_parent_indices,
    find_run_offsets,
    split_words,
)
from pricewright.llm.batches import (
    Batches,
    Columns,
    group_sorted_batches,
    map_batches,
    split_text_blocks,
)
from pricewright.llm.corpus import select_keyed_texts, sanitised_text
from pricewright.llm.packed import (
    group_by_destination,
    partition_by_destination,
    pack,
    pack_sorted,
    sum_by_key,
    unpack,
    unpack_sorted,
)
from pricewright.llm.vocabulary import (
    END,
    FIRST_WORD,
    ID_BITS,
    START,
    Vocabulary,
    encode,
    assign_word_ids,
)
from pricewright.session import get_shuffle_partitions
from pricewright.storage import materialise, scratch_tables

Materialiser = Callable[[DataFrame], DataFrame]

# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

_ID_MASK = 2**ID_BITS - 1
_N_CHARACTERS = 2**16

# Fixed-point steps per bit. Surprisals are summed as integers so that totals do not depend on summation order.
_BIT_STEPS = 1024

# Every text block sends a payload to every shard, so above this count only model size, not parallelism, adds shards.
_ENOUGH_SHARDS = 256
_WORDS_PER_SHARD = 4_000_000

# Number of lookups that justifies an additional replica of a shard's counts.
_QUESTIONS_PER_TASK = 4 * _WORDS_PER_SHARD

_BLOCK_BYTES = 2 * 2**20
_BALANCING_FRACTION = 0.01
_SAMPLES_PER_RANGE = 100

_PAYLOADS = "destination int, payload binary"
_COUNTS = "order int, first_shard int, last_shard int, payload binary"
_TALLIES = "kind int, key bigint, count bigint"


class UnigramParams(NamedTuple):
    """Unigram smoothing parameters: discounts, the ``total`` continuation count and a per-word probability ``floor``."""

    discounts: np.ndarray
    total: int
    floor: float

    def probabilities(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Convert continuation counts (numbers of distinct preceding words) to unigram probabilities."""
        return (
            continuation_counts - self.discounts[continuation_counts.clip(max=3)]
        ) / max(self.total, 1) + self.floor


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. Each ``counts`` row packs n-grams of one ``order`` for shards ``first_shard`` to ``last_shard``.

    Driver-side state grows only with the number of shards. ``shard_starts`` holds the contexts at the shard boundaries.
    """

    n_words: int
    vocabulary: Vocabulary
    shard_starts: np.ndarray
    counts: DataFrame
    discounts: dict[int, np.ndarray]
    unigrams: UnigramParams


def train_model(
    reference_docs: DataFrame, store: Materialiser = materialise
) -> TrigramModel:
    """Train a trigram model on the ``text`` column. The vocabulary is every word that occurs at least twice."""
    spark = reference_docs.sparkSession
    with scratch_tables(spark) as store_scratch:
        texts = store_scratch(
            reference_docs.select(
                F.lit(0).cast("bigint").alias("doc_id"),
                sanitised_text(reference_docs).alias("text"),
            )
        )
        vocabulary, n_texts, n_words, vocab_size = _build_vocabulary(
            texts, store_scratch
        )
        encoded = store_scratch(encode(texts, vocabulary))
        range_starts = _sample_range_boundaries(
            encoded,
            n_texts + n_words,
            _choose_shard_count(get_shuffle_partitions(spark), n_words),
        )
        shard_starts = np.unique(range_starts)
        trigrams = store(_count_trigrams(encoded, range_starts, shard_starts))
        lower_orders = store(
            _count_continuations(trigrams, vocabulary.n_shards, shard_starts)
        )
        counts = trigrams.union(lower_orders)

        marker_counts, *histograms = _count_of_counts(counts)
        discounts = {
            order: _estimate_discounts(histogram)
            for order, histogram in enumerate(histograms, 1)
        }
        n_bigrams = int(histograms[1].sum())
        discount_mass = histograms[0] @ discounts[1].take(range(6), mode="clip")
        unigrams = UnigramParams(
            discounts[1],
            n_bigrams,
            (discount_mass / n_bigrams if n_bigrams else 1) / (vocab_size + 2),
        )
        entries = store(
            _add_unigram_costs(
                vocabulary, lower_orders.where(F.col("order") == 1), unigrams
            )
        )
    vocabulary = vocabulary._replace(
        entries=entries,
        marker_costs=_quantise_surprisal(
            unigrams.probabilities(marker_counts[:FIRST_WORD])
        ),
    )
    return TrigramModel(
        n_words,
        vocabulary,
        shard_starts,
        counts.where(F.col("order") > 1),
        discounts,
        unigrams,
    )


def compute_surprisals(
    docs: DataFrame, model: TrigramModel, store: Materialiser = materialise
) -> DataFrame:
    """Return ``n_words``, ``n_tokens``, the total surprisal ``bits`` and ``n_stutters`` for each ``doc_id``.

    ``n_tokens`` includes the end marker, and perplexity is ``2 ** (bits / n_tokens)``. Null text is treated as empty,
    a null ``doc_id`` is replaced by a negative surrogate key, and rows that share an id are summed. To mitigate skew,
    hot shards are detected by sampling and replicated across tasks; the sample does not affect the result.
    """
    encoded = store(encode(select_keyed_texts(docs), model.vocabulary))
    task_offsets = lengths_to_offsets(_compute_replica_counts(encoded, model))
    n_tasks = int(task_offsets[-1])
    task_offsets_col = F.lit(task_offsets.astype(np.int32))
    replica_tasks = F.sequence(
        task_offsets_col[F.col("first_shard")],
        task_offsets_col[F.col("last_shard") + 1] - 1,
    )
    counts = model.counts.select(
        F.explode(replica_tasks).alias("destination"), "payload", "order"
    )
    # Give lookups an order above the model's highest so that they sort after the counts.
    lookups = _build_trigram_lookups(encoded, model, task_offsets).withColumn(
        "order", F.lit(max(model.discounts) + 1)
    )
    partial_scores = _score_trigram_lookups(
        partition_by_destination(counts.union(lookups), n_tasks, "order"),
        model,
        n_tasks,
    )

    def sum_by_document(batches: Batches) -> Iterator[Columns]:
        for _, rows in group_sorted_batches(batches, "destination"):
            doc_ids, n_ends, n_tokens, costs, n_stutters = sum_by_key(rows)
            yield [doc_ids, n_tokens - n_ends, n_tokens, costs / _BIT_STEPS, n_stutters]

    schema = (
        "doc_id bigint, n_words bigint, n_tokens bigint, bits double, n_stutters bigint"
    )
    return map_batches(
        partition_by_destination(partial_scores, n_tasks), sum_by_document, schema
    )


def _build_trigram_lookups(
    encoded: DataFrame, model: TrigramModel, task_offsets: np.ndarray
) -> DataFrame:
    """Route each document's trigrams to a replica of their shard. Per-text totals are sent with the end marker."""
    shard_starts = model.shard_starts

    def route_trigrams(batches: Batches) -> Iterator[Columns]:
        chunks = enumerate(unpack_sorted(batches), TaskContext.get().partitionId())
        for round_robin_index, (doc_ids, n_tokens, costs, n_stutters, words) in chunks:
            tasks = task_offsets[:-1] + round_robin_index % np.diff(task_offsets)
            contexts = _contexts(words)
            text_indices = offsets_to_parent_indices(lengths_to_offsets(n_tokens))
            payloads = {}
            for task, indices in group_by_destination(
                tasks[shard_starts.searchsorted(contexts, "right")]
            ):
                run_offsets = find_run_offsets(text_indices[indices])
                last_indices = indices[run_offsets[1:] - 1]
                source_texts = text_indices[last_indices]
                has_end = words[last_indices] == END
                totals = (
                    costs[source_texts] * has_end,
                    n_stutters[source_texts] * has_end,
                )
                payloads[task] = pack_sorted(
                    doc_ids[source_texts],
                    np.diff(run_offsets),
                    *totals,
                    contexts[indices],
                    words[indices],
                )
            yield [list(payloads), list(payloads.values())]

    return map_batches(encoded, route_trigrams, _PAYLOADS)


def _score_trigram_lookups(
    counts_and_lookups: DataFrame, model: TrigramModel, n_destinations: int
) -> DataFrame:
    """Compute per-document partial sums in each task. Within a partition, counts must precede lookups."""
    discounts = model.discounts
    unigrams = model.unigrams

    def score_partition(batches: Batches) -> Iterator[Columns]:
        tables = {
            order: _NgramTable(*np.zeros((3, 0), np.int64), discounts[order])
            for order in (2, 3)
        }
        # For an unseen bigram the unigram probability cancels out of the adjustment, so 1 serves as a placeholder.
        unigram_probs = np.ones(1)
        for order, rows in group_sorted_batches(batches, "order"):
            if order in tables:
                contexts, words, counts, *continuation_counts = _sum_ngram_counts(
                    unpack_sorted(rows)
                )
                tables[order] = _NgramTable(contexts, words, counts, discounts[order])
                if continuation_counts:
                    unigram_probs = np.append(
                        unigrams.probabilities(*continuation_counts), 1
                    )
                continue
            for doc_ids, n_tokens, costs, n_stutters, contexts, words in unpack_sorted(
                rows
            ):
                bigram_indices, discounted_probs, backoffs = tables[2].find(
                    contexts & ~_ID_MASK, words
                )
                bigram_probs = (
                    discounted_probs + backoffs * unigram_probs[bigram_indices]
                )
                _, discounted_probs, backoffs = tables[3].find(contexts, words)
                cost_deltas = _quantise_surprisal(
                    discounted_probs + backoffs * bigram_probs
                ) - _quantise_surprisal(unigram_probs[bigram_indices])
                text_starts = lengths_to_offsets(n_tokens)[:-1]
                n_ends = np.add.reduceat(words == END, text_starts, dtype=np.int64)
                sums = (
                    doc_ids,
                    n_ends,
                    n_tokens,
                    costs + np.add.reduceat(cost_deltas, text_starts),
                    n_stutters,
                )
                groups = dict(
                    group_by_destination(splitmix64(doc_ids) % n_destinations)
                )
                yield [
                    list(groups),
                    [
                        pack_sorted(*(column[indices] for column in sums))
                        for indices in groups.values()
                    ],
                ]

    return map_batches(counts_and_lookups, score_partition, _PAYLOADS)


class _NgramTable:
    """Lookup table of discounted probabilities and backoff weights for one shard's n-grams of a single order."""

    def __init__(
        self,
        contexts: np.ndarray,
        words: np.ndarray,
        counts: np.ndarray,
        discounts: np.ndarray,
    ):
        run_offsets = find_run_offsets(contexts)
        ngram_discounts = discounts[counts.clip(max=3)]
        totals = np.add.reduceat(counts, run_offsets[:-1])
        context_indices = offsets_to_parent_indices(run_offsets)
        self._ngrams = pd.Index(splitmix64(context_indices << ID_BITS | words))
        self._contexts = pd.Index(splitmix64(contexts[run_offsets[:-1]]))
        # Missing keys get index -1, which selects the defaults appended here.
        self._kept = np.append((counts - ngram_discounts) / totals[context_indices], 0)
        self._backoffs = np.append(
            np.add.reduceat(ngram_discounts, run_offsets[:-1]) / totals, 1
        )

    def find(
        self, contexts: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's index, discounted probability and backoff weight."""
        context_indices = self._contexts.get_indexer(splitmix64(contexts))
        ngram_indices = self._ngrams.get_indexer(
            splitmix64(context_indices << ID_BITS | words)
        )
        return ngram_indices, self._kept[ngram_indices], self._backoffs[context_indices]


def _quantise_surprisal(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-np.log2(probabilities) * _BIT_STEPS).astype(np.int64)


def _contexts(words: np.ndarray) -> np.ndarray:
    """Return the packed context of each token. ``words`` must contain only complete texts."""
    previous_words = np.roll(words, 1)
    previous_words[previous_words == END] = START
    return previous_words << ID_BITS | np.where(
        previous_words == START, START, np.roll(previous_words, 1)
    )


def _sample_contexts(batches: Batches, fraction: float) -> Iterator[np.ndarray]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for *_, words in unpack_sorted(batches):
        yield _contexts(words)[rng.random(len(words)) < fraction]


def _estimate_discounts(histogram: np.ndarray) -> np.ndarray:
    """Estimate the three discounts from the number of n-grams with each count from 1 to 4."""
    if histogram[1:5].all():
        counts = np.arange(1, 4)
        estimates = (
            counts
            - (counts + 1)
            * histogram[1]
            / (histogram[1] + 2 * histogram[2])
            * histogram[2:5]
            / histogram[1:4]
        )
        if (estimates > 0).all():
            return np.append(0, estimates)
    return np.array(FALLBACK_DISCOUNTS)


def _choose_shard_count(parallelism: int, n_words: int) -> int:
    return max(min(parallelism, _ENOUGH_SHARDS), n_words // _WORDS_PER_SHARD)


def _build_vocabulary(
    texts: DataFrame, store: Materialiser
) -> tuple[Vocabulary, int, int, int]:
    """Return the vocabulary (without unigram costs), the text count, the word count and the vocabulary size."""
    char_kind, total_kind, word_kind = range(3)

    def count_words_and_chars(batches: Batches) -> Iterator[Columns]:
        for block in split_text_blocks(batches, _BLOCK_BYTES):
            words = split_words(block["text"])
            hashes, counts = np.unique_counts(words.hashes.view(np.int64))
            yield [np.full(len(hashes), word_kind), hashes, counts]
            yield _nonzero_counts(char_kind, np.bincount(words.codes % _N_CHARACTERS))
            yield _nonzero_counts(total_kind, np.array([len(block), len(words.hashes)]))

    is_word = F.col("kind") == word_kind
    counts = (
        map_batches(texts, count_words_and_chars, _TALLIES)
        .groupBy("kind", "key")
        .agg(F.sum("count").alias("count"))
    )
    counts = store(counts.where(~is_word | (F.col("count") > 1)))
    vocab_size_rows = counts.where(is_word).select(
        F.lit(total_kind), F.lit(2), F.lit(1)
    )
    char_counts, totals = _collect_counts(
        counts.where(~is_word).union(vocab_size_rows), 2, _N_CHARACTERS
    )
    n_texts, n_words, vocab_size = totals[:3].tolist()
    n_shards = _choose_shard_count(
        texts.sparkSession.sparkContext.defaultParallelism, n_words
    )
    entries = store(assign_word_ids(counts.where(is_word), n_shards))
    smoothed_counts = char_counts + 1 / 256
    character_costs = _quantise_surprisal(
        smoothed_counts / smoothed_counts.sum()
    ).astype(np.int32)
    return (
        Vocabulary(entries, n_shards, np.zeros(FIRST_WORD, np.int64), character_costs),
        n_texts,
        n_words,
        vocab_size,
    )


def _add_unigram_costs(
    vocabulary: Vocabulary, continuation_counts: DataFrame, unigrams: UnigramParams
) -> DataFrame:
    """Return the entries of ``vocabulary`` with each word's unigram cost added."""

    def compute_costs(batches: Batches) -> Iterator[Columns]:
        for shard, rows in group_sorted_batches(batches, "destination"):
            *shard_entries, (id_deltas, counts) = (
                unpack(row.as_py()) for batch in rows for row in batch["payload"]
            )
            for hashes, ids, _ in shard_entries:
                costs = _quantise_surprisal(
                    unigrams.probabilities(counts[id_deltas.cumsum().searchsorted(ids)])
                )
                yield [[shard], [pack(hashes, ids, costs)]]

    entries = vocabulary.entries.withColumn("order", F.lit(0))
    entries_and_counts = entries.union(
        continuation_counts.select("first_shard", "payload", "order")
    )
    return map_batches(
        partition_by_destination(entries_and_counts, vocabulary.n_shards, "order"),
        compute_costs,
        _PAYLOADS,
    )


def _nonzero_counts(kind: int, counts: np.ndarray) -> Columns:
    keys = np.flatnonzero(counts)
    return [np.full(len(keys), kind), keys, counts[keys]]


def _collect_counts(partial_counts: DataFrame, n_kinds: int, size: int) -> np.ndarray:
    """Sum :func:`_nonzero_counts` rows and collect them into one dense array per kind. Keys must be below ``size``."""
    table = (
        partial_counts.groupBy("kind", "key")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    dense_counts = np.zeros((n_kinds, size), np.int64)
    dense_counts[table["kind"].to_numpy(), table["key"].to_numpy()] = table[
        "count"
    ].to_numpy()
    return dense_counts


def _sample_range_boundaries(
    encoded: DataFrame, n_tokens: int, n_ranges: int
) -> np.ndarray:
    """Return quantiles of sampled trigram contexts as range boundaries. They affect partitioning only, not scores."""
    fraction = _SAMPLES_PER_RANGE * n_ranges / max(n_tokens, 1)
    sampled = map_batches(
        encoded,
        lambda batches: zip(_sample_contexts(batches, fraction)),
        "context bigint",
    )
    contexts = np.sort(np.append(sampled.toArrow()["context"].to_numpy(), START))
    return contexts[np.arange(1, n_ranges) * len(contexts) // n_ranges]


def _sum_ngram_counts(chunks: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    """Group chunks of context, word and value columns by n-gram and sum the values. The result is sorted by n-gram."""
    totals: list[np.ndarray] = []
    for chunk in chunks:
        contexts, words, *values = (
            map(np.concatenate, zip(totals, chunk)) if totals else chunk
        )
        keys = np.unique(contexts, return_inverse=True)[1] << ID_BITS | words
        sort_indices = keys.argsort()
        run_starts = find_run_offsets(keys[sort_indices])[:-1]
        sums = (np.add.reduceat(column[sort_indices], run_starts) for column in values)
        totals = [
            contexts[sort_indices[run_starts]],
            words[sort_indices[run_starts]],
            *sums,
        ]
    return totals


def _pack_by_destination(
    destinations: np.ndarray, columns: list[np.ndarray]
) -> Columns:
    groups = dict(group_by_destination(destinations))
    return [
        list(groups),
        [
            pack_sorted(*(column[indices] for column in columns))
            for indices in groups.values()
        ],
    ]


def _pack_by_shard(
    order: int, columns: list[np.ndarray], shard_starts: np.ndarray
) -> Columns:
    """Pack sorted n-grams into payloads, each labelled with the range of shards that its contexts cover."""
    context_bounds = columns[0], columns[0] | (_ID_MASK if order == 2 else 0)
    first_shard, last_shard = (
        shard_starts.searchsorted(contexts, "right") for contexts in context_bounds
    )
    run_offsets = find_run_offsets(first_shard, last_shard)
    payloads = [
        pack_sorted(*(column[start:stop] for column in columns))
        for start, stop in pairwise(run_offsets)
    ]
    return [
        [order] * len(payloads),
        first_shard[run_offsets[:-1]],
        last_shard[run_offsets[:-1]],
        payloads,
    ]


def _count_trigrams(
    encoded: DataFrame, range_starts: np.ndarray, shard_starts: np.ndarray
) -> DataFrame:
    """Count trigrams. A hot context that spans several ranges is split across them by word id to mitigate skew."""

    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        for *_, words in unpack_sorted(batches):
            contexts, words, _ = columns = _sum_ngram_counts(
                [[_contexts(words), words, np.ones_like(words)]]
            )
            first_range, last_range = (
                range_starts.searchsorted(contexts, side) for side in ("left", "right")
            )
            yield _pack_by_destination(
                first_range + words % (last_range - first_range + 1), columns
            )

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        for _, rows in group_sorted_batches(batches, "destination"):
            yield _pack_by_shard(
                3, _sum_ngram_counts(unpack_sorted(rows)), shard_starts
            )

    return map_batches(
        partition_by_destination(
            map_batches(encoded, compute_partial_counts, _PAYLOADS),
            len(range_starts) + 1,
        ),
        merge_counts,
        _COUNTS,
    )


def _count_continuations(
    trigrams: DataFrame, n_word_shards: int, shard_starts: np.ndarray
) -> DataFrame:
    """Compute continuation counts: the number of distinct words that precede each bigram and each unigram.

    Each bigram also stores the continuation count of its last word. Rows of order 1 are labelled with vocabulary shards.
    """

    def compute_partial_counts(batches: Batches) -> Iterator[Columns]:
        for contexts, words, _ in unpack_sorted(batches):
            columns = _sum_ngram_counts(
                [[contexts & ~_ID_MASK, words, np.ones_like(words)]]
            )
            yield _pack_by_destination(columns[1] % n_word_shards, columns)

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        for shard, rows in group_sorted_batches(batches, "destination"):
            columns = _sum_ngram_counts(unpack_sorted(rows))
            words, inverse, continuation_counts = np.unique(
                columns[1], return_inverse=True, return_counts=True
            )
            yield _pack_by_shard(
                2, [*columns, continuation_counts[inverse]], shard_starts
            )
            yield [[1], [shard], [shard], [pack_sorted(words, continuation_counts)]]

    return map_batches(
        partition_by_destination(
            map_batches(trigrams, compute_partial_counts, _PAYLOADS), n_word_shards
        ),
        merge_counts,
        _COUNTS,
    )


def _count_of_counts(counts: DataFrame) -> np.ndarray:
    """Return the marker tokens' continuation counts, then a histogram of n-gram counts (clipped at 5) per order."""

    def build_histograms(batches: Batches) -> Iterator[Columns]:
        for order, rows in group_sorted_batches(batches, "order"):
            for columns in unpack_sorted(rows):
                words, ngram_counts = columns if order == 1 else columns[1:3]
                yield _nonzero_counts(order, np.bincount(ngram_counts.clip(max=5)))
                if order == 1:
                    marker_indices = np.flatnonzero(words < FIRST_WORD)
                    yield [
                        np.zeros_like(marker_indices),
                        words[marker_indices],
                        ngram_counts[marker_indices],
                    ]

    return _collect_counts(map_batches(counts, build_histograms, _TALLIES), 4, 6)


def _compute_replica_counts(encoded: DataFrame, model: TrigramModel) -> np.ndarray:
    """Estimate how many replicas each shard needs so that no task handles much more than an even share of lookups."""
    shard_starts = model.shard_starts
    n_shards = len(model.shard_starts) + 1
    fraction = _BALANCING_FRACTION

    def count_sampled_lookups(batches: Batches) -> Iterator[Columns]:
        for contexts in _sample_contexts(batches, fraction):
            yield _nonzero_counts(
                0, np.bincount(shard_starts.searchsorted(contexts, "right"))
            )

    lookups_per_shard = (
        _collect_counts(
            map_batches(encoded, count_sampled_lookups, _TALLIES), 1, n_shards
        )[0]
        / fraction
    )
    n_tasks = max(
        n_shards,
        min(
            get_shuffle_partitions(encoded.sparkSession),
            lookups_per_shard.sum() / _QUESTIONS_PER_TASK,
        ),
    )
    return (
        np.rint(lookups_per_shard * n_tasks / max(lookups_per_shard.sum(), 1))
        .astype(np.int64)
        .clip(min=1)
    )
