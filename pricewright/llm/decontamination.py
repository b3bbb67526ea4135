"""Detect test set contamination in training documents, including edited copies of test items.

Uses seed-and-extend matching, with rare n-grams of the items as seeds. A Bloom filter of the seeds selects candidate
documents, a join on the seed finds their items, and Smith-Waterman alignment scores the passage around the seeds
against the item. Words are lowercased alphanumeric runs, so matching ignores case, punctuation and spacing.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    TokenizedWords,
    lengths_to_offsets,
    from_byte_buffers,
    splitmix64,
    hash_spans,
    split_words,
)
from pricewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_blocks,
    split_text_blocks,
)
from pricewright.llm.corpus import (
    document_key,
    select_keyed_texts,
    sanitised_text,
    anti_join_documents,
)
from pricewright.operators.lookup import join_lookup_tables
from pricewright.session import get_shuffle_partitions
from pricewright.storage import materialise, scratch_tables

# Alignment scores for a matching word and for a substitution, insertion or deletion.
MATCH, EDIT = 2, -1

SEED_NGRAM_SIZES = range(2, 7)

_COUNTER_BITS = 20
_BLOOM_NUM_HASHES = 4
_BLOOM_BITS_PER_SEED = 128
_MAX_BLOOM_BITS = 2**27
_ALIGNMENT_CACHE_SIZE = 64


@dataclass(frozen=True)
class MatchSettings:
    """Thresholds for treating a passage as a match for a test item.

    The alignment score must reach ``min_similarity`` times the item's maximum score, and at least the score of
    ``min_words`` exact matches (or of all words, for a shorter item). The threshold is capped at the score of
    ``enough_words`` exact matches.

    A seed is the shortest n-gram starting at each word that carries ``seed_bits`` of self-information, based on corpus
    word frequencies. There is no limit on how many items can share a seed.
    """

    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13
    seed_bits: int = 32


def find_contamination(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return the best local alignment for each matching ``doc_id`` and ``item_id`` pair.

    Each row has the alignment ``score``, a ``similarity`` from 0 to 1, and the matched span in the document, from
    ``start_word`` to ``end_word`` (exclusive). Ties go to the earliest passage. Null and empty texts never match, nor
    do items too short and too common to have a seed. A null ``doc_id`` is replaced by a negative surrogate key, and a
    null ``item_id`` stays null. Duplicate rows count once, and all texts that share an id are searched.

    The corpus is scanned twice, and only documents with a seed are shuffled. ``items`` may be of any size.
    """
    spark = docs.sparkSession
    corpus = select_keyed_texts(docs).withColumnRenamed("doc_id", "id")
    test_items = items.select(
        items["item_id"].cast("bigint").alias("id"), sanitised_text(items).alias("text")
    ).distinct()
    with scratch_tables(spark) as store:
        test_items = store(test_items)
        self_information = spark.sparkContext.broadcast(
            _compute_self_information(corpus, test_items)
        )
        item_seeds = store(_extract_seeds(test_items, self_information, settings))
        postings = item_seeds.select(
            "key", F.explode(F.array_distinct("seeds.seed"))
        ).toDF("item_key", "seed")
        seed_index = store(_build_seed_index(postings))
        item_set_members = store(_explode_item_sets(postings, seed_index))
        doc_seeds = store(
            _extract_seeds(
                corpus,
                self_information,
                settings,
                spark.sparkContext.broadcast(_build_bloom_filter(seed_index)),
            )
        )

        hits = join_lookup_tables(
            doc_seeds.select("key", F.inline("seeds")), {"seed": seed_index}
        ).dropna(subset="item_set")
        span_aggs = F.min("first_seed").alias("first_seed"), F.max("last_seed").alias(
            "last_seed"
        )
        hits = hits.withColumns(
            {"first_seed": F.col("place"), "last_seed": F.col("place")}
        )
        item_set_hits = store(hits.groupBy("key", "item_set").agg(*span_aggs))
        pairs = store(
            join_lookup_tables(item_set_hits, {"item_set": item_set_members})
            .groupBy("key", "item_key")
            .agg(*span_aggs)
        )
        item_lookup = item_seeds.select("key", "id", "words").toDF(
            "item_key", "item_id", "item_words"
        )
        candidates = join_lookup_tables(pairs, {"item_key": item_lookup}).join(
            doc_seeds.drop("seeds").dropDuplicates(["key"]), "key"
        )

        best_alignment = F.min(
            F.struct(-F.col("score"), "end_word", "start_word", "score", "similarity")
        ).alias("best")
        matches = (
            _align_candidates(candidates, settings)
            .groupBy("doc_id", "item_id")
            .agg(best_alignment)
        )
        fields = [
            f"best.{name}" for name in ("score", "similarity", "start_word", "end_word")
        ]
        return materialise(matches.select("doc_id", "item_id", *fields))


def flag_contamination(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Return a ``contaminated`` flag, the match count ``n_items`` and the most similar match for each ``doc_id``."""
    fields = ("item_id", "score", "similarity", "start_word", "end_word")
    matches = find_contamination(docs, items, settings).groupBy("doc_id")
    matches = matches.agg(
        F.count("*").alias("n_items"),
        F.min(F.struct(-F.col("similarity"), *fields)).alias("best"),
    )
    all_docs = (
        docs.select(document_key(docs).alias("doc_id"))
        .distinct()
        .join(matches, "doc_id", "left")
    )
    return all_docs.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.zeroifnull("n_items").alias("n_items"),
        *(f"best.{name}" for name in fields),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: MatchSettings = MatchSettings()
) -> DataFrame:
    """Drop the rows of ``docs`` matched by :func:`find_contamination`, preserving all columns."""
    return anti_join_documents(docs, find_contamination(docs, items, settings))


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and stop positions in ``passage``.

    The scoring matrix is computed row by row. Each cell packs its score in the high bits and its alignment's start
    position in the low bits, so taking a maximum propagates the start. Gaps within a row use a cumulative maximum.
    """
    score_scale = 2**32
    positions = np.arange(len(passage) + 1)
    gap_penalties = positions * EDIT * score_scale
    row, best = positions.copy(), positions.copy()
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * score_scale, EDIT * score_scale
        )
        row[1:] = np.maximum(
            np.maximum(diagonal, row[1:] + EDIT * score_scale), positions[1:]
        )
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        np.maximum(best, row, out=best)
    stop = int((best // score_scale).argmax())
    return *divmod(int(best[stop]), score_scale), stop


def _tokenize_block(block: pa.RecordBatch) -> TokenizedWords:
    return split_words(pc.utf8_lower(block["text"]), np.strings.isalnum)


def _counter_indices(words: TokenizedWords) -> np.ndarray:
    return (words.hashes >> (64 - _COUNTER_BITS)).view(np.int64)


def _compute_self_information(corpus: DataFrame, test_items: DataFrame) -> np.ndarray:
    """Estimate each item word's self-information in bits, using a fixed-size array of hashed corpus word counts.

    Counters that no item word hashes to stay 0, which marks their words as absent from the items.
    """
    item_counters = map_blocks(
        test_items,
        lambda block: [np.unique(_counter_indices(_tokenize_block(block)))],
        "counter bigint",
    )
    item_counters = item_counters.distinct().toArrow()["counter"].to_numpy()

    def count_words(batches: Batches) -> Iterator[Columns]:
        counts = np.zeros(2**_COUNTER_BITS, np.int64)
        for block in split_text_blocks(batches):
            np.add.at(counts, _counter_indices(_tokenize_block(block)), 1)
        nonzero_counters = item_counters[counts[item_counters] > 0]
        yield [
            np.append(nonzero_counters, -1),
            np.append(counts[nonzero_counters], counts.sum()),
        ]

    totals = (
        map_batches(corpus.select("text"), count_words, "counter bigint, n bigint")
        .groupBy("counter")
        .sum("n")
        .toArrow()
    )
    counts = np.ones(2**_COUNTER_BITS + 1)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    self_information = np.zeros(2**_COUNTER_BITS, np.uint8)
    self_information[item_counters] = np.rint(
        np.log2((counts[-1] + 2**_COUNTER_BITS) / counts[item_counters])
    ).clip(min=1)
    return self_information


def _extract_seeds(
    texts: DataFrame,
    self_information: Broadcast,
    settings: MatchSettings,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Return the ``seeds`` and 32-bit ``words`` hashes of texts with a seed, after applying any ``bloom_filter``."""

    def extract_block_seeds(block: pa.RecordBatch) -> Columns:
        words = _tokenize_block(block)
        bits = self_information.value[_counter_indices(words)]
        cumulative_bits = lengths_to_offsets(bits)
        cumulative_absent = lengths_to_offsets(bits == 0)
        starts = np.flatnonzero(bits)
        stops = cumulative_bits.searchsorted(
            cumulative_bits[starts] + settings.seed_bits
        )
        stops = stops.clip(starts + SEED_NGRAM_SIZES[0], starts + SEED_NGRAM_SIZES[-1])
        is_valid = stops <= words.bounds[words.bounds.searchsorted(starts, "right")]
        is_valid[is_valid] = (
            cumulative_absent[stops[is_valid]] == cumulative_absent[starts[is_valid]]
        )
        starts, seeds = starts[is_valid], hash_spans(
            words.hashes, starts[is_valid], stops[is_valid]
        )
        for hash_index in range(_BLOOM_NUM_HASHES if bloom_filter else 0):
            cell_indices, masks = _bloom_bit_positions(
                seeds, hash_index, len(bloom_filter.value)
            )
            is_set = bloom_filter.value[cell_indices] & masks != 0
            starts, seeds = starts[is_set], seeds[is_set]

        seed_offsets = starts.searchsorted(words.bounds)
        positions = starts - np.repeat(words.bounds[:-1], np.diff(seed_offsets))
        seed_structs = pa.StructArray.from_arrays(
            [seeds.view(np.int64), positions], ["seed", "place"]
        )
        word_hashes = from_byte_buffers(
            words.hashes.astype("<u4").view(np.uint8), 4 * words.bounds, pa.binary()
        )
        columns = [
            block["id"],
            block["key"],
            word_hashes,
            pa.ListArray.from_arrays(pa.array(seed_offsets, pa.int32()), seed_structs),
        ]
        return [column.filter(np.diff(seed_offsets) > 0) for column in columns]

    schema = "id bigint, key bigint, words binary, seeds array<struct<seed: bigint, place: bigint>>"
    return map_blocks(
        texts.withColumn("key", F.xxhash64("id", "text")), extract_block_seeds, schema
    )


def _build_seed_index(postings: DataFrame) -> DataFrame:
    """Map each ``seed`` to an ``item_set``, a hash of the keys of all items that contain it.

    The seeds of a passage shared by many items map to the same set, so a document joins to each item once rather than
    once per seed.
    """
    return postings.groupBy("seed").agg(F.bit_xor("item_key").alias("item_set"))


def _explode_item_sets(postings: DataFrame, seed_index: DataFrame) -> DataFrame:
    """Return one row per ``item_set`` and member ``item_key``."""
    representative_seeds = seed_index.groupBy("item_set").agg(
        F.min("seed").alias("seed")
    )
    return (
        join_lookup_tables(postings, {"seed": representative_seeds})
        .dropna(subset="item_set")
        .select("item_set", "item_key")
    )


def _bloom_bit_positions(
    seeds: np.ndarray, hash_index: int, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(seeds + np.uint64(hash_index * int(GOLDEN_GAMMA) % 2**64))
    return (hashes >> 6).view(np.int64) % n_cells, np.int64(1) << (hashes & 63).view(
        np.int64
    )


def _build_bloom_filter(seed_index: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the seeds, capped at 16 MB. Saturation only sends more documents to the exact join."""
    n_cells = (
        min(_BLOOM_BITS_PER_SEED * (seed_index.count() + 1), _MAX_BLOOM_BITS) // 64
    )

    def hash_seeds(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for hash_index in range(_BLOOM_NUM_HASHES):
                yield _bloom_bit_positions(
                    batch["seed"].to_numpy().view(np.uint64), hash_index, n_cells
                )

    bit_positions = map_batches(
        seed_index.select("seed"), hash_seeds, "cell bigint, mask bigint"
    )
    cell_masks = bit_positions.groupBy("cell").agg(F.bit_or("mask")).toArrow()
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return bloom_filter


def _align_candidates(candidates: DataFrame, settings: MatchSettings) -> DataFrame:
    """Align each item against the document window around its seed hits, and keep matches that meet the threshold.

    The window is wide enough for any alignment through the seeds. Item words absent from it can never match, so they
    are masked, and trimmed from the item's ends. Items that differ only in those words share a cached alignment, and
    items with too few remaining words to meet the threshold are skipped.
    """

    def align_partition(batches: Batches) -> Iterator[Columns]:
        @lru_cache(_ALIGNMENT_CACHE_SIZE)
        def align_cached(masked_item: bytes, passage: bytes) -> tuple[int, int, int]:
            return smith_waterman(
                np.frombuffer(masked_item, np.int64),
                np.frombuffer(passage, "<u4").astype(np.int64),
            )

        for batch in batches:
            matches = []
            for doc_id, item_id, offset, *hash_buffers in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                item, passage = (
                    np.frombuffer(buffer, "<u4") for buffer in hash_buffers
                )
                uncapped_threshold = max(
                    settings.min_similarity * len(item),
                    min(settings.min_words, len(item)),
                )
                required_words = min(uncapped_threshold, settings.enough_words)
                is_present = np.isin(item, passage)
                if is_present.sum() < required_words:
                    continue
                first, last = np.flatnonzero(is_present)[[0, -1]]
                masked_item = np.where(is_present, item.astype(np.int64), -1)[
                    first : last + 1
                ]
                score, start, stop = align_cached(
                    masked_item.tobytes(), passage.tobytes()
                )
                if score >= MATCH * required_words:
                    matches.append(
                        (
                            doc_id,
                            item_id,
                            score,
                            score / (MATCH * len(item)),
                            offset + start,
                            offset + stop,
                        )
                    )
            if matches:
                yield list(zip(*matches))

    window_margin = (F.length("item_words") / 4 * (1 - MATCH / EDIT)).cast("bigint")
    offset = F.greatest(F.col("first_seed") - window_margin, F.lit(0))
    passage = F.substring(
        "words", 4 * offset + 1, 4 * (F.col("last_seed") + window_margin - offset)
    )
    pairs = candidates.select(
        "id", "item_id", offset.alias("offset"), "item_words", passage.alias("passage")
    )
    repartitioned = pairs.repartition(
        get_shuffle_partitions(pairs.sparkSession), "id", "item_id"
    )
    schema = "doc_id bigint, item_id bigint, score bigint, similarity double, start_word bigint, end_word bigint"
    return map_batches(
        repartitioned.sortWithinPartitions("id"), align_partition, schema
    )
