"""Language identification using hyperdimensional computing.

Each character has a random hypervector of +1 and -1. An n-gram is encoded by *binding* its character vectors: each is
rotated by its position, then they are multiplied elementwise. A text's profile *bundles* (sums) its n-gram vectors.
Texts with similar n-gram frequencies have high cosine similarity, and the model size is independent of the alphabet
and the corpus size.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    classify_code_points,
    to_code_points,
    segment_sums,
    splitmix64,
    offsets_to_parent_indices,
    find_run_offsets,
)
from pricewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    map_blocks,
    split_text_blocks,
)
from pricewright.llm.corpus import select_texts, sanitised_text
from pricewright.storage import scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 2048

_NGRAM = 3
_CODE_BITS = 21
_NGRAMS_PER_PRODUCT = 1024


@dataclass(frozen=True)
class LanguageModel:
    """The sorted ``languages`` seen in training, each with an L2-normalised row in ``prototypes``."""

    languages: list[str]
    prototypes: np.ndarray


def train_language_model(docs: DataFrame, dimensions: int = 2048) -> LanguageModel:
    """Train one prototype per ``lang`` by summing the trigram vectors of its texts.

    Rows with a null language or no letters are ignored, and duplicate rows count each time. Each task pre-aggregates
    to one vector per language, so a dominant language does not cause skew.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("The number of dimensions must be a positive multiple of 64")

    def sum_profiles_by_language(batches: Batches) -> Iterator[Columns]:
        sums = defaultdict(lambda: np.zeros(dimensions, np.int64))
        for block in split_text_blocks(batches):
            encoded_langs = block["lang"].dictionary_encode()
            profiles = encode_trigram_profiles(
                block["text"], dimensions, encoded_langs.indices.to_numpy()
            )
            for language, profile in zip(
                encoded_langs.dictionary.to_pylist(), profiles
            ):
                sums[language] += profile.astype(np.int64)
        yield [list(sums), list(sums.values())]

    labelled = docs.select(sanitised_text(docs).alias("text"), "lang").where(
        F.col("lang").isNotNull()
    )
    partial_sums = map_batches(
        labelled, sum_profiles_by_language, "lang string, bundle array<bigint>"
    )
    components = partial_sums.select(
        "lang", F.posexplode("bundle").alias("dimension", "value")
    ).where(F.col("value") != 0)
    with scratch_tables(docs.sparkSession) as store:
        totals = store(
            components.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
        )
        if totals.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
        table = totals.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    rows = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    prototypes = np.zeros((len(languages), dimensions))
    prototypes[rows, table["dimension"].to_numpy()] = table["value"].to_numpy()
    return LanguageModel(
        languages, prototypes / np.linalg.norm(prototypes, axis=1, keepdims=True)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the nearest prototype's language ``lang_pred`` and its cosine similarity ``score``.

    Predictions use only the text. Texts that are null or have no letters get ``und`` and a score of 0, as do all texts
    if the model has no languages. Negative similarities are clipped to 0, and ties go to the first language. Null
    ``doc_id`` values and duplicate rows are preserved.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    dimensions = model.prototypes.shape[1]
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    def predict(block: pa.RecordBatch) -> Columns:
        profiles = encode_trigram_profiles(block["text"], dimensions).astype(np.float64)
        norms = np.linalg.norm(profiles, axis=1)
        nearest = np.full(len(block), -1)
        scores = np.zeros(len(block))
        if len(prototypes.value):
            has_letters = norms > 0
            similarities = (
                np.einsum("td,ld->tl", profiles[has_letters], prototypes.value)
                / norms[has_letters, None]
            )
            nearest[has_letters], scores[has_letters] = similarities.argmax(
                axis=1
            ), similarities.max(axis=1).clip(0, 1)
        return [block["doc_id"], labels[nearest], scores]

    return map_blocks(
        select_texts(docs), predict, "doc_id bigint, lang_pred string, score double"
    )


def encode_trigram_profiles(
    texts: pa.Array, dimensions: int, rows: np.ndarray | None = None
) -> np.ndarray:
    """Sum each text's trigram vectors into the output row given by ``rows``, or into one row per text by default.

    Each distinct trigram is encoded once, and the sums are computed by multiplying with a count matrix. Trigrams are
    processed in chunks, in order of first appearance, so chunks of rare trigrams touch only the few texts with them.
    """
    rows = np.arange(len(texts)) if rows is None else rows
    ngrams, text_indices = _ngrams(texts)
    ngram_ids, unique_ngrams = pd.factorize(ngrams)
    packed_keys = np.sort(ngram_ids << 32 | rows[text_indices])
    run_offsets = find_run_offsets(packed_keys)
    ngram_ids = packed_keys[run_offsets[:-1]] >> 32
    row_indices = packed_keys[run_offsets[:-1]] & (2**32 - 1)
    counts = np.diff(run_offsets)

    profiles = np.zeros((rows.max() + 1, dimensions), np.float32)
    for start in range(0, len(unique_ngrams), _NGRAMS_PER_PRODUCT):
        vectors = _bind_ngrams(
            unique_ngrams[start : start + _NGRAMS_PER_PRODUCT], dimensions
        )
        chunk = slice(*ngram_ids.searchsorted([start, start + len(vectors)]))
        local_indices, active_rows = pd.factorize(row_indices[chunk])
        count_matrix = np.zeros((len(active_rows), len(vectors)), np.float32)
        count_matrix[local_indices, ngram_ids[chunk] - start] = counts[chunk]
        profiles[active_rows] += count_matrix @ vectors
    return profiles


def char_hypervectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's pseudorandom hypervector, bit-packed into 64-bit words. A set bit represents -1."""
    return splitmix64(
        splitmix64(code_points)[:, None]
        + GOLDEN_GAMMA * np.arange(1, dimensions // 64 + 1, dtype=np.uint64)
    )


def _bind_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    bits = np.zeros((len(ngrams), dimensions // 64), np.uint64)
    for position in range(_NGRAM):
        code_points = (ngrams >> (position * _CODE_BITS)) & (2**_CODE_BITS - 1)
        bits ^= np.roll(char_hypervectors(code_points, dimensions), position, axis=1)
    return (1 - 2 * np.unpackbits(bits.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each character trigram packed into an integer, and the index of its source text.

    Texts are normalised to lowercase words delimited by single spaces.
    """
    code_points, offsets = to_code_points(
        pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    is_letter = classify_code_points(code_points, np.strings.isalpha)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    normalised_chars = np.where(is_letter, code_points, ord(" "))[keep_mask].astype(
        np.int64
    )
    text_indices = offsets_to_parent_indices(
        lengths_to_offsets(segment_sums(keep_mask, offsets))
    )
    n_ngrams = max(len(normalised_chars) - _NGRAM + 1, 0)
    ngrams = np.zeros(n_ngrams, np.int64)
    for position in range(_NGRAM):
        ngrams <<= _CODE_BITS
        ngrams |= normalised_chars[position : position + n_ngrams]
    within_text = text_indices[:n_ngrams] == text_indices[_NGRAM - 1 :]
    return ngrams[within_text], text_indices[:n_ngrams][within_text]
