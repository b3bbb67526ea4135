"""Detect personal data (PII) with regex patterns and a skip-chain conditional random field.

The patterns match values with an unambiguous format. The model adds names, and numbers that can only be identified from
context, and propagates evidence between mentions in the same document.
"""

import random
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm import skip_chain
from pricewright.llm.arrays import offsets_to_parent_indices, find_run_offsets
from pricewright.llm.batches import Columns, map_blocks
from pricewright.llm.corpus import select_texts, sanitised_text
from pricewright.llm.mentions import MentionGraph, build_mention_graph
from pricewright.llm.personal_patterns import PATTERNS, Span, pattern_spans
from pricewright.llm.skip_chain import Weights
from pricewright.llm.spans import SPANS_SCHEMA
from pricewright.llm.weak_labels import generate_weak_labels

LABELS = (*PATTERNS, "name")

# Entity types for spans predicted by the model, named to distinguish them from pattern matches.
_INFERRED_ENTITY_TYPES = (*(f"likely_{kind}" for kind in PATTERNS), "name")

_MIN_TEXTS_PER_FEATURE = 3
_OVERSAMPLING = 16
_FALLBACK_TEXT = (
    "This is what we were told when we came back. Nobody had seen it, and so we wrote it all down.\n"
    * 4
)


def train_tagger(
    labelled: DataFrame, max_texts: int = 2000, max_chars: int = 5000
) -> Weights:
    """Fit the model on rows of ``text`` and ``spans``, where each span's kind is one of ``LABELS``.

    Training uses a hash-based sample of at most ``max_texts`` distinct texts of up to ``max_chars`` characters. Null
    ``spans`` are treated as empty.
    """
    rows = _sample_by_hash(
        labelled.select(sanitised_text(labelled).alias("text"), "spans"),
        max_texts,
        max_chars,
    )
    return _fit_tagger(
        [
            (
                row.text,
                [Span(span.kind, span.start, span.end) for span in row.spans or []],
            )
            for row in rows
        ]
    )


def bootstrap_tagger(
    docs: DataFrame, max_texts: int = 600, max_chars: int = 2000
) -> Weights:
    """Fit the model without manual labels, applying :mod:`~pricewright.llm.weak_labels` to a sample of ``docs``."""
    base_texts = [
        row.text
        for row in _sample_by_hash(
            select_texts(docs).drop("doc_id"), max_texts, max_chars
        )
    ] or [_FALLBACK_TEXT]
    rng, base_texts = random.Random(0), list(islice(cycle(base_texts), max_texts))
    examples = [generate_weak_labels(text, rng) for text in base_texts]
    return _fit_tagger(
        examples
        + [generate_weak_labels(text, rng, uncased=True) for text in base_texts[::2]]
    )


def detect_pii(
    docs: DataFrame, tagger: Weights, min_probability: float = 0.7
) -> DataFrame:
    """Return one row per input row with its ``doc_id``, the pattern matches in ``base_spans``, and all ``spans``.

    The additional spans are runs of tokens outside the base spans to which the model assigns the same label with at
    least ``min_probability``. Spans are sorted by start offset. Null and empty texts have no spans, and null ``doc_id``
    values and duplicate rows are preserved. Each document is a single graph with at most four edges per token, however
    often a word repeats. No shuffle is required.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(tagger))

    def tag_block(block: pa.RecordBatch) -> Columns:
        base_spans = list(map(pattern_spans, block["text"].to_pylist()))
        mentions = build_mention_graph(block["text"], base_spans)
        marginals = skip_chain.compute_marginals(
            mentions.graph, Weights(*broadcast_weights.value)
        )
        is_new = (marginals.max(axis=1) >= min_probability) & (
            mentions.labels(base_spans, LABELS) == 0
        )
        spans = list(map(list, base_spans))
        for text_index, span in _labels_to_spans(
            mentions, marginals.argmax(axis=1) * is_new
        ):
            spans[text_index].append(span)
        return [
            block["doc_id"],
            base_spans,
            [sorted(text_spans, key=lambda span: span.start) for text_spans in spans],
        ]

    return map_blocks(
        select_texts(docs),
        tag_block,
        f"doc_id bigint, base_spans {SPANS_SCHEMA}, spans {SPANS_SCHEMA}",
    )


def _sample_by_hash(df: DataFrame, max_texts: int, max_chars: int) -> list:
    """Collect up to ``max_texts`` distinct rows with the smallest text hashes.

    Rows are filtered by a hash cutoff before the shuffle, so the amount of data moved does not grow with the table. The
    cutoff is raised if too few texts qualify.
    """
    unit_hash = F.xxhash64("text") / 2.0**64 + 0.5
    cutoff = _OVERSAMPLING * max_texts / max(df.count(), 1)
    while True:
        candidates = df.filter(
            (unit_hash <= cutoff) & F.length("text").between(1, max_chars)
        ).distinct()
        sample = candidates.orderBy(unit_hash).limit(max_texts).collect()
        if len(sample) == max_texts or cutoff >= 1:
            return sample
        cutoff *= _OVERSAMPLING


def _fit_tagger(examples: Sequence[tuple[str, list[Span]]]) -> Weights:
    texts = [text for text, _ in examples]
    mentions = build_mention_graph(
        pa.array(texts, pa.string()), list(map(pattern_spans, texts))
    )
    features = mentions.graph.features
    text_indices = offsets_to_parent_indices(mentions.bounds).view(np.uint64)
    first_occurrences = np.unique(features + text_indices[:, None], return_index=True)[
        1
    ]
    vocabulary, doc_frequencies = np.unique_counts(features.ravel()[first_occurrences])
    labels = mentions.labels([spans for _, spans in examples], LABELS)
    return skip_chain.fit(
        mentions.graph,
        labels,
        vocabulary[doc_frequencies >= _MIN_TEXTS_PER_FEATURE],
        1 + len(LABELS),
    )


def _labels_to_spans(
    mentions: MentionGraph, labels: np.ndarray
) -> Iterator[tuple[int, Span]]:
    """Yield ``(text index, span)`` for each run of chain-linked nodes with the same non-zero label."""
    is_chain_start = np.ones(len(labels), bool)
    is_chain_start[mentions.graph.edges[0][1]] = False
    run_offsets = find_run_offsets(labels, is_chain_start.cumsum())
    text_indices = offsets_to_parent_indices(mentions.bounds)
    for run in np.flatnonzero(labels[run_offsets[:-1]]):
        first = run_offsets[run]
        last = run_offsets[run + 1] - 1
        kind = _INFERRED_ENTITY_TYPES[labels[first] - 1]
        yield text_indices[first], Span(
            kind, int(mentions.starts[first]), int(mentions.ends[last])
        )
