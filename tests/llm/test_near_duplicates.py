"""Tests for near-duplicate clustering against brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm.components import connected_components
from pricewright.llm.near_duplicates import (
    DedupSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from pricewright.llm.probminhash import (
    probability_jaccard,
    similarity_upper_bound,
    compute_minhash_signatures,
    extract_weighted_shingles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df


def weights(text: str) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x: dict, y: dict) -> float:
    pair_counts = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count
        / sum(
            other_count * max(c / a, d / b)
            for (c, d), other_count in pair_counts.items()
        )
        for (a, b), count in pair_counts.items()
        if a and b
    )


def reference_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize("seed", range(6))
def test_minhash_signatures_approximate_probability_jaccard(seed):
    rng = random.Random(seed)
    lines = [" ".join(generate_random_words(7, 10 * seed + i)) for i in range(4)]
    texts = [
        " ".join(rng.choices(lines, [rng.random() for _ in lines], k=30))
        for _ in range(2)
    ]
    shingles = extract_weighted_shingles(pa.array(texts), 5)
    exact_similarity = probability_jaccard(shingles, 0, 1)
    assert exact_similarity == pytest.approx(
        reference_probability_jaccard(*map(weights, texts))
    )
    x_signature, y_signature = compute_minhash_signatures(shingles, 4096)
    assert (x_signature == y_signature).mean() == pytest.approx(
        exact_similarity, abs=0.03
    )
    (x_hashes, x_weights), (y_hashes, y_weights) = shingles.of(0), shingles.of(1)
    assert (
        similarity_upper_bound(
            x_weights[np.isin(x_hashes, y_hashes)].sum(),
            y_weights[np.isin(y_hashes, x_hashes)].sum(),
        )
        >= exact_similarity
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [
        "one",
        "",
        " ".join(generate_random_words(3000)),
        " ".join(generate_random_words(12)),
    ]
    batch_signatures = compute_minhash_signatures(
        extract_weighted_shingles(pa.array(texts), 5), 160
    )
    assert np.array_equal(
        batch_signatures,
        [
            compute_minhash_signatures(
                extract_weighted_shingles(pa.array([text]), 5), 160
            )[0]
            for text in texts
        ],
    )


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (50, 51),
        (51, 52),
        (52, 50),
        (50, 51),
    ]
    expected = reference_connected_components(
        sorted({node for edge in edges for node in edge}), edges
    )
    assert_rows(
        connected_components(make_df(spark, "doc_id bigint, other_id bigint", edges)),
        expected.items(),
    )


def test_clusters_match_brute_force_when_groups_span_many_blocks(spark):
    rng = random.Random(1)
    variants = [generate_random_words(120)]
    for _ in range(90):
        variants.append(
            replace_random_words(rng.choice(variants), rng.randint(1, 4), rng)
        )
    near_duplicates = [
        replace_random_words(generate_random_words(200, 1), 1, rng) for _ in range(40)
    ]
    shared_prefix_docs = [
        generate_random_words(70, 2)
        + generate_random_words(rng.randint(4, 40), 100 + i)
        for i in range(60)
    ]
    texts = [
        " ".join(words)
        for words in variants
        + near_duplicates
        + shared_prefix_docs
        + [variants[7]] * 30
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))

    weights_by_id = {doc_id: weights(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(weights_by_id, 2)
        if reference_probability_jaccard(weights_by_id[a], weights_by_id[b])
        >= 0.8 - 1e-9
    ]
    expected = reference_connected_components(list(weights_by_id), edges)
    assert 60 < len(set(expected.values())) < 140
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows),
        DedupSettings(block_sketches=8, block_text_bytes=12_000),
    )
    assert_rows(
        clusters_df,
        [
            (doc_id, cluster_id, doc_id == cluster_id, 1)
            for doc_id, cluster_id in expected.items()
        ],
    )


def test_edge_case_rows_ties_and_very_long_texts(spark):
    long_doc = generate_random_words(120_000)
    short_doc = generate_random_words(14, 1)
    expected_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, None),
        (21, " ".join(long_doc)),
        (23, " ".join(long_doc[:50_000] + generate_random_words(70_000, 2))),
        (30, " ".join(short_doc)),
        (32, " ".join(short_doc[3:])),
        (40, "said three times"),
        (None, "has no id"),
    ]
    # Document 31 shares 8 of document 30's 10 shingles, which is exactly the threshold; document 32 shares only 7.
    duplicate_rows = [
        (22, " ".join(long_doc[9:])),
        (31, " ".join(short_doc[:12])),
        (41, "X"),
        (None, "has no id"),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [*expected_rows, *duplicate_rows, *[(40, "said three times")] * 2]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected_rows)


def test_empty_input_and_invalid_settings(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="threshold"):
        DedupSettings(threshold=0)
