"""Tests for byte-level BPE against tiktoken and a reference implementation that merges one pair at a time."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import bpe, chunks, queries
from pricewright.llm.corpus import resolve_tokenizer_path
from pricewright.llm.rank_queue import RankQueue
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, physical_plan, sample_tables_dir

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def ranks():
    return bpe.Ranks.read(resolve_tokenizer_path(queries.BPE_RANKS))


@pytest.fixture(scope="module")
def library(ranks):
    mergeable_ranks = {
        token: rank for rank, token in enumerate(ranks.tokens.to_pylist())
    }
    return tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=mergeable_ranks,
        special_tokens={},
    )


def reference_bpe_encode(pre_token: bytes, token_to_id: dict[bytes, int]) -> list[int]:
    parts = (
        [pre_token]
        if pre_token in token_to_id
        else [bytes([byte]) for byte in pre_token]
    )
    while pairs := [
        (token_to_id[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in token_to_id
    ]:
        _, i = min(pairs)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [token_to_id[part] for part in parts]


def test_rank_queue_pops_lowest_rank_regardless_of_insertion_order():
    queue = RankQueue(300_000)
    queue.push(np.array([299_999, 64, 4096, 64, 300_000]), np.arange(5))
    rank, positions = queue.pop()
    assert (rank, sorted(positions)) == (64, [1, 3])
    queue.push(np.array([0, 63]), np.array([7, 8]))
    assert [queue.pop()[0] for _ in range(4)] == [0, 63, 4096, 299_999]
    assert not queue


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=6),
)
def test_merges_follow_rank_order_even_if_token_ranks_before_its_parts(
    merged_tokens, words
):
    tokens = BYTE_TOKENS + [token.encode() for token in merged_tokens]
    token_to_id = {token: rank for rank, token in enumerate(tokens)}
    pre_tokens = [word.encode() for word in words]
    actual = bpe.merge_pre_tokens(
        pa.array(pre_tokens, pa.binary()), bpe.Ranks.of(tokens)
    )
    assert actual.to_pylist() == [
        reference_bpe_encode(pre_token, token_to_id) for pre_token in pre_tokens
    ]


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(
    spark, ranks, library
):
    rng = random.Random(1)
    alphabet = "ab'st  \n\t\r1é中😀.  　\u0085  \x1f»…"
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(2000)
    ]
    encoded_df = bpe.encode(
        with_clashing_columns(make_documents_df(spark, enumerate(texts))), ranks
    )
    assert_rows(
        encoded_df,
        [
            (doc_id, library.encode_ordinary(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert_rows(
        bpe.decode(encoded_df, ranks),
        [(doc_id, (text or "").encode()) for doc_id, text in enumerate(texts)],
    )


def test_very_long_pre_tokens(spark, ranks, library):
    letters = "".join(random.Random(2).choices("etaoinshr", k=1_000_000))
    texts = [letters[:20_000], "ab" * 10_001, letters, "a" * 1_000_000]
    rows_by_id = collect_by_id(
        bpe.encode(make_documents_df(spark, enumerate(texts)), ranks, round_trip=True)
    )
    assert [rows_by_id[doc_id].ids for doc_id in (0, 1)] == [
        library.encode_ordinary(text) for text in texts[:2]
    ]
    assert [rows_by_id[doc_id].decoded.decode() for doc_id in range(4)] == texts


def test_null_ids_duplicate_rows_and_empty_input(spark, ranks, library):
    rows = [(None, "one"), (1, "two"), (1, "two")]
    assert_rows(
        bpe.encode(make_documents_df(spark, rows), ranks),
        [(doc_id, library.encode(text)) for doc_id, text in rows],
    )
    assert bpe.encode(make_documents_df(spark, []), ranks).count() == 0
    assert_rows(
        bpe.decode(make_df(spark, "doc_id bigint, ids array<int>", [(1, None)]), ranks),
        [(1, b"")],
    )


def test_rejects_unknown_token_ids_and_incomplete_vocabulary(ranks):
    with pytest.raises(IndexError):
        ranks.decode(pa.array([[len(ranks.tokens)]]))
    with pytest.raises(ValueError, match="every byte"):
        bpe.Ranks.of(BYTE_TOKENS[1:])


@pytest.mark.parametrize("memo_bytes", [0, 40, 1000])
def test_chunk_cache_preserves_results_and_recomputes_only_when_full(
    monkeypatch, memo_bytes
):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", memo_bytes)
    computed = []
    cache = chunks.ChunkCache(
        lambda misses: computed.extend(misses.to_pylist()) or misses
    )
    for text in ["one two  three\nfour", "four two five", "", "one one"] * 2:
        assert "".join(cache.apply(pa.array([text]))[0].to_pylist()) == text
    assert (len(computed) == len(set(computed))) == (memo_bytes == 1000)


def test_sample_corpus_digests_match_tiktoken(spark, library):
    def compute_digests(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    report_df = queries.bpe_round_trip(spark, sample_tables_dir("sf0.01"))
    assert "Exchange" not in physical_plan(report_df)
    assert_rows(
        report_df,
        [
            (row["doc_id"], *compute_digests(row["text"]))
            for row in load_sample_rows("documents")
        ],
    )
