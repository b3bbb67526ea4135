"""Test unigram token counts against brute-force segmentation and the tokenizers library's Unigram model."""

import math
import random

import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from pricewright.llm import queries
from pricewright.llm.corpus import resolve_tokenizer_path
from pricewright.llm.token_counts import count_tokens, read_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, physical_plan, sample_tables_dir


@pytest.fixture(scope="module")
def pieces():
    return read_pieces(resolve_tokenizer_path(queries.UNIGRAM_PIECES))


@pytest.fixture(scope="module")
def library_count(pieces):
    min_score = min(pieces.values())
    fallback_pieces = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    tokenizer = Tokenizer(
        Unigram(
            [("<unk>", min_score), *fallback_pieces, *pieces.items()],
            unk_id=0,
            byte_fallback=True,
        )
    )
    return lambda text: len(tokenizer.encode(f" {text}")) if text else 0


def test_ranks_are_converted_to_probability_distribution(pieces):
    assert math.fsum(map(math.exp, pieces.values())) == pytest.approx(1)
    assert pieces[" the"] > pieces[" theatre"]


def test_counts_match_brute_force_segmentation(spark):
    rng = random.Random(0)
    scores = {
        piece: -rng.uniform(1, 6)
        for piece in [" ", "a", "b", " a", "ab", "bab", "aab", " abba", "bb"]
    }

    def enumerate_splits(text: str) -> list[list[str]]:
        prefixes = [piece for piece in scores if text.startswith(piece)]
        return (
            [
                [piece, *rest]
                for piece in prefixes
                for rest in enumerate_splits(text[len(piece) :])
            ]
            if text
            else [[]]
        )

    words = [
        "".join(rng.choices("ab ", [4, 4, 1], k=rng.randint(1, 11))) for _ in range(300)
    ]
    best_splits = [
        max(enumerate_splits(f" {word}"), key=lambda split: sum(map(scores.get, split)))
        for word in words
    ]
    expected = [
        (doc_id, len(split), sum(map(scores.get, split)))
        for doc_id, split in enumerate(best_splits)
    ]
    assert_rows(
        count_tokens(make_documents_df(spark, enumerate(words)), scores), expected
    )


def test_handles_ties_unknown_characters_null_ids_duplicates_and_empty_input(spark):
    scores = {" ": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0}
    docs_df = make_documents_df(spark, [(None, "ab"), (1, "中"), (1, "中"), (2, None)])
    assert_rows(
        count_tokens(docs_df, scores),
        [(None, 2, -3.0), (1, 4, -13.0), (1, 4, -13.0), (2, 0, 0.0)],
    )
    assert count_tokens(make_documents_df(spark, []), scores).count() == 0


def test_edge_case_and_long_text_counts_match_tokenizers_library(
    spark, pieces, library_count
):
    texts = [
        *EDGE_CASE_TEXTS,
        "".join(random.Random(1).choices("etaoinshr", k=300_000)),
    ]
    rows_by_id = collect_by_id(
        count_tokens(
            with_clashing_columns(make_documents_df(spark, enumerate(texts))), pieces
        )
    )
    assert [rows_by_id[doc_id].n_tokens for doc_id in range(len(texts))] == list(
        map(library_count, texts)
    )


def test_sample_corpus_counts_match_tokenizers_library(spark, library_count):
    report_df = queries.document_token_counts(spark, sample_tables_dir("sf0.01"))
    assert "Exchange" not in physical_plan(report_df)
    expected = [
        (row["doc_id"], library_count(row["text"]))
        for row in load_sample_rows("documents")
    ]
    assert_rows(report_df.select("doc_id", "n_tokens"), expected)
