"""Tests for language identification against reference hypervector binding and bundling, and on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from pricewright.llm import language_id, queries
from pricewright.llm.language_id import (
    identify_languages,
    train_language_model,
    char_hypervectors,
    encode_trigram_profiles,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, sample_tables_dir


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    def encode_char(char: str) -> np.ndarray:
        return 1 - 2 * np.unpackbits(
            char_hypervectors(np.array([ord(char)]), dimensions).view(np.uint8)
        ).astype(int)

    words = "".join(char if char.isalpha() else " " for char in text.lower()).split()
    padded_text = f" {' '.join(words)} "
    trigrams = zip(padded_text, padded_text[1:], padded_text[2:])
    trigram_vectors = [
        np.roll(encode_char(a), 128) * np.roll(encode_char(b), 64) * encode_char(c)
        for a, b, c in trigrams
    ]
    return sum(trigram_vectors, np.zeros(dimensions))


def test_trigram_profiles_match_reference():
    texts = [
        "The cat, the HAT.",
        "",
        "42",
        "a",
        "größer 中文",
        " ".join(generate_random_words(700)),
    ]
    assert np.array_equal(
        encode_trigram_profiles(pa.array(texts), 256),
        [reference_profile(text, 256) for text in texts],
    )


def test_edge_case_rows(spark):
    latin, greek = (
        " ".join(generate_random_words(60_000, letters=letters))
        for letters in ("abcx", "αβγδ")
    )
    training_rows = [
        (1, latin[:9000], "la"),
        (2, greek[:9000], "el"),
        (3, greek, None),
        (4, "123", "xx"),
        (5, None, "yy"),
    ]
    model = train_language_model(
        with_clashing_columns(make_documents_df(spark, training_rows))
    )
    assert model.languages == ["el", "la"]

    predictions = collect_by_id(
        identify_languages(
            with_clashing_columns(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))),
            model,
        )
    )
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert (predictions[doc_id].lang_pred != "und") == any(
            map(str.isalpha, text or "")
        )
        assert (
            0 <= predictions[doc_id].score <= (predictions[doc_id].lang_pred != "und")
        )
    docs_df = make_documents_df(
        spark,
        [(None, latin.upper()), (7, latin[:3000] + greek), (7, latin[:3000] + greek)],
    )
    assert_rows(
        identify_languages(docs_df, model).drop("score"),
        [(None, "la"), (7, "el"), (7, "el")],
    )


def test_ties_empty_model_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "same words", "b"), (2, "same words", "a")])
    assert_rows(
        identify_languages(docs_df, train_language_model(docs_df)),
        [(1, "a", 1.0), (2, "a", 1.0)],
    )
    empty_model = train_language_model(make_documents_df(spark, []))
    assert_rows(
        identify_languages(docs_df, empty_model), [(1, "und", 0.0), (2, "und", 0.0)]
    )
    assert identify_languages(make_documents_df(spark, []), empty_model).count() == 0


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 values"):
        train_language_model(
            make_documents_df(spark, [(1, "one", "a"), (2, "two", "b")])
        )


def test_held_out_accuracy_on_sample_corpus(spark):
    predictions = collect_by_id(
        queries.document_languages(spark, sample_tables_dir("sf0.01"))
    )
    rows = load_sample_rows("documents")
    assert len(predictions) == len(rows)
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[row["doc_id"]].lang_pred == row["lang"]
        for row in rows
        if predictions[row["doc_id"]].held_out
    ]
    assert np.mean(is_correct) > 0.98
