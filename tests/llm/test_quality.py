"""Test the Kneser-Ney model against a reference implementation and the quality filter against held-out labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm import kneser_ney, queries
from pricewright.llm.arrays import split_words
from pricewright.llm.corpus import load_table
from pricewright.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    compute_surprisals,
    train_model,
)
from pricewright.llm.packed import unpack
from pricewright.llm.quality import drop_low_quality, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    load_sample_rows,
    with_clashing_columns,
    generate_zipf_texts,
)
from tests.support import assert_rows, sample_tables_dir


class ReferenceLanguageModel:
    def __init__(self, texts: list[str]):
        self.vocabulary = {
            word
            for word, count in Counter(" ".join(texts).split()).items()
            if count > 1
        }
        self.characters = Counter(
            ord(character) % 2**16 for text in texts for character in f"{text}\n"
        )
        counts = {3: Counter(ngram for text in texts for ngram in self.trigrams(text))}
        for order in (2, 1):
            counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order, ngrams in counts.items():
            n = Counter(ngrams.values())
            estimates = [
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
                if n[k] and n[k + 1]
            ]
            self.discounts[order] = (
                [0, *estimates]
                if len(estimates) == 3 and min(estimates) > 0
                else FALLBACK_DISCOUNTS
            )
            for ngram, count in ngrams.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def trigrams(self, text: str) -> list[tuple]:
        tokens = [
            "<s>",
            "<s>",
            *(word if word in self.vocabulary else "<unk>" for word in text.split()),
            "</s>",
        ]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.vocabulary) + 2)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count, backoff_mass = next_word_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + backoff_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def bits(self, text: str) -> float:
        oov_text = "".join(
            f"{word} " for word in text.split() if word not in self.vocabulary
        )
        char_probs = [
            (self.characters[ord(c) % 2**16] + 1 / 256)
            / (self.characters.total() + 256)
            for c in oov_text
        ]
        return -sum(
            map(math.log2, [*char_probs, *map(self.probability, self.trigrams(text))])
        )


def test_sharded_scores_match_reference_model_under_trigram_skew(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "_BALANCING_FRACTION", 1.0)
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SHARD", 400)
    trusted_texts = [*generate_zipf_texts(60, 0), ""]
    reference_model = ReferenceLanguageModel(trusted_texts)
    context = trusted_texts[0].split()[:2]
    outcomes = [*reference_model.vocabulary, "<unk>", "</s>"]
    assert sum(
        reference_model.probability((*context, word)) for word in outcomes
    ) == pytest.approx(1)

    texts = [
        *generate_zipf_texts(5, 1),
        trusted_texts[3],
        f"{context[0]} " * 2000,
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    model = train_model(
        with_clashing_columns(make_documents_df(spark, enumerate(trusted_texts)))
    )
    assert len(model.shard_starts) > 16
    rows_by_id = collect_by_id(
        compute_surprisals(
            with_clashing_columns(make_documents_df(spark, enumerate(texts))), model
        )
    )
    for doc_id, text in enumerate(texts):
        assert (rows_by_id[doc_id].n_words, rows_by_id[doc_id].n_tokens) == (
            len(text.split()),
            len(text.split()) + 1,
        )
        assert rows_by_id[doc_id].bits == pytest.approx(
            reference_model.bits(text), rel=2e-4
        )
        words = text.split()
        assert rows_by_id[doc_id].n_stutters == sum(
            u == v == w for u, v, w in zip(words, words[1:], words[2:])
        )


def test_vocabulary_contains_words_occurring_at_least_twice(spark):
    trusted_texts = generate_zipf_texts(20, 0)
    counts = Counter(
        split_words(pa.array(trusted_texts)).hashes.view(np.int64).tolist()
    )
    entries = train_model(
        make_documents_df(spark, enumerate(trusted_texts))
    ).vocabulary.entries.collect()
    hashes, ids, _ = map(np.concatenate, zip(*(unpack(row.payload) for row in entries)))
    assert sorted(hashes) == sorted(
        word_hash for word_hash, count in counts.items() if count > 1
    )
    assert len(set(ids)) == len(hashes)


def test_large_vocabulary_preserves_rare_word_counts_and_contexts(spark):
    common_texts = [
        " ".join(f"w{i}" for i in range(start, start + 100))
        for start in range(0, 70_000, 100)
    ]
    rare_text = "quiet harbour lantern"
    scrambled_text = "teiuq ruobrah nretnal"
    trusted_texts = [
        *common_texts * 3,
        rare_text,
        rare_text,
        *generate_zipf_texts(20, 0),
    ]
    texts = [
        rare_text,
        scrambled_text,
        "w69997 w69998 w69999",
        "w0 w1 w2 w40000 w7",
        *generate_zipf_texts(2, 1, length=40),
    ]
    model = train_model(make_documents_df(spark, enumerate(trusted_texts)))
    reference_model = ReferenceLanguageModel(trusted_texts)
    rows_by_id = collect_by_id(
        compute_surprisals(make_documents_df(spark, enumerate(texts)), model)
    )
    assert rows_by_id[0].bits < rows_by_id[1].bits / 2
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id].bits == pytest.approx(
            reference_model.bits(text), rel=2e-4
        )


def test_filter_uses_per_language_thresholds_and_handles_edge_cases(spark):
    latin_texts = generate_zipf_texts(80, 0)
    greek_texts = generate_zipf_texts(20, 1, letters="αβγδεζ")
    good_rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate(
            [*latin_texts[40:], *generate_zipf_texts(1, 2, length=100_000)]
        )
    ]
    good_rows += [(100 + i, text, None) for i, text in enumerate(greek_texts)] + [
        good_rows[0],
        (None, latin_texts[0], "en"),
    ]
    good_rows += [(150 + i, "all the same", "tied") for i in range(3)]
    bad_rows = [
        (200, greek_texts[0], "en"),
        (201, latin_texts[0].upper(), "en"),
        (202, None, "en"),
        (203, " ", "xx"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, good_rows + bad_rows))
    filtered_df = drop_low_quality(
        docs_df, make_documents_df(spark, enumerate([*latin_texts[:40], None])), fence=3
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df.select("doc_id", "text", "lang"), good_rows)


def test_filter_keeps_clean_documents_despite_duplicates_and_drops_repetitive_text(
    spark,
):
    texts = generate_zipf_texts(100, 0)
    near_duplicates = [f"{texts[40]} {word}" for word in texts[41].split()]
    good_rows = list(enumerate([*texts[40:], *[texts[40]] * 300, *near_duplicates]))
    repetitive_row = (-1, f"{Counter(texts[0].split()).most_common(1)[0][0]} " * 150)
    filtered_df = drop_low_quality(
        make_documents_df(spark, [*good_rows, repetitive_row]),
        make_documents_df(spark, enumerate(texts[:40])),
        fence=3,
    )
    assert_rows(filtered_df.select("doc_id", "text"), good_rows)


def test_handles_empty_trusted_corpus_and_empty_input(spark):
    docs_df = make_documents_df(spark, [(1, "some words"), (2, "")])
    empty_df = make_documents_df(spark, [])
    untrained_scores_df = score_quality(docs_df, empty_df).select(
        "doc_id", "perplexity", "keep"
    )
    assert_rows(untrained_scores_df, [(1, None, True), (2, None, False)])
    assert score_quality(empty_df, docs_df).count() == 0


def test_filter_agrees_with_held_out_labels_on_sample_corpus(spark):
    tables_dir = sample_tables_dir("sf0.01")
    trusted_df = queries.load_trusted_documents(spark, tables_dir).filter(
        F.col("doc_id") % 2 == 0
    )
    rows_by_id = collect_by_id(
        score_quality(load_table(spark, tables_dir, "documents"), trusted_df)
    )
    held_out = [
        label
        for label in load_sample_rows("labels")
        if label["doc_id"] % 2 or not label["quality"]
    ]
    keep_flags_by_label = {
        label: [
            rows_by_id[row["doc_id"]].keep
            for row in held_out
            if row["quality"] == label
        ]
        for label in (0, 1)
    }
    assert len(rows_by_id) == len(load_sample_rows("documents"))
    assert (
        np.mean(keep_flags_by_label[1]) > 0.97 and np.mean(keep_flags_by_label[0]) < 0.1
    )
