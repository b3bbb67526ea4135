"""Tests for decontamination against brute-force alignment of every benchmark item with every document."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.llm import corpus, queries
from pricewright.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, sample_tables_dir


def reference_alignment_score(item: list, passage: list) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for i, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[i] + (2 if item_word == passage_word else -1),
                    prev_row[i + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def make_benchmark_df(spark, rows):
    items_df = with_clashing_columns(make_df(spark, "key bigint, text string", rows))
    return items_df.withColumn("item_id", items_df["key"])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_score_and_span_match_reference(item, passage):
    score, start, stop = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:stop])
    )


def test_edited_copies_match_brute_force_alignment(spark):
    rng = random.Random(0)
    items = [generate_random_words(size, size) for size in (5, 10, 18, 30, 45)]

    def apply_random_edits(words: list[str], rate: float) -> list[str]:
        choices = (
            rng.choices(
                [[word], [], ["other"], [word, "extra"]], [3 / rate - 3, 1, 1, 1]
            )
            for word in words
        )
        return [word for (chosen,) in choices for word in chosen]

    passages = [
        apply_random_edits(items[doc_id % 5], rng.uniform(0.01, 0.7))
        for doc_id in range(100)
    ]
    texts = [
        generate_random_words(40, 100 + doc_id)
        + passages[doc_id]
        + generate_random_words(30, 200 + doc_id)
        for doc_id in range(100)
    ]
    scores = [
        (doc_id, item_id, reference_alignment_score(items[item_id], texts[doc_id]))
        for doc_id in range(100)
        for item_id in range(5)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, item_id, score in scores
        if score >= (10, 16, 18, 26, 26)[item_id]
    ]
    assert 40 < len(expected) < 90
    docs_df = make_documents_df(
        spark, enumerate(" ".join(words).upper().replace(" ", ",\n") for words in texts)
    )
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, enumerate(map(" ".join, items)))
    )
    assert_rows(matches_df.select("doc_id", "item_id", "score"), expected)


def test_edge_case_rows_ties_skew_and_very_long_texts(spark, monkeypatch):
    item, null_id_item, filler = (
        " ".join(generate_random_words(size, size)) for size in (20, 9, 100_000)
    )
    contaminated_rows = [
        (doc_id, f"copy {doc_id} of {item}") for doc_id in range(100, 400)
    ]
    contaminated_rows += [(50, f"{filler} {item} and again {item}")] * 2 + [
        (51, null_id_item)
    ]
    clean_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "has no id"),
        (60, " ".join(item.split()[:6])),
    ]
    docs_df = with_clashing_columns(
        make_documents_df(spark, [*clean_rows, *contaminated_rows, (None, item)])
    )
    items_df = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, null_id_item), (2, None), (3, ""), (4, "x")],
    )

    matches_by_id = collect_by_id(find_contamination(docs_df, items_df))
    assert len(matches_by_id) == 303
    assert tuple(matches_by_id[50]) == (50, 1, 40, 1.0, 100_000, 100_020)
    assert tuple(matches_by_id[51]) == (51, None, 18, 1.0, 0, 9)
    monkeypatch.setattr(corpus, "BROADCAST_IDS", 0)
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_finds_all_items_with_identical_seeds_and_ignores_template_only_overlap(spark):
    shared_text, template = (
        " ".join(generate_random_words(12, seed)) for seed in (1, 2)
    )
    items = [(item_id, shared_text) for item_id in range(100)]
    items += [
        (100 + i, " ".join([template, *generate_random_words(20, 10 + i)]))
        for i in range(100)
    ]
    docs_df = make_documents_df(
        spark, [(1, shared_text), (2, template), (3, items[150][1])]
    )
    matches_df = find_contamination(docs_df, make_benchmark_df(spark, items)).select(
        "doc_id", "item_id"
    )
    assert_rows(matches_df, [*((1, item_id) for item_id in range(100)), (3, 150)])


def test_passage_shared_by_many_items_matches_brute_force_alignment(spark):
    passage = generate_random_words(60, 1)
    items = [
        passage + generate_random_words(10, 100 + item_id) for item_id in range(40)
    ]
    edited_passage = ["other" if i % 7 == 6 else word for i, word in enumerate(passage)]
    quotes = [
        passage,
        passage + generate_random_words(10, 2),
        items[7],
        edited_passage,
        passage[-12:] + items[3][60:61],
        passage[:12],
    ]
    texts = [
        generate_random_words(20, 200 + doc_id)
        + quote
        + generate_random_words(20, 300 + doc_id)
        for doc_id, quote in enumerate(quotes)
    ]
    pairs = [
        (doc_id, item_id, item, text)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    ]
    expected = [
        (doc_id, item_id, score, *smith_waterman(np.array(item), np.array(text))[1:])
        for doc_id, item_id, item, text in pairs
        if (score := reference_alignment_score(item, text)) >= 26
    ]
    assert len(expected) == 4 * 40 + 1
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    items_df = make_benchmark_df(spark, enumerate(map(" ".join, items)))
    assert_rows(find_contamination(docs_df, items_df).drop("similarity"), expected)


def test_empty_benchmark_and_empty_corpus(spark):
    rows = [(1, " ".join(generate_random_words(20)))]
    assert (
        drop_contaminated(
            make_documents_df(spark, rows), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark):
    rows_by_id = collect_by_id(
        queries.benchmark_contamination(spark, sample_tables_dir("sf0.01"))
    )
    items = load_sample_rows("benchmark")
    exact_match_ids = {
        row["doc_id"]
        for row in load_sample_rows("documents")
        if any(item["text"] in row["text"] for item in items)
    }
    flagged_ids = {doc_id for doc_id, row in rows_by_id.items() if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 0.05 * len(rows_by_id)
    )
    assert all(rows_by_id[doc_id].similarity == 1 for doc_id in exact_match_ids)
