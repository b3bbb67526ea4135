"""Test PII detection against reference regexes, brute-force inference and held-out labels. All PII is synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from pricewright.llm import queries
from pricewright.llm.corpus import load_table
from pricewright.llm.personal_data import bootstrap_tagger, detect_pii, train_tagger
from pricewright.llm.personal_patterns import pattern_spans
from pricewright.llm.skip_chain import TokenGraph, Weights, compute_marginals
from pricewright.llm.spans import SPANS_SCHEMA
from pricewright.llm.weak_labels import generate_weak_labels
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_random_words,
    load_sample_rows,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, physical_plan, sample_tables_dir


def reference_spans(text: str) -> list[tuple]:
    def extract_digits(match: re.Match) -> str:
        return re.sub("[^0-9]", "", match[0])

    def is_luhn_valid(number: str) -> bool:
        return (
            sum(
                map(
                    int,
                    "".join(
                        str(int(d) * (1 + i % 2))
                        for i, d in enumerate(reversed(number))
                    ),
                )
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m)
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return bootstrap_tagger(load_table(spark, sample_tables_dir("sf0.01"), "documents"))


def collect_tagged_spans(spark, tagger, *texts: str) -> list[list[tuple[str, str]]]:
    rows_by_id = collect_by_id(
        detect_pii(make_documents_df(spark, enumerate(texts)), tagger)
    )
    return [
        [(s.kind, text[s.start : s.end]) for s in rows_by_id[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]


def test_pattern_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"a_@..- +(1",
        "0025",
        "256",
        "4111",
        "1111 1111",
        "x.org",
        "é",
        "1.2.3",
    ]
    texts = [
        "a@b.c_d@e.f",
        "4111 1111 1111 1111",
        "+1 (555) 555-0142 1.2.3.4",
        "0000255.0.0.1",
    ]
    for text in texts + [
        "".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(20_000)
    ]:
        assert pattern_spans(text) == reference_spans(text)
    assert pattern_spans("7" * 500_000 + ".1.1.1 " + "a" * 500_000 + "@") == []


@pytest.mark.parametrize(
    ("skips", "tolerance"),
    [([(1, 3)], 1e-2), ([(0, 3), (1, 4)], 0.05)],
    ids=["tree", "loop"],
)
def test_marginals_match_brute_force_enumeration(skips, tolerance):
    rng = np.random.default_rng(0)
    edges = [[(0, 1), (1, 2), (3, 4)], skips]
    unary = rng.normal(size=(6, 3))
    pairwise = rng.normal(size=(2, 3, 3))
    exact = np.zeros((5, 3))
    for labels in product(range(3), repeat=5):
        edge_score = sum(
            pairwise[kind][labels[a], labels[b]]
            for kind in range(2)
            for a, b in edges[kind]
        )
        exact[range(5), labels] += np.exp(unary[range(5), labels].sum() + edge_score)
    graph = TokenGraph(
        np.arange(5)[:, None], [tuple(np.array(edge_list).T) for edge_list in edges]
    )
    marginals = compute_marginals(graph, Weights(np.arange(5), unary, pairwise))
    assert marginals == pytest.approx(exact / exact[0].sum(), abs=tolerance)


def test_skip_edges_propagate_labels_to_distant_mentions(spark, tagger):
    suffix = (
        " and so it went on." * 300
        + " We thanked Okafor in Leeds, and tried 5550142 again."
    )
    with_cue, without_cue = collect_tagged_spans(
        spark,
        tagger,
        f"We met Dr. Okafor, who said to call 555-0142{suffix}",
        f"We met{suffix}",
    )
    assert with_cue == [
        ("name", "Okafor"),
        ("likely_phone", "555-0142"),
        ("name", "Okafor"),
        ("likely_phone", "5550142"),
    ]
    assert without_cue == []
    no_skip_tagger = tagger._replace(
        pairwise=tagger.pairwise * np.array([1, 0])[:, None, None]
    )
    assert ("likely_phone", "5550142") not in collect_tagged_spans(
        spark, no_skip_tagger, f"Please call 555-0142{suffix}"
    )[0]


def test_detects_uncapitalized_names_after_cue_or_earlier_mention(spark, tagger):
    repeated_name_text = (
        "We met Dr. Okafor, who said so."
        + " And so it went on." * 30
        + " We thanked okafor, and left."
    )
    texts = (
        repeated_name_text,
        "Hello, my name is john smith.",
        "We met Dr. כהן, who said so.",
        "We thanked okafor, and left.",
    )
    assert collect_tagged_spans(spark, tagger, *texts) == [
        [("name", "Okafor"), ("name", "okafor")],
        [("name", "john smith")],
        [("name", "כהן")],
        [],
    ]


def test_tagger_learns_from_manual_labels_in_caseless_script(spark):
    names = generate_random_words(60, letters="אבגדהוזחטי")
    rows = [
        (f"the patient {name} sleeps", [("name", 12, 12 + len(name))])
        for name in names[:30]
    ]
    rows += [(f"the drug {name} works", None) for name in names[30:]]
    trained_tagger = train_tagger(
        make_df(spark, f"text string, spans {SPANS_SCHEMA}", rows)
    )
    assert collect_tagged_spans(
        spark, trained_tagger, "the patient 민준 took the drug 조르벡스 today"
    ) == [[("name", "민준")]]


def test_held_out_precision_and_recall(spark, tagger):
    rng = random.Random(99)
    examples = [
        generate_weak_labels(row["text"], rng)
        for row in load_sample_rows("documents", "sf0.001")
    ]
    rows_by_id = collect_by_id(
        detect_pii(
            make_documents_df(spark, enumerate(text for text, _ in examples)), tagger
        )
    )
    expected = {
        (doc_id, pos)
        for doc_id in rows_by_id
        for _, start, end in examples[doc_id][1]
        for pos in range(start, end)
    }
    predicted = {
        (doc_id, pos)
        for doc_id, row in rows_by_id.items()
        for _, start, end in row.spans
        for pos in range(start, end)
    }
    assert len(expected & predicted) > 0.95 * len(predicted) and len(
        expected & predicted
    ) > 0.88 * len(expected)


def test_tagger_learns_context_cues_from_manual_labels(spark):
    names = [word.capitalize() for word in generate_random_words(60)]
    rows = [
        (f"the patient {name} sleeps", [("name", 12, 12 + len(name))])
        for name in names[:30]
    ]
    rows += [(f"the drug {name} works", None) for name in names[30:]] + [(None, None)]
    trained_tagger = train_tagger(
        make_df(spark, f"text string, spans {SPANS_SCHEMA}", rows)
    )
    assert collect_tagged_spans(
        spark, trained_tagger, "the patient Quill took the drug Zorbex today"
    ) == [[("name", "Quill")]]


def test_training_sample_is_unaffected_by_oversized_and_duplicate_rows(spark):
    short_texts = [" ".join(generate_random_words(8, seed)) for seed in range(12)]
    padded_texts = [
        *short_texts,
        *[short_texts[0]] * 500,
        *(f"{'long ' * 30}{i}" for i in range(1500)),
    ]
    short_tagger, padded_tagger = (
        bootstrap_tagger(make_documents_df(spark, enumerate(texts)), 10, 100)
        for texts in (short_texts, padded_texts)
    )
    assert all(map(np.array_equal, short_tagger, padded_tagger))


def test_handles_edge_case_rows_and_empty_input(spark, tagger):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, "😀 a@example.org")] * 2,
        (20, "The end. Word Word " * 40_000 + "192.0.2.1"),
    ]
    result_df = detect_pii(
        with_clashing_columns(make_documents_df(spark, rows)), tagger
    )
    assert "Exchange" not in physical_plan(result_df)
    expected = [
        (doc_id, [span._asdict() for span in pattern_spans(text or "")])
        for doc_id, text in rows
    ]
    assert_rows(result_df, [(doc_id, spans, spans) for doc_id, spans in expected])
    empty_df = make_documents_df(spark, [])
    assert detect_pii(empty_df, bootstrap_tagger(empty_df)).count() == 0


def test_sample_corpus_report_matches_reference(spark):
    def summarize_spans(text: str) -> tuple:
        spans = reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        return *counts, hashlib.sha256(serialized.encode()).hexdigest()

    report = queries.personal_data_spans(spark, sample_tables_dir("sf0.01")).toArrow()
    rows = load_sample_rows("documents")
    assert_rows(
        report.drop_columns("spans"),
        [(row["doc_id"], *summarize_spans(row["text"])) for row in rows],
    )
    plain_text_ids = {
        row["doc_id"] for row in rows if not re.search("[0-9@]", row["text"])
    }
    assert not any(
        row["spans"] for row in report.to_pylist() if row["doc_id"] in plain_text_ids
    )
