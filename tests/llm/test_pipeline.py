"""Test the corpus pipeline stages individually and end to end. All text and credentials are synthetic."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewright.llm import bpe
from pricewright.llm.corpus import SCHEMAS, resolve_tokenizer_path
from pricewright.llm.queries import BPE_RANKS
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_clashing_columns,
    generate_zipf_texts,
)
from tests.support import assert_rows, assert_same_rows, make_df

STAGES = dict(corpus_pipeline.STAGES)

TEXTS = generate_zipf_texts(60, 0, length=400)
BENCHMARK_ITEM = generate_zipf_texts(1, 1, length=30)[0]
LONG_TEXT = generate_zipf_texts(1, 2, length=50_000)[0]

CLEAN_DOCS = [*enumerate(TEXTS[:57]), (57, LONG_TEXT)]
LOW_QUALITY_DOC = (100, TEXTS[0].upper().replace(" ", "!! "))
DUPLICATE_DOCS = [(101, TEXTS[1]), (102, f"{TEXTS[2]} {TEXTS[3].split()[0]}")]
CONTAMINATED_DOC = (103, f"{TEXTS[58]} {BENCHMARK_ITEM}")
SECRET_DOC = (104, f"{TEXTS[59]} token=abcdefghabcdefgh")
REDACTED_DOC = (104, f"{TEXTS[59]} [SECRET]")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("corpus")
    dfs_by_name = {
        "documents": make_documents_df(
            spark,
            [
                *CLEAN_DOCS,
                LOW_QUALITY_DOC,
                *DUPLICATE_DOCS,
                CONTAMINATED_DOC,
                SECRET_DOC,
            ],
        ),
        "labels": make_df(
            spark,
            SCHEMAS["labels"],
            [*((doc_id, 1, 0) for doc_id in range(20, 57)), (100, 0, 0), (None,) * 3],
        ),
        "benchmark": make_df(
            spark, SCHEMAS["benchmark"], [(1, BENCHMARK_ITEM), (None, None)]
        ),
    }
    for name, df in dfs_by_name.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


def decoded(tokens_df):
    decoded_df = bpe.decode(
        tokens_df, bpe.Ranks.read(resolve_tokenizer_path(BPE_RANKS))
    )
    return decoded_df.select("doc_id", F.col("decoded").cast("string"))


def test_each_stage_affects_only_its_target_documents(spark, tables, monkeypatch):
    stage_inputs = []

    def spy_on_stage(stage, session, docs_df, tables_dir):
        stage_inputs.append(docs_df.toArrow())
        return stage(session, docs_df, tables_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(spy_on_stage, stage)) for name, stage in STAGES.items()],
    )
    tokens_df = corpus_pipeline.run(spark, tables)
    remaining_by_stage = [
        [*DUPLICATE_DOCS, CONTAMINATED_DOC, SECRET_DOC],
        [CONTAMINATED_DOC, SECRET_DOC],
        [SECRET_DOC],
        [REDACTED_DOC],
    ]
    for stage_input, remaining_docs in zip(
        stage_inputs[1:], remaining_by_stage, strict=True
    ):
        assert stage_input.schema == stage_inputs[0].schema
        assert_same_rows(
            stage_input, make_documents_df(spark, CLEAN_DOCS + remaining_docs)
        )
    assert_rows(decoded(tokens_df), [*CLEAN_DOCS, REDACTED_DOC])
    assert tokens_df.filter(F.size("ids") != F.col("n_tokens")).isEmpty()


BLANK_DOCS = [(1, None), (2, ""), (3, " \n")]
NON_BLANK_DOCS = [
    (4, TEXTS[0]),
    (5, TEXTS[0]),
    (6, TEXTS[1]),
    (6, TEXTS[1]),
    (None, TEXTS[2]),
    (7, LONG_TEXT),
]
EXPECTED_DOCS_BY_STAGE = {
    "quality": NON_BLANK_DOCS,
    "near_duplicates": [*BLANK_DOCS, NON_BLANK_DOCS[0], *NON_BLANK_DOCS[3:]],
    "decontamination": BLANK_DOCS + NON_BLANK_DOCS,
    "secrets": BLANK_DOCS + NON_BLANK_DOCS,
}


@pytest.mark.parametrize("name", EXPECTED_DOCS_BY_STAGE)
def test_stage_handles_nulls_ties_duplicates_long_texts_and_clashing_columns(
    spark, tables, name
):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in BLANK_DOCS + NON_BLANK_DOCS
    ]
    docs_df = with_clashing_columns(make_df(spark, SCHEMAS["documents"], rows))
    result_df = STAGES[name](spark, docs_df, tables)
    assert result_df.dtypes == docs_df.dtypes
    assert_rows(
        result_df.select("doc_id", "text", "keep"),
        [(*row, "extra") for row in EXPECTED_DOCS_BY_STAGE[name]],
    )


def test_tokenize_round_trips_edge_case_rows(spark, tables):
    rows = [*enumerate(EDGE_CASE_TEXTS), *NON_BLANK_DOCS]
    tokens_df = corpus_pipeline.tokenize(
        spark, with_clashing_columns(make_documents_df(spark, rows)), tables
    )
    assert_rows(decoded(tokens_df), [(doc_id, text or "") for doc_id, text in rows])


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, tables, name):
    assert STAGES[name](spark, make_documents_df(spark, []), tables).count() == 0
