"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.corpus import SCHEMAS
from tests.support import make_df, sample_tables_dir

# Names that the operators use for their output and intermediate columns.
CLASHING_COLUMNS = (
    "ids",
    "score",
    "start",
    "count",
    "label",
    "class_id",
    "n_tokens",
    "n_rows",
    "keep",
    "spans",
    "sketch",
    "tile",
    "slot",
    "fold",
    "item_id",
    "words",
    "value",
    "lang_pred",
    "rank",
    "shard",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "12345 67",
    "it's  they'll\t've 'S ''d \n end  ",
    "  leading, trailing   wide　  \nspaces\u0085 \x1c \x00 here \r\n",
    "naïve café Straße İstanbul ǅ 中文没有空格 한국어 😀👩‍👩‍👧 é \U0010ffff",
    "a <|endoftext|> b<|endoftext|>, e.g.,x it's. z.'s a... é, 3.5 @. [, .a\n,b.\n",
    "a" * 1001 + " " * 300 + "=" * 777 + "\n" * 65,
]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` tuples."""
    full_rows = [
        (doc_id, text, *(rest or ["en"]), None, text and len(text) or 0)
        for doc_id, text, *rest in rows
    ]
    return make_df(spark, SCHEMAS["documents"], full_rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def load_sample_rows(name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(
        f"{sample_tables_dir(scale_factor)}/{name}.parquet"
    ).to_pylist()


def generate_random_words(
    count: int, seed: int = 0, letters: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    """Generate ``count`` random words. Duplicates are rare but possible."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(count)]


def generate_zipf_texts(
    count: int, seed: int, letters: str = "abcdefgh", length: int = 150
) -> list[str]:
    """Generate texts of ``length`` words from a shared vocabulary with Zipf-distributed (1/rank) frequencies."""
    rng = random.Random(seed)
    vocabulary = generate_random_words(900, letters=letters)
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [" ".join(rng.choices(vocabulary, weights, k=length)) for _ in range(count)]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect ``df`` into a dict of rows indexed by ``key``, asserting that the key is unique."""
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
