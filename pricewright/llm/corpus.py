"""Corpus table schemas, and the document key and text handling shared by all operators."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.storage import materialise, require_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

BROADCAST_IDS = 2_000_000


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which is expected to have at least the columns in ``SCHEMAS``."""
    path = f"{folder}/{name}.parquet"
    require_path(spark, path)
    return spark.read.parquet(path)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of the vocabulary file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return Path(folder, name)


def sanitised_text(docs_df: DataFrame) -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(docs_df["text"], F.lit("")))


def document_key(docs_df: DataFrame) -> Column:
    """Return ``doc_id``, falling back to a negative surrogate key hashed from the text when it is null."""
    return F.coalesce(
        docs_df["doc_id"].cast("bigint"),
        F.xxhash64(docs_df["text"]).bitwiseOR(-(2**63)),
    )


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the full sanitised ``text``, for operators that process rows independently."""
    return docs_df.select(
        docs_df["doc_id"].cast("bigint").alias("doc_id"),
        sanitised_text(docs_df).alias("text"),
    )


def select_keyed_texts(docs_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Like :func:`select_texts`, but with :func:`document_key` as ``doc_id``, for operators that join or sort on it."""
    return docs_df.select(
        document_key(docs_df).alias("doc_id"),
        sanitised_text(docs_df).alias("text"),
        *extra_columns,
    )


def semi_join_documents(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose key matches a ``doc_id`` in ``ids_df``."""
    return _filter_by_key(docs_df, ids_df, "left_semi")


def anti_join_documents(docs_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs_df`` whose key matches no ``doc_id`` in ``ids_df``."""
    return _filter_by_key(docs_df, ids_df, "left_anti")


def _filter_by_key(docs_df: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Filter by document key, broadcasting small id sets to avoid shuffling texts and sort-merge joining large ones."""
    distinct_ids_df = materialise(ids_df.select("doc_id").distinct())
    hinted_ids_df = (
        F.broadcast(distinct_ids_df)
        if distinct_ids_df.count() <= BROADCAST_IDS
        else distinct_ids_df.hint("merge")
    )
    return docs_df.join(
        hinted_ids_df, document_key(docs_df) == distinct_ids_df["doc_id"], how
    )
