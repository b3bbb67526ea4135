"""Predefined queries that run the operators on the corpus tables. Each takes a SparkSession and the tables' folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import bpe, personal_patterns, secret_scan
from pricewright.llm.corpus import (
    load_table,
    semi_join_documents,
    resolve_tokenizer_path,
)
from pricewright.llm.decontamination import flag_contamination
from pricewright.llm.language_id import identify_languages, train_language_model
from pricewright.llm.near_duplicates import cluster_near_duplicates
from pricewright.llm.neighbours import build_index, search_index
from pricewright.llm.personal_data import bootstrap_tagger, detect_pii
from pricewright.llm.quality import score_quality
from pricewright.llm.spans import build_span_report
from pricewright.llm.token_counts import count_tokens, read_pieces
from pricewright.llm.token_shards import read_token_shards, write_token_shards
from pricewright.storage import materialise, create_scratch_path

SHARD_TOKENIZER = "byte_bpe_50k.json"
BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
UNIGRAM_PIECES = "piece_bpe_32k.model"


def load_trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Load the documents labelled as high quality."""
    positive_labels = load_table(spark, folder, "labels").filter(
        (F.col("quality") == 1) & F.col("doc_id").isNotNull()
    )
    return semi_join_documents(load_table(spark, folder, "documents"), positive_labels)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return cluster_near_duplicates(load_table(spark, folder, "documents")).drop(
        "n_rows"
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, and the spans of all detections."""
    return build_span_report(
        secret_scan.scan_secrets(load_table(spark, folder, "documents")),
        list(secret_scan.PATTERNS),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    return score_quality(
        load_table(spark, folder, "documents"), load_trusted_documents(spark, folder)
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the matching item and its position."""
    return flag_contamination(
        load_table(spark, folder, "documents"), load_table(spark, folder, "benchmark")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` of training to measure accuracy."""
    docs = load_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_shard_checksums(
    spark: SparkSession, folder: str, shards: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, length and checksum."""
    shards = shards or create_scratch_path(spark, "tokens")
    write_token_shards(
        load_table(spark, folder, "documents"),
        resolve_tokenizer_path(SHARD_TOKENIZER),
        shards,
    )
    tokenized_docs = read_token_shards(spark, shards, raw=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count, with SHA-256 digests of the token ids and of the decoded bytes."""
    ranks = bpe.Ranks.read(resolve_tokenizer_path(BPE_RANKS))
    return bpe.encode(
        load_table(spark, folder, "documents"), ranks, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count under a unigram model, and the log-probability of its segmentation."""
    return count_tokens(
        load_table(spark, folder, "documents"),
        read_pieces(resolve_tokenizer_path(UNIGRAM_PIECES)),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the pattern matches, and the spans of all detections."""
    docs = load_table(spark, folder, "documents")
    return build_span_report(
        detect_pii(docs, bootstrap_tagger(docs)), list(personal_patterns.PATTERNS)
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and return five approximate nearest neighbours for each one whose id is divisible by 50."""
    vectors = load_table(spark, folder, "embeddings")
    return search_index(
        materialise(build_index(vectors)),
        vectors.filter(F.col("vec_id") % 50 == 0),
        k=5,
    )
