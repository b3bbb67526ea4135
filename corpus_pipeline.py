"""Pipeline that turns raw documents into training tokens using the operators in :mod:`pricewright.llm`.

Each stage takes a session, the previous stage's output, and the directory of the corpus tables. Every stage except the
last preserves its input columns, including any extra ones. Empty input produces empty output at every stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm import bpe
from pricewright.llm.corpus import load_table, resolve_tokenizer_path
from pricewright.llm.decontamination import drop_contaminated
from pricewright.llm.near_duplicates import drop_near_duplicates
from pricewright.llm.quality import drop_low_quality
from pricewright.llm.queries import BPE_RANKS, load_trusted_documents
from pricewright.llm.secret_scan import redact_secrets
from pricewright.storage import materialise, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is too high for their language, and those with null text or no words."""
    return drop_low_quality(docs, load_trusted_documents(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Exact duplicate rows are also removed."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that contain a benchmark item. Rows with null text are kept."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, BPE token ``ids`` and token count. Null text produces no tokens."""
    encoded_df = bpe.encode(docs, bpe.Ranks.read(resolve_tokenizer_path(BPE_RANKS)))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table.

    Each stage's output is materialised as Parquet in the shared directory and deleted as soon as the next stage's
    output is written, so the directory never holds more than two versions of the corpus.
    """

    def run_stages(
        n_stages: int, materialise_output: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not n_stages:
            return load_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        with scratch_tables(spark) as materialise_input:
            return materialise_output(
                stage(spark, run_stages(n_stages - 1, materialise_input), sf_dir)
            )

    return run_stages(len(STAGES), materialise)
