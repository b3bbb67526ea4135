"""Document quality filtering by perplexity under a language model trained on trusted text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.corpus import document_key, sanitised_text, anti_join_documents
from pricewright.llm.kneser_ney import compute_surprisals, train_model
from pricewright.operators.frames import union_all
from pricewright.operators.lookup import join_lookup_tables
from pricewright.storage import materialise, scratch_tables

# Exact quantiles are computed on a log2 grid with this many steps per doubling, to bound per-language aggregation state.
_GRID_STEPS = 1024

# Minimum IQR as a fraction of the median, so that many near-identical documents cannot shrink the margin to zero.
_MIN_IQR = 0.1


def score_quality(
    docs: DataFrame, trusted_docs: DataFrame, fence: float = 1.5
) -> DataFrame:
    """Return ``lang``, ``n_words``, ``perplexity``, ``max_perplexity``, ``quartile`` and ``keep`` per ``doc_id``.

    ``trusted_docs`` is split into two folds by text hash, and a Kneser-Ney model is trained on each. Every document is
    scored by the model of the opposite fold, so trusted documents gain no advantage from training data leakage.

    The threshold is the Tukey fence Q3 + ``fence`` * IQR of log-perplexity, computed per language with duplicates
    counted once. A clean corpus therefore loses very few documents, and the threshold is robust as long as less than a
    quarter of a language is low quality. A mean over fewer words has higher variance, so for documents shorter than
    their language's median the margin scales with the square root of the length ratio. Consecutive repeats of a word
    have low perplexity but carry no information, so the threshold is reduced by the fraction of such words. Documents
    exactly at the threshold are kept.

    A null ``lang`` forms its own group. Null texts and texts without words have null perplexity and are rejected. If a
    training fold has no words, the documents it would score have null perplexity and are kept. Rows with a null
    ``doc_id`` get a negative surrogate key, and rows sharing an id are aggregated into one document with the minimum
    ``lang``.
    """

    def filter_fold(df: DataFrame, fold: int) -> DataFrame:
        return df.filter(F.pmod(F.xxhash64(sanitised_text(df)), F.lit(2)) == fold)

    with scratch_tables(docs.sparkSession) as store:
        fold_scores = []
        for fold in range(2):
            with scratch_tables(docs.sparkSession) as store_model:
                model = train_model(
                    filter_fold(trusted_docs.select("text"), 1 - fold), store_model
                )
                scored = compute_surprisals(filter_fold(docs, fold), model, store_model)
                fold_scores.append(
                    store(
                        scored
                        if model.n_words
                        else scored.withColumn("bits", F.lit(None).cast("double"))
                    )
                )
        languages = docs.select(document_key(docs).alias("doc_id"), "lang")
        grouped_by_doc = (
            union_all(fold_scores)
            .unionByName(languages, allowMissingColumns=True)
            .groupBy("doc_id")
        )
        entropy = F.when(F.sum("n_words") > 0, F.sum("bits") / F.sum("n_tokens")).alias(
            "entropy"
        )
        count_aggs = (F.sum(name).alias(name) for name in ("n_words", "n_stutters"))
        scores = store(
            grouped_by_doc.agg(F.min("lang").alias("lang"), *count_aggs, entropy)
        )
        scores = scores.withColumn("language", F.xxhash64("lang"))
        lang_stats = (
            scores.select("language", "entropy", "n_words")
            .dropna()
            .distinct()
            .groupBy("language")
        )
        lang_stats = store(
            lang_stats.agg(
                _entropy_quartiles("entropy").alias("entropies"),
                _entropy_quartiles("n_words").alias("lengths"),
            )
        )
        return materialise(
            _apply_quality_threshold(
                join_lookup_tables(scores, {"language": lang_stats}), fence
            )
        )


def drop_low_quality(
    docs: DataFrame, trusted_docs: DataFrame, fence: float = 1.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`score_quality` rejects, preserving all columns."""
    return anti_join_documents(
        docs, score_quality(docs, trusted_docs, fence).filter(~F.col("keep"))
    )


def _entropy_quartiles(name: str) -> Column:
    grid_quartiles = F.percentile(
        F.round(F.log2(F.col(name) + 1) * _GRID_STEPS), [0.25, 0.5, 0.75]
    )
    return F.transform(grid_quartiles, lambda step: F.pow(2, step / _GRID_STEPS) - 1)


def _apply_quality_threshold(scores: DataFrame, fence: float) -> DataFrame:
    entropy = F.col("entropy")
    quartiles = F.col("entropies")
    iqr = F.greatest(quartiles[2] - quartiles[0], _MIN_IQR * quartiles[1])
    length_factor = F.sqrt(
        F.greatest(F.try_divide(F.col("lengths")[1], "n_words"), F.lit(1))
    )
    third_quartile = (quartiles[2] + 1) * 2 ** (1 / _GRID_STEPS) - 1
    threshold = (third_quartile + fence * iqr * length_factor) * (
        1 - F.try_divide("n_stutters", "n_words")
    )
    return scores.select(
        "doc_id",
        "lang",
        "n_words",
        F.pow(2, entropy).alias("perplexity"),
        F.pow(2, threshold).alias("max_perplexity"),
        (1 + sum((entropy > quartiles[index]).cast("int") for index in range(3))).alias(
            "quartile"
        ),
        F.coalesce(entropy <= threshold, F.col("n_words") > 0).alias("keep"),
    )
