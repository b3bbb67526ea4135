"""Detect keys and passwords with regex patterns and randomness tests. No Python code runs on the executors."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.corpus import select_texts
from pricewright.llm.randomness import infer_encoding, randomness_p_value
from pricewright.llm.spans import running_max_end, let, find_regex_spans, redact
from pricewright.operators.frames import evaluate_once

# Known secret formats: a value assigned to a credential keyword, an AWS access key id, and a long hexadecimal string.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{14,}",
    "hex": "[0-9a-f]{16,}",
}
MIN_ASSIGNED_LENGTH = 12
SECRET_TYPES = (*PATTERNS, "random")

# A candidate is a maximal run of 16 or more token characters that is neither a plain word nor a plain number.
_TOKEN_CHAR = r"[\w+/-]"
_CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?={_TOKEN_CHAR}{{16}})(?!(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)(?!{_TOKEN_CHAR})){_TOKEN_CHAR}++"

# Candidate minimum p-values for flagging a string as random. Structured strings are assumed never to reach the highest.
P_VALUE_CUTOFFS = (0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2)


def scan_secrets(docs: DataFrame, max_fdr: float = 0.05) -> DataFrame:
    """Return one row per input row with its ``doc_id``, the ``base_spans`` that match ``PATTERNS``, and all ``spans``.

    ``spans`` also includes spans of kind ``random``: strings not covered by the base spans that pass the randomness
    tests at the cutoffs :func:`estimate_fdr_cutoffs` computes for this corpus. Spans are sorted by start offset, then
    in ``SECRET_TYPES`` order. Null and empty texts have no spans. Null ``doc_id`` values and duplicate rows are
    preserved. The texts are scanned twice and never shuffled.
    """
    cutoffs = estimate_fdr_cutoffs(docs, max_fdr)
    detections = evaluate_once(
        select_texts(docs), "spans", _find_secret_spans(F.col("text"), cutoffs)
    )
    return detections.select(
        "doc_id",
        F.filter("spans", lambda span: span.kind != "random").alias("base_spans"),
        "spans",
    )


def redact_secrets(
    docs: DataFrame, placeholder: str = "[SECRET]", max_fdr: float = 0.05
) -> DataFrame:
    """Replace every secret that :func:`scan_secrets` detects with ``placeholder``. Null texts stay null."""
    cutoffs = estimate_fdr_cutoffs(docs, max_fdr)
    redacted = let(
        F.make_valid_utf8(docs["text"]),
        lambda text: redact(text, _find_secret_spans(text, cutoffs), placeholder),
    )
    return docs.withColumn("text", redacted)


def estimate_fdr_cutoffs(docs: DataFrame, max_fdr: float = 0.05) -> dict[str, float]:
    """Estimate the minimum p-value at which a string is classified as random, per encoding and length bucket.

    The tests have low power on short strings, so false positives depend on length, which is bucketed in log2 steps of
    0.5. Random strings have uniform p-values, so, as in Storey's method, the count above the highest cutoff predicts
    the count above a lower one, and any excess is false discoveries. Each stratum gets the lowest cutoff that keeps
    the false discovery rate (FDR) within ``max_fdr``. Strings are deduplicated across documents before counting.
    """
    candidates = select_texts(docs).select(
        F.explode_outer(
            F.regexp_extract_all("text", F.lit(_CANDIDATE_PATTERN), 0)
        ).alias("token")
    )
    scores = (
        candidates.dropna()
        .distinct()
        .select(F.inline(F.array(_score_token(F.col("token")))))
        .dropna()
    )
    cutoff_counts = F.array(
        *(F.count_if(F.col("p_value") >= cutoff) for cutoff in P_VALUE_CUTOFFS)
    )

    def select_cutoff(counts: list[int]) -> float:
        # Add one standard error so that sampling noise in a small stratum does not cause missed secrets.
        n_random = (counts[-1] + math.sqrt(counts[-1]) + 1) / (1 - P_VALUE_CUTOFFS[-1])
        valid_cutoffs = (
            c
            for c, count in zip(P_VALUE_CUTOFFS, counts)
            if n_random * (1 - c) >= count * (1 - max_fdr)
        )
        return next(valid_cutoffs)

    return {
        stratum: select_cutoff(counts)
        for stratum, counts in scores.groupBy("stratum").agg(cutoff_counts).collect()
    }


def _score_token(token: Column) -> Column:
    def build_score_struct(encoding: Column) -> Column:
        stratum = F.concat(
            encoding,
            F.lit(":"),
            F.floor(2 * F.log2(F.length(token) + 0.5)).cast("string"),
        )
        return F.struct(
            stratum.alias("stratum"),
            randomness_p_value(token, encoding).alias("p_value"),
        )

    return let(infer_encoding(token), build_score_struct)


def _find_secret_spans(text: Column, cutoffs: Mapping[str, float]) -> Column:
    cutoff_map = F.create_map(
        *(F.lit(part) for entry in cutoffs.items() for part in entry)
    ).cast("map<string, double>")

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match["value"], PATTERNS["assign"], 2))
            >= MIN_ASSIGNED_LENGTH
        )

    def is_random(match: Column) -> Column:
        return let(
            _score_token(match["value"]),
            lambda score: score.p_value >= F.try_element_at(cutoff_map, score.stratum),
        )

    def to_sortable_spans(kind: str, matches: Column) -> Column:
        kind_index = F.lit(SECRET_TYPES.index(kind)).alias("number")
        return F.transform(
            matches,
            lambda match: F.struct(
                match.start.alias("start"), kind_index, match.end.alias("end")
            ),
        )

    def to_output_span(span: Column) -> Column:
        kind = F.lit(list(SECRET_TYPES))[span["number"]]
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    def drop_covered_random_spans(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return (span["number"] < len(PATTERNS)) | (
                    span["end"] > F.coalesce(F.get(max_ends, index - 1), F.lit(0))
                )

            return F.filter(spans, should_keep)

        return let(running_max_end(spans), filter_spans)

    spans_by_kind = {
        kind: find_regex_spans(text, pattern) for kind, pattern in PATTERNS.items()
    }
    spans_by_kind["assign"] = F.filter(spans_by_kind["assign"], is_long_enough)
    spans_by_kind["random"] = F.filter(
        find_regex_spans(text, _CANDIDATE_PATTERN), is_random
    )
    sorted_spans = F.sort_array(
        F.concat(
            *(to_sortable_spans(kind, spans) for kind, spans in spans_by_kind.items())
        )
    )
    return F.transform(let(sorted_spans, drop_covered_random_spans), to_output_span)
