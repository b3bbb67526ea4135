"""Feature/target splits, train/validation splits and cross-validation folds.

Rows are ordered by a hash of their key rather than by a random number generator, so split assignment is deterministic
regardless of partitioning or task retries.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.columns import cols
from pricewright.functions.missing import null_if_missing
from pricewright.storage import materialise

TRAIN = "train"
VALIDATION = "validation"

_RANK_DIGITS = 32

# The n-th hash search counts rows by their next three hex digits until few enough remain to collect to the driver.
_PREFIX_DIGITS = 3
_SORTABLE_ROWS = 100_000


def resolve_features_and_target(
    columns: Sequence[str], keys: Sequence[str] = (), target: str | None = None
) -> tuple[list[str], str]:
    """Return the feature columns (all except ``keys`` and the target) and the target (by default the last column)."""
    target = target or columns[-1]
    return [name for name in columns if name != target and name not in keys], target


def split_target(
    df: DataFrame, keys: Sequence[str] = (), target: str | None = None
) -> DataFrame:
    """Return ``keys``, a ``features`` array of doubles and a double ``label``.

    Missing values become null and keep their position in the array.
    """
    features, target = resolve_features_and_target(df.columns, keys, target)
    *feature_values, label = [
        null_if_missing(df.schema[name]).cast("double") for name in [*features, target]
    ]
    return df.select(
        *cols(keys), F.array(*feature_values).alias("features"), label.alias("label")
    )


def shuffle_hash(keys: Sequence[str], seed: int = 42) -> Column:
    """Return a row's sort key for the seeded shuffle: the hex MD5 of the seed and its keys, joined by colons."""
    return F.md5(
        F.concat_ws(":", F.lit(str(seed)), *[key.cast("string") for key in cols(keys)])
    )


def fold_number(keys: Sequence[str], n_folds: int, seed: int = 42) -> Column:
    """Return a row's cross-validation fold, from 0 to ``n_folds - 1``."""
    return (
        F.conv(F.substring(shuffle_hash(keys, seed), 1, 8), 16, 10).cast("bigint")
        % n_folds
    ).cast("int")


def train_val_split(
    df: DataFrame,
    keys: Sequence[str],
    test_size: float = 0.2,
    seed: int = 42,
    name: str = "split",
    is_stored: bool = False,
) -> DataFrame:
    """Add column ``name``: ``validation`` for the first ``ceil(test_size * n)`` rows in hash order, else ``train``.

    Split sizes are exact if ``keys`` are unique; rows with the same key always get the same split. To avoid a global
    sort, each row's hash is compared with a cutoff, the largest hash in the validation set. ``df`` is materialised once
    to a scratch table along with each hash prefix, so later scans rarely recompute the hash. If ``is_stored`` is true,
    ``df`` is scanned directly instead. Raises ``ValueError`` if the training set would be empty.
    """
    if not 0 < test_size < 1:
        raise ValueError(
            f"test_size must lie strictly between 0 and 1, not {test_size}"
        )
    row_hash = shuffle_hash(keys, seed)
    prefixed_df = df.withColumn("_prefix", row_hash.substr(1, _PREFIX_DIGITS))
    prefixed_df = prefixed_df if is_stored else materialise(prefixed_df)
    prefix_counts = dict(prefixed_df.groupBy("_prefix").count().collect())
    n_rows = sum(prefix_counts.values())
    n_validation = math.ceil(Fraction(str(test_size)) * n_rows)
    if n_validation >= n_rows:
        raise ValueError(
            f"No training row remains after setting aside {test_size:.0%} of {n_rows} rows"
        )

    prefix, rank_in_prefix = _locate_hash_prefix(prefix_counts, n_validation)
    has_cutoff_prefix = F.col("_prefix") == prefix
    cutoff_hash = _find_nth_hash(
        prefixed_df.filter(has_cutoff_prefix).select(row_hash.alias("rank")),
        prefix,
        prefix_counts[prefix],
        rank_in_prefix,
    )
    is_validation = (F.col("_prefix") < prefix) | (
        has_cutoff_prefix & (row_hash <= cutoff_hash)
    )
    return prefixed_df.withColumn(
        name, F.when(is_validation, VALIDATION).otherwise(TRAIN)
    ).drop("_prefix")


def split_sides(
    df: DataFrame, keys: Sequence[str], test_size: float = 0.2, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets from :func:`train_val_split` as separate DataFrames."""
    split_df = train_val_split(df, keys, test_size, seed, name="_side")
    train_df, validation_df = (
        split_df.filter(F.col("_side") == split).drop("_side")
        for split in (TRAIN, VALIDATION)
    )
    return train_df, validation_df


def _locate_hash_prefix(prefix_counts: dict[str, int], n: int) -> tuple[str, int]:
    """Return the prefix of the ``n``-th smallest hash (1-based) and its rank among the hashes with that prefix."""
    for prefix in sorted(prefix_counts):
        if n <= prefix_counts[prefix]:
            return prefix, n
        n -= prefix_counts[prefix]
    raise IndexError("There are fewer ranks than that")


def _find_nth_hash(hashes: DataFrame, prefix: str, count: int, n: int) -> str:
    """Return the ``n``-th smallest of the ``count`` hashes starting with ``prefix``. Each pass extends the prefix."""
    while len(prefix) < _RANK_DIGITS:
        prefix_length = (
            _RANK_DIGITS if count <= _SORTABLE_ROWS else len(prefix) + _PREFIX_DIGITS
        )
        candidates = hashes.filter(F.col("rank").startswith(prefix))
        prefix_counts = dict(
            candidates.groupBy(F.substring("rank", 1, prefix_length)).count().collect()
        )
        prefix, n = _locate_hash_prefix(prefix_counts, n)
        count = prefix_counts[prefix]
    return prefix
