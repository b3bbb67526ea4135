"""Shuffle-free row numbering in scan order, for both batch and streaming DataFrames."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def consecutive_row_index(key: Column) -> Column:
    """Return each row's zero-based index within its run of consecutive rows with the same ``key`` in a task.

    ``key`` must be a 64-bit integer. Rows with a null key are skipped and get a null index. With one key per file
    split, this numbers the lines within each split.
    """

    @F.arrow_udf("bigint")
    def index_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_key, last_index = 0, -1
        for batch in batches:
            keys = np.append(last_key, batch.drop_null().to_numpy())
            positions = np.arange(len(keys)) + last_index
            run_starts = np.maximum.accumulate(
                np.where(np.diff(keys, prepend=last_key) != 0, positions, 0)
            )
            last_key = keys[-1]
            last_index = positions[-1] - run_starts[-1]
            is_null = batch.is_null().to_numpy(zero_copy_only=False)
            indices = np.zeros(len(batch), np.int64)
            indices[~is_null] = (positions - run_starts)[1:]
            yield pa.array(indices, mask=is_null)

    # The result depends on preceding rows, so mark the UDF nondeterministic to prevent filter pushdown past it.
    return index_within_runs.asNondeterministic()(key)
