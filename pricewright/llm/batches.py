"""Utilities for running NumPy and Arrow code over a DataFrame in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from pricewright.functions.columns import as_struct_type
from pricewright.llm.arrays import find_run_offsets

Batches = Iterator[pa.RecordBatch]
Columns = Sequence[Sequence]
Tool = TypeVar("Tool")

# Kernels use a few dozen bytes per character, so this limits task memory to tens of megabytes.
BLOCK_BYTES = 2**20

_BYTES_PER_ROW = 512


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield the columns of ``schema`` as arrays or lists."""
    spark_schema = as_struct_type(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if len(batch)):
            if len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each block of ``df`` produced by :func:`split_text_blocks`."""
    return map_batches(
        df, lambda batches: map(func, split_text_blocks(batches, block_bytes)), schema
    )


def broadcast_worker_singleton(
    spark: SparkSession, factory: Callable[..., Tool], *args
) -> Callable[[], Tool]:
    """Broadcast ``args`` and return a getter for a per-worker instance of ``factory(*args)``.

    Each Python worker creates the instance on first use and caches it as long as subsequent tasks also use the
    broadcast.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Tool:
        if "tool" not in broadcast_state.value:
            broadcast_state.value["tool"] = factory(*broadcast_state.value["arguments"])
        return broadcast_state.value["tool"]

    return get_instance


def split_text_blocks(batches: Batches, block_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches at row boundaries into blocks with roughly ``block_bytes`` in the ``text`` column."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
        )
        for start, stop in pairwise(find_run_offsets(cumulative_bytes // block_bytes)):
            yield batch[start:stop]


def group_sorted_batches(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each value of the integer column ``key`` with an iterator of its batches. Rows must be sorted by ``key``."""

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(find_run_offsets(keys)):
                yield int(keys[start]), batch[start:stop]

    for value, group in groupby(iter_slices(), itemgetter(0)):
        yield value, map(itemgetter(1), group)
