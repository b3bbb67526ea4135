"""Write and read a corpus as a single stream of bit-packed token ids, split into shard files.

The output directory contains the shards, whose names sort in stream order, and a Parquet ``manifest`` table. Tasks
write shards through PyArrow, so the directory must be on a file system it supports, such as a mount, HDFS or S3.
"""

import json
import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pricewright.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffers,
    find_run_offsets,
    to_byte_buffers,
)
from pricewright.llm.batches import (
    Batches,
    Columns,
    map_batches,
    broadcast_worker_singleton,
    split_text_blocks,
)
from pricewright.llm.chunks import (
    CHUNKED_BLOCK_BYTES,
    ChunkCache,
    byte_level_ends,
    concat_lists,
)
from pricewright.llm.corpus import select_keyed_texts
from pricewright.llm.shard_format import ShardReader, ShardWriter, required_bit_width
from pricewright.session import get_shuffle_partitions
from pricewright.storage import exists, scratch_tables, qualified_uri, write_table

_SHARD_FIELDS = "file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint, start bigint"

_CHUNKS_PER_RUN = 64
_IDS_PER_READ = 2**20


def write_token_shards(
    docs: DataFrame,
    tokenizer_path: str | Path,
    output_dir: str,
    end_id: int = 0,
    shard_tokens: int = 2**28,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the ids in ``doc_id`` order to a new ``output_dir``.

    Ids use the minimum bit width for the vocabulary, and a shard is closed once it reaches ``shard_tokens``. Returns
    the manifest, with each shard's ``file``, first and last ``doc_id``, sizes and ``start`` offset in the stream.

    Null and empty texts produce only the end id. Rows with a null ``doc_id`` come first, under their negative key.
    Duplicate rows are all written, and different texts with the same id are ordered by hash. Shards are renamed into
    place only when complete and the manifest is written last, so a lost executor never exposes partial output.
    """
    spark = docs.sparkSession
    if exists(spark, output_dir):
        raise FileExistsError(f"Token shards need a new folder: {output_dir}")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = required_bit_width(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    get_tokenizer = broadcast_worker_singleton(
        spark,
        _build_tokenizer,
        definition,
        _is_plain_byte_level(json.loads(definition)),
    )
    uri = _to_arrow_uri(spark, output_dir)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        file_system, root = FileSystem.from_uri(uri)
        tokenize = get_tokenizer()
        blocks = split_text_blocks(batches, min(CHUNKED_BLOCK_BYTES, shard_tokens))
        for shard_index, first_block in enumerate(blocks):
            file_name = f"tokens-{partition_id:07d}-{shard_index:07d}.bin"
            temp_path = f"{root}/.{uuid.uuid4().hex}.part"
            file_system.create_dir(root)
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                writer = ShardWriter(stream, bit_width)
                for block in chain([first_block], blocks):
                    ids = tokenize(block["text"])
                    lengths = ids.value_lengths().to_numpy()
                    terminated_ids = np.insert(
                        ids.flatten().to_numpy(), np.cumsum(lengths), end_id
                    )
                    writer.add(block["doc_id"].to_numpy(), lengths + 1, terminated_ids)
                    if writer.n_ids >= shard_tokens:
                        break
                writer.finish()
            file_system.move(temp_path, f"{root}/{file_name}")
            row = (
                file_name,
                writer.doc_ids[0],
                writer.doc_ids[-1],
                len(writer.doc_ids),
                writer.n_ids,
                tokens_written,
                partition_id,
            )
            yield [[value] for value in row]
            tokens_written += writer.n_ids

    sort_keys = ["doc_id", F.xxhash64("text")]
    # Salt with the source partition id so that heavily duplicated rows are spread across tasks.
    salted_df = select_keyed_texts(docs).withColumn("source", F.spark_partition_id())
    sorted_df = salted_df.repartitionByRange(
        get_shuffle_partitions(spark), *sort_keys, "source"
    ).sortWithinPartitions(*sort_keys)
    with scratch_tables(spark) as store:
        shards_df = store(
            map_batches(sorted_df, write_partition, f"{_SHARD_FIELDS}, partition int")
        )
        partition_sizes = dict(shards_df.groupBy("partition").sum("n_tokens").collect())
        partition_offsets = lengths_to_offsets(
            [
                partition_sizes.get(partition_id, 0)
                for partition_id in range(max(partition_sizes, default=0))
            ]
        )
        manifest_df = shards_df.withColumn(
            "start", F.lit(partition_offsets)[F.col("partition")] + F.col("start")
        ).drop("partition")
        return write_table(manifest_df, f"{output_dir}/manifest")


def read_token_shards(
    spark: SparkSession, input_dir: str, raw: bool = False
) -> DataFrame:
    """Read one row per stored document, with its ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is an array, or a binary value of little-endian unsigned 32-bit integers if ``raw`` is set.
    """
    uri = _to_arrow_uri(spark, input_dir)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        file_system, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as file:
                reader = ShardReader(file)
                split_points = find_run_offsets(reader.doc_bounds[:-1] // _IDS_PER_READ)
                for start, stop in zip(split_points, split_points[1:]):
                    offsets = reader.doc_bounds[start : stop + 1]
                    ids, relative_offsets = (
                        reader.ids(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                    )
                    if raw:
                        ids_column = from_byte_buffers(
                            ids.view(np.uint8), 4 * relative_offsets, pa.binary()
                        )
                    else:
                        ids_column = pa.ListArray.from_arrays(
                            pa.array(relative_offsets, pa.int32()),
                            pa.array(ids, pa.int32()),
                        )
                    yield [
                        reader.doc_ids[start:stop],
                        entry["start"] + offsets[:-1],
                        np.diff(offsets),
                        ids_column,
                    ]

    manifest_df = spark.read.schema(_SHARD_FIELDS).parquet(f"{input_dir}/manifest")
    files_df = manifest_df.select("file", "start").repartitionByRange(
        get_shuffle_partitions(spark), "file"
    )
    ids_type = "binary" if raw else "array<int>"
    return map_batches(
        files_df,
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}",
    )


def _to_arrow_uri(spark: SparkSession, path: str) -> str:
    return re.sub("^s3[an]:", "s3:", qualified_uri(spark, path))


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer's tokens reproduce the input bytes exactly and never cross a chunk boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or definition["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and not any(token["lstrip"] or token["rstrip"] for token in added_tokens)
        and not any(
            re.search("[^!-~]|[,.]", token["content"]) for token in added_tokens
        )
    )


def _build_tokenizer(
    definition: str, by_chunks: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def tokenize(texts: pa.Array) -> pa.ListArray:
        encodings = (
            tokenizer.encode_batch_fast([text], add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (encoding.ids for (encoding,) in encodings),
            pa.list_(pa.int32()),
            size=len(texts),
        )

    def tokenize_chunks(chunks: pa.Array) -> pa.ListArray:
        """Tokenize concatenated runs of chunks to amortize per-text overhead, then split the ids by byte offset."""
        data, byte_offsets = to_byte_buffers(chunks)
        is_run_start = ~byte_level_ends(data)[byte_offsets] | (
            np.arange(len(byte_offsets)) % _CHUNKS_PER_RUN == 0
        )
        ids = tokenize(
            from_byte_buffers(data, byte_offsets[is_run_start], pa.string())
        ).flatten()
        encoded_ids = ids.dictionary_encode()
        token_lengths = np.array(
            [
                len(tokenizer.id_to_token(token_id))
                for token_id in encoded_ids.dictionary.to_pylist()
            ],
            np.int32,
        )
        token_offsets = lengths_to_offsets(
            token_lengths[encoded_ids.indices.to_numpy()]
        ).searchsorted(byte_offsets)
        return pa.ListArray.from_arrays(pa.array(token_offsets, pa.int32()), ids)

    cache = ChunkCache(tokenize_chunks, byte_level_ends)
    return (lambda texts: concat_lists(*cache.apply(texts))) if by_chunks else tokenize
