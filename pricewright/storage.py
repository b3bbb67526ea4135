"""Path, small-file and scratch storage utilities for any Hadoop-compatible file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.session import session_settings


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves to the same location on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``FileNotFoundError`` unless ``path`` exists or is a glob pattern with at least one match."""
    if not exists(spark, path) and not glob(spark, path):
        raise FileNotFoundError(f"Input path not found: {path}")


def iter_data_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over the files that Spark would read at ``path``, listing directories lazily."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)

    def walk(statuses) -> Iterator[str]:
        for status in statuses:
            if status.isFile():
                yield status.getPath().toString()
            else:
                children = fs.listStatus(status.getPath())
                yield from walk(
                    child
                    for child in children
                    if not child.getPath().getName().startswith(("_", "."))
                )

    return walk(fs.globStatus(hadoop_path) or [])


def require_disjoint_paths(spark: SparkSession, source: str, output: str) -> None:
    """Raise ``ValueError`` if either path contains the other, since overwriting the output would corrupt the input."""
    source_prefix, output_prefix = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            _resolve_hadoop_path(spark, source),
            _resolve_hadoop_path(spark, output),
        )
    )
    if source_prefix.startswith(output_prefix) or output_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"The output {output} overlaps the input {source}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, length and modification time of every file at ``path``, without opening the files."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    n_files, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    require_path(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as settings or a commit marker."""
    write_bytes(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a document written by :func:`write_json`."""
    return json.loads(read_bytes(spark, path))


def get_shared_temp_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate results, which is shared by all executors and survives executor loss.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="pricewright-")
        _create_temp_dir(spark, folder)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new temporary directory that is deleted when the application exits."""
    folder = f"{get_shared_temp_dir(spark).rstrip('/')}/pricewright-{uuid.uuid4().hex}"
    _create_temp_dir(spark, folder)
    return f"{folder}/{name}"


def _create_temp_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory that is deleted on application exit. Only for paths newly generated by this module."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitions and their row order."""
    get_shared_temp_dir(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return a DataFrame that reads it back."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rewrite_table(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`write_table`, but safe when ``df`` itself reads from ``path``."""
    return write_table(checkpoint(df) if exists(df.sparkSession, path) else df, path)


def materialise(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialise ``df`` as a scratch table. Unlike a checkpoint, this allows column and partition pruning."""
    return write_table(df, create_scratch_path(df.sparkSession, "table"), *partition_by)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like :func:`materialise`, for job steps that need to limit disk usage.

    Its tables are written to a dedicated directory that is deleted when the context exits. Inside the context, shuffle
    files are cleaned up as soon as each action completes.
    """
    folder = create_scratch_path(spark, "steps")
    try:
        with session_settings(
            spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
        ):
            yield lambda df, *partition_by: write_table(
                df, f"{folder}/{uuid.uuid4().hex}", *partition_by
            )
    finally:
        fs, hadoop_path = _resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
