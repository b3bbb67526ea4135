"""Read and write CSV files with a header row, following pandas conventions.

Spark's parser splits the fields, but it supports only one null token, infers 32-bit integers and dates, and does not
distinguish too few fields from too many. Every field is therefore read as a string and cast here. Spark also treats
any carriage return as a line ending and skips whitespace-only lines. This module ends lines at LF or CRLF instead,
and treats every line as a record except headers and empty lines.
"""

import csv
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain, count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from pricewright.functions.columns import as_struct_type, col, cols, quote_identifier
from pricewright.functions.runs import consecutive_row_index
from pricewright.functions.text_values import parse_text, missing_token_to_null
from pricewright.operators.cleaning import normalise_missing
from pricewright.operators.frames import (
    evaluate_once,
    melt,
    column_name_at,
    pad_positions,
)
from pricewright.session import bounded_stream_reader
from pricewright.storage import iter_data_files, require_path

# Record metadata columns. The underscore prefix avoids collisions with header names.
FILE = "_file"
ORDER = "_order"
LINE = "_line"
STATUS = "_status"
SPLIT = "_split"

OK = "ok"
BAD_VALUE = "bad_value"
EXTRA_FIELDS = "surplus_fields"

REJECTED_LINE_SCHEMA = "file_name string, status string, line string"

_HAS_EXTRA_FIELDS = "_surplus"
_FILE_PARTITION_PREFIX = "file_name="
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'

# Column pruning is disabled because the parser can only count a record's fields if it reads them all.
_CSV_OPTIONS = {
    "escape": '"',
    "columnNameOfCorruptRecord": LINE,
    "columnPruning": "false",
}


@dataclass(frozen=True)
class CsvRecords:
    """Batch or streaming CSV records, with one string column per header field in ``names``."""

    rows: DataFrame
    names: Sequence[str]

    def in_file_order(self) -> "CsvRecords":
        """Add ``ORDER``, a sort key by file name and line that does not require reading each file in a single task."""
        sort_key = F.struct(FILE, SPLIT, F.monotonically_increasing_id().alias("row"))
        return replace(self, rows=self.rows.withColumn(ORDER, sort_key))

    def column_types(self, infinities: bool = False) -> DataFrame:
        """Infer column types from all records that have no extra fields.

        Returns ``column_name, position, data_type, n_values, n_missing``. The type is the first of bigint, double,
        boolean and string that fits every value, or double if the column has no values.
        """
        value, cell_type = F.col("value"), F.col("kind")
        cells = melt(self.rows.where(~F.col(_HAS_EXTRA_FIELDS)), self.names, "string")
        narrowest_type = F.when(missing_token_to_null(value).isNull(), "missing")
        for data_type in (LongType(), DoubleType(), BooleanType()):
            narrowest_type = narrowest_type.when(
                parse_text(value, data_type, infinities).isNotNull(),
                data_type.simpleString(),
            )

        def has_only_types(*type_names: str) -> Column:
            return F.count_if(~cell_type.isin("missing", *type_names)) == 0

        data_type = (
            F.when(has_only_types(), "double")
            .when(has_only_types("bigint"), "bigint")
            .when(has_only_types("bigint", "double"), "double")
            .when(has_only_types("boolean"), "boolean")
            .otherwise("string")
        )

        def count_where(condition: Column) -> Column:
            return F.sum(F.when(condition, F.col("count")).otherwise(0))

        type_counts = cells.groupBy(
            "position", narrowest_type.otherwise("string").alias("kind")
        ).count()
        column_stats = (
            pad_positions(type_counts, len(self.names))
            .groupBy("position")
            .agg(
                data_type.alias("data_type"),
                count_where(cell_type != "missing").alias("n_values"),
                count_where(cell_type == "missing").alias("n_missing"),
            )
        )
        return column_stats.select(column_name_at(self.names).alias("column_name"), "*")

    def typed(self, schema: StructType, infinities: bool = False) -> DataFrame:
        """Cast every record to ``schema`` and return it with the ``FILE``, ``SPLIT``, ``LINE`` and ``STATUS`` columns.

        Missing-value tokens and absent trailing fields become null. A value that cannot be cast also becomes null and
        sets the status to ``bad_value``. A record with too many fields is all null, with status ``surplus_fields``.
        """
        values = {}
        status = F.when(F.col(_HAS_EXTRA_FIELDS), EXTRA_FIELDS)
        for field in schema:
            text = col(field.name)
            if isinstance(field.dataType, StringType):
                values[field.name] = missing_token_to_null(text)
            else:
                values[field.name] = parse_text(text, field.dataType, infinities)
                status = status.when(
                    F.col("_values")[field.name].isNull()
                    & missing_token_to_null(text).isNotNull(),
                    BAD_VALUE,
                )

        record = F.when(
            ~F.col(_HAS_EXTRA_FIELDS),
            F.struct(*[value.alias(name) for name, value in values.items()]),
        )
        metadata_columns = [
            name for name in (FILE, SPLIT, LINE, ORDER) if name in self.rows.columns
        ]
        parsed_df = evaluate_once(self.rows, "_values", record)
        return parsed_df.select(
            *metadata_columns, "_values.*", status.otherwise(OK).alias(STATUS)
        )


def select_rejected_lines(typed_df: DataFrame, *statuses: str) -> DataFrame:
    """Select the typed records with one of ``statuses`` for quarantine, in the ``REJECTED_LINE_SCHEMA`` format."""
    return (
        typed_df.where(F.col(STATUS).isin(*statuses))
        .select(FILE, STATUS, LINE)
        .toDF("file_name", "status", "line")
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the header fields of the first non-empty file found at ``path``."""
    require_path(spark, path)
    for file in iter_data_files(spark, path):
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
        if header_row := _read_non_empty_lines(spark.read, escaped_path).first():
            return next(csv.reader([header_row.value]))
    raise ValueError(f"No CSV header found in {path}")


def scan_csv(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    multiline: bool = False,
    lines: bool = False,
) -> CsvRecords:
    """Read untyped records from the file or directory ``path``. The scan fails if a header differs from ``names``.

    ``multiline`` allows line feeds in quoted fields, but makes files unsplittable. ``lines`` keeps the raw text of
    every record, not only of those with the wrong number of fields.
    """
    require_path(spark, path)
    if multiline and lines:
        raise ValueError("Original lines are only available for single-line records")
    return _scan(
        spark.read, path, list(names or read_header(spark, path)), multiline, lines
    )


def stream_csv(spark: SparkSession, path: str, names: Sequence[str]) -> CsvRecords:
    """Stream untyped records from the CSV files arriving in the directory ``path``."""
    require_path(spark, path)
    return _scan(
        bounded_stream_reader(spark), path, list(names), multiline=False, lines=False
    )


def schema_from_types(column_types: DataFrame) -> StructType:
    """Build a schema from the output of :meth:`CsvRecords.column_types`."""
    columns = sorted(column_types.collect(), key=lambda column: column.position)
    return StructType.fromDDL(
        ", ".join(
            f"{quote_identifier(column.column_name)} {column.data_type}"
            for column in columns
        )
    )


def scan_with_schema(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    multiline: bool = False,
    infinities: bool = False,
) -> tuple[CsvRecords, StructType]:
    """Return the records at ``path`` and their schema, which is inferred from all values if not provided."""
    declared_schema = as_struct_type(schema) if schema else None
    records = scan_csv(
        spark, path, declared_schema and declared_schema.names, multiline
    )
    return records, declared_schema or schema_from_types(
        records.column_types(infinities)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files with a header row into a typed DataFrame; the counterpart of :func:`write_csv`.

    Without a ``schema``, one extra pass infers the types from all values. A missing path raises ``FileNotFoundError``,
    and an invalid record fails the job; use :func:`scan_csv` to quarantine such records instead.
    """
    records, schema = scan_with_schema(spark, path, schema, multiline, infinities=True)
    error_message = F.concat_ws(
        " ", F.lit("CSV record with"), STATUS, F.lit("in"), FILE
    )
    status_check = F.assert_true(F.col(STATUS) == OK, error_message).isNull()
    return (
        records.typed(schema, infinities=True)
        .where(status_check)
        .select(*cols(schema.names))
    )


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite ``path`` with CSV files that have a header and preserve values exactly. Missing values are empty."""
    output_df = normalise_missing(df)
    data_columns = df.drop(*partition_by).columns
    if len(data_columns) == 1:
        # A null in the only column would produce an empty line, which is skipped on read. An empty string is quoted.
        output_df = output_df.withColumn(
            data_columns[0], F.coalesce(col(data_columns[0]).cast("string"), F.lit(""))
        )
    output_df.write.mode("overwrite").partitionBy(*partition_by).options(
        partitionOverwriteMode="static",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)


def file_completeness(
    spark: SparkSession, path: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Return ``file_name, n_records, n_malformed, n_incomplete, is_valid`` for every file, including empty ones.

    Malformed records have too many fields. Incomplete records have too few or contain a missing-value token. Types
    are not validated.
    """
    records = scan_csv(spark, path, names)
    has_missing_value = F.exists(
        F.array(*cols(records.names)), lambda text: missing_token_to_null(text).isNull()
    )
    record_flags = records.rows.select(
        F.col(FILE).alias("file_name"),
        F.col(_HAS_EXTRA_FIELDS).alias("malformed"),
        (~F.col(_HAS_EXTRA_FIELDS) & has_missing_value).alias("incomplete"),
    )
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select(_file_name().alias("file_name"))
    )
    file_stats = (
        record_flags.unionByName(files, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count("malformed").alias("n_records"),
            F.count_if("malformed").alias("n_malformed"),
            F.count_if("incomplete").alias("n_incomplete"),
        )
    )
    return file_stats.withColumn(
        "is_valid", F.col("n_malformed") + F.col("n_incomplete") == 0
    )


def _read_non_empty_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    text = F.col("value")
    line = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    raw_df = reader.text(path, lineSep="\n", recursiveFileLookup=True)
    return raw_df.where(~text.isin("", "\r")).select(
        line.alias("value"), *_source_metadata_columns()
    )


def _source_metadata_columns() -> list[Column]:
    return [
        _file_name().alias(FILE),
        F.struct("_metadata.file_path", "_metadata.file_block_start").alias(SPLIT),
    ]


def _scan(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    header: list[str],
    multiline: bool,
    lines: bool,
) -> CsvRecords:
    names = _deduplicate_column_names(header)
    text_schema = StructType(
        [StructField(name, StringType()) for name in [*names, LINE]]
    )
    if multiline:
        options = {
            "header": True,
            "multiLine": True,
            "recursiveFileLookup": True,
            "enforceSchema": names != header,
        }
        parsed_df = (
            reader.options(**_CSV_OPTIONS, **options)
            .schema(text_schema)
            .csv(path)
            .select(*_source_metadata_columns(), "*")
        )
    else:
        lines_df = _read_non_empty_lines(reader, path).withColumnRenamed(
            "value", "_text"
        )
        lines_df = lines_df.withColumn(
            "_place", consecutive_row_index(F.xxhash64(SPLIT))
        )
        is_header = (F.col("_place") == 0) & (F.col(SPLIT)["file_block_start"] == 0)
        fields = F.array(
            *[F.lower(F.coalesce(field, F.lit(""))) for field in cols(names)]
        )
        matches_header = F.col(LINE).isNull() & (
            fields == F.array(*[F.lower(F.lit(field)) for field in header])
        )
        header_check = F.assert_true(
            matches_header, F.concat(F.lit("Unexpected CSV header in "), FILE)
        ).isNotNull()
        fields_df = lines_df.select(
            "*", F.inline(F.array(_parse_csv_line(F.col("_text"), text_schema)))
        )
        parsed_df = fields_df.where(F.when(is_header, header_check).otherwise(True))

    # The parser fills the corrupt record column on any field count mismatch. Count delimiters to detect extra fields.
    n_delimiters = F.regexp_count(
        F.regexp_replace(LINE, _QUOTED_FIELD_PATTERN, ""), F.lit(",")
    )
    has_extra_fields = F.col(LINE).isNotNull() & (n_delimiters >= len(names))
    raw_line = F.col("_text" if lines else LINE).alias(LINE)
    return CsvRecords(
        parsed_df.select(
            FILE,
            SPLIT,
            raw_line,
            has_extra_fields.alias(_HAS_EXTRA_FIELDS),
            *cols(names),
        ),
        names,
    )


def _parse_csv_line(line: Column, text_schema: StructType) -> Column:
    return F.from_csv(
        line,
        ", ".join(f"{quote_identifier(name)} string" for name in text_schema.names),
        _CSV_OPTIONS,
    )


def _deduplicate_column_names(header: Sequence[str]) -> list[str]:
    """Rename blank and duplicate header fields the way pandas does: ``Unnamed: 2``, ``price.1``."""
    fields = [field or f"Unnamed: {position}" for position, field in enumerate(header)]
    reserved_names = {field.lower() for field in fields}
    names = {}
    for field in fields:
        suffixed_names = (
            name
            for suffix in count(1)
            if (name := f"{field}.{suffix}").lower() not in reserved_names
        )
        unique_name = next(
            candidate
            for candidate in chain([field], suffixed_names)
            if candidate.lower() not in names
        )
        names[unique_name.lower()] = unique_name
    return list(names.values())


def _file_name() -> Column:
    """Return the source file name. A large file may arrive as a ``file_name=<name>`` directory of parts with headers."""
    path = F.col("_metadata.file_path")
    base_name = F.col("_metadata.file_name")
    is_partitioned = path.contains(_FILE_PARTITION_PREFIX)
    partition_value = F.substring_index(
        F.substring_index(path, _FILE_PARTITION_PREFIX, -1), "/", 1
    )
    # Spark URL-encodes the whole path, and partition values are already encoded, so they must be decoded twice.
    return (
        F.when(
            ~path.contains("%"),
            F.when(is_partitioned, partition_value).otherwise(base_name),
        )
        .when(is_partitioned, _url_decode(_url_decode(partition_value)))
        .otherwise(_url_decode(base_name))
    )


def _url_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
