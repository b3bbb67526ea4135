"""Jobs that ingest raw CSV files into validated datasets for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.functions.columns import as_struct_type, cols
from pricewright.functions.runs import consecutive_row_index
from pricewright.operators.cleaning import count_missing_cells
from pricewright.operators.lookup import join_lookup_tables
from pricewright.session import run_concurrently
from pricewright.sources.csv_files import (
    BAD_VALUE,
    FILE,
    LINE,
    OK,
    SPLIT,
    STATUS,
    EXTRA_FIELDS,
    select_rejected_lines,
    scan_csv,
    scan_with_schema,
    write_csv,
)
from pricewright.storage import (
    checkpoint,
    materialise,
    require_disjoint_paths,
    write_table,
)

# The CSV scan uses the value after "file_name=" in a partition directory's name as the name of the file inside it.
_OUTPUT_FILE = "processed_file_name"


def preprocess_csv(
    spark: SparkSession,
    source: str,
    output: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Drop incomplete records from raw CSV files and reindex the rest.

    Returns the complete records with a ``row_index`` that follows file name and line order. They overwrite
    ``<output>/records`` as CSV with headers, in one directory per input split, named so as to sort in the same order.
    Records with extra fields overwrite ``<output>/quarantine``. A value that cannot be parsed as its type is treated as
    missing. Types are inferred if no ``schema`` is given. ``multiline`` allows line breaks inside quoted fields.

    Each split is already ordered, so no records are shuffled: a record's index is its position among the complete
    records of its split, offset by the number of complete records in earlier splits.
    """
    require_disjoint_paths(spark, source, output)
    scan, schema = scan_with_schema(spark, source, schema, multiline)
    typed_df = scan.typed(schema).withColumn("_split_id", F.xxhash64(SPLIT))
    is_complete = count_missing_cells(typed_df, schema.names) == 0
    # Checkpointing keeps each split in a single task, and therefore in a single output file.
    typed_df = checkpoint(
        typed_df.withColumn(
            "_place", consecutive_row_index(F.when(is_complete, F.col("_split_id")))
        )
    )

    def write_complete_records() -> DataFrame:
        complete_df = typed_df.filter(F.col("_place").isNotNull())
        split_sizes_df = complete_df.groupBy(FILE, SPLIT, "_split_id").agg(
            F.count("*").alias("_size")
        )
        split_offset = F.sum("_size").over(Window.orderBy(FILE, SPLIT)) - F.col("_size")
        offsets_df = checkpoint(
            split_sizes_df.select("_split_id", split_offset.alias("_first"))
        )
        indexed_df = join_lookup_tables(complete_df, {"_split_id": offsets_df})
        if offsets_df.isEmpty():
            write_csv(indexed_df.select(*cols(schema.names)), f"{output}/records")
        else:
            file_name = F.format_string("rows-from-%019d", "_first").alias(_OUTPUT_FILE)
            sorted_df = indexed_df.withColumn(
                _OUTPUT_FILE, file_name
            ).sortWithinPartitions(_OUTPUT_FILE, "_place")
            write_csv(
                sorted_df.select(_OUTPUT_FILE, *cols(schema.names)),
                f"{output}/records",
                _OUTPUT_FILE,
            )
        return indexed_df.select(
            (F.col("_first") + F.col("_place")).alias("row_index"), *cols(schema.names)
        )

    rejected_df = select_rejected_lines(typed_df, EXTRA_FIELDS)
    valid_df, _ = run_concurrently(
        spark,
        [
            write_complete_records,
            lambda: write_table(rejected_df, f"{output}/quarantine"),
        ],
    )
    return valid_df


def load_typed_csv(
    spark: SparkSession, source: str, output: str, schema: StructType | str
) -> DataFrame:
    """Load raw CSV files into a typed table using an explicit schema.

    Records that match the schema, including those with missing values, overwrite the Parquet table
    ``<output>/records``. Rejected records overwrite ``<output>/quarantine`` with their status and raw line. Returns all
    records with ``file_name`` and ``status`` columns.
    """
    require_disjoint_paths(spark, source, output)
    schema = as_struct_type(schema)
    typed_df = materialise(
        scan_csv(spark, source, schema.names, lines=True)
        .typed(schema)
        .withColumn(LINE, F.when(F.col(STATUS) != OK, F.col(LINE)))
    )
    file_name = F.col(FILE).alias("file_name")
    status = F.col(STATUS).alias("status")
    valid_df = typed_df.filter(F.col(STATUS) == OK).select(
        file_name, *cols(schema.names)
    )
    rejected_df = select_rejected_lines(typed_df, BAD_VALUE, EXTRA_FIELDS)
    run_concurrently(
        spark,
        [
            lambda: write_table(valid_df, f"{output}/records"),
            lambda: write_table(rejected_df, f"{output}/quarantine"),
        ],
    )
    return typed_df.select(file_name, status, *cols(schema.names))
