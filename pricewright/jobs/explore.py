"""Exploratory profiling of a CSV dataset with an unknown schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from pricewright.functions.columns import col, cols, text_columns
from pricewright.functions.text_values import parse_text
from pricewright.operators.correlation import correlation_matrix
from pricewright.operators.distributions import histogram, kernel_density
from pricewright.operators.frames import collect_to_local_table, create_local_table
from pricewright.operators.ordering import head
from pricewright.operators.summaries import describe_categorical, describe_numeric
from pricewright.session import run_concurrently
from pricewright.sources.csv_files import (
    ORDER,
    STATUS,
    EXTRA_FIELDS,
    scan_csv,
    schema_from_types,
)
from pricewright.storage import exists, materialise, require_disjoint_paths, write_table

_NUMERIC_SECTIONS = ("correlations", "histogram", "density")

_OVERVIEW_SCHEMA = """
    column_name string, n bigint, n_missing bigint, mean double, std double, min double, q25 double, median double,
    q75 double, max double, corr_price double"""


def explore_dataset(
    spark: SparkSession,
    source: str,
    output: str,
    price_col: str = "unit_price",
    multiline: bool = False,
) -> DataFrame:
    """Profile raw CSV files in one run. ``multiline`` allows line breaks inside quoted fields.

    Writes the report as Parquet tables under ``output``: ``column_types``, ``preview``, ``summary``, ``missing``,
    ``correlations``, and the ``histogram`` and ``density`` of ``price_col``. Numeric sections are skipped if there is
    no numeric data, or truncated if a previous run wrote them. Non-numeric values in ``price_col`` are ignored, so the
    remaining prices are still profiled.

    Returns an overview with one row per numeric column: summary statistics, missing count and correlation with price.
    """
    require_disjoint_paths(spark, source, output)
    scan = scan_csv(spark, source, multiline=multiline)
    types_df = collect_to_local_table(scan.column_types())
    schema = schema_from_types(types_df)
    # Parse the CSV once more and materialise it in a columnar format, so each section reads only the columns it needs.
    typed_df = scan.in_file_order().typed(schema).filter(F.col(STATUS) != EXTRA_FIELDS)
    df = materialise(typed_df.select(ORDER, *cols(schema.names)))

    def write_section(
        name: str, build_section: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        section_df = collect_to_local_table(build_section())
        write_table(section_df.coalesce(1), f"{output}/{name}")
        return name, section_df

    builders = _report_section_builders(df, types_df, price_col)
    for path in (
        f"{output}/{name}" for name in _NUMERIC_SECTIONS if name not in builders
    ):
        if exists(spark, path):
            write_table(
                create_local_table(spark, [], spark.read.parquet(path).schema), path
            )
    return _build_overview(
        dict(
            run_concurrently(
                spark, [partial(write_section, *item) for item in builders.items()]
            )
        ),
        price_col,
    )


def _report_section_builders(
    df: DataFrame, types_df: DataFrame, price_col: str
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder function for each report section. Section sizes do not grow with the input row count."""
    builders = {
        "summary": partial(describe_categorical, df, df.drop(ORDER).columns),
        "preview": lambda: head(df, [ORDER], name="_position").drop(ORDER),
        "column_types": lambda: types_df,
        "missing": lambda: types_df.filter(F.col("n_missing") > 0).select(
            "column_name", "n_missing"
        ),
    }
    has_numeric_values = F.col("data_type").isin("bigint", "double") & (
        F.col("n_values") > 0
    )
    numeric_cols = [
        row.column_name for row in types_df.filter(has_numeric_values).collect()
    ]
    if not numeric_cols:
        return builders

    numeric_df = df.select(*cols(numeric_cols))
    if price_col in text_columns(df):
        numeric_df = df.select(
            *cols(numeric_cols),
            parse_text(col(price_col), DoubleType()).alias(price_col),
        )
    builders |= {
        "summary": partial(describe_numeric, df, numeric_cols),
        "correlations": partial(correlation_matrix, numeric_df),
    }
    if price_col in numeric_df.columns:
        builders |= {
            "histogram": partial(histogram, numeric_df, price_col),
            "density": partial(kernel_density, numeric_df, price_col),
        }
    return builders


def _build_overview(sections: dict[str, DataFrame], price_col: str) -> DataFrame:
    empty_df = create_local_table(
        sections["summary"].sparkSession, [], _OVERVIEW_SCHEMA
    )
    if "correlations" not in sections:
        return empty_df
    price_corr_df = (
        sections["correlations"]
        .filter(F.col("column_b") == price_col)
        .select("column_a", "r")
    )
    return (
        sections["summary"]
        .join(sections["column_types"], "column_name")
        .join(price_corr_df.toDF("column_name", "corr_price"), "column_name", "left")
        .select(*empty_df.columns)
    )
