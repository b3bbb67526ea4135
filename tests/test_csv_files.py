"""Tests for CSV reading and writing. All files are synthetic, and several are deliberately malformed."""

import csv
import io
import random
from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from pricewright.functions.runs import consecutive_row_index
from pricewright.functions.text_values import MISSING_TOKENS
from pricewright.jobs import ingest
from pricewright.jobs.explore import explore_dataset
from pricewright.jobs.ingest import load_typed_csv, preprocess_csv
from pricewright.session import session_settings
from pricewright.sources.csv_files import (
    file_completeness,
    read_csv,
    scan_csv,
    write_csv,
)
from tests.support import (
    INF,
    NAN,
    assert_rows,
    assert_same_rows,
    collect_column,
    make_df,
    physical_plan,
    write_files,
)

SCHEMA = "id bigint, name string, price double"
DIRTY_CSV = """id,name,price
1,"a ""big"" box",2.5
2,bag,NA

3,"tin, small","1.5"
4,short
5,long,1.0,
6,"a,b,c,d"
7.5,odd,1e2
#N/A,first,3
id,name,price
8, pad\\ ,4
"""


def generate_random_strings(alphabet: str, count: int) -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)]


def test_types_are_inferred_from_all_values(spark, tmp_path):
    header = "n,x,flag,day,none,big,mixed,word\n"
    files = {
        "a.csv": header
        + "1,1,true,2024-01-01,,1,1,1\n+06,2,FALSE,2024-01-02,NA,2,2,2\n",
        "b.csv": header
        + '"3",.5e1,null,,,9223372036854775808,true,1d\nx,x,x,x,x,x,x,x,x\n4\n',
    }
    types_df = scan_csv(spark, write_files(tmp_path, files)).column_types()
    assert (
        collect_column(types_df, "data_type", "position")
        == "bigint double boolean string double double string string".split()
    )
    assert collect_column(types_df, "n_missing", "position") == [0, 1, 2, 2, 4, 1, 1, 1]


def test_missing_tokens_match_exactly(spark, tmp_path):
    fields = [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS), "na", " NA"]
    path = write_files(
        tmp_path,
        {
            "a.csv": "id,text\n"
            + "".join(f"{n},{field}\n" for n, field in enumerate(fields))
        },
    )
    assert collect_column(read_csv(spark, path), "text", "id") == [None] * 38 + [
        "na",
        " NA",
    ]


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_csv(spark, f"{tmp_path}/nowhere")


def test_read_csv_raises_on_malformed_records(spark, tmp_path):
    with pytest.raises(PySparkException, match="surplus_fields in a.csv"):
        read_csv(spark, write_files(tmp_path, {"a.csv": "x,y\n1,2,3\n"})).collect()


@pytest.mark.parametrize("lines", [False, True])
def test_scan_csv_raises_on_header_mismatch(spark, tmp_path, lines):
    path = write_files(tmp_path, {"a.csv": "x,y\n1,2\n", "b.csv": "y,x\n2,1\n"})
    with pytest.raises(Exception, match="b.csv"):
        scan_csv(spark, path, ["x", "y"], lines=lines).rows.collect()


def test_read_csv_handles_bom_crlf_and_unusual_headers(spark, tmp_path):
    df = read_csv(
        spark,
        write_files(
            tmp_path, {"a.csv": '\ufeffunit.price,"a, b",,x,x\r\n1.5,`,2,3,4\r\n'}
        ),
    )
    assert df.columns == ["unit.price", "a, b", "Unnamed: 2", "x", "x.1"]
    assert_rows(df, [(1.5, "`", 2, 3, 4)])


@pytest.mark.parametrize("split_bytes", ["7", "1m"])
def test_carriage_returns_and_whitespace_only_lines_are_preserved(
    spark, tmp_path, split_bytes
):
    text = '\nid,name,price\n1,"a\rb",2\n2,c\rd,3\r\n  \n\t\n\n\r\nid,name,price\n3,"e\r",4'
    path = write_files(tmp_path, {"a.csv": text, "b.csv": "id,name,price\n1,x,1\n \n"})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = scan_csv(spark, f"{path}/a.csv").rows
        assert (df.select("_split").distinct().count() > 3) == (split_bytes == "7")
        complete_rows = [
            ("1", "a\rb", "2"),
            ("2", "c\rd", "3"),
            ("id", "name", "price"),
            ("3", "e\r", "4"),
        ]
        assert_rows(
            df.select("id", "name", "price"),
            [*complete_rows, ("  ", None, None), ("\t", None, None)],
        )
        assert_rows(
            file_completeness(spark, path),
            [("a.csv", 6, 0, 2, False), ("b.csv", 2, 0, 1, False)],
        )


def test_consecutive_row_index_spans_batches_and_skips_null_keys(spark):
    keys = [0, 0, None, 0, 5, None, None, None, 5, 5, 0, 7]
    df = make_df(spark, "n int, key bigint", enumerate(keys)).coalesce(1)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        indices = collect_column(
            df.withColumn("place", consecutive_row_index(df.key)), "place", "n"
        )
    assert indices == [0, 1, None, 2, 0, None, None, None, 1, 2, 0, 0]


def test_duplicate_column_names_are_renamed_without_collisions(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": "x,x,x.1,x\n1,2,3,4\n"})
    assert (
        read_csv(spark, path).first().asDict()
        == pd.read_csv(f"{path}/a.csv").iloc[0].to_dict()
    )


@pytest.mark.parametrize("lines", [False, True])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_scan_csv_parses_python_csv_writer_output(spark, tmp_path, quoting, lines):
    strings = generate_random_strings("a\", \\\t#é𝐍'", 4000)
    rows = list(zip(strings[::2], range(2000), strings[1::2]))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n", quoting=quoting).writerows(rows)
    scan = scan_csv(
        spark,
        write_files(tmp_path, {"a.csv": "a,n,b\n" + buffer.getvalue()}),
        lines=lines,
    )
    expected_df = make_df(spark, "a string, n bigint, b string", rows)
    assert_same_rows(scan.typed(expected_df.schema).select("a", "n", "b"), expected_df)


def test_round_trip_preserves_all_values(spark, tmp_path):
    rng = random.Random(3)
    strings = [*generate_random_strings('a",\n\r \\\t#é𝐍', 3000), "x" * 2_000_000]
    numbers = [
        INF,
        -INF,
        5e-324,
        1.7976931348623157e308,
        *(rng.random() * 10 ** rng.randint(-20, 20) for _ in strings),
    ]
    day = date(2025, 1, 2)
    timestamp = datetime(2025, 3, 9, 2, 30, 1, 123456)
    rows = [
        (text, -(2**63) + n, numbers[n], n % 2 == 0, day, timestamp, text)
        for n, text in enumerate(strings)
    ]
    df = make_df(
        spark,
        "a string, n bigint, x double, b boolean, d date, t timestamp_ntz, z string",
        rows,
    )
    write_csv(df, str(tmp_path))
    assert_rows(
        read_csv(spark, str(tmp_path), df.schema, multiline=True), rows, tolerance=0
    )


def test_write_csv_writes_missing_values_as_empty_fields_and_overwrites(
    spark, tmp_path
):
    write_csv(make_df(spark, SCHEMA, [(9, "old", 9.0)]), str(tmp_path))
    write_csv(
        make_df(spark, SCHEMA, [(1, None, NAN), (2, 'a "b"', 1.5)]).coalesce(1),
        str(tmp_path),
    )
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == [
        'id,name,price\n1,,\n2,"a ""b""",1.5\n'
    ]


def test_single_column_round_trip_preserves_null_rows(spark, tmp_path):
    write_csv(make_df(spark, "x double", [(1.0,), (None,), (NAN,)]), str(tmp_path))
    assert_rows(read_csv(spark, str(tmp_path)), [(1.0,), (None,), (None,)])


def test_file_completeness(spark, tmp_path):
    files = {
        "dirty 1+1%é.csv": DIRTY_CSV,
        "empty.csv": "id,name,price\n",
        "fine.csv": "id,name,price\nx,y,z\n",
    }
    expected = [
        ("dirty 1+1%é.csv", 10, 1, 4, False),
        ("empty.csv", 0, 0, 0, True),
        ("fine.csv", 1, 0, 0, True),
    ]
    assert_rows(file_completeness(spark, write_files(tmp_path, files)), expected)


def test_preprocessing_cleans_quarantines_and_is_idempotent(spark, tmp_path):
    clean_df = preprocess_csv(
        spark,
        write_files(tmp_path / "raw", {"a.csv": DIRTY_CSV}),
        f"{tmp_path}/once",
        SCHEMA,
    )
    assert_rows(
        clean_df,
        [(0, 1, 'a "big" box', 2.5), (1, 3, "tin, small", 1.5), (2, 8, " pad\\ ", 4.0)],
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/once/quarantine"),
        [("a.csv", "surplus_fields", "5,long,1.0,")],
    )
    assert_same_rows(
        preprocess_csv(spark, f"{tmp_path}/once/records", f"{tmp_path}/twice"), clean_df
    )


def test_multiline_preprocessing_preserves_quoted_newlines(spark, tmp_path):
    source = write_files(
        tmp_path / "raw",
        {"a.csv": 'id,name,price\n2,"a,\nb",1\n3,"c\nd",\n4,"e\n",1,1\n1,f,2\n'},
    )
    clean_df = preprocess_csv(spark, source, f"{tmp_path}/out", multiline=True)
    assert_rows(clean_df, [(0, 2, "a,\nb", 1), (1, 1, "f", 2)])
    assert spark.read.parquet(f"{tmp_path}/out/quarantine").count() == 1


def test_preprocessing_preserves_row_order_across_file_splits(
    spark, tmp_path, spread_out
):
    id_ranges = {
        "B.csv": range(5),
        "a b.csv": range(5, 900),
        "a.csv": range(900, 1000),
        "é.csv": range(1000, 1300),
    }
    files = {
        name: "id,name\n" + "".join(f"{n},x\n" for n in ids)
        for name, ids in id_ranges.items()
    }
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        first_df = preprocess_csv(
            spark, write_files(tmp_path / "raw", files), f"{tmp_path}/once"
        )
        second_df = preprocess_csv(
            spark, f"{tmp_path}/once/records", f"{tmp_path}/twice"
        )
    assert (
        collect_column(first_df, "id", "row_index")
        == collect_column(second_df, "id", "row_index")
        == list(range(1300))
    )


def test_preprocessing_indexes_and_writes_records_without_shuffle(
    spark, tmp_path, spread_out, monkeypatch
):
    plans = []

    def capture_plan(action):
        return lambda df, *args: plans.append(
            (df.columns, physical_plan(df))
        ) or action(df, *args)

    for name in ("checkpoint", "write_csv"):
        monkeypatch.setattr(ingest, name, capture_plan(getattr(ingest, name)))
    clean_df = preprocess_csv(
        spark,
        write_files(tmp_path / "raw", {"a.csv": DIRTY_CSV}),
        f"{tmp_path}/out",
        SCHEMA,
    )
    record_plans = [
        physical_plan(clean_df),
        *(plan for columns, plan in plans if "price" in columns),
    ]
    assert len(record_plans) == 3 and not any(
        " Exchange " in plan for plan in record_plans
    )


def test_preprocessing_writes_header_when_output_is_empty(spark, tmp_path):
    source = write_files(tmp_path / "raw", {"a.csv": "id,name,price\n1,NA,2\n"})
    assert preprocess_csv(spark, source, f"{tmp_path}/out", SCHEMA).isEmpty()
    assert read_csv(spark, f"{tmp_path}/out/records").columns == ["id", "name", "price"]


def test_preprocessing_rejects_overlapping_input_and_output_paths(spark, tmp_path):
    source = write_files(tmp_path / "records", {"a.csv": DIRTY_CSV})
    with pytest.raises(ValueError, match="overlaps"):
        preprocess_csv(spark, source, str(tmp_path))


def test_typed_load_quarantines_raw_lines(spark, tmp_path):
    loaded_df = load_typed_csv(
        spark,
        write_files(tmp_path / "raw", {"a.csv": DIRTY_CSV}),
        f"{tmp_path}/out",
        SCHEMA,
    )
    invalid_rows = [
        ("surplus_fields", None, None, None),
        ("bad_value", None, "odd", 100.0),
        ("bad_value", None, "name", None),
    ]
    assert_rows(loaded_df.where("status != 'ok'").drop("file_name"), invalid_rows)
    quarantined_rows = [
        ("surplus_fields", "5,long,1.0,"),
        ("bad_value", "7.5,odd,1e2"),
        ("bad_value", "id,name,price"),
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine").drop("file_name"),
        quarantined_rows,
    )
    assert spark.read.parquet(f"{tmp_path}/out/records").count() == 7


def test_exploration_writes_all_report_tables(spark, tmp_path):
    text = (
        "net.cost,label,unit_price\n"
        + "".join(f"{n},x,{2 * n}\n" for n in range(9, 1, -1))
        + "1,NA,\n"
    )
    overview_df = explore_dataset(
        spark, write_files(tmp_path / "raw", {"a.csv": text}), f"{tmp_path}/report"
    )
    stats_df = overview_df.select(
        "column_name", "n", "n_missing", "median", "corr_price"
    )
    assert_rows(
        stats_df, [("net.cost", 9, 0, 5.0, 1.0), ("unit_price", 8, 1, 11.0, 1.0)]
    )
    tables = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "report").iterdir()
    }
    expected_counts = dict(
        column_types=3,
        preview=5,
        summary=2,
        missing=2,
        correlations=4,
        histogram=30,
        density=200,
    )
    assert {name: df.count() for name, df in tables.items()} == expected_counts
    assert collect_column(tables["preview"], "net.cost", "_position") == [9, 8, 7, 6, 5]


def test_exploration_of_string_only_data_summarises_categories_and_clears_stale_tables(
    spark, tmp_path
):
    spark.range(30).write.parquet(f"{tmp_path}/report/histogram")
    source = write_files(tmp_path / "raw", {"a.csv": "label\nb\na\nb\n"})
    assert explore_dataset(spark, source, f"{tmp_path}/report").isEmpty()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/report/summary"), [("label", 3, 2, "b", 2)]
    )
    assert spark.read.parquet(f"{tmp_path}/report/histogram").isEmpty()


def test_exploration_skips_non_numeric_prices(spark, tmp_path):
    source = write_files(
        tmp_path / "raw", {"a.csv": "cost,unit_price\n1,6\n2,4\n3,2\n4,on request\n"}
    )
    overview_df = explore_dataset(spark, source, f"{tmp_path}/report")
    assert_rows(
        overview_df.select("column_name", "n", "corr_price"), [("cost", 4, -1.0)]
    )
    assert (
        sum(
            collect_column(
                spark.read.parquet(f"{tmp_path}/report/histogram"), "n", "bin"
            )
        )
        == 3
    )
