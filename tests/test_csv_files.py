"""Tests for the CSV dialect, using synthetic text chosen to cover edge cases."""

import csv
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from msgledger.plans.scoring import export_transactions
from msgledger.queries.formats import scan_csv_multiline
from msgledger.queries.formats_sql import SCAN_CSV_MULTILINE
from msgledger.sources.csv_files import (
    parse_message_files,
    read_csv,
    read_csv_inferred,
    read_message_files,
    restore_message_files,
    write_csv,
)
from msgledger.sources.models import read_label_lines
from tests.building import create_inbox_df, texts
from tests.comparing import assert_matches_sql, collect_sorted_rows

edge_case_text = st.none() | st.text('a ,"\\\r\n\t#\0\ufeff\u2028é😀', max_size=6)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(messages=st.lists(st.tuples(edge_case_text, edge_case_text), min_size=100))
def test_text_round_trips_with_empty_strings_as_null(spark, tmp_path_factory, messages):
    path = str(tmp_path_factory.mktemp("csv") / "out")
    df = texts(spark, messages)
    write_csv(df, path)
    expected = [
        (i, sender or None, text or None) for i, (sender, text) in enumerate(messages)
    ]
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == expected


def test_reads_lf_and_crlf_files_from_one_directory(spark, tmp_path):
    lines = ["timestamp,sender,content", 't,s,"a,\n""b"""', "", "t,s", 't,"",c\\,extra']
    (tmp_path / "unix.csv").write_bytes("\n".join(lines).encode())
    (tmp_path / "windows.csv").write_bytes("\r\n".join([*lines, ""]).encode())
    expected = [
        (None, "t", None, "c\\"),
        (None, "t", "s", None),
        (None, "t", "s", 'a,\n"b"'),
    ]
    actual = collect_sorted_rows(read_message_files(spark, str(tmp_path)))
    assert actual[::2] == actual[1::2] == expected


def test_resolves_columns_by_name_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        "\ufeffcontent,id,timestamp,sender\nc,1,t,s\n".encode()
    )
    (tmp_path / "b.csv").write_bytes(b"content,id,timestamp,sender\r\nd,2,t,s\r\n")
    actual = collect_sorted_rows(read_message_files(spark, str(tmp_path)))
    assert actual == [(None, "t", "s", "c"), (None, "t", "s", "d")]
    (tmp_path / "c.csv").write_text("timestamp,sender,content\nt,s,c\n")
    with pytest.raises(Exception, match="header"):
        read_message_files(spark, str(tmp_path)).collect()


def test_custom_delimiter_preserves_quoted_crlf(spark, tmp_path):
    (tmp_path / "export.csv").write_bytes(
        b'timestamp;sender;content\r\nt;s;"a\r\nb"\r\n'
    )
    assert collect_sorted_rows(
        read_message_files(spark, str(tmp_path), sep=";"), "content"
    ) == [("a\r\nb",)]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.tuples(edge_case_text, edge_case_text, edge_case_text), min_size=100
    )
)
def test_field_values_are_independent_of_line_ending_and_quoting(
    spark, tmp_path_factory, records
):
    def format_csv_line(fields: tuple, quoting: int) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    input_dir = tmp_path_factory.mktemp("mixed")
    for line_ending in ("\n", "\r\n"):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            lines = [
                format_csv_line(row, quoting)
                for row in [("timestamp", "sender", "content"), *records]
            ]
            (input_dir / f"{len(line_ending)}{quoting}.csv").write_bytes(
                line_ending.join(lines).encode()
            )
    actual = read_message_files(spark, str(input_dir)).drop("file_id").collect()
    expected = [tuple(field or None for field in record) for record in records] * 4
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_restore_writes_one_file_per_task_and_preserves_record_bytes(spark, tmp_path):
    body = lit('timestamp,sender,content\r\nt,"s","a\r\nb"\r\n').alias("body")
    archive = spark.range(500, numPartitions=2).select(col("id").alias("file_id"), body)
    restore_message_files(archive, str(tmp_path / "files"))
    files = list((tmp_path / "files").glob("ending=crlf/part-*"))
    assert len(files) == 2
    assert sum(file.read_bytes().count(b',t,"s","a\r\nb"\r\n') for file in files) == 500
    actual = collect_sorted_rows(read_message_files(spark, str(tmp_path / "files")))
    assert actual == [(n, "t", "s", "a\r\nb") for n in range(500)]


@pytest.mark.parametrize(
    "text", ["label,cluster\nfood,3", "cluster,sender,label\r\n3,B,food\r\n"]
)
def test_resolves_label_columns_by_name(spark, tmp_path, text):
    (tmp_path / "labels.csv").write_bytes(text.encode())
    assert collect_sorted_rows(
        read_label_lines(spark, str(tmp_path)), "cluster", "label"
    ) == [(3, "food")]


def test_rejects_label_file_with_missing_columns(spark, tmp_path):
    (tmp_path / "labels.csv").write_text("cluster,name\n3,food\n")
    with pytest.raises(ValueError, match="lacks label"):
        read_label_lines(spark, str(tmp_path))


@pytest.mark.parametrize(
    "columns", ["file_id", "content", "content, time_text", "count(*) AS n"]
)
def test_column_pruning_returns_the_same_records(spark, odd_dir, columns):
    records = scan_csv_multiline(spark, odd_dir).selectExpr(columns.split(", "))
    assert_matches_sql(
        records, odd_dir, f"SELECT {columns} FROM ({SCAN_CSV_MULTILINE})"
    )


def test_parsing_archived_files_in_place_matches_directory_scan(odd):
    records = parse_message_files(odd.table("message_files"))
    assert_matches_sql(records, odd.data_dir, SCAN_CSV_MULTILINE)


def test_schema_inference_keeps_phone_numbers_as_strings(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "id,ts,sender,amount\n1,2024-01-01 00:00:01,+99912,1.5\n"
    )
    df = read_csv_inferred(spark, str(tmp_path))
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "timestamp",
        "string",
        "double",
    ]
    assert collect_sorted_rows(df.selectExpr("unix_seconds(ts)", "sender")) == [
        (1_704_067_201, "+99912")
    ]


def test_replacing_an_export_requires_overwrite(spark, tmp_path):
    path = str(tmp_path / "export")
    first_export = export_transactions(create_inbox_df(spark, ("ann", 1, 10, 0)), path)
    new_messages = create_inbox_df(spark, ("bob", 2, 20, 0))
    with pytest.raises(FileExistsError):
        export_transactions(new_messages, path)
    export_transactions(new_messages, path, overwrite=True)
    assert collect_sorted_rows(
        read_csv(spark, path, first_export.schema), "user_id"
    ) == [("bob",)]


def test_write_limits_rows_per_file_and_schema_inference_scans_all_rows(
    spark, tmp_path
):
    value = when(col("id") == 249_999, "0.5").otherwise("1").alias("value")
    write_csv(
        spark.range(250_000, numPartitions=1).select("id", value), str(tmp_path / "out")
    )
    df = read_csv_inferred(spark, str(tmp_path / "out"))
    assert df.dtypes == [("id", "bigint"), ("value", "double")]
    rows_per_file = [n for _, n in df.groupBy("_metadata.file_path").count().collect()]
    assert sum(rows_per_file) == 250_000 and max(rows_per_file) <= 100_000
