"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

import io
import math
from contextlib import redirect_stdout

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from msgledger.schemas import TABLES
from msgledger.sources.tables import table_path


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[dict]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match DuckDB's. Only doubles use a tolerance."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
        actual = result.toArrow()
        assert actual.column_names == expected.column_names
        assert _get_column_types(connection, actual) == _get_column_types(
            connection, expected
        )
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(_to_sorted_rows(actual), _to_sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, df.select(*columns or "*").collect()), key=_nulls_first_key
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, which is the final adaptive plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def _get_column_types(
    connection: duckdb.DuckDBPyConnection, table: pa.Table
) -> list[str]:
    return [
        str(t).removesuffix(" WITH TIME ZONE")
        for t in connection.from_arrow(table).types
    ]


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _nulls_first_key(row: tuple) -> list[tuple]:
    return [(value is not None, value) for value in row]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
