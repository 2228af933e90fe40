"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hazardcast.plans.sql import load_query
from hazardcast.sources.tables import SCHEMAS, get_table_path

_ANSWERS = "array<struct<field_name: string, field_value: string>>"


@cache
def arrow_schema(table: str) -> pa.Schema:
    ddl = SCHEMAS[table].replace("timestamp_ntz", "timestamp")
    ddl = ddl.replace(_ANSWERS, "struct(field_name string, field_value string)[]")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE TABLE t ({ddl})")
        return pa.table(conn.sql("FROM t")).schema


def write_rows(path: Path | str, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema. Missing keys become null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table)), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(get_table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def make_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(list(rows), SCHEMAS[table])


def day(offset: int) -> date:
    """Return the date ``offset`` days after 1 January 2018."""
    return date(2018, 1, 1) + timedelta(days=offset)


def make_event(
    event_id: int, unit: str | None, on: date | str | None, kind="Incident", **fields
):
    """Build an event record with revision 1, received 2018-01-01; ``fields`` override defaults."""
    date_str = on.isoformat() if isinstance(on, date) else on
    return {
        "event_id": event_id,
        "revision": 1,
        "business_unit": unit,
        "event_occurred_date": date_str,
        "event_occurred_lday": date_str,
        "event_kind": kind,
        "received_at": datetime(2018, 1, 1),
        **fields,
    }


def run_sql(data_dir: str, query: str) -> pa.Table:
    existing_tables = (
        path.stem for path in Path(data_dir).glob("*.parquet") if path.is_file()
    )
    with duckdb.connect() as conn:
        for name in {*SCHEMAS, *existing_tables}:
            conn.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return pa.table(conn.sql(query))


def run_sql_to_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    """Run one of the library's SQL queries in DuckDB and return a pandas DataFrame."""
    return run_sql(data_dir, load_query(query_name)).to_pandas()


def collect_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect all rows as tuples, sorted by their non-float values first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        non_floats = [str(value) for value in row if not isinstance(value, float)]
        null_mask = [value is None for value in row]
        return (
            non_floats,
            null_mask,
            [value for value in row if isinstance(value, float)],
        )

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two results have the same rows in any order, with a tolerance for floats."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert_same_rows(actual, expected)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]
