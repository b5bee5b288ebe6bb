"""Helpers for comparing query results as multisets of rows."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.functions.keys import TICKET_KEY
from tillbook.plans.statements import load_statement


def query_tables(folder: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def run_named_query(folder: str, name: str) -> list[dict]:
    """Run the named SQL statement in DuckDB and return its rows as dicts."""
    return query_tables(folder, load_statement(name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def ticket_of(row: dict) -> tuple:
    return tuple(row[name] for name in TICKET_KEY)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(
            (name, _normalize_value(field_value)) for name, field_value in value.items()
        )
    return value


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order. Duplicate counts and column order must also match."""
    actual = actual if isinstance(actual, list) else collect_dicts(actual)
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:2]}\nmissing {missing[:2]}"
