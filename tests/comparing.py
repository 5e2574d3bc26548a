"""Helpers for comparing Spark and DuckDB results by schema and rows, ignoring row order."""

import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from pollbook import schemas

_JSON_COLUMNS = {"json_value", "request_json"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each input table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_name in schemas.INPUT_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
    return connection


def _to_arrow(result: DataFrame | duckdb.DuckDBPyRelation | pa.Table) -> pa.Table:
    if isinstance(result, DataFrame):
        return result.toArrow()
    return result if isinstance(result, pa.Table) else result.to_arrow_table()


def _normalize_value(column_name: str, value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.11g}")
    return (
        json.dumps(json.loads(value), sort_keys=True)
        if column_name in _JSON_COLUMNS
        else value
    )


def _to_multiset(table: pa.Table) -> Counter:
    columns = [
        [_normalize_value(name, value) for value in table[name].to_pylist()]
        for name in table.column_names
    ]
    return Counter(zip(*columns, strict=True))


def _format_sample(rows: list[tuple]) -> str:
    return f"{len(rows)} rows like {[[str(value)[:40] for value in row] for row in sorted(rows, key=str)[:3]]}"


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same schema and rows, reporting a sample of any mismatched rows."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    column_types = [
        [f"{field.name} {field.type}" for field in table.schema]
        for table in (actual, expected)
    ]
    assert column_types[0] == column_types[1], column_types
    actual_rows = _to_multiset(actual)
    expected_rows = _to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not (
        unexpected or missing
    ), f"unexpected: {_format_sample(unexpected)}, missing: {_format_sample(missing)}"
