"""Test helpers for comparing Spark results against DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema

from eventlake.plans.statements import expand_subqueries


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each dataset in `data_dir` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(expand_subqueries(statement)).to_arrow_table()


def to_sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by their non-float columns, with timestamps and dates as integers."""
    columns = []
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        elif pa.types.is_date(column.type):
            column = column.cast(pa.int32())
        columns.append(column.to_pylist())
    sort_mask = [not pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value, is_sort_column in zip(row, sort_mask)
            if is_sort_column
        ]

    return sorted(zip(*columns), key=sort_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a float tolerance."""
    assert actual.column_names == expected.column_names
    assert list(map(_field_signature, actual.schema)) == list(
        map(_field_signature, expected.schema)
    )
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _field_signature(field: pa.Field) -> tuple[str, str]:
    """Return a field's name and type, ignoring integer width because DuckDB picks its own."""
    return field.name, "integer" if pa.types.is_integer(field.type) else str(field.type)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted


def expected_schemas() -> dict[str, str]:
    """Return each query's expected output schema, which downstream consumers rely on."""
    lines = (Path(__file__).parent / "result_columns.txt").read_text().splitlines()
    return dict(line.split(": ") for line in lines)


def format_schema(table: pa.Table) -> str:
    """Return a table's schema in the format used by `expected_schemas`."""
    spark_schema = from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in spark_schema
    )
