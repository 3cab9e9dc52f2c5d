"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barwright.sources.tables import TABLE_SCHEMAS

NAN, INF = float("nan"), float("inf")


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2020-01-01."""
    return date(2020, 1, 1) + timedelta(days=offset)


def write_data_folder(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write each table's rows to Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def unpack_deliveries(data_dir: str, output_dir: Path) -> str:
    """Extract each archived delivery to a CSV file named after its file ID."""
    archive = pq.read_table(f"{data_dir}/bar_files.parquet")
    for file_id, text in rows_of(archive, "file_id", "csv_text"):
        if text is not None:
            (output_dir / f"{file_id}.csv").write_bytes(text.encode())
    return str(output_dir)


@contextmanager
def stop_after(owner: object, name: str, calls: int) -> Iterator[None]:
    """Inject a failure once ``name`` has run ``calls`` times, and assert that the block raises."""
    original, results = getattr(owner, name), []

    def call_then_fail(*args):
        results.append(original(*args))
        if len(results) == calls:
            raise RuntimeError("stopped on purpose")
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(owner, name, call_then_fail)
        yield


def get_physical_plan(table: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        table.explain()
    return stdout.getvalue()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return conn.sql(statement).to_arrow_table()


def rows_of(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect a Spark DataFrame or Arrow table as tuples, preserving row order."""
    if isinstance(table, DataFrame):
        return [tuple(row) for row in table.select(*columns or "*").collect()]
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _values_match(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float | int):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    def format_value(value) -> str:
        return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)

    return tuple(format_value(value) for value in row)


def assert_rows_equal(
    actual: DataFrame | list, expected: list, tolerance: float = 1e-9
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = rows_of(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    approx_indices = {
        i for row in actual for i, v in enumerate(row) if isinstance(v, float | list)
    }

    def row_key(row: tuple) -> tuple:
        exact_values = [value for i, value in enumerate(row) if i not in approx_indices]
        return _sort_key((*exact_values, *(row[i] for i in sorted(approx_indices))))

    for actual_row, expected_row in zip(
        sorted(actual, key=row_key), sorted(expected, key=row_key)
    ):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that ``result_df`` has the columns, types and rows returned by ``statement``."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, statement)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            actual_field.type.id == expected_field.type.id
        ), f"{actual_field} differs from {expected_field}"
    assert_rows_equal(rows_of(actual), rows_of(expected))
