"""Helpers for writing test tables and comparing results with DuckDB."""

import os
import time
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from clubledger.sources.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
}


def add_parquet_file(
    data_dir: Path | str, name: str, rows: Sequence[tuple], days_old: int = 0
) -> None:
    """Add one Parquet file to an input table. Dates, timestamps and decimals may be passed as strings."""
    fields = [column.split() for column in INPUT_TABLES[name].split(", ")]
    columns = {
        column: pa.array([row[position] for row in rows]).cast(_ARROW_TYPES[dtype])
        for position, (column, dtype) in enumerate(fields)
    }
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file, then rename it so a running stream never reads a partial file.
    pq.write_table(pa.table(columns), table_dir / "_arriving")
    os.utime(table_dir / "_arriving", (time.time() - days_old * 24 * 3600,) * 2)
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to a data directory. Unspecified tables are written empty."""
    for name in INPUT_TABLES:
        add_parquet_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def make_user(
    user_id: int, branch_id: int = 1, name: str | None = None, email: str | None = None
) -> tuple:
    """Build a row for the typed user table."""
    return user_id, name, email, "2021-01-01", branch_id, "Other", "25-34"


def with_sequential_ids(rows: Iterable[tuple]) -> list[tuple]:
    """Prepend a sequential ID to each row, starting at 1."""
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def to_sorted_lines(df: DataFrame) -> list[str]:
    """Format rows as sorted strings for comparison with hand-computed expected values."""
    return sorted(
        " ".join("-" if value is None else str(value) for value in row)
        for row in df.collect()
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Compare two multisets of rows: floats approximately, everything else exactly."""
    actual = sorted(actual, key=_non_float_key)
    expected = sorted(expected, key=_non_float_key)
    actual_counts = Counter(map(_non_float_key, actual))
    expected_counts = Counter(map(_non_float_key, expected))
    assert (
        actual_counts == expected_counts
    ), f"missing {list(expected_counts - actual_counts)[:3]}, unexpected {list(actual_counts - expected_counts)[:3]}"
    assert _extract_floats(actual) == pytest.approx(_extract_floats(expected), abs=1e-9)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).execute(sql)
    assert df.columns == [column[0] for column in expected.description]
    assert_same_rows(df.collect(), expected.fetchall())


def list_parquet_files(root_dir: Path) -> set[Path]:
    """List Parquet files recursively. Each write generates new file names."""
    return set(root_dir.rglob("part-*.parquet"))


def _non_float_key(row: Sequence) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _extract_floats(rows: Iterable[Sequence]) -> list[float]:
    return [value for row in rows for value in row if isinstance(value, float)]
