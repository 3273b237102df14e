"""Helpers for comparing Spark results with DuckDB reference results."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyferry.queries.statements import build_statement


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_reference_query(name: str, data_dir: str) -> pa.Table:
    return connect_duckdb(data_dir).sql(build_statement(name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    min_rows = min(actual.num_rows, expected.num_rows)
    actual_sorted, expected_sorted = (
        _sort_table(table).slice(0, min_rows) for table in (actual, expected)
    )
    for name in actual_sorted.column_names:
        mismatch = np.flatnonzero(
            ~_equality_mask(actual_sorted[name], expected_sorted[name])
        )[:1]
        assert (
            not mismatch.size
        ), f"{name}: {actual_sorted.take(mismatch).to_pylist()} != {expected_sorted.take(mismatch).to_pylist()}"
    assert actual.num_rows == expected.num_rows


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _equality_mask(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-6
        )
    else:
        is_equal = pc.equal(actual, expected).fill_null(False).to_numpy()
    return is_equal | (actual.is_null().to_numpy() & expected.is_null().to_numpy())
