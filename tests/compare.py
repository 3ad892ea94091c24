"""Helpers for comparing Spark results with each other and with DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditloom.schemas import SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(table)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a tolerance of 1e-9."""
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert not pc.any(pc.is_nan(actual[name])).as_py(), f"{name} holds NaN"
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            matches = np.isclose(
                actual_values, expected_values, rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            matches = [
                a == b
                for a, b in zip(actual[name].to_pylist(), expected[name].to_pylist())
            ]
        mismatches = np.flatnonzero(np.logical_not(matches))
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as\n"
            f"{actual.take(mismatches[:2]).to_pylist()}\ninstead of\n{expected.take(mismatches[:2]).to_pylist()}"
        )


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
