"""Order-insensitive assertions for comparing a DataFrame with expected rows."""

from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows(df: DataFrame, expected: list[dict], tolerance: float = 1e-9) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring extra columns in ``expected``."""
    actual, columns = collect_rows(df), df.columns
    assert len(actual) == len(expected)
    exact_columns = [
        name for name, dtype in df.dtypes if dtype != "double" and "array" not in dtype
    ]

    def sort_key(row: dict) -> list[str]:
        return [repr(row[name]) for name in exact_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        for name in columns:
            if name in exact_columns or expected_row[name] is None:
                assert actual_row[name] == expected_row[name], (
                    name,
                    sort_key(actual_row)[:3],
                )
            elif isinstance(actual_row[name], list):
                np.testing.assert_allclose(
                    actual_row[name], expected_row[name], rtol=0, atol=tolerance
                )
            else:
                assert actual_row[name] == pytest.approx(
                    expected_row[name], abs=tolerance
                ), (name, sort_key(actual_row))


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        expected = [dict(zip(columns, row)) for row in result.fetchall()]
    assert df.columns == columns
    assert_rows(df, expected)
