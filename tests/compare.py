"""Compare Spark results with expected rows, SQL queries and baselines, ignoring row order."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = ("csv_lines", "json_lines", "common_events", "eod_trades", "eod_quotes")


def run_duckdb_query(archive_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(archive_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE TABLE {table} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(query))


def table_to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(
    actual: Iterable[Sequence] | DataFrame,
    expected: Iterable[Sequence],
    abs_tol: float = 1e-10,
) -> None:
    actual = sorted(
        table_to_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_sort_key,
    )
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_match(a, b, abs_tol) for a, b in pairs
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result: DataFrame | pa.Table, archive_dir: str, query: str, abs_tol: float = 1e-10
) -> None:
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_duckdb_query(archive_dir, query)
    assert actual.schema.names == expected.schema.names, expected.schema.names
    assert actual.schema.types == expected.schema.types, expected.schema.types
    assert_same_rows(table_to_rows(actual), table_to_rows(expected), abs_tol)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the probability that a positive scores above a negative, counting ties as half."""
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return float((scores.rank()[labels].mean() - (n_positive + 1) / 2) / n_negative)


def _values_match(actual: object, expected: object, abs_tol: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-10, abs_tol=abs_tol
        )
    return actual == expected


def _sort_key(row: Sequence) -> tuple[list, list]:
    """Sort by non-float values first, so that floating-point error does not change the order."""
    exact_keys, float_keys = [], []
    for value in row:
        is_float = isinstance(value, float)
        exact_keys.append("" if is_float else repr(value))
        float_keys.append(repr(value + 0.0) if is_float else "")
    return exact_keys, float_keys
