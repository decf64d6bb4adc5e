"""Shared test helpers for computing expected rows with SQL and comparing results."""

import math
import os
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from earmark import limits, statements
from earmark.limits import Limit
from earmark.schemas import TABLE_SCHEMAS
from tests.handmade import rows_to_arrow

FORCE_INDEX_CONF = {limits.DIRECT_PROBES: 1}

Rows = DataFrame | pa.Table | list[dict]


def sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(data_dir: str | Path, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        result = connection.sql(sql)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def run_reference_query(data_dir: str | Path, name: str) -> list[dict]:
    """Run the reference SQL query ``name`` against the tables in ``data_dir``."""
    return run_sql(data_dir, statements.build_statement(name))


def frame(spark: SparkSession, schema: str, rows: Iterable) -> DataFrame:
    return spark.createDataFrame(rows_to_arrow(schema, rows))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(result: Rows) -> list[dict]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else result


def collect_sorted_tuples(result: Rows) -> list[tuple]:
    return sorted((tuple(row.values()) for row in collect_rows(result)), key=_sort_key)


def _rounded_repr(value) -> str:
    if isinstance(value, list):
        return str([_rounded_repr(element) for element in value])
    return f"{round(value, 5) + 0.0:.5g}" if isinstance(value, float) else repr(value)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        (0, value) if isinstance(value, (int, str)) else (1, 0) for value in row
    ]
    return exact_keys, [_rounded_repr(value) for value in row]


def _is_close(actual, wanted) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(actual) == len(wanted) and all(map(_is_close, actual, wanted))
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(wanted)
        )
    return type(actual) is type(wanted) and actual == wanted


def assert_same_rows(actual: Rows, wanted: Rows) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = collect_rows(actual)
    wanted = collect_rows(wanted)
    assert len(actual) == len(wanted), f"{len(actual)} rows instead of {len(wanted)}"
    if actual:
        assert list(actual[0]) == list(
            wanted[0]
        ), f"columns {list(actual[0])} instead of {list(wanted[0])}"
    for actual_row, expected_row in zip(
        collect_sorted_tuples(actual), collect_sorted_tuples(wanted)
    ):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


@contextmanager
def settings(spark: SparkSession, values: dict[str | Limit, object]):
    """Temporarily override Spark session settings or size limits."""
    values = {
        key.key if isinstance(key, Limit) else key: str(value)
        for key, value in values.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
