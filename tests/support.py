"""Helpers for comparing Spark results with independently computed ones."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from functools import cache

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ebbline.plans import sql
from ebbline.sources.tables import SCHEMAS


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale, or skip if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def arrow_table(rows: Iterable[tuple | Mapping], schema: str) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple | Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


class Definitions:
    """Evaluate the reference SQL definitions in DuckDB for one data directory, at most once each."""

    def __init__(self, data_dir: str) -> None:
        self.connection = duckdb.connect()
        self.ready = set()
        for table in SCHEMAS:
            self.connection.sql(
                f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'"
            )

    def define(self, name: str, query: str) -> None:
        """Materialize a query as a table, overriding any SQL definition with that name."""
        self.connection.sql(f"CREATE TABLE {name} AS {query}")
        self.ready.add(name)

    def rows(self, name: str) -> list[dict]:
        """Return the rows of a definition or input table, materializing dependencies as needed."""
        for table in [] if name in SCHEMAS else [*sql.resolve_dependencies(name), name]:
            if table not in self.ready:
                self.define(table, sql.definitions()[table])
        return self.query(f"FROM {name}")

    def query(self, sql_text: str) -> list[dict]:
        """Run a SQL query and return its rows as dicts."""
        result = self.connection.sql(sql_text)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


@cache
def definitions(data_dir: str) -> Definitions:
    """Return the cached SQL evaluator for a data directory."""
    return Definitions(data_dir)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def assert_results_equal(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-8,
) -> None:
    """Assert that both results have the same columns in order and the same rows in any order."""
    actual, expected = (
        sorted(
            collect_rows(result) if isinstance(result, DataFrame) else result,
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched = [
            name
            for name in actual_row
            if not _is_close(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: dict) -> tuple:
    """Sort on non-float values first so floating-point error cannot reorder keyed rows."""
    exact_values = [
        str(value) for value in row.values() if not isinstance(value, float | None)
    ]
    return exact_values, [
        round(value, 5) for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected and isinstance(actual, float) == isinstance(
        expected, float
    )
