"""Helpers for creating and collecting DataFrames and comparing their rows as multisets."""

import contextlib
import io
import json
import math
from collections.abc import Iterable
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support.exports import Rows, to_rows


def collect(df: DataFrame) -> Rows:
    return to_rows(df.toArrow())


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = [tuple(row[name] for name in columns or row) for row in collect(df)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _normalize_value(name: str, value: object) -> object:
    if name == "run_metrics_json" and value is not None:
        return json.dumps(json.loads(value))  # Ignore differences in number formatting.
    return value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value


def _sort_rows(rows: Rows) -> Rows:
    rows = [
        {name: _normalize_value(name, row[name]) for name in sorted(row)}
        for row in rows
    ]
    return sorted(
        rows,
        key=lambda row: repr([v for v in row.values() if not isinstance(v, float)]),
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual: DataFrame | Rows, expected: Rows) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual = _sort_rows(collect(actual) if isinstance(actual, DataFrame) else actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {actual_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples via Arrow, keeping it in the JVM for fast repeated reads."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()
