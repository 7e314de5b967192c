"""Helpers for building small test DataFrames and comparing results."""

import contextlib
import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.common import sizing, skew
from starsift.common.settings import create_local_table
from starsift.operators.products import clean_products
from starsift.operators.reviews import clean_reviews
from starsift.queries.inputs import INPUT_SCHEMAS
from starsift.sources.warehouse import Warehouse


def create_input_table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create an input DataFrame from dictionaries, filling missing columns with null."""
    columns = StructType.fromDDL(INPUT_SCHEMAS[table_name]).names
    return create_local_table(
        spark, [[r.get(c) for c in columns] for r in records], INPUT_SCHEMAS[table_name]
    )


def rule_edits(spark: SparkSession, *edits: tuple) -> DataFrame:
    """Create a DataFrame of queued rule edits from (id, time, document) tuples."""
    return create_local_table(spark, edits, INPUT_SCHEMAS["rule_edits"])


def make_review(
    asin: str | None,
    author: str | None,
    overall: float | None = 5.0,
    **extra_fields: Any,
) -> dict:
    return {"asin": asin, "reviewer_id": author, "overall": overall, **extra_fields}


def create_clean_reviews(spark: SparkSession, *records: Mapping) -> DataFrame:
    return clean_reviews(create_input_table(spark, "raw_reviews", records))


def create_clean_products(spark: SparkSession, *records: Mapping) -> DataFrame:
    return clean_products(create_input_table(spark, "raw_products", records))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def evaluate_expression(
    spark: SparkSession, expression: Column, values: list, data_type: str = "string"
) -> list:
    """Evaluate an expression over the ``value`` column for each item in ``values``."""
    df = create_local_table(spark, [[value] for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def measure_shuffle_bytes(
    spark: SparkSession, build_query: Callable[[], DataFrame]
) -> int:
    """Return the shuffle bytes written while building and executing a query."""
    executor_sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    shuffle_counter = (
        executor_sources.head().metricRegistry().counter("shuffleBytesWritten")
    )
    initial_bytes = shuffle_counter.getCount()
    build_query().write.format("noop").mode("append").save()
    return shuffle_counter.getCount() - initial_bytes


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextlib.contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily set session configs. Keys are unset on exit; previous values are not restored."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextlib.contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table join strategy: shuffle joins with hot keys salted."""
    threshold_keys = [sizing.BROADCAST_SETTING, "spark.sql.autoBroadcastJoinThreshold"]
    with patch.object(skew, "MIN_SLICE_ROWS", 1), settings(
        spark, dict.fromkeys(threshold_keys, "-1")
    ):
        yield


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextlib.contextmanager
def stopped_at_commit(number: int = 1, *, after: bool = False) -> Iterator[None]:
    """Inject a failure before (or ``after``) the given commit and assert that the block raises."""
    original_commit = Warehouse.commit
    call_counter = itertools.count(1)

    def failing_commit(warehouse: Warehouse, **changes: Any) -> None:
        should_fail = next(call_counter) == number
        if after or not should_fail:
            original_commit(warehouse, **changes)
        if should_fail:
            raise SimulatedJobFailure("stopped on purpose")

    with patch.object(Warehouse, "commit", failing_commit):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that ``df`` matches the DuckDB result, ignoring row order, and return the row count."""
    actual = df.toArrow()
    expected = create_duckdb_connection(data_dir).sql(query).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_is_close, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def _is_close(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def _sort_key(value: Any) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (1, round(value, 6))
    return (0,) if value is None else (1, value)
