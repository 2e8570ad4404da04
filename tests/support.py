"""Shared test helpers, including assertions that compare Spark results with DuckDB."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from panelcast.settings import QUICK
from panelcast.sources.schemas import DELIVERIES, EVENTS, FEED, HISTORY, TEST, TRAIN

# The smallest model settings that can still fit the synthetic test dataset.
TINY_SETTINGS = QUICK.with_budget(max_rounds=3, patience=1, max_depth=3)

_SCHEMAS = {
    table.name: table for table in (HISTORY, TRAIN, TEST, FEED, DELIVERIES, EVENTS)
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_local_session(warehouse_dir: Path) -> SparkSession:
    """Create a local SparkSession in a non-UTC time zone to expose time-zone-dependent results.

    Failed tasks are retried once to mimic task retries on a cluster.
    """
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .config("spark.sql.warehouse.dir", str(warehouse_dir))
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Append the given rows to each named input table in `folder` as a new Parquet part file."""
    for name, rows in tables.items():
        schema = pa.schema(
            [(f.column, _ARROW_TYPES[f.dtype]) for f in _SCHEMAS[name].fields]
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(pa.Table.from_pylist(records, schema), part_file)
    return str(folder)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def compute_r2(labels: np.ndarray, predictions: np.ndarray) -> float:
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    """Run SQL in DuckDB, registering the Parquet tables in `data_dir` and `tables` as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring order. Null and NaN are distinct."""
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_nested(field.type)
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def executed_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan from adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def spark_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    if pa.types.is_floating(actual.type):
        values = [
            column.to_numpy(zero_copy_only=False) for column in (actual, expected)
        ]
        rtol = max(tolerance, 2 * float(np.finfo(values[0].dtype).eps))
        np.testing.assert_allclose(*values, rtol=rtol, atol=tolerance, err_msg=name)
    else:
        assert actual.equals(expected), f"{name}: values differ"
