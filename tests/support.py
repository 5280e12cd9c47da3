"""Test helpers for building DataFrames, running reference SQL queries and comparing results."""

import io
from contextlib import redirect_stdout
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hostmetrics.definitions import build_sql_query
from hostmetrics.schemas import HOST_SAMPLES, METRIC_HISTORY, TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_reference_query(query_name: str, data_dir: str) -> pa.Table:
    with connect(data_dir) as connection:
        return connection.sql(build_sql_query(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match in any row order, with a float tolerance for summation order."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in sort_fields:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
            equal = close & (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            equal = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatch = np.flatnonzero(~equal)[:1]
        assert (
            equal.all()
        ), f"{field.name}: {actual.take(mismatch).to_pylist()} != {expected.take(mismatch).to_pylist()}"


def fetch(data_dir: str, sql: str, **definitions: str) -> list[tuple]:
    """Run ``sql`` and return its rows, replacing each ``{name}`` with the SQL definition passed under that name."""
    with connect(data_dir) as connection:
        subqueries = {
            name: f"({build_sql_query(definition)})"
            for name, definition in definitions.items()
        }
        return connection.sql(sql.format(**subqueries)).fetchall()


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight on a fixed reference date."""
    return datetime(2025, 3, 3) + timedelta(minutes=minutes)


def make_samples(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build one sample per dict of overrides. The defaults are valid samples for host 7, one minute apart."""
    defaults = dict(
        zip(
            HOST_SAMPLES.names[2:],
            (7, 1, 0.5, 16 * 2**30, 4 * 2**30, 500 * 2**30, 50 * 2**30),
        )
    )
    rows = [
        {"sample_id": n, "sampled_at": at(n), **defaults, **fields}
        for n, fields in enumerate(overrides, start=1)
    ]
    return make_table(spark, [tuple(row.values()) for row in rows], HOST_SAMPLES)


def make_history(spark: SparkSession, readings: list[tuple]) -> DataFrame:
    """Build metric history from (minute, server, resource, usage) tuples with an optional trailing IP address."""
    rows = [
        (
            f"t{index:06d}",
            at(minute),
            resource,
            float(usage),
            None,
            server,
            address[0] if address else None,
        )
        for index, (minute, server, resource, usage, *address) in enumerate(readings)
    ]
    return make_table(spark, rows, METRIC_HISTORY)


def make_table(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame via Arrow so that reading it does not start Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def values(df: DataFrame, *columns) -> list:
    """Collect one column as a list of values, or multiple columns as a list of tuples."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
