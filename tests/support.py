"""Helpers for building small test inputs and comparing results."""

import datetime as dt
import itertools
import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vidlake.crosscheck import expected_sql
from vidlake.sources.topics import MESSAGE_SCHEMA


def day(day_of_month):
    """Return a date in January 2024."""
    return dt.date(2024, 1, day_of_month)


def utc_timestamp(day_of_month, hour=0, minute=0, second=0, microsecond=0):
    """Return a UTC timestamp in January 2024."""
    return dt.datetime(
        2024, 1, day_of_month, hour, minute, second, microsecond, dt.timezone.utc
    )


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_lake_df(spark, entity, rows):
    """Build a DataFrame with the entity's lake schema. The load date defaults to 2024-01-10."""
    records = [{"year": 2024, "month": 1, "day": 10, **row} for row in rows]
    return make_df(spark, entity.lake_schema, records)


def as_bytes(value):
    """Serialize a dict or string as a message value. Bytes and None pass through unchanged."""
    payload = json.dumps(value) if isinstance(value, dict) else value
    return payload.encode() if isinstance(payload, str) else payload


def make_messages_df(spark, values):
    rows = [
        (offset, utc_timestamp(10), as_bytes(value))
        for offset, value in enumerate(values)
    ]
    return make_df(spark, MESSAGE_SCHEMA, rows)


def _sorted_rows(table):
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def rows(df, *columns):
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def sql_connection(data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        file_glob = f"{path}/**/*.parquet" if path.is_dir() else str(path)
        connection.read_parquet(file_glob).create_view(path.stem)
    return connection


def assert_matches_sql(spark, query, data_dir, **options):
    """Assert that a query matches its reference SQL in column names, types and rows."""
    actual = query(spark, str(data_dir), **options).toArrow()
    expected = sql_connection(data_dir).sql(expected_sql(query)).to_arrow_table()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    return actual


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised by tests to simulate a crash."""


def inject_crash(monkeypatch, target, name, call=1, after=False):
    """Patch a function to raise SimulatedCrash from invocation number `call` onward.

    If `after` is true, the original function runs before the exception is raised.
    """
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def crashing_wrapper(*args, **kwargs):
        if next(call_counter) < call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash(name)

    monkeypatch.setattr(target, name, crashing_wrapper)


def dense_page_rank(nodes, weights, iterations, damping=0.85):
    """Compute PageRank by matrix multiplication, with edge weights keyed by (source, target)."""
    transition_matrix = np.array(
        [[weights.get((src, dst), 0) for dst in nodes] for src in nodes], dtype=float
    )
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = (1 - damping) / len(nodes) + damping * scores @ transition_matrix
    return dict(zip(nodes, scores))
