"""Test helpers for comparing results and overriding Spark session settings."""

from contextlib import contextmanager
from itertools import count
from math import isclose
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest

from cellweek.sources.workspace import Table

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}

# Force small datasets through large-data code paths, in a time zone with daylight saving time.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def crash_at_write(table_name, after=0, once_written=False, expecting="made-up crash"):
    """Inject a write failure once ``after`` writes to the table have succeeded, and expect the block to raise."""
    original_write = Table._write
    write_counter = count()

    def write_or_crash(table, *args):
        if (
            not table.folder.path.endswith(f"/{table_name}")
            or next(write_counter) < after
        ):
            return original_write(table, *args)
        if once_written:
            original_write(table, *args)
        raise RuntimeError("made-up crash")

    with patch.object(Table, "_write", write_or_crash), pytest.raises(
        Exception, match=expecting
    ):
        yield


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.execute(
            f"CREATE VIEW {table.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def _sort_rows(rows):
    """Sort by non-float values first, so that floating-point error cannot change the order."""

    def sort_key(row):
        exact_values = [
            repr(None if isinstance(value, float) else value) for value in row
        ]
        return exact_values, [
            float(f"{value + 0.0:.10g}") for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir, sql):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    cursor = connect_duckdb(data_dir).execute(sql)
    expected_schema = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes] == expected_schema
    assert_same_rows(df.collect(), cursor.fetchall())


def apply_column_function(spark, function, values, dtype="string"):
    """Apply a column function to the values and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"place int, value {dtype}")
    return [
        result for _, result in sorted(df.select("place", function("value")).collect())
    ]


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def plans_run(spark):
    """Yield a list that is populated on exit with the physical plans of the queries run in the block."""

    def get_recent_queries():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(0, store.executionsCount() - 100), 100)
        return {
            query.executionId(): query
            for query in map(executions.apply, range(executions.size()))
        }

    plans = []
    baseline_id = max(get_recent_queries(), default=-1)
    yield plans
    plans.extend(
        query.physicalPlanDescription()
        for execution_id, query in get_recent_queries().items()
        if execution_id > baseline_id
    )
