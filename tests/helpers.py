"""Test helpers for comparing results, running SQL queries and inspecting query plans."""

import inspect
import math
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import partial
from pathlib import Path

import duckdb

from tests.shop_data import TABLE_SCHEMAS, make_arrow_table

# Force small tables through the large-data code paths: no broadcasts, no fast paths, many tasks.
LARGE_DATA_CONFIG = {
    "spark.cartlens.broadcastLimitBytes": "0",
    "spark.cartlens.smallVocabularyItems": "1",
    "spark.cartlens.treeLimitItems": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def changed_settings(spark, values):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def with_batch_bytes(job, batch_bytes):
    """Bind ``batch_bytes`` to a streaming job. Return other jobs unchanged."""
    is_stream = "batch_bytes" in inspect.signature(job).parameters
    return partial(job, batch_bytes=batch_bytes) if is_stream else job


def make_table_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the named shop table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns)]


def run_sql(query, data_dir):
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "**/*.parquet" if path.is_dir() else path
            source_sql = f"read_parquet('{files}', hive_partitioning = false)"
            connection.execute(f"create view {path.stem} as select * from {source_sql}")
        result = connection.sql(query)
        return list(result.columns), [
            tuple(map(_normalize_value, row)) for row in result.fetchall()
        ]


def _sort_key(row):
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_rows_equal(df, expected):
    """Assert that the DataFrame has the expected rows in any order, with a 1e-9 float tolerance."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(
        (tuple(map(_normalize_value, row)) for row in expected), key=_sort_key
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, query, data_dir):
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, rows)
    return rows


def read_csv(spark, path):
    """Read a saved report as dicts of strings, using standard CSV quoting as other tools would."""
    df = spark.read.options(header=True, escape='"', multiLine=True).csv(str(path))
    return [row.asDict() for row in df.collect()]


def read_report_metrics(spark, path):
    """Read a saved report into a dict that maps ``(section, item)`` to ``value``."""
    return {
        (row["section"], row["item"]): row["value"] and float(row["value"])
        for row in read_csv(spark, path)
    }


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(directory):
    """Map each data file under a directory to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
