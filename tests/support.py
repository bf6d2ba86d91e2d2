"""Test helpers for building small DataFrames and comparing results against DuckDB."""

import importlib
import inspect
import math
import os
import pkgutil
import tracemalloc
from contextlib import contextmanager

import duckdb

import lintel.queries
from lintel.layouts import TABLES
from lintel.models.boosting import BoostingSettings
from lintel.models.forest import ForestSettings
from lintel.plans.training import TrainingSettings
from lintel.workspace import create_summary_df

# Keep the models small so tests can train them repeatedly.
FAST_TRAINING_SETTINGS = TrainingSettings(
    hist_boosting=BoostingSettings(
        rounds=6, max_depth=4, learning_rate=0.5, min_leaf_rows=5
    ),
    forest=ForestSettings(trees=8, max_depth=10),
    grid=(BoostingSettings(2, 3, 0.5), BoostingSettings(6, 3, 0.5)),
)

_DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "VARCHAR": "string",
}


def table(spark, schema, rows):
    """Create a DataFrame from tuples, or from plain values for a single-column schema."""
    return create_summary_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )


def collect_sorted_rows(df):
    """Collect the rows as a sorted list of tuples."""
    return _sort_rows(df.collect())


def collect_column(df, column):
    """Collect the values of one column or expression in row order."""
    return [value for (value,) in df.select(column).collect()]


def measure_peak_memory(func):
    """Call ``func`` and return its result and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings_of(spark, changed):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            source = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}'")
    return connection


def get_jobs_with_reference_sql():
    """Return ``{name: (job, sql)}`` for every job that has a reference SQL query."""
    jobs = {}
    for module in pkgutil.iter_modules(lintel.queries.__path__, "lintel.queries."):
        if module.name.endswith("_sql") and not module.name.endswith("shared_sql"):
            sql_module = importlib.import_module(module.name)
            job_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, job in inspect.getmembers(job_module, inspect.isfunction):
                if job.__module__ == job_module.__name__ and hasattr(
                    sql_module, name.upper()
                ):
                    jobs[name] = (job, getattr(sql_module, name.upper()))
    return jobs


def assert_matches_sql(df, sql, data_dir):
    """Assert that columns, types and rows match the DuckDB result, within float tolerance."""
    expected = connect_duckdb(data_dir).sql(sql)
    types = [_DUCKDB_TO_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert df.dtypes == list(zip(expected.columns, types, strict=True))
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, within float tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows):
    def sort_key(value):
        rounded = float(f"{value + math.pi:.8g}") if isinstance(value, float) else value
        return value is not None, rounded

    return sorted(map(tuple, rows), key=lambda row: [sort_key(value) for value in row])
