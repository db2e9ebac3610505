"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from earlyrisk.columns import ID_COL
from earlyrisk.session import create_small_df
from earlyrisk.sources.folders import HadoopFolder
from earlyrisk.sources.schemas import SCHEMAS, to_ddl
from earlyrisk.sql import load_standalone_sql

Rows = Sequence[Sequence[object]]

# Disable partition coalescing and automatic broadcast joins so that small inputs shuffle as they would on a cluster.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}


class Stop(Exception):
    """Raised to simulate a job being killed."""


def fail_before_commit() -> AbstractContextManager:
    """Return a context manager that fails a job after its files are written but before they are committed."""
    return patch.object(HadoopFolder, "write_text", side_effect=Stop)


def write_table(path: Path, table_name: str, rows: Rows) -> None:
    """Write rows to a single Parquet file. Values must be in the schema's column order."""
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(SCHEMAS[table_name].items())
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_tables(data_dir: Path, tables: Mapping[str, Rows]) -> str:
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def to_dataframes(
    spark: SparkSession, tables: Mapping[str, Rows]
) -> dict[str, DataFrame]:
    return {
        name: create_small_df(spark, rows, to_ddl(SCHEMAS[name]))
        for name, rows in tables.items()
    }


def sort_rows(rows: Iterable[Sequence[object]]) -> list[tuple]:
    """Sort rows by their non-float values first, so that floating-point error does not affect the order."""

    def sort_key(row: tuple) -> list:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return [
            exact_values,
            [
                f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
                for value in row
            ],
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_same_rows(
    actual: Iterable[Sequence[object]], expected: Iterable[Sequence[object]]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                conn.read_parquet(str(path)).create_view(name)
        return conn.sql(sql).to_arrow_table()


def compute_sql_features(data_dir: str) -> pd.DataFrame:
    """Compute the feature table in DuckDB, indexed by enrolment id."""
    return (
        run_sql(load_standalone_sql("enrolment_features"), data_dir)
        .to_pandas()
        .set_index(ID_COL)
    )


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that the result has the same column names, types and rows as the SQL query's output."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def pairwise_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing every positive example with every negative one."""
    labels = np.array(list(labels))
    scores = np.array(list(scores), dtype=float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def run_jobs_concurrently(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future[pa.Table]]:
    """Run jobs in a thread pool, as one small job leaves most cores idle. Errors are raised by each future's ``result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: job().toArrow())
            for name, job in jobs.items()
        }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def measure_bytes_read(spark: SparkSession, job: Callable[[], object]) -> int:
    """Return the number of bytes a local session reads from files while running the job."""
    file_system_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")

    def get_total_bytes_read() -> int:
        return sum(stats.getBytesRead() for stats in file_system_cls.getAllStatistics())

    bytes_before = get_total_bytes_read()
    job()
    return get_total_bytes_read() - bytes_before


@contextmanager
def losing_the_executor(
    spark: SparkSession, losses: int = 10, seconds_between: float = 0.4
) -> Iterator[None]:
    """Simulate repeated executor loss by dropping the local executor's shuffle outputs and cached RDD blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss() -> None:
        for _ in range(losses):
            if stop_event.wait(seconds_between):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs().keySet()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=simulate_executor_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
