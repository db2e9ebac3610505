"""SparkSession setup and helpers for shared scratch storage and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from contextvars import ContextVar, copy_context
from functools import cache, wraps
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from earlyrisk.sources.folders import HadoopFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    # Use Kryo because tree training shuffles many small objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Capturing the Python call site of every column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Streaming state grows with the number of enrolments, so keep it off-heap unless the cluster overrides this.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SCRATCH_PREFIX = "earlyrisk-scratch"

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "block_scratch", default=None
)
_scratch_folders: dict[str, str] = {}
_scratch_lock = threading.Lock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the jobs. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("earlyrisk").config(
        map={**SESSION_OPTIONS, **(options or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, default in STATE_STORE_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, default))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder, which must be accessible to all executors.

    It may be unset only in local mode, which falls back to a temporary folder that is deleted on process exit.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share."
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    folder = tempfile.mkdtemp(prefix="earlyrisk-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder for output that has no explicit destination."""
    return f"{get_shared_folder(spark)}/earlyrisk-{name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read it back, truncating the lineage.

    Unlike a cache, the copy survives executor loss. Unlike an RDD checkpoint,
    it is columnar and gives the planner accurate size statistics. It is deleted
    when the process or the enclosing ``short_lived_scratch`` block exits,
    unless ``path`` is a location chosen outside that block.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate files, in a subfolder of the shared folder owned by this process."""
    return f"{_scoped_scratch_folder.get() or get_process_scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate files created inside the ``with`` block on exit."""
    path, cleanup = HadoopFolder(spark, get_shared_folder(spark)).make_disposable(
        _SCRATCH_PREFIX
    )
    token = _scoped_scratch_folder.set(path)
    try:
        yield
    finally:
        _scoped_scratch_folder.reset(token)
        cleanup()


def releases_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Decorate a job to delete its intermediate files when it returns. The job must save its own result."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> Result:
        with short_lived_scratch(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def get_process_scratch_folder(spark: SparkSession) -> str:
    """Return this process's scratch subfolder of the shared folder, which is deleted on process exit."""
    with _scratch_lock:
        shared_folder = get_shared_folder(spark)
        if shared_folder not in _scratch_folders:
            _scratch_folders[shared_folder], cleanup = HadoopFolder(
                spark, shared_folder
            ).make_disposable(_SCRATCH_PREFIX)
            atexit.register(_run_ignoring_disconnect, cleanup)
        return _scratch_folders[shared_folder]


def _run_ignoring_disconnect(action: Callable[[], object]) -> None:
    with suppress(Py4JError, ConnectionError):
        action()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently."""
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> tuple:
    """Run independent steps concurrently and return their results in order."""
    return tuple(parallel_map(spark, lambda step: step(), steps))


def create_small_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model coefficients, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
