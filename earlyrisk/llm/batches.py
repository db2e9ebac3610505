"""Helpers for running NumPy code over Arrow batches on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import earlyrisk
from earlyrisk.llm.ragged import chunk_bounds
from earlyrisk.session import get_process_scratch_folder
from earlyrisk.sources.folders import HadoopFolder

Columns = Mapping[str, np.ndarray | pa.Array | list]

# Intermediate arrays are many times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 1024

_ARCHIVE_NAME = "earlyrisk-code.zip"
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors through the shared scratch folder, once per application."""
    sc = spark.sparkContext
    package_dir = Path(earlyrisk.__file__).parent
    with _ship_lock:
        # If the package isn't a directory, it was submitted as an archive that Spark has already distributed.
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = HadoopFolder(
            spark, f"{get_process_scratch_folder(spark)}/{sc.applicationId}"
        )
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)


def to_valid_utf8(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing invalid byte sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def document_key(*content_cols: Column) -> Column:
    """Build a key that sorts by ``doc_id`` and uses a content hash to distinguish null or duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(*content_cols).alias("variant"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def slice_by_bytes(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Return slices of whole rows, each about ``slice_bytes`` in size. Structs are sized by their first field."""
    values = values.field(0) if pa.types.is_struct(values.type) else values
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    sizes = sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    return [slice(*bounds) for bounds in chunk_bounds(sizes, slice_bytes)]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        return (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )

    return pa.record_batch([to_arrow_array(field) for field in schema], schema=schema)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``input_col``. No other column leaves the JVM."""
    ship_package(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def compute_in_slices(values: pa.Array) -> pa.Array:
        batches = [
            to_record_batch(func(values[row_slice]), schema)
            for row_slice in slice_by_bytes(values, slice_bytes)
        ]
        return pa.chunked_array(
            [batch.to_struct_array() for batch in batches], pa.struct(schema)
        ).combine_chunks()

    # Wrap the UDF in a generator (explode) so that a filter on its results cannot make Spark evaluate it twice.
    result = explode(array(arrow_udf(compute_in_slices, ddl)(input_col)))
    temp_col = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_col, result)
        .withColumns({field: col(temp_col)[field] for field in schema.names})
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    ddl: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition and return the rows it yields."""
    ship_package(df.sparkSession)
    schema = ddl_to_arrow_schema(ddl)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (to_record_batch(columns, schema) for columns in func(batches))

    return df.mapInArrow(map_partition, ddl)


def repartition_round_robin(
    df: DataFrame, group_id_col: str, n_groups: int, max_groups_per_task: int = 1
) -> DataFrame:
    """Assign groups to partitions round-robin by the zero-based int ``group_id_col``; grouping by it then needs no shuffle.

    Hash partitioning would give some tasks several groups and others none. More partitions than
    ``spark.sql.shuffle.partitions`` are used if a task would otherwise exceed ``max_groups_per_task``.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        max(min(n_groups, shuffle_partitions), -(-n_groups // max_groups_per_task)),
        group_id_col,
    )


def map_groups(
    keys: list[str], func: Callable[..., Columns], ddl: str, *dfs: DataFrame
) -> DataFrame:
    """Apply ``func`` to each group of one DataFrame, or each cogroup of two. The caller must bound the group size."""
    ship_package(dfs[0].sparkSession)
    schema = ddl_to_arrow_schema(ddl)
    grouped = [df.groupBy(*keys) for df in dfs]

    def to_arrow_table(columns: Columns) -> pa.Table:
        return pa.Table.from_batches(
            [to_record_batch(columns, schema)] if columns else [], schema
        )

    if len(grouped) == 1:
        return grouped[0].applyInArrow(lambda group: to_arrow_table(func(group)), ddl)
    return (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(lambda left, right: to_arrow_table(func(left, right)), ddl)
    )
