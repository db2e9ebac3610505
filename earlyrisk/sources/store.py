"""Versioned output tables with atomic commits.

A job writes plain Spark output to a new version folder and then registers that
folder in a small JSON commit record. Readers use the latest record, so they never
see a partial commit, and a restarted job can tell which work is complete::

    <root>/<table>/table_version=00000003-1f0c9a7b/part-....parquet
    <root>/_commits/00000003.json

Nothing is overwritten or deleted; ``superseded_folders`` lists the folders that
are safe to remove. A store supports only one writer process at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array, col, desc, expr, rank
from pyspark.sql.types import StructType

from earlyrisk.errors import MissingTableError
from earlyrisk.session import new_output_path
from earlyrisk.sources.folders import HadoopFolder

# When a table has more versions than this, the newest ones are compacted.
MAX_VERSIONS = 12

_VERSION_COLUMN = "table_version"


def course_partition_exprs(prefix: str = "") -> dict[str, str]:
    """Return ``groups`` expressions that let lookups prune by course; ``prefix`` qualifies the course code columns."""
    return {
        f"{code}_group": f"pmod(hash({prefix}code_{code}), 1024)"
        for code in ("presentation", "module")
    }


@dataclass(frozen=True)
class _TableMetadata:
    versions: list[str] = field(default_factory=list)
    schema: dict[str, Any] | None = None
    keys: list[str] = field(default_factory=list)
    partition_by: list[str] = field(default_factory=list)
    groups: dict[str, str] = field(default_factory=dict)


class TableStore:
    """Named tables under one root folder, updated through atomic commits.

    If ``root`` is omitted, the store uses a new folder in the cluster's shared storage.

    Attributes:
        notes: Metadata that jobs record with their commits, such as the loads applied so far.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_output_path(spark, "output")).rstrip("/")
        self.notes: dict[str, Any] = {}
        self._tables: dict[str, _TableMetadata] = {}
        self._records = HadoopFolder(spark, f"{self.root}/_commits")
        self._sequence = 0
        self._lock = threading.Lock()
        self.refresh()

    def refresh(self) -> None:
        """Load the latest commit, picking up changes made by another process."""
        with self._lock:
            # Commits are numbered consecutively, so an exponential search finds the latest in a few existence checks.
            previous_sequence, step = self._sequence, 1
            while step:
                if self._records.has(_commit_file_name(self._sequence + step)):
                    self._sequence += step
                    step *= 2
                else:
                    step //= 2
            if self._sequence > previous_sequence:
                record = json.loads(
                    self._records.read_text(_commit_file_name(self._sequence))
                )
                self.notes = record["notes"]
                self._tables = {
                    name: _TableMetadata(**table)
                    for name, table in record["tables"].items()
                }

    def has(self, name: str) -> bool:
        return name in self._tables

    def folder(self, name: str) -> str:
        """Return the path of the latest version of ``name``."""
        return self._folder(name, self._table(name).versions[-1])

    def superseded_folders(self) -> list[str]:
        """List the version folders that were replaced or never committed. Call only while no job is writing."""
        superseded = []
        for name, table in self._tables.items():
            table_folder = HadoopFolder(self.spark, f"{self.root}/{name}")
            version_paths = {
                f"{table_folder.path}/{entry}"
                for entry in table_folder.names()
                if entry.startswith(_VERSION_COLUMN)
            }
            superseded += sorted(
                version_paths
                - {self._folder(name, version) for version in table.versions}
            )
        return superseded

    def read(
        self,
        name: str,
        matching: DataFrame | None = None,
        groups: Sequence[list[int]] = (),
    ) -> DataFrame:
        """Read the table's current rows.

        ``matching`` holds some or all of the key columns and filters the rows
        to those keys before the versions of an upserted table are merged. If the
        table has groups, those that the keys don't map to are pruned. This requires
        a scan of ``matching``, unless its ``touched_groups`` are passed as ``groups``.
        """
        return self._scan(name, self._table(name), matching, groups)

    def touched_groups(self, name: str) -> Column:
        """Return an aggregate expression that collects the distinct groups a set of table keys maps to."""
        return array(
            *[
                expr(f"collect_set({group_sql})")
                for group_sql in self._table(name).groups.values()
            ]
        )

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table with ``rows`` and return the stored result."""
        with self.commit() as commit:
            commit.replace(name, rows)
        return self.read(name)

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Yield a commit whose writes are published atomically with ``notes`` if the block succeeds."""
        commit = Commit(self, self._sequence + 1)
        yield commit
        self._publish(commit.changed, notes)

    def note(self, **notes: Any) -> None:
        """Commit ``notes`` without changing any table."""
        self._publish({}, notes)

    def _publish(
        self, changed_tables: dict[str, _TableMetadata], notes: dict[str, Any]
    ) -> None:
        with self._lock:
            tables = {**self._tables, **changed_tables}
            all_notes = {**self.notes, **notes}
            record = {
                "notes": all_notes,
                "tables": {name: asdict(table) for name, table in tables.items()},
            }
            self._records.write_text(
                _commit_file_name(self._sequence + 1), json.dumps(record)
            )
            self._sequence, self._tables, self.notes = (
                self._sequence + 1,
                tables,
                all_notes,
            )

    def _table(self, name: str) -> _TableMetadata:
        if name not in self._tables:
            raise MissingTableError(f"{self.root} holds no finished table {name}")
        return self._tables[name]

    def _folder(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/{_VERSION_COLUMN}={version}"

    def _scan(
        self,
        name: str,
        table: _TableMetadata,
        matching: DataFrame | None = None,
        groups: Sequence[list[int]] = (),
    ) -> DataFrame:
        schema = StructType.fromJson(table.schema)
        columns = schema.fieldNames()
        for group in table.groups:
            schema.add(group, "integer")
        reader = self.spark.read.schema(schema.add(_VERSION_COLUMN, "string")).option(
            "basePath", f"{self.root}/{name}"
        )
        rows = reader.parquet(
            *[self._folder(name, version) for version in table.versions]
        )
        if matching is not None and table.groups:
            selected_groups = (
                groups or matching.select(self.touched_groups(name)).first()[0]
            )
            for group, bucket_ids in zip(table.groups, selected_groups):
                rows = rows.filter(col(group).isin(bucket_ids))
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if table.keys and len(table.versions) > 1:
            version_window = Window.partitionBy(*table.keys).orderBy(
                desc(_VERSION_COLUMN)
            )
            rows = rows.withColumn("_age", rank().over(version_window)).filter(
                "_age = 1"
            )
        return rows.select(*columns)


class Commit:
    """The staged writes of one commit. Each write returns its rows, read back from storage.

    ``groups`` maps column names to SQL expressions that assign each row to one of a bounded
    number of integer buckets. Output is partitioned by the first and sorted by the rest.
    """

    def __init__(self, store: TableStore, sequence: int):
        self.changed: dict[str, _TableMetadata] = {}
        self._store = store
        self._sequence = sequence

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the table's entire contents with ``rows``."""
        return self._write(name, rows, _TableMetadata())

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        groups: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append ``rows`` to the table."""
        return self._extend(
            name,
            rows,
            _TableMetadata(partition_by=list(partition_by), groups=dict(groups or {})),
        )

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        keys: Sequence[str],
        groups: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Upsert ``rows``, replacing all stored rows with the same keys.

        Only the given rows are written, so the cost scales with the size of the change.
        """
        return self._extend(
            name, rows, _TableMetadata(keys=list(keys), groups=dict(groups or {}))
        )

    def replace_folder(self, name: str) -> str:
        """Return a new version path that replaces ``name``, for content other than Parquet rows."""
        self.changed[name] = _TableMetadata([self._new_version()])
        return self._store._folder(name, self.changed[name].versions[0])

    def _current(self, name: str) -> _TableMetadata:
        return (
            self.changed.get(name) or self._store._tables.get(name) or _TableMetadata()
        )

    def _new_version(self) -> str:
        return f"{self._sequence:08d}-{uuid.uuid4().hex[:8]}"

    def _extend(self, name: str, rows: DataFrame, layout: _TableMetadata) -> DataFrame:
        written_df = self._write(
            name, rows, replace(layout, versions=self._current(name).versions)
        )
        table = self._current(name)
        if len(table.versions) > MAX_VERSIONS:
            # Compact an older version only once the newer ones total half its size, so old data is rarely rewritten.
            sizes = [
                HadoopFolder(
                    self._store.spark, self._store._folder(name, version)
                ).size()
                for version in table.versions
            ]
            compact_from = len(sizes) - 2
            while compact_from and sizes[compact_from - 1] <= 2 * sum(
                sizes[compact_from:]
            ):
                compact_from -= 1
            compacted_df = self._store._scan(
                name, replace(table, versions=table.versions[compact_from:])
            )
            self._write(
                name,
                compacted_df,
                replace(table, versions=table.versions[:compact_from]),
            )
        return written_df

    def _write(
        self, name: str, rows: DataFrame, base_table: _TableMetadata
    ) -> DataFrame:
        version = self._new_version()
        groups = list(base_table.groups)
        table = replace(
            base_table,
            versions=[*base_table.versions, version],
            schema=rows.schema.jsonValue(),
        )
        if groups:
            rows = rows.withColumns(
                {group: expr(group_sql) for group, group_sql in table.groups.items()}
            )
            rows = rows.sortWithinPartitions(groups)
        rows.write.partitionBy(*table.partition_by, *groups[:1]).parquet(
            self._store._folder(name, version)
        )
        self.changed[name] = table
        return self._store._scan(name, replace(table, versions=[version]))


def _commit_file_name(sequence: int) -> str:
    return f"{sequence:08d}.json"
