"""Shared base for streaming jobs: schema-enforced input and exactly-once micro-batch commits.

Rows can arrive months late and must still be counted, so no job sets a watermark.
State is kept small by aggregation instead: it grows with the number of enrolments
and days, not with the number of records.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from earlyrisk.session import materialize, short_lived_scratch
from earlyrisk.sources.schemas import SCHEMAS, to_ddl
from earlyrisk.sources.store import Commit, TableStore


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, using the declared schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder))


def merged_with_stored(
    updates: DataFrame, store: TableStore, table: str, merge_exprs: Mapping[str, str]
) -> DataFrame:
    """Merge each column in ``merge_exprs`` with ``stored_<column>`` using its SQL. The other columns form the join key."""
    if not store.has(table):
        return updates
    key_columns = [name for name in updates.columns if name not in merge_exprs]
    observation = Observation()
    updates = materialize(
        updates.observe(observation, store.touched_groups(table).alias("groups"))
    )
    stored_df = store.read(
        table, matching=updates.select(*key_columns), groups=observation.get["groups"]
    )
    joined_df = updates.join(
        stored_df.selectExpr(
            *key_columns, *[f"{name} as stored_{name}" for name in merge_exprs]
        ),
        key_columns,
        "left",
    )
    return joined_df.selectExpr(
        *key_columns,
        *[
            f"coalesce({sql}, {name}, stored_{name}) as {name}"
            for name, sql in merge_exprs.items()
        ],
    )


class StreamJob(ABC):
    """A streaming query that maintains tables in a store, which also holds its checkpoint.

    Each micro-batch's writes are committed atomically with its batch ID. When Spark
    replays a batch after a restart, the ID shows whether it was already committed.

    Attributes:
        table: The name of the job's output table.
        output_mode: ``update`` if each batch holds the changed rows of a stateful aggregation.
    """

    table: str
    output_mode = "append"

    def __init__(self, stream_df: DataFrame, store: TableStore):
        self.store = store
        self._changes = stream_df

    @abstractmethod
    def apply(self, batch: DataFrame, commit: Commit) -> None:
        """Write the changes from one micro-batch to ``commit``."""

    def result(self) -> DataFrame:
        """Return the output table as of the last committed batch."""
        return self.store.read(self.table)

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="10 minutes"``."""
        writer = self._changes.writeStream.outputMode(self.output_mode).foreachBatch(
            self._apply_once
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.option(
            "checkpointLocation", f"{self.store.root}/_checkpoint"
        ).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self.store.notes.get("last_batch", -1):
            # The batch is already committed, but Spark's state store advances only if it is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(self.store.spark), self.store.commit(
            last_batch=batch_id
        ) as commit:
            self.apply(batch, commit)
