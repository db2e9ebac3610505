"""Lookup of a job's input tables by name."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from earlyrisk.errors import MissingTableError
from earlyrisk.session import parallel_map
from earlyrisk.sources.folders import HadoopFolder
from earlyrisk.sources.schemas import validate_schema

Source = str | os.PathLike | Mapping[str, DataFrame]


class Catalog:
    """Input tables, loaded lazily and validated against their declared schemas.

    The source is either a folder containing one ``<table>.parquet`` file or folder
    per table, or a mapping from table name to DataFrame.
    """

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self._source = source
        self._opened: dict[str, DataFrame] = {}

    @property
    def folder(self) -> str | None:
        """The source folder, or ``None`` if the tables were passed as DataFrames."""
        return (
            None
            if isinstance(self._source, Mapping)
            else os.fspath(self._source).rstrip("/")
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.open(name)[name]

    def __contains__(self, name: str) -> bool:
        return (
            name in self._source
            if self.folder is None
            else HadoopFolder(self.spark, self.folder).has(f"{name}.parquet")
        )

    def open(self, *names: str) -> dict[str, DataFrame]:
        """Load and validate several tables concurrently, so that errors surface before processing starts."""
        names_to_load = [
            name for name in dict.fromkeys(names) if name not in self._opened
        ]
        self._opened.update(
            zip(names_to_load, parallel_map(self.spark, self._checked, names_to_load))
        )
        return {name: self._opened[name] for name in names}

    def _checked(self, name: str) -> DataFrame:
        df = self._find(name)
        validate_schema(name, df)
        return df

    def _find(self, name: str) -> DataFrame:
        if self.folder is None:
            if name not in self:
                raise MissingTableError(
                    f"Table {name} is needed, but the source holds only {sorted(self._source)}"
                )
            return self._source[name]
        if name not in self:
            raise MissingTableError(
                f"Table {name} is needed, but {self.folder} holds no {name}.parquet"
            )
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
