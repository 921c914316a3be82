"""Reading the input tables.

A :class:`Tables` object binds a folder holding one Parquet file (or folder)
per table and hands out DataFrames read with the declared schemas. Nothing is
read until an action runs, so the optimizer still prunes columns and pushes
filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.sources import schemas


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (``name.parquet`` or ``name``)."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(candidate):
        return candidate
    return os.path.join(base_dir, name)


# Paths whose columns were found complete, by application: looking into the files takes a job of its own.
_complete: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema; a column that the files lack is an error, not a column of NULLs."""
    schema, path = schemas.TABLES[name], table_path(base_dir, name)
    checked = (spark.sparkContext.applicationId, path)
    if checked not in _complete:
        missing = {c.lower() for c in schema.names} - {c.lower() for c in spark.read.parquet(path).columns}
        if missing:
            raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
        _complete.add(checked)
    return spark.read.schema(schema).parquet(path)


# Catalog tables up to this many rows are broadcast to the tasks that join them.
DIMENSION_MAX_ROWS = 200_000


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).cliente``."""

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._small: dict[str, bool] = {}

    def dimension(self, name: str, frame: DataFrame | None = None, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
        """Table ``name`` (or ``frame``, derived from it) marked for broadcast if the table is small.

        The table's rows are counted once per accessor; a table above
        ``max_rows`` is joined by shuffle instead, so a catalog that grows
        past expectations cannot exhaust executor memory.
        """
        if name not in self._small:
            self._small[name] = self.get(name).count() <= max_rows
        frame = self.get(name) if frame is None else frame
        return F.broadcast(frame) if self._small[name] else frame

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.base_dir, name)
        return self._frames[name]

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        """A copy of this accessor where ``name`` is replaced by ``frame``."""
        frames = dict(self._frames)
        frames[name] = frame
        copy = Tables(self.spark, self.base_dir, frames)
        copy._small = {k: v for k, v in self._small.items() if k != name}
        return copy

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.get(name)
        raise AttributeError(name)
