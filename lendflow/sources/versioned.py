"""Versioned Parquet tables with an atomic publish.

Parquet folders cannot be updated in place, and overwriting a folder that the
same plan reads deletes the input before it is consumed. A published table is
therefore a sequence of immutable version folders::

    root/v=00000003/<part>/part-*.parquet     one folder per dataset
    root/v=00000003/_PUBLISHED                 written last, marks the version

A job writes the next version beside the current one, checks what it wrote,
and only then creates the marker; creating one small file is the atomic switch.
Readers take the newest marked version, so a failed or rejected write leaves
the previous version readable. Several datasets (the table, its ledger of
applied request ids, its rejects) commit together in one version. One writer
per table at a time is assumed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER = "_PUBLISHED"
MAIN = "table"


@dataclass
class PublishResult:
    """Outcome of one publish attempt."""

    version: int | None
    published: bool
    rows_written: dict[str, int] = field(default_factory=dict)
    reason: str = ""


class _Fs:
    """Thin access to the Hadoop file system of a path, so the same code runs on HDFS or object stores."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._root = jvm.org.apache.hadoop.fs.Path(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, *parts: str):
        p = self._root
        for part in parts:
            p = self._jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def exists(self, *parts: str) -> bool:
        return bool(self._fs.exists(self.path(*parts)))

    def children(self) -> list[str]:
        if not self._fs.exists(self._root):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._root)]

    def touch(self, *parts: str) -> None:
        self._fs.create(self.path(*parts), False).close()

    def delete(self, *parts: str) -> None:
        self._fs.delete(self.path(*parts), True)


class VersionedTable:
    """A table kept as marked, immutable version folders under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _Fs(spark, self.root)

    def versions(self) -> list[int]:
        """Published versions, oldest first."""
        found = []
        for name in self._fs.children():
            if name.startswith("v=") and self._fs.exists(name, MARKER):
                found.append(int(name[2:]))
        return sorted(found)

    def current_version(self) -> int | None:
        published = self.versions()
        return published[-1] if published else None

    def _folder(self, version: int) -> str:
        return f"v={version:08d}"

    def read(self, part: str = MAIN, schema: StructType | None = None, version: int | None = None) -> DataFrame | None:
        """The dataset ``part`` of the newest (or the given) published version, or None."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        location = f"{self.root}/{self._folder(version)}/{part}"
        if not self._fs.exists(self._folder(version), part):
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(location)

    def history(self, part: str, schema: StructType) -> DataFrame:
        """The rows of ``part`` in all published versions together, for datasets of which each version holds only its new rows."""
        folders = [f"{self.root}/{self._folder(v)}/{part}" for v in self.versions() if self._fs.exists(self._folder(v), part)]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def publish(self, parts: dict[str, DataFrame], check=None, partition_by: list[str] | None = None) -> PublishResult:
        """Write ``parts`` as the next version and mark it published if ``check`` accepts the counts.

        ``check`` receives ``{part: rows written}`` and returns ``(ok, reason)``.
        Rows are counted while they are written (``Observation``), so the data
        is produced once. When the check fails, or a write raises, the staged
        folder this call created is removed and the previous version stays
        current; a raised error propagates.
        """
        current = self.current_version()
        version = 1 if current is None else current + 1
        folder = self._folder(version)
        if self._fs.exists(folder):
            # Leftover of an interrupted attempt: never reuse it.
            taken = [int(n[2:]) for n in self._fs.children() if n.startswith("v=")]
            version = max(taken) + 1
            folder = self._folder(version)
        counts: dict[str, int] = {}
        try:
            for name, frame in parts.items():
                observation = Observation(f"rows_{name}_{version}")
                observed = frame.observe(observation, F.count(F.lit(1)).alias("rows"))
                writer = observed.write.mode("errorifexists")
                if name == MAIN and partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.parquet(f"{self.root}/{folder}/{name}")
                counts[name] = int(observation.get["rows"])
        except Exception:
            self._fs.delete(folder)
            raise
        ok, reason = (True, "") if check is None else check(counts)
        if not ok:
            self._fs.delete(folder)
            return PublishResult(version=current, published=False, rows_written=counts, reason=reason)
        self._fs.touch(folder, MARKER)
        return PublishResult(version=version, published=True, rows_written=counts, reason="")
