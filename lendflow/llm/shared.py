"""Small helpers of the operators: intermediate tables and Arrow steps that keep a frame's columns."""

from __future__ import annotations

import uuid
from collections.abc import Container

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.session import ensure_checkpoint_dir


# Bytes that a task gathers before it writes them; whole texts would fill a large part of its memory otherwise.
ROW_GROUP = 16 << 20


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what came before, and a frame used twice is computed once.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").option("parquet.block.size", ROW_GROUP).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(*columns: str) -> F.Column:
    """A 64-bit hash that identifies a row by its id and text; rows equal in both share it.

    Ids can be null or repeated, so they can't serve as a join key alone.
    """
    return F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0null")) for c in columns])


def with_columns(schema: T.StructType, added: dict[str, str], dropped: tuple[str, ...] = ()) -> T.StructType:
    """``schema`` without ``dropped`` and with ``added`` at its end; an added name replaces an old one."""
    lost = {x.lower() for x in (*added, *dropped)}
    fields = [f for f in schema.fields if f.name.lower() not in lost]
    return T.StructType(fields + [T.StructField(name, T._parse_datatype_string(kind)) for name, kind in added.items()])


def set_aside(df: DataFrame, names: Container[str]) -> tuple[DataFrame, list[F.Column]]:
    """``df`` with its columns of these names renamed, and what selects all its columns under their own names again."""
    hidden = {c: f"_own_{c}" for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(hidden), [F.col(hidden[c]).alias(c) if c in hidden else F.col(c) for c in df.columns]


def rebuilt(batch: pa.RecordBatch, schema: T.StructType, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch in ``schema``'s order, with ``columns`` put in place of or beside its own."""
    return pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else batch.column(f.name) for f in schema.fields], [f.name for f in schema.fields])
