"""Documents as token ids in compressed files, in ascending order of their ids.

A folder holds two Parquet tables. ``frequencies`` has one row for each token
that occurs; all blocks are coded with it. ``blocks`` has independent blocks of
whole documents, each with its documents' ids and lengths, the coded words, and
checkpoints with checksums from which its segments can be decoded in parallel.
Spark commits the files of finished tasks only, so a lost executor leaves none
half written.

A null text is empty and holds the end token alone. Rows without a doc_id come
first; rows that share one keep their own entry each. An empty table gives a
folder without blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm.rans import Coder, frequency_table
from lendflow.llm.shared import stored
from lendflow.llm.tokens import binary_rows, encoder, with_end
from lendflow.llm.words import slices, utf8

# A block ends with the document that takes it to this many tokens.
BLOCK_TOKENS = 1 << 20

BLOCKS = "part int, first long, doc_ids array<long>, lengths array<long>, n_symbols long, lanes int, words binary, states array<binary>, first_words array<long>, checksums array<long>"


def token_ids(docs: DataFrame, spec: str, end: int) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned 16-bit numbers, 32-bit beyond 65,536 tokens)."""

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec)
        for batch in slices(batches):
            ids, bounds = with_end(*encode(batch["text"]), end)
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), binary_rows(ids.astype(encode.width), bounds)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(step, "doc_id long, ids binary")


def write_tokens(docs: DataFrame, path: str, spec: str, end: int) -> None:
    """Write ``docs`` (``doc_id``, ``text``) to the folder ``path``, with the token ``end`` after each document."""
    width = encoder(spec).width

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_values(batch["ids"], width)[0], minlength=len(total))
            found[: len(total)] += total
            total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["token", "n"])

    tokens = stored(token_ids(docs, spec, end), "token-ids")
    counted = tokens.select("ids").mapInArrow(count, "token int, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()  # at most a row for each token of the vocabulary
    counts = np.zeros(max(counted["token"], default=-1) + 1, np.int64)
    counts[counted["token"]] = counted["n"]
    frequencies = frequency_table(counts)
    known = np.flatnonzero(frequencies)
    docs.sparkSession.createDataFrame(list(zip(known.tolist(), frequencies[known].tolist())), "token int, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, first = Coder(frequencies), 0
        doc_ids: list[int | None] = []
        parts: list[np.ndarray] = []
        lengths: list[int] = []

        def block() -> pa.RecordBatch:
            row = {"part": TaskContext.get().partitionId(), "first": first, "doc_ids": doc_ids, "lengths": lengths} | coder.encode(np.concatenate(parts))
            return pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)

        held = 0
        for batch in slices(batches, "ids"):
            ids, bounds = _values(batch["ids"], width)
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                doc_ids.append(doc_id)
                parts.append(ids[a:b])
                lengths.append(b - a)
                held += b - a
                if held >= BLOCK_TOKENS:
                    yield block()
                    first, held, doc_ids, parts, lengths = first + held, 0, [], [], []
        if parts:
            yield block()

    tokens.repartitionByRange("doc_id", F.xxhash64("ids")).sortWithinPartitions("doc_id").mapInArrow(code, BLOCKS).write.parquet(f"{path}/blocks")


_BLOCK_SCHEMA = pa.schema(
    [("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_symbols", pa.int64()), ("lanes", pa.int32())]
    + [("words", pa.binary()), ("states", pa.list_(pa.binary())), ("first_words", pa.list_(pa.int64())), ("checksums", pa.list_(pa.int64()))]
)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit numbers)."""
    table = spark.read.schema("token int, frequency long").parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(max(table["token"], default=-1) + 1, np.uint64)
    frequencies[table["token"]] = table["frequency"]
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    starts, total = {}, 0
    for part, size in sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_symbols")).collect())):  # a row for each file written
        starts[part], total = total, total + size

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for block in (row for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist()):
                bounds = np.concatenate([[0], np.cumsum(block["lengths"])])
                ids = binary_rows(coder.decode_all(block).astype("<u4"), bounds)
                yield pa.RecordBatch.from_arrays([pa.array(block["doc_ids"], pa.int64()), pa.array(bounds[:-1] + block["first"] + starts[block["part"]]), pa.array(np.diff(bounds)), ids], ["doc_id", "start", "n_tokens", "ids"])

    return blocks.mapInArrow(step, "doc_id long, start long, n_tokens long, ids binary")


def _values(ids: pa.Array, width: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a binary column, and where each row's start."""
    data, bounds = utf8(ids)
    return np.frombuffer(data.tobytes(), width), bounds // np.dtype(width).itemsize
