"""Packing of tokenized documents into sequences of a fixed length.

Minimum bin slack: a document's full windows stand alone, and the remainders
are combined. For each sequence a subset-sum table over the remaining lengths,
one bit for each reachable sum, picks the multiset that comes closest to the
window; the counts are read back from the table and used as often as they last.
What a sequence still lacks is cut off another remainder, so every sequence is
full. Documents are packed within their partition, in pools of bounded size;
what a pool leaves over goes on to the next. A partition's last tokens are cut
into sequences whose lengths are powers of two, which need no padding.

A null text is empty and holds the end token alone. Repeated rows are packed
each on their own, and an empty table gives no sequence. Nothing is shuffled and
sequence ids follow from the partition, so a repeated task gives the same rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from lendflow.llm.tokens import encoder, with_end
from lendflow.llm.words import slices

WINDOW = 2048
POOL_TOKENS = 4 << 20

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def fullest(counts: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``room`` without passing it.

    ``counts`` has (length, available) pairs.
    """
    sums, mask, tables = 1, (1 << (room + 1)) - 1, []
    for length, available in counts:
        if length > room:
            continue
        tables.append((length, sums))
        left, step = min(available, room // length), 1
        while left:
            step = min(step, left)
            sums |= (sums << step * length) & mask
            left, step = left - step, 2 * step
        if sums >> room & 1:
            break
    at, taken = sums.bit_length() - 1, {}
    for length, before in reversed(tables):
        while not before >> at & 1:
            at -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


class Packer:
    """Holds remainders as (length, document, start) and deals them out to sequences."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.left: dict[int, list[tuple[object, int]]] = defaultdict(list)
        self.total = 0

    def add(self, document: object, start: int, length: int) -> None:
        if length:
            self.left[length].append((document, start))
            self.total += length

    def _take(self, length: int) -> tuple[object, int, int]:
        document, start = self.left[length].pop()
        if not self.left[length]:
            del self.left[length]
        self.total -= length
        return document, start, length

    def full_sequences(self) -> Iterator[list[tuple[object, int, int]]]:
        """Sequences of exactly ``window`` tokens, until fewer are left."""
        while self.total >= self.window:
            lengths = sorted(self.left, reverse=True)
            longest = lengths[0]
            counts = [(n, len(self.left[n]) - (n == longest)) for n in lengths]
            chosen = fullest([c for c in counts if c[1]], self.window - longest)
            chosen[longest] = chosen.get(longest, 0) + 1
            for _ in range(min(len(self.left[n]) // k for n, k in chosen.items())):
                sequence = [self._take(n) for n, k in chosen.items() for _ in range(k)]
                lack = self.window - sum(n for _, _, n in sequence)
                while lack and self.left:
                    document, start, length = self._take(max(self.left))
                    part = min(lack, length)
                    sequence.append((document, start, part))
                    self.add(document, start + part, length - part)
                    lack -= part
                if lack:
                    for piece in sequence:
                        self.add(*piece)
                    return
                yield sequence
                if any(len(self.left.get(n, ())) < k for n, k in chosen.items()):
                    break

    def last_sequences(self) -> Iterator[list[tuple[object, int, int]]]:
        """All that is left, in sequences whose lengths are powers of two."""
        while self.total:
            room, sequence = 1 << (self.total.bit_length() - 1), []
            while room:
                document, start, length = self._take(max(self.left))
                part = min(room, length)
                sequence.append((document, start, part))
                self.add(document, start + part, length - part)
                room -= part
            yield sequence


def pack(docs: DataFrame, spec: str, end: int, window: int = WINDOW) -> DataFrame:
    """A row for each piece of a document: its place in the document and in its sequence, and its ids.

    ``ids`` are little-endian unsigned 32-bit numbers; ``doc_tokens`` counts the
    document's ids with the end token.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from packed(batches)
        finally:
            encoder.cache_clear()  # the worker lives on, and later steps need the memory

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(spec), Packer(window)
        sequence_id = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        held = 0

        def place(sequence: list[tuple[object, int, int]]) -> None:
            nonlocal sequence_id
            offset = 0
            for (doc_id, tokens, data), start, length in sequence:
                rows.append((doc_id, start, length, tokens, sequence_id, offset, data[4 * start : 4 * (start + length)]))
                offset += length
            sequence_id += 1

        def placed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(column), kind) for column, kind in zip(zip(*rows), (*[pa.int64()] * 6, pa.binary()))], [x.split()[0] for x in PIECES.split(", ")])
            rows.clear()
            return batch

        for batch in slices(batches):
            ids, bounds = with_end(*encode(batch["text"]), end)
            data = np.ascontiguousarray(ids, "<u4").tobytes()
            for doc_id, a, b in zip(batch["doc_id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                document = (doc_id, b - a, data[4 * a : 4 * b])
                full = (b - a) // window * window
                for start in range(0, full, window):
                    place([(document, start, window)])
                packer.add(document, full, b - a - full)
            held += len(ids)
            if held >= POOL_TOKENS:
                for sequence in packer.full_sequences():
                    place(sequence)
                held = 0
            if rows:
                yield placed()
        for sequences in (packer.full_sequences(), packer.last_sequences()):
            for sequence in sequences:
                place(sequence)
        if rows:
            yield placed()

    return docs.select("doc_id", "text").mapInArrow(step, PIECES)
