"""Words of a whole Arrow text column as NumPy arrays: byte spans, hashes and sliding windows.

Texts are cut at the byte level, which is exact for UTF-8 as long as the
separators are ASCII. Work happens on slices of about one megabyte, so memory
does not grow with the Arrow batch; a longer text is a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

# Word bytes: all but space and the control characters tab to carriage return.
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Word bytes: digits, letters and every byte of a character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_WORD = 2**64 - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    factors = np.full(n, _BASE, np.uint64)  # never mixed with signed numbers, which would make them floats
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWER = _powers(64)


@dataclass
class Words:
    """The words of consecutive texts: ``first[r]`` is the index of row r's first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def distinct(self) -> tuple[list[bytes], np.ndarray]:
        """Each different word once, and for every word its place among them; what stands between words may be among them too."""
        edges = np.stack([self.start, self.end], axis=1).ravel().astype(np.int64)
        column = pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(self.data)]).dictionary_encode()
        found, bounds = utf8(column.dictionary)
        raw, bounds = found.tobytes(), bounds.tolist()
        return [raw[a:b] for a, b in zip(bounds, bounds[1:])], column.indices.to_numpy()[::2]

    def hashes(self) -> np.ndarray:
        """One 64-bit hash for each word, equal for equal words."""
        if not len(self):
            return np.zeros(0, np.uint64)
        global _POWER
        size = self.end - self.start
        if size.max() > len(_POWER):
            _POWER = _powers(int(size.max()))
        at = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(at, size)
        letters = self.data[place + np.repeat(self.start, size)]
        return mix(np.add.reduceat(_BYTE[letters] * _POWER[place], at))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column and where each row starts in them; a null is an empty text."""
    column = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, np.uint8)[bounds[0] : bounds[-1]] if body is not None and bounds[-1] > bounds[0] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of ``word_bytes`` in each text; ``lower`` maps A-Z to a-z first."""
    data, bounds = utf8(texts)
    if lower:
        data = LOWER[data]
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(data, start, end, np.searchsorted(start, bounds))


def rolling(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive words, by the run's first word."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, at, width, part = np.zeros(count, np.uint64), 0, 1, hashes
    while True:
        factor = np.uint64(pow(_BASE, width, _WORD + 1))
        if size & width:
            out = out * factor + part[at : at + count]
            at += width
        if 2 * width > size:
            return out
        part = part[:-width] * factor + part[width:]
        width *= 2


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each run of ``size`` consecutive values."""
    width = 1
    least = values
    while 2 * width <= size:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = size - width
    return np.minimum(least[: len(least) - rest], least[rest:]) if rest else least


def cut_words(words: Words, row: int, ranges: np.ndarray) -> tuple[str, int]:
    """Row ``row``'s text without the words in ``ranges`` (from, to pairs within the row, which may overlap), and their number.

    Words that stay keep what stands between them; a removed word takes along
    what follows it.
    """
    first, after = words.first[row], words.first[row + 1]
    change = np.zeros(after - first + 1, np.int64)
    np.add.at(change, ranges[:, 0], 1)
    np.add.at(change, ranges[:, 1], -1)
    gone = np.cumsum(change)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gone, [True]]))) + first
    kept = [words.data[words.start[a] : words.start[b] if b < after else words.end[b - 1]].tobytes() for a, b in edges.reshape(-1, 2)]
    return b"".join(kept).decode(), int(gone.sum())


def _give_back_memory() -> None:
    """Return what was freed to the system: a worker lives on after its task, beside the workers of later steps."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` bytes of ``column``; memory freed on the way is given back at the end."""
    for batch in batches:
        texts = batch.column(column)
        if not len(texts):
            continue
        _, bounds = utf8(texts)
        at = 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
    _give_back_memory()
