"""Removal of benchmark passages from training documents.

Words are runs of digits, letters and characters beyond ASCII, with A-Z
lower-cased. A benchmark item is searched as all its runs of ``window``
consecutive words; an item with fewer words is one phrase. Every word of a
document inside an occurrence is hit.

Method: each shard of documents (about 16 MB of text in a task) gets an
FM-index. All phrases are searched backwards through the ranks of its wavelet
matrix, occurrences are located by sampled suffix positions, and their word
ranges are merged. Only words that stand beside a neighbour as they do in some
item are indexed; no other word can lie in an occurrence. Documents stay in
their partition, so nothing is shuffled.

The phrases travel to the executors in blocks of at most ``BLOCK_BYTES`` of
benchmark text; a larger benchmark takes one more step over the rows for each
block. Null texts have no words and are never hit; repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.fm_index import FmIndex
from lendflow.llm.shared import rebuilt, set_aside, with_columns
from lendflow.llm.words import ALPHANUMERIC, Words, cut_words, slices, split_words

WINDOW = 10
SHARD_BYTES = 16 << 20
BLOCK_BYTES = 32 << 20

FOUND = {"n_words": "long", "hit_ranges": "array<int>", "items": "array<string>"}


@dataclass
class Phrases:
    """The searched phrases of some benchmark items, as numbers of their words."""

    vocabulary: np.ndarray  # sorted word hashes; the word at i has number i + 1
    neighbours: np.ndarray  # sorted pairs of adjacent words
    single: np.ndarray  # by word number: whether it is a phrase of its own
    words: np.ndarray  # a row for each phrase, filled with 0 on the left
    length: np.ndarray
    items: list[list[str]]  # of each phrase

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def pairs(self, numbers: np.ndarray) -> np.ndarray:
        return numbers[:-1] * (len(self.vocabulary) + 1) + numbers[1:]


def phrases_of(items: list[tuple[object, str | None]], window: int = WINDOW) -> Phrases | None:
    """None if no item has a word."""
    words = split_words(pa.array([t for _, t in items], pa.string()), ALPHANUMERIC, lower=True)
    if not len(words):
        return None
    vocabulary, numbers = np.unique(words.hashes(), return_inverse=True)
    found: dict[tuple[int, ...], set[str]] = {}
    neighbours = []
    out = Phrases(vocabulary, np.zeros(0, np.int64), np.zeros(len(vocabulary) + 1, bool), np.zeros(0), np.zeros(0), [])
    for r, (item, _) in enumerate(items):
        own = numbers[words.first[r] : words.first[r + 1]] + 1
        neighbours.append(out.pairs(own))
        if len(own) == 1:
            out.single[own[0]] = True
        for i in range(max(1, len(own) - window + 1) if len(own) else 0):
            found.setdefault(tuple(own[i : i + window].tolist()), set()).add(str(item))
    out.neighbours = np.unique(np.concatenate(neighbours))
    out.words = np.array([(0,) * (window - len(p)) + p for p in found])
    out.length = np.array([len(p) for p in found])
    out.items = [sorted(x) for x in found.values()]
    return out


def occurrences(shard: list[Words], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each phrase found in the shard: the words' slice and place in it, as one running number, and the phrase."""
    symbols, places, base = [], [], 0
    for words in shard:
        numbers = phrases.numbers(words.hashes())
        beside = np.zeros(len(words) + 1, bool)  # whether a word and the one before it stand side by side in an item
        near = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0)) + 1
        row_start = np.zeros(len(words) + 1, bool)
        row_start[words.first] = True
        near = near[~row_start[near]]
        if len(phrases.neighbours):
            pair = numbers[near - 1] * (len(phrases.vocabulary) + 1) + numbers[near]
            beside[near] = phrases.neighbours[np.minimum(np.searchsorted(phrases.neighbours, pair), len(phrases.neighbours) - 1)] == pair
        kept = np.flatnonzero(beside[:-1] | beside[1:] | phrases.single[numbers])
        at = np.arange(len(kept)) + np.cumsum(~beside[kept])  # a 0 goes before each word that does not follow on
        line = np.zeros(at[-1] + 1 if len(at) else 0, np.int64)
        line[at] = numbers[kept]
        place = np.zeros(len(line), np.int64)
        place[at] = kept + base
        symbols.append(line)
        places.append(place)
        base += len(words)
    text, place = np.concatenate([*symbols, [0]]), np.concatenate([*places, [0]])
    if len(text) == 1:
        return (np.zeros(0, np.int64),) * 2
    index = FmIndex(text)
    low, high = index.search(phrases.words)
    count = high - low
    phrase = np.repeat(np.arange(len(low)), count)
    suffix = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    return place[index.locate(suffix)], phrase


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_ranges`` (merged word ranges as from, to, from, to...) and ``items`` (ids found, sorted as strings).

    ``benchmark`` has ``item_id`` and ``text``. Columns of the new names in the
    input are replaced.
    """
    schema = with_columns(docs.schema, FOUND)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    out = docs
    for block in range(blocks):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).select("item_id", "text")
        out = out.mapInArrow(_search(phrases_of([tuple(r) for r in chosen.collect()], window), schema, first=block == 0), schema)
    return out


def _search(phrases: Phrases | None, schema, first: bool):
    def judged(shard: list[tuple[pa.RecordBatch, Words]]) -> Iterator[pa.RecordBatch]:
        place, phrase = occurrences([w for _, w in shard], phrases) if phrases else (np.zeros(0, np.int64),) * 2
        base = 0
        for batch, words in shard:
            here = (place >= base) & (place < base + len(words))
            at, which = place[here] - base, phrase[here]
            base += len(words)
            row = np.searchsorted(words.first, at, "right") - 1
            ranges = [[] for _ in range(len(batch))] if first else [x or [] for x in batch["hit_ranges"].to_pylist()]
            items = [set() for _ in range(len(batch))] if first else [set(x or ()) for x in batch["items"].to_pylist()]
            for r, a, p in zip(row.tolist(), (at - words.first[row]).tolist(), which.tolist(), strict=True):
                ranges[r] += [a, a + int(phrases.length[p])]
                items[r].update(phrases.items[p])
            yield rebuilt(batch, schema, {"n_words": pa.array(np.diff(words.first)), "hit_ranges": pa.array(map(merged, ranges), pa.list_(pa.int32())), "items": pa.array(map(sorted, items), pa.list_(pa.string()))})

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, size = [], 0
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC, lower=True)
            shard.append((batch, words))
            size += len(words.data)
            if size >= SHARD_BYTES:
                yield from judged(shard)
                shard, size = [], 0
        if shard:
            yield from judged(shard)

    return step


def merged(ranges: list[int]) -> list[int]:
    """Ranges, given as from, to, from, to..., in order and joined where they touch."""
    out: list[int] = []
    for a, b in sorted(zip(ranges[::2], ranges[1::2], strict=True)):
        if out and a <= out[-1]:
            out[-1] = max(out[-1], b)
        else:
            out += [a, b]
    return out


def remove_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with the hit words cut out of ``text``; its other columns pass through."""
    hidden, own = set_aside(docs, FOUND)
    found = find_benchmark(hidden, benchmark, window)
    schema = hidden.schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], ALPHANUMERIC)
            texts = batch["text"].to_pylist()
            for r, ranges in enumerate(batch["hit_ranges"].to_pylist()):
                if ranges:
                    texts[r] = cut_words(words, r, np.array(ranges).reshape(-1, 2))[0]
            yield rebuilt(batch, schema, {"text": pa.array(texts, pa.string())})

    return found.mapInArrow(cut, schema).select(*own)
