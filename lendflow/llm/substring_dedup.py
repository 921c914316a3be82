"""Removal of passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document. Every word covered by
a window whose word sequence also starts anywhere else, in the same document or
another, is removed; all windows are judged on the input.

Method: suffix automata of reference shards give each passage's matching
statistics, and spans of at least ``window`` matched words go. To keep this
linear in the corpus, passages meet only the automaton that can match them:

1. Each window is filed under its anchor, the least hash among its 16-word
   phrases. Equal windows have equal anchors, so a window can only repeat
   within its anchor's shard. Consecutive windows with one anchor travel as one
   passage.
2. Phrases that make up more than a 20,000th of the corpus are used as anchors
   only where a window has no other, so a line shared by a third of all
   documents does not gather their surroundings in one shard.
3. Anchors met once are dropped. Equal passages are merged into one with a
   count. Where an anchor has several different passages, its shard's automaton
   is built from them and each is streamed through it.
4. An anchor with more than ``CROWDED`` different passages gets no automaton,
   which would grow with the corpus. Its windows are filed one by one under the
   hash of all their words and counted.

Null and empty texts have no words and stay as they are. Repeated rows are
repeats of each other. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.shared import rebuilt, row_key, stored, with_columns
from lendflow.llm.suffix_automaton import SuffixAutomaton
from lendflow.llm.words import NON_SPACE, Words, cut_words, mix, rolling, slices, sliding_min, split_words
from lendflow.operators.lookups import look_up
from lendflow.operators.running import CROWDED_ROWS, MOST_CROWDED

WINDOW = 35
PHRASE = 16

# A phrase is common from this share of all phrases on, so there are at most 20,000 common ones.
COMMON_SHARE = 1 / 20_000

# Different passages in one automaton at most; each has fewer than two windows' words.
CROWDED = 1_000

# Tasks that share the rows of a very frequent anchor.
PARTS = 64

_PLACE = np.uint64(2**30 - 1)


def common_phrases(docs: DataFrame, phrase: int = PHRASE) -> np.ndarray:
    """Sorted hashes of the phrases that make up ``COMMON_SHARE`` of the corpus or more.

    Only each slice's common phrases are counted, so one just above that share
    can be missed. It then serves as an anchor, if a crowded one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slices(batches):
            words = split_words(batch["text"], NON_SPACE)
            hashes = mix(rolling(words.hashes(), phrase))
            total += len(hashes)
            values, counts = np.unique(hashes, return_counts=True)
            keep = counts >= max(2, COMMON_SHARE * len(hashes))
            yield pa.RecordBatch.from_arrays([pa.array(values[keep].view(np.int64)), pa.array(counts[keep].astype(np.int64))], ["phrase", "n"])
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([total], pa.int64())], ["phrase", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "phrase long, n long").groupBy("phrase").agg(F.sum("n").alias("n")), "phrases")
    total = counts.where("phrase IS NULL").agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("phrase").isNotNull() & (F.col("n") >= max(2, COMMON_SHARE * total))).select("phrase").collect()
    return np.sort(np.array([r[0] for r in found], np.int64).view(np.uint64))


def passages(words: Words, common: np.ndarray, window: int, phrase: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: anchor, hash of the words covered, row, first word in its row, windows."""
    hashes = words.hashes()
    per_row = np.diff(words.first)
    if not len(per_row) or per_row.max() < window:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    phrases = mix(rolling(hashes, phrase))
    order = (phrases >> np.uint64(1)) & ~_PLACE | np.arange(len(phrases), dtype=np.uint64)
    if len(common):
        order[common[np.minimum(np.searchsorted(common, phrases), len(common) - 1)] == phrases] |= np.uint64(1 << 63)
    anchors = (sliding_min(order, window - phrase + 1) & _PLACE).astype(np.int64)
    rows = np.flatnonzero(per_row >= window)
    counts = per_row[rows] - window + 1
    row = np.repeat(rows, counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + words.first[row]
    anchor = anchors[at]
    head = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    size = np.diff(np.append(head, len(at)))
    whole = rolling(hashes, window)
    covered = mix(whole[at[head]] + mix(whole[at[head + size - 1]] + size.astype(np.uint64)))
    return phrases[anchor[head]].view(np.int64), covered.view(np.int64), row[head], at[head] - words.first[row[head]], size


def single_windows(words: Words, row: np.ndarray, start: np.ndarray, size: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Each window of the given runs of windows: hash of its words, row, first word in its row."""
    start = np.repeat(start, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    row = np.repeat(row, size)
    return mix(rolling(words.hashes(), window)[words.first[row] + start]).view(np.int64), row, start


def repeated_in_shard(shard: list[tuple[bytes, int]], window: int) -> list[list[int]]:
    """For each passage (text, copies) the word ranges, as from, to, from, to..., that lie in windows met twice or more."""
    automaton = SuffixAutomaton()
    texts = [text.split() for text, _ in shard]
    for words, (_, copies) in zip(texts, shard, strict=True):
        automaton.add(words, copies)
    automaton.finish()
    found = []
    for words in texts:
        spans: list[int] = []
        for end, (size, count) in enumerate(automaton.matches(words, window), 1):
            if size == window and count > 1:
                if spans and spans[-1] >= end - window:
                    spans[-1] = end
                else:
                    spans += [end - window, end]
        found.append(spans)
    return found


def repeated_ranges(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``row`` (see ``row_key``) and ``cuts``, word ranges as from, to, from, to..., for each document with repeats.

    ``docs`` has the columns ``row`` and ``text``.
    """
    common = common_phrases(docs, phrase)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            anchor, covered, row, start, size = passages(split_words(batch["text"], NON_SPACE), common, window, phrase)
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(covered), batch["row"].take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32))], ["anchor", "passage", "row", "start", "windows"])

    def cut_singly(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = batch["runs"].flatten()
            rows = np.repeat(np.arange(len(batch)), batch["runs"].value_lengths().to_numpy())
            start, size = (runs.field(name).to_numpy().astype(np.int64) for name in ("start", "windows"))
            passage, row, start = single_windows(split_words(batch["text"], NON_SPACE), rows, start, size, window)
            yield pa.RecordBatch.from_arrays([pa.array(passage), batch["row"].take(pa.array(row)), pa.array(start.astype(np.int32))], ["passage", "row", "start"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], NON_SPACE)
            data, wanted = words.data.tobytes(), batch["wanted"]
            out = {"anchor": [], "passage": [], "copies": [], "words": []}
            for r, items in enumerate(wanted.to_pylist()):
                for x in items:
                    at = words.first[r] + x["start"]
                    out["words"].append(data[words.start[at] : words.end[at + x["windows"] + window - 2]])
                    for name in ("anchor", "passage", "copies"):
                        out[name].append(x[name])
            yield pa.RecordBatch.from_arrays([*(pa.array(out[n], pa.int64()) for n in ("anchor", "passage", "copies")), pa.array(out["words"], pa.binary())], list(out))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; a shard can go on in the next batch."""
        shard: list[tuple[int, int, int, bytes]] = []

        def verdict() -> pa.RecordBatch:
            spans = repeated_in_shard([(x[3], x[2]) for x in shard], window)
            return pa.RecordBatch.from_arrays([pa.array([x[0] for x in shard], pa.int64()), pa.array([x[1] for x in shard], pa.int64()), pa.array(spans, pa.list_(pa.int32()))], ["anchor", "passage", "spans"])

        done: list[pa.RecordBatch] = []
        for batch in batches:
            for item in zip(*(batch[n].to_pylist() for n in ("anchor", "passage", "copies", "words")), strict=True):
                if shard and shard[0][0] != item[0]:
                    done.append(verdict())
                    shard = []
                shard.append(item)
            yield from pa.Table.from_batches(done).combine_chunks().to_batches() if done else []
            done = []
        if shard:
            yield verdict()

    runs = docs.select("row", "text").mapInArrow(cut, "anchor long, passage long, row long, start int, windows int")
    known = stored(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors")
    found = stored(_filed_under(runs, known), "passages")
    distinct = found.groupBy("anchor", "passage").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows")).alias("where"))
    distinct = stored(distinct, "distinct-passages")
    several = stored(distinct.groupBy("anchor").count().where("count > 1"), "shared-anchors")
    crowds = several.where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    several = several.where(F.col("count") <= CROWDED).select("anchor")
    wanted = distinct.join(several, "anchor", "left_semi").select("where.row", F.struct("anchor", "passage", "copies", "where.start", "where.windows").alias("x")).groupBy("row").agg(F.collect_list("x").alias("wanted"))
    shards = docs.select("row", "text").join(wanted, "row")
    merged = shards.mapInArrow(texts, "anchor long, passage long, copies long, words binary").groupBy("anchor", "passage").agg(F.max("copies").alias("copies"), F.max("words").alias("words"))
    verdicts = merged.repartition("anchor").sortWithinPartitions("anchor", "passage").mapInArrow(judge, "anchor long, passage long, spans array<int>")
    whole = F.array(F.col("start"), F.col("start") + F.col("windows") + (window - 1))
    crowded = None
    if not crowds.isEmpty():
        marked = stored(look_up(found, "anchor", crowds), "marked-passages")
        crowded, found = marked.where("crowded"), marked.where("crowded IS NULL")
    cuts = found.join(verdicts, ["anchor", "passage"], "left").select("row", F.coalesce(F.transform("spans", lambda x: x + F.col("start")), whole).alias("cut"))
    if crowded is not None:
        runs = crowded.groupBy("row").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
        singly = docs.select("row", "text").join(runs, "row").mapInArrow(cut_singly, "passage long, row long, start int")
        repeated = singly.groupBy("passage").agg(F.count("*").alias("n")).where("n > 1")
        cuts = cuts.union(_filed_under(singly, repeated, "passage").select("row", F.array(F.col("start"), F.col("start") + window)))
    return cuts.where(F.size("cut") > 0).groupBy("row").agg(F.flatten(F.collect_set("cut")).alias("cuts"))


def _filed_under(rows: DataFrame, keys: DataFrame, key: str = "anchor") -> DataFrame:
    """The ``rows`` whose ``key`` is among ``keys``, which count them in ``n``. A key with very many rows is dealt to ``PARTS`` tasks."""
    busiest = keys.where(F.col("n") > CROWDED_ROWS).orderBy(F.col("n").desc()).limit(MOST_CROWDED).select(key, F.lit(PARTS).alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    dealt = rows.join(F.broadcast(busiest), key, "left").withColumn("part", F.pmod(F.xxhash64("row", "start"), parts)).drop("parts")
    copied = keys.join(F.broadcast(busiest), key, "left").select(key, F.explode(F.sequence(F.lit(0).cast("long"), parts.cast("long") - 1)).alias("part"))
    return dealt.join(copied, [key, "part"], "left_semi").select(*rows.columns)


def remove_repeats(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the columns ``n_words`` and ``n_removed``.

    What stays keeps its white space. Columns of these names in the input are
    replaced; all others pass through.
    """
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    cuts = repeated_ranges(keyed.select(F.col("_row").alias("row"), "text"), window, phrase)
    joined = keyed.join(cuts.withColumnsRenamed({"row": "_row", "cuts": "_cuts"}), "_row", "left")
    schema = with_columns(docs.schema, {"n_words": "long", "n_removed": "long"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch["text"], NON_SPACE)
            texts, removed = batch["text"].to_pylist(), np.zeros(len(batch), np.int64)
            for r in np.flatnonzero(batch["_cuts"].is_valid().to_numpy(zero_copy_only=False)):
                texts[r], removed[r] = cut_words(words, r, np.array(batch["_cuts"][r].as_py()).reshape(-1, 2))
            yield rebuilt(batch, schema, {"text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(words.first)), "n_removed": pa.array(removed)})

    return joined.mapInArrow(cut, schema)
