"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprint: A-Z is lower-cased, words are runs of anything but ASCII white
space, and each run of ``shingle`` words, repeats included, is hashed with
XXH64 (seed 42). A bit is set if it is set in more than half of the hashes. A
text with fewer words is one shingle; one without words, or null, has
fingerprint zero and links like any other.

Method: a self-join of the binary trie of all distinct fingerprints. Pairs of
nodes are walked down together, adding up the bits in which their paths differ,
and a pair is dropped as soon as that passes the limit. For a limit of k bits
the fingerprints are put into k + 1 tries, each with another of k + 1 separate
blocks of bits on top. Two fingerprints within k bits agree in one block at
least, so in one trie their paths part only below the top block. The subtries
under the top blocks are therefore joined apart from each other, many small ones
in a group, and each fingerprint is sent to k + 1 groups however many there are.
A crowded subtrie is dealt into several parts. A group returns a spanning forest
of its links, not all pairs. Documents with one fingerprint are joined as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendflow.llm.components import connected_components, merge_links
from lendflow.llm.shared import rebuilt, set_aside, stored, with_columns
from lendflow.llm.words import slices

SHINGLE = 3
MAX_BITS = 2
SEED = 42

# Fingerprints in a group of subtries on average, and the most of one subtrie that are kept in one part.
SUBTRIES, GROUP = 2_048, 8_192

# Node pairs walked at a time.
FRONTIER = 1 << 19


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The text's fingerprint as an unsigned number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(x) for x in zip(*(words[i:] for i in range(shingle)))] or [b" ".join(words)]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(runs), 65_536):
        part = runs[at : at + 65_536]
        hashes = np.fromiter(map(xxh64_intdigest, part, repeat(SEED)), np.uint64, len(part))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(runs), bitorder="little").view(np.uint64)[0])


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` and the column ``fingerprint`` (the 64 bits as a signed long)."""
    schema = with_columns(docs.schema, {"fingerprint": "long"})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield rebuilt(batch, schema, {"fingerprint": pa.array(found.view(np.int64))})

    return docs.mapInArrow(add, schema)


def walk_tries(a: np.ndarray, b: np.ndarray | None, max_bits: int, top: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (into ``a`` and ``b``) of values within ``max_bits`` bits, in blocks.

    Both arrays are sorted, unsigned and without repeats; ``b`` None joins ``a``
    with itself, each pair once. A trie node is a range of the sorted values.
    Paths may not part in the first ``top`` bits: of pairs that differ there, some
    are returned and some are not.
    """
    same = b is None
    b = a if same else b
    if not len(a) or not len(b):
        return
    zeros = {id(x): {} for x in (a, b)}

    def middle(values: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        known = zeros[id(values)]
        if bit not in known:
            known[bit] = np.concatenate([[0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1) == 0)])
        return low + known[bit][high] - known[bit][low]

    stack = [(63, np.array([[0], [len(a)], [0], [len(b)], [0]]))]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        leaf = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1) if bit >= 0 else np.ones(pairs.shape[1], bool)
        if leaf.any():
            i, j = pairs[0, leaf], pairs[2, leaf]
            near = (np.bitwise_count(a[i] ^ b[j]) <= max_bits) & ((i < j) if same else True)
            yield i[near], j[near]
            pairs = pairs[:, ~leaf]
        if not pairs.shape[1]:
            continue
        a0, a1, b0, b1, differ = pairs
        am, bm = middle(a, a0, a1, bit), middle(b, b0, b1, bit)
        mirrored = (a0 == b0) & (a1 == b1) if same else np.zeros(len(a0), bool)
        crossed = np.where(mirrored, am, a1)  # a node paired with itself meets its other half once
        down = np.concatenate([np.stack(x) for x in ((a0, am, b0, bm, differ), (am, a1, bm, b1, differ), (a0, am, bm, b1, differ + 1), (am, crossed, b0, bm, differ + 1))], axis=1)
        down = down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= (0 if bit >= 64 - top else max_bits))]
        if down.shape[1]:
            stack.append((bit - 1, down))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all of ``prints`` (distinct ``fingerprint``) within ``max_bits`` bits of each other."""
    top = 64 // (max_bits + 1)
    turned = [
        F.struct(F.lit(i * top).alias("turn"), F.shiftleft("fingerprint", i * top).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - i * top)).alias("value"))
        for i in range(max_bits + 1)
    ]
    tries = prints.select(F.inline(F.array(*turned))).withColumn("subtrie", F.shiftrightunsigned("value", 64 - top))
    crowded = tries.groupBy("turn", "subtrie").agg(F.ceil(F.count("*") / GROUP).alias("parts")).where("parts > 1")
    shared = -1 - F.pmod(F.xxhash64("subtrie"), F.lit(1 + prints.count() // SUBTRIES))
    placed = tries.join(crowded, ["turn", "subtrie"], "left").select(
        "turn",
        "value",
        F.when(F.col("parts").isNull(), shared).otherwise(F.col("subtrie")).alias("place"),
        F.pmod(F.xxhash64("value"), F.coalesce("parts", F.lit(1))).alias("part"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("met"),
    )
    groups = placed.select("turn", "value", "place", F.least("part", "met").alias("i"), F.greatest("part", "met").alias("j"), (F.col("part") <= F.col("met")).alias("first"))

    def link(group: pa.Table) -> pa.Table:
        values, first = group["value"].to_numpy().view(np.uint64), group["first"].to_numpy()
        a, b = np.sort(values[first]), np.sort(values[~first])
        itself = group["i"][0] == group["j"][0]
        both = a if itself else np.concatenate([a, b])
        labels = np.arange(len(both))
        for i, j in walk_tries(a, None if itself else b, max_bits, top):
            labels = merge_links(labels, i, j if itself else j + len(a))
        moved = np.flatnonzero(labels != np.arange(len(both)))
        turn = group["turn"][0].as_py()
        back = (both >> np.uint64(turn) | both << np.uint64(64 - turn)) if turn else both
        return pa.table({"a": back[moved].view(np.int64), "b": back[labels[moved]].view(np.int64)})

    return groups.groupBy("turn", "place", "i", "j").applyInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least doc_id reachable over links."""
    prints = stored(with_fingerprints(docs.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    return prints.join(_groups(prints, "doc_id", max_bits), "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the least doc_id, and one row of it if it repeats."""
    hidden, own = set_aside(docs, {"fingerprint"})
    marked = stored(with_fingerprints(hidden.withColumn("_place", F.monotonically_increasing_id()), shingle).withColumnRenamed("fingerprint", "_print"), "marked")
    rows = marked.select(F.col("_print").alias("fingerprint"), F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_place").alias("rank"))
    kept = _groups(rows, "rank", max_bits).select(F.col("least._place").alias("_place")).distinct()
    return marked.join(kept, "_place", "left_semi").select(*own)


def _groups(rows: DataFrame, rank: str, max_bits: int) -> DataFrame:
    """For each fingerprint the least ``rank`` among all rows whose fingerprints are reachable from it."""
    prints = stored(rows.groupBy("fingerprint").agg(F.min(rank).alias("least")), "distinct-fingerprints")
    groups = stored(connected_components(linked_fingerprints(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint"), "fingerprint-groups")
    joined = prints.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"), "least")
    return joined.select("fingerprint", "component").join(joined.groupBy("component").agg(F.min("least").alias("least")), "component").select("fingerprint", "least")
