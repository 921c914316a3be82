"""The tree of common beginnings of all conversations, for training that computes each shared beginning once.

Every conversation's turns stand side by side in columns, and one SQL ``ROLLUP``
over these columns groups the conversations by all their prefixes together. A
conversation longer than the columns goes on in further rows, each grouped under
the node at which the row before it ended.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.shared import stored
from lendflow.operators.lookups import look_up
from lendflow.operators.running import with_running

# Turns that stand side by side in one row.
WIDTH = 8


@dataclass
class PrefixTrie:
    """``nodes``: one row for each different sequence of first turns; ``ends``: the node (``node``) at which each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The prefix tree of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), from the root, which holds no turn.

    ``nodes`` has these columns: ``node`` and ``parent``, 128-bit hashes of the
    sequences; ``depth``; ``conv_id``, the smallest conversation that begins so,
    whose first ``depth`` turns spell the node; ``parent_conv_id``; ``n_convs``,
    the conversations that begin so; ``n_children``; and of the whole subtree
    ``n_leaves`` and ``saved_bytes``, the text bytes that need no second pass.

    Turns are ordered by ``turn``, null first. Equal numbers follow an order set by
    their content, and repeated rows are turns of their own. A null role or text
    is empty, and rows without ``conv_id`` are left out. ``conversations``
    (``conv_id``) may name some without turns, which end at the root. Without any
    conversation there is no node. Other columns are ignored.
    """
    blocks = stored(_blocks(turns, conversations), "conversation-blocks")
    begun = with_running(blocks, ["conv_id"], F.floor(F.col("block") / 1000), [F.col("block")], {name: (f, F.col(own)) for name, f, own in _RUNNING})
    blocks = begun.select(
        "conv_id",
        "block",
        F.struct((F.col("run_x").bitwiseXOR(F.col("x"))).alias("x"), F.col("run_y").bitwiseXOR(F.col("y")).alias("y")).alias("start"),
        (F.col("run_size") - F.col("size")).alias("before"),
        *[F.get("turns", F.lit(i)).alias(f"t{i + 1}") for i in range(WIDTH)],
    )

    nodes = stored(_rolled_up(blocks, {"conv_id": "min(conv_id)"}), "conversation-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(nodes.join(children, "node", "left").fillna(0, ["n_children"]), "conversation-nodes")

    # The smallest conversation of a node owns it. Each owns the end of its own path, from ``shared`` bytes on, or nothing.
    owners = nodes.groupBy("conv_id").agg(F.min("before").alias("owned_from"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    whole = begun.groupBy("conv_id").agg(F.max("run_size").alias("bytes"))
    shares = whole.join(owners, "conv_id", "left").select("conv_id", F.coalesce("owned_from", "bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    subtrees = _rolled_up(blocks.join(shares, "conv_id"), {"shared": "sum(shared)", "n_leaves": "sum(leaf)"}).select("node", "shared", "n_leaves")

    # What others share below a node: the bytes before each one's own part, less those above the node.
    saved = F.col("shared") - F.col("owned_from") - (F.col("n_convs") - 1) * F.col("before")
    nodes = nodes.join(subtrees, "node").join(owners.select("conv_id", "owned_from"), "conv_id").withColumn("saved_bytes", saved)
    nodes = stored(nodes.select("node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"), "conversation-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = begun.groupBy("conv_id").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y")).select("conv_id", F.struct("x", "y").alias("node"))
    return PrefixTrie(look_up(nodes, "parent", parents), ends)


_RUNNING = [("run_x", F.bit_xor, "x"), ("run_y", F.bit_xor, "y"), ("run_size", F.sum, "size")]


def _blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Rows of up to ``WIDTH`` turns in order, each turn as a hash of its place and content and its text's size."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    read = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("long").alias("size")
    )
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    placed = with_running(read, ["conv_id"], F.coalesce(F.floor(F.col("turn") / 1000), F.lit(-(1 << 62))), order, {"place": (F.sum, F.lit(1))})
    hashed = placed.select("conv_id", "place", *[F.xxhash64(F.lit(seed), "place", "a", "b").alias(name) for seed, name in ((1, "x"), (2, "y"))], "size")
    named = (turns if conversations is None else conversations.select("conv_id").unionByName(turns.select("conv_id"))).where("conv_id IS NOT NULL")
    empty = named.select("conv_id").distinct().select("conv_id", F.lit(0).alias("place"), F.lit(0).alias("x"), F.lit(0).alias("y"), F.lit(0).alias("size"))
    block = F.floor(F.greatest(F.col("place") - 1, F.lit(0)) / WIDTH).alias("block")
    turn = F.when(F.col("place") > 0, F.struct("place", "x", "y", "size"))
    return hashed.unionByName(empty).groupBy("conv_id", block).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("size").alias("size")
    )


def _rolled_up(blocks: DataFrame, measures: dict[str, str]) -> DataFrame:
    """All prefixes of the rows in ``blocks`` as nodes, with ``measures`` over the conversations that begin so."""
    turns = [f"t{i + 1}" for i in range(WIDTH)]
    sums = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    grouped = blocks.sparkSession.sql(
        f"""SELECT start, block, before, {", ".join(turns)}, {WIDTH} - bit_count(grouping_id()) AS level, count(*) AS n_convs, {sums}
            FROM {{blocks}} GROUP BY start, block, before, ROLLUP ({", ".join(turns)})""",
        blocks=blocks,
    )
    last = F.get(F.array(*turns), F.col("level") - 1)
    kept = grouped.withColumn("last", F.when(F.col("level") > 0, last)).where("last IS NOT NULL OR (level = 0 AND block = 0)")

    def joined(part: str) -> F.Column:
        value = F.col(f"start.{part}")
        for t in turns:
            value = value.bitwiseXOR(F.coalesce(f"{t}.{part}", F.lit(0)))
        return value

    node = F.struct(joined("x").alias("x"), joined("y").alias("y"))
    above = F.struct(joined("x").bitwiseXOR(F.col("last.x")).alias("x"), joined("y").bitwiseXOR(F.col("last.y")).alias("y"))
    before = F.col("before") + sum((F.coalesce(f"{t}.size", F.lit(0)) for t in turns), F.lit(0)) - F.coalesce("last.size", F.lit(0))
    depth = F.col("block") * WIDTH + F.col("level")
    return kept.select(node.alias("node"), F.when(F.col("level") > 0, above).alias("parent"), depth.alias("depth"), before.alias("before"), "n_convs", *measures)


# Ids that agree but for this many last bits are joined in one step, so no row grows beyond some kilobytes.
_SPAN_BITS = 10


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``: the SHA-256 of the ids of all conversations that end there, ascending and joined by commas.

    Ids are joined in short spans, and the spans of a node pass through its
    digest one after the other, so that no list of all its ids is ever held.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    spans = ends.groupBy("node", F.shiftright("conv_id", _SPAN_BITS).alias("span")).agg(ids.alias("ids"))
    ordered = spans.repartition("node").sortWithinPartitions("node", "span").select("node.x", "node.y", "ids")
    return ordered.mapInArrow(_digests, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if (x, y) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (x, y), hashlib.sha256(ids.encode())
        yield _rows(done)
    if node:
        yield _rows([(*node, digest.hexdigest())])


def _rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digests = zip(*done) if done else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digests, pa.string())], ["x", "y", "ends_sha256"])
