"""The prefix tree against a plain walk through all conversations (all turns are made up for the tests)."""

import random
from collections import defaultdict

import pytest

from lendflow.llm.conversation_trie import end_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def walked(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
        ends[tuple(turns)].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    rows = {}
    for path in sorted(members, key=len, reverse=True):
        below = [rows[c] for c in children[path]]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        rows[path] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
    return {
        (min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]), *rows[p], ",".join(map(str, sorted(ends[p]))))
        for p in members
    }


def found(trie) -> set[tuple]:
    ends = defaultdict(list)
    for row in trie.ends.collect():
        ends[row.node].append(row.conv_id)
    rows = trie.nodes.collect()
    got = {(r.conv_id, r.depth, r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_bytes, ",".join(map(str, sorted(ends[r.node])))) for r in rows}
    assert len(got) == len(rows)
    return got


def table(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, TURNS).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def test_random_conversations(spark, rng):
    conversations = {}
    for c in range(120):
        start = rng.choice(list(conversations.values()) or [[]])
        kept = start[: rng.randint(0, len(start))]
        conversations[c * 3] = kept + [(rng.choice(["user", "assistant"]), rng.choice(["é", "no", "yes", ""])) for _ in range(rng.choice([0, 1, 2, 9, 25]))]
    assert found(prefix_trie(*table(spark, conversations))) == walked(conversations)


def test_copies_and_one_very_long_conversation(spark, monkeypatch):
    monkeypatch.setattr("lendflow.operators.running.CROWDED_ROWS", 50)
    same = [("user", "hello"), ("assistant", "hi")]
    conversations = {c: same for c in range(10, 200)} | {5: same[:1], 7: [("user", "on and on")] * 2500, 8: []}
    assert found(prefix_trie(*table(spark, conversations))) == walked(conversations)


def test_nulls_ties_repeats_and_columns_of_the_same_names(spark):
    rows = [(1, None, None, "first"), (1, 0, "user", None), (1, 0, "user", None), (None, 0, "user", "x"), (2, 3, "", "first"), (2, 9, "user", "")]
    turns = spark.createDataFrame([(*r, 4, "own") for r in rows], TURNS + ", node int, depth string")
    conversations = {1: [("", "first"), ("user", ""), ("user", "")], 2: [("", "first"), ("user", "")]}
    assert found(prefix_trie(turns)) == walked(conversations)


def test_no_conversation_gives_no_node(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0


@pytest.mark.parametrize("n", [1, 3000])
def test_digest_of_many_ends(spark, n):
    from hashlib import sha256

    ends = spark.range(n).selectExpr("id * 7 AS conv_id", "struct(id % 1 AS x, 0L AS y) AS node")
    want = sha256(",".join(str(7 * i) for i in range(n)).encode()).hexdigest()
    assert [r.ends_sha256 for r in end_digests(ends).collect()] == [want]
