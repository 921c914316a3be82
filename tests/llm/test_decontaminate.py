"""Benchmark passages in documents against a plain search of every window."""

import re

import numpy as np
import pytest

from lendflow.llm import decontaminate
from lendflow.llm.decontaminate import find_benchmark, remove_benchmark
from lendflow.llm.fm_index import FmIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(texts, items, window=10):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(str(item))
    for text in texts:
        w, hit, ids = words_of(text), set(), set()
        for i in range(len(w)):
            for n in range(1, window + 1):
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    ids |= windows[tuple(w[i : i + n])]
        yield len(w), hit, sorted(ids)


def test_index_finds_every_occurrence(rng):
    text = np.array([rng.choice([0, 1, 2, 3, 1, 2]) for _ in range(400)] + [1, 2] * 40 + [0])
    phrases = np.array([[0, 0, 1], [0, 1, 2], [1, 2, 1], [3, 3, 3], [2, 1, 9]])
    index = FmIndex(text)
    low, high = index.search(phrases)
    for p, a, b in zip(phrases, low, high):
        p = p[p > 0]
        want = [i for i in range(len(text)) if list(text[i : i + len(p)]) == list(p)]
        assert sorted(index.locate(np.arange(a, b))) == want


@pytest.mark.parametrize("block,shard", [(32 << 20, 16 << 20), (300, 1)])
def test_matches_brute_force(spark, documents, rng, monkeypatch, block, shard):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
    vocabulary = ["the", "Of", "is", "é2", *(f"w{i}" for i in range(40))]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(text(rng.choice([11, 25, 40])))) for i in range(12)] + [(100, "Only, Four short words"), (101, "Lone"), (102, None), (103, "..."), (3, "the the is of")]
    texts = []
    for _ in range(60):
        part = words_of(rng.choice(items)[1])
        cut = rng.randint(0, max(0, len(part) - 5))
        texts.append(" ".join(text(rng.randint(0, 30))) + " - " + ", ".join(part[cut : cut + rng.randint(5, 40)]) + "\n" + " ".join(text(rng.randint(0, 30))))
    texts += [None, "", "!!!", "lone", "a LONE b lone", items[0][1].upper()]
    docs, bench = documents(texts), spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = {r.doc_id: r for r in find_benchmark(docs, bench).collect()}
    kept = {r.doc_id: r.text for r in remove_benchmark(docs, bench).collect()}
    for i, (n, hit, ids) in enumerate(brute(texts, items)):
        spans = got[i].hit_ranges
        assert (got[i].n_words, {x for a, b in zip(spans[::2], spans[1::2]) for x in range(a, b)}, got[i].items) == (n, hit, ids), i
        assert words_of(kept[i]) == [w for k, w in enumerate(words_of(texts[i])) if k not in hit]


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "some words", "x")], "doc_id long, text string, items string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark(docs, none).first().items == []
    assert remove_benchmark(docs, none).first() == (1, "some words", "x")
    assert find_benchmark(docs.limit(0), none).count() == 0
