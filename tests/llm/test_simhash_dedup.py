"""Fingerprints and groups against plain loops over all pairs."""

import re

import numpy as np
import pytest
from xxhash import xxh64

from lendflow.llm import simhash_dedup
from lendflow.llm.simhash_dedup import fingerprint, keep_one_of_each, near_duplicates, walk_tries


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(prints):
    label = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def test_fingerprint_bits(rng):
    for n in (0, 1, 2, 3, 4, 700):
        text = " ".join(rng.choice(["Ab", "É", "c d", "x,", "\x1c"]) for _ in range(n)) + "\n"
        assert fingerprint(text) == slow_fingerprint(text)
    assert fingerprint(None) == 0


@pytest.mark.parametrize("frontier", [8, 1 << 19])
def test_trie_walk_finds_all_pairs(rng, monkeypatch, frontier):
    monkeypatch.setattr(simhash_dedup, "FRONTIER", frontier)
    near = [rng.getrandbits(64) for _ in range(20)]
    values = np.unique(np.array([v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in near for _ in range(12)], np.uint64))
    a, b = values[::2], values[1::2]
    found = {(int(i), int(j)) for x, y in walk_tries(values, None, 2) for i, j in zip(x, y)}
    assert found == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 2}
    crossed = {(int(i), int(j)) for x, y in walk_tries(a, b, 2) for i, j in zip(x, y)}
    assert crossed == {(i, j) for i in range(len(a)) for j in range(len(b)) if int(a[i] ^ b[j]).bit_count() <= 2}


@pytest.mark.parametrize("subtries,group", [(2048, 8192), (4, 3)])
def test_groups(spark, documents, rng, monkeypatch, subtries, group):
    monkeypatch.setattr(simhash_dedup, "SUBTRIES", subtries)
    monkeypatch.setattr(simhash_dedup, "GROUP", group)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(300)]
        for _ in range(5):
            texts.append(" ".join(words))
            words = [*words]
            words[rng.randrange(300)] = "new"
    texts += [None, "", "A b", "a B", texts[0].upper()]
    want = groups_of([slow_fingerprint(t) for t in texts])
    got = {r.doc_id: r for r in near_duplicates(documents(texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == want
    assert all(got[i].fingerprint == f"{slow_fingerprint(t):016x}" for i, t in enumerate(texts))
    kept = keep_one_of_each(documents(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want)) and kept.columns == documents(texts).columns


@pytest.mark.parametrize("group", [8192, 5])
def test_links_join_all_that_differ_in_up_to_two_bits(spark, rng, monkeypatch, group):
    monkeypatch.setattr(simhash_dedup, "SUBTRIES", 16)
    monkeypatch.setattr(simhash_dedup, "GROUP", group)
    values = []
    for _ in range(60):
        value = rng.getrandbits(64)
        values += [value, value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)), value ^ (1 << rng.randrange(64)) ^ (7 << rng.randrange(60))]
    values = sorted({*values, 0, 3, 1 << 63, 2**64 - 1})
    place = {v: i for i, v in enumerate(values)}
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "fingerprint long")
    label = list(range(len(values)))
    links = [(place[r.a % 2**64], place[r.b % 2**64]) for r in simhash_dedup.linked_fingerprints(prints).collect()]
    for _ in values:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    assert label == groups_of(values)


def test_repeated_rows_and_empty_table(spark):
    rows = [(3, "same text here"), (3, "same text here"), (None, "same text here"), (None, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.component_id for r in near_duplicates(docs).collect()].count(3) == 3
    assert sorted((r.doc_id is None, r.text) for r in keep_one_of_each(docs).collect()) == [(False, "same text here"), (True, "other words")]
    assert near_duplicates(docs.limit(0)).count() == 0
