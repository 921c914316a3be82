"""Repeated passages against a brute-force count of all windows."""

import re
from collections import Counter

import pytest

from lendflow.llm import substring_dedup
from lendflow.llm.substring_dedup import remove_repeats, repeated_in_shard

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute(texts, window):
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(window)}
        out.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return out


def corpus(rng):
    vocabulary = [f"w{i}é" for i in range(300)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    shared, line = text(60), text(20)
    texts = []
    for _ in range(60):
        body = text(rng.choice([0, 5, 30, 80, 200]))
        cut = rng.randint(0, len(body))
        part = shared[rng.randint(0, 20) : rng.randint(40, 60)] if rng.random() < 0.5 else line
        texts.append(" ".join(body[:cut]) + "\n" + "\t ".join(part) + " " + " ".join(body[cut:]))
    return [*texts, texts[0], texts[3] + " end", None, "", " \n", "a " * 500, "b " * 36, "b " * 35, "c " * 35, " ".join(text(40) * 2), "x y " + " ".join(shared)]


@pytest.mark.parametrize("window,phrase", [(35, 16), (10, 4)])
def test_matches_brute_force(spark, documents, rng, window, phrase):
    texts = corpus(rng)
    got = {r.doc_id: r for r in remove_repeats(documents(texts), window, phrase).collect()}
    for i, (n, removed, kept) in enumerate(brute(texts, window)):
        assert (got[i].n_words, got[i].n_removed, WORD.findall(got[i].text or "")) == (n, removed, kept), i


def test_automata_stay_small(spark, documents, rng, monkeypatch):
    # A line in many surroundings, and now and then with the same ones: one anchor gathers them all.
    line = [f"l{i}" for i in range(20)]
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    sides = [(text(20), text(20)) for _ in range(80)]
    texts = [" ".join(text(5) + before + line + after + text(5)) for before, after in sides + [(sides[i][0], text(20)) for i in range(9)] + sides[:3]] + corpus(rng)

    def small(shard, window):
        assert len(shard) <= 10
        return repeated_in_shard(shard, window)

    monkeypatch.setattr(substring_dedup, "CROWDED", 10)
    monkeypatch.setattr(substring_dedup, "COMMON_SHARE", 1)
    monkeypatch.setattr(substring_dedup, "repeated_in_shard", small)
    got = {r.doc_id: r for r in remove_repeats(documents(texts)).collect()}
    for i, (n, removed, kept) in enumerate(brute(texts, 35)):
        assert (got[i].n_words, got[i].n_removed, WORD.findall(got[i].text or "")) == (n, removed, kept), i


def test_repeated_rows_nulls_and_other_columns(spark):
    long = " ".join(f"v{i}" for i in range(50))
    rows = [(None, long, 1), (None, long, 1), (7, "short text", 2), (7, None, 3), (None, None, 4)]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert sorted((r.n_words, r.n_removed, r.text or "") for r in got) == [(0, 0, ""), (0, 0, ""), (2, 0, "short text"), (50, 50, ""), (50, 50, "")]
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shard_counts_copies():
    a, b = b"1 2 3 4 5", b"9 2 3 4 8"
    assert repeated_in_shard([(a, 1), (b, 1)], 3) == [[1, 4], [1, 4]]
    assert repeated_in_shard([(a, 2), (b, 1)], 4) == [[0, 5], []]
