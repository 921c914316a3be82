"""The audit of sources against a plain count of all terms."""

import re
from collections import Counter, defaultdict

from lendflow.llm import source_divergence
from lendflow.llm.source_divergence import source_divergence as audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(docs, least_docs, top):
    groups, held = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = TERM.findall((text or "").translate(LOWER))
        groups[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    rows = []

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    for (lang, source), counts in groups.items():
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        whole = sum((c for (x, _), c in groups.items() if x == lang), Counter())

        def share(c, kept=kept):
            total = sum(c[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (c[t] + 2) // total for t in kept}

        p, q = share(counts), share(whole)
        pairs = [(sum(gap(p[t], o[t]) for t in kept), x) for (y, x), c in groups.items() if y == lang and x != source for o in [share(c)]]
        terms = [(gap(p[t], q[t]), t) for t in kept if counts[t] and p[t] > q[t]]
        for part, found, last in (("pair", pairs, None), ("term", terms, top)):
            ordered = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:last]
            rows += [(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(ordered)]
    return sorted(rows)


def table(spark, docs):
    rows = [(i, *d, "own", 7) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string, p int").repartition(3)


def test_random_documents(spark, rng, monkeypatch):
    vocabulary = ["The", "the", "of", "ÉTÉ", "été", "Zeit", "x", "don't", "a1b", "日本", "\U0001f600", "w" * 400]
    docs = [(" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 30]))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "z", None])) for _ in range(300)]
    docs += [(None, "en", "silent"), ("", "fr", "a"), ("rare words", "fr", "b"), ("one", "it", "alone")] + [("the same again", "en", "a")] * 40
    got = sorted(tuple(r) for r in audit(table(spark, docs), least_docs=5, top=3).collect())
    assert got == counted(docs, 5, 3)


def test_many_runs_and_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "PAIRS_AT_ONCE", 7)
    batches = [source_divergence.pa.RecordBatch.from_pylist([{"lang": "en", "source": f"s{i % 5}", "text": "a b c " * 3 + chr(97 + i)}]) for i in range(12)]
    monkeypatch.setattr(source_divergence, "BLOCK_ROWS", 4)
    runs = [b for b in source_divergence._runs(iter(batches))]
    assert len(runs) > 2
    rows = source_divergence.pa.Table.from_batches(runs).sort_by([("lang", "ascending"), ("term", "ascending"), ("source", "ascending")])
    for size in (1, 3, 100):
        kept = source_divergence.pa.Table.from_batches(list(source_divergence._merged(iter(rows.to_batches(max_chunksize=size)), 12))).to_pylist()
        assert {(r["term"], r["source"]): r["n"] for r in kept} == {(t, f"s{s}"): 3 * len(range(s, 12, 5)) + (1 if s == i else 0) for i, t in enumerate("abc") for s in range(5)}
        assert [r["starts"] for r in kept] == [True, False, False, False, False] * 3 and kept[0]["n_lang"] == 37


def test_no_documents(spark):
    assert audit(table(spark, [("x", "en", "a")]).where("doc_id < 0")).count() == 0
