"""Fingerprints of short texts worked out by hand, and links against a comparison of all pairs."""

from itertools import combinations

from pyspark.sql import functions as F

from lendflow.llm.spot_signatures import ANCHORS, fingerprint, likeness, similar_fingerprints, spot_signatures


def chains(text):
    """The word chains of a text, found by walking through its words."""
    words = "".join(c if c.isalpha() or c.isnumeric() else " " for c in (text or "").lower()).split()
    content = [i for i, w in enumerate(words) if w not in ANCHORS]
    starts = [i for k, i in enumerate(content) if i == 0 or i - 1 not in content]
    return {" ".join(words[j] for j in content if j >= i).split()[0:2].__str__() for i in starts}


def test_signatures_of_known_texts(spark, documents):
    texts = ["The old house of the baker, and a DOG", "old house", "OLD house!", "the of and", "", None, "Überall der Straße", "x" * 100_000, "the " * 50_000 + "end"]
    rows = documents(texts).select("doc_id", spot_signatures(F.col("text")).alias("s")).select("doc_id", F.size("s"), fingerprint(F.col("s"))).collect()
    got = {r[0]: (r[1], r[2]) for r in rows}
    assert [got[i][0] for i in range(9)] == [3, 1, 1, 0, 0, 0, 2, 1, 1]
    assert got[1] == got[2] and got[3] == got[5] == (0, "") and len(got[0][1]) == 24


def test_likeness_follows_the_chains(spark, documents, rng):
    vocabulary = ANCHORS[:12] + [f"word{i}" for i in range(9)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(60)]
    docs = documents(texts).select("doc_id", spot_signatures(F.col("text")).alias("s"))
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.doc_id") < F.col("b.doc_id")).select("a.doc_id", "b.doc_id", likeness(F.col("a.s"), F.col("b.s"))).collect()
    for a, b, value in pairs:
        x, y = chains(texts[a]), chains(texts[b])
        assert abs(value - (len(x & y) / len(x | y) if x | y else 1)) < 1e-9


def test_links_match_all_pairs(spark, documents, rng):
    texts = []
    for _ in range(25):
        words = [w for i in range(rng.randint(3, 30)) for w in ("the", f"w{rng.randint(0, 500)}", f"v{rng.randint(0, 500)}")]
        texts.append(" ".join(words))
        for _ in range(3):
            changed = list(words)
            changed[rng.randrange(len(words))] = "other"
            texts.append(" ".join(changed))
        texts.append(texts[-1])
    texts += ["", None, "the of"]
    links, classes = similar_fingerprints(documents(texts))
    class_of = {r.doc_id: r.class_id for r in classes.collect()}
    sets = {i: chains(t) for i, t in enumerate(texts)}
    assert class_of == {i: min(j for j in sets if sets[j] == s) for i, s in sets.items()}
    alone = [i for i in sets if class_of[i] == i and sets[i]]
    want = {(a, b) for a, b in combinations(alone, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(r.a, r.b) for r in links.collect()} == want and want


def test_no_documents(spark, documents):
    assert [x.count() for x in similar_fingerprints(documents(["a"]).where("doc_id < 0"))] == [0, 0]
