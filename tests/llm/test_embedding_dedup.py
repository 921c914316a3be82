"""Links, counts and groups of embeddings against all pairs."""

import math

import numpy as np
import pytest

from lendflow.llm import embedding_dedup
from lendflow.llm.embedding_dedup import near_duplicates

ROWS = "vec_id long, embedding array<float>, label int"


def brute(rows, similarity=0.93):
    def usable(v, label):
        return label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)

    out, label = [0] * len(rows), list(range(len(rows)))
    pairs = []
    for i, (_, a, la) in enumerate(rows):
        for j, (_, b, lb) in enumerate(rows):
            if i != j and la == lb and usable(a, la) and usable(b, lb) and len(a) == len(b):
                x, y = np.array(a, np.float32).astype(float), np.array(b, np.float32).astype(float)
                if x @ y / math.sqrt((x @ x) * (y @ y)) >= similarity:
                    out[i] += 1
                    pairs.append((i, j))
    for _ in rows:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    return [(n, rows[c][0]) for n, c in zip(out, label)]


@pytest.mark.parametrize("cell,block", [(4_096, 4_096), (10, 7)])
def test_matches_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(embedding_dedup, "CELL", cell)
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    random = np.random.default_rng(4)
    rows = []
    for label in (0, 1):
        for centre in random.normal(size=(12, 8)):
            rows += [(0, (centre + random.normal(size=8) * 0.25).tolist(), label) for _ in range(8)]
    rows += [(0, rows[0][1], 0)] * 20 + [(0, [0.0] * 8, 0), (0, None, 0), (0, [None] + [1.0] * 7, 0), (0, [float("nan")] * 8, 0), (0, [float("inf")] * 8, 0), (0, rows[0][1], None), (0, [], 0), (0, [1.0, 2.0], 0), (0, [2.0, 4.0], 0)]
    rows = [(i, v, label) for i, (_, v, label) in enumerate(rows)]
    got = {r.vec_id: r for r in near_duplicates(spark.createDataFrame(rows, ROWS).repartition(3)).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(len(rows))] == brute(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], ROWS)).count() == 0
