"""Each stage of the corpus pipeline on rows made up for the test, with further columns whose names the operators use themselves."""

import pytest

import corpus_pipeline

OWN = {"score": "own", "predicted": 3, "fingerprint": "x", "n_words": 7, "n_removed": 8, "hit_ranges": "y", "items": 9}


@pytest.fixture
def folder(spark, tmp_path):
    """Labels and a benchmark beside the documents; the labels name no toxic document, so none is rejected."""
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b1", " ".join(f"question{i}" for i in range(12)))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_all_columns_and_change_what_they_should(spark, folder, documents):
    shared = " ".join(f"shared{i}" for i in range(40))
    texts = ["one of two copies " * 5] * 2 + [f"first {shared} tail", f"second {shared} end", "asks " + " ".join(f"question{i}" for i in range(12)) + " here", None, "plain text stays"]
    docs = documents(texts)
    for name, value in OWN.items():
        docs = docs.selectExpr("*", f"{value!r} AS {name}")
    docs.write.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = {}
    for name in ("toxicity", "near duplicates", "repeated passages", "benchmark passages"):
        result = stages[name](spark, docs, folder)
        assert result.columns == docs.columns
        rows = result.collect()
        assert all(r[c] == v for r in rows for c, v in OWN.items())
        kept[name] = {r.doc_id: r.text for r in rows}
    whole = dict(enumerate(texts))
    assert kept["toxicity"] == whole
    assert kept["near duplicates"] == {i: t for i, t in whole.items() if i != 1}
    cut = kept["repeated passages"]
    assert (cut[2].split(), cut[3].split(), cut[4]) == (["first", "tail"], ["second", "end"], texts[4])
    assert kept["benchmark passages"][4].split() == ["asks", "here"] and kept["benchmark passages"][2] == texts[2]
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {0, 2, 3, 4, 5, 6}
