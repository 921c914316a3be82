"""Small corpora that the operators' tests share."""

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; ids count up from 0."""

    def make(texts, **columns):
        rows = [(i, t, columns.get("lang", ["en"] * len(texts))[i], "web", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS).repartition(3)

    return make


@pytest.fixture
def rng():
    return random.Random(5)
