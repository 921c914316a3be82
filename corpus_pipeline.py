"""From raw documents to packed training sequences, in five stages over whole tables.

Each stage takes the session, the documents that the one before it kept, and the
folder of the other tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import decontaminate, packing, simhash_dedup, substring_dedup, toxicity
from lendflow.llm.queries import toxicity_model
from lendflow.llm.shared import set_aside, stored, table
from lendflow.llm.tokens import tokenizer_spec


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those that the toxicity model rejects."""
    hidden, own = set_aside(docs, toxicity.SCORED)
    return toxicity.score_toxicity(hidden, toxicity_model(spark, sf_dir)).where("predicted = 0").select(*own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints differ in at most 2 bits."""
    return simhash_dedup.keep_one_of_each(docs, shingle=3, max_bits=2)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 35 words or more that occur elsewhere too."""
    hidden, own = set_aside(docs, {"n_words", "n_removed"})
    return _recounted(docs, substring_dedup.remove_repeats(hidden).select(*own))


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _recounted(docs, decontaminate.remove_benchmark(docs, table(spark, sf_dir, "benchmark")))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of at most 2,048, a row for each piece of a document."""
    return packing.pack(docs, tokenizer_spec(), end=1)


def _recounted(before: DataFrame, after: DataFrame) -> DataFrame:
    """The columns of ``before``, with ``n_chars`` as the texts are now."""
    return after.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else c for c in before.columns])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each written as Parquet before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
