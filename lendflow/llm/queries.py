"""The operators applied to a folder of tables, one function for each; ids and digests stand for texts and token ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.llm import decontaminate, embedding_dedup, html_text, language_id, packing, simhash_dedup, source_divergence, substring_dedup, token_files, toxicity, url_filter
from lendflow.llm.shared import table
from lendflow.llm.tokens import tokenizer_spec
from lendflow.session import work_dir

# Hosts and paths that decide about a page's URL.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def fold(key: str, folds: int) -> Column:
    """The part, of ``folds``, that a row belongs to for good."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from the known languages of four fifths of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)))
    model = language_id.learn_languages(docs.where("NOT held_out AND doc_id IS NOT NULL"))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicates(table(spark, tables_dir, "embeddings"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to token files with 2 as end token, and what reading the files gives back."""
    folder = f"{work_dir(spark, 'token-files')}/tokens"
    token_files.write_tokens(table(spark, tables_dir, "documents"), folder, tokenizer_spec(), end=2)
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over 3-word shingles differ in at most 2 bits."""
    return simhash_dedup.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, max_bits=2)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, tables_dir, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text").withColumn("held_out", F.coalesce(fold("doc_id", 3) == 1, F.lit(False)))
    return toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir)).drop("text")


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel | None:
    """The model learned from two thirds of the labelled documents."""
    labels = table(spark, tables_dir, "labels").where(fold("doc_id", 3) != 1)
    return toxicity.learn_toxicity(table(spark, tables_dir, "documents"), labels)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, with 1 as end token, packed into sequences of at most 2,048 tokens."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_spec(), end=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document stand in passages of ``benchmark``, and of which items."""
    found = decontaminate.find_benchmark(table(spark, tables_dir, "documents").select("doc_id", "text"), table(spark, tables_dir, "benchmark"))
    spans = F.transform("hit_ranges", lambda x, i: F.when(i % 2 == 0, -x).otherwise(x))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate(spans, F.lit(0).cast("long"), lambda total, x: total + x).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_ranges") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses because 35 words or more around them occur elsewhere."""
    found = substring_dedup.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced).cast("binary"), 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used by its URL, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return url_filter.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's use of terms is from that of others in its language, and the terms that set it apart."""
    return source_divergence.source_divergence(table(spark, tables_dir, "documents"))
