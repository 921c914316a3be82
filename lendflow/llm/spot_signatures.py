"""Document fingerprints from what follows common words (SpotSigs; Theobald, Siddharth and Paepcke, 2008).

Running text is full of words like "the" or "und"; menus, tables and lists are
not. So the words after a common word mark a place of running text, and a
document is known by the set of these places. Everything here is built from
Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.lookups import look_up

# Common words of English, German, French and Spanish.
ANCHORS = (
    "the of and to in a is that for it as was with be by on not he his but at are this have from or had an they which you were "
    "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass sie nach "
    "le la les de du des et un une que qui dans sur pour par avec au aux en est il ne pas plus ce se sont son "
    "el los las del y una por para con no se su lo como más pero sus al o este ha era"
).split()

# Content words after an anchor that make one signature.
CHAIN = 2


def spot_signatures(text: Column) -> Column:
    """The sorted set of a text's signatures, each a 32-bit hash of the next ``CHAIN`` content words after a common word.

    The beginning of the text counts as a common word, so any text with a word
    that is not common has a signature. Letters and digits form words, and case
    doesn't matter. A null text is empty.
    """
    words = F.concat(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    content = F.filter(F.split(words, f"(?<![^ ])(?:{'|'.join(dict.fromkeys(ANCHORS))}) "), lambda x: F.trim(x) != "")

    def chain(parts: Column, i: Column) -> Column:  # a part is never empty, so as many parts as words are enough
        return F.substring_index(F.concat(*[F.coalesce(F.get(parts, i + k), F.lit("")) for k in range(CHAIN)]), " ", CHAIN)

    # The parts stand in an array of their own, so that they are split once and not for every chain.
    hashed = F.transform(F.array(content), lambda parts: F.transform(parts, lambda _, i: F.hash(chain(parts, i))))
    return F.array_sort(F.array_distinct(F.get(hashed, F.lit(0))))


def fingerprint(signatures: Column) -> Column:
    """The signatures as text, eight hexadecimal digits each; equal sets have equal fingerprints."""
    return F.array_join(F.transform(signatures, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures, from 0 to 1; two empty sets are alike."""
    common = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(common, F.size(a) + F.size(b) - common), F.lit(1.0))


def similar_fingerprints(docs: DataFrame, least: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """Documents whose signatures are alike to at least ``least``: links between classes of equal sets, and each document's class.

    ``docs`` has ``doc_id`` and ``text``. The first result has ``a``, ``b`` (a < b)
    and ``likeness``; the second ``doc_id`` and ``class_id``, the lowest ``doc_id``
    with the same set. Documents without signatures form a class without links.
    Rows with a null or repeated ``doc_id`` are kept as they are; other columns are
    ignored. An empty table gives two empty results.

    Sets are compared only with sets of near length, and only if they share one of
    their rarest signatures, so early that enough others can still follow. Larger
    sets can't reach ``least`` otherwise.
    """
    signed = docs.select("doc_id", spot_signatures(F.col("text")).alias("signatures")).checkpoint()
    classes = signed.groupBy("signatures").agg(F.min("doc_id").alias("class_id"))
    sets = classes.where("class_id IS NOT NULL AND size(signatures) > 0").select("class_id", "signatures", F.size("signatures").alias("n")).checkpoint()

    listed = sets.select("class_id", "n", F.explode("signatures").alias("signature"))
    held = listed.groupBy("signature").agg(F.count(F.lit(1)).alias("sets"))
    rarest = Window.partitionBy("class_id").orderBy("sets", "signature")
    rare = look_up(listed, "signature", held).withColumn("place", F.row_number().over(rarest)).where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1)
    banded = rare.withColumn("band", F.floor(F.log("n") / -math.log(least) + 1e-9)).checkpoint()
    shorter = banded.select("signature", F.explode(F.array("band", F.col("band") + 1)).alias("band"), *[F.col(c).alias(f"{c}_a") for c in ("class_id", "n", "place")])
    longer = banded.select("signature", "band", *[F.col(c).alias(f"{c}_b") for c in ("class_id", "n", "place")])
    ordered = (F.col("n_a") < F.col("n_b")) | ((F.col("n_a") == F.col("n_b")) & (F.col("class_id_a") < F.col("class_id_b")))
    reachable = 1 + F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b")) >= (F.col("n_a") + F.col("n_b")) * (least / (1 + least)) - 1e-9
    met = shorter.join(longer, ["signature", "band"]).where(ordered & reachable).select("class_id_a", "class_id_b").distinct()

    first, second = [sets.select(F.col("class_id").alias(f"class_id_{x}"), F.col("signatures").alias(f"set_{x}")) for x in "ab"]
    compared = met.join(first, "class_id_a").join(second, "class_id_b").withColumn("likeness", likeness(F.col("set_a"), F.col("set_b")))
    links = compared.where(F.col("likeness") >= least).select(F.least("class_id_a", "class_id_b").alias("a"), F.greatest("class_id_a", "class_id_b").alias("b"), "likeness")
    return links, signed.join(classes, "signatures").select("doc_id", "class_id")
