"""How differently the sources of a language use its terms, and which terms set each source apart.

Terms are indexed in one pass: a task gathers counts in memory until a block is
full and gives it away as a run sorted by term. Spark's shuffle deals the runs to
shards by term, and its sort merges the runs of a shard, which are then summed up
in a single walk. Two sources are compared by their joint value for terms that
neither uses, and by corrections for the terms that one or both of them use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.llm.shared import stored
from lendflow.llm.words import slices, split_words

# Term bytes: ASCII letters and every byte of a character beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

# Counts that a task holds in memory before it gives away a run, about 100 bytes each.
BLOCK_ROWS = 500_000

# Pairs of sources that are worked out at once.
PAIRS_AT_ONCE = 1_000_000

_RUN = "lang string, term string, source string, n long, docs long"
_KEPT = "lang string, term string, source string, n long, n_lang long, starts boolean"


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Each source's distance to the other sources of its language, and the terms it uses more than the language does.

    A term counts if at least ``least_docs`` documents of its language hold it. Its
    share in a source is its smoothed relative frequency in parts per billion, p,
    and two shares differ by (p - q)² / (p + q), in whole numbers. Rows of part
    ``pair`` sum this up over all terms of the language for each other source
    (``item``); rows of part ``term`` are the ``top`` terms with a share above that
    in the whole language. ``rank`` counts from 1 for the highest ``value``; ties
    follow ``item``. A null ``text``, ``lang`` or ``source`` is empty, repeated rows
    count each time, and other columns are ignored. Without documents there are no rows.
    """
    kept = stored(term_counts(docs, least_docs), "term-counts")
    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    langs = kept.groupBy("lang").agg(F.sum("n").alias("all_lang"), F.sum(F.col("starts").cast("long")).alias("terms"))
    used = kept.groupBy("lang", "source").agg(F.sum("n").alias("all"))
    groups = read.join(used, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0, ["all", "all_lang", "terms"])
    groups = stored(groups.withColumn("unused", _share(F.lit(0), "all")), "source-totals")

    shares = kept.join(groups, ["lang", "source"]).select("lang", "source", "term", "unused", _share(F.col("n"), "all").alias("p"), _share(F.col("n_lang"), "all_lang").alias("q"))
    shares = stored(shares, "term-shares")
    marked = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))
    return _ranked(_pairs(groups, shares)).unionByName(_ranked(marked).where(F.col("rank") <= top))


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """How often each source uses each term that enough documents of its language hold.

    ``n_lang`` counts the term in the whole language; ``starts`` is true for one row of each term.
    """
    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    runs = read.mapInArrow(_runs, _RUN)
    merged = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return merged.mapInArrow(lambda batches: _merged(batches, least_docs), _KEPT)


def _share(count: Column, total: str) -> Column:
    """Smoothed relative frequency in parts per billion; null for a language without terms."""
    whole = F.col(total) + 2 * F.col("terms")
    return F.when(whole > 0, 1 + F.call_function("div", F.lit(10**9).cast("decimal(10,0)") * (count + 2), whole))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts by term and source of all documents of a task, in runs sorted by term."""
    codes: dict[tuple[str, str], int] = {}
    block, size = [], 0
    for batch in slices(batches):
        pairs = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist())
        group = np.array([codes.setdefault(pair, len(codes)) for pair in pairs], np.int64)
        words = split_words(batch.column("text"), LETTERS, lower=True)
        if not len(words):
            continue
        terms, which = words.distinct()
        row = np.repeat(np.arange(len(group)), np.diff(words.first))
        held, times = np.unique(which.astype(np.int64) * len(group) + row, return_counts=True)
        term, row = np.divmod(held, len(group))
        place = term * len(codes) + group[row]
        order = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.diff(place[order], prepend=-1))
        term, code = np.divmod(place[order][first], len(codes))
        counts = [np.add.reduceat(times[order], first), np.diff(np.append(first, len(order)))]
        block.append(pa.table([pa.array(terms, pa.binary()).take(pa.array(term)), code, *counts], ["term", "group", "n", "docs"]))
        size += len(first)
        if size > BLOCK_ROWS:
            block = [_summed(block)]
            size = len(block[0])
            if size > BLOCK_ROWS // 2:
                yield from _run(block[0], codes)
                block, size = [], 0
    if block:
        yield from _run(_summed(block), codes)


def _summed(block: list[pa.Table]) -> pa.Table:
    sums = pa.concat_tables(block).group_by(["term", "group"]).aggregate([("n", "sum"), ("docs", "sum")])
    return sums.select(["term", "group", "n_sum", "docs_sum"]).rename_columns(["term", "group", "n", "docs"])


def _run(counts: pa.Table, codes: dict[tuple[str, str], int]) -> Iterator[pa.RecordBatch]:
    counts = counts.sort_by("term")
    lang, source = (pa.array(names, pa.string()).take(counts["group"].combine_chunks()) for names in zip(*codes))
    run = pa.table([lang, counts["term"].cast(pa.string()), source, counts["n"], counts["docs"]], ["lang", "term", "source", "n", "docs"])
    return iter(run.to_batches(max_chunksize=100_000))


def _changes(rows: pa.Table, columns: list[str]) -> np.ndarray:
    """Where a row differs from the one before it in ``columns``; the first row always does."""
    new = np.zeros(len(rows), bool)
    new[0] = True
    for name in columns:
        column = rows[name].combine_chunks()
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _merged(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Sums over sorted runs. The last term of a batch waits for the next, which may go on with it."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        last = int(_changes(rows, ["lang", "term"])[-1])
        if not last and waiting:
            before = pa.Table.from_batches(waiting[-1:])
            if len(_changes(pa.concat_tables([before.slice(len(before) - 1), rows.slice(0, 1)]), ["lang", "term"])) == 1:
                waiting.append(batch)  # all of it is still the same term
                continue
        yield from _kept(pa.Table.from_batches([*waiting, batch.slice(0, last)]), least_docs)
        waiting = [batch.slice(last)]
    if waiting:
        yield from _kept(pa.Table.from_batches(waiting), least_docs)


def _kept(rows: pa.Table, least_docs: int) -> Iterator[pa.RecordBatch]:
    if not len(rows):
        return
    first = _changes(rows, ["lang", "term", "source"])
    n, docs = (np.add.reduceat(rows[c].to_numpy(), first) for c in ("n", "docs"))
    rows = rows.take(pa.array(first)).select(["lang", "term", "source"])
    term = _changes(rows, ["lang", "term"])
    size = np.diff(np.append(term, len(rows)))
    starts = np.zeros(len(rows), bool)
    starts[term] = True
    keep = np.repeat(np.add.reduceat(docs, term) >= least_docs, size)
    for name, values in (("n", n), ("n_lang", np.repeat(np.add.reduceat(n, term), size)), ("starts", starts)):
        rows = rows.append_column(name, pa.array(values))
    yield from rows.filter(pa.array(keep)).to_batches()


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """For every two sources of a language, the gaps between their shares summed up over all terms."""
    one = groups.select("lang", "source", "terms", "unused")
    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("other_unused"))
    both = one.join(other, "lang").where("source <> item")
    neither = F.coalesce(F.col("terms") * _gap(F.col("unused"), F.col("other_unused")), F.lit(0))

    # Terms of one source with equal shares are corrected together, as if the other source lacked them all.
    alike = shares.groupBy("lang", "source", "unused", "p").agg(F.count(F.lit(1)).alias("times")).join(other, "lang").where("source <> item")
    lacking = F.col("times") * (_gap(F.col("p"), F.col("other_unused")) - _gap(F.col("unused"), F.col("other_unused")))
    single = alike.groupBy("lang", "source", "item").agg(F.sum(lacking).alias("value"))

    listed = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "unused")).alias("uses")).where(F.size("uses") > 1)
    joint = listed.select("lang", "uses").mapInArrow(_joint, "lang string, source string, item string, value long")
    turned = [x.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value") for x in (single, joint)]
    parts = both.select("lang", "source", "item", neither.alias("value")).unionByName(single).unionByName(turned[0]).unionByName(joint).unionByName(turned[1])
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).select("lang", "source", F.lit("pair").alias("part"), "item", "value")


def _joint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that two sources both use, summed up by pair of sources before they leave the task."""
    for batch in batches:
        if not len(batch):
            continue
        uses = batch.column("uses")
        flat = uses.flatten()
        names = flat.field("source").dictionary_encode()
        source, p, unused = names.indices.to_numpy(), flat.field("p").to_numpy(), flat.field("unused").to_numpy()
        langs = batch.column("lang").dictionary_encode()
        size = uses.value_lengths().to_numpy().astype(np.int64)
        after = np.repeat(np.cumsum(size), size)
        lang = np.repeat(langs.indices.to_numpy(), size)
        partners = after - np.arange(len(p)) - 1  # the uses of the same term that follow each use
        edges = np.concatenate([[0], np.cumsum(partners)])
        at = 0
        while at < len(p):
            upto = max(at + 1, int(np.searchsorted(edges, edges[at] + PAIRS_AT_ONCE, "right")) - 1)
            a = np.repeat(np.arange(at, upto), partners[at:upto])
            b = a + 1 + np.arange(len(a)) - np.repeat(edges[at:upto] - edges[at], partners[at:upto])
            at = upto
            if not len(a):
                continue

            def gap(x: np.ndarray, y: np.ndarray) -> np.ndarray:
                return (x - y) ** 2 // (x + y)

            value = gap(p[a], p[b]) - gap(p[a], unused[b]) - gap(unused[a], p[b]) + gap(unused[a], unused[b])
            pair, which = np.unique((lang[a].astype(np.int64) * len(names.dictionary) + source[a]) * len(names.dictionary) + source[b], return_inverse=True)
            total = np.zeros(len(pair), np.int64)
            np.add.at(total, which, value)
            pair, second = np.divmod(pair, len(names.dictionary))
            of, first = np.divmod(pair, len(names.dictionary))
            columns = [langs.dictionary.take(pa.array(of)), names.dictionary.take(pa.array(first)), names.dictionary.take(pa.array(second)), pa.array(total)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])
