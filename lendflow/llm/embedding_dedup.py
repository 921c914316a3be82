"""Near duplicates among embeddings: vectors of one label whose cosine passes a threshold.

Method: equal vectors are merged first. Spherical k-means, fitted on a bounded
sample of each label, gives cells; every vector lives in the cell of its nearest
centre. It also visits each cell that may hold a vector within the threshold:
if y lies nearer to centre d than to c, a vector x of cell c can only be as near
to y as it is to the plane between c and d. So no link is lost to a border.
Within a cell, blocks of bounded size are compared by matrix products in double
precision. Each vector meets the residents of a cell once, which counts links
exactly, and a block returns a spanning forest instead of all its links.

Null vectors, zero vectors and those with null or non-finite components link
with nothing, and so do vectors without a label. Vectors of different lengths
never link. An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.components import connected_components, merge_links
from lendflow.llm.shared import stored

SIMILARITY = 0.93

# Vectors of a cell on average, the most cells of a label, and the most vectors in one side of a block.
CELL, CELLS, BLOCK = 4_096, 1_024, 4_096

# Vectors of a label, for each of its cells, that the centres are fitted on.
SAMPLE_PER_CELL = 64

_ROUNDING = 1e-9


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scale = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    vectors = vectors / np.where(scale > 0, scale, 1)
    size = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return vectors / np.where(size > 0, size, 1)


def spherical_centres(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres after ``rounds`` of k-means by cosine; a cell that empties keeps its centre."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(rounds if len(centres) > 1 else 0):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, unit_rows(sums), centres)
    return np.unique(centres, axis=0)


def visited_cells(vectors: np.ndarray, centres: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows and the cells they belong to or may have links in, and whether they live there."""
    reach = np.sqrt(max(0.0, 2 - 2 * similarity)) + _ROUNDING
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres @ centres.T)))
    rows, cells = np.nonzero(near[np.arange(len(near)), home][:, None] - near <= reach * apart[home] + _ROUNDING)
    return rows, cells, home[rows] == cells


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), np.float64).reshape(len(column), -1)


def linked_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> tuple[DataFrame, DataFrame]:
    """Links counted and joined among distinct ``vectors`` (``node`` long, ``label``, ``embedding``, ``copies``).

    Returns ``node`` with ``n_links`` (copies of other vectors linked to it),
    and links ``a``, ``b`` that join all groups.
    """
    vectors = vectors.withColumn("label", F.concat_ws(":", F.col("label").cast("string"), F.size("embedding").cast("string")))
    sizes = vectors.groupBy("label").count().withColumn("cells", F.least(F.lit(CELLS), F.ceil(F.col("count") / CELL)).cast("int"))
    share = F.least(F.lit(1.0), F.col("cells") * SAMPLE_PER_CELL / F.col("count"))
    chosen = vectors.join(sizes, "label").where((F.col("cells") > 1) & (F.pmod(F.xxhash64("node", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)))

    def fit(key: tuple, sample: pa.Table) -> pa.Table:
        centres = spherical_centres(unit_rows(matrix(sample["embedding"].combine_chunks())), sample["cells"][0].as_py())
        return pa.table({"label": [key[0].as_py()], "centres": [centres.ravel().tolist()]})

    centres = stored(chosen.select("label", "cells", "embedding").groupBy("label").applyInArrow(fit, "label string, centres array<double>"), "centres")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                own = batch.filter(pc.equal(batch["label"], label))
                units = unit_rows(matrix(own["embedding"]))
                flat = own["centres"][0].as_py()
                if flat:
                    rows, cells, resident = visited_cells(units, np.array(flat).reshape(-1, units.shape[1]), similarity)
                else:
                    rows, cells, resident = np.arange(len(own)), np.zeros(len(own), int), np.ones(len(own), bool)
                moved = own.select(["label", "node", "copies", "embedding"]).take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*moved.columns, pa.array(cells.astype(np.int32)), pa.array(resident)], ["label", "node", "copies", "embedding", "cell", "resident"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = stored(vectors.join(centres, "label", "left").mapInArrow(place, f"label string, node long, copies long, embedding {kind}, cell int, resident boolean"), "cells")
    parts = placed.groupBy("label", "cell").agg(F.ceil(F.count_if("resident") / BLOCK).cast("int").alias("homes"), F.ceil(F.count("*") / BLOCK).cast("int").alias("guests")).where("homes > 0")
    dealt = placed.join(parts, ["label", "cell"])
    home, guest = F.pmod(F.xxhash64("node"), F.col("homes")), F.pmod(F.xxhash64("node"), F.col("guests"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    columns = ["label", "cell", "node", "copies", "embedding"]
    residents = dealt.where("resident").select(*columns, home.alias("i"), every("guests").alias("j"), F.lit(True).alias("resident"))
    guests = dealt.select(*columns, every("homes").alias("i"), guest.alias("j"), F.lit(False).alias("resident"))

    def compare(block: pa.Table) -> pa.Table:
        units, nodes = unit_rows(matrix(block["embedding"].combine_chunks())), block["node"].to_numpy()
        here = block["resident"].to_numpy()
        homes, visitors = np.flatnonzero(here), np.flatnonzero(~here)
        counts, weight = np.zeros(len(visitors), np.int64), block["copies"].to_numpy()[homes]
        both, index = np.unique(nodes, return_inverse=True)
        labels = np.arange(len(both))
        for at in range(0, len(visitors), 512):
            some = visitors[at : at + 512]
            near = (units[some] @ units[homes].T >= similarity) & (nodes[some][:, None] != nodes[homes][None, :])
            counts[at : at + 512] = near @ weight
            left, right = np.nonzero(near)
            labels = merge_links(labels, index[some[left]], index[homes[right]])
        joined = np.flatnonzero(labels != np.arange(len(both)))
        counted = np.flatnonzero(counts)
        return pa.table({"a": np.concatenate([nodes[visitors[counted]], both[joined]]), "b": np.concatenate([np.zeros(len(counted), np.int64), both[labels[joined]]]), "n": np.concatenate([counts[counted], np.zeros(len(joined), np.int64)])})

    found = stored(residents.unionByName(guests).groupBy("label", "cell", "i", "j").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    return found.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links")), found.where("n = 0").select("a", "b")


def near_duplicates(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (least vec_id reachable) and ``kept``.

    ``embeddings`` has ``vec_id``, ``embedding`` (an array of numbers) and
    ``label``. One vector of each group, that with the least vec_id, is kept.
    """
    sound = F.col("label").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    alone = F.xxhash64(F.monotonically_increasing_id(), F.lit("alone"))
    plain = F.transform("embedding", lambda x: x + F.lit(0.0).cast("float"))  # -0.0 and 0.0 are one value
    rows = stored(embeddings.select("vec_id", "label", plain.alias("embedding"), sound.alias("sound")).withColumn("node", F.when(F.col("sound"), F.xxhash64("label", "embedding")).otherwise(alone)), "vectors")
    nodes = stored(rows.groupBy("node").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("sound").alias("sound"), F.first("label").alias("label"), F.first("embedding").alias("embedding")), "distinct-vectors")
    counts, links = linked_vectors(nodes.where("sound").select("node", "label", "embedding", "copies"), similarity)
    groups = connected_components(links)
    joined = stored(nodes.select("node", "least", "copies").join(groups, "node", "left").join(counts, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "least", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-groups")
    named = joined.join(joined.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("node", "n_links", "component_id")
    return rows.select("vec_id", "node").join(named, "node").select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
