"""Language of a text by its nearest centroid.

A text is a normalised TF-IDF vector of its letter trigrams, hashed into a
fixed number of places. Training clusters each language's vectors by spherical
k-means; a text gets the language of the centroid with the greatest cosine. It
counts as known only if it lies no further away than nearly all training texts
of that centroid; otherwise ``known`` is false beside the nearest language.

Null texts and texts without a letter get ``und`` with score 0. So do all texts
if there was nothing to learn from. Every text is read whole. Of centroids that
are equally near, the one of the alphabetically first language wins. Repeated rows
get equal results, and an empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lendflow.llm.embedding_dedup import spherical_centres, unit_rows
from lendflow.llm.shared import rebuilt, with_columns
from lendflow.llm.words import LOWER, slices, utf8

PLACES = 1 << 13

# Training texts of a language at most, and centroids of each.
SAMPLE, CENTROIDS = 600, 4

# Share of a centroid's training texts that lie within its reach.
WITHIN = 0.995

UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint32)
_LETTERS[0x61:0x7B] = np.arange(1, 27)
_LETTERS[0x80:] = np.arange(27, 155)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """A row for each text: how often each hashed trigram of letters and word edges occurs."""
    data, bounds = utf8(texts)
    out = np.zeros((len(texts), PLACES), np.float32)
    letters = _LETTERS[LOWER[data]]
    if len(data) < 3:
        return out
    hashes = (letters[:-2] * np.uint32(31_153) + letters[1:-1] * np.uint32(1_009) + letters[2:]) * np.uint32(2_654_435_761) >> np.uint32(32 - 13)
    word = (letters[1:-1] > 0) & ((letters[:-2] > 0) | (letters[2:] > 0))
    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if b - a > 2:
            inside = slice(a, b - 2)
            out[row] = np.bincount(hashes[inside][word[inside]], minlength=PLACES)
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    weight: np.ndarray  # inverse document frequency by place
    centroids: np.ndarray
    owner: np.ndarray  # the language of each centroid
    reach: np.ndarray  # the least cosine at which a text still belongs to a centroid

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return unit_rows(np.log1p(trigram_counts(texts)) * self.weight)

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        near = self.vectors(texts) @ self.centroids.T
        best = near.argmax(axis=1)
        return best, near[np.arange(len(near)), best]


def learn_languages(samples: DataFrame, per_language: int = SAMPLE, centroids: int = CENTROIDS) -> LanguageModel | None:
    """Fit on ``samples`` (``text``, ``lang``), of which about ``per_language`` texts of each language are used.

    None if no row has both.
    """
    usable = samples.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}  # a row for each language
    if not sizes:
        return None
    chosen = usable.sampleBy("lang", {lang: min(1.0, per_language / n) for lang, n in sizes.items()}, seed=11).toPandas()
    if not len(chosen):
        return None
    languages = sorted(chosen["lang"].unique())
    counts = np.log1p(trigram_counts(pa.array(chosen["text"], pa.string())))
    weight = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = unit_rows(counts * weight)
    found, owner, reach = [], [], []
    for at, lang in enumerate(languages):
        own = vectors[(chosen["lang"] == lang).to_numpy()]
        centres = spherical_centres(own, centroids)
        near = own @ centres.T
        for k in range(len(centres)):
            mine = near[near.argmax(axis=1) == k, k]
            found.append(centres[k])
            owner.append(at)
            reach.append(np.quantile(mine, 1 - WITHIN) if len(mine) else 1.0)
    return LanguageModel(languages, weight, np.array(found, np.float32), np.array(owner), np.array(reach))


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (the cosine, 0 to 1) and ``known``; columns of these names are replaced."""
    schema = with_columns(docs.schema, {"lang_pred": "string", "score": "double", "known": "boolean"})

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for large in slices(batches):
            for batch in (large.slice(i, 512) for i in range(0, len(large), 512)):
                lettered = np.array(_has_letter(batch["text"]), bool) & (model is not None)
                names, score, known = np.full(len(batch), UNKNOWN, object), np.zeros(len(batch)), np.zeros(len(batch), bool)
                if model is not None:
                    best, near = model.nearest(batch["text"])
                    names = np.where(lettered, np.array(model.languages, object)[model.owner[best]], UNKNOWN)
                    score = np.where(lettered, np.clip(near.astype(np.float64), 0, 1), 0)
                    known = lettered & (near >= model.reach[best])
                yield rebuilt(batch, schema, {"lang_pred": pa.array(names.tolist(), pa.string()), "score": pa.array(score), "known": pa.array(known)})

    return docs.mapInArrow(step, schema)


def _has_letter(texts: pa.Array) -> list[bool]:
    data, bounds = utf8(texts)
    plain = np.concatenate([[0], np.cumsum((LOWER[data] >= 0x61) & (LOWER[data] <= 0x7A))])[bounds]
    return [b > a or any(map(str.isalpha, texts[i].as_py() or "")) for i, (a, b) in enumerate(zip(plain[:-1], plain[1:]))]
