"""Toxic documents, told by how well their words compress with two dictionaries.

A window is one word between fixed edges. One zstandard dictionary holds the
windows of common words of ordinary text, the other those and the windows of
words that mark toxic text. A window's distance is what the toxic dictionary
saves on it: one that begins like a window in the dictionary costs a single
reference up to where they part. A window counts if its distance passes the
threshold for its compressed length; a document's score follows from the number
of such windows.

Training: a word marks toxic text if it, or a beginning of it, stands in far
more different surroundings in toxic documents than chance allows. Counting
surroundings instead of documents keeps copies of one text from making all of
its words suspicious. Thresholds and the number of windows needed, which grows
with a document's length, are calibrated together on training documents that the
dictionaries haven't seen: those that judge the most documents right are taken,
so several windows can tell what a single one leaves open.

Null texts, empty ones and those without letters score 0. So do all texts if
the labels hold no toxic or no ordinary document. Repeated rows score alike, each as a
row of its own, and an empty table gives an empty table.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.llm.shared import rebuilt, with_columns
from lendflow.llm.words import ALPHANUMERIC, Words, mix, slices, split_words

# Documents of each class that training uses at most.
SAMPLE = {1: 2_000, 0: 4_000}

# Words in the dictionaries at most: ordinary ones, and ones that mark toxic text.
ORDINARY, MARKS = 6_000, 4_000

SCORED = {"score": "double", "predicted": "int"}

# A score from here on means toxic.
TOXIC = 0.7

# Calibration tries these shares of ordinary documents that may hold a counted window of one length,
# numbers of windows needed, and numbers of words for which a document needs one more.
FALSE_SHARES = 0.001, 0.003, 0.01, 0.03, 0.1
NEEDED = range(1, 9)
SPACINGS = 1_000, 500, 250, 120

# Bytes at the beginning of a word that can mark it.
_STEM = 4

# Stands around each word; the compressor doesn't search a window's last 8 bytes.
_EDGE = b"<|@#$%^&*>"


class Windows:
    """Compressed lengths of single-word windows under both dictionaries."""

    REMEMBERED = 200_000

    def __init__(self, ordinary: bytes, toxic: bytes) -> None:
        self.ordinary, self.toxic = (self._compressor(_EDGE.join([b"", *content.split(), b""])) for content in (ordinary, ordinary + b" " + toxic))
        self.known: dict[bytes, tuple[int, int]] = {}

    @staticmethod
    def _compressor(content: bytes) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        whole = max(12, len(content).bit_length() + 1)  # smaller tables leave out all but the dictionary's end
        settings = zstandard.ZstdCompressionParameters(
            window_log=max(18, whole), hash_log=whole, chain_log=whole, search_log=7, min_match=3, target_length=16, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=False, write_checksum=False, write_dict_id=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        )
        dictionary.precompute_compress(compression_params=settings)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def __call__(self, word: bytes) -> tuple[int, int]:
        """The window's length under the ordinary dictionary, and what the toxic one saves."""
        found = self.known.get(word)
        if found is None:
            window = _EDGE + word + _EDGE
            length = len(self.ordinary.compress(window))
            found = length, length - len(self.toxic.compress(window))
            if len(self.known) > self.REMEMBERED:
                self.known = {}
            if len(word) < 64:
                self.known[word] = found
        return found


@lru_cache(maxsize=1)
def windows(ordinary: bytes, toxic: bytes) -> Windows:
    return Windows(ordinary, toxic)


class ToxicityModel:
    """The dictionaries' contents, a threshold for each window length, and how many windows make a document of some length toxic."""

    def __init__(self, toxic: list[str], ordinary: list[str]) -> None:
        cut_toxic, cut_ordinary = (max(1, len(x) * 3 // 4) for x in (toxic, ordinary))
        common, marks = _vocabulary(toxic[:cut_toxic], ordinary[:cut_ordinary])
        self.dictionaries = b" ".join(reversed(common)), b" ".join(reversed(marks))
        self._calibrate(*(_split(texts[cut:] or texts) for texts, cut in ((toxic, cut_toxic), (ordinary, cut_ordinary))))

    def _calibrate(self, toxic: Words, ordinary: Words) -> None:
        """Take the thresholds, number needed and spacing that judge the fewest documents wrong; the strictest thresholds among equals."""
        distinct, which = ordinary.distinct()
        measured = np.array([windows(*self.dictionaries)(w) for w in distinct], np.int64).reshape(-1, 2)
        row = np.repeat(np.arange(len(ordinary.first) - 1), np.diff(ordinary.first))
        saved = measured[which, 1] > 0
        seen = Counter((length, gain) for _, length, gain in np.unique(np.column_stack([row, measured[which]])[saved], axis=0).tolist())
        fewest = np.inf
        for share in FALSE_SHARES:
            thresholds = self.thresholds = _thresholds(seen, share * (len(ordinary.first) - 1))
            found, false = self.hits(toxic), self.hits(ordinary)
            for spacing in SPACINGS:
                for needed in NEEDED:
                    wrong = (found < _needed(toxic, needed, spacing)).sum() + (false >= _needed(ordinary, needed, spacing)).sum()
                    if wrong < fewest:
                        fewest, best = wrong, (thresholds, needed, spacing)
        self.thresholds, self.needed, self.spacing = best

    def counts(self, word: bytes) -> bool:
        length, saved = windows(*self.dictionaries)(word)
        return saved >= self.thresholds.get(length, 2)

    def hits(self, words: Words) -> np.ndarray:
        """The number of counted windows in each text."""
        if not len(words):
            return np.zeros(len(words.first) - 1, np.int64)
        distinct, which = words.distinct()
        counted = np.fromiter(map(self.counts, distinct), bool, len(distinct))[which]
        return np.diff(np.concatenate([[0], np.cumsum(counted)])[words.first])

    def score(self, words: Words) -> np.ndarray:
        """For each text 0 without a counted window, ``TOXIC`` at the number needed, and towards 1 beyond."""
        hits = self.hits(words)
        return 7 * hits / (7 * hits + 3 * _needed(words, self.needed, self.spacing))


def _thresholds(seen: Counter[tuple[int, int]], allowed: float) -> dict[int, int]:
    """For each window length the least saving that at most ``allowed`` documents reach; ``seen`` counts them by length and saving."""
    thresholds = {}
    for length in {n for n, _ in seen}:
        least, false = max(gain for n, gain in seen if n == length) + 1, 0
        while least > 2 and false + seen[length, least - 1] <= allowed:
            least -= 1
            false += seen[length, least]
        thresholds[length] = least
    return thresholds


def _needed(words: Words, least: int, spacing: int) -> np.ndarray:
    """The number of counted windows that make each text toxic: ``least``, and one more for every ``spacing`` words."""
    return least + np.diff(words.first) // spacing


def _split(texts: list[str] | pa.Array) -> Words:
    return split_words(pa.array(texts, pa.string()) if isinstance(texts, list) else texts, ALPHANUMERIC, lower=True)


def _surroundings(texts: list[str]) -> tuple[dict[bytes, int], dict[bytes, int]]:
    """How often each word occurs, and between how many different pairs of neighbours."""
    words = _split(texts)
    if not len(words):
        return {}, {}
    distinct, which = words.distinct()
    place = which.astype(np.uint64) + np.uint64(1)
    edge = np.zeros(len(words) + 1, bool)
    edge[words.first] = True
    before, after = np.concatenate([[0], place[:-1]]).astype(np.uint64), np.concatenate([place[1:], [0]]).astype(np.uint64)
    before[edge[:-1]] = 0
    after[edge[1:]] = 0
    _, first = np.unique(mix(mix(mix(before) + after) + place), return_index=True)
    often, varied = np.bincount(which, minlength=len(distinct)), np.bincount(which[first], minlength=len(distinct))
    return ({w: n for w, n in zip(distinct, counts.tolist()) if n} for counts in (often, varied))


def _vocabulary(toxic: list[str], ordinary: list[str]) -> tuple[list[bytes], list[bytes]]:
    """Common words of ordinary text, and the words that mark toxic text, which a stray use in ordinary text doesn't make common; the most frequent come first."""
    common, usual = _surroundings(ordinary)
    _, suspect = _surroundings(toxic)
    stems: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
    for kind, around in enumerate((suspect, usual)):
        for word, n in around.items():
            for size in range(min(_STEM, len(word)), min(len(word), 32) + 1):
                stems[word[:size]][kind] += n
    chance = sum(suspect.values()) / max(1, sum(suspect.values()) + sum(usual.values()))

    def surprise(a: int, b: int) -> float:
        share = a / (a + b)
        return a * log(share / chance) + (b * log((1 - share) / (1 - chance)) if b else 0) if share > max(chance, 0.8) else 0

    marking = {stem for stem, (a, b) in stems.items() if a and surprise(a, b) > log(len(stems)) + 3}

    def marked(word: bytes) -> bool:
        return any(word[:size] in marking for size in range(min(_STEM, len(word)), min(len(word), 32) + 1))

    marks = {w for w, n in suspect.items() if n > 4 * usual.get(w, 0) and marked(w)}
    return sorted(common.keys() - marks, key=lambda w: (-common[w], w))[:ORDINARY], sorted(marks, key=lambda w: (-suspect[w], w))[:MARKS]


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Fit on ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) covers; None without both classes.

    About ``SAMPLE`` labels of each class are drawn first, so their table is
    small enough to broadcast whatever the size of the corpus.
    """
    usable = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    drawn = usable.sampleBy("toxic", {kind: min(1.0, SAMPLE[kind] / n) for kind, n in sizes.items()}, seed=11)
    chosen = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic").toPandas()
    texts = [chosen["text"][chosen["toxic"] == kind].sort_values().sample(frac=1, random_state=11).tolist() for kind in (1, 0)]
    return ToxicityModel(*texts) if all(texts) else None


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``TOXIC`` on); columns of these names are replaced."""
    schema = with_columns(docs.schema, SCORED)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in slices(batches):
                score = model.score(_split(batch["text"])) if model else np.zeros(len(batch))
                yield rebuilt(batch, schema, {"score": pa.array(score), "predicted": pa.array((score >= TOXIC).astype(np.int32))})
        finally:
            windows.cache_clear()  # the worker lives on, and later steps need the memory

    return docs.mapInArrow(step, schema)
