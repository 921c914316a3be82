"""Token ids of whole Arrow text columns, from a file of the ``tokenizers`` library.

Web-scale text repeats its words, so each distinct piece of a column is encoded
once. Pieces end only where the byte-level pre-tokenizer ends a token whatever
stands around it, which makes the ids equal to those of the whole text. Texts
that hold a token added to the vocabulary, such as ``<|endoftext|>``, are encoded
whole, and so are all texts for tokenizers of another kind.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendflow.llm.words import utf8

TOKENIZER = "byte_bpe_50k.json"

# Distinct pieces a worker remembers between batches, about 200 bytes each.
REMEMBERED = 300_000

_OTHER, _LETTER, _DIGIT, _MARK, _SPACE, _BREAK = range(6)


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[0x21:0x7F] = _MARK
    kinds[0x30:0x3A] = _DIGIT
    kinds[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
    kinds[0x20] = _SPACE
    kinds[0x09:0x0E] = _BREAK
    return kinds


def _cut_rules() -> np.ndarray:
    """Whether a token always ends between two bytes of these kinds."""
    rules = np.zeros((6, 6), bool)
    rules[_LETTER, [_DIGIT, _MARK, _SPACE, _BREAK]] = True
    rules[_DIGIT, [_LETTER, _MARK, _SPACE, _BREAK]] = True
    rules[_MARK, [_DIGIT, _SPACE, _BREAK]] = True
    rules[_BREAK, [_LETTER, _DIGIT, _MARK]] = True
    return rules


_KINDS, _RULES = _byte_kinds(), _cut_rules()


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_LETTERS = _byte_letters()


def pieces_of(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the pieces of consecutive texts start, and the end of the last."""
    kinds = _KINDS[data]
    lead = np.flatnonzero((data >= 0xC3) & (data <= 0xC9))  # two-byte Latin letters
    lead = lead[(data[lead] != 0xC3) | ((data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7))]
    kinds[lead] = kinds[lead + 1] = _LETTER
    following = np.zeros(len(data), np.uint8)
    following[:-1] = kinds[1:]
    following[bounds[1:][np.diff(bounds) > 0] - 1] = _OTHER
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _RULES[kinds[:-1], kinds[1:]]
    cut[:-1] |= (kinds >= _SPACE) & (following >= _LETTER) & (following <= _MARK)  # a run's last white space stands apart
    cut[bounds] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes text columns as the library does, without tokens that it would add around a text."""

    def __init__(self, spec: str) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        parts = json.loads(spec)
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = parts.get("normalizer") is None and split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
        self.model = self.tokenizer.model
        self.added = "|".join(re.escape(t["content"]) for t in parts.get("added_tokens") or [])
        self.width = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.known: dict[bytes, bytes] = {}

    def _ids(self, piece: bytes) -> bytes:
        text = piece.decode()
        word = text[1:] if text[0] == " " else text
        if self.by_piece and word.isalpha():
            spelled = text.replace(" ", _LETTERS[0x20]) if text.isascii() else piece.decode("latin-1").translate(_LETTERS)
            ids = [t.id for t in self.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the column, and where each row's start in them; a null is an empty text."""
        if not self.added or not len(texts):
            return self._by_pieces(texts)
        special = pc.match_substring_regex(texts, self.added).fill_null(False)
        rows = np.flatnonzero(special.to_numpy(zero_copy_only=False))
        if not len(rows):
            return self._by_pieces(texts)
        ids, bounds = self._by_pieces(pc.if_else(special, pa.scalar(None, texts.type), texts))
        whole = [self.tokenizer.encode(texts[r].as_py(), add_special_tokens=False).ids for r in rows.tolist()]
        size = np.zeros(len(bounds), np.int64)
        size[rows + 1] = list(map(len, whole))
        ids = np.insert(ids, np.repeat(bounds[rows], size[rows + 1]), np.concatenate([np.array(x, np.uint32) for x in whole]))
        return ids, bounds + np.cumsum(size)

    def _by_pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        starts = pieces_of(data, bounds) if self.by_piece else np.unique(bounds)
        column = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
        distinct, edges = utf8(column.dictionary)
        raw, edges = distinct.tobytes(), edges.tolist()
        if len(self.known) > REMEMBERED:
            self.known = {}
        known, encoded = self.known, []
        for a, b in zip(edges, edges[1:]):
            piece = raw[a:b]
            ids = known.get(piece)
            if ids is None:
                ids = self._ids(piece)
                if b - a < 64:
                    known[piece] = ids
            encoded.append(ids)
        which = column.indices.to_numpy()
        size = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ends = np.concatenate([[0], np.cumsum(size[which])])
        return np.frombuffer(b"".join(map(encoded.__getitem__, which.tolist())), "<u4"), ends[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def encoder(spec: str) -> Encoder:
    """The worker's encoder for a tokenizer file's content."""
    return Encoder(spec)


def tokenizer_spec(folder: str | None = None, name: str = TOKENIZER) -> str:
    """A tokenizer file's content, read once on the driver and sent with the job; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def with_end(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same rows with ``end`` after each row's ids."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))


def binary_rows(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Each row's ids as the bytes of little-endian numbers."""
    width = ids.dtype.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * width).astype(np.int64)), pa.py_buffer(np.ascontiguousarray(ids))]).cast(pa.binary())
