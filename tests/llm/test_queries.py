"""What the queries return for whole tables, against plain Python over the same rows; the tables hold nulls, repeated rows and repeated ids."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lendflow.llm import queries
from lendflow.llm.words import NON_SPACE, split_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def rows(folder, name, *columns):
    table = pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[c].to_pylist() for c in columns)))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def covered(n_words, starts):
    """The words that lie in any (start, size) window."""
    hit = np.zeros(n_words, bool)
    for start, size in starts:
        hit[start : start + size] = True
    return hit


def test_words_that_differ_late_have_different_hashes():
    words = ["prefix" * 20 + end for end in ("a", "b", "ab", "ba", "")] + ["docoue", "docoue."]
    assert len(set(split_words(pa.array(words), NON_SPACE).hashes().tolist())) == len(words)


def test_repeated_passages(spark, folder):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows(folder, "documents", "doc_id", "text")]
    windows = [[" ".join(words[at : at + 35]) for at in range(len(words) - 34)] for _, words in split]
    often = Counter(w for one in windows for w in one)
    want = Counter()
    for (i, words), own in zip(split, windows):
        gone = covered(len(words), [(at, 35) for at, w in enumerate(own) if often[w] > 1])
        want[i, len(words), int(gone.sum()), sha256(" ".join(w for w, x in zip(words, gone) if not x))] += 1
    assert Counter(map(tuple, queries.repeated_passages(spark, folder).collect())) == want


def test_benchmark_hits(spark, folder):
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    items = defaultdict(set)
    for item, text in rows(folder, "benchmark", "item_id", "text"):
        words = split(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            items[tuple(words[at : at + 10])].add(item)
    sizes, want = {len(w) for w in items}, Counter()
    for i, text in rows(folder, "documents", "doc_id", "text"):
        words = split(text)
        found = [(at, size) for size in sizes for at in range(len(words) - size + 1) if tuple(words[at : at + size]) in items]
        names = set().union(*(items[tuple(words[at : at + size])] for at, size in found))
        hit = int(covered(len(words), found).sum())
        want[i, len(words), hit, len(names), sha256(",".join(sorted(map(str, names)))), hit > 0] += 1
    assert Counter(map(tuple, queries.benchmark_hits(spark, folder).collect())) == want


def test_token_ids(spark, folder):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    docs = rows(folder, "documents", "doc_id", "text")
    ids = [x.ids for x in tokenizer.encode_batch([text or "" for _, text in docs], add_special_tokens=False)]
    digest = lambda end: Counter((i, len(x) + 1, zlib.crc32(np.array([*x, end], "<u4").tobytes())) for (i, _), x in zip(docs, ids))
    stored = queries.token_file_index(spark, folder).orderBy("start").collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in stored) == digest(2)
    assert [r.start for r in stored] == [0, *np.cumsum([r.n_tokens for r in stored])[:-1]]
    pieces = queries.packed_pieces(spark, folder).collect()
    assert sum(r.length for r in pieces) == sum(len(x) + 1 for x in ids)
    whole = Counter((r.doc_id, r.doc_tokens, r.ids_crc32) for r in pieces if r.length == r.doc_tokens)
    assert whole and not whole - digest(1)
