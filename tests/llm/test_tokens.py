"""Token ids, token files and packing: equal to the tokenizer's own ids, exact round trips, every id in one piece."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendflow.llm.packing import Packer, fullest, pack
from lendflow.llm.rans import Coder, frequency_table
from lendflow.llm.token_files import read_tokens, write_tokens
from lendflow.llm.tokens import Encoder, tokenizer_spec
from lendflow.session import work_dir

PARTS = ["a", "Z", "é", "×", "ñ", " ", "  ", "\n", "\t", " \n", "'s", "'", "1", "23", ".", "...", "—", "\u2003", "漢", "\x1c", "\x85", "don't", "<|endoftext|>", "½", "🙂", "_"]


@pytest.fixture(scope="module")
def spec():
    return tokenizer_spec()


def test_ids_equal_those_of_whole_texts(rng, spec):
    encode = Encoder(spec)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 25))) for _ in range(5_000)] + [None, ""]
    ids, bounds = encode(pa.array(texts))
    want = [e.ids for e in Tokenizer.from_str(spec).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == want


@pytest.mark.parametrize("n", [0, 1, 5, 700, 2_500_000])
def test_coder_round_trip(n):
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, n), 50_000).astype(np.uint32)
    coder = Coder(frequency_table(np.bincount(ids, minlength=3)))
    block = coder.encode(ids)
    assert (coder.decode_all(block) == ids).all()
    if n > 2_000_000:
        last = len(block["states"]) - 1
        assert last > 0 and ids[-5:].tolist() == coder.decode(block, last)[-5:].tolist()
        with pytest.raises(ValueError):
            coder.decode(block | {"words": bytes(len(block["words"]))}, last)


def test_token_files_round_trip(spark, documents, rng, spec):
    texts = [" ".join(rng.choice(PARTS) for _ in range(rng.randint(0, 300))) for _ in range(50)] + [None, "", "same", "same"]
    docs = documents(texts).withColumn("ids", F.lit(1))
    folder = f"{work_dir(spark, 'test')}/tokens"
    write_tokens(docs, folder, spec, end=2)
    encode, at = Encoder(spec), 0
    for i, row in enumerate(sorted(read_tokens(spark, folder).collect(), key=lambda r: r.doc_id)):
        want = encode(pa.array([texts[i]], pa.string()))[0].tolist() + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (i, at, want)
        at += len(want)
    empty = f"{work_dir(spark, 'test')}/tokens"
    write_tokens(docs.limit(0), empty, spec, end=2)
    assert read_tokens(spark, empty).count() == 0


def test_fullest_matches_all_subsets(rng):
    for _ in range(200):
        lengths = [rng.randint(1, 30) for _ in range(8)]
        room = rng.randint(0, 100)
        best = max(s for m in range(256) if (s := sum(x for i, x in enumerate(lengths) if m >> i & 1)) <= room)
        taken = fullest([(n, lengths.count(n)) for n in sorted(set(lengths), reverse=True)], room)
        assert sum(n * k for n, k in taken.items()) == best and all(k <= lengths.count(n) for n, k in taken.items())


def test_packer_fills_every_sequence():
    packer = Packer(64)
    for i in range(300):
        packer.add(i, 0, 33)
    assert {sum(n for _, _, n in s) for s in packer.full_sequences()} == {64}
    assert all(sum(n for _, _, n in s).bit_count() == 1 for s in packer.last_sequences())


def test_every_id_lies_in_one_piece(spark, documents, rng, spec):
    texts = [" ".join(rng.choice(["word", "é", "x1."]) for _ in range(rng.choice([0, 3, 40, 900]))) for _ in range(60)] + [None, ""]
    encode = Encoder(spec)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack(documents(texts), spec, end=1, window=256).collect():
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for i, text in enumerate(texts):
        want = np.append(encode(pa.array([text], pa.string()))[0], 1).astype("<u4").tobytes()
        assert zlib.crc32(b"".join(ids for _, ids, _ in sorted(pieces[i]))) == zlib.crc32(want)
        assert {n for _, _, n in pieces[i]} == {len(want) // 4}
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total == 256 or total.bit_count() == 1 and total < 256
    assert pack(documents(texts).limit(0), spec, end=1).count() == 0
