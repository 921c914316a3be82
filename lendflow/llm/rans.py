"""Range asymmetric numeral system over many interleaved lanes, with one static frequency table."""

from __future__ import annotations

import zlib

import numpy as np

BITS = 20
LANES = 4096

# Steps between checkpoints; a segment holds as many symbols in each lane.
SEGMENT = 256


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """``counts`` scaled to sum to 2**BITS; each symbol that occurs keeps at least 1."""
    total = int(counts.sum())
    if not total:
        return np.zeros(len(counts), np.uint64)
    scaled = np.where(counts > 0, np.maximum(1, counts * (2**BITS / total)), 0).astype(np.int64)
    excess = int(scaled.sum()) - 2**BITS
    for at in np.argsort(-scaled):
        change = min(excess, int(scaled[at]) // 2) if excess > 0 else excess
        scaled[at] -= change
        excess -= change
        if not excess:
            break
    return scaled.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks of symbols; all blocks share the table."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self.frequency = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequency) - self.frequency
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies))), frequencies.astype(np.int64))

    def encode(self, symbols: np.ndarray) -> dict[str, object]:
        """One block: its words, and for each segment the lanes' states, its first word and a checksum of its symbols."""
        lanes = max(1, min(LANES, len(symbols) // SEGMENT))
        steps = -(-len(symbols) // lanes)
        filled = np.full(steps * lanes, symbols[0] if len(symbols) else 0, np.int64)
        filled[: len(symbols)] = symbols
        filled = filled.reshape(steps, lanes)
        shift, low, half = np.uint64(BITS), np.uint64(2**32 - 1), np.uint64(32)
        state = np.full(lanes, 2**31, np.uint64)
        words: list[np.ndarray] = [np.zeros(0, np.uint32)] * steps
        states = []
        for step in range(steps - 1, -1, -1):
            frequency, below = self.frequency[filled[step]], self.below[filled[step]]
            full = (state >> np.uint64(63 - BITS)) >= frequency
            words[step] = (state[full] & low).astype(np.uint32)
            state[full] >>= half
            times = state // frequency
            state += times * ((np.uint64(1) << shift) - frequency) + below  # times * 2**BITS + rest + below
            if step % SEGMENT == 0:
                states.append(state.astype("<u8").tobytes())
        written = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        cuts = range(0, steps, SEGMENT)
        return {
            "n_symbols": len(symbols),
            "lanes": lanes,
            "words": np.concatenate(words or [np.zeros(0, np.uint32)]).astype("<u4").tobytes(),
            "states": states[::-1],
            "first_words": [int(written[c]) for c in cuts],
            "checksums": [zlib.crc32(symbols[c * lanes : (c + SEGMENT) * lanes].astype("<u4").tobytes()) for c in cuts],
        }

    def decode(self, block: dict[str, object], segment: int) -> np.ndarray:
        """The symbols of one segment, from its checkpoint alone."""
        lanes = block["lanes"]
        count = min(SEGMENT * lanes, block["n_symbols"] - segment * SEGMENT * lanes)
        words = np.frombuffer(block["words"], "<u4")
        at = block["first_words"][segment]
        state = np.frombuffer(block["states"][segment], "<u8").copy()
        mask, shift, half = np.uint64(2**BITS - 1), np.uint64(BITS), np.uint64(32)
        out = np.empty((-(-count // lanes), lanes), np.uint32)
        for step in range(len(out)):
            slot = state & mask
            out[step] = symbol = self.symbol[slot]
            state = self.frequency[symbol] * (state >> shift) + slot - self.below[symbol]
            short = np.flatnonzero(state < 2**31)
            state[short] = (state[short] << half) | words[at : at + len(short)]
            at += len(short)
        symbols = out.reshape(-1)[:count]
        if zlib.crc32(symbols.astype("<u4").tobytes()) != block["checksums"][segment]:
            raise ValueError(f"segment {segment} of a token block is damaged")
        return symbols

    def decode_all(self, block: dict[str, object]) -> np.ndarray:
        return np.concatenate([self.decode(block, s) for s in range(len(block["states"]))] or [np.zeros(0, np.uint32)])
