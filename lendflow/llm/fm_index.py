"""FM-index over word numbers: many phrases are searched backwards at once."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; a 0 ends a suffix, and the 0s sort by position."""
    n = len(symbols)
    breaks = symbols == 0
    rank = np.where(breaks, np.cumsum(breaks), symbols.astype(np.int64) + breaks.sum())
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[: n - step] = rank[step:] if step < n else 0
        following[breaks] = 0
        order = np.lexsort((following, rank))
        new = np.zeros(n, np.int64)
        new[order] = np.cumsum(np.concatenate([[1], (np.diff(rank[order]) != 0) | (np.diff(following[order]) != 0)]))
        if new.max(initial=0) == n:
            return order
        rank, step = new, 2 * step


class WaveletMatrix:
    """Ranks of symbols in a sequence, one bit of the symbol at a level."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.levels: list[tuple[int, np.ndarray, int]] = []
        for bit in reversed(range(max(1, int(symbols.max(initial=0)).bit_length()))):
            ones = symbols >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` stands before position ``upto``."""
        start = np.zeros_like(upto)
        for bit, ones, zeros in self.levels:
            up = symbol >> bit & 1 == 1
            start = np.where(up, zeros + ones[start], start - ones[start])
            upto = np.where(up, zeros + ones[upto], upto - ones[upto])
        return upto - start


class FmIndex:
    """Index of a sequence of positive word numbers in which 0 ends a stretch of text; it must end with a 0."""

    def __init__(self, symbols: np.ndarray) -> None:
        order = suffix_order(symbols)
        self.last = symbols[order - 1]  # the word before each suffix; what precedes position 0 is the final 0
        self.ranks = WaveletMatrix(self.last)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        starts = np.flatnonzero(np.concatenate([[True], symbols[:-1] == 0]))
        offset = np.arange(len(symbols)) - np.repeat(starts, np.diff(np.append(starts, len(symbols))))
        self.sampled = offset[order] % SAMPLE_EVERY == 0  # a stretch's first word always is
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each phrase; rows of ``phrases`` are filled with 0 on the left."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        left = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            left = left[(phrases[left, column] > 0) & (low[left] < high[left])]
            word = phrases[left, column]
            known = word < len(self.before) - 1
            high[left[~known]] = low[left[~known]]
            left, word = left[known], word[known]
            low[left] = self.before[word] + self.ranks.rank(word, low[left])
            high[left] = self.before[word] + self.ranks.rank(word, high[left])
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Positions of suffixes given by their place in sorted order: step back to the next sampled one."""
        at, steps = suffix.copy(), np.zeros(len(suffix), np.int64)
        while (open_ := np.flatnonzero(~self.sampled[at])).size:
            word = self.last[at[open_]]
            at[open_] = self.before[word] + self.ranks.rank(word, at[open_])
            steps[open_] += 1
        return self.samples[self.sample_at[at]] + steps
