"""Suffix automaton over word sequences, with weighted occurrence counts."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence


class SuffixAutomaton:
    """Recognises every run of words of the sequences added to it and counts where each one ends."""

    def __init__(self) -> None:
        self.next: list[dict[Hashable, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        self.count = [0]

    def _state(self, length: int, moves: dict[Hashable, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.link) - 1

    def _split(self, at: int, word: Hashable, target: int) -> int:
        """The state for the words reaching ``at`` plus ``word``, cut off from the longer ones in ``target``."""
        if self.length[target] == self.length[at] + 1:
            return target
        clone = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = clone
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def _extend(self, last: int, word: Hashable) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word, self.next[at][word])
        return new

    def add(self, words: Sequence[Hashable], weight: int = 1) -> None:
        """Add one sequence that occurs ``weight`` times."""
        last = 0
        for word in words:
            last = self._extend(last, word)
            self.count[last] += weight

    def finish(self) -> SuffixAutomaton:
        """Carry the counts of longer runs to their suffixes; call once, after the last ``add``."""
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.count[self.link[state]] += self.count[state]
        return self

    def matches(self, words: Sequence[Hashable], limit: int) -> Iterator[tuple[int, int]]:
        """Matching statistics: after each word, the longest known run ending there (``limit`` at most) and its count."""
        state = size = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], min(size + 1, limit)
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
            yield size, self.count[state]
