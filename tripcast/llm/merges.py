"""Byte-pair merging of many words at once on flat NumPy symbol arrays."""

from __future__ import annotations

import numpy as np

NO_PAIR = np.iinfo(np.int32).max
HASH_BITS = 19


class PairMerger:
    """Merges symbol pairs, best rank first and leftmost first, in all words together.

    ``pairs`` maps (left symbol, right symbol) to (rank, merged symbol).
    Symbols are below 2**21. Each round finds the best pair of every word,
    merges all its occurrences from the left and compacts the arrays, until
    no word has a pair left.
    """

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]]) -> None:
        ordered = sorted(pairs)
        columns = np.array(ordered, np.int64).reshape(-1, 2)
        self.keys = np.r_[self._key(columns[:, 0], columns[:, 1]), -1]
        self.ranks = np.array([pairs[p][0] for p in ordered] + [NO_PAIR], np.int32)
        self.merged = np.array([pairs[p][1] for p in ordered] + [0], np.int32)
        self.end = len(ordered)
        self.table = np.full(1 << HASH_BITS, self.end, np.int32)
        for i, slot in enumerate(self._slot(self.keys[:-1]).tolist()):
            while self.table[slot] < self.end:
                slot = (slot + 1) % len(self.table)
            self.table[slot] = i

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * (1 << 21) + right

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).view(np.int64)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Positions of pairs in ``keys``; ``end`` for pairs that never merge."""
        keys = self._key(left.astype(np.int64), right)
        slot = self._slot(keys)
        found = self.table[slot]
        wrong = np.flatnonzero((self.keys[found] != keys) & (found < self.end))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) % len(self.table)
            found[wrong] = self.table[slot[wrong]]
            wrong = wrong[(self.keys[found[wrong]] != keys[wrong]) & (found[wrong] < self.end)]
        return found

    def merge(self, sym: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The merged symbols of all words in their order, and the new count of each.

        ``sym`` holds the words' symbols one after another, ``count`` how many
        each word has, at least one.
        """
        total = count.copy()
        word = np.arange(len(count))
        finished = []
        while len(word):
            start = np.cumsum(count) - count
            pair = np.full(len(sym), self.end, np.int32)
            pair[:-1] = self._look_up(sym[:-1], sym[1:])
            pair[start + count - 1] = self.end
            rank = self.ranks[pair]
            best = np.minimum.reduceat(rank, start)
            more = best < NO_PAIR
            if not more.all():
                keep = np.repeat(more, count)
                finished.append((word[~more], count[~more], sym[~keep]))
                sym, pair, rank = sym[keep], pair[keep], rank[keep]
                best, count, word = best[more], count[more], word[more]
                if not len(word):
                    break
            owner = np.repeat(np.arange(len(word)), count)
            at = self._leftmost(np.flatnonzero(rank == best[owner]))
            at = self._in_order(sym, owner, pair, best, at)
            sym[at] = self.merged[pair[at]]
            keep = np.ones(len(sym), bool)
            keep[at + 1] = False
            sym = sym[keep]
            count = count - np.bincount(owner[at], minlength=len(word))
        for own, n, _ in finished:
            total[own] = n
        start = np.cumsum(total) - total
        out = np.empty(int(total.sum()), np.int32)
        for own, n, symbols in finished:
            shift = start[own] - (np.cumsum(n) - n)
            out[np.arange(len(symbols)) + np.repeat(shift, n)] = symbols
        return out, total

    @staticmethod
    def _leftmost(at: np.ndarray) -> np.ndarray:
        """Of pairs that overlap their neighbour, every other one from the left."""
        order = np.arange(len(at))
        first = np.r_[True, at[1:] != at[:-1] + 1]
        return at[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]

    def _in_order(self, sym, owner, pair, best, at) -> np.ndarray:
        """Only the leftmost merge in words where a merge makes a pair that must go first."""
        new = self.merged[pair[at]]
        limit = best[owner[at]]
        before, after = np.maximum(at - 1, 0), np.minimum(at + 2, len(sym) - 1)
        follows = np.r_[False, at[1:] == at[:-1] + 2]
        left = np.where(follows, np.r_[new[:1], new[:-1]], sym[before])
        sooner = (at > 0) & (owner[before] == owner[at]) & (self.ranks[self._look_up(left, new)] <= limit)
        sooner |= (at + 2 < len(sym)) & (owner[after] == owner[at]) & (self.ranks[self._look_up(new, sym[after])] <= limit)
        if not sooner.any():
            return at
        single = np.zeros(len(best), bool)
        single[owner[at[sooner]]] = True
        first = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
        return at[first | ~single[owner[at]]]


def cut_words(flat: np.ndarray, count: np.ndarray) -> list[bytes]:
    """Each word's symbols as little-endian 32-bit integers."""
    data = flat.astype("<i4", copy=False).tobytes()
    ends = (np.cumsum(count) * 4).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends)]
