"""An FM-index over word codes: suffix sorting, wavelet ranks, backward search and location."""

from __future__ import annotations

import numpy as np

SEPARATOR = 0


def suffix_order(codes: np.ndarray) -> np.ndarray:
    """Suffix positions in order, by prefix doubling. Each separator is smaller than every
    word and differs from all others, so no comparison runs past one."""
    breaks = codes == SEPARATOR
    rank = codes.astype(np.int64) + int(breaks.sum())
    rank[breaks] = np.arange(breaks.sum())
    rank = np.unique(rank, return_inverse=True)[1].astype(np.int64)
    width = 1
    while True:
        follow = np.zeros_like(rank)
        follow[:-width] = rank[width:] + 1
        key = rank * (len(rank) + 2) + follow
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        width *= 2
        if rank[order[-1]] == len(rank) - 1 or width >= len(rank):
            return order


class PhraseIndex:
    """Counts and locates phrases in ``codes``, which begins and ends with a separator."""

    def __init__(self, codes: np.ndarray, step: int = 8):
        order = suffix_order(codes)
        last = codes[order - 1].astype(np.int64)
        self.levels, self.zeros = [], []
        self.bits = max(1, int(codes.max()).bit_length())
        column = last
        for bit in range(self.bits - 1, -1, -1):
            ones = (column >> bit) & 1
            self.levels.append(np.concatenate(([0], np.cumsum(ones))))
            self.zeros.append(len(column) - int(ones.sum()))
            column = np.concatenate((column[ones == 0], column[ones == 1]))
        counts = np.bincount(codes, minlength=(1 << self.bits) + 1)
        self.before = np.cumsum(counts) - counts
        self.last = last
        # Sampled positions; the first word of each run is one, so no walk meets a separator.
        sampled = (order % step == 0) | (last == SEPARATOR)
        self.place = np.where(sampled, order, -1)

    def rank(self, code: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each code occurs in the last column before the given row."""
        start = np.zeros_like(upto)
        for level, zeros, bit in zip(self.levels, self.zeros, range(self.bits - 1, -1, -1), strict=True):
            one = (code >> bit) & 1 == 1
            a, b = level[start], level[upto]
            start, upto = np.where(one, zeros + a, start - a), np.where(one, zeros + b, upto - b)
        return upto - start

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of each phrase, from its last word backwards. ``phrases`` is padded at the front."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            if not len(live):
                break
            code = phrases[live, -back]
            low[live], high[live] = self.before[code] + self.rank(code, low[live]), self.before[code] + self.rank(code, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back to a sampled position and add the steps taken."""
        out, steps, left = np.empty_like(rows), 0, np.arange(len(rows))
        while len(left):
            found = self.place[rows] >= 0
            out[left[found]] = self.place[rows[found]] + steps
            left, rows = left[~found], rows[~found]
            code = self.last[rows]
            rows = self.before[code] + self.rank(code, rows)
            steps += 1
        return out
