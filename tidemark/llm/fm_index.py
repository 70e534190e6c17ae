"""A compressed full-text index over integer symbols, searched for many phrases at once."""

from __future__ import annotations

import numpy as np

# Every how many text positions the index keeps a suffix position, at least.
SAMPLE_STEP = 8


class FMIndex:
    """Suffix order of a text of symbols >= 0, kept as a wavelet matrix of its transform.

    Symbol 0 separates passages and is part of no phrase. All queries work on
    arrays, one step for all phrases together.
    """

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        order = _suffix_order(text)
        turned = text[order - 1]
        counts = np.bincount(text)
        self.before = np.cumsum(counts) - counts
        self.size = len(text)
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (turned >> bit) & 1
            total = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, total, self.size - total[-1]))
            turned = np.concatenate([turned[ones == 0], turned[ones == 1]])
        # The first position after a separator is always kept, so that walking back
        # through the text never crosses one.
        sampled = (order % SAMPLE_STEP == 0) | (text[order - 1] == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]

    def _rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the first ``ends`` places of the transform."""
        starts = np.zeros_like(ends)
        for bit, total, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            starts = np.where(one, zeros + total[starts], starts - total[starts])
            ends = np.where(one, zeros + total[ends], ends - total[ends])
        return ends - starts

    def _previous(self, rows: np.ndarray) -> np.ndarray:
        """Row of the suffix that starts one place earlier in the text."""
        starts, at = np.zeros_like(rows), rows
        symbols = np.zeros_like(rows)
        for bit, total, zeros in self.levels:
            one = total[at + 1] > total[at]
            symbols |= one.astype(rows.dtype) << bit
            starts = np.where(one, zeros + total[starts], starts - total[starts])
            at = np.where(one, zeros + total[at], at - total[at])
        return self.before[symbols] + at - starts

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and text position of every occurrence of phrases of one length."""
        alive = np.flatnonzero((phrases < len(self.before)).all(axis=1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), self.size)
        for column in range(phrases.shape[1] - 1, -1, -1):
            symbols = phrases[alive, column]
            low = self.before[symbols] + self._rank(symbols, low)
            high = self.before[symbols] + self._rank(symbols, high)
            some = high > low
            alive, low, high = alive[some], low[some], high[some]
        times = high - low
        found = np.repeat(alive, times)
        rows = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
        return found, self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Text position of each row: walk back to a kept position, count the steps."""
        positions = np.zeros_like(rows)
        walking, steps = np.arange(len(rows)), 0
        while len(walking):
            kept = self.sampled[rows + 1] > self.sampled[rows]
            positions[walking[kept]] = self.positions[self.sampled[rows[kept]]] + steps
            walking, rows = walking[~kept], self._previous(rows[~kept])
            steps += 1
        return positions


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffix array by doubling the compared length until all suffixes differ."""
    size = len(text)
    # A place of its own for each separator keeps repeated passages from being
    # compared across it; later separators sort first, the closing one before all.
    ends = np.flatnonzero(text == 0)
    ranks = text.astype(np.int64) + len(ends)
    ranks[ends] = np.arange(len(ends))[::-1]
    length = 1
    while True:
        following = np.zeros(size, np.int64)
        following[: size - length] = ranks[length:] + 1
        keys = ranks * (size + len(ends) + int(text.max()) + 2) + following
        order = np.argsort(keys, kind="stable")
        steps = np.diff(keys[order]) > 0
        ranks = np.empty(size, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(steps)])
        if steps.all():
            return order
        length *= 2
