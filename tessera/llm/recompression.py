"""A run-length grammar of a sequence by recompression, and common extensions read off it.

Recompression (Jeż, "Recompression: a simple and powerful technique for word
equations", 2013) rewrites a sequence in turns. First every run of one symbol becomes
a symbol of its own, then symbols are dealt to a left and a right side and every left
one followed by a right one becomes a new symbol with it. Equal stretches are rewritten
alike, but for a symbol or two at their ends, so two positions are compared by climbing
while they agree and descending where they part (I, "Longest common extensions with
recompression", 2017). Each turn is a few NumPy passes over the whole sequence.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd


class Level(NamedTuple):
    """A sequence and how the next one above is made of it."""

    symbols: np.ndarray
    parent: np.ndarray  # for each symbol, the place above that covers it
    first: np.ndarray  # for each place above, its first symbol here; then the length
    by_runs: bool  # runs of one symbol were merged, not pairs


class Grammar(NamedTuple):
    levels: list[Level]
    top: np.ndarray

    def mirrored(self) -> Grammar:
        """The grammar of the reversed sequence."""
        return Grammar([Level(level.symbols[::-1], (len(level.first) - 2 - level.parent)[::-1],
                              (len(level.symbols) - level.first)[::-1], level.by_runs) for level in self.levels],
                       self.top[::-1])


def recompress(sequence: np.ndarray, until: int = 1) -> Grammar:
    """The grammar of ``sequence`` (integers from 0), rewritten until at most ``until`` symbols are left."""
    symbols, names = sequence.astype(np.int64), int(sequence.max(initial=-1)) + 1
    draw, levels = np.random.default_rng(1), []
    while len(symbols) > max(until, 1):
        for by_runs in (True, False):
            if by_runs:
                joined = symbols[1:] == symbols[:-1]
            else:
                factor = draw.integers(1 << 64, dtype=np.uint64) | np.uint64(1)
                left = (symbols + 1).astype(np.uint64) * factor >> np.uint64(63) == 0
                joined = left[:-1] & ~left[1:]
            if not joined.any():
                continue
            begins = np.concatenate(([True], ~joined))
            first = np.append(np.flatnonzero(begins), len(symbols))
            above, merged = symbols[first[:-1]], np.flatnonzero(np.diff(first) > 1)
            second = np.diff(first)[merged] if by_runs else symbols[first[merged] + 1]
            codes, distinct = pd.factorize(above[merged] * (max(names, len(symbols)) + 1) + second)
            above[merged] = names + codes
            levels.append(Level(symbols, np.cumsum(begins) - 1, first, by_runs))
            symbols, names = above, names + len(distinct)
    return Grammar(levels, symbols)


def common_extension(grammar: Grammar, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from ``a`` on equal those from ``b`` on, for arrays of different positions.

    The last symbol of the sequence must occur only there, so that every comparison ends.
    """
    a, b, start = a.copy(), b.copy(), a
    parted = np.zeros(len(a), np.int64)  # the level at which two positions were found to differ
    live = np.arange(len(a))
    for height, level in enumerate(grammar.levels):
        at, to = a[live], b[live]
        same = level.symbols[at] == level.symbols[to]
        parted[live[~same]] = height
        live, at, to = live[same], at[same], to[same]
        over, under = level.parent[at], level.parent[to]
        rest, other = level.first[over + 1] - at, level.first[under + 1] - to
        whole = (level.first[over] == at) & (level.first[under] == to)
        # Inside a symbol above, finish it first; of two runs, the shorter one ends the agreement.
        uneven, inside = ~whole & (rest != other), ~whole
        step = np.minimum(rest, other)
        a[live] = np.where(uneven, at + step, over + inside)
        b[live] = np.where(uneven, to + step, under + inside)
        parted[live[uneven]] = height
        live = live[~uneven]
    while len(live):
        same = grammar.top[a[live]] == grammar.top[b[live]]
        parted[live[~same]] = len(grammar.levels)
        live = live[same]
        a[live] += 1
        b[live] += 1
    for height in range(len(grammar.levels) - 1, -1, -1):
        level, down = grammar.levels[height], np.flatnonzero(parted > height)
        over, under = a[down], b[down]
        at, to = level.first[over], level.first[under]
        step = np.minimum(level.first[over + 1] - at, level.first[under + 1] - to) if level.by_runs else 1
        step = np.where(level.symbols[at] == level.symbols[to], step, 0)
        a[down], b[down] = at + step, to + step
    return a - start
