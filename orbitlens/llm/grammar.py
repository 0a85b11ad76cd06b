"""A run-length grammar by recompression, and longest common extensions on it.

Recompression shortens a sequence level by level.  A block level replaces every
stretch of one repeated symbol by a symbol for (symbol, length).  A pair level
deals all symbols into a left and a right class and replaces each left symbol
with a right one after it by a symbol for the pair.  Equal parts of the sequence
are replaced in equal ways, but for a symbol at either edge, so two positions are
compared by climbing while their symbols are equal and descending again to the
first difference: a few steps a level, and the number of levels grows with the
logarithm of the length.

All queries climb and descend together, one numpy step a level.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class _Level:
    symbols: np.ndarray
    #: For each symbol the one above that replaces it, and for each above the first here, with the end added.
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def _named(keys: np.ndarray, after: int) -> tuple[np.ndarray, int]:
    """New symbols from ``after`` on, the same for equal keys."""
    numbers, names = pd.factorize(keys)
    return numbers.astype(np.int32) + after, after + len(names)


class Grammar:
    """Answers how far equal parts reach from pairs of positions of ``sequence``.

    The sequence holds small non-negative integers; its first and its last symbol
    must occur nowhere else, which ends every comparison.
    """

    def __init__(self, sequence: np.ndarray):
        current = np.ascontiguousarray(sequence, np.int32)
        self._levels: list[_Level] = []
        top, turn = int(current.max()) + 1, 0
        while np.bincount(current).max() > 1:
            starts = np.concatenate([[True], current[1:] != current[:-1]])
            if not starts.all():
                first = np.flatnonzero(starts)
                length = np.diff(np.append(first, len(current)))
                above, many = current[first], length > 1
                above[many], top = _named(above[many].astype(np.int64) << 32 | length[many], top)
                current = self._add(current, starts, above, True)
            # A symbol's class is a bit of its hash, another one each time.
            turn += 1
            left = ((current.astype(np.uint64) + np.uint64(turn * 0x9E3779B9)) * np.uint64(0xBF58476D1CE4E5B9)
                    >> np.uint64(47) & np.uint64(1)).astype(bool)
            pairs = np.flatnonzero(left[:-1] & ~left[1:])
            if len(pairs):
                starts = np.ones(len(current), bool)
                starts[pairs + 1] = False
                names, top = _named(current[pairs].astype(np.int64) << 32 | current[pairs + 1], top)
                replaced = current.copy()
                replaced[pairs] = names
                current = self._add(current, starts, replaced[starts], False)
        self._top = current

    def _add(self, symbols: np.ndarray, starts: np.ndarray, above: np.ndarray, blocks: bool) -> np.ndarray:
        parent = np.cumsum(starts, dtype=np.int32) - 1
        first = np.append(np.flatnonzero(starts), len(symbols)).astype(np.int32)
        self._levels.append(_Level(symbols, parent, first, blocks))
        return above

    def extend(self, x: np.ndarray, y: np.ndarray, step: int = 1) -> np.ndarray:
        """How many symbols from ``x`` and ``y`` on are equal, read forwards (1) or backwards (-1); ``x != y``."""
        origin, query = x, np.arange(len(x))
        x, y = x.astype(np.int64), y.astype(np.int64)
        stopped = []
        for level in self._levels:
            same = level.symbols[x] == level.symbols[y]
            up_x, up_y = level.parent[x], level.parent[y]
            left_x, left_y = self._left(level, x, up_x, step), self._left(level, y, up_y, step)
            if level.blocks:
                # Blocks that end at different distances differ where the nearer one ends.
                ends = same & (left_x != left_y)
                near = np.minimum(left_x, left_y) * step
                x, y = np.where(ends, x + near, x), np.where(ends, y + near, y)
                climbs = same & ~ends
                whole = (self._left(level, x, up_x, -step) == 1) & (self._left(level, y, up_y, -step) == 1)
            else:
                climbs = same
                # What is left of a pair is one symbol; a symbol of its class ends what replaces it on both sides.
                size_x, size_y = level.first[up_x + 1] - level.first[up_x], level.first[up_y + 1] - level.first[up_y]
                whole = (left_x == size_x) & (left_y == size_y)
            stopped.append((query[~climbs], x[~climbs], y[~climbs]))
            beyond = np.where(whole, 0, step)[climbs]
            query, x, y = query[climbs], up_x[climbs] + beyond, up_y[climbs] + beyond
        for level, (more, more_x, more_y) in zip(reversed(self._levels), reversed(stopped)):
            side = 0 if step > 0 else 1
            x, y = level.first[x + side] - side, level.first[y + side] - side
            same = level.symbols[x] == level.symbols[y]
            if level.blocks:
                near = np.minimum(self._left(level, x, level.parent[x], step), self._left(level, y, level.parent[y], step))
                same = same * near
            x, y = x + same * step, y + same * step
            query, x, y = np.concatenate([query, more]), np.concatenate([x, more_x]), np.concatenate([y, more_y])
        reach = np.empty(len(origin), np.int64)
        reach[query] = (x - origin[query]) * step
        return reach

    @staticmethod
    def _left(level: _Level, at: np.ndarray, parent: np.ndarray, step: int) -> np.ndarray:
        """How many symbols of its parent lie from ``at`` on, itself included."""
        return level.first[parent + 1] - at if step > 0 else at - level.first[parent] + 1
