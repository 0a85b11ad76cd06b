"""Double-array tries over phrases, for counting them at all places of a text at once."""

from __future__ import annotations

import numpy as np

_RADIX = 256


class Trie:
    """Phrases as paths of digits: each word is a number of the trie's own alphabet, written with radix 256.

    The digit ``c`` leads from state ``s`` to ``t = base[s] + c`` if ``check[t] == s``.
    ``phrases`` has a row of 64-bit symbols per phrase, with 0 after the last.
    """

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        self.alphabet = np.unique(phrases[phrases != 0])
        self.digits = max(1, (max(1, len(self.alphabet) - 1).bit_length() + 7) // 8)
        numbers = np.searchsorted(self.alphabet, phrases)
        paths = np.stack([numbers >> 8 * d & 255 for d in range(self.digits - 1, -1, -1)], axis=2).reshape(len(phrases), -1)
        depth = (phrases != 0).sum(axis=1) * self.digits
        paths[np.arange(paths.shape[1]) >= depth[:, None]] = -1
        order = np.lexsort(paths.T[::-1])
        paths, depth = paths[order], depth[order]
        # A node for each different start of a path; node 0 is the root.
        node, nodes, edges, ends = np.zeros(len(paths), np.int64), 1, [], np.zeros(len(paths), np.int64)
        changed = np.zeros(len(paths), bool)
        changed[:1] = True
        for level in range(paths.shape[1]):
            changed[1:] |= paths[1:, level] != paths[:-1, level]
            new = changed & (level < depth)
            below = np.cumsum(new) - 1 + nodes
            edges.append(np.stack([node[new], paths[new, level], below[new]]))
            node, nodes = np.where(level < depth, below, node), nodes + int(new.sum())
            ends = np.where(level == depth - 1, node, ends)
        parent, digit, child = np.concatenate(edges, axis=1)
        base, size = _place(parent, digit, nodes)
        state = np.full(nodes, size, np.int64)
        state[child] = base[parent] + digit
        self.root = size
        self.base, self.check, self.accepts = (np.full(size + _RADIX + 1, -1, np.int32) for _ in range(3))
        self.base[state] = base
        self.check[state[child]] = state[parent]
        self.accepts[state[ends]] = order

    def count(self, symbols: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in a text of words ``symbols[codes]``; the symbol 0 is in no phrase."""
        known = np.minimum(np.searchsorted(self.alphabet, symbols), len(self.alphabet) - 1)
        number = np.where(self.alphabet[known] == symbols, known, -1)
        width = self.phrases.shape[1]
        text = np.append(number[codes], np.full(width, -1))
        place = np.flatnonzero(text >= 0)
        state, total = np.full(len(place), self.root), np.zeros(len(self.phrases), np.int64)
        for word in range(width):
            at = text[place + word]
            on = at >= 0
            place, state, at = place[on], state[on], at[on]
            for d in range(self.digits - 1, -1, -1):
                ahead = self.base[state] + (at >> 8 * d & 255)
                on = (self.base[state] >= 0) & (self.check[ahead] == state)
                place, state, at = place[on], ahead[on], at[on]
            found = self.accepts[state]
            total += np.bincount(found[found >= 0], minlength=len(total))
        return total


def _place(parent: np.ndarray, digit: np.ndarray, nodes: int) -> tuple[np.ndarray, int]:
    """A base for each node so that no two edges end in one slot, and the number of slots."""
    degree = np.bincount(parent, minlength=nodes)
    base = np.full(nodes, -1, np.int64)
    # Nodes with many children get slots of their own; the others are thrown until they fit between each other.
    wide = np.flatnonzero(degree >= 8)
    base[wide] = np.arange(len(wide)) * _RADIX
    start, narrow = len(wide) * _RADIX, degree[parent] < 8
    owner, digit = parent[narrow], digit[narrow]
    size = 4 * len(owner) + _RADIX
    taken, random = np.full(size + _RADIX, -1, np.int64), np.random.default_rng(0)
    while len(owner):
        tried = random.integers(0, size, nodes)
        slot = tried[owner] + digit
        free = taken[slot] < 0
        taken[slot[free]] = owner[free]
        fits = np.bincount(owner, taken[slot] == owner, nodes) == np.bincount(owner, minlength=nodes)
        placed = fits[owner]
        taken[slot[~placed & (taken[slot] == owner)]] = -1
        base[owner[placed]] = tried[owner[placed]] + start
        owner, digit = owner[~placed], digit[~placed]
    return base, start + size + _RADIX
