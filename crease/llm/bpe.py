"""Byte-pair merging as a relaxation over prefixes, for many words at once.

A sequence of tokens is what byte-pair merging gives for its text exactly when
each two neighbours are what it gives for their own joint text. So the last
token of every prefix follows from the last tokens of shorter prefixes, and no
prefix is ever encoded anew.
"""

from __future__ import annotations

import numpy as np

NEVER = 1 << 40


class MergeTable:
    """Which tokens may stand next to each other.

    Tokens are numbered from 0 to ``n_tokens - 1``. Each merge joins ``left``
    and ``right`` into ``result`` and happens in the order of ``rank``.
    ``last`` names, for each result, its one merge that really happens when
    the token is built from its smallest parts. The number ``n_tokens`` stands
    for anything that never merges, such as the start of a text.
    """

    def __init__(self, n_tokens: int, left: np.ndarray, right: np.ndarray, result: np.ndarray,
                 rank: np.ndarray, last: np.ndarray, remember: int = 1 << 21):
        self.start = n_tokens
        self.made = np.full(n_tokens + 1, -1, np.int64)
        self.left = np.full(n_tokens + 1, n_tokens, np.int64)
        self.right = self.left.copy()
        self.made[result[last]], self.left[result[last]], self.right[result[last]] = rank[last], left[last], right[last]
        keys = left.astype(np.int64) << 32 | right
        order = np.argsort(keys)
        self.keys, self.ranks = np.append(keys[order], np.int64(1) << 62), np.append(rank[order], NEVER)
        self.asked = np.full(remember, -1, np.int64)
        self.answers = np.zeros(remember, bool)
        merged = np.flatnonzero(self.made >= 0)
        self.usable = np.ones(n_tokens + 1, bool)
        self.usable[merged] = self._apart(self.left[merged], self.right[merged], 2 * self.made[merged])
        while True:
            usable = self.usable.copy()
            usable[merged] &= self.usable[self.left[merged]] & self.usable[self.right[merged]]
            if (usable == self.usable).all():
                break
            self.usable = usable

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left << 32 | right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER)

    def _apart(self, left: np.ndarray, right: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Whether nothing merges across the boundary of two tokens before the given time.

        Undoes the merges of both sides from the latest to the first; while two
        parts touch, their own merge must not come up. Times are doubled ranks:
        of equal merges the one further left comes first.
        """
        fine = np.ones(len(left), bool)
        at = np.arange(len(left))
        while len(at):
            crossed = 2 * self._rank(left, right) < before
            fine[at[crossed]] = False
            from_left = self.made[left] > self.made[right]
            going = ~crossed & (np.maximum(self.made[left], self.made[right]) >= 0)
            before = np.where(from_left, 2 * self.made[left], 2 * self.made[right] + 1)[going]
            left, right = (np.where(from_left, self.right[left], left)[going],
                           np.where(from_left, right, self.left[right])[going])
            at = at[going]
        return fine

    def fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joint text of two usable tokens gives just these two."""
        key = left << 32 | right
        slot = ((key * np.int64(0x5851F42D4C957F2D)) >> 40) & (len(self.asked) - 1)
        answer = self.answers[slot]
        new = np.flatnonzero(self.asked[slot] != key)
        if len(new):
            answer[new] = self._apart(left[new], right[new], np.full(len(new), 2 * NEVER))
            # Two keys of one slot would mix key and answer, so each slot is written from one row.
            slots, rows = np.unique(slot[new], return_index=True)
            self.asked[slots], self.answers[slots] = key[new[rows]], answer[new[rows]]
        return answer

    def relax(self, n_nodes: int, starts: np.ndarray, ends: np.ndarray, tokens: np.ndarray,
              depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The last token and the number of tokens at every node, from edges that are tokens.

        ``depth`` is the distance of an edge's end from the start of its word.
        Nodes that begin a word keep the start mark and 0 tokens.
        """
        last, count = np.full(n_nodes, self.start, np.int64), np.zeros(n_nodes, np.int64)
        order = np.argsort(depth, kind="stable")
        starts, ends, tokens = starts[order], ends[order], tokens[order]
        levels = np.flatnonzero(np.diff(depth[order], prepend=0, append=1 << 40))
        for a, b in zip(levels[:-1], levels[1:], strict=True):
            fits = np.flatnonzero(self.fit(last[starts[a:b]], tokens[a:b])) + a
            last[ends[fits]] = tokens[fits]
            count[ends[fits]] = count[starts[fits]] + 1
        return last, count
