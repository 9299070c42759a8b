"""Byte-pair merges replayed over many words at once.

All words lie in one array of tokens.  An inverted index maps each merge to the
positions where it applies; merges are taken in rank order, each applied to all
its positions together, and only the neighbours of merged tokens are looked up
again.  The result per word is that of merging the word alone.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np


class MergeReplay:
    """``left``, ``right`` and ``merged`` are token ids, one entry per merge; ``rank`` orders the merges."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, rank: np.ndarray) -> None:
        keys = self._key(np.asarray(left, np.int64), np.asarray(right, np.int64))
        # The best rank comes first among equal pairs, and np.unique keeps the first.
        order = np.lexsort((rank, keys))
        self.keys, first = np.unique(keys[order], return_index=True)
        self.ranks = np.asarray(rank, np.int64)[order][first]
        self.merged = np.zeros(int(self.ranks.max()) + 1, np.int64)
        self.merged[rank] = merged

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left << 32 | right

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, -1 where there is none."""
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], -1)

    def apply(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of ``sizes`` tokens that lie end to end in ``tokens``; returns the same two after all merges."""
        n = len(tokens)
        tokens = tokens.astype(np.int64)
        word = np.repeat(np.arange(len(sizes)), sizes)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        last = np.cumsum(sizes)[sizes > 0] - 1
        after[last] = -1
        before[(last + 1)[:-1]] = -1
        current = np.full(n, -1)
        alive = np.ones(n, bool)
        index: dict[int, list[np.ndarray]] = {}
        heap: list[int] = []

        def look_up(at: np.ndarray) -> None:
            """Find the merge that starts at each position and enter it in the index."""
            ranks = self._rank(tokens[at], tokens[after[at]])
            current[at] = ranks
            found = ranks >= 0
            at, ranks = at[found], ranks[found]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            edges = (np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()
            for start, end in zip([0, *edges], [*edges, len(at)], strict=True):
                rank = int(ranks[start])
                if rank in index:
                    index[rank].append(at[start:end])
                else:
                    index[rank] = [at[start:end]]
                    heappush(heap, rank)

        look_up(np.flatnonzero(after >= 0))
        heapify(heap)
        while heap:
            rank = heappop(heap)
            lists = index.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            at = at[current[at] == rank]
            if not len(at):
                continue
            if len(lists) > 1:
                at = np.unique(at)
            touching = after[at[:-1]] == at[1:]
            if touching.any():
                # In a run such as "aaaa" every other pair merges, from the left.
                place = np.arange(len(at))
                run = np.maximum.accumulate(np.where(np.concatenate([[True], ~touching]), place, 0))
                at = at[(place - run) % 2 == 0]
            gone = after[at]
            follower = after[gone]
            tokens[at] = self.merged[rank]
            alive[gone] = False
            current[gone] = -1
            current[at] = -1
            after[at] = follower
            has_next = follower >= 0
            before[follower[has_next]] = at[has_next]
            previous = before[at]
            changed = np.concatenate([at[has_next], previous[previous >= 0]])
            # A token between two merges is named twice, once from each side.
            changed = np.unique(changed[alive[changed]])
            if len(changed):
                look_up(changed)
        return tokens[alive], np.bincount(word[alive], minlength=len(sizes))
