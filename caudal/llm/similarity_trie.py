"""A prefix tree of sets that finds all sets similar to a given one."""

from __future__ import annotations

import numpy as np


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places of several runs, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


class SetTrie:
    """Sets of hashes, in one order of all elements, stored in a trie without unary chains.

    Sets that begin alike share a path, and so the overlap with a query that was counted
    on it. The frequent elements come first, which makes the shared paths long. A subtree
    is left as soon as no set in it can still reach the similarity, given how long its
    sets are and what is left of the query.
    """

    def __init__(self, sets: list[np.ndarray], share: tuple[int, int] = (75, 100)):
        self._over, self._of = share
        self.sizes = np.array([len(s) for s in sets])
        _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(counts), dtype=np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
        codes, ends = rank[codes], np.cumsum(self.sizes)
        ordered = [np.sort(codes[e - n:e]) for e, n in zip(ends, self.sizes)]
        by_path = sorted(range(len(sets)), key=[s.astype(">u4").tobytes() for s in ordered].__getitem__)
        self.sets, self._members = ordered, np.zeros(len(counts), dtype=bool)
        self._build(by_path)

    def _build(self, by_path: list[int]) -> None:
        sets, depth, parent, label = self.sets, [0], [0], [by_path[0]]
        open_, self._node = [0], np.zeros(len(sets), dtype=np.int64)

        def add(at: int, one: int) -> int:
            depth.append(at)
            parent.append(0)
            label.append(one)
            return len(depth) - 1

        previous = None
        for one in by_path:
            common = 0
            if previous is not None:
                n = min(len(sets[previous]), len(sets[one]))
                differ = sets[previous][:n] != sets[one][:n]
                common = int(differ.argmax()) if differ.any() else n
            while depth[open_[-1]] > common:
                node = open_.pop()
                if depth[open_[-1]] < common:
                    open_.append(add(common, previous))
                parent[node] = open_[-1]
            self._node[one] = add(len(sets[one]), one)
            open_.append(int(self._node[one]))
            previous = one
        for above, node in zip(open_, open_[1:]):
            parent[node] = above

        self._depth, self._parent = np.array(depth), np.array(parent)
        starts = np.concatenate([[0], np.cumsum(self.sizes)])
        self._codes = np.concatenate(sets)
        self._edge = starts[np.array(label)] + self._depth[self._parent]
        self._length = self._depth - self._depth[self._parent]
        self._longest, self._shortest = np.zeros(len(depth), dtype=np.int64), np.full(len(depth), np.iinfo(np.int64).max)
        self._longest[self._node], self._shortest[self._node] = self.sizes, self.sizes
        top_down = np.argsort(self._depth, kind="stable")[1:].tolist()
        level, longest, shortest = [0] * len(depth), self._longest.tolist(), self._shortest.tolist()
        for node in top_down:
            level[node] = level[parent[node]] + 1
        for node in reversed(top_down):
            above = parent[node]
            longest[above], shortest[above] = max(longest[above], longest[node]), min(shortest[above], shortest[node])
        self._longest, self._shortest = np.array(longest), np.array(shortest)
        order = np.argsort(level, kind="stable")
        self._levels = np.split(order, np.flatnonzero(np.diff(np.array(level)[order])) + 1)[1:]

    def similar(self, one: int) -> np.ndarray:
        """All sets at least as similar to set ``one`` as asked for, itself included."""
        query, size = self.sets[one], len(self.sets[one])
        self._members[query] = True
        shared, alive = np.zeros(len(self._depth), dtype=np.int64), np.zeros(len(self._depth), dtype=bool)
        alive[0] = True
        for nodes in self._levels:
            nodes = nodes[alive[self._parent[nodes]]]
            if not len(nodes):
                break
            lengths = self._length[nodes]
            counted = np.concatenate([[0], np.cumsum(self._members[self._codes[_places(self._edge[nodes], lengths)]])])
            ends = np.cumsum(lengths)
            overlap = shared[self._parent[nodes]] + counted[ends] - counted[ends - lengths]
            shared[nodes] = overlap
            # the size of a set in this subtree that could still do best
            best = np.clip(self._depth[nodes] + size - overlap, self._shortest[nodes], self._longest[nodes])
            most = overlap + np.minimum(size - overlap, best - self._depth[nodes])
            alive[nodes] = (self._over + self._of) * most >= self._over * (size + best)
        self._members[query] = False
        overlap = shared[self._node]
        return np.flatnonzero(alive[self._node] & ((self._over + self._of) * overlap >= self._over * (size + self.sizes)))


def linked_groups(sets: list[np.ndarray], share: tuple[int, int] = (75, 100)) -> np.ndarray:
    """A group number for each set; sets that a chain of similar sets joins share it.

    A set is looked up in the trie only while that can still join two groups: once every
    set outside the largest group has been looked up, no link between groups is left.
    Sets that many lookups met go first, as they are likely to join the most.
    """
    trie, group = SetTrie(sets, share), np.arange(len(sets))
    asked, met = np.zeros(len(sets), dtype=bool), np.zeros(len(sets), dtype=np.int64)
    members = np.ones(len(sets), dtype=np.int64)
    while True:
        hub = int(np.where(asked, -1, met).argmax())
        if asked[hub] or met[hub] < 3:
            outside = ~asked & (group != members.argmax())
            if not outside.any():
                return group
            hub = int(outside.argmax())
        asked[hub] = True
        found = trie.similar(hub)
        met[found] += 1
        joined = np.unique(group[found])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
            members = np.bincount(group, minlength=len(sets))
        else:
            met[found] = 0  # all of them are in one group already


def count_links(sets: list[np.ndarray], copies: np.ndarray, block: np.ndarray, inner: set[int],
                share: tuple[int, int] = (75, 100)) -> tuple[np.ndarray, np.ndarray]:
    """A group number for each set, and how many copies of other sets are similar to it.

    Sets are of one or two blocks. Pairs of different blocks always count, pairs within a
    block only if it is one of ``inner``. The first block's lookups find all pairs between
    blocks, so the second one's sets are looked up only for pairs among themselves.
    """
    trie, group, links = SetTrie(sets, share), np.arange(len(sets)), np.zeros(len(sets), dtype=np.int64)
    first = block.min()
    for one, own in enumerate(block.tolist()):
        if own != first and own not in inner:
            continue
        found = trie.similar(one)
        joined = np.unique(group[found])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
        across = block[found] != own
        if own in inner:
            links[one] += copies[found[~across]].sum() - copies[one]
        if own == first:
            links[one] += copies[found[across]].sum()
            links[found[across]] += copies[one]
    return group, links
