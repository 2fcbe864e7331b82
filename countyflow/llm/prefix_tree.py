"""A prefix tree of sets, whose nodes hold the elements that their sets share in order."""

from __future__ import annotations

import numpy as np


class Node:
    __slots__ = ("run", "children", "ends", "least", "most", "group")

    def __init__(self, run: np.ndarray, size: int, group: int):
        self.run, self.children, self.ends = run, {}, []
        self.least = self.most = size
        self.group = group  # a member below; -1 once members of several groups are


class LinkedSets:
    """Groups sets that are linked by a Jaccard similarity of 0.8 or more.

    Sets are ascending arrays. A new one is compared with all others on one walk down the tree:
    overlaps are counted once for all sets that begin alike, and a subtree is left as soon as
    the elements that remain can't reach the similarity, or all its sets are in the new one's
    group already.
    """

    def __init__(self):
        self.root, self.parent = Node(np.zeros(0, np.uint64), 0, 0), []
        self.root.least = 1 << 62

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def add(self, elements: np.ndarray) -> int:
        """Link a set with those it resembles, keep it, and return its number."""
        own = len(self.parent)
        self.parent.append(own)
        if own:
            self.link(own, elements)
        self.insert(own, elements)
        return own

    def link(self, own: int, elements: np.ndarray) -> None:
        n = len(elements)
        waiting = [(self.root, 0, 0)]
        while waiting:
            node, depth, overlap = waiting.pop()
            if node.group >= 0 and self.find(node.group) == self.find(own):
                continue
            if len(node.run):
                at = np.searchsorted(elements, node.run)
                overlap += int((elements[np.minimum(at, n - 1)] == node.run).sum())
                depth += len(node.run)
                rest = n - int(np.searchsorted(elements, node.run[-1], "right"))
            else:
                rest = n
            if 9 * (overlap + min(rest, node.most - depth)) < 4 * (n + node.least):
                continue
            if node.ends and 9 * overlap >= 4 * (n + depth):
                self.parent[self.find(own)] = self.find(node.ends[0])
            waiting += [(child, depth, overlap) for child in node.children.values()]

    def insert(self, own: int, elements: np.ndarray) -> None:
        node, at, n = self.root, 0, len(elements)
        while True:
            node.least, node.most = min(node.least, n), max(node.most, n)
            if node.group >= 0 and self.find(node.group) != self.find(own):
                node.group = -1
            if at == n:
                node.ends.append(own)
                return
            child = node.children.get(int(elements[at]))
            if child is None:
                leaf = Node(elements[at:], n, own)
                leaf.ends.append(own)
                node.children[int(elements[at])] = leaf
                return
            length = min(len(child.run), n - at)
            differ = np.flatnonzero(child.run[:length] != elements[at : at + length])
            shared = int(differ[0]) if len(differ) else length
            if shared < len(child.run):
                upper = Node(child.run[:shared], child.least, child.group)
                upper.most = child.most
                child.run = child.run[shared:]
                upper.children[int(child.run[0])] = child
                node.children[int(elements[at])] = child = upper
            node, at = child, at + shared
