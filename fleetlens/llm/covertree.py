"""Cover trees of whole-number points, as arrays, and nearest entries by whole subtrees.

A node stands for all points within its radius around its own point. Its
children lie more than half its reach apart, and their reach is half as large.
The sums and counts of all points below a node are kept with it, so a subtree
that provably belongs to one codebook entry is assigned in one step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Nodes of at most this many points have no children; their points are compared one by one.
LEAF = 8


@dataclass
class CoverTree:
    """Nodes in breadth-first order; the points of a node are a range of ``order``."""

    centre: np.ndarray  # nodes x dimensions
    radius: np.ndarray  # largest distance from the centre to a point of the node
    total: np.ndarray  # nodes x dimensions: sum of the node's points
    first: np.ndarray  # range of the node's points in ``order``
    last: np.ndarray
    child: np.ndarray  # first child and end of the children; equal if there is none
    child_end: np.ndarray
    order: np.ndarray  # rows of the points


def build(points: np.ndarray) -> CoverTree:
    """Cover tree of the rows of ``points`` (int64)."""
    order = np.arange(len(points))
    nodes: list[tuple] = []
    spans = [(0, len(points))] if len(points) else []
    reach = [np.inf]
    child, child_end = [], []
    while len(nodes) < len(spans):
        lo, hi = spans[len(nodes)]
        mine = points[order[lo:hi]]
        away = np.sqrt(((mine - mine[0]) ** 2).sum(1).astype(np.float64))
        radius = away.max()
        half = min(reach[len(nodes)], radius) / 2
        nodes.append((mine[0], radius, mine.sum(0), lo, hi))
        child.append(len(spans))
        left, at = np.arange(lo, hi), lo
        taken = []
        while radius and hi - lo > LEAF and len(left):
            near = away <= half
            taken.append(order[left[near]])
            spans.append((at, at + len(taken[-1])))
            reach.append(half)
            at += len(taken[-1])
            left = left[~near]
            if len(left):
                rest = points[order[left]]
                away = np.sqrt(((rest - rest[0]) ** 2).sum(1).astype(np.float64))
        if taken:
            order[lo:hi] = np.concatenate(taken)
        child_end.append(len(spans))
    width = points.shape[1]
    centre, radius, total, first, last = zip(*nodes) if nodes else ((), (), (), (), ())
    return CoverTree(np.array(centre, np.int64).reshape(-1, width), np.array(radius, np.float64),
                     np.array(total, np.int64).reshape(-1, width), np.array(first, np.int64), np.array(last, np.int64),
                     np.array(child, np.int64), np.array(child_end, np.int64), order)


@dataclass
class Assignment:
    """Where each point belongs: whole nodes with their entries, and single rows with theirs."""

    nodes: np.ndarray
    node_entry: np.ndarray
    rows: np.ndarray
    row_entry: np.ndarray

    def of_rows(self, tree: CoverTree) -> np.ndarray:
        """The entry of every point."""
        entry = np.empty(len(tree.order), np.int64)
        entry[tree.order[_ranges(tree.first[self.nodes], tree.last[self.nodes])]] = np.repeat(
            self.node_entry, tree.last[self.nodes] - tree.first[self.nodes])
        entry[self.rows] = self.row_entry
        return entry

    def sums(self, tree: CoverTree, points: np.ndarray, entries: int) -> np.ndarray:
        """Count and componentwise sum of each entry's points, a row per entry."""
        out = np.zeros((entries, 1 + points.shape[1]), np.int64)
        sizes = tree.last[self.nodes] - tree.first[self.nodes]
        np.add.at(out, self.node_entry, np.column_stack([sizes, tree.total[self.nodes]]))
        np.add.at(out, self.row_entry, np.column_stack([np.ones(len(self.rows), np.int64), points[self.rows]]))
        return out


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers of the ranges, one range after the other."""
    sizes = last - first
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def assign(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> Assignment:
    """The nearest of ``entries`` for every point; the first of equally near ones counts.

    By the triangle inequality all points of a node share its nearest entry if
    the second nearest is farther by more than twice the radius. Other nodes
    give way to their children, and leaves to exact comparisons of their points.
    """
    nodes, node_entry, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    front = np.arange(min(len(tree.centre), 1))
    while len(front):
        squared = ((tree.centre[front, None, :] - entries[None]) ** 2).sum(2)
        best = squared.argmin(1)
        distance = np.sqrt(squared.astype(np.float64))
        nearest = distance[np.arange(len(front)), best]
        distance[np.arange(len(front)), best] = np.inf
        clear = distance.min(1) - nearest > 2 * tree.radius[front] * (1 + 1e-9) + 1e-6
        clear |= tree.radius[front] == 0
        nodes.append(front[clear])
        node_entry.append(best[clear])
        unclear = front[~clear]
        leaf = tree.child[unclear] == tree.child_end[unclear]
        leaves.append(unclear[leaf])
        front = _ranges(tree.child[unclear[~leaf]], tree.child_end[unclear[~leaf]])
    last = np.concatenate(leaves)
    rows = tree.order[_ranges(tree.first[last], tree.last[last])]
    exact = ((points[rows, None, :] - entries[None]) ** 2).sum(2).argmin(1)
    return Assignment(np.concatenate(nodes), np.concatenate(node_entry), rows, exact)
