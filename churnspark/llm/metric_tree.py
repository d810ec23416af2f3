"""Metric trees built middle-out from anchors, for exact nearest-entry search.

A tree orders its points so that every ball covers a range of them, and keeps
each ball's centre, radius, count and component sums. A search passes the
entries that may own a point of a ball down to its children. Once one entry is
left, it owns the whole ball, whose cached sums then stand for its points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 32
#: Rounding never makes a bound tighter than the true one by more than this share.
SLACK = 1e-9


@dataclass
class MetricTree:
    """``balls``: rows of (first point, end, left child, right child), -1 for
    no child; the root is the last. ``order`` holds the points' positions."""

    order: np.ndarray
    balls: np.ndarray
    sums: np.ndarray
    radii: np.ndarray


def anchors(points: np.ndarray, count: int) -> list[np.ndarray]:
    """Positions of the points around each of up to ``count`` anchors. Each
    new anchor is the point farthest from its own one."""
    away = np.sqrt(((points - points[0]) ** 2).sum(1))
    owner, chosen = np.zeros(len(points), int), [0]
    while len(chosen) < count:
        far = int(away.argmax())
        if away[far] == 0:
            break
        between = np.sqrt(((points[chosen] - points[far]) ** 2).sum(1))
        near = np.flatnonzero(away > between[owner] / 2)  # no other point can be closer to the new anchor
        to_new = np.sqrt(((points[near] - points[far]) ** 2).sum(1))
        closer = to_new < away[near]
        owner[near[closer]], away[near[closer]] = len(chosen), to_new[closer]
        chosen.append(far)
    return [group for a in range(len(chosen)) if len(group := np.flatnonzero(owner == a))]


def build_tree(points: np.ndarray) -> MetricTree:
    """The tree of integer ``points`` (rows)."""
    exact, near = points.astype(np.int64), points.astype(float)
    order, balls, sums, radii = [], [], [], []

    def ball(members: np.ndarray, left: int, right: int) -> int:
        total = exact[members].sum(0)
        away = np.sqrt(((near[members] - total / len(members)) ** 2).sum(1).max())
        balls.append([0, len(members), left, right])
        sums.append(total)
        radii.append(away)
        return len(balls) - 1

    def grow(members: np.ndarray) -> tuple[int, np.ndarray]:
        groups = anchors(near[members], max(2, int(len(members) ** 0.5))) if len(members) > LEAF_POINTS else []
        if len(groups) < 2:
            return ball(members, -1, -1), members
        open_balls = [grow(members[g]) for g in groups]
        centre = np.array([sums[b] / balls[b][1] for b, _ in open_balls])
        reach = np.array([radii[b] for b, _ in open_balls])
        # Size of the ball around each two; the closest two are joined first.
        size = np.sqrt(((centre[:, None] - centre[None]) ** 2).sum(2)) + reach[:, None] + reach[None]
        np.fill_diagonal(size, np.inf)
        for _ in range(len(open_balls) - 1):
            i, j = divmod(int(size.argmin()), len(size))
            (a, left), (b, right) = open_balls[i], open_balls[j]
            both = np.concatenate([left, right])
            new = ball(both, a, b)
            open_balls[i] = (new, both)
            centre[i], reach[i] = sums[new] / len(both), radii[new]
            size[j], size[:, j] = np.inf, np.inf
            row = np.sqrt(((centre - centre[i]) ** 2).sum(1)) + reach + reach[i]
            row[np.isinf(size[i])] = np.inf
            size[i], size[:, i] = row, row
        return open_balls[i]

    root, members = grow(np.arange(len(points)))
    order = members
    start = np.zeros(len(balls), np.int64)
    for b in range(root, -1, -1):  # parents come after their children
        _, _, left, right = balls[b]
        if left >= 0:
            start[left], start[right] = start[b], start[b] + balls[left][1]
    table = np.array(balls, np.int64)
    table[:, 0] = start
    table[:, 1] += start
    return MetricTree(order, table, np.array(sums), np.array(radii))


def owned_ranges(tree: MetricTree, ordered: np.ndarray, entries: np.ndarray):
    """For every ball or leaf that is settled, ``(ball, owners)``: one entry
    number, or one for each point of a leaf. Ties go to the lower number.

    ``ordered`` are the points in the tree's order; distances are exact."""
    near, lengths = entries.astype(float), (entries.astype(np.int64) ** 2).sum(1)
    open_balls = [(len(tree.balls) - 1, np.arange(len(entries)))]
    while open_balls:
        b, candidates = open_balls.pop()
        first, end, left, right = tree.balls[b]
        away = np.sqrt(((near[candidates] - tree.sums[b] / (end - first)) ** 2).sum(1))
        bound = away.min() + 2 * tree.radii[b]
        candidates = candidates[away <= bound + SLACK * (1 + bound)]
        if len(candidates) == 1:
            yield b, int(candidates[0])
        elif left >= 0:
            open_balls += [(left, candidates), (right, candidates)]
        else:
            # Whole numbers below 2**53 are exact in floats, which multiply faster.
            products = ordered[first:end].astype(float) @ near[candidates].T
            yield b, candidates[(lengths[candidates] - 2 * products).argmin(1)]
