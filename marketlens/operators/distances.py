"""Sums of distances from every point to the members of each cluster, without comparing every two points.

Space is halved until each box has at most a few thousand points, and the halves are the boxes of a tree. Near boxes are compared point by
point. From afar, a box is seen as the points of a small grid, to which its members are dealt so that sums of distances stay the same
to about seven digits. So every point counts against every other, and the work grows little faster than the number of points.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np

#: Grid points for each side of a box.
NODES = 8
#: How far away a box has to be to be seen as its grid, in widths of the box.
APART = 0.5
#: Points that are compared with as many others at a time, so that their distances stay in the processor's cache.
TILE = 256


@dataclass
class Halves:
    """Cuts that halve space again and again: cut ``i`` has the cuts of its halves at ``2 * i`` and ``2 * i + 1``."""

    axis: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, depth: int) -> Halves:
        """Halve the points ``x`` across their widest side, ``depth`` times."""
        axis, value, parts = np.zeros(1 << depth, int), np.zeros(1 << depth), {1: x}
        for at in range(1, 1 << depth):
            part = parts.pop(at)
            if len(part):
                axis[at] = np.ptp(part, 0).argmax()
                side = part[:, axis[at]]
                # Some points are above the cut, however many share the greatest value.
                value[at] = min(np.median(side), side[side < side.max()].max(initial=side.min()))
            low = part[:, axis[at]] <= value[at]
            parts |= {2 * at: part[low], 2 * at + 1: part[~low]}
        return cls(axis, value)

    def boxes(self, x: np.ndarray) -> np.ndarray:
        """The number of each point's box in the tree."""
        at = np.ones(len(x), int)
        while len(at) and at[0] < len(self.axis):
            at = 2 * at + (x[np.arange(len(x)), self.axis[at]] > self.value[at])
        return at


def grid(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points that stand for ``x`` from afar, and the share that each of ``x`` has in each of them.

    What is smooth over the box from ``low`` to ``high`` has nearly the same value at a point as at the grid, weighted by these shares. A few points stand for themselves.
    """
    sides = []
    for column, a, b in zip(x.T, low, high, strict=True):
        values = np.unique(column)
        sides.append(values if len(values) <= NODES else (a + b) / 2 + (b - a) / 2 * np.cos(np.pi * (np.arange(NODES) + 0.5) / NODES))
    if np.prod([len(s) for s in sides]) >= len(x):
        return x, np.eye(len(x))
    shares = np.ones((len(x), 1))
    for column, side in zip(x.T, sides, strict=True):
        own = np.stack([((column[:, None] - np.delete(side, i)) / (side[i] - np.delete(side, i))).prod(1) for i in range(len(side))], 1)
        shares = (shares[:, :, None] * own[:, None]).reshape(len(x), -1)
    return np.stack(np.meshgrid(*sides, indexing="ij"), -1).reshape(-1, len(sides)), shares


@dataclass
class Seen:
    """A box as it is seen from afar: its extent, and grid points with what they have of each of ``clusters``, which are those that it has members of."""

    low: np.ndarray
    high: np.ndarray
    places: np.ndarray
    members: np.ndarray
    clusters: np.ndarray

    @classmethod
    def of(cls, x: np.ndarray, members: np.ndarray, low: np.ndarray, high: np.ndarray) -> Seen:
        """``members`` has a column for each cluster."""
        places, shares = grid(x, low, high)
        some = np.flatnonzero(members.any(0))
        return cls(low, high, places, shares.T @ members[:, some], some)

    def spread(self, clusters: int) -> tuple[np.ndarray, np.ndarray]:
        """The grid points, and what they have of all clusters."""
        members = np.zeros((len(self.places), clusters))
        members[:, self.clusters] = self.members
        return self.places, members

    def joined(self, other: Seen) -> Seen:
        """The box around both."""
        width = max(self.clusters.max(), other.clusters.max()) + 1
        both = (np.vstack(part) for part in zip(self.spread(width), other.spread(width), strict=True))
        return Seen.of(*both, np.minimum(self.low, other.low), np.maximum(self.high, other.high))


class Tree:
    """All boxes by number; ``last`` are those that are not halved."""

    def __init__(self, last: dict[int, Seen], clusters: int):
        self.boxes, self.last, self.clusters = dict(last), np.array(sorted(last)), clusters
        for at in range(max(last) // 2, 0, -1):
            if at not in last and (halves := [self.boxes[i] for i in (2 * at, 2 * at + 1) if i in self.boxes]):
                self.boxes[at] = reduce(Seen.joined, halves)
        self.low, self.high = (np.full((max(last) + 1, len(self.boxes[1].low)), np.nan) for _ in range(2))
        for at, box in self.boxes.items():
            self.low[at], self.high[at] = box.low, box.high
        self.width = (self.high - self.low).max(1)

    def gap(self, at: int, others: np.ndarray) -> np.ndarray:
        """How far box ``at`` is from others."""
        apart = np.maximum(self.low[others] - self.high[at], self.low[at] - self.high[others])
        return np.sqrt((np.maximum(apart, 0) ** 2).sum(1))

    def near(self, at: int) -> np.ndarray:
        """The last boxes that are too near to ``at`` to be seen as a grid."""
        return self.last[self.gap(at, self.last) < APART * self.width[self.last]]

    def far(self, at: int) -> np.ndarray:
        """The largest boxes that are far enough from ``at``; with the near ones they hold every point once."""
        found, some = [], np.array([1])
        while len(some):
            apart = self.gap(at, some) >= APART * self.width[some]
            found.append(some[apart])
            halves = (2 * some[~apart, None] + [0, 1]).ravel()
            some = np.array([i for i in halves.tolist() if i in self.boxes], int)
        return np.concatenate(found)

    def sums(self, at: int, x: np.ndarray, near: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """For the points ``x`` of box ``at``, the sum of distances to each cluster; ``near`` has the points and members of near boxes."""
        far = self.far(at)
        smooth = self.gap(at, far) >= APART * self.width[at]
        seen = lambda some: [self.boxes[i].spread(self.clusters) for i in some.tolist()]
        places, shares = grid(x, self.low[at], self.high[at])
        return shares @ distance_sums(places, seen(far[smooth])) + distance_sums(x, [*seen(far[~smooth]), *near.values()])


def distance_sums(x: np.ndarray, others: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``x``, its distances from other points, summed by the weights that these have in each cluster."""
    if not others:
        return np.zeros((len(x), 1))
    y, members = (np.vstack(part) for part in zip(*others, strict=True))
    total, some = np.zeros((len(x), members.shape[1])), np.flatnonzero(members.any(0))
    members = np.ascontiguousarray(members[:, some])
    # Sides on which no two points differ add nothing.
    sides = [j for j in range(x.shape[1]) if (x[:, j] != y[0, j]).any() or (y[:, j] != y[0, j]).any()]
    for i in range(0, len(x), TILE):
        found = np.zeros((len(x[i : i + TILE]), len(some)))
        for k in range(0, len(y), TILE):
            squares = np.zeros((len(found), len(y[k : k + TILE])))
            for j in sides:
                gap = x[i : i + TILE, j, None] - y[k : k + TILE, j]
                gap *= gap
                squares += gap
            found += np.sqrt(squares, out=squares) @ members[k : k + TILE]
        total[i : i + TILE, some] = found
    return total
