"""Sums of distances and k-means over more points than can be compared one by one."""

import numpy as np
from marketlens.operators.distances import Halves, Seen, Tree, distance_sums


def test_far_boxes_count_without_their_points():
    rng = np.random.default_rng(8)
    x = np.column_stack([rng.integers(0, 90, 20_000) / 30, rng.normal(size=20_000), rng.integers(0, 2, 20_000)])
    members = np.eye(3)[np.digitize(x[:, 1], [-0.5, 0.5])]
    box = Halves.of(x[:4000], 7).boxes(x)
    tree = Tree({b: Seen.of(x[box == b], members[box == b], x[box == b].min(0), x[box == b].max(0)) for b in np.unique(box).tolist()}, 3)
    near = {b: tree.near(b).tolist() for b in tree.last.tolist()}
    assert np.mean([len(n) for n in near.values()]) < len(near) / 3
    for b in tree.last[::20].tolist():
        found = tree.sums(b, x[box == b], {n: (x[box == n], members[box == n]) for n in near[b]})
        assert np.allclose(found, distance_sums(x[box == b], [(x, members)]), rtol=1e-5)
