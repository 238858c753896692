"""Vector compression and whitening against plain NumPy, on small tables with odd rows."""

import math

import numpy as np
import pytest

from marketlens.llm import spectrum, vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, id long, x string, code string"


@pytest.fixture(scope="module")
def rows():
    """Vectors with copies, ties, null and non-finite components, null labels and a null id."""
    rng = np.random.default_rng(5)
    vectors = [(rng.normal(size=32) * np.linspace(0.1, 1, 32)).round(2).tolist() for _ in range(900)]
    vectors[100:400] = [vectors[50]] * 300
    vectors[7], vectors[8], vectors[9], vectors[10] = None, [None, *vectors[0][1:]], [math.nan] * 32, [math.inf, *vectors[0][1:]]
    ids = rng.permutation(5000)[:900].tolist()
    return [(None if i == 600 else ids[i], v, None if i % 11 == 0 else i % 3) for i, v in enumerate(vectors)]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def kept(rows):
    found = [(i, [math.floor(256 * float(np.float32(c))) for c in v], label) for i, v, label in rows if v and all(c is not None and math.isfinite(c) for c in v)]
    return sorted(found, key=lambda r: (r[0] is None, r[0]))


def test_codes_equal_a_search_of_all_entries(table, kept, monkeypatch):
    monkeypatch.setattr(vector_codes, "SHARD_VALUES", 32 * 150)
    x = np.array([v for _, v, _ in kept]).reshape(len(kept), 16, 2)
    books = x[:64].swapaxes(0, 1).copy()
    distances = lambda: np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(16)], 1)
    for _ in range(2):
        codes = distances().argmin(2)
        for p in range(16):
            for e in set(codes[:, p]):
                books[p, e] = x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()
    found, codebooks = vector_codes.compress(table)
    assert (codebooks == books).all()
    expected = {i: (None if label is None else str(label), bytes(c.astype(np.uint8)), e) for (i, _, label), c, e in zip(kept, distances().argmin(2), distances().min(2).sum(1), strict=True)}
    assert {r["id"]: (r["label"], bytes(r["code"]), r["error"]) for r in found.collect()} == expected


def test_neighbours_on_the_curve_are_neighbours_in_space():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 4), -1).reshape(-1, 4) - 3
    along = grid[np.argsort(vector_codes.hilbert_positions(grid))]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


def test_shortlist_keeps_every_nearest_entry():
    rng = np.random.default_rng(1)
    points, entries = rng.integers(-9, 9, (200, 1, 3)) + rng.integers(0, 3, (200, 4, 3)), rng.integers(-9, 9, (20, 3))
    may = vector_codes.shortlists(points.min(1), points.max(1), entries)
    distance = ((points[:, :, None] - entries) ** 2).sum(3)
    nearest = (distance == distance.min(2, keepdims=True)).any(1)
    assert (may | ~nearest).all() and may.mean() < 0.5


def test_whitened_vectors_equal_numpy(table, kept):
    x = np.unique([v for _, v, _ in kept], axis=0)
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    found = {(r["id"], r["component"]): r for r in whitening.whiten(table).collect()}
    assert len(found) == 4 * len(kept)
    for k in range(4):
        mine = np.array([found[i, k + 1]["whitened"] for i, _, _ in kept])
        right = (np.array([v for _, v, _ in kept]) - total / n) @ vectors[:, k] / math.sqrt(values[k])
        assert min(np.abs(mine - right).max(), np.abs(mine + right).max()) < 1e-9
        assert math.isclose(found[kept[0][0], k + 1]["explained"], values[k] / (centred**2).sum() * n, rel_tol=1e-9)
    assert all(found[i, 1]["n"] == n and int(found[i, 1]["deviation"]) == ((n * np.array(v) - total) ** 2).sum() for i, v, _ in kept)
    assert 0 <= found[kept[0][0], 1]["identity_error"] < 1e-9


def test_eigenpairs_of_awkward_matrices():
    rng = np.random.default_rng(2)
    for case in range(30):
        m = rng.normal(size=(rng.integers(1, 30), rng.integers(1, 25)))
        m = [m, m.round(), m * (np.arange(m.shape[1]) % 2), np.eye(m.shape[1])][case % 4]
        a = m.T @ m
        values, vectors = spectrum.leading_eigenpairs(a, 4)
        right = np.linalg.eigvalsh(a)[::-1]
        assert np.allclose(values, np.maximum(right[:4], 0), rtol=0, atol=1e-12 * (1 + np.trace(a)))
        assert np.allclose(vectors @ vectors.T, np.eye(len(values))) and np.allclose(a @ vectors.T, vectors.T * values)
        assert spectrum.count_above(a, 0.7) == (right > 0.7).sum()


def test_vectors_without_variance_and_no_vectors(spark):
    same = spark.createDataFrame([(i, [0.5] * 16, 1, None, None, None) for i in range(3)], SCHEMA)
    found = whitening.whiten(same).collect()
    assert len(found) == 12 and {(r["n"], r["deviation"], r["whitened"], r["explained"]) for r in found} == {(1, 0, None, None)}
    assert {r["error"] for r in vector_codes.compress(same)[0].collect()} == {0}
    none = same.where("false")
    assert whitening.whiten(none).count() == 0 and vector_codes.compress(none)[0].count() == 0


def test_vectors_of_different_length_are_an_error(spark):
    mixed = spark.createDataFrame([(1, [0.5] * 16, 1, None, None, None), (2, [0.5] * 32, 1, None, None, None)], SCHEMA)
    with pytest.raises(Exception, match="16 components"):
        whitening.whiten(mixed)
