"""Whitening and compression of embeddings, against plain computations over small made-up vectors."""

import math

import numpy as np
import pytest

from civitas.llm.vector_codes import N_ENTRIES, NearestEntry, encode_vectors, run_vector_codes, train_codebooks, with_label_errors
from civitas.llm.whitening import run_whitening, singular_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, label int, x string, code string, error string"


def embeddings(spark, n=300, dims=32, seed=0):
    """Vectors around a few centres, with odd rows and extra columns whose names operators use themselves."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    matrix = (centres[rng.integers(0, 5, n)] + rng.normal(size=(n, dims)) * np.linspace(0.5, 0.1, dims)).astype(np.float32)
    vectors = [[float(c) for c in row] for row in matrix]
    bad = [None, [None] + vectors[0][1:], [math.nan] + vectors[0][1:], [math.inf] + vectors[0][1:]]
    # Equal vectors with ids of their own, and an id that comes twice.
    rows = vectors + bad + [vectors[7]] * 40
    data = [(i, v, i % 3 or None, "clash", "clash", "clash") for i, v in enumerate(rows)] + [(5, vectors[9], None, None, None, None)]
    return spark.createDataFrame(data, SCHEMA), [(r[0], r[1], r[2]) for r in data if r[1] and all(c is not None and math.isfinite(c) for c in r[1])]


def test_whitening_matches_the_covariance(spark):
    frame, kept = embeddings(spark)
    x = np.floor(64 * np.array([v for _, v, _ in kept])).astype(np.int64) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    centred = different - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]

    found = whiten(frame).toPandas().sort_values(["vec_id", "deviation", "whitened"])
    assert len(found) == 16 * len(kept) and (found["n"] == n).all()
    shares = found.groupby("component")["explained"].first().to_numpy()
    assert np.allclose(shares, values / (centred**2).sum() * n, rtol=1e-9)
    assert found["identity_error"].max() < 1e-9
    expected = (x - sums / n) @ vectors / np.sqrt(values)
    deviations = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(row, sums)) for row in x]
    for component in range(16):
        rows = found[found["component"] == component + 1]
        got = sorted(zip(rows["vec_id"], rows["deviation"], rows["whitened"].abs().round(6)))
        want = sorted(zip((i for i, _, _ in kept), deviations, np.abs(expected[:, component]).round(6)))
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert np.allclose([g[2] for g in got], [w[2] for w in want], atol=1e-5)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(1).normal(size=(400, 40)), np.random.default_rng(2).normal(size=(400, 40)) * 10.0 ** -np.arange(0, 10, 0.25),
    np.random.default_rng(3).normal(size=(5, 40)), np.hstack([np.eye(20), np.zeros((20, 9))]), np.zeros((6, 4)), np.random.default_rng(4).normal(size=(9, 1)),
])
def test_singular_vectors(matrix):
    values, vectors = singular_vectors(lambda parts: parts(matrix), matrix.shape[1], 16)
    expected = np.linalg.svd(matrix, compute_uv=False)
    expected = expected[expected > 1e-7 * expected[0]][:16]
    assert np.allclose(values, expected, rtol=1e-7)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * values**2, atol=1e-12 * (expected.max(initial=0) ** 2 + 1))


def test_equal_or_no_vectors(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, "", "", ""), (2, [1.0, 2.0], 0, "", "", "")], SCHEMA)).count() == 0
    empty = spark.createDataFrame([], SCHEMA)
    assert with_label_errors(encode_vectors(empty, train_codebooks(empty))).count() == 0


def nearest(entries, part):
    distances = [sum((int(a) - int(b)) ** 2 for a, b in zip(e, part)) for e in entries]
    return distances.index(min(distances)), min(distances)


def test_nearest_entry_is_exact():
    rng = np.random.default_rng(5)
    for n, width, spread in ((64, 4, 300), (64, 4, 3), (7, 2, 50), (1, 1, 9)):
        entries, points = rng.integers(-spread, spread, (n, width)), rng.integers(-2 * spread, 2 * spread, (500, width))
        search = NearestEntry(entries)
        found = list(zip(*(x.tolist() for x in search.find(points))))
        assert found == [nearest(entries, p) for p in points]
    assert n == 1 and np.bitwise_count(NearestEntry(rng.integers(-300, 300, (64, 4))).candidates(rng.integers(-300, 300, (500, 4)))).mean() < 32


def test_vector_codes_match_plain_rounds(spark):
    frame, kept = embeddings(spark)
    whole = [(i, [math.floor(256 * c) for c in v], label) for i, v, label in kept]
    parts = lambda v: [v[j : j + 2] for j in range(0, 32, 2)]
    first = [parts(v) for _, v, _ in sorted(whole, key=lambda r: (r[0], r[1]))[:N_ENTRIES]]
    books = [[row[j] for row in first] for j in range(16)]
    for _ in range(2):
        for j in range(16):
            members = [[] for _ in books[j]]
            for _, v, _ in whole:
                members[nearest(books[j], parts(v)[j])[0]].append(parts(v)[j])
            books[j] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, books[j])]
    codebooks = train_codebooks(frame)
    assert codebooks.tolist() == books
    expected, by_label = [], {}
    for i, v, label in whole:
        found = [nearest(books[j], p) for j, p in enumerate(parts(v))]
        expected.append((i, "".join(f"{entry:02x}" for entry, _ in found), sum(d for _, d in found), label))
        by_label[label] = by_label.get(label, 0) + expected[-1][2]
    result = with_label_errors(encode_vectors(frame, codebooks)).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in result) == sorted((*e[:3], by_label[e[3]]) for e in expected)


def test_queries_over_the_tables(spark, data_root):
    root = f"{data_root}/sf0.001"
    assert run_whitening(spark, root).count() == 16 * 500
    codes = run_vector_codes(spark, root)
    assert codes.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert codes.count() == 500 and codes.select("codebooks_sha256").distinct().count() == 1
