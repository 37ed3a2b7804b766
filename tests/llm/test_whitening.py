"""Eigenvectors to double precision, and whitened vectors against plain NumPy."""

import math

import numpy as np
import pytest

from ipcover.llm import jobs, whitening


def plain_whitened(rows):
    """Whole-number grid, exact deviations and whitened values up to sign."""
    x = np.array([[math.floor(1024 * float(c)) + 100000 for c in row] for row in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    centred = np.array((n * x - sums).tolist(), dtype=float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    deviation = [int(sum(d * d for d in row)) for row in n * x - sums]
    return deviation, centred @ vectors[:, :8] / np.sqrt(values[:8]), values / values.sum()


def write(spark, folder, vectors):
    rows = [(i, v, "a", "own") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string, n string").write.parquet(
        f"{folder}/embeddings.parquet"
    )


def test_whitened_embeddings_equal_plain_numpy(spark, scratch):
    rng = np.random.default_rng(7)
    good = (rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) / 9).astype(np.float32).tolist()
    good[3] = good[5]
    bad = [None, [None] + [0.5] * 11, [float("nan")] * 12, [0.1] * 11 + [float("inf")], [0.1] * 11 + [float("-inf")]]
    write(spark, scratch, good + bad)
    got = jobs.whiten_embeddings(spark, scratch).collect()
    assert len(got) == 8 * len(good)
    deviation, whitened, explained = plain_whitened(good)
    found = np.zeros((len(good), 8))
    for r in got:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (len(good), deviation[r["vec_id"]])
        assert r["explained"] == pytest.approx(explained[r["component"] - 1], rel=1e-9)
        assert r["identity_error"] < 1e-9
    signs = np.sign((found * whitened).sum(axis=0))
    assert abs(found - whitened * signs).max() < 1e-8


def test_rows_without_variance_and_no_rows(spark, scratch):
    write(spark, f"{scratch}/one", [[0.5, 0.25]])
    one = jobs.whiten_embeddings(spark, f"{scratch}/one").collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"]) for r in one] == [(1, 1, 0, None), (2, 1, 0, None)]
    write(spark, f"{scratch}/flat", [[0.5, 0.25], [0.5, 0.75], [0.5, 0.25]])
    flat = jobs.whiten_embeddings(spark, f"{scratch}/flat").collect()
    assert {(r["component"], r["whitened"] is None) for r in flat} == {(1, False), (2, True)}
    write(spark, f"{scratch}/none", [None])
    assert jobs.whiten_embeddings(spark, f"{scratch}/none").count() == 0


def test_vectors_of_different_lengths_fail(spark):
    table = spark.createDataFrame([([1, 2],), ([1],)], "v array<long>")
    with pytest.raises(ValueError, match="1 to 2 entries"):
        whitening.fit(table, "v")


@pytest.mark.parametrize("gap", [1e-3, 1e-7, 1e-9, 1e-12])
def test_close_eigenvalues_are_told_apart(gap):
    """Vectors of a cluster are as right as double precision of the matrix allows."""
    rng = np.random.default_rng(2)
    basis = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    wanted = np.concatenate([[3.0, 2.0, 2.0 - gap, 2.0 - 2 * gap], np.linspace(1, 0.1, 36)])
    matrix = basis @ np.diag(wanted) @ basis.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.eigen(matrix)
    assert abs(values - wanted).max() < 1e-14
    assert abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
    exact = vectors.astype(np.longdouble)
    assert abs(matrix.astype(np.longdouble) @ exact - exact * values).max() < 2e-15
    for i in (0, 1, 2, 3):
        assert abs(abs(vectors[:, i] @ basis[:, i]) - 1) < max(1e-13, (1e-15 / gap) ** 2 * 10)
