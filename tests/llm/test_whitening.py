"""Whitening against a plain eigendecomposition and exact numbers."""

import numpy as np
import pytest

from flowguard.llm.common import whole_vectors
from flowguard.llm.whitening import spectral_split, whiten


@pytest.mark.parametrize("values", [range(1, 31), [5.0] * 3 + [1.0] * 4 + [0.0] * 2, [2.0] * 6, [0.0] * 3, [7.0], np.geomspace(1e6, 1e-4, 24)])
def test_split_finds_all_components(values):
    values = np.sort(np.array(values, float))[::-1]
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = turn * values @ turn.T
    found, vectors = spectral_split((matrix + matrix.T) / 2)
    assert np.allclose(found, values, atol=1e-14 * max(values[0], 1), rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values[0], 1))


def test_whitened_rows(spark):
    random = np.random.default_rng(2)
    data = (random.normal(size=(300, 20)) * np.linspace(1, 4, 20)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(i, rows[7][1]) for i in range(300, 500)]  # one vector, very often
    rows += [(500, None), (501, [1.0, None]), (502, [float("nan")] * 20), (503, [float("inf")] * 20), (504, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 as x", "2 as component")
    found = whiten(whole_vectors(table.repartition(5), 64, 1_000_000)).toPandas()

    x = {i: [int(np.floor(64 * float(c))) + 1_000_000 for c in v + [0.0] * (20 - len(v))] for i, v in rows if v and None not in v and np.isfinite(v).all()}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), [int(s) for s in fit.sum(axis=0)]
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 16 * len(x) and set(found["n"]) == {n} and found["identity_error"].max() < 1e-10
    for vec_id, rows_of in found.groupby("vec_id"):
        rows_of = rows_of.sort_values("component")
        assert set(rows_of["deviation"]) == {sum((n * a - s) ** 2 for a, s in zip(x[vec_id], sums))}
        expected = (np.array(x[vec_id]) - fit.mean(axis=0)) @ vectors[:, :16] / np.sqrt(values[:16])
        assert np.allclose(np.abs(rows_of["whitened"]), np.abs(expected), atol=1e-6)
        assert np.allclose(rows_of["explained"], values[:16] / values.sum(), rtol=1e-9)


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, [])], [(1, None)]):
        assert whiten(whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64)).collect() == []
