"""Boosted trees against a plain search for every split."""

import math

import numpy as np
import pytest

from flowguard.models import boosting
from flowguard.models.boosting import BoostSpec, fit_boosted


def plain_booster(x, y, spec):
    """Margins of all rows after each tree, by trying every threshold of every node."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    margin = np.full(len(y), math.log(share / (1 - share)))
    for _ in range(spec.trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = np.rint((p - y) * boosting.UNIT) / boosting.UNIT, np.rint(p * (1 - p) * boosting.UNIT) / boosting.UNIT

        def worth(rows):
            return g[rows].sum() ** 2 / (h[rows].sum() + spec.l2)

        def best(rows):
            top = (0.0, None)
            for f in range(x.shape[1]):
                for t in np.unique(x[rows, f])[:-1]:
                    left, right = rows[x[rows, f] <= t], rows[x[rows, f] > t]
                    if min(len(left), len(right)) >= spec.least_rows and min(h[left].sum(), h[right].sum()) >= spec.least_weight:
                        gain = worth(left) + worth(right) - worth(rows)
                        if gain > top[0] + 1e-9:
                            top = (gain, (left, right))
            return top

        leaves, done = [(np.arange(len(y)), 0, best(np.arange(len(y))))], []
        while leaves:
            i = max(range(len(leaves)), key=lambda i: leaves[i][2][0])
            rows, depth, (gain, parts) = leaves.pop(i)
            if parts and depth < spec.depth and (not spec.leaves or len(leaves) + len(done) + 1 < spec.leaves):
                leaves += [(r, depth + 1, best(r) if depth + 1 < spec.depth else (0.0, None)) for r in parts]
            else:
                done.append(rows)
        margin = margin.copy()
        for rows in done:
            margin[rows] -= spec.rate * g[rows].sum() / (h[rows].sum() + spec.l2)
    return margin


def made_up_rows(spark, n=240):
    random = np.random.default_rng(5)
    x = random.integers(0, 12, (n, 4)).astype(float)
    y = ((x[:, 0] > 5) ^ (x[:, 1] > 7) | (random.random(n) < 0.1)).astype(int)
    rows = [(i, *map(float, v), int(t)) for i, (v, t) in enumerate(zip(x, y))]
    return x, y, spark.createDataFrame(rows, "id long, a double, b double, c double, d double, y int")


SPECS = [BoostSpec(("a", "b", "c", "d"), trees=4, depth=3), BoostSpec(("b", "a"), trees=6, depth=2, rate=0.1, least_weight=0.01),
         BoostSpec(("a", "b", "c", "d"), trees=3, depth=6, rate=0.1, leaves=6, l2=0.0, least_rows=10, least_weight=1e-3)]


@pytest.mark.parametrize("few_rows,block,per_job", [(65_536, 65_536, 4096), (65_536, 50, 4096), (60, 50, 4096), (1, 100, 2)])
def test_models_equal_a_plain_booster(spark, monkeypatch, few_rows, block, per_job):
    """By one task, by gathered rows, by sums of large nodes, and with jobs that take two nodes at a time."""
    monkeypatch.setattr(boosting, "FEW_ROWS", few_rows)
    monkeypatch.setattr(boosting, "NODES_PER_JOB", per_job)
    monkeypatch.setattr(boosting, "TREES_PER_SAVE", 2)
    monkeypatch.setattr(boosting, "BLOCK_ROWS", block)
    x, y, rows = made_up_rows(spark)
    for spec, model in zip(SPECS, fit_boosted(rows.repartition(3), "y", SPECS)):
        columns = x[:, ["abcd".index(f) for f in spec.features]]
        assert np.allclose(model.margins(columns.T), plain_booster(columns, y, spec), atol=1e-9)


def test_rows_of_one_label_or_none(spark):
    _, _, rows = made_up_rows(spark)
    spec = [BoostSpec(("a",), trees=2, depth=2)]
    assert fit_boosted(rows.where("y = 1"), "y", spec)[0].scores(np.zeros((1, 1)))[0] > 0.9
    assert fit_boosted(rows.where("y is null"), "y", spec)[0].scores(np.zeros((1, 1)))[0] == 0.5


def test_only_cells_with_rows_leave_a_task():
    bins = np.array([[0, 1, 1], [5, 5, 9]], np.uint8)
    sums = boosting.node_sums(bins, np.array([0, 0, 2]), np.ones(3), np.ones(3), 3)
    cells, values = boosting.filled_cells(sums)
    again = np.zeros((3, sums[0].size))
    again[:, cells] = values
    assert len(cells) == 5 and np.array_equal(again.reshape(sums.shape), sums)


def test_indicators_are_counted_together(monkeypatch):
    random = np.random.default_rng(3)
    bins = np.concatenate([random.integers(0, 2, (12, 900)), random.integers(0, 64, (3, 900))]).astype(np.uint8)
    node, g, h = random.integers(-1, 3, 900), random.integers(-(2**20), 2**20, 900).astype(float), random.integers(0, 2**18, 900).astype(float)
    assert [len(x.features) for x in boosting.join_features(bins, 4096)] == [12, 2, 1]
    plain = np.zeros((3, 3, 15, 64))
    for f, values in enumerate(bins):
        for k, weights in enumerate((g / boosting.UNIT, h / boosting.UNIT, np.ones(900))):
            np.add.at(plain[k, :, f], (node[node >= 0], values[node >= 0]), weights[node >= 0])
    for rows_of_large_nodes in (1, 10_000):
        monkeypatch.setattr(boosting, "ROWS_OF_LARGE_NODES", rows_of_large_nodes)
        assert np.array_equal(boosting.node_sums(bins, node, g, h, 3), plain)
