"""Configuration search: NSGA-II steps, the logged and resumable search loop, swarm refinement.

Detector fits are replaced by a cheap made-up objective of the genes, so the loop's bookkeeping
(logging, replay, refinement) is checked in seconds; the real fits are the evaluator's."""

import os
import tempfile

import numpy as np
import pytest

from flowguard.operators import evolution as evo


def fake_metrics(g):
    """A made-up detector response: PR-AUC peaks at gene 0 = 0.3, recall rises with gene 1."""
    g = np.asarray(g, dtype=float)
    return {"pr_auc": float(1 - (g[0] - 0.3) ** 2 - 0.1 * abs(g[5] - 0.6)), "recall": float(g[1]),
            "fpr": float(0.5 * g[2] + 0.1 * g[6]), "cost": float(100 * g[3]), "failed": False}


class Counter:
    def __init__(self, fail_at=None):
        self.calls, self.fail_at = 0, fail_at

    def __call__(self, genes):
        self.calls += 1
        if self.fail_at is not None and self.calls == self.fail_at:
            raise RuntimeError("stopped")  # simulates a search stopped mid-way
        return [fake_metrics(g) for g in genes]


def brute_ranks(obj):
    ranks = np.full(len(obj), -1)
    left, r = set(range(len(obj))), 0
    while left:
        front = {i for i in left if not any(evo.dominates(obj[j], obj[i]) for j in left if j != i)}
        for i in front:
            ranks[i] = r
        left -= front
        r += 1
    return ranks


def test_ranks_match_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(20):
        obj = rng.integers(0, 4, (15, 3)).astype(float)  # small integers: many ties and equal rows
        assert (evo.non_dominated_ranks(obj) == brute_ranks(obj)).all()


def test_crowding_and_survival():
    obj = np.array([[0.0, 3.0], [1.0, 2.0], [2.0, 1.0], [3.0, 0.0], [3.0, 3.0]])
    d = evo.crowding(obj[:4])
    assert np.isinf(d[0]) and np.isinf(d[3]) and d[1] == pytest.approx(4 / 3)
    keep = evo.survive(obj, 4)
    assert sorted(keep.tolist()) == [0, 1, 2, 3]


def test_variation_stays_in_bounds_and_unique():
    rng = np.random.default_rng(0)
    pop = evo.initial_population(12, 11, rng)
    obj = rng.random((12, 4))
    kids = evo.offspring(pop, obj, 12, rng)
    assert kids.shape == (12, 11)
    assert ((kids >= 0) & (kids <= 1)).all()
    rows = {tuple(k) for k in np.vstack([pop, kids])}
    assert len(rows) == 24
