"""Early stopping and averaging of the networks that are trained in parts."""

import numpy as np
import pandas as pd

from flowguard.models.nets import Perceptron, train_averaged


def _noisy(spark, rows=600, features=12):
    """Labels that hardly depend on the features, so that a network soon learns them by heart."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(rows, features))
    names = [f"x{i}" for i in range(features)]
    frame = pd.DataFrame(x, columns=names).assign(flow_id=range(rows), label=(x[:, 0] + 3 * rng.normal(size=rows) > 0).astype(int))
    return names, frame, spark.createDataFrame(frame)


def test_a_network_that_overfits_stops_early(spark, monkeypatch):
    names, frame, df = _noisy(spark)
    passes = []
    original = type(df).mapInPandas
    monkeypatch.setattr(type(df), "mapInPandas", lambda self, *a, **k: passes.append(1) or original(self, *a, **k))
    model = train_averaged(Perceptron(names), df, names, epochs=60, rate=0.01, label="label", patience=4, held_out=0.3)
    assert 5 <= len(passes) < 40
    passes.clear()
    full = train_averaged(Perceptron(names), df, names, epochs=60, rate=0.01, label="label")
    x, y = frame[names].to_numpy(), frame["label"].to_numpy()
    assert len(passes) == 60 and full.losses(x, y).mean() < 0.5 * model.losses(x, y).mean()   # learned by heart
    fresh = np.random.default_rng(6)
    x = fresh.normal(size=(4000, len(names)))
    y = (x[:, 0] + 3 * fresh.normal(size=4000) > 0).astype(int)
    assert model.losses(x, y).mean() < full.losses(x, y).mean()


def test_many_parts_are_averaged_in_steps(spark):
    names, frame, df = _noisy(spark, rows=800)
    model = train_averaged(Perceptron(names), df, names, epochs=1, label="label", part_rows=10)   # 80 parts, two steps
    start = Perceptron(names)
    assert all(np.isfinite(p).all() for p in model.params)
    assert 0 < np.abs(model.params[0] - start.params[0]).max() < 0.0011   # each part takes one step of 0.001 at most


def test_rows_are_packed_once_for_all_passes(spark, monkeypatch):
    names, _, df = _noisy(spark)
    columns, original = [], type(df).mapInPandas
    monkeypatch.setattr(type(df), "mapInPandas", lambda self, *a, **k: columns.append(len(self.columns)) or original(self, *a, **k))
    train_averaged(Perceptron(names), df, names, epochs=3, label="label")
    assert columns == [1, 1, 1]
