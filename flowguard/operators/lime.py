"""LIME for tabular flows (Ribeiro, Singh and Guestrin 2016), with quartile discretization.

Training quartiles and per-bin statistics are small aggregates. Perturbations are generated in
Spark (a seeded bin draw per sample and feature, then a clipped normal value inside the bin),
scored by the model in the same job, and each explained flow's weighted ridge regression on the
'same bin as the instance' indicators runs in ``applyInPandas`` (one group of ``samples`` rows
per explained flow)."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.columns import seeded_uniform
from flowguard.operators.ranking import exact_quantiles
from flowguard.session import ship_package


def _bin_of(col, q):
    return (F.when(F.col(col) <= q[0], 0).when(F.col(col) <= q[1], 1).when(F.col(col) <= q[2], 2).otherwise(3))


def explain(train: DataFrame, instances: DataFrame, key: str, features, predict, samples=500, keep=6, seed=42,
            kernel_width=None) -> DataFrame:
    """One row per instance: the strongest signed rule among the ``keep`` ridge features.

    ``predict`` maps a DataFrame with the feature columns to one with an added ``score``."""
    ship_package(train.sparkSession)
    feats = list(features)
    width = kernel_width or 0.75 * math.sqrt(len(feats))
    long = train.select(F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).cast("double").alias("v"))
                                          for f in feats])).alias("x")).select("x.f", "x.v")
    qs = {}
    for r in exact_quantiles(long, "v", [0.25, 0.5, 0.75], ["f"], name="qv").collect():
        qs.setdefault(r["f"], {})[r["q"]] = r["qv"]
    quart = {f: [qs[f][0.25], qs[f][0.5], qs[f][0.75]] for f in feats}
    binned = train.select(*[_bin_of(f, quart[f]).alias(f"{f}__b") for f in feats], *feats)
    stats = {}
    for f in feats:
        for r in binned.groupBy(f"{f}__b").agg(F.count(F.lit(1)).alias("n"), F.avg(f).alias("m"),
                                               F.stddev_pop(f).alias("s"), F.min(f).alias("lo"),
                                               F.max(f).alias("hi")).collect():
            stats[(f, r[f"{f}__b"])] = (r["n"], r["m"], r["s"] or 0.0, r["lo"], r["hi"])
    inst = instances.select(key, *[_bin_of(f, quart[f]).alias(f"{f}__ib") for f in feats], *feats)
    pert = inst.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(samples - 1))))
    cols = []
    for f in feats:
        counts = [stats.get((f, b), (0, 0.0, 0.0, 0.0, 0.0)) for b in range(4)]
        total = sum(c[0] for c in counts) or 1
        cum = np.cumsum([c[0] / total for c in counts])
        u = seeded_uniform(seed, f"lime_bin_{f}", key, "_j")
        b = F.when(u < float(cum[0]), 0).when(u < float(cum[1]), 1).when(u < float(cum[2]), 2).otherwise(3)
        u1 = seeded_uniform(seed, f"lime_v1_{f}", key, "_j") + F.lit(1e-12)
        u2 = seeded_uniform(seed, f"lime_v2_{f}", key, "_j")
        normal = F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)
        val, lo, hi = F.lit(0.0), F.lit(0.0), F.lit(0.0)
        for k, (_, m, s, mn, mx) in enumerate(counts):
            val = F.when(b == k, F.lit(m or 0.0) + F.lit(s) * normal).otherwise(val)
            lo = F.when(b == k, F.lit(mn if mn is not None else 0.0)).otherwise(lo)
            hi = F.when(b == k, F.lit(mx if mx is not None else 0.0)).otherwise(hi)
        first = F.col("_j") == 0  # the first sample is the instance itself
        cols += [F.when(first, F.col(f)).otherwise(F.least(F.greatest(val, lo), hi)).alias(f),
                 F.when(first, F.lit(1)).otherwise((b == F.col(f"{f}__ib")).cast("int")).alias(f"{f}__z")]
    pert = pert.select(key, "_j", *cols, *[f"{f}__ib" for f in feats])
    scored = predict(pert)
    zs = [f"{f}__z" for f in feats]

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        z = pdf[zs].to_numpy(dtype=float)
        y = pdf["score"].to_numpy(dtype=float)
        d = np.sqrt(((1.0 - z) ** 2).sum(axis=1))
        w = np.sqrt(np.exp(-(d ** 2) / width ** 2))

        def ridge(idx):
            a = np.c_[z[:, idx], np.ones(len(z))]
            aw = a * w[:, None]
            reg = np.eye(a.shape[1])
            reg[-1, -1] = 0.0
            return np.linalg.solve(a.T @ aw + reg, aw.T @ y)[:-1]

        coef = ridge(list(range(len(feats))))
        top = list(np.argsort(-np.abs(coef))[:keep])
        coef6 = ridge(top)
        k = int(np.argmax(np.abs(coef6)))
        f = feats[top[k]]
        b = int(pdf[f"{f}__ib"].iloc[0])
        q = quart[f]
        rule = [f"{f} <= {q[0]:.2f}", f"{q[0]:.2f} < {f} <= {q[1]:.2f}", f"{q[1]:.2f} < {f} <= {q[2]:.2f}",
                f"{f} > {q[2]:.2f}"][b]
        return pd.DataFrame({key: [pdf[key].iloc[0]], "top_feature": [rule], "top_weight": [float(coef6[k])]})

    return scored.select(key, "score", *zs, *[f"{f}__ib" for f in feats]).groupBy(key).applyInPandas(
        fit, f"{key} long, top_feature string, top_weight double")
