"""Operators on small tables built here, with odd rows, against hand-computed answers."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowguard.functions.columns import clean_attack_name, parse_finite_double
from flowguard.operators import hosts, metrics
from flowguard.operators.adwin import AdwinStream
from flowguard.operators.cleaning import drop_garbage_rows, filter_iot_profile, normalize_unsw_category
from flowguard.operators.drift import ks_two_sample
from flowguard.operators.encoding import apply_minmax, fit_levels, fit_minmax, one_hot_wide
from flowguard.operators.ranking import bucket_count, exact_quantiles, with_positions
from flowguard.operators.splits import class_quotas, temporal_split
from flowguard.plans.scores import best_grid_threshold


def test_parsing_and_names(spark):
    df = spark.createDataFrame([("12",), ("1e3",), ("sbytes",), ("NaN",), (None,), (" 12.5 ",), ("0x2f",), ("",)], "s string")
    got = [r[0] for r in df.select(parse_finite_double("s")).collect()]
    assert got == [12.0, 1000.0, None, None, None, 12.5, None, None]
    kept = drop_garbage_rows(df, "s", "numeric").count()
    assert kept == 3
    digits = [r[0] for r in drop_garbage_rows(df, "s", "digits").collect()]
    assert digits == ["12", " 12.5 "]
    names = spark.createDataFrame([("smurf..",), (" Backdoors ",), ("NORMAL.",)], "s string")
    assert [r[0] for r in names.select(clean_attack_name("s")).collect()] == ["smurf", "backdoors", "normal"]
    assert [r[0] for r in names.select(normalize_unsw_category("s")).collect()][1] == "backdoor"


def test_minmax_and_one_hot(spark):
    fit = spark.createDataFrame([(2.0,), (6.0,)], "x double")
    assert apply_minmax(spark.createDataFrame([(8.0,)], "x double"), fit_minmax(fit, ["x"])).first()[0] == 1.5
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    vals = apply_minmax(spark.createDataFrame([(5.0,), (7.0,)], "x double"), fit_minmax(const, ["x"])).collect()
    assert [r[0] for r in vals] == [0.0, 2.0]
    levels = fit_levels(spark.createDataFrame([("tcp",), ("udp",), (None,)], "p string"), ["p"])
    out = one_hot_wide(spark.createDataFrame([("icmp",)], "p string"), levels).first()
    assert (out["p_tcp"], out["p_udp"]) == (0, 0)


def test_iot_filter_and_host_features(spark):
    df = spark.createDataFrame([(1, 500.0, 12, 0.5, "dns"), (2, 501.0, 12, 0.1, "dns"), (3, 1.0, 1, 0.1, "-")],
                               "flow_id int, sbytes double, dbytes long, Sintpkt double, service string")
    assert [r[0] for r in filter_iot_profile(df).collect()] == [1]
    flows = spark.createDataFrame([("a", 1.0, 2, "x", "d1"), ("a", 3.0, 6, None, "d2"), ("b", None, 0, "y", "d1")],
                                  "src string, iat double, pkts long, svc string, dst string")
    s = {r["src"]: r for r in hosts.source_features(flows, "src", "iat", "pkts", "svc", "dst").collect()}
    assert s["a"]["iat_variance"] == 2.0 and s["b"]["iat_variance"] == 0.0
    assert s["a"]["burstiness"] == 1.5 and s["b"]["burstiness"] == 0.0
    assert s["a"]["service_sparsity"] == 2 and s["a"]["fan_out"] == 2


def test_positions_and_temporal_split(spark):
    df = spark.range(7).withColumnRenamed("id", "k")
    s = temporal_split(df, "k").groupBy("split").count().collect()
    assert {r["split"]: r["count"] for r in s} == {"T0": 4, "T1": 1, "T2": 2}
    big = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    for parts in (1, 7):
        p = with_positions(big.repartition(parts), ["k"], ["g"], name="p", n_buckets=16).collect()
        for g in range(3):
            ks = sorted((r["k"], r["p"]) for r in p if r["g"] == g)
            assert [x[1] for x in ks] == list(range(len(ks)))


def test_quantiles_and_quotas(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5]], "v double")
    assert abs(exact_quantiles(df, "v", [0.85]).first()["quantile"] - 4.4) < 1e-12
    counts = spark.createDataFrame([("a", 10), ("b", 3)], "_class string, n bigint")
    assert {r["_class"]: r["_quota"] for r in class_quotas(counts, 0.3).collect()} == {"a": 3, "b": 1}
    counts = spark.createDataFrame([(None, 5), ("b", 5), ("c", 10**11)], "_class string, n bigint")
    assert {r["_class"]: r["_quota"] for r in class_quotas(counts, 0.3).collect()} == {None: 1, "b": 2, "c": 30_000_000_000}


def test_buckets_follow_the_rows():
    assert [bucket_count(n) for n in (0, 16_000_000, 16_000_001, 10**12)] == [64, 64, 128, 4096]


def test_pr_auc_examples(spark):
    a = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    b = spark.createDataFrame([(1, 0.9), (0, 0.9), (1, 0.5), (0, 0.1)], "label int, score double")
    one = spark.createDataFrame([(1, 0.9), (1, 0.2)], "label int, score double")
    auc = [metrics.pr_auc(d.withColumn("g", F.lit(1)), ["g"]).first()["pr_auc"] for d in (a, b, one)]
    assert abs(auc[0] - 0.791667) < 1e-6 and abs(auc[1] - 0.666667) < 1e-6 and auc[2] == 0.0


def test_ks_statistic(spark):
    rows = [(v, 0) for v in (1, 2, 3, 4)] + [(v, 1) for v in (3, 4, 5, 6)]
    df = spark.createDataFrame([(float(v), s, "f") for v, s in rows], "value double, side int, feature string")
    assert abs(ks_two_sample(df, ["feature"], "value", "side").first()["ks_stat"] - 0.5) < 1e-12


def test_recalibrate_without_attacks(spark):
    df = spark.createDataFrame([("d", 0.3 + i / 100, 0) for i in range(20)], "detector string, score double, label int")
    r = best_grid_threshold(df, ["detector"]).first()
    assert r["threshold"] == 0.515 and r["f1"] == 0.0


def test_adwin_steps():
    s = AdwinStream()
    hits = [i for i, x in enumerate([0.0] * 1000 + [1.0] * 1000) if s.feed(x)]
    assert hits and 1000 <= hits[0] <= 1100
    s = AdwinStream()
    assert not any(s.feed(0.0) for _ in range(2000))


def test_sequence_cnn_gradients():
    from flowguard.models.nets import SequenceCNN
    m = SequenceCNN(4, 3, filters=(5, 6), hidden=4, dropout=0.0)
    rng = np.random.default_rng(0)
    x, y = rng.normal(size=(7, 12)), rng.integers(0, 2, 7)
    _, grads = m.loss_grad(x, None, y)
    for i, p in enumerate(m.params):
        for idx in itertools.islice(np.ndindex(p.shape), 20):
            old = p[idx]
            p[idx] = old + 1e-6
            up, _ = m.loss_grad(x, None, y)
            p[idx] = old - 1e-6
            down, _ = m.loss_grad(x, None, y)
            p[idx] = old
            assert abs((up - down) / 2e-6 - grads[i][idx]) < 1e-6


def test_sequence_cnn_learns_last_flow(spark):
    """Windows whose last step is shifted are attacks; the trained network ranks them first."""
    from flowguard.models.nets import SequenceCNN, score_frame, train_averaged
    rng = np.random.default_rng(1)
    rows = []
    for i in range(1200):
        y = int(rng.random() < 0.3)
        x = rng.normal(size=(4, 2))
        x[-1] += 2.0 * y
        rows.append((i, y, *map(float, x.ravel())))
    cols = [f"v{i}" for i in range(8)]
    df = spark.createDataFrame(rows, ["flow_id", "binary_label", *cols])
    model = train_averaged(SequenceCNN(4, 2, filters=(4, 8), hidden=8), df, cols, epochs=10, batch=64,
                           label="binary_label")
    scored = score_frame(model, df, cols).toPandas()
    attack = scored[scored.binary_label == 1].score.mean()
    benign = scored[scored.binary_label == 0].score.mean()
    assert attack > benign + 0.3


def test_positions_keep_null_groups_and_sort_nulls_last(spark):
    """Rows with a null group or a null sort key keep their place: nulls sort last, as in SQL."""
    rows = [(i, None if i % 7 == 0 else f"g{i % 3}", None if i % 5 == 0 else float(i % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r["id"]: r["p"] for r in with_positions(df, ["v", "id"], ["g"], name="p").collect()}
    assert len(got) == len(rows)
    groups = {}
    for i, g, v in rows:
        groups.setdefault(g, []).append((v is None, v if v is not None else 0.0, i))
    for members in groups.values():
        for pos, (_, _, i) in enumerate(sorted(members)):
            assert got[i] == pos


def test_pr_auc_without_attacks_is_zero(spark):
    none = spark.createDataFrame([("g", 0, 0.9), ("g", 0, 0.2), ("h", 1, 0.8), ("h", 0, 0.1)], "g string, label int, score double")
    assert {r["g"]: r["pr_auc"] for r in metrics.pr_auc(none, ["g"]).collect()} == {"g": 0.0, "h": 1.0}


def test_stages_and_models_follow_their_input(spark, tmp_path):
    from flowguard.models import trees
    from flowguard.stages import cached_stage

    def stage(folder):
        return cached_stage(spark, "test_rows", str(tmp_path / folder), lambda: spark.read.parquet(f"{tmp_path}/{folder}/t.parquet"))

    for folder, n in (("a", 10), ("b", 20)):
        spark.range(n).write.parquet(f"{tmp_path}/{folder}/t.parquet")
    first, second = stage("a"), stage("b")
    spark.range(30).write.mode("overwrite").parquet(f"{tmp_path}/a/t.parquet")
    assert (stage("a").count(), first.count(), second.count()) == (30, 10, 20)
    rows = spark.range(200).selectExpr("double(id) as x", "double(id % 7) as y", "int(id % 2) as binary_label")
    models = [trees.fit_saved(rows, [trees.boosted_trees(["x", "y"], trees=n, depth=2)], "same rows")[0] for n in (2, 2, 3)]
    assert [len(m.trees) for m in models] == [2, 2, 3] and models[0].nodes.equals(models[1].nodes)
