"""Exact search against all products."""

import numpy as np
from pyspark.sql import functions as F

from flowguard.llm import topk
from flowguard.llm.common import whole_vectors


def by_hand(queries, rows, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in rows if v != q)
        out += [(q, i, v, -s) for i, (s, v) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk, "SMALL_GROUP", 100)
    random = np.random.default_rng(3)
    near = random.normal(size=(6, 20))
    rows = [(i, [int(v) for v in np.floor(60 * (near[i % 6] + 0.3 * random.normal(size=20)))]) for i in range(500)]
    rows += [(i, [50] * 20) for i in range(500, 700)]  # many ties
    rows += [(700, [3]), (701, []), (702, [10**9] * 20), (5, rows[5][1])]  # short, empty, very large and repeated vectors
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>").withColumn("rank", F.lit("clash")).withColumn("group", F.lit(1))
    queries = vectors.filter("vec_id % 50 = 0 or vec_id = 5")
    found = sorted(tuple(r) for r in topk.largest_products(queries, vectors.repartition(7)).collect())
    assert found == by_hand([r for r in rows[:-1] if r[0] % 50 == 0 or r[0] == 5], rows, 5)


def test_few_or_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (1, [1.0, None]), (2, None), (3, [nan, 1.0]), (4, [inf, 1.0]), (None, [1.0, 1.0]), (50, [0.5, 1.0])]
    whole = whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 2).filter("vec_id is not null")
    assert sorted(r["vec_id"] for r in whole.collect()) == [0, 50]
    assert sorted(tuple(r) for r in topk.largest_products(whole, whole).collect()) == [(0, 1, 50, 10), (50, 1, 0, 10)]
    assert topk.largest_products(whole, whole.limit(0)).collect() == []
    assert topk.largest_products(whole.limit(0), whole).collect() == []
