"""Incidents, the unified table, CSV logs and live flow feeds on small tables."""

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flowguard.models import trees
from flowguard.models.nets import row_noise
from flowguard.plans import incidents, ingest, unify
from flowguard.plans.encoding import _medians, _with_gaps
from flowguard.sources.raw import LAYOUTS


def test_incidents_end_after_a_day_without_alerts(spark):
    day = 86_400
    rows = [("a", "x", 10, .6), ("a", "y", 10 + day, .9), ("a", None, 11 + 2 * day, .7), ("b", "x", 5, .8), ("b", "x", 5, .8)]
    found = incidents.group_incidents(spark.createDataFrame(rows, "srcip string, dstip string, Stime long, score double"))
    assert sorted(map(tuple, found.collect())) == [("a", 10, 10 + day, 2, 2, .9), ("a", 11 + 2 * day, 11 + 2 * day, 1, 0, .7), ("b", 5, 5, 2, 1, .8)]


def test_unified_features_are_scaled_on_training_rows(spark, tiny_dir):
    flows = unify.build_unified_flows(spark, tiny_dir)
    assert flows.count() == flows.select("dataset", "flow_id").distinct().count()
    value = F.explode("features")
    ranges = {(r.dataset, r.split): r for r in flows.select("dataset", "split", value.alias("v")).groupBy("dataset", "split").agg(
        F.min("v").alias("low"), F.max("v").alias("high"), F.count_if(F.col("v").isNull()).alias("nulls")).collect()}
    assert {k for k, _ in ranges} == {"kdd", "nsl", "ton", "unsw"} and not any(r.nulls for r in ranges.values())
    assert all(r.low >= 0 and r.high <= 1 for (_, split), r in ranges.items() if split in ("train", "T0"))


def test_csv_values_come_back_unchanged(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    names = [c for c, _ in LAYOUTS["nsl"].columns]
    odd = ["plain", " padded\t", 'a "quoted" word', "comma, and \\ backslash", "two\nlines", "two\r\nlines", "Größe 日本", '"', "'", "#x"]
    number = {c: "1" for c in names}
    for name, values in (("b", odd), ("a", odd[::-1])):
        os.makedirs(f"{folder}/{name}")
        for k, part in enumerate(np.array_split(np.array(values, object), 2)):
            pd.DataFrame([number | {"service": v, "label": "normal", "protocol_type": ""} for v in part])[names].to_csv(f"{folder}/{name}/{k}.csv", header=False, index=False, lineterminator="\n")
    with open(f"{folder}/a/1.csv", "a") as f:
        f.write("1,too,short\n")  # made up: a damaged record
    found = ingest.ingest_flow_csv(spark, folder, {"nsl": {"b": "b", "a": "a"}}).orderBy("flow_id").collect()
    assert [r.service for r in found] == odd + odd[::-1] and [r.flow_id for r in found] == list(range(20))
    assert {r.protocol for r in found} == {None} and [r.source_file for r in found] == ["b"] * 10 + ["a"] * 10


def feed(data_dir, table, parts):
    """The rows of a table dealt out to several files, as they would arrive."""
    folder = tempfile.mkdtemp(prefix="feed-")
    rows = pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"), dtype_backend="pyarrow")
    for k in range(parts):
        rows.iloc[k::parts].to_parquet(f"{folder}/{table}_{k}.parquet", index=False)
        os.utime(f"{folder}/{table}_{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    return folder, rows


def test_noise_belongs_to_a_row():
    keys = np.arange(20_000)
    noise = row_noise(keys, 7, 8)
    assert np.array_equal(noise[::-1], row_noise(keys[::-1], 7, 8)) and not np.allclose(noise, row_noise(keys, 8, 8))
    assert abs(noise.mean()) < 0.01 and abs(noise.std() - 1) < 0.01 and np.abs(np.corrcoef(noise.T) - np.eye(8)).max() < 0.04
    assert abs(np.corrcoef(noise[1:, 0], noise[:-1, 0])[0, 1]) < 0.04


def test_medians_are_counted_only_where_values_are_missing(spark):
    rows = spark.createDataFrame([(1, 1.0, 5, None), (2, float("nan"), 6, None), (3, 4.0, 7, 2)], "a long, b double, c long, d long")
    assert _with_gaps(rows, ["a", "b", "c", "d"]) == ["b", "d"]
    assert _with_gaps(rows.limit(0), ["a"]) == [] and _with_gaps(rows, []) == []
    assert rows.fillna(_medians(rows, [])).count() == 3
