"""ADWIN mean-shift detection (Bifet and Gavalda 2007) over ordered score streams.

The detector keeps an exponential histogram of bucket rows (row i holds buckets of 2**i values,
at most ``max_buckets`` each, oldest first), so its state is O(log n). Every ``clock`` values,
once more than ``grace_period`` values are held, every cut of the window into an older part W0
and a newer part W1 is tested with the Hoeffding-Bernstein bound; on a detection the oldest
bucket is dropped and the test repeats. The caller restarts the window empty after a detection.

For Spark, each stream key is one sequential pass: rows are repartitioned by key, sorted within
partitions, and a ``mapInPandas`` task walks its keys batch by batch, holding only the detector."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.session import ship_package


class Adwin:
    """One adaptive window. ``update(x)`` returns True when a change is detected."""

    def __init__(self, delta=0.002, clock=32, max_buckets=5, min_window_length=5, grace_period=10):
        self.delta = delta
        self.clock = clock
        self.max_buckets = max_buckets
        self.min_window_length = min_window_length
        self.grace_period = grace_period
        self.reset()

    def reset(self):
        self.rows = [[]]          # rows[i]: [total, variance] buckets of 2**i values, oldest first
        self.total = 0.0
        self.variance = 0.0
        self.width = 0
        self.tick = 0

    def update(self, x: float) -> bool:
        x = float(x)
        self.width += 1
        self.rows[0].append([x, 0.0])
        if self.width > 1:
            d = x - self.total / (self.width - 1)
            self.variance += (self.width - 1) * d * d / self.width
        self.total += x
        self._compress()
        return self._detect()

    def _compress(self):
        i = 0
        while i < len(self.rows) and len(self.rows[i]) > self.max_buckets:
            if i + 1 == len(self.rows):
                self.rows.append([])
            (t1, v1), (t2, v2) = self.rows[i][0], self.rows[i][1]
            n = 2 ** i
            mu1, mu2 = t1 / n, t2 / n
            self.rows[i + 1].append([t1 + t2, v1 + v2 + n * n * (mu1 - mu2) ** 2 / (2 * n)])
            del self.rows[i][:2]
            i += 1

    def _cut(self, n0, n1, u0, u1):
        n = self.width
        diff = u0 / n0 - u1 / n1
        v = self.variance / n
        dd = math.log(2.0 * math.log(n) / self.delta)
        m = 1.0 / (n0 - self.min_window_length + 1) + 1.0 / (n1 - self.min_window_length + 1)
        eps = math.sqrt(2 * m * v * dd) + 2.0 / 3.0 * dd * m
        return abs(diff) > eps

    def _delete_oldest(self) -> int:
        level = len(self.rows) - 1
        n = 2 ** level
        t, v = self.rows[level].pop(0)
        self.width -= n
        self.total -= t
        if self.width > 0:
            mu, mu_w = t / n, self.total / self.width
            self.variance -= v + n * self.width * (mu - mu_w) ** 2 / (n + self.width)
            self.variance = max(self.variance, 0.0)
        else:
            self.variance = 0.0
        if not self.rows[level] and level > 0:
            self.rows.pop()
        return n

    def _detect(self) -> bool:
        self.tick += 1
        if self.tick % self.clock != 0 or self.width <= self.grace_period:
            return False
        changed = False
        again = True
        while again and self.width > 0:
            again = False
            n0, n1, u0, u1 = 0, self.width, 0.0, self.total
            levels = range(len(self.rows) - 1, -1, -1)
            stop = False
            for i in levels:
                size = 2 ** i
                for t, _ in self.rows[i]:
                    n0 += size
                    n1 -= size
                    u0 += t
                    u1 -= t
                    if n1 <= 0:
                        stop = True
                        break
                    if n0 >= self.min_window_length and n1 >= self.min_window_length and self._cut(n0, n1, u0, u1):
                        changed = again = True
                        self._delete_oldest()
                        stop = True
                        break
                if stop:
                    break
        return changed


class AdwinStream:
    """ADWIN that restarts empty after each detection and counts positions from 0."""

    def __init__(self, **params):
        self.params = params
        self.detector = Adwin(**params)
        self.position = 0
        self.fired = False

    def feed(self, x) -> bool:
        if self.fired:
            self.detector = Adwin(**self.params)
        self.fired = self.detector.update(x)
        self.position += 1
        return self.fired


def _drift_task(key: str, value: str, params: dict):
    def run(batches):
        current, stream = None, None
        for pdf in batches:
            keys = pdf[key].to_numpy()
            vals = pdf[value].to_numpy(dtype=float)
            out_k, out_p = [], []
            for k, v in zip(keys, vals):
                if k != current:
                    # a key's first row emits a marker (position -1), so keys without drifts are kept
                    current, stream = k, AdwinStream(**params)
                    out_k.append(k)
                    out_p.append(-1)
                if stream.feed(v):
                    out_k.append(k)
                    out_p.append(stream.position - 1)
            yield pd.DataFrame({key: pd.Series(out_k, dtype=object), "position": np.array(out_p, dtype=np.int64)})
    return run


def adwin_drift(df: DataFrame, key: str, order_cols, value: str, delta=0.002, clock=32, max_buckets=5,
                min_window_length=5, grace_period=10) -> DataFrame:
    """Per key: the zero-based positions (in ``order_cols`` order) where ADWIN signals a drift,
    their count and the first one."""
    ship_package(df.sparkSession)
    params = dict(delta=delta, clock=clock, max_buckets=max_buckets, min_window_length=min_window_length,
                  grace_period=grace_period)
    ordered = df.select(key, *order_cols, value).repartition(key).sortWithinPartitions(key, *order_cols)
    events = ordered.select(key, value).mapInPandas(_drift_task(key, value, params), f"{key} string, position bigint")
    events = events.withColumn("position", F.when(F.col("position") >= 0, F.col("position")))
    agg = events.groupBy(key).agg(F.sort_array(F.collect_list("position")).alias("drift_positions"))
    return agg.select(key, F.size("drift_positions").cast("bigint").alias("n_drifts"),
                      F.try_element_at("drift_positions", F.lit(1)).alias("first_drift"), "drift_positions")
