"""Live ADWIN on the score feed, per detector.

The feed arrives in score_id order. A message is late when its scored_at is more than
``max_delay`` before the largest scored_at of every earlier message; late messages are dropped
and counted per detector. The others are held per detector in a reorder buffer and released in
(scored_at, score_id) order once the watermark (largest scored_at minus ``max_delay``) passes
them, because no later on-time message can precede them. Released scores feed the detector.

Per micro-batch (``foreachBatch``): redeliveries are dropped by the stream's own
de-duplication state; lateness uses a distributed prefix max within the batch plus the
carried maximum; each detector's state (detector histogram, position counter, buffer) is a row
of a versioned state table, cogrouped with that detector's new rows on executors. Outputs and
state are written under the batch id and committed by a marker, so a replayed batch recomputes
the same result from the same base, whatever the micro-batch sizes."""

import pickle

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators.adwin import AdwinStream
from flowguard.operators.ranking import with_prefix_max
from flowguard.session import ship_package
from flowguard.streaming.feed import commit, committed_batches, latest_before, version_path

STATE_SCHEMA = "detector string, blob binary"
EVENT_SCHEMA = "kind string, detector string, position bigint, score_id bigint, blob binary"


def _advance(watermark, params, flush=False):
    """Cogroup function: (new rows, state row) of one detector -> drift events and new state."""
    def run(key, rows: pd.DataFrame, state: pd.DataFrame) -> pd.DataFrame:
        det = key[0]
        if len(state):
            stream, buffer = pickle.loads(state["blob"].iloc[0])
        else:
            stream, buffer = AdwinStream(**params), []
        buffer.extend(zip(rows["scored_at"].tolist(), rows["score_id"].tolist(), rows["score"].tolist()))
        buffer.sort(key=lambda r: (r[0], r[1]))
        cut = len(buffer) if flush else sum(1 for r in buffer if r[0] < watermark)
        out = []
        for ts, sid, score in buffer[:cut]:
            if stream.feed(score):
                out.append(("event", det, stream.position - 1, int(sid), None))
        buffer = buffer[cut:]
        out.append(("state", det, None, None, pickle.dumps((stream, buffer))))
        return pd.DataFrame(out, columns=["kind", "detector", "position", "score_id", "blob"])
    return run


class DriftStreamJob:
    """Writes drift events, late counts and detector state under ``root``."""

    def __init__(self, spark: SparkSession, root: str, max_delay_seconds=3600, **params):
        self.spark = spark
        ship_package(spark)
        self.root = root
        self.delay = int(max_delay_seconds * 1_000_000)
        self.params = params

    def _state(self, base_id):
        if base_id is None:
            return self.spark.createDataFrame([], STATE_SCHEMA), None
        st = self.spark.read.parquet(version_path(self.root, "state", base_id))
        g = self.spark.read.parquet(version_path(self.root, "global", base_id)).first()
        return st, g["max_ts"]

    def _step(self, rows: DataFrame, batch_id: int, state: DataFrame, watermark, flush=False):
        ev = rows.groupBy("detector").cogroup(state.groupBy("detector")).applyInPandas(
            _advance(watermark, self.params, flush), EVENT_SCHEMA).cache()
        ev.where("kind = 'event'").select("detector", "position", "score_id").write.mode("overwrite") \
            .parquet(version_path(self.root, "events", batch_id))
        ev.where("kind = 'state'").select("detector", "blob").write.mode("overwrite") \
            .parquet(version_path(self.root, "state", batch_id))
        ev.unpersist()

    def process(self, batch: DataFrame, batch_id: int):
        spark = self.spark
        base_id = latest_before(spark, self.root, batch_id)
        state, carried = self._state(base_id)
        rows = batch.select("score_id", "detector", F.unix_micros("scored_at").alias("ts"), "scored_at", "score")
        rows = with_prefix_max(rows, "score_id", "ts", "_before")
        if carried is not None:
            rows = rows.withColumn("_before", F.greatest(F.col("_before"), F.lit(carried)))
        rows = rows.withColumn("late", F.coalesce(F.col("ts") < F.col("_before") - self.delay, F.lit(False))).cache()
        batch_max = rows.agg(F.max("ts")).first()[0]
        new_max = max(v for v in (carried, batch_max) if v is not None) if (carried or batch_max) is not None else None
        rows.where("late").groupBy("detector").agg(F.count(F.lit(1)).alias("late_rows")).write.mode("overwrite") \
            .parquet(version_path(self.root, "late", batch_id))
        on_time = rows.where(~F.col("late")).select("detector", F.col("ts").alias("scored_at"), "score_id", "score")
        watermark = (new_max - self.delay) if new_max is not None else float("-inf")
        self._step(on_time, batch_id, state, watermark)
        spark.createDataFrame([(new_max,)], "max_ts bigint").write.mode("overwrite") \
            .parquet(version_path(self.root, "global", batch_id))
        rows.unpersist()
        commit(spark, self.root, batch_id)

    def flush(self):
        """Release every buffered score (end of the stream); written as the batch after the last."""
        done = committed_batches(self.spark, self.root)
        if not done:
            return
        last = done[-1]
        state, carried = self._state(last)
        empty = self.spark.createDataFrame([], "detector string, scored_at bigint, score_id bigint, score double")
        self._step(empty, last + 1, state, float("inf"), flush=True)
        self.spark.createDataFrame([(carried,)], "max_ts bigint").write.mode("overwrite") \
            .parquet(version_path(self.root, "global", last + 1))
        self.spark.createDataFrame([], "detector string, late_rows bigint").write.mode("overwrite") \
            .parquet(version_path(self.root, "late", last + 1))
        commit(self.spark, self.root, last + 1)

    def start(self, stream: DataFrame, checkpoint: str, available_now=True):
        w = stream.dropDuplicates(["score_id"]).writeStream.foreachBatch(self.process) \
            .option("checkpointLocation", checkpoint)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    def _read_all(self, kind, schema):
        paths = [version_path(self.root, kind, b) for b in committed_batches(self.spark, self.root)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def events(self) -> DataFrame:
        return self._read_all("events", "detector string, position bigint, score_id bigint")

    def late_counts(self) -> DataFrame:
        return self._read_all("late", "detector string, late_rows bigint").groupBy("detector") \
            .agg(F.sum("late_rows").alias("late_rows"))
