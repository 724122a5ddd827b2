"""Current score per (detector, flow_id), merged from micro-batches.

Each micro-batch is merged with the sink version committed before it: the row with the latest
scored_at wins, ties to the highest score_id. The rule is a max over a struct, so it is
associative, commutative and idempotent: batch boundaries, order and replays do not change the
result. Versions are written under the batch id and committed by a marker, so a replayed batch
rewrites the same version from the same base."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.streaming.feed import commit, committed_batches, latest_before, version_path

CURRENT_COLUMNS = ["detector", "flow_id", "score_id", "scored_at", "score", "label", "period"]


def merge_current(df: DataFrame) -> DataFrame:
    best = F.max(F.struct("scored_at", "score_id", "score", "label", "period")).alias("b")
    return df.groupBy("detector", "flow_id").agg(best).select("detector", "flow_id", "b.score_id", "b.scored_at",
                                                              "b.score", "b.label", "b.period")


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int):
    base_id = latest_before(spark, root, batch_id)
    rows = batch.select(*CURRENT_COLUMNS)
    if base_id is not None:
        rows = rows.unionByName(spark.read.parquet(version_path(root, "current", base_id)))
    merge_current(rows).write.mode("overwrite").parquet(version_path(root, "current", batch_id))
    commit(spark, root, batch_id)


def start_upsert(stream: DataFrame, root: str, checkpoint: str, available_now=True):
    spark = stream.sparkSession
    w = stream.writeStream.foreachBatch(lambda b, i: upsert_batch(spark, root, b, i)) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_current(spark: SparkSession, root: str) -> DataFrame:
    done = committed_batches(spark, root)
    if not done:
        return spark.createDataFrame([], "detector string, flow_id bigint, score_id bigint, scored_at timestamp, "
                                         "score double, label int, period string")
    return spark.read.parquet(version_path(root, "current", done[-1])).select(*CURRENT_COLUMNS)
