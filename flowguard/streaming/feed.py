"""The score feed as a stream, and exactly-once helpers for micro-batch sinks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.stages import list_children, path_exists

SCORE_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()), T.StructField("flow_id", T.LongType()),
    T.StructField("detector", T.StringType()), T.StructField("period", T.StringType()),
    T.StructField("scored_at", T.TimestampNTZType()), T.StructField("score", T.DoubleType()),
    T.StructField("label", T.IntegerType()),
])


def score_stream(spark: SparkSession, folder: str, pattern: str = "flow_scores*.parquet",
                 max_files_per_trigger: int = None) -> DataFrame:
    """Score messages arriving in ``folder`` as Parquet files, or folders of them, whose names match ``pattern``."""
    r = spark.readStream.schema(SCORE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(f"{folder.rstrip('/')}/{pattern}").withColumn("scored_at", F.col("scored_at").cast("timestamp"))


def committed_batches(spark: SparkSession, root: str):
    """Micro-batch ids whose outputs were completely written (commit marker present)."""
    return sorted(int(n[1:]) for n in list_children(spark, f"{root}/_commits") if n.startswith("b"))


def commit(spark: SparkSession, root: str, batch_id: int):
    spark.createDataFrame([(batch_id,)], "batch_id bigint").coalesce(1).write.mode("overwrite") \
        .parquet(f"{root}/_commits/b{batch_id:010d}")


def latest_before(spark: SparkSession, root: str, batch_id: int):
    """The newest committed batch id below ``batch_id`` (a replayed batch sees the same base)."""
    done = [b for b in committed_batches(spark, root) if b < batch_id]
    return done[-1] if done else None


def version_path(root: str, kind: str, batch_id: int) -> str:
    return f"{root}/{kind}/v{batch_id:010d}"


def exists(spark, path):
    return path_exists(spark, path)
