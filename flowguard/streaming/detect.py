"""Live detection: arriving flows are cleaned, mapped to the shared features and scored.

Every micro-batch writes its scores, its alerts and its quarantined rows under its own number, so a
batch that is replayed after a failure replaces what it wrote before."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.models import trees
from flowguard.models.boosting import BoostedModel
from flowguard.operators.cleaning import clean_unsw, quarantine_unsw
from flowguard.operators.encoding import apply_minmax
from flowguard.operators.harmonize import harmonize_unsw
from flowguard.schema import HOST_FEATURES

SCORE_SCHEMA = "flow_id long, score double, alert int, binary_label int"


def score_flows(raw: DataFrame, model: BoostedModel, bounds: dict, threshold: float) -> DataFrame:
    """Score raw flow records by a model that doesn't use host features. ``bounds`` scale the others."""
    flows = clean_unsw(raw).withColumns({c: F.lit(0.0) for c in HOST_FEATURES})
    scored = trees.score(model, apply_minmax(harmonize_unsw(flows, keep=["flow_id", "binary_label"]), bounds), threshold)
    return scored.select("flow_id", "score", F.col("prediction").alias("alert"), "binary_label")


def start_detection(stream: DataFrame, model: BoostedModel, bounds: dict, threshold: float, root: str, checkpoint: str):
    spark = stream.sparkSession

    def detect(batch: DataFrame, batch_id: int) -> None:
        def write(rows, kind):
            rows.write.mode("overwrite").parquet(f"{root}/{kind}/batch={batch_id}")

        write(score_flows(batch, model, bounds, threshold), "scores")
        write(spark.read.schema(SCORE_SCHEMA).parquet(f"{root}/scores/batch={batch_id}").where("alert = 1"), "alerts")
        write(quarantine_unsw(batch), "quarantine")

    return stream.writeStream.foreachBatch(detect).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_scores(spark: SparkSession, root: str, kind: str = "scores") -> DataFrame:
    """All ``scores`` or ``alerts`` written so far."""
    return spark.read.schema(SCORE_SCHEMA + ", batch long").parquet(f"{root}/{kind}").drop("batch")
