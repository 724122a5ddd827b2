"""Alerts from the score feed: redelivered messages dropped once, every score at or above the
threshold appended to a Parquet sink. The file sink and the checkpoint make the output exactly
once across restarts; late messages are kept, so the final sink equals the batch answer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALERT_COLUMNS = ["score_id", "flow_id", "detector", "scored_at", "score", "label"]


def start_alerts(stream: DataFrame, threshold: float, sink: str, checkpoint: str, available_now=True):
    """Start the alert query; de-duplication state is keyed by score_id in the state store."""
    alerts = stream.dropDuplicates(["score_id"]).where(F.col("score") >= F.lit(threshold)).select(*ALERT_COLUMNS)
    w = (alerts.writeStream.format("parquet").outputMode("append")
         .option("path", sink).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*ALERT_COLUMNS)
