"""Access to the flow tables of a data folder (one Parquet table per name)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; time columns without zone become UTC timestamps."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    casts = [F.col(f.name).cast("timestamp").alias(f.name) if f.dataType.typeName() == "timestamp_ntz"
             else F.col(f"`{f.name}`") for f in df.schema.fields]
    if any(f.dataType.typeName() == "timestamp_ntz" for f in df.schema.fields):
        df = df.select(*casts)
    return df


def distinct_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detector score feed with redelivered messages (equal score_id) counted once."""
    return load_table(spark, data_dir, "flow_scores").dropDuplicates(["score_id"])
