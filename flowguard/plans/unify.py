"""All flow families in one scaled table with a training and a test side."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators.encoding import apply_minmax, bounds_frame, fit_minmax
from flowguard.operators.splits import stratified_split
from flowguard.plans.harmonize import harmonize_kdd_flows, harmonize_ton_flows, harmonize_unsw_flows
from flowguard.schema import HARMONIZED_FEATURES
from flowguard.stages import cached_stage

UNIFIED_COLUMNS = ["dataset", "flow_id", "split", "features", "binary_label"]


def check_features(name: str, flows: DataFrame) -> None:
    """Refuse a table whose features differ from the shared schema, in names or in order."""
    found = [c for c in flows.columns if c.startswith("f_")]
    if found != HARMONIZED_FEATURES:
        raise ValueError(f"features of {name} differ from the shared schema: {found}")


def build_unified_flows(spark: SparkSession, data_dir: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    """One row per harmonized flow, with its features as an array scaled by the bounds of its dataset's
    training rows. Families without a split of their own are divided by class. Writes the table by
    dataset and split, and the bounds (stage ``unified_bounds``)."""
    kdd = harmonize_kdd_flows(spark, data_dir)
    sides = {
        "kdd": stratified_split(kdd.where(F.col("dataset") == "kdd").drop("split"), "category", "flow_id", test_share, seed),
        "nsl": kdd.where(F.col("dataset") == "nsl"),
        "ton": stratified_split(harmonize_ton_flows(spark, data_dir), "type", "flow_id", test_share, seed),
        "unsw": harmonize_unsw_flows(spark, data_dir),
    }
    for name, flows in sides.items():
        check_features(name, flows)
    settings = f"{test_share}_{seed}"
    raw = cached_stage(spark, f"unified_unscaled_{settings}", data_dir, lambda: reduce(DataFrame.unionByName, [
        flows.select(F.lit(name).alias("dataset"), "flow_id", "split", *HARMONIZED_FEATURES, "binary_label") for name, flows in sides.items()]),
        partition_by=["dataset", "split"])
    parts = {name: raw.where(F.col("dataset") == name) for name in sides}
    bounds = {name: fit_minmax(part.where(F.col("split").isin("train", "T0")), HARMONIZED_FEATURES) for name, part in parts.items()}
    cached_stage(spark, f"unified_bounds_{settings}", data_dir, lambda: reduce(DataFrame.unionByName, [
        bounds_frame(spark, b).withColumn("dataset", F.lit(name)) for name, b in bounds.items()]))
    scaled = [apply_minmax(part, bounds[name]).select("dataset", "flow_id", "split", F.array(*HARMONIZED_FEATURES).alias("features"), "binary_label")
              for name, part in parts.items()]
    return cached_stage(spark, f"unified_{settings}", data_dir, lambda: reduce(DataFrame.unionByName, scaled),
                        partition_by=["dataset", "split"]).select(*UNIFIED_COLUMNS)
