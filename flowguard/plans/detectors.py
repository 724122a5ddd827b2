"""Detector jobs: fit on one period or split of the harmonized tables, score another."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.models import trees
from flowguard.models.iforest import fit_isolation_forest
from flowguard.operators.cleaning import filter_iot_profile
from flowguard.operators.ranking import exact_quantiles
from flowguard.plans.harmonize import harmonized_kdd, harmonized_unsw
from flowguard.plans.ingest import unsw_flows
from flowguard.schema import HARMONIZED_FEATURES
from flowguard.stages import data_version

OUT = ["flow_id", "split", "score", "prediction", "binary_label"]


def boosted_presets(spark, data_dir, train: DataFrame, features, tag="") -> dict:
    """A model of each preset, both grown together."""
    specs = [trees.boosted_trees(features, p) for p in trees.PRESETS]
    return dict(zip(trees.PRESETS, trees.fit_saved(train, specs, f"{data_version(spark, data_dir)}|{tag}")))


def boosted_model(spark, data_dir, train: DataFrame, features, preset="xgb", tag="", **override):
    return trees.fit_saved(train, [trees.boosted_trees(features, preset, **override)], f"{data_version(spark, data_dir)}|{tag}")[0]


def detect_boosted_trees(spark: SparkSession, data_dir: str, preset="xgb") -> DataFrame:
    """Boosted trees fitted on harmonized T0 flows; attack probability for every T1 and T2 flow."""
    h = harmonized_unsw(spark, data_dir)
    model = boosted_model(spark, data_dir, h.where(F.col("split") == "T0"), HARMONIZED_FEATURES, preset, "T0")
    return trees.score(model, h.where(F.col("split").isin("T1", "T2"))).select(*OUT)


def detect_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 64-32 perceptron fitted on harmonized NSL train rows with early stopping; probability for every test row."""
    nsl = harmonized_kdd(spark, data_dir).where(F.col("dataset") == "nsl")
    model = trees.fit_perceptron(nsl.where(F.col("split") == "train"), HARMONIZED_FEATURES, f"{data_version(spark, data_dir)}|nsl")
    return trees.score(model, nsl.where(F.col("split") == "test")).select(*OUT)


def iot_profile_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Harmonized UNSW flows whose raw flow passes the IoT profile filter."""
    keep = filter_iot_profile(unsw_flows(spark, data_dir)).select("flow_id")
    return harmonized_unsw(spark, data_dir).join(keep, "flow_id", "left_semi")


def detect_isolation_forest(spark: SparkSession, data_dir: str, contamination=0.1, seed=42) -> DataFrame:
    """Isolation-forest scores of the IoT-profile flows, alerting above the (1 - c) quantile."""
    rows = iot_profile_flows(spark, data_dir)
    forest = fit_isolation_forest(rows, HARMONIZED_FEATURES, "flow_id", seed=seed)
    scored = forest.transform(rows.select("flow_id", "split", "binary_label", *HARMONIZED_FEATURES)).cache()
    cut = exact_quantiles(scored, "score", [1.0 - contamination], name="t").first()["t"]
    return scored.withColumn("prediction", (F.col("score") > F.lit(cut)).cast("int")).select(*OUT)


def _one_class(spark, data_dir, model, contamination=0.13, epochs=30):
    from flowguard.models.nets import score_frame, train_averaged
    h = harmonized_unsw(spark, data_dir)
    normal = h.where((F.col("split") == "T0") & (F.col("binary_label") == 0))
    train_averaged(model, normal, HARMONIZED_FEATURES, epochs=epochs)
    train_scores = score_frame(model, normal.select("flow_id", *HARMONIZED_FEATURES), HARMONIZED_FEATURES)
    cut = exact_quantiles(train_scores, "score", [1.0 - contamination], name="t").first()["t"]
    test = h.where(F.col("split") == "T2")
    scored = score_frame(model, test.select("flow_id", "split", "binary_label", *HARMONIZED_FEATURES),
                         HARMONIZED_FEATURES)
    return scored.withColumn("prediction", (F.col("score") >= F.lit(cut)).cast("int")).select(*OUT)


def detect_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autoencoder trained on benign T0 flows; T2 flows scored by reconstruction error."""
    from flowguard.models.nets import AutoEncoder
    return _one_class(spark, data_dir, AutoEncoder(len(HARMONIZED_FEATURES)))


def detect_vae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variational autoencoder on benign T0 flows; T2 flows scored by reconstruction error only."""
    from flowguard.models.nets import VariationalAutoEncoder
    return _one_class(spark, data_dir, VariationalAutoEncoder(len(HARMONIZED_FEATURES)))


def detect_deep_svdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deep SVDD on benign T0 flows; T2 flows scored by squared distance to the centre."""
    from flowguard.models.nets import DeepSVDD
    return _one_class(spark, data_dir, DeepSVDD(len(HARMONIZED_FEATURES)))


def detect_sequence_cnn(spark: SparkSession, data_dir: str, w: int = 10, epochs: int = 30) -> DataFrame:
    """A 1-D convolutional network trained on T0 windows of w consecutive flows, scoring T2
    windows by the softmax probability that the window's last flow is an attack."""
    from flowguard.models.nets import SequenceCNN, score_frame, train_averaged
    from flowguard.plans.sequences import sequence_windows
    n = w * len(HARMONIZED_FEATURES)
    cols = [f"v{i}" for i in range(n)]
    windows = sequence_windows(spark, data_dir, w).select(
        F.col("end_flow_id").alias("flow_id"), "split", F.col("label").alias("binary_label"),
        *[F.col("window")[i].cast("double").alias(c) for i, c in enumerate(cols)])
    model = SequenceCNN(w, len(HARMONIZED_FEATURES))
    train_averaged(model, windows.where(F.col("split") == "T0"), cols, epochs=epochs, batch=128,
                   label="binary_label")
    scored = score_frame(model, windows.where(F.col("split") == "T2"), cols)
    return scored.withColumn("prediction", (F.col("score") >= 0.5).cast("int")).select(*OUT)
