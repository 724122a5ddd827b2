"""Supervised detectors: boosted trees with two presets, and a perceptron.

Scores are the attack probability as a double column. Fitted models are saved in the stage folder."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.models.boosting import BoostedModel, BoostSpec, fit_boosted
from flowguard.models.nets import Perceptron, train_averaged
from flowguard.models.scoring import score_column
from flowguard.session import stage_path
from flowguard.stages import build_lock, path_exists

#: Boosted-tree presets: 'xgb' grows by level, 'lgb' by best leaf with a lower rate.
PRESETS = {"xgb": {"trees": 200, "depth": 6, "rate": 0.3},
           "lgb": {"trees": 200, "depth": 8, "rate": 0.1, "leaves": 31, "l2": 0.0, "least_rows": 20, "least_weight": 1e-3}}


def boosted_trees(features, preset="xgb", **settings) -> BoostSpec:
    """Settings of a preset, some of them replaced."""
    return BoostSpec(tuple(features), **{**PRESETS[preset], **settings})


def fit_saved(train: DataFrame, specs: list[BoostSpec], cache_key: str, label="binary_label") -> list[BoostedModel]:
    """A model for each of ``specs``: those that an earlier fit saved in the stage folder, the others
    grown together. ``cache_key`` names the training rows."""
    spark = train.sparkSession
    paths = [stage_path(spark, "models", hashlib.md5(f"{cache_key}|{label}|{s}".encode()).hexdigest()[:16]) for s in specs]
    with build_lock(stage_path(spark, "models", cache_key)):
        missing = [i for i, path in enumerate(paths) if not path_exists(spark, f"{path}/_SUCCESS")]
        if missing:
            for i, model in zip(missing, fit_boosted(train, label, [specs[i] for i in missing])):
                model.save(spark, paths[i])
    return [BoostedModel.load(spark, path) for path in paths]


def fit_perceptron(train: DataFrame, features, cache_key: str, key="flow_id", label="binary_label", epochs=100, patience=10) -> Perceptron:
    """A 64-32 perceptron, or the one that an earlier fit saved in the stage folder. It stops early, by its
    loss on a tenth of the training rows. ``cache_key`` names the training rows, ``key`` their ids."""
    spark = train.sparkSession
    model = Perceptron(features)
    path = stage_path(spark, "models", hashlib.md5(f"{cache_key}|{label}|perceptron|{model.features}|{epochs}|{patience}".encode()).hexdigest()[:16])
    if not path_exists(spark, f"{path}/_SUCCESS"):
        train_averaged(model, train, model.features, epochs=epochs, batch=200, key=key, label=label, patience=patience)
        layers = [(i, list(p.shape), p.ravel().tolist()) for i, p in enumerate(model.params)]
        spark.createDataFrame(layers, "layer int, shape array<int>, weights array<double>").coalesce(1).write.mode("overwrite").parquet(path)
    layers = spark.read.parquet(path).orderBy("layer").collect()
    model.params = [np.array(r["weights"]).reshape(r["shape"]) for r in layers]
    return model


def score(model: BoostedModel | Perceptron, df: DataFrame, threshold: float = 0.5, name="score") -> DataFrame:
    """Attack probability as ``score`` and ``prediction`` = score >= threshold."""
    return df.withColumn(name, score_column(df.sparkSession, model)).withColumn("prediction", (F.col(name) >= F.lit(threshold)).cast("int"))
