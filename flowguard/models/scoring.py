"""Scores of fitted tree models as columns, computed in Arrow batches.

A model has ``features`` and ``scores(x)``, where ``x`` holds one row per feature."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from flowguard.session import ship_package


def score_column(spark: SparkSession, model) -> Column:
    """The model's score of each row."""
    return all_scores(spark, [model])[0]


def all_scores(spark: SparkSession, models: list) -> Column:
    """An array with the scores of all ``models``, in their order. Missing features are NaN to them."""
    ship_package(spark)
    names = sorted({f for m in models for f in m.features})
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("array<double>")
    def score(*columns: pd.Series) -> pd.Series:
        x = np.stack([c.to_numpy(dtype=float, na_value=np.nan) for c in columns])
        found = np.stack([m.scores(x[[names.index(f) for f in m.features]]) for m in shared.value], axis=1)
        return pd.Series(list(found))

    return score(*[F.col(c).cast("double") for c in names])
