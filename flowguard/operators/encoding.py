"""Encoding and scaling as fit/transform pairs. Fitting returns small driver-side state
(levels, bounds); transforming is one projection, so it also applies to streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 10_000


def fit_levels(df: DataFrame, cols, max_levels: int = MAX_LEVELS) -> dict:
    """Distinct non-null values of each column, sorted by code point.

    The values are unpivoted and de-duplicated on executors; only the level lists reach the
    driver, and a column with more than ``max_levels`` levels is refused."""
    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v"))
                                          for c in cols])).alias("p")).select("p.c", "p.v")
    distinct = pairs.where(F.col("v").isNotNull()).distinct()
    counts = {r["c"]: r["n"] for r in distinct.groupBy("c").agg(F.count(F.lit(1)).alias("n")).collect()}
    for c, n in counts.items():
        if n > max_levels:
            raise ValueError(f"column {c} has {n} levels, more than {max_levels}")
    levels = {c: [] for c in cols}
    for r in distinct.collect():
        levels[r["c"]].append(r["v"])
    return {c: sorted(v) for c, v in levels.items()}


def one_hot_wide(df: DataFrame, levels: dict, drop_source: bool = True) -> DataFrame:
    """One 0/1 column ``<col>_<level>`` per fitted level; a null or unseen value gives zeros.
    When two indicator names collide, the first wins."""
    seen = set(c.lower() for c in df.columns)
    extra = []
    for c, vals in levels.items():
        for v in vals:
            name = f"{c}_{v}"
            if name.lower() in seen:
                continue
            seen.add(name.lower())
            extra.append(F.when(F.col(c) == F.lit(v), 1).otherwise(0).alias(name))
    out = df.select("*", *extra)
    return out.drop(*levels.keys()) if drop_source else out


def one_hot_long(df: DataFrame, key: str, levels: dict) -> DataFrame:
    """Long form: one row per (key, ``<col>_<level>``) with a 0/1 value."""
    items = [F.struct(F.lit(f"{c}_{v}").alias("indicator"),
                      F.when(F.col(c) == F.lit(v), 1).otherwise(0).alias("value"))
             for c, vals in levels.items() for v in vals]
    if not items:
        return df.select(key, F.lit(None).cast("string").alias("indicator"), F.lit(0).alias("value")).limit(0)
    return (df.select(key, F.explode(F.array(*items)).alias("i"))
            .select(key, "i.indicator", F.col("i.value").cast("int").alias("value")))


def align_columns(train: DataFrame, test: DataFrame, how: str = "left", fill=0):
    """'left': test takes train's columns (missing ones filled); 'inner': both keep shared ones."""
    if how == "left":
        cols = [F.col(f"`{c}`") if c in test.columns else F.lit(fill).alias(c) for c in train.columns]
        return train, test.select(*cols)
    if how == "inner":
        shared = [c for c in train.columns if c in set(test.columns)]
        return train.select(*[f"`{c}`" for c in shared]), test.select(*[f"`{c}`" for c in shared])
    raise ValueError(f"unknown mode {how!r}")


def decode_one_hot(df: DataFrame, cols, levels, name: str) -> F.Column:
    """The level of the first largest indicator (all zeros give the first level)."""
    arr = F.array(*[F.col(c).cast("double") for c in cols])
    return F.element_at(F.array(*[F.lit(v) for v in levels]), F.array_position(arr, F.array_max(arr)).cast("int")).alias(name)


def fit_minmax(df: DataFrame, cols) -> dict:
    """Training bounds per column: one aggregate row brought to the driver."""
    row = df.agg(*[F.min(c).cast("double").alias(f"mn_{i}") for i, c in enumerate(cols)],
                 *[F.max(c).cast("double").alias(f"mx_{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"mn_{i}"], row[f"mx_{i}"]) for i, c in enumerate(cols)}


def minmax_column(c: str, bounds) -> F.Column:
    lo, hi = bounds
    if lo is None or hi is None:
        return F.col(c).cast("double")
    span = hi - lo if hi != lo else 1.0
    return (F.col(c).cast("double") - F.lit(lo)) / F.lit(span)


def apply_minmax(df: DataFrame, bounds: dict) -> DataFrame:
    """(x - min) / (max - min) with fitted bounds; a zero range divides by 1; no clipping."""
    return df.select(*[minmax_column(c, bounds[c]).alias(c) if c in bounds else F.col(f"`{c}`")
                       for c in df.columns])


def bounds_frame(spark, bounds: dict) -> DataFrame:
    """Fitted bounds as a small table, for writing next to a stage."""
    return spark.createDataFrame([(c, lo, hi) for c, (lo, hi) in bounds.items()],
                                 "feature string, min double, max double")
