"""Profiling aggregates: each reads a table once and returns a small summary table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.operators.ranking import exact_quantiles
from flowguard.schema import LABEL_COLUMN_CANDIDATES


def null_counts(df: DataFrame) -> dict:
    """Null cells per column in one pass (NaN is a value, not null)."""
    row = df.agg(F.count(F.lit(1)).alias("__rows"),
                 *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)]).first()
    return {"__rows": row["__rows"], **{c: row[f"n{i}"] for i, c in enumerate(df.columns)}}


def null_ratios(df: DataFrame) -> DataFrame:
    """Percent null per column: one aggregate, then an unpivot of its single row."""
    n = F.count(F.lit(1))
    wide = df.agg(*[(100.0 * F.count_if(F.col(f"`{c}`").isNull()) / n).alias(f"c{i}")
                    for i, c in enumerate(df.columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_pct"))
                      for i, c in enumerate(df.columns)])
    return wide.select(F.inline(pairs))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per declared type: table rows, columns, columns of that type and null cells."""
    counts = null_counts(df)
    nulls = sum(v for k, v in counts.items() if k != "__rows")
    by_type = {}
    for _, t in df.dtypes:
        by_type[t] = by_type.get(t, 0) + 1
    rows = [(table_name, t, counts["__rows"], len(df.columns), k, nulls) for t, k in sorted(by_type.items())]
    return df.sparkSession.createDataFrame(
        rows, "table_name string, type_name string, n_rows bigint, n_columns int, n_type_columns int, null_cells bigint")


def label_column(df: DataFrame):
    """The first column, in table order, whose exact name is a known label name."""
    for c in df.columns:
        if c in LABEL_COLUMN_CANDIDATES:
            return c
    return None


def label_distribution(df: DataFrame, col: str = None) -> DataFrame:
    """Non-null value counts of the label column, most frequent first (ties by value)."""
    col = col or label_column(df)
    counts = df.where(F.col(col).isNotNull()).groupBy(F.col(col).cast("string").alias("value")) \
        .agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window
    w = Window.orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("label_column", F.lit(col))


def describe_features(df: DataFrame, cols, places=4) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column, rounded."""
    stats = df.agg(*[e for i, c in enumerate(cols) for e in (
        F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}"),
        F.min(c).cast("double").alias(f"lo{i}"), F.max(c).cast("double").alias(f"hi{i}"))])
    long = stats.select(F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
        F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)])))
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(c).cast("double").alias("v")) for c in cols])).alias("x")) \
        .select("x.column_name", "x.v")
    q = exact_quantiles(values, "v", [0.25, 0.5, 0.75], ["column_name"], name="qv")
    qw = q.groupBy("column_name").pivot("q", [0.25, 0.5, 0.75]).agg(F.first("qv"))
    qw = qw.toDF("column_name", "p25", "p50", "p75")
    out = long.join(qw, "column_name", "left")
    return out.select("column_name", F.col("count").cast("bigint"),
                      *[F.round(c, places).alias(c) for c in ["mean", "std", "min", "p25", "p50", "p75", "max"]])


def column_cardinality(df: DataFrame, cols, table_name: str) -> DataFrame:
    """Exact distinct non-null values per column (raw strings)."""
    wide = df.agg(*[F.count_distinct(c).alias(f"d{i}") for i, c in enumerate(cols)])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(table_name).alias("table_name"),
                                                   F.lit(c).alias("column_name"),
                                                   F.col(f"d{i}").cast("bigint").alias("n_distinct"))
                                          for i, c in enumerate(cols)])))
