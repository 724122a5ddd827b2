"""Splits and samples that are exact, seeded and independent of partitioning.

Randomness comes from a hash of (seed, purpose, key); order statistics use the bucketed
positions of :mod:`flowguard.operators.ranking`, never a single-task window."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowguard.functions.columns import seeded_uniform
from flowguard.operators.ranking import with_positions


def temporal_split(df: DataFrame, order: str, cuts=(0.6, 0.8), labels=("T0", "T1", "T2"),
                   position="position") -> DataFrame:
    """Zero-based position p of n rows: below floor(c0 n) T0, below floor(c1 n) T1, else T2."""
    ranked = with_positions(df, [order], name=position, total_name="_n")
    fa, fb = Fraction(str(cuts[0])), Fraction(str(cuts[1]))
    # floor(c * n) in exact integer arithmetic
    a = (F.col("_n") * F.lit(fa.numerator)).cast("bigint") / F.lit(fa.denominator)
    b = (F.col("_n") * F.lit(fb.numerator)).cast("bigint") / F.lit(fb.denominator)
    a, b = F.floor(a), F.floor(b)
    split = (F.when(F.col(position) < a, F.lit(labels[0]))
             .when(F.col(position) < b, F.lit(labels[1])).otherwise(F.lit(labels[2])))
    return ranked.withColumn("split", split).drop("_n")


def class_quotas(counts: DataFrame, share: float) -> DataFrame:
    """Add ``_quota``, the test rows of each class, to a table of ``_class`` and ``n``: ceil(share * n)
    in total, proportional to class sizes, remainders by largest fractional part, ties to the larger
    class and then the name (null last)."""
    part = Fraction(str(share))

    def whole(number, divisor):  # exact quotient of large numbers, rounded down
        return ((number - number % divisor) / divisor).cast("decimal(18,0)")

    rows = F.sum("n").over(Window.partitionBy()).cast("decimal(18,0)")
    counts = counts.withColumn("_rows", rows).withColumn("_total", whole(F.col("_rows") * part.numerator + (part.denominator - 1), F.lit(part.denominator)))
    exact = F.col("_total") * F.col("n").cast("decimal(18,0)")
    counts = counts.withColumn("_floor", whole(exact, F.col("_rows")).cast("bigint")).withColumn("_rest", exact % F.col("_rows"))
    order = Window.orderBy(F.col("_rest").desc(), F.col("n").desc(), F.col("_class").asc_nulls_last())
    left = F.col("_total") - F.sum("_floor").over(Window.partitionBy())
    return (counts.withColumn("_left", left).withColumn("_quota", F.col("_floor") + F.when(F.row_number().over(order) <= F.col("_left"), 1).otherwise(0))
            .drop("_rows", "_total", "_floor", "_rest", "_left"))


def stratified_split(df: DataFrame, label: str, key: str, test_share=0.3, seed=42,
                     names=("train", "test")) -> DataFrame:
    """Disjoint split keeping class shares exactly; which rows go to test is a seeded hash."""
    quotas = class_quotas(df.groupBy(F.col(label).alias("_class")).agg(F.count(F.lit(1)).alias("n")), test_share)
    u = df.withColumn("_u", seeded_uniform(seed, "stratified", key))
    ranked = with_positions(u, ["_u", key], group_cols=[label], name="_p")
    joined = ranked.join(quotas.select("_class", "_quota"), F.col(label).eqNullSafe(F.col("_class")))
    return joined.withColumn("split", F.when(F.col("_p") < F.col("_quota"), F.lit(names[1])).otherwise(F.lit(names[0]))) \
        .drop("_u", "_p", "_class", "_quota")


def holdout_by_type(df: DataFrame, type_col: str, key: str, train_types, test_types, shared="normal",
                    train_share=0.7, seed=42) -> DataFrame:
    """Types only in train or only in test; shared rows go to one side by a seeded hash."""
    u = seeded_uniform(seed, "holdout", key)
    side = (F.when(F.col(type_col).isin(*train_types), F.lit("train"))
            .when(F.col(type_col).isin(*test_types), F.lit("test"))
            .when(F.col(type_col) == F.lit(shared), F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))))
    return df.withColumn("side", side).where(F.col("side").isNotNull())


def sample_exact(df: DataFrame, n: int, key: str, seed=42, purpose="sample") -> DataFrame:
    """min(n, rows) rows without replacement, each equally likely, chosen by a seeded hash: the first
    n positions in the order of the hash, found without a task that holds n rows."""
    u = df.withColumn("_u", seeded_uniform(seed, purpose, key))
    return with_positions(u, ["_u", key], name="_p").where(F.col("_p") < n).drop("_u", "_p")


def downsample_majority(df: DataFrame, label: str, key: str, cap=120_000, majority=0, seed=42) -> DataFrame:
    """At most ``cap`` majority rows (a seeded uniform choice) plus every other row."""
    major = sample_exact(df.where(F.col(label) == majority), cap, key, seed, purpose="downsample")
    return major.unionByName(df.where(~(F.col(label) == majority) | F.col(label).isNull()))
