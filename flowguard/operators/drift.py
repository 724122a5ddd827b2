"""Feature drift: two-sample Kolmogorov-Smirnov statistics computed by counting.

Values are unpivoted to (feature, value), counted per side, and the two empirical distribution
functions come from bucketed prefix sums over the distinct values, so one feature's values are
never sorted in a single task. The p-value is the asymptotic Kolmogorov distribution."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.operators.ranking import with_prefix_sums


def kolmogorov_sf(lam) -> F.Column:
    """P(K > lam) for the Kolmogorov distribution, by its two standard series (100 terms)."""
    ks = F.sequence(F.lit(1), F.lit(100))
    big = 2 * F.aggregate(ks, F.lit(0.0), lambda acc, k: acc + F.pow(F.lit(-1.0), k - 1)
                          * F.exp(-2.0 * k * k * lam * lam))
    small = 1 - F.lit(math.sqrt(2 * math.pi)) / lam * F.aggregate(
        ks, F.lit(0.0), lambda acc, k: acc + F.exp(-((2 * k - 1) ** 2) * F.lit(math.pi ** 2) / (8 * lam * lam)))
    p = F.when(lam <= 0, F.lit(1.0)).when(lam < 1.18, small).otherwise(big)
    return F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))


def ks_two_sample(long: DataFrame, group_cols, value: str, side: str) -> DataFrame:
    """KS statistic and asymptotic p-value per group; ``side`` is 0 (reference) or 1 (current)."""
    g = list(group_cols)
    counts = long.groupBy(*g, value).agg(F.count_if(F.col(side) == 0).alias("c0"),
                                         F.count_if(F.col(side) == 1).alias("c1"))
    cum = with_prefix_sums(counts, value, ["c0", "c1"], g)
    n = counts.groupBy(*g).agg(F.sum("c0").alias("n0"), F.sum("c1").alias("n1"))
    d = cum.join(n, g).groupBy(*g, "n0", "n1").agg(
        F.max(F.abs(F.col("cum_c0") / F.col("n0") - F.col("cum_c1") / F.col("n1"))).alias("ks_stat"))
    lam = F.sqrt(F.col("n0") * F.col("n1") / (F.col("n0") + F.col("n1"))) * F.col("ks_stat")
    return d.withColumn("p_value", kolmogorov_sf(lam)).drop("n0", "n1")
