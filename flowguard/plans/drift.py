"""Drift jobs: feature drift between periods, the most drifted features, and score drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.operators.drift import ks_two_sample
from flowguard.plans.harmonize import HARMONIZED_UNSW_CTE, harmonized_unsw
from flowguard.schema import HARMONIZED_FEATURES


def ks_drift(spark: SparkSession, data_dir: str, alpha=0.05, reference="T0", periods=("T1", "T2")) -> DataFrame:
    """KS test of every harmonized feature: reference period against each later period."""
    h = harmonized_unsw(spark, data_dir).where(F.col("split").isin(reference, *periods))
    long = h.select("split", F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                                 for f in HARMONIZED_FEATURES])).alias("x"))
    long = long.select("split", "x.feature", "x.value")
    # reference rows take part in every comparison; current rows in their own
    period = F.when(F.col("split") == reference, F.array(*[F.lit(p) for p in periods])).otherwise(F.array("split"))
    pairs = long.withColumn("period", F.explode(period)).withColumn(
        "side", F.when(F.col("split") == reference, 0).otherwise(1))
    ks = ks_two_sample(pairs, ["period", "feature"], "value", "side")
    return ks.withColumn("drift", F.col("p_value") < alpha).select("period", "feature", "ks_stat", "p_value", "drift")


def top_drifted_features(spark: SparkSession, data_dir: str, k=5) -> DataFrame:
    """Per later period: the k largest KS statistics and the count of drifted features."""
    ks = ks_drift(spark, data_dir)
    w = Window.partitionBy("period").orderBy(F.col("ks_stat").desc(), F.col("feature").asc())
    wn = Window.partitionBy("period")
    r = ks.withColumn("rank", F.row_number().over(w).cast("int")) \
        .withColumn("n_drifted", F.count_if(F.col("drift")).over(wn))
    return r.where(F.col("rank") <= k).select("period", "rank", "feature", "ks_stat", "n_drifted")


_KS_SELECT = "\nUNION ALL\n".join(
    f"SELECT split, '{f}' AS feature, {f} AS value FROM harmonized_unsw" for f in HARMONIZED_FEATURES)

KS_DRIFT_SQL = f"""
WITH {HARMONIZED_UNSW_CTE},
l AS ({_KS_SELECT}),
p AS (SELECT 'T1' AS period UNION ALL SELECT 'T2'),
x AS (SELECT p.period, l.feature, l.value, CASE WHEN l.split = 'T0' THEN 0 ELSE 1 END AS side
      FROM l JOIN p ON l.split = 'T0' OR l.split = p.period),
c AS (SELECT period, feature, value, count_if(side = 0) AS c0, count_if(side = 1) AS c1 FROM x GROUP BY ALL),
cum AS (SELECT *, sum(c0) OVER w AS f0, sum(c1) OVER w AS f1,
               sum(c0) OVER (PARTITION BY period, feature) AS n0, sum(c1) OVER (PARTITION BY period, feature) AS n1
        FROM c WINDOW w AS (PARTITION BY period, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT period, feature, n0, n1, max(abs(f0 / n0 - f1 / n1)) AS ks_stat FROM cum GROUP BY ALL),
lam AS (SELECT *, sqrt(n0 * n1 / (n0 + n1)) * ks_stat AS lam FROM d),
s AS (SELECT period, feature, ks_stat, lam,
             sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam)) * 2 AS big,
             1 - sqrt(2 * pi()) / lam * sum(exp(-((2 * k - 1) ** 2) * pi() ** 2 / (8 * lam * lam))) AS small
      FROM lam, range(1, 101) r(k) GROUP BY period, feature, ks_stat, lam)
SELECT period, feature, ks_stat,
       least(greatest(CASE WHEN lam <= 0 THEN 1.0 WHEN lam < 1.18 THEN small ELSE big END, 0), 1) AS p_value,
       least(greatest(CASE WHEN lam <= 0 THEN 1.0 WHEN lam < 1.18 THEN small ELSE big END, 0), 1) < 0.05 AS drift
FROM s
"""

TOP_DRIFTED_FEATURES_SQL = f"""
WITH k AS ({KS_DRIFT_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY period ORDER BY ks_stat DESC, feature) AS INTEGER) AS rank,
             count_if(drift) OVER (PARTITION BY period) AS n_drifted FROM k)
SELECT period, rank, feature, ks_stat, n_drifted FROM r WHERE rank <= 5
"""
