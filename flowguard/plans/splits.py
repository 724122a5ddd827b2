"""Split and sampling jobs: temporal periods, stratified and type hold-out splits, exact
samples, majority down-sampling and the split stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators import splits as sp
from flowguard.plans.harmonize import UNSW_SPLIT_CTE, harmonized_unsw, unsw_split_flows
from flowguard.plans.ingest import KDD_CLEAN_CTE, kdd_flows
from flowguard.schema import TON_TEST_TYPES, TON_TRAIN_TYPES, group_features
from flowguard.stages import cached_stage
from flowguard.sources.tables import load_table


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned UNSW flows in row order, cut into T0/T1/T2 at 60 and 80 percent."""
    return unsw_split_flows(spark, data_dir).select("row_id", "position", "split")


def period_attack_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each cleaned attack category within each period."""
    s = unsw_split_flows(spark, data_dir)
    counts = s.groupBy("split", "attack_cat").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = s.groupBy("split").agg(F.count(F.lit(1)).alias("_t"))
    return counts.join(totals, "split").select("split", "attack_cat", "n_rows",
                                               (F.col("n_rows") / F.col("_t")).alias("share"))


def filter_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benign cleaned UNSW flows with their period, for one-class training."""
    return unsw_split_flows(spark, data_dir).where(F.col("binary_label") == 0).select("row_id", "split")


def stratified_split(spark: SparkSession, data_dir: str, test_share=0.3, seed=42) -> DataFrame:
    """IoT flows split 70/30 keeping each type's share exactly."""
    df = load_table(spark, data_dir, "ton_records").select("row_id", "type")
    return sp.stratified_split(df, "type", "row_id", test_share, seed)


def holdout_by_type(spark: SparkSession, data_dir: str, seed=42) -> DataFrame:
    """IoT flows with train-only and test-only attack types; benign rows hashed to one side."""
    df = load_table(spark, data_dir, "ton_records").select("row_id", "type")
    return sp.holdout_by_type(df, "type", "row_id", TON_TRAIN_TYPES, TON_TEST_TYPES, seed=seed) \
        .select("row_id", "type", "side")


def sample_exact(spark: SparkSession, data_dir: str, n=20_000, seed=42) -> DataFrame:
    """An exact-size seeded uniform sample of UNSW rows; the sample size is the job."""
    df = load_table(spark, data_dir, "unsw_records").select("row_id")
    return sp.sample_exact(df, n, "row_id", seed)


def downsample_majority(spark: SparkSession, data_dir: str, cap=120_000, seed=42) -> DataFrame:
    """Cleaned KDD flows with benign rows capped at ``cap`` (seeded choice), every attack kept."""
    df = kdd_flows(spark, data_dir).select("flow_id", "binary_label")
    return sp.downsample_majority(df, "binary_label", "flow_id", cap, seed=seed)


def stage_split_tables(spark: SparkSession, data_dir: str, period="T2") -> DataFrame:
    """Write the harmonized UNSW splits as one Parquet stage partitioned by split and read a
    single period back; the partition filter prunes the other folders at planning time."""
    staged = cached_stage(spark, "unsw_splits", data_dir, lambda: harmonized_unsw(spark, data_dir), partition_by=["split"])
    return staged.where(F.col("split") == period).select("flow_id", "split")


def select_feature_groups(spark: SparkSession, data_dir: str, weights=(0.6, 0.7, 0.2, 0.1, 0.4)) -> DataFrame:
    """The harmonized UNSW features of the groups whose weight reaches one half."""
    return harmonized_unsw(spark, data_dir).select("flow_id", *group_features(weights))


UNIFORM = "(('0x' || substr(md5({seed} || ':' || '{purpose}' || ':' || CAST({key} AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0)"

TEMPORAL_SPLIT_SQL = f"""
WITH {UNSW_SPLIT_CTE}
SELECT row_id, position, split FROM unsw_split
"""

PERIOD_ATTACK_SHARE_SQL = f"""
WITH {UNSW_SPLIT_CTE}
SELECT split, attack_cat, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM unsw_split GROUP BY split, attack_cat
"""

FILTER_NORMAL_SQL = f"""
WITH {UNSW_SPLIT_CTE}
SELECT row_id, split FROM unsw_split WHERE binary_label = 0
"""

STRATIFIED_SPLIT_SQL = f"""
WITH t AS (SELECT row_id, type, {UNIFORM.format(seed=42, purpose='stratified', key='row_id')} AS u FROM ton_records),
c AS (SELECT type, count(*) AS n_t FROM t GROUP BY type),
tot AS (SELECT sum(n_t) AS n, CAST(ceil(0.3 * sum(n_t)) AS BIGINT) AS k FROM c),
q AS (SELECT c.type, c.n_t, (tot.k * c.n_t) // tot.n AS base, (tot.k * c.n_t) % tot.n AS rem, tot.k FROM c, tot),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, n_t DESC, type IS NULL, type) AS ord,
             k - sum(base) OVER () AS rest FROM q),
quota AS (SELECT type, base + CASE WHEN ord <= rest THEN 1 ELSE 0 END AS quota FROM r),
ranked AS (SELECT t.*, row_number() OVER (PARTITION BY type ORDER BY u, row_id) - 1 AS p FROM t)
SELECT ranked.row_id, ranked.type, CASE WHEN p < quota.quota THEN 'test' ELSE 'train' END AS split
FROM ranked JOIN quota ON ranked.type IS NOT DISTINCT FROM quota.type
"""

HOLDOUT_BY_TYPE_SQL = f"""
SELECT row_id, type,
  CASE WHEN type IN ({', '.join(repr(t) for t in TON_TRAIN_TYPES)}) THEN 'train'
       WHEN type IN ({', '.join(repr(t) for t in TON_TEST_TYPES)}) THEN 'test'
       WHEN {UNIFORM.format(seed=42, purpose='holdout', key='row_id')} < 0.7 THEN 'train' ELSE 'test' END AS side
FROM ton_records
WHERE type IN ({', '.join(repr(t) for t in TON_TRAIN_TYPES + TON_TEST_TYPES)}, 'normal')
"""

SAMPLE_EXACT_SQL = f"""
SELECT row_id FROM unsw_records
ORDER BY {UNIFORM.format(seed=42, purpose='sample', key='row_id')}, row_id LIMIT 20000
"""

DOWNSAMPLE_MAJORITY_SQL = f"""
WITH {KDD_CLEAN_CTE},
b AS (SELECT flow_id, binary_label FROM kdd_clean WHERE binary_label = 0
      ORDER BY {UNIFORM.format(seed=42, purpose='downsample', key='flow_id')}, flow_id LIMIT 120000)
SELECT * FROM b UNION ALL SELECT flow_id, binary_label FROM kdd_clean WHERE binary_label <> 0
"""


def smote(spark: SparkSession, data_dir: str, k=5, seed=42) -> DataFrame:
    """KDD attack categories oversampled to the size of the largest by SMOTE interpolation."""
    from flowguard.operators.smote import smote as oversample
    from flowguard.plans.harmonize import harmonized_kdd
    from flowguard.schema import HARMONIZED_FEATURES
    h = harmonized_kdd(spark, data_dir).where((F.col("dataset") == "kdd") & F.col("category").isNotNull())
    rows = h.select("flow_id", "category", F.array(*HARMONIZED_FEATURES).alias("features"))
    out = oversample(rows, "features", "category", "flow_id", k, seed)
    return out.select("origin", "category", "features")
