"""Encoding jobs: one-hot levels, train/test alignment, indicator decoding and scaling, plus the
per-family preparation recipes that chain them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.stages import cached_stage
from flowguard.operators.ranking import exact_quantiles
from flowguard.operators import encoding as enc
from flowguard.operators.cleaning import clean_unsw, filter_iot_profile
from flowguard.operators.splits import stratified_split, temporal_split
from flowguard.plans.harmonize import harmonized_ton
from flowguard.plans.ingest import kdd_flows, nsl_flows, ton_flows
from flowguard.schema import IDENTIFIER_COLUMNS
from flowguard.sources.tables import load_table

SVC_LEVELS = ["http", "ftp", "smtp", "dns", "ssh", "other", "none"]
SVC_COLUMNS = ["f_svc_http", "f_svc_ftp", "f_svc_smtp", "f_svc_dns", "f_svc_ssh", "f_svc_other", "f_svc_none"]
NSL_SCALED = ["src_bytes", "dst_bytes", "count", "srv_count", "duration"]


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form indicators of every fitted level of the IoT proto and service columns."""
    df = load_table(spark, data_dir, "ton_records")
    levels = enc.fit_levels(df, ["proto", "service"])
    return enc.one_hot_long(df, "row_id", levels)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NSL service levels: test aligned to train ('left', zero-filled) and shared ('inner')."""
    df = load_table(spark, data_dir, "nsl_records")
    tr = df.where(F.col("source_file") == "train").select("service").where(F.col("service").isNotNull()).distinct()
    te = df.where(F.col("source_file") == "test").select("service").where(F.col("service").isNotNull()).distinct()
    te = te.withColumn("_in_test", F.lit(True))
    left = tr.join(te, "service", "left").select(F.lit("left").alias("mode"), F.col("service").alias("level"),
                                                 F.col("_in_test").isNull().alias("filled"))
    inner = tr.join(te, "service").select(F.lit("inner").alias("mode"), F.col("service").alias("level"),
                                          F.lit(False).alias("filled"))
    return left.unionByName(inner)


def decode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each IoT flow's service name recovered from its harmonized service indicators."""
    h = harmonized_ton(spark, data_dir)
    return h.select("flow_id", enc.decode_one_hot(h, SVC_COLUMNS, SVC_LEVELS, "service"))


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """NSL test features scaled with train bounds, no clipping."""
    df = load_table(spark, data_dir, "nsl_records")
    bounds = enc.fit_minmax(df.where(F.col("source_file") == "train"), NSL_SCALED)
    test = df.where(F.col("source_file") == "test").select("row_id", *NSL_SCALED)
    return enc.apply_minmax(test, bounds)


def _encode_scale(train: DataFrame, others, cat_cols, num_cols):
    """Fit levels and bounds on ``train``; one-hot, align and scale train and the other tables."""
    levels = enc.fit_levels(train, cat_cols)
    tr = enc.one_hot_wide(train, levels)
    bounds = enc.fit_minmax(tr, num_cols)
    tr = enc.apply_minmax(tr, bounds)
    outs = []
    for o in others:
        _, aligned = enc.align_columns(tr, enc.one_hot_wide(o, levels), "left")
        outs.append(enc.apply_minmax(aligned, bounds))
    return tr, outs


def _numeric(df, exclude):
    return [c for c, t in df.dtypes if t in ("bigint", "int", "double") and c not in exclude]


def _with_gaps(df: DataFrame, columns) -> list:
    """Those of the numeric ``columns`` that miss a value (null or NaN) in some row."""
    gaps = {c: F.col(c).isNull() | F.isnan(F.col(c).cast("double")) for c in columns}
    found = df.agg(*[F.max(gap).alias(c) for c, gap in gaps.items()]).first() if gaps else {}
    return [c for c in columns if found[c]]


def _medians(df: DataFrame, columns) -> dict:
    """Exact median of each column that has a value."""
    if not columns:
        return {}
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("double").alias("v"))
                                         for c in columns])).alias("x")).select("x.c", "x.v")
    return {r["c"]: r["m"] for r in exact_quantiles(long, "v", [0.5], ["c"], name="m").collect() if r["m"] is not None}


def prepare_kdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """KDD recipe: cleaned and de-duplicated records, one-hot, scaled on train, 70/30 by category."""
    df = kdd_flows(spark, data_dir).fillna({"category": "unknown"})
    split = stratified_split(df, "category", "flow_id", 0.3, 42)
    keys = ["flow_id", "binary_label", "split", "category", "label"]
    num = _numeric(df, keys)
    tr, (te,) = _encode_scale(split.where(F.col("split") == "train"), [split.where(F.col("split") == "test")],
                              ["protocol_type", "service", "flag"], num)
    return tr.unionByName(te)


def prepare_nsl(spark: SparkSession, data_dir: str) -> DataFrame:
    """NSL recipe: labelled, one-hot on train levels, test aligned to train, scaled on train."""
    df = nsl_flows(spark, data_dir)
    keys = ["flow_id", "row_id", "binary_label", "split", "category", "label"]
    num = _numeric(df, keys)
    tr, (te,) = _encode_scale(df.where(F.col("split") == "train"), [df.where(F.col("split") == "test")],
                              ["protocol_type", "service", "flag"], num)
    return tr.unionByName(te)


def prepare_unsw(spark: SparkSession, data_dir: str, max_null_pct=50.0) -> DataFrame:
    """UNSW recipe: garbage rows out, labelled, sparse columns dropped, imputed, identifiers
    dropped, one-hot on T0 levels, split by time, scaled on T0."""
    flows = cached_stage(spark, "unsw_periods", data_dir, lambda: temporal_split(
        clean_unsw(load_table(spark, data_dir, "unsw_records")), "flow_id").drop("position"))
    first = flows.where(F.col("split") == "T0")  # later periods must not shape what is fitted
    protected = {"attack_cat", "Label", "binary_label", "flow_id", "row_id", "split"}
    n = first.count()
    nulls = first.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in flows.columns]).first().asDict()
    sparse = [c for c, k in nulls.items() if n and 100.0 * k / n > max_null_pct and c not in protected]
    df = flows.drop(*sparse, *IDENTIFIER_COLUMNS["unsw"], "Label")
    num = _numeric(df, ["flow_id", "row_id", "binary_label", "source_part"])
    df = df.fillna(_medians(df.where(F.col("split") == "T0"), _with_gaps(df, num)))
    text = [c for c, t in df.dtypes if t == "string" and c not in ("attack_cat", "split")]
    split = df.fillna({c: "unknown" for c in text})
    t0 = split.where(F.col("split") == "T0")
    tr, others = _encode_scale(t0, [split.where(F.col("split") == s) for s in ("T1", "T2")], text, num)
    return reduce(DataFrame.unionByName, [tr, *others])


def prepare_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """IoT recipe: text columns dropped, filled, one-hot, 70/30 by type, scaled on train."""
    df = ton_flows(spark, data_dir).drop(*[c for c in IDENTIFIER_COLUMNS["ton"]], "ts", "label")
    split = stratified_split(df, "type", "flow_id", 0.3, 42)
    num = _numeric(split, ["flow_id", "row_id", "binary_label"])
    cats = [c for c, t in split.dtypes if t == "string" and c not in ("type", "split")]
    tr, (te,) = _encode_scale(split.where(F.col("split") == "train"), [split.where(F.col("split") == "test")], cats, num)
    return tr.unionByName(te)


def prepare_iot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """IoT-profile recipe on UNSW: garbage out, profile filter, labelled, identifiers dropped,
    imputed, one-hot and scaled (no sparse-column drop)."""
    flows = filter_iot_profile(clean_unsw(load_table(spark, data_dir, "unsw_records")))
    df = flows.drop(*IDENTIFIER_COLUMNS["unsw"], "Label")
    num = _numeric(df, ["flow_id", "row_id", "binary_label", "source_part"])
    df = df.fillna(_medians(df, _with_gaps(df, num)))
    text = [c for c, t in df.dtypes if t == "string" and c != "attack_cat"]
    df = df.fillna({c: "unknown" for c in text})
    tr, _ = _encode_scale(df, [], text, num)
    return tr


ONE_HOT_SQL = """
WITH lv AS (SELECT DISTINCT 'proto' AS c, proto AS v FROM ton_records WHERE proto IS NOT NULL
            UNION SELECT DISTINCT 'service', service FROM ton_records WHERE service IS NOT NULL)
SELECT t.row_id, lv.c || '_' || lv.v AS indicator,
       CAST(CASE WHEN (lv.c = 'proto' AND t.proto = lv.v) OR (lv.c = 'service' AND t.service = lv.v) THEN 1 ELSE 0 END
            AS INTEGER) AS value
FROM ton_records t, lv
"""

ALIGN_COLUMNS_SQL = """
WITH tr AS (SELECT DISTINCT service FROM nsl_records WHERE source_file = 'train' AND service IS NOT NULL),
te AS (SELECT DISTINCT service FROM nsl_records WHERE source_file = 'test' AND service IS NOT NULL)
SELECT 'left' AS mode, tr.service AS level, te.service IS NULL AS filled FROM tr LEFT JOIN te USING (service)
UNION ALL
SELECT 'inner', service, FALSE FROM tr JOIN te USING (service)
"""

MINMAX_SCALE_SQL = f"""
WITH b AS (SELECT {', '.join(f'min("{c}") AS lo_{i}, max("{c}") AS hi_{i}' for i, c in enumerate(NSL_SCALED))}
           FROM nsl_records WHERE source_file = 'train')
SELECT row_id, {', '.join(f'("{c}" - lo_{i}) / CASE WHEN hi_{i} = lo_{i} THEN 1 ELSE hi_{i} - lo_{i} END AS "{c}"'
                          for i, c in enumerate(NSL_SCALED))}
FROM nsl_records, b WHERE source_file = 'test'
"""
