"""Host-behaviour jobs over the UNSW flow log: per-source features, fan-in, scanner ranking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.operators import hosts
from flowguard.operators.encoding import apply_minmax, fit_minmax
from flowguard.schema import HOST_FEATURES
from flowguard.sources.tables import load_table


def host_source_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source host: inter-arrival variance, burstiness, distinct services, fan-out."""
    df = load_table(spark, data_dir, "unsw_records")
    return hosts.source_features(df, "srcip", "Sintpkt", "Spkts", "service", "dstip")


def host_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per destination host: distinct source hosts."""
    return hosts.destination_fan_in(load_table(spark, data_dir, "unsw_records"), "srcip", "dstip")


def attach_host_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five host features on every UNSW flow, min-max scaled over all flows."""
    df = load_table(spark, data_dir, "unsw_records")
    joined = hosts.attach_host_features(df.select("row_id", "srcip", "dstip", "Sintpkt", "Spkts", "service"),
                                        "srcip", "dstip", "Sintpkt", "Spkts", "service")
    feats = joined.select("row_id", *HOST_FEATURES)
    return apply_minmax(feats, fit_minmax(feats, HOST_FEATURES))


def scanner_hosts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k source hosts with the largest fan-out (then burstiness, then name): a top-k report."""
    f = host_source_features(spark, data_dir)
    top = f.orderBy(F.col("fan_out").desc(), F.col("burstiness").desc(), F.col("srcip").asc()).limit(k)
    w = Window.orderBy(F.col("fan_out").desc(), F.col("burstiness").desc(), F.col("srcip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "srcip", "fan_out", "burstiness",
                      "service_sparsity")


def approx_host_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source host: exact row count and a bounded-memory sketch of distinct destinations."""
    return hosts.approx_fan_out(load_table(spark, data_dir, "unsw_records"), "srcip", "dstip")


HOST_SOURCE_FEATURES_SQL = """
SELECT srcip, coalesce(var_samp(Sintpkt), 0) AS iat_variance,
       coalesce(CASE WHEN avg(Spkts) = 0 THEN NULL ELSE max(Spkts) / avg(Spkts) END, 0) AS burstiness,
       count(DISTINCT coalesce(service, chr(0) || 'missing')) AS service_sparsity,
       count(DISTINCT dstip) AS fan_out
FROM unsw_records WHERE srcip IS NOT NULL GROUP BY srcip
"""

HOST_FAN_IN_SQL = """
SELECT dstip, count(DISTINCT srcip) AS fan_in FROM unsw_records WHERE dstip IS NOT NULL GROUP BY dstip
"""

ATTACH_HOST_FEATURES_SQL = f"""
WITH s AS ({HOST_SOURCE_FEATURES_SQL}), d AS ({HOST_FAN_IN_SQL}),
f AS (
  SELECT u.row_id, coalesce(s.iat_variance, 0) AS v, coalesce(s.burstiness, 0) AS b,
         coalesce(s.service_sparsity, 0)::DOUBLE AS sp, coalesce(s.fan_out, 0)::DOUBLE AS fo,
         coalesce(d.fan_in, 0)::DOUBLE AS fi
  FROM unsw_records u LEFT JOIN s ON u.srcip = s.srcip LEFT JOIN d ON u.dstip = d.dstip
)
SELECT row_id,
  (v - min(v) OVER ()) / CASE WHEN max(v) OVER () = min(v) OVER () THEN 1 ELSE max(v) OVER () - min(v) OVER () END
    AS iot_iat_variance,
  (b - min(b) OVER ()) / CASE WHEN max(b) OVER () = min(b) OVER () THEN 1 ELSE max(b) OVER () - min(b) OVER () END
    AS iot_burstiness,
  (sp - min(sp) OVER ()) / CASE WHEN max(sp) OVER () = min(sp) OVER () THEN 1 ELSE max(sp) OVER () - min(sp) OVER () END
    AS iot_service_sparsity,
  (fo - min(fo) OVER ()) / CASE WHEN max(fo) OVER () = min(fo) OVER () THEN 1 ELSE max(fo) OVER () - min(fo) OVER () END
    AS iot_fan_out,
  (fi - min(fi) OVER ()) / CASE WHEN max(fi) OVER () = min(fi) OVER () THEN 1 ELSE max(fi) OVER () - min(fi) OVER () END
    AS iot_fan_in
FROM f
"""

SCANNER_HOSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY fan_out DESC, burstiness DESC, srcip ASC) AS INTEGER) AS rank,
       srcip, fan_out, burstiness, service_sparsity
FROM ({HOST_SOURCE_FEATURES_SQL})
ORDER BY fan_out DESC, burstiness DESC, srcip ASC LIMIT 20
"""
