"""Harmonization jobs: each family mapped to the 32-feature schema, written as a stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators.encoding import apply_minmax, bounds_frame, fit_minmax
from flowguard.operators.harmonize import harmonize_kdd, harmonize_ton, harmonize_unsw
from flowguard.operators.hosts import attach_host_features
from flowguard.operators.splits import temporal_split
from flowguard.plans.ingest import KDD_CLEAN_CTE, NSL_CLEAN_CTE, TON_CLEAN_CTE, UNSW_CLEAN_CTE, kdd_flows, \
    nsl_flows, ton_flows, unsw_flows
from flowguard.schema import HARMONIZED_FEATURES
from flowguard.stages import cached_stage

UNSW_OUT = ["flow_id", "split", *HARMONIZED_FEATURES, "binary_label", "attack_cat"]
KDD_OUT = ["dataset", "flow_id", "split", *HARMONIZED_FEATURES, "binary_label", "category"]
TON_OUT = ["flow_id", *HARMONIZED_FEATURES, "binary_label", "type"]


def unsw_split_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned UNSW flows with their temporal split (T0/T1/T2 at 60 and 80 percent by flow_id)."""
    return temporal_split(unsw_flows(spark, data_dir), "flow_id")


def harmonized_unsw_unscaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split flows with per-split host features, mapped to the harmonized schema, unscaled."""
    flows = unsw_split_flows(spark, data_dir)
    with_hosts = attach_host_features(flows, "srcip", "dstip", "Sintpkt", "Spkts", "service", group_cols=["split"])
    return harmonize_unsw(with_hosts, keep=["flow_id", "split", "binary_label", "attack_cat"])


def unscaled_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmonized UNSW table before scaling, built once per stage folder."""
    return cached_stage(spark, "unsw_unscaled", data_dir, lambda: harmonized_unsw_unscaled(spark, data_dir), partition_by=["split"])


def unsw_bounds(spark: SparkSession, data_dir: str) -> dict:
    """The T0 bounds (minimum, maximum) that scale each harmonized UNSW feature."""
    written = cached_stage(spark, "unsw_bounds", data_dir, lambda: bounds_frame(
        spark, fit_minmax(unscaled_stage(spark, data_dir).where(F.col("split") == "T0"), HARMONIZED_FEATURES)))
    return {r["feature"]: (r["min"], r["max"]) for r in written.collect()}


def harmonized_unsw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The harmonized, T0-scaled UNSW stage (built once per stage folder, then reread)."""
    return cached_stage(spark, "unsw_harmonized", data_dir, lambda: apply_minmax(unscaled_stage(spark, data_dir), unsw_bounds(spark, data_dir)).select(*UNSW_OUT),
                        partition_by=["split"]).select(*UNSW_OUT)


def harmonize_unsw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole UNSW job: clean, split by time, host features per split, harmonize, scale on T0;
    writes the table partitioned by split and the fitted bounds."""
    unsw_bounds(spark, data_dir)
    return harmonized_unsw(spark, data_dir)


def harmonized_kdd(spark: SparkSession, data_dir: str) -> DataFrame:
    """KDD (split 'all') and NSL (train/test) records on the harmonized schema, unscaled (lazy)."""
    kdd = harmonize_kdd(kdd_flows(spark, data_dir).withColumn("dataset", F.lit("kdd")).withColumn("split", F.lit("all")),
                        keep=["dataset", "flow_id", "split", "binary_label", "category"])
    nsl = harmonize_kdd(nsl_flows(spark, data_dir).withColumn("dataset", F.lit("nsl")),
                        keep=["dataset", "flow_id", "split", "binary_label", "category"])
    return kdd.unionByName(nsl).select(*KDD_OUT)


def harmonize_kdd_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harmonized KDD and NSL table partitioned by dataset and split."""
    return cached_stage(spark, "kdd_harmonized", data_dir, lambda: harmonized_kdd(spark, data_dir),
                        partition_by=["dataset", "split"]).select(*KDD_OUT)


def harmonized_ton(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled ToN records with host features over the whole table, harmonized, unscaled (lazy)."""
    flows = ton_flows(spark, data_dir)
    with_hosts = attach_host_features(flows, "src_ip", "dst_ip", "duration", "src_pkts", "service")
    return harmonize_ton(with_hosts, keep=["flow_id", "binary_label", "type"]).select(*TON_OUT)


def harmonize_ton_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the harmonized IoT table."""
    return cached_stage(spark, "ton_harmonized", data_dir, lambda: harmonized_ton(spark, data_dir)).select(*TON_OUT)


# --- DuckDB statements of the harmonized tables ---------------------------------------------

def _z(e):
    return f"coalesce(CASE WHEN isnan(CAST({e} AS DOUBLE)) THEN 0 ELSE CAST({e} AS DOUBLE) END, 0)"


def _ind(c, *vals):
    return f"(CASE WHEN {c} IN ({', '.join(repr(v) for v in vals)}) THEN 1.0 ELSE 0.0 END)"


def harmonized_select_sql(m: dict, proto, service, est, rej, svc, host: bool) -> str:
    """SQL select list of the 32 features from base column expressions ``m``."""
    e = dict(m)
    e["f_total_bytes"] = f"({m['f_src_bytes']} + {m['f_dst_bytes']})"
    e["f_bytes_per_pkt"] = f"({e['f_total_bytes']} / ({m['f_src_pkts']} + {m['f_dst_pkts']} + 1e-9))"
    e["f_proto_tcp"], e["f_proto_udp"], e["f_proto_icmp"] = (_ind(proto, "tcp"), _ind(proto, "udp"),
                                                             _ind(proto, "icmp"))
    e["f_proto_other"] = f"(1 - least(greatest({e['f_proto_tcp']} + {e['f_proto_udp']} + {e['f_proto_icmp']}, 0), 1))"
    names = ["f_svc_http", "f_svc_ftp", "f_svc_smtp", "f_svc_dns", "f_svc_ssh", "f_svc_none"]
    for n, v in zip(names, svc):
        e[n] = _ind(service, v)
    e["f_svc_other"] = f"(1 - least(greatest({' + '.join(e[n] for n in names)}, 0), 1))"
    e["f_state_established"], e["f_state_rejected"] = est, rej
    e["f_state_other"] = f"(1 - least(greatest({est} + {rej}, 0), 1))"
    for h in ["iat_variance", "burstiness", "service_sparsity", "fan_out", "fan_in"]:
        e[f"f_iot_{h}"] = f"iot_{h}" if host else "0.0"
    return ",\n  ".join(f"{_z(e[f])} AS {f}" for f in HARMONIZED_FEATURES)


_KDD_MAP = {"f_duration": "duration", "f_src_bytes": "src_bytes", "f_dst_bytes": "dst_bytes",
            "f_src_pkts": '"count"', "f_dst_pkts": "srv_count", "f_src_load": "src_bytes", "f_dst_load": "dst_bytes",
            "f_serror_rate": "serror_rate", "f_rerror_rate": "rerror_rate", "f_same_srv_rate": "same_srv_rate",
            "f_diff_srv_rate": "diff_srv_rate"}
_KDD_SELECT = harmonized_select_sql(_KDD_MAP, "protocol_type", "service", _ind("flag", "SF"), _ind("flag", "REJ"),
                                    ("http", "ftp", "smtp", "domain", "ssh", "private"), host=False)

HARMONIZE_KDD_FLOWS_SQL = f"""
WITH {KDD_CLEAN_CTE}, {NSL_CLEAN_CTE}
SELECT 'kdd' AS dataset, flow_id, 'all' AS split, {_KDD_SELECT}, binary_label, category FROM kdd_clean
UNION ALL
SELECT 'nsl', flow_id, split, {_KDD_SELECT}, binary_label, category FROM nsl_clean
"""

_HOSTS_SQL = """
hs AS (SELECT {g}{src} AS _s, coalesce(var_samp({iat}), 0) AS iot_iat_variance,
              coalesce(CASE WHEN avg({pk}) = 0 THEN NULL ELSE max({pk}) / avg({pk}) END, 0) AS iot_burstiness,
              count(DISTINCT coalesce(service, chr(0) || 'missing')) AS iot_service_sparsity,
              count(DISTINCT {dst}) AS iot_fan_out
       FROM {t} WHERE {src} IS NOT NULL GROUP BY ALL),
hd AS (SELECT {g}{dst} AS _d, count(DISTINCT {src}) AS iot_fan_in FROM {t} WHERE {dst} IS NOT NULL GROUP BY ALL),
j AS (SELECT {t}.*, coalesce(hs.iot_iat_variance, 0) AS iot_iat_variance, coalesce(hs.iot_burstiness, 0) AS iot_burstiness,
             coalesce(hs.iot_service_sparsity, 0) AS iot_service_sparsity, coalesce(hs.iot_fan_out, 0) AS iot_fan_out,
             coalesce(hd.iot_fan_in, 0) AS iot_fan_in
      FROM {t} LEFT JOIN hs ON {t}.{src} = hs._s {gj1} LEFT JOIN hd ON {t}.{dst} = hd._d {gj2})"""

_TON_MAP = {"f_duration": "duration", "f_src_bytes": "src_bytes", "f_dst_bytes": "dst_bytes",
            "f_src_pkts": "src_pkts", "f_dst_pkts": "dst_pkts", "f_src_load": "src_bytes", "f_dst_load": "dst_bytes",
            "f_serror_rate": "src_ip_bytes", "f_rerror_rate": "dst_ip_bytes", "f_same_srv_rate": "missed_bytes",
            "f_diff_srv_rate": "src_port"}

HARMONIZE_TON_FLOWS_SQL = f"""
WITH {TON_CLEAN_CTE},
{_HOSTS_SQL.format(g='', src='src_ip', dst='dst_ip', iat='duration', pk='src_pkts', t='ton_clean', gj1='', gj2='')}
SELECT flow_id, {harmonized_select_sql(_TON_MAP, 'proto', 'service', _ind('conn_state', 'SF'),
                                       _ind('conn_state', 'REJ'), ('http', 'ftp', 'smtp', 'dns', 'ssh', '-'), True)},
       binary_label, type
FROM j
"""

_UNSW_MAP = {"f_duration": "dur", "f_src_bytes": "sbytes", "f_dst_bytes": "dbytes", "f_src_pkts": "Spkts",
             "f_dst_pkts": "Dpkts", "f_src_load": "Sload", "f_dst_load": "Dload", "f_serror_rate": "ct_srv_src",
             "f_rerror_rate": "ct_srv_dst", "f_same_srv_rate": "ct_dst_ltm", "f_diff_srv_rate": "ct_src_ltm"}

UNSW_SPLIT_CTE = f"""{UNSW_CLEAN_CTE},
sp AS (SELECT *, row_number() OVER (ORDER BY flow_id) - 1 AS position, count(*) OVER () AS _n FROM unsw_clean),
unsw_split AS (SELECT * EXCLUDE (_n), CASE WHEN position < floor(_n * 0.6) THEN 'T0'
                                            WHEN position < floor(_n * 0.8) THEN 'T1' ELSE 'T2' END AS split FROM sp)"""

_UNSW_UNSCALED = f"""{UNSW_SPLIT_CTE},
{_HOSTS_SQL.format(g='split, ', src='srcip', dst='dstip', iat='Sintpkt', pk='Spkts', t='unsw_split',
                   gj1='AND unsw_split.split = hs.split', gj2='AND unsw_split.split = hd.split')},
h AS (SELECT flow_id, split, {harmonized_select_sql(_UNSW_MAP, 'proto', 'service', _ind('state', 'FIN', 'CON'),
                                                     _ind('state', 'RST', 'REQ'), ('http', 'ftp', 'smtp', 'dns', 'ssh', '-'),
                                                     True)},
             binary_label, attack_cat FROM j),
b AS (SELECT {', '.join(f'min({f}) AS lo_{i}, max({f}) AS hi_{i}' for i, f in enumerate(HARMONIZED_FEATURES))}
      FROM h WHERE split = 'T0')"""

HARMONIZED_UNSW_CTE = f"""{_UNSW_UNSCALED},
harmonized_unsw AS (
  SELECT flow_id, split,
    {', '.join(f'({f} - lo_{i}) / CASE WHEN hi_{i} = lo_{i} THEN 1 ELSE hi_{i} - lo_{i} END AS {f}'
               for i, f in enumerate(HARMONIZED_FEATURES))},
    binary_label, attack_cat
  FROM h, b)"""

HARMONIZE_UNSW_FLOWS_SQL = f"""
WITH {HARMONIZED_UNSW_CTE}
SELECT * FROM harmonized_unsw
"""
