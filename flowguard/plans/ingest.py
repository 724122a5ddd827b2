"""Ingestion jobs: typed, cleaned and labelled flow tables of the four families, written as
stages under the session's stage folder (a rerun overwrites its own output)."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators.cleaning import clean_kdd, clean_nsl, clean_ton, clean_unsw, quarantine_unsw
from flowguard.schema import KDD_FEATURES
from flowguard.stages import cached_stage
from flowguard.sources.raw import MALFORMED, number_records, read_lines
from flowguard.sources.tables import load_table

UNSW_FLOW_COLUMNS = ["flow_id", "source_part", "srcip", "dstip", "proto", "service", "state", "dur",
                     "sbytes", "dbytes", "Spkts AS spkts", "Dpkts AS dpkts", "Sintpkt AS sintpkt",
                     "Stime AS stime", "attack_cat", "binary_label"]


def unsw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned UNSW flows (lazy): numeric sbytes only, labelled, all source columns typed."""
    return clean_unsw(load_table(spark, data_dir, "unsw_records"))


def kdd_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned, de-duplicated KDD'99 records (lazy)."""
    return clean_kdd(load_table(spark, data_dir, "kdd_records"), load_table(spark, data_dir, "attack_names"))


def nsl_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled NSL-KDD records with their split (lazy)."""
    return clean_nsl(load_table(spark, data_dir, "nsl_records"), load_table(spark, data_dir, "attack_names"))


def ton_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled ToN-IoT records without free text (lazy)."""
    return clean_ton(load_table(spark, data_dir, "ton_records"))


def ingest_unsw_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed, labelled UNSW flows partitioned by source part, plus a quarantine of rows
    whose byte count is not numeric; return the written flows."""
    raw = load_table(spark, data_dir, "unsw_records")
    cached_stage(spark, "ingest_unsw_quarantine", data_dir, lambda: quarantine_unsw(raw))
    flows = cached_stage(spark, "ingest_unsw", data_dir, lambda: clean_unsw(raw), partition_by=["source_part"])
    return flows.selectExpr(*UNSW_FLOW_COLUMNS)


def ingest_kdd_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write de-duplicated, labelled KDD records with all 41 features and a row-count report."""
    raw = load_table(spark, data_dir, "kdd_records")
    written = cached_stage(spark, "ingest_kdd", data_dir, lambda: clean_kdd(raw, load_table(spark, data_dir, "attack_names")))
    cached_stage(spark, "ingest_kdd_report", data_dir,
                 lambda: spark.createDataFrame([(raw.count(), written.count())], "rows_before bigint, rows_after bigint"))
    return written.select("flow_id", "protocol_type", "service", "flag", "src_bytes", "dst_bytes", "count",
                          "srv_count", "label", "category", "binary_label")


def ingest_nsl_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labelled NSL records partitioned by split; difficulty is not carried."""
    return cached_stage(spark, "ingest_nsl", data_dir, lambda: nsl_flows(spark, data_dir), partition_by=["split"]).select("flow_id", "split", "protocol_type", "service", "flag", "src_bytes",
                                          "dst_bytes", "label", "category", "binary_label")


TON_FLOW_COLUMNS = ["flow_id", "ts", "src_ip", "dst_ip", "src_port", "proto", "service", "conn_state",
                    "duration", "src_bytes", "dst_bytes", "src_pkts", "dst_pkts", "src_ip_bytes",
                    "dst_ip_bytes", "missed_bytes", "binary_label", "type"]


def ingest_ton_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filled IoT table (addresses and state kept, free text dropped)."""
    return cached_stage(spark, "ingest_ton", data_dir, lambda: ton_flows(spark, data_dir)).select(*TON_FLOW_COLUMNS)


#: Columns of the combined view of CSV logs, by family: protocol, service, duration and label.
CSV_VIEW = {"unsw": ("proto", "service", "dur", "attack_cat"), "ton": ("proto", "service", "duration", "type"),
            "kdd": ("protocol_type", "service", "duration", "label"), "nsl": ("protocol_type", "service", "duration", "label")}


def ingest_flow_csv(spark: SparkSession, folder: str, logs: dict) -> DataFrame:
    """Read CSV logs below ``folder``: for each family in ``logs`` its files by source name, in order.

    Writes one typed table per family with all its columns (stages ``csv_<family>``) and one with the
    records whose number of fields is wrong (``csv_<family>_malformed``). Returns what all families
    share. Records are numbered in file and line order; malformed ones keep their number."""
    views = []
    for family, files in logs.items():
        lines = cached_stage(spark, f"csv_{family}_lines", folder, lambda: read_lines(spark, family, {k: f"{folder}/{f}" for k, f in files.items()}))
        records = number_records(family, lines)
        cached_stage(spark, f"csv_{family}_malformed", folder, lambda: records.where(F.col(MALFORMED).isNotNull()).select("flow_id", "source_file", MALFORMED))
        typed = cached_stage(spark, f"csv_{family}", folder, lambda: records.where(F.col(MALFORMED).isNull()).drop(MALFORMED))
        protocol, service, duration, label = CSV_VIEW[family]
        views.append(typed.select(F.lit(family).alias("dataset"), "flow_id", "source_file", F.col(protocol).alias("protocol"), F.col(service).alias("service"),
                                  F.col(duration).cast("double").alias("duration"), F.col(label).alias("label")))
    return reduce(DataFrame.unionAll, views)


# --- DuckDB statements of the cleaning rules, shared by the SQL oracles of later jobs -------

WS = r"'^\s+|\s+$', '', 'g'"
NUMBER = r"'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"

UNSW_CLEAN_CTE = f"""
unsw_parsed AS (
  SELECT u.*, regexp_replace(sbytes, {WS}) AS _sb, regexp_replace("Label", {WS}) AS _lb,
         lower(regexp_replace(attack_cat, {WS})) AS _cat
  FROM unsw_records u
),
unsw_clean AS (
  SELECT * EXCLUDE (sbytes, attack_cat, service, _sb, _lb, _cat, binary_label),
         row_id AS flow_id, CAST(_sb AS DOUBLE) AS sbytes, binary_label,
         CASE WHEN attack_cat IS NULL OR _cat = '' THEN (CASE WHEN binary_label = 0 THEN 'normal' ELSE 'unknown' END)
              WHEN _cat = 'backdoors' THEN 'backdoor' ELSE _cat END AS attack_cat,
         coalesce(lower(regexp_replace(service, {WS})), '-') AS service
  FROM (SELECT *, CAST(CASE WHEN regexp_matches(_lb, {NUMBER}) AND TRY_CAST(_lb AS DOUBLE) = 1 THEN 1 ELSE 0 END
                       AS INTEGER) AS binary_label
        FROM unsw_parsed)
  WHERE regexp_matches(_sb, {NUMBER}) AND isfinite(TRY_CAST(_sb AS DOUBLE))
)"""

KDD_CLEAN_CTE = f"""
kdd_named AS (
  SELECT k.* EXCLUDE (label), lower(regexp_replace(regexp_replace(regexp_replace(label, {WS}), '\\.+$', ''), {WS}))
         AS label
  FROM kdd_records k
),
kdd_clean AS (
  SELECT d.*, a.category, CAST(CASE WHEN d.label = 'normal' THEN 0 ELSE 1 END AS INTEGER) AS binary_label
  FROM (SELECT min(row_id) AS flow_id, {', '.join(f'"{c}"' for c in KDD_FEATURES)}, label
        FROM kdd_named GROUP BY ALL) d
  LEFT JOIN (SELECT * FROM attack_names WHERE NOT nsl_only) a ON d.label = a.name
)"""

NSL_CLEAN_CTE = f"""
nsl_clean AS (
  SELECT n.* EXCLUDE (label, difficulty, source_file), n.row_id AS flow_id, n.source_file AS split,
         lower(regexp_replace(n.label, {WS})) AS label, a.category,
         CAST(CASE WHEN lower(regexp_replace(n.label, {WS})) = 'normal' THEN 0 ELSE 1 END AS INTEGER) AS binary_label
  FROM nsl_records n LEFT JOIN attack_names a ON lower(regexp_replace(n.label, {WS})) = a.name
)"""

TON_CLEAN_CTE = """
ton_clean AS (
  SELECT row_id, row_id AS flow_id, ts, coalesce(src_ip, '-') AS src_ip, coalesce(dst_ip, '-') AS dst_ip,
         coalesce(src_port, 0) AS src_port, coalesce(dst_port, 0) AS dst_port, coalesce(proto, '-') AS proto,
         coalesce(service, '-') AS service, coalesce(conn_state, '-') AS conn_state,
         coalesce(duration, 0) AS duration, coalesce(src_bytes, 0) AS src_bytes,
         coalesce(dst_bytes, 0) AS dst_bytes, coalesce(src_pkts, 0) AS src_pkts,
         coalesce(dst_pkts, 0) AS dst_pkts, coalesce(src_ip_bytes, 0) AS src_ip_bytes,
         coalesce(dst_ip_bytes, 0) AS dst_ip_bytes, coalesce(missed_bytes, 0) AS missed_bytes,
         CAST(coalesce(label, 0) AS INTEGER) AS binary_label, coalesce(type, '-') AS type
  FROM ton_records
)"""

INGEST_UNSW_FLOWS_SQL = f"""
WITH {UNSW_CLEAN_CTE}
SELECT flow_id, source_part, srcip, dstip, proto, service, state, dur, sbytes, dbytes, Spkts AS spkts,
       Dpkts AS dpkts, Sintpkt AS sintpkt, Stime AS stime, attack_cat, binary_label
FROM unsw_clean
"""

INGEST_KDD_FLOWS_SQL = f"""
WITH {KDD_CLEAN_CTE}
SELECT flow_id, protocol_type, service, flag, src_bytes, dst_bytes, "count", srv_count, label, category,
       binary_label
FROM kdd_clean
"""

INGEST_NSL_FLOWS_SQL = f"""
WITH {NSL_CLEAN_CTE}
SELECT flow_id, split, protocol_type, service, flag, src_bytes, dst_bytes, label, category, binary_label
FROM nsl_clean
"""

INGEST_TON_FLOWS_SQL = f"""
WITH {TON_CLEAN_CTE}
SELECT {', '.join(TON_FLOW_COLUMNS)} FROM ton_clean
"""
