"""Table audits and profiles of the flow tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.operators import profiling as prof
from flowguard.operators.cleaning import clean_unsw
from flowguard.schema import FLOW_TABLES, IDENTIFIER_COLUMNS, STAGE_TABLES
from flowguard.sources.tables import load_table

_DATASET_TABLE = {"unsw": "unsw_records", "ton": "ton_records", "kdd": "kdd_records", "nsl": "nsl_records"}


def audit_stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence, rows, columns, null cells and ordered column list of every stage input."""
    rows = []
    for name in STAGE_TABLES:
        try:
            df = load_table(spark, data_dir, name)
        except Exception:  # an absent table is reported, not raised
            rows.append((name, 0, 0, 0, "", "fail"))
            continue
        counts = prof.null_counts(df)
        nulls = sum(v for k, v in counts.items() if k != "__rows")
        n = counts["__rows"]
        rows.append((name, n, len(df.columns), nulls, ",".join(df.columns), "ok" if n > 0 else "fail"))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int, null_cells bigint, "
                                       "column_list string, verdict string")


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, columns per declared type and null cells of each flow table."""
    return reduce(DataFrame.unionByName,
                  [prof.profile_table(load_table(spark, data_dir, t), t) for t in FLOW_TABLES])


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of each flow table's label column, most frequent first."""
    parts = []
    for t in FLOW_TABLES:
        d = prof.label_distribution(load_table(spark, data_dir, t))
        parts.append(d.select(F.lit(t).alias("table_name"), "label_column", "value", "n", "rank"))
    return reduce(DataFrame.unionByName, parts)


def null_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent null per column of the UNSW flow log."""
    return prof.null_ratios(load_table(spark, data_dir, "unsw_records"))


UNSW_DESCRIBED = ["dur", "dbytes", "Spkts", "Dpkts", "Sintpkt", "Sload"]


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the UNSW host-behaviour inputs."""
    return prof.describe_features(load_table(spark, data_dir, "unsw_records"), UNSW_DESCRIBED)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values of the address and service columns of the UNSW and IoT logs."""
    u = prof.column_cardinality(load_table(spark, data_dir, "unsw_records"),
                                ["srcip", "dstip", "service", "proto", "state"], "unsw_records")
    t = prof.column_cardinality(load_table(spark, data_dir, "ton_records"),
                                ["src_ip", "dst_ip", "service", "proto", "conn_state"], "ton_records")
    return u.unionByName(t)


def drop_sparse_columns(spark: SparkSession, data_dir: str, max_pct=50.0,
                        protected=("attack_cat", "Label")) -> DataFrame:
    """UNSW columns more than ``max_pct`` percent null are dropped; labels are always kept."""
    r = prof.null_ratios(load_table(spark, data_dir, "unsw_records"))
    return r.withColumn("kept", ~(F.col("null_pct") > max_pct) | F.col("column_name").isin(*protected))


def drop_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns each family keeps once addresses, ports, times, free text and difficulty go."""
    rows = []
    for ds, table in _DATASET_TABLE.items():
        cols = [c for c in load_table(spark, data_dir, table).columns if c != "row_id"]
        drop = set(IDENTIFIER_COLUMNS[ds])
        kept = [c for c in cols if c not in drop]
        rows += [(ds, c, i) for i, c in enumerate(kept)]
    return spark.createDataFrame(rows, "dataset string, column_name string, position int")


def filter_iot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned UNSW flows that look like small IoT exchanges."""
    from flowguard.operators.cleaning import filter_iot_profile as keep_iot
    flows = clean_unsw(load_table(spark, data_dir, "unsw_records"))
    return keep_iot(flows).select("row_id", "binary_label")


def _unsw_null_sql():
    from flowguard.schema import UNSW_COLUMNS
    cols = ["row_id", "source_part"] + [c for c, _ in UNSW_COLUMNS]
    parts = [f"SELECT '{c}' AS column_name, 100.0 * count_if(\"{c}\" IS NULL) / count(*) AS null_pct "
             f"FROM unsw_records" for c in cols]
    return "\nUNION ALL\n".join(parts)


NULL_RATIOS_SQL = _unsw_null_sql()

DROP_SPARSE_COLUMNS_SQL = f"""
SELECT column_name, null_pct,
       (NOT (null_pct > 50) OR column_name IN ('attack_cat', 'Label')) AS kept
FROM ({NULL_RATIOS_SQL})
"""

LABEL_DISTRIBUTION_SQL = """
WITH v AS (
  SELECT 'unsw_records' AS table_name, 'attack_cat' AS label_column, attack_cat AS value FROM unsw_records
  UNION ALL SELECT 'ton_records', 'label', CAST(label AS VARCHAR) FROM ton_records
  UNION ALL SELECT 'kdd_records', 'label', label FROM kdd_records
  UNION ALL SELECT 'nsl_records', 'label', label FROM nsl_records
), c AS (
  SELECT table_name, label_column, value, count(*) AS n FROM v WHERE value IS NOT NULL
  GROUP BY ALL
)
SELECT table_name, label_column, value, n,
       CAST(row_number() OVER (PARTITION BY table_name ORDER BY n DESC, value ASC) AS INTEGER) AS rank
FROM c
"""

DESCRIBE_FEATURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count("{c}") AS count, round(avg("{c}"), 4) AS mean,
       round(stddev_samp("{c}"), 4) AS std, round(min("{c}")::DOUBLE, 4) AS min,
       round(quantile_cont("{c}", 0.25), 4) AS p25, round(quantile_cont("{c}", 0.5), 4) AS p50,
       round(quantile_cont("{c}", 0.75), 4) AS p75, round(max("{c}")::DOUBLE, 4) AS max
FROM unsw_records""" for c in UNSW_DESCRIBED)

COLUMN_CARDINALITY_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'unsw_records' AS table_name, '{c}' AS column_name, count(DISTINCT \"{c}\") AS n_distinct "
     f"FROM unsw_records" for c in ["srcip", "dstip", "service", "proto", "state"]]
    + [f"SELECT 'ton_records', '{c}', count(DISTINCT \"{c}\") FROM ton_records"
       for c in ["src_ip", "dst_ip", "service", "proto", "conn_state"]])

FILTER_IOT_PROFILE_SQL = r"""
WITH c AS (
  SELECT row_id, TRY_CAST(regexp_replace(sbytes, '^\s+|\s+$', '', 'g') AS DOUBLE) AS sb,
         regexp_matches(regexp_replace(sbytes, '^\s+|\s+$', '', 'g'),
                        '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') AS ok,
         dbytes, Sintpkt, regexp_replace(lower(regexp_replace(service, '^\s+|\s+$', '', 'g')), '^\s+|\s+$', '', 'g') AS svc,
         CASE WHEN TRY_CAST(regexp_replace("Label", '^\s+|\s+$', '', 'g') AS DOUBLE) = 1
               AND regexp_matches(regexp_replace("Label", '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
              THEN 1 ELSE 0 END AS binary_label
  FROM unsw_records
)
SELECT row_id, CAST(binary_label AS INTEGER) AS binary_label FROM c
WHERE ok AND isfinite(sb) AND sb + dbytes <= 512 AND Sintpkt <= 0.5
  AND svc IS NOT NULL AND svc NOT IN ('-', 'unknown', 'nan')
"""
