"""What analysts do with the score feed: alerts grouped into incidents, and attacks that no detector sees."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.operators.cleaning import normalize_unsw_category
from flowguard.plans.scores import contamination_threshold
from flowguard.schema import CARRIED_THRESHOLD
from flowguard.sources.tables import load_table
from flowguard.stages import cached_stage
from flowguard.streaming.upsert import merge_current


def group_incidents(alerts: DataFrame, gap: int = 86_400) -> DataFrame:
    """Incidents per source host: runs of alerts with at most ``gap`` seconds between neighbours.

    ``alerts`` has ``srcip, dstip, Stime, score``, the host and time never null. Alerts in the same
    slot of ``gap`` seconds always belong together, so only one row per host and slot is put in
    order; a host with very many alerts never lies in one task."""
    slot = F.col("Stime") - F.pmod("Stime", F.lit(gap))
    parts = alerts.groupBy("srcip", slot.alias("slot"), "dstip").agg(
        F.min("Stime").alias("first"), F.max("Stime").alias("last"), F.count(F.lit(1)).alias("n"), F.max("score").alias("peak"))
    by_time = Window.partitionBy("srcip").orderBy("slot")
    slots = parts.groupBy("srcip", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    starts = F.when(F.col("first") - F.lag("last").over(by_time) <= gap, None).otherwise(F.col("first"))
    slots = slots.withColumn("starts", starts).select("srcip", "slot", F.last("starts", ignorenulls=True).over(by_time).alias("start_time"))
    return parts.join(slots, ["srcip", "slot"]).groupBy("srcip", "start_time").agg(
        F.max("last").alias("end_time"), F.sum("n").alias("n_alerts"), F.count_distinct("dstip").alias("n_targets"), F.max("peak").alias("peak_score"))


def alert_incidents(spark: SparkSession, data_dir: str, detector: str = "xgb", t: float = CARRIED_THRESHOLD) -> DataFrame:
    """Incidents of one detector's alerts, each flow judged by its latest score. Alerts without a host,
    a time or a flow record are written to a table of their own (stage ``alerts_set_aside``)."""
    latest = merge_current(load_table(spark, data_dir, "flow_scores").where(F.col("detector") == detector))
    flows = load_table(spark, data_dir, "unsw_records").select(F.col("row_id").alias("flow_id"), "srcip", "dstip", "Stime")
    alerts = cached_stage(spark, f"host_alerts_{detector}_{t}", data_dir, lambda: latest.where(F.col("score") >= t).join(flows, "flow_id", "left")
                          .select("flow_id", "score", "srcip", "dstip", "Stime"))
    placed = F.col("srcip").isNotNull() & F.col("Stime").isNotNull()
    cached_stage(spark, f"alerts_set_aside_{detector}_{t}", data_dir, lambda: alerts.where(~placed))
    return group_incidents(alerts.where(placed))


def detector_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attacks per period and category that at least one detector catches, and those that all miss.

    Each detector alerts at its contamination threshold and is judged by its latest score of a flow."""
    limits = contamination_threshold(spark, data_dir).select("detector", F.round("threshold", 6).alias("threshold"))
    latest = merge_current(load_table(spark, data_dir, "flow_scores")).join(limits, "detector", "left")
    caught = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    flows = latest.groupBy("flow_id").agg(F.max(caught).alias("caught"), F.collect_set(F.when(F.col("label") == 1, F.col("period"))).alias("periods"))
    attacks = flows.select("flow_id", "caught", F.explode("periods").alias("period"))
    category = normalize_unsw_category("attack_cat")
    known = load_table(spark, data_dir, "unsw_records").select(F.col("row_id").alias("flow_id"), F.when(category != "", category).alias("attack_cat"))
    named = attacks.join(known, "flow_id", "left").withColumn("attack_cat", F.coalesce("attack_cat", F.lit("unknown")))
    counts = named.groupBy("period", "attack_cat").agg(F.count(F.lit(1)).alias("n_attacks"), F.count_if("caught").alias("n_caught"))
    missed = F.col("n_attacks") - F.col("n_caught")
    return counts.select("period", "attack_cat", "n_attacks", "n_caught", missed.alias("n_missed"), (missed / F.col("n_attacks")).alias("missed_share"))


LATEST_SCORES_CTE = """
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY detector, flow_id ORDER BY scored_at DESC, score_id DESC) AS r
                 FROM flow_scores) WHERE r = 1
)"""

ALERT_INCIDENTS_SQL = f"""
WITH {LATEST_SCORES_CTE},
alerts AS (
  SELECT u.srcip, u.dstip, u.Stime, l.score FROM latest l JOIN unsw_records u ON l.flow_id = u.row_id
  WHERE l.detector = 'xgb' AND l.score >= 0.515 AND u.srcip IS NOT NULL AND u.Stime IS NOT NULL
),
marked AS (
  SELECT *, CASE WHEN Stime - lag(Stime) OVER (PARTITION BY srcip ORDER BY Stime) <= 86400 THEN 0 ELSE 1 END AS opens FROM alerts
),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY srcip ORDER BY Stime ROWS UNBOUNDED PRECEDING) AS k FROM marked
)
SELECT srcip, min(Stime) AS start_time, max(Stime) AS end_time, count(*) AS n_alerts, count(DISTINCT dstip) AS n_targets, max(score) AS peak_score
FROM numbered GROUP BY srcip, k
"""

DETECTOR_BLIND_SPOTS_SQL = rf"""
WITH {LATEST_SCORES_CTE},
limits AS (
  SELECT detector, round(quantile_cont(score, 0.85), 6) AS threshold
  FROM (SELECT DISTINCT ON (score_id) * FROM flow_scores) WHERE period = 'T0' GROUP BY detector
),
flows AS (
  SELECT flow_id, bool_or(coalesce(score >= threshold, false)) AS caught FROM latest LEFT JOIN limits USING (detector) GROUP BY flow_id
),
attacks AS (SELECT DISTINCT flow_id, period FROM latest WHERE label = 1),
named AS (
  SELECT a.period, f.caught, lower(regexp_replace(u.attack_cat, '^\s+|\s+$', '', 'g')) AS c
  FROM attacks a JOIN flows f USING (flow_id) LEFT JOIN unsw_records u ON a.flow_id = u.row_id
)
SELECT period, CASE WHEN c IS NULL OR c = '' THEN 'unknown' WHEN c = 'backdoors' THEN 'backdoor' ELSE c END AS attack_cat,
       count(*) AS n_attacks, count(*) FILTER (caught) AS n_caught, count(*) FILTER (NOT caught) AS n_missed,
       count(*) FILTER (NOT caught) / count(*) AS missed_share
FROM named GROUP BY ALL
"""
