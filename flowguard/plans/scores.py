"""Jobs over the detector score feed: thresholds, confusion counts, curves, areas, threshold
recalibration, ensemble re-weighting, recall degradation and swarm calibration."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.operators import metrics as m
from flowguard.operators.ranking import exact_quantiles
from flowguard.schema import CARRIED_THRESHOLD
from flowguard.session import stage_root
from flowguard.sources.tables import distinct_scores

BY = ["detector", "period"]


def apply_threshold(spark: SparkSession, data_dir: str, t: float = CARRIED_THRESHOLD) -> DataFrame:
    """An alert flag per distinct score message: score >= t."""
    s = distinct_scores(spark, data_dir)
    return m.apply_threshold(s, t).select("score_id", "detector", "score", "alert")


def contamination_threshold(spark: SparkSession, data_dir: str, c: float = 0.15) -> DataFrame:
    """Per detector, the interpolated (1 - c) quantile of its first-period scores."""
    t0 = distinct_scores(spark, data_dir).where(F.col("period") == "T0")
    q = exact_quantiles(t0, "score", [1.0 - c], ["detector"], name="threshold")
    return q.select("detector", "threshold")


def approx_score_quantile(spark: SparkSession, data_dir: str, c: float = 0.15,
                          accuracy: int = 10_000) -> DataFrame:
    """Per detector, a first-period score whose rank is within 1/accuracy of the (1 - c) quantile
    (Greenwald-Khanna summaries merged across tasks; memory per group is bounded)."""
    t0 = distinct_scores(spark, data_dir).where(F.col("period") == "T0")
    return t0.groupBy("detector").agg(F.count(F.lit(1)).alias("n"),
                                      F.percentile_approx("score", 1.0 - c, accuracy).alias("threshold"))


def confusion_counts(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """tn, fp, fn, tp per detector and period at threshold t."""
    return m.confusion_counts(distinct_scores(spark, data_dir), BY, t)


def detection_metrics(spark: SparkSession, data_dir: str, t: float = 0.5) -> DataFrame:
    """Recall, precision, F1 and false-positive rate per detector and period."""
    r = m.detection_metrics(distinct_scores(spark, data_dir), BY, t)
    return r.select(*BY, "recall", "precision", "f1", "fpr")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score, per detector and period."""
    return m.pr_curve(distinct_scores(spark, data_dir), BY)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid PR area per detector and period."""
    return m.pr_auc(distinct_scores(spark, data_dir), BY)


RECALIBRATION_GRID = [i / 100 for i in range(10, 90)]


def best_grid_threshold(scored: DataFrame, by, grid=RECALIBRATION_GRID, default=CARRIED_THRESHOLD,
                        score="score", label="label") -> DataFrame:
    """The grid threshold with the best F1 per group (lowest on ties); the default when all F1 are 0."""
    f1 = m.threshold_grid_f1(scored, by, grid, score, label)
    w = Window.partitionBy(*by).orderBy(F.col("f1").desc(), F.col("t").asc())
    best = f1.withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return best.select(*by, F.when(F.col("f1") > 0, F.col("t")).otherwise(F.lit(default)).alias("threshold"),
                       F.when(F.col("f1") > 0, F.col("f1")).otherwise(F.lit(0.0)).alias("f1"))


def recalibrate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detector, the grid threshold with the best F1 on recent (T1) scores."""
    t1 = distinct_scores(spark, data_dir).where(F.col("period") == "T1")
    return best_grid_threshold(t1, ["detector"])


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (detector, flow_id): the latest scored_at, ties to the highest score_id.
    A grouped max over a struct, so no window sorts a group."""
    best = F.max(F.struct("scored_at", "score_id", "score", "label", "period")).alias("b")
    return scores.groupBy("detector", "flow_id").agg(best).select("detector", "flow_id", "b.*")


def reweight_ensemble(spark: SparkSession, data_dir: str, old="xgb", new="lgb",
                      t: float = CARRIED_THRESHOLD) -> DataFrame:
    """The blend weight w (of w*old + (1-w)*new) with the best F1 on recent flows."""
    cur = latest_scores(distinct_scores(spark, data_dir).where(F.col("period") == "T1"))
    o = cur.where(F.col("detector") == old).select("flow_id", F.col("score").alias("s_old"), "label")
    n = cur.where(F.col("detector") == new).select("flow_id", F.col("score").alias("s_new"))
    both = o.join(n, "flow_id")
    weights = [k / 10 for k in range(1, 10)]
    g = both.withColumn("w", F.explode(F.array(*[F.lit(w) for w in weights])))
    g = g.withColumn("blend", F.col("w") * F.col("s_old") + (1 - F.col("w")) * F.col("s_new"))
    f1 = m.detection_metrics(g, ["w"], t, score="blend")
    w = Window.orderBy(F.col("f1").desc(), F.col("w").asc())
    best = f1.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("w", "f1")
    cnt = both.agg(F.count(F.lit(1)).alias("n_flows"))
    out = cnt.join(best, how="left")
    ok = F.coalesce(F.col("f1"), F.lit(0.0)) > 0
    return out.select(F.when(ok, F.col("w")).otherwise(F.lit(0.5)).alias("weight"),
                      F.when(ok, F.col("f1")).otherwise(F.lit(0.0)).alias("f1"),
                      F.col("n_flows").cast("bigint"))


def recall_degradation(spark: SparkSession, data_dir: str, t: float = CARRIED_THRESHOLD,
                       tolerance: float = 0.05) -> DataFrame:
    """Recall per period at t, its change from T0, and the gain of a T1-recalibrated threshold."""
    s = distinct_scores(spark, data_dir)
    rec = m.detection_metrics(s, BY, t).groupBy("detector").pivot("period", ["T0", "T1", "T2"]).agg(F.first("recall"))
    rec = rec.toDF("detector", "rec_t0", "rec_t1_noadapt", "rec_t2_noadapt")
    thr = best_grid_threshold(s.where(F.col("period") == "T1"), ["detector"]).select("detector", F.col("threshold").alias("_t"))
    t2 = s.where(F.col("period") == "T2").join(F.broadcast(thr), "detector")
    adapted = m.detection_metrics(t2.withColumn("_p", F.col("score") >= F.col("_t")), ["detector"],
                                  prediction="_p").select("detector", F.col("recall").alias("rec_t2_adapted"))
    out = rec.join(adapted, "detector", "left")
    return out.select("detector", "rec_t0", "rec_t1_noadapt", "rec_t2_noadapt", "rec_t2_adapted",
                      (F.col("rec_t2_noadapt") - F.col("rec_t0")).alias("degradation_no_adapt"),
                      (F.col("rec_t2_adapted") - F.col("rec_t0")).alias("degradation_adapted"),
                      (F.col("rec_t2_adapted") - F.col("rec_t2_noadapt")).alias("gain"),
                      (F.abs(F.col("rec_t2_adapted") - F.col("rec_t0")) <= tolerance).alias("target_met"))


def _objective_table(counts: DataFrame, swarm: DataFrame) -> DataFrame:
    """Objective of every particle (detector, i, t, w) against per-score label counts.

    The swarm is a few dozen rows joined by detector (broadcast), so each count row meets only
    its own detector's particles."""
    g = counts.join(F.broadcast(swarm), "detector")
    hit = F.col("score") >= F.col("t")
    c = g.groupBy("detector", "i", "t", "w").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(hit, 0).otherwise(F.col("pos"))).alias("fn"),
        F.sum(F.when(hit, 0).otherwise(F.col("neg"))).alias("tn"))
    r = m.rates(c, ["detector"])
    return r.withColumn("objective", F.col("w") * F.col("recall") + (1 - F.col("w")) * (1 - F.col("fpr"))
                        + 0.3 * F.col("f1"))


def swarm_calibrate(spark, counts: DataFrame, detectors, particles=20, iters=30, seed=42,
                    bounds=((0.2, 0.8), (0.3, 0.9)), inertia=0.7, c1=1.5, c2=1.5):
    """Particle swarm over (threshold, weight) per detector, from zero velocity with clipped
    positions. One aggregate job per iteration scores every detector's whole swarm; only the
    swarm state (particles x 2 numbers per detector) lives on the driver.
    Returns {detector: (threshold, weight, objective)}."""
    rng = np.random.default_rng(seed)
    lo = np.array([b[0] for b in bounds])
    hi = np.array([b[1] for b in bounds])
    pos = {d: lo + rng.random((particles, 2)) * (hi - lo) for d in detectors}
    vel = {d: np.zeros((particles, 2)) for d in detectors}
    pbest = {d: pos[d].copy() for d in detectors}
    pval = {d: np.full(particles, -np.inf) for d in detectors}
    gbest = {d: pos[d][0].copy() for d in detectors}
    gval = {d: -np.inf for d in detectors}
    for it in range(iters + 1):
        swarm = spark.createDataFrame([(d, i, float(p[0]), float(p[1])) for d in detectors
                                       for i, p in enumerate(pos[d])], "detector string, i int, t double, w double")
        obj = {d: np.full(particles, -np.inf) for d in detectors}
        for r in _objective_table(counts, swarm).select("detector", "i", "objective").collect():
            obj[r["detector"]][r["i"]] = r["objective"]
        for d in detectors:
            better = obj[d] > pval[d]
            pbest[d][better] = pos[d][better]
            pval[d][better] = obj[d][better]
            k = int(np.argmax(pval[d]))
            if pval[d][k] > gval[d]:
                gval[d], gbest[d] = float(pval[d][k]), pbest[d][k].copy()
        if it == iters:
            break
        for d in detectors:
            r1 = rng.random((particles, 2))
            r2 = rng.random((particles, 2))
            vel[d] = inertia * vel[d] + c1 * r1 * (pbest[d] - pos[d]) + c2 * r2 * (gbest[d] - pos[d])
            pos[d] = np.clip(pos[d] + vel[d], lo, hi)
    return {d: (float(gbest[d][0]), float(gbest[d][1]), gval[d]) for d in detectors}


def calibrate_threshold_pso(spark: SparkSession, data_dir: str,
                            detectors=("xgb", "lgb", "mlp", "cnn")) -> DataFrame:
    """Swarm-tuned alert threshold and recall weight per classifier on T1 scores."""
    t1 = distinct_scores(spark, data_dir).where((F.col("period") == "T1") & F.col("detector").isin(*detectors))
    counts = t1.groupBy("detector", "score").agg(
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).alias("pos"),
        F.sum(F.when(F.col("label") == 1, 0).otherwise(1)).alias("neg"))
    stage_root(spark)
    counts = counts.checkpoint()
    present = [r["detector"] for r in counts.select("detector").distinct().collect()]
    found = swarm_calibrate(spark, counts, sorted(present))
    rows = [(d, 0.5, t, w, o) for d, (t, w, o) in found.items()]
    sel = spark.createDataFrame(rows, "detector string, orig_threshold double, pso_threshold double, "
                                      "recall_weight double, objective double")
    base = t1.join(F.broadcast(sel), "detector")
    orig = m.detection_metrics(base, ["detector"], 0.5).select(
        "detector", F.col("recall").alias("orig_recall"), F.col("fpr").alias("orig_fpr"), F.col("f1").alias("orig_f1"))
    tuned = m.detection_metrics(base.withColumn("_p", F.col("score") >= F.col("pso_threshold")), ["detector"],
                                prediction="_p").select("detector", F.col("recall").alias("pso_recall"),
                                                        F.col("fpr").alias("pso_fpr"), F.col("f1").alias("pso_f1"))
    return sel.join(orig, "detector").join(tuned, "detector")


DISTINCT_SCORES_CTE = "s AS (SELECT DISTINCT ON (score_id) * FROM flow_scores)"

APPLY_THRESHOLD_SQL = f"""
WITH {DISTINCT_SCORES_CTE}
SELECT score_id, detector, score, CAST(score >= 0.515 AS INTEGER) AS alert FROM s
"""

CONTAMINATION_THRESHOLD_SQL = f"""
WITH {DISTINCT_SCORES_CTE}
SELECT detector, quantile_cont(score, 0.85) AS threshold FROM s WHERE period = 'T0' GROUP BY detector
"""

CONFUSION_COUNTS_SQL = f"""
WITH {DISTINCT_SCORES_CTE}
SELECT detector, period, count_if(score < 0.5 AND label <> 1) AS tn, count_if(score >= 0.5 AND label <> 1) AS fp,
       count_if(score < 0.5 AND label = 1) AS fn, count_if(score >= 0.5 AND label = 1) AS tp
FROM s GROUP BY detector, period
"""

DETECTION_METRICS_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
r AS (
  SELECT detector, period, tn, fp, fn, tp,
         CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall,
         CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision
  FROM c
)
SELECT detector, period, recall, precision,
       CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       fp / (fp + tn + 1e-9) AS fpr
FROM r
"""

_CURVE_CTE = f"""
{DISTINCT_SCORES_CTE},
g AS (SELECT detector, period, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
             sum(CASE WHEN label = 1 THEN 0 ELSE 1 END) AS neg FROM s GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
             sum(pos) OVER (PARTITION BY detector, period) AS P, sum(neg) OVER (PARTITION BY detector, period) AS N
      FROM g WINDOW w AS (PARTITION BY detector, period ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

PR_CURVE_SQL = f"""
WITH {_CURVE_CTE}
SELECT detector, period, score AS threshold, CASE WHEN P = 0 THEN 0 ELSE tp / P END AS recall,
       tp / (tp + fp) AS precision FROM c
UNION ALL
SELECT DISTINCT detector, period, NULL, 0.0, 1.0 FROM s
"""

PR_AUC_SQL = f"""
WITH {_CURVE_CTE}
SELECT detector, period,
       CASE WHEN P = 0 OR N = 0 THEN 0.0 ELSE sum((tp / P - (tp - pos) / P)
            * (tp / (tp + fp) + CASE WHEN tp - pos + fp - neg = 0 THEN 1 ELSE (tp - pos) / (tp - pos + fp - neg) END) / 2)
       END AS pr_auc,
       CAST(P AS BIGINT) AS positives, CAST(P + N AS BIGINT) AS rows
FROM c GROUP BY detector, period, P, N
"""

_GRID_F1_CTE = f"""
{DISTINCT_SCORES_CTE},
grid AS (SELECT i / 100 AS t FROM range(10, 90) r(i)),
f AS (
  SELECT detector, t, count_if(score >= t AND label = 1) AS tp, count_if(score >= t AND label <> 1) AS fp,
         count_if(score < t AND label = 1) AS fn
  FROM s, grid WHERE period = 'T1' GROUP BY detector, t
),
f1 AS (SELECT detector, t, CASE WHEN 2 * tp + fp + fn = 0 OR tp = 0 THEN 0
                                ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
       FROM f),
best AS (SELECT detector, t, f1, row_number() OVER (PARTITION BY detector ORDER BY f1 DESC, t ASC) AS r FROM f1)"""

RECALIBRATE_THRESHOLD_SQL = f"""
WITH {_GRID_F1_CTE}
SELECT detector, CASE WHEN f1 > 0 THEN t ELSE 0.515 END AS threshold, CASE WHEN f1 > 0 THEN f1 ELSE 0.0 END AS f1
FROM best WHERE r = 1
"""

REWEIGHT_ENSEMBLE_SQL = f"""
WITH {DISTINCT_SCORES_CTE},
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY detector, flow_id ORDER BY scored_at DESC, score_id DESC) AS r
                       FROM s WHERE period = 'T1') WHERE r = 1),
both_ AS (SELECT o.flow_id, o.score AS s_old, n.score AS s_new, o.label
          FROM cur o JOIN cur n ON o.flow_id = n.flow_id AND o.detector = 'xgb' AND n.detector = 'lgb'),
g AS (SELECT k / 10 AS w FROM range(1, 10) r(k)),
c AS (SELECT w, count_if(w * s_old + (1 - w) * s_new >= 0.515 AND label = 1) AS tp,
             count_if(w * s_old + (1 - w) * s_new >= 0.515 AND label <> 1) AS fp,
             count_if(w * s_old + (1 - w) * s_new < 0.515 AND label = 1) AS fn
      FROM both_, g GROUP BY w),
f AS (SELECT w, CASE WHEN tp = 0 THEN 0 ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1 FROM c),
b AS (SELECT * FROM f ORDER BY f1 DESC, w ASC LIMIT 1)
SELECT CASE WHEN coalesce(b.f1, 0) > 0 THEN b.w ELSE 0.5 END AS weight,
       CASE WHEN coalesce(b.f1, 0) > 0 THEN b.f1 ELSE 0.0 END AS f1,
       (SELECT count(*) FROM both_) AS n_flows
FROM (SELECT 1) one LEFT JOIN b ON TRUE
"""

RECALL_DEGRADATION_SQL = f"""
WITH {_GRID_F1_CTE},
thr AS (SELECT detector, CASE WHEN f1 > 0 THEN t ELSE 0.515 END AS th FROM best WHERE r = 1),
rec AS (SELECT detector, period, CASE WHEN count_if(label = 1) = 0 THEN 0
               ELSE count_if(score >= 0.515 AND label = 1) / count_if(label = 1) END AS recall FROM s GROUP BY ALL),
ad AS (SELECT s.detector, CASE WHEN count_if(label = 1) = 0 THEN 0
              ELSE count_if(score >= th AND label = 1) / count_if(label = 1) END AS rec_t2_adapted
       FROM s JOIN thr USING (detector) WHERE period = 'T2' GROUP BY s.detector),
p AS (SELECT detector, max(recall) FILTER (WHERE period = 'T0') AS rec_t0,
             max(recall) FILTER (WHERE period = 'T1') AS rec_t1_noadapt,
             max(recall) FILTER (WHERE period = 'T2') AS rec_t2_noadapt FROM rec GROUP BY detector)
SELECT p.detector, rec_t0, rec_t1_noadapt, rec_t2_noadapt, rec_t2_adapted,
       rec_t2_noadapt - rec_t0 AS degradation_no_adapt, rec_t2_adapted - rec_t0 AS degradation_adapted,
       rec_t2_adapted - rec_t2_noadapt AS gain, abs(rec_t2_adapted - rec_t0) <= 0.05 AS target_met
FROM p LEFT JOIN ad USING (detector)
"""
