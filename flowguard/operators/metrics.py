"""Detection metrics over scored tables, grouped by any keys (detector, period, model...).

Scores are reduced to one row per (group, distinct score) before any ordering, and the curve's
running counts use bucketed prefix sums, so no step sorts a whole group in one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowguard.functions.columns import safe_div
from flowguard.operators.ranking import with_prefix_sums


def apply_threshold(df: DataFrame, t: float, score="score", name="alert") -> DataFrame:
    """Alert (1) when score >= t, else 0."""
    return df.withColumn(name, (F.col(score) >= F.lit(t)).cast("int"))


def confusion_counts(df: DataFrame, by, t=0.5, score="score", label="label", prediction=None) -> DataFrame:
    """tn, fp, fn, tp per group; prediction is score >= t unless a prediction column is given."""
    pred = F.col(prediction) if prediction else (F.col(score) >= F.lit(t))
    pred = pred.cast("boolean")
    pos = F.col(label) == 1
    return df.groupBy(*by).agg(
        F.count_if(~pred & ~pos).alias("tn"), F.count_if(pred & ~pos).alias("fp"),
        F.count_if(~pred & pos).alias("fn"), F.count_if(pred & pos).alias("tp"))


def rates(counts: DataFrame, by) -> DataFrame:
    """recall, precision, f1 (0 when undefined) and fpr = fp / (fp + tn + 1e-9)."""
    recall = safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    precision = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    out = counts.withColumn("recall", recall).withColumn("precision", precision)
    out = out.withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"),
                                        F.col("precision") + F.col("recall")))
    return out.withColumn("fpr", F.col("fp") / (F.col("fp") + F.col("tn") + F.lit(1e-9)))


def detection_metrics(df: DataFrame, by, t=0.5, score="score", label="label", prediction=None) -> DataFrame:
    """Confusion counts and rates per group."""
    return rates(confusion_counts(df, by, t, score, label, prediction), by)


def _score_counts(df: DataFrame, by, score, label) -> DataFrame:
    agg = df.groupBy(*by, score).agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
                                     F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).cast("bigint").alias("neg"))
    cum = with_prefix_sums(agg, score, ["pos", "neg"], by, descending=True)
    totals = agg.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return cum.join(totals, list(by))


def pr_curve(df: DataFrame, by, score="score", label="label") -> DataFrame:
    """Precision and recall at each distinct score s (tp, fp count scores >= s), plus the
    starting point (threshold null, recall 0, precision 1)."""
    c = _score_counts(df, by, score, label)
    pts = c.select(*by, F.col(score).cast("double").alias("threshold"),
                   safe_div(F.col("cum_pos"), F.col("P")).alias("recall"),
                   (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"))
    start = (df.select(*by).distinct()
             .select(*by, F.lit(None).cast("double").alias("threshold"),
                     F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision")))
    return pts.unionByName(start)


def pr_auc(df: DataFrame, by, score="score", label="label") -> DataFrame:
    """Trapezoid area under the PR curve from (0, 1); 0 for a group with a single label.

    Each distinct score contributes (r - r_prev)(p + p_prev)/2, where the previous point is the
    running count minus the score's own rows, so no lag window is needed."""
    c = _score_counts(df, by, score, label)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    r = safe_div(tp, F.col("P"))
    p = tp / (tp + fp)
    r0 = safe_div(tp0, F.col("P"))
    p0 = F.when(tp0 + fp0 == 0, F.lit(1.0)).otherwise(tp0 / (tp0 + fp0))
    area = (r - r0) * (p + p0) / 2
    out = c.groupBy(*by).agg(F.sum(area).alias("_a"), F.first("P").alias("positives"),
                             (F.first("P") + F.first("N")).alias("rows"))
    return out.select(*by, F.when((F.col("positives") == 0) | (F.col("positives") == F.col("rows")), F.lit(0.0))
                      .otherwise(F.col("_a")).alias("pr_auc"),
                      F.col("positives").cast("bigint"), F.col("rows").cast("bigint"))


def threshold_grid_f1(df: DataFrame, by, grid, score="score", label="label") -> DataFrame:
    """Confusion counts and F1 of score >= t for every t of a small sorted grid, per group.

    Each row falls in the grid bin that counts the grid points at or below its score; label
    counts per (group, bin) then give every threshold's counts by a suffix sum over at most
    len(grid) + 1 bins. The data is read once and never multiplied by the grid size."""
    grid = sorted(float(t) for t in grid)
    arr = F.array(*[F.lit(t) for t in grid])
    binned = df.withColumn("_bin", F.size(F.filter(arr, lambda t: t <= F.col(score))))
    agg = binned.groupBy(*by, "_bin").agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"),
                                          F.sum(F.when(F.col(label) == 1, 0).otherwise(1)).alias("neg"))
    # one row per (group, grid index j); score >= grid[j] exactly when bin > j
    pts = agg.withColumn("_j", F.explode(F.sequence(F.lit(0), F.lit(len(grid) - 1))))
    hit = F.col("_bin") > F.col("_j")
    counts = pts.groupBy(*by, "_j").agg(
        F.sum(F.when(hit, F.col("pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(hit, F.col("neg")).otherwise(0)).alias("fp"),
        F.sum(F.when(hit, 0).otherwise(F.col("pos"))).alias("fn"),
        F.sum(F.when(hit, 0).otherwise(F.col("neg"))).alias("tn"))
    counts = counts.withColumn("t", F.element_at(arr, F.col("_j") + 1)).drop("_j")
    return rates(counts, [*by, "t"])
