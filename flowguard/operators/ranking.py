"""Distributed order statistics: positions, prefix sums and exact quantiles.

A window with no partition key (or keyed only by a label or detector) runs in one task. These
helpers avoid that: the leading sort key is cut into buckets at approximate quantiles, each
bucket's size or total is aggregated (one small row per bucket), the bucket offsets are summed
over that small table, and the exact work is a window partitioned by (group, bucket). Results
are exact and do not depend on partitioning; only the bucket boundaries are approximate."""

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that a bucket should hold, and the bounds of the number of buckets: more than MOST would be
#: finer than the approximate quantiles that cut them.
BUCKET_ROWS, FEWEST, MOST = 250_000, 64, 4096


def bucket_count(rows: int) -> int:
    """Buckets for a table: they double with the rows, so that a task's share stays the same."""
    n = FEWEST
    while n < MOST and n * BUCKET_ROWS < rows:
        n *= 2
    return n


def _bucketize(df: DataFrame, key: str, n_buckets: int | None, out: str, nulls_last: bool = False) -> DataFrame:
    """Add ``out``: the index of ``key``'s quantile bucket (non-decreasing in key; nulls in the
    first bucket, or in the last with ``nulls_last``). Without ``n_buckets`` their number follows
    the rows."""
    keyed = df.withColumn("_bkey", F.coalesce(F.col(key).cast("double"),
                                              F.lit(float("inf") if nulls_last else float("-inf"))))

    def bounds_of(n):
        probs = [i / n for i in range(1, n)]
        return keyed.agg(F.percentile_approx("_bkey", probs, 5 * n).alias("b"), F.count(F.lit(1)).alias("n")).first()

    found = bounds_of(n_buckets or FEWEST)
    wanted = n_buckets or bucket_count(found["n"])
    if wanted > (n_buckets or FEWEST):  # a large table: cut it again, finer
        found = bounds_of(wanted)
    bounds = found["b"] or []
    finite = sorted({b for b in bounds if b is not None and abs(b) != float("inf") and b == b})
    splits = [float("-inf")] + finite + [float("inf")]
    if len(splits) < 3:
        return keyed.withColumn(out, F.lit(0.0)).drop("_bkey")
    buck = Bucketizer(splits=splits, inputCol="_bkey", outputCol=out, handleInvalid="keep")
    return buck.transform(keyed).drop("_bkey")


def _join_groups(left: DataFrame, right: DataFrame, cols) -> DataFrame:
    """Equi-join on ``cols`` where null matches null, so rows with a null group are kept."""
    cols = list(cols)
    r = right.select(*[F.col(c).alias(f"_j_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = [F.col(c).eqNullSafe(F.col(f"_j_{c}")) for c in cols]
    return left.join(r, cond).drop(*[f"_j_{c}" for c in cols])


def with_positions(df: DataFrame, order_cols, group_cols=(), name="position",
                   total_name=None, n_buckets=None) -> DataFrame:
    """Add the zero-based position of each row within ``group_cols`` ordered by ``order_cols``.

    ``order_cols`` must break all ties; nulls sort last. ``total_name`` optionally adds the group's
    row count."""
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    b = _bucketize(df, order_cols[0], n_buckets, "_bucket", nulls_last=True)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.partitionBy(*group_cols).orderBy("_bucket") if group_cols else Window.orderBy("_bucket")
    offsets = counts.withColumn("_offset", F.sum("_cnt").over(w) - F.col("_cnt"))
    if total_name:
        wt = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
        offsets = offsets.withColumn(total_name, F.sum("_cnt").over(wt))
    offsets = offsets.drop("_cnt")
    joined = _join_groups(b, offsets, [*group_cols, "_bucket"])
    wr = Window.partitionBy(*group_cols, "_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in order_cols])
    return (joined.withColumn(name, F.col("_offset") + F.row_number().over(wr) - 1)
            .drop("_offset", "_bucket"))


def with_prefix_sums(df: DataFrame, order_col: str, value_cols, group_cols=(), descending=False,
                     prefix="cum_", n_buckets=None) -> DataFrame:
    """Add inclusive running sums of ``value_cols`` within groups along ``order_col``.

    ``order_col`` must be unique within a group (aggregate ties first), so the running sum at a
    row covers exactly the rows ordered at or before it."""
    group_cols = list(group_cols)
    value_cols = list(value_cols)
    src = df.withColumn("_okey", -F.col(order_col) if descending else F.col(order_col))
    b = _bucketize(src, "_okey", n_buckets, "_bucket")
    totals = b.groupBy(*group_cols, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    w = Window.partitionBy(*group_cols).orderBy("_bucket") if group_cols else Window.orderBy("_bucket")
    for v in value_cols:
        totals = totals.withColumn(f"_o_{v}", F.sum(f"_t_{v}").over(w) - F.col(f"_t_{v}")).drop(f"_t_{v}")
    joined = _join_groups(b, totals, [*group_cols, "_bucket"])
    wr = (Window.partitionBy(*group_cols, "_bucket").orderBy(F.col("_okey").asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for v in value_cols:
        joined = joined.withColumn(f"{prefix}{v}", F.col(f"_o_{v}") + F.sum(v).over(wr)).drop(f"_o_{v}")
    return joined.drop("_okey", "_bucket")


def exact_quantiles(df: DataFrame, value_col: str, probs, group_cols=(), name="quantile",
                    n_buckets=None) -> DataFrame:
    """Linearly interpolated quantiles at positions q*(n-1) of the sorted non-null values.

    Returns one row per (group, q) with columns ``q`` and ``name``. Values are first counted per
    distinct value, so repeated values cost one row; the exact ranks come from prefix sums."""
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    counts = vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    cum = with_prefix_sums(counts, "_v", ["_c"], group_cols, n_buckets=n_buckets)
    # rows at ranks [cum_c - c, cum_c - 1] hold value _v
    n = counts.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    targets = (n.withColumn("q", F.explode(F.array(*[F.lit(float(q)) for q in probs])))
               .withColumn("_h", F.col("q") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_h")).withColumn("_hi", F.ceil("_h")))
    ranked = (cum.withColumn("_first", F.col("cum__c") - F.col("_c"))
              .withColumn("_last", F.col("cum__c") - 1).select(*group_cols, "_v", "_first", "_last"))

    def value_at(rank_col, alias):
        r = ranked.select(*[F.col(g).alias(f"_r_{g}") for g in group_cols], "_v", "_first", "_last")
        t = targets.select(*group_cols, "q", F.col(rank_col).alias("_rank"))
        cond = [F.col(g).eqNullSafe(F.col(f"_r_{g}")) for g in group_cols] + [
            F.col("_first") <= F.col("_rank"), F.col("_last") >= F.col("_rank")]
        return t.join(r, on=cond).select(*group_cols, "q", F.col("_v").alias(alias))

    lo = value_at("_lo", "_vlo")
    hi = value_at("_hi", "_vhi")
    t = _join_groups(_join_groups(targets, lo, [*group_cols, "q"]), hi, [*group_cols, "q"])
    return t.select(*group_cols, "q",
                    (F.col("_vlo") + (F.col("_h") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias(name))


def with_prefix_max(df: DataFrame, order_col: str, value_col: str, name: str, group_cols=(),
                    n_buckets=None) -> DataFrame:
    """Add the maximum of ``value_col`` over the rows strictly before each row in ``order_col``
    order (null for the first row); ``order_col`` must be unique within a group."""
    group_cols = list(group_cols)
    b = _bucketize(df, order_col, n_buckets, "_bucket")
    tops = b.groupBy(*group_cols, "_bucket").agg(F.max(value_col).alias("_bmax"))
    w = (Window.partitionBy(*group_cols).orderBy("_bucket") if group_cols else Window.orderBy("_bucket")) \
        .rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.withColumn("_pm_before", F.max("_bmax").over(w)).drop("_bmax")
    joined = _join_groups(b, tops, [*group_cols, "_bucket"])
    wr = (Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(order_col).asc_nulls_first())
          .rowsBetween(Window.unboundedPreceding, -1))
    return (joined.withColumn(name, F.greatest(F.col("_pm_before"), F.max(value_col).over(wr)))
            .drop("_pm_before", "_bucket"))
