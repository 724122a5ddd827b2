"""Host-behaviour features: per-source inter-arrival variance, burstiness, service sparsity and
fan-out, and per-destination fan-in. Each is one grouped aggregate (partial then final), joined
back to flows by host key; the join relies on adaptive execution to broadcast small host tables
and to split a hot host's partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stands for a missing service, which counts as one distinct value.
MISSING_SERVICE = "\u0000missing"


def source_features(df: DataFrame, src: str, iat: str, pkts: str, service: str, dst: str,
                    group_cols=(), prefix="") -> DataFrame:
    """One row per (group, source host); null hosts are skipped.

    iat_variance: sample variance of the non-null inter-arrival times (0 with fewer than two);
    burstiness: max over mean packets (0 when the mean is 0 or null);
    service_sparsity: distinct services, a missing one counting once; fan_out: distinct
    non-null destinations."""
    g = list(group_cols)
    return (df.where(F.col(src).isNotNull())
            .groupBy(*g, src)
            .agg(F.coalesce(F.var_samp(iat), F.lit(0.0)).alias(f"{prefix}iat_variance"),
                 F.coalesce(F.try_divide(F.max(pkts).cast("double"), F.avg(pkts)), F.lit(0.0))
                 .alias(f"{prefix}burstiness"),
                 F.count_distinct(F.coalesce(F.col(service).cast("string"), F.lit(MISSING_SERVICE)))
                 .alias(f"{prefix}service_sparsity"),
                 F.count_distinct(dst).alias(f"{prefix}fan_out")))


def destination_fan_in(df: DataFrame, src: str, dst: str, group_cols=(), name="fan_in") -> DataFrame:
    """One row per (group, destination host): distinct non-null source hosts."""
    g = list(group_cols)
    return df.where(F.col(dst).isNotNull()).groupBy(*g, dst).agg(F.count_distinct(src).alias(name))


def attach_host_features(df: DataFrame, src: str, dst: str, iat: str, pkts: str, service: str,
                         group_cols=()) -> DataFrame:
    """Add the five raw host features (``iot_*``) to every flow; a host without stats gives 0."""
    g = list(group_cols)
    s = source_features(df, src, iat, pkts, service, dst, g, prefix="iot_")
    f = destination_fan_in(df, src, dst, g, name="iot_fan_in")
    s = s.select(*[F.col(c).alias(f"_g_{c}") for c in g], F.col(src).alias("_h_src"),
                 *[c for c in s.columns if c.startswith("iot_")])
    f = f.select(*[F.col(c).alias(f"_g_{c}") for c in g], F.col(dst).alias("_h_dst"), "iot_fan_in")
    out = df.join(s, [*[F.col(c) == F.col(f"_g_{c}") for c in g], F.col(src) == F.col("_h_src")], "left")
    out = out.drop(*[f"_g_{c}" for c in g], "_h_src")
    out = out.join(f, [*[F.col(c) == F.col(f"_g_{c}") for c in g], F.col(dst) == F.col("_h_dst")], "left")
    out = out.drop(*[f"_g_{c}" for c in g], "_h_dst")
    for c in ["iot_iat_variance", "iot_burstiness", "iot_service_sparsity", "iot_fan_out", "iot_fan_in"]:
        out = out.withColumn(c, F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    return out


def approx_fan_out(df: DataFrame, src: str, dst: str, lg_config_k: int = 14) -> DataFrame:
    """Per source host: exact row count and a sketch estimate of distinct destinations.

    A DataSketches HLL per host has bounded memory (2^k registers) and merges across tasks; it
    counts exactly while a host has few destinations and has about 0.8% relative error at k=14."""
    return (df.where(F.col(src).isNotNull()).groupBy(src)
            .agg(F.count(F.lit(1)).alias("exact_rows"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col(dst), lg_config_k)), F.lit(0))
                 .cast("double").alias("fan_out")))
