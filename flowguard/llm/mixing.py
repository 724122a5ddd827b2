"""Mixing sources to target weights along a training run.

Each source has a weight that changes over the run. Its integral up to a time is the share of the
source's words used by then; inverting it gives the time at which a running total of words is due,
and documents sorted by that time follow every source's schedule at once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.common import WORD, documents, write_scratch

#: Weights of the sources in order of their names, repeating, and for each the weight at the start
#: of the run as a multiple of its mean: large sources fade out while small ones grow.
WEIGHTS = (5.0, 2.0, 1.0)
START = (1.5, 1.0, 0.5)
#: A source's documents lie in this many buckets in random order, so that its running total is
#: the sum of many short ones.
BUCKETS = 4096


def source_targets(sizes: DataFrame, share: float, most: float, weights=WEIGHTS, start=START) -> DataFrame:
    """Words to take from each source: one row per ``source``, the null source included.

    All sources together give ``share`` times their words, split by weight. No source gives more
    than ``most`` times its own; what it would give beyond that goes to the others by weight. In
    order of (words / weight) the sources reach their limit one after the other, so running sums
    find the level at which the rest share."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights))) + 1
    sources = sources.withColumn("_place", place).select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), F.col("_place")).alias("weight"),
        F.element_at(F.array(*map(F.lit, start)), F.col("_place")).alias("start"))
    limit = most * F.col("source_size")
    full_at = limit / F.col("weight")
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    level = ((share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = sources.withColumn("full_at", full_at).withColumn("level", level)
    # The level rises as long as sources reach their limit; its highest value is the common one.
    common = F.max("level").over(everything)
    return ranked.withColumn("common", common).select("source", "source_size", "start", F.least(limit, F.col("common") * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0, weights=WEIGHTS, start=START, mark: Column | None = None) -> DataFrame:
    """How often and when the run reads each document: one row per row of ``docs``.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words to take from its
    source), ``taken`` (words taken from this document, repeats counted) and ``positions`` (times in
    [0, 1], one for each reading). A source is read in a random order that depends on ``seed`` and
    the ids alone, from the start again when its target exceeds its size. Documents without words
    are never read. Null sources form one source, null texts have no words. With ``mark``, a column of
    that name tells rows apart that share an id."""
    marks = [] if mark is None else ["mark"]
    sizes = write_scratch(docs.select("doc_id", "source", *[mark.alias(m) for m in marks], F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    draw = F.xxhash64(F.lit(seed), "doc_id")
    rows = sizes.withColumn("draw", draw).withColumn("bucket", F.shiftright("draw", 52))
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0))).drop("words")
    targets = source_targets(sizes, share, most, weights, start)
    offsets = buckets.alias("b").join(targets.alias("t"), F.col("b.source").eqNullSafe(F.col("t.source"))).select(
        F.col("b.source").alias("_source"), F.col("bucket").alias("_bucket"), "before", "source_size", "start", "target")
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size", *marks).rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("running", F.sum("size").over(inside) - F.col("size")).join(
        offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    # Reading k covers the words from k * source_size on. It takes place if its middle lies within the target.
    middle = F.col("before") + F.col("running") + F.col("size") / 2
    used = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: (k * F.col("source_size") + middle) / F.col("target"))
    used = F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter(used, lambda u: u <= 1)).otherwise(F.array().cast("array<double>"))

    def due(u):  # the time t at which start * t + (1 - start) * t**2 = u
        s = F.col("start")
        return 2 * u / (s + F.sqrt(s * s + 4 * (1 - s) * u))

    return placed.withColumn("positions", F.transform(used, due)).select(
        "doc_id", "size", "source_size", "target", (F.size("positions") * F.col("size")).alias("taken"), "positions", *marks)


def mix_documents(docs: DataFrame, share: float = 1.5, most: int = 2, seed: int = 0, position: str | None = None) -> DataFrame:
    """``docs`` in training order: each document once for every time that the run reads it, sorted
    by position over all partitions. The columns of ``docs`` stay as they are; ``position`` names one
    to add, with the time of the reading. Rows that share an id, or have none, are told apart by their
    text and source; rows that agree in all three are all read at the positions of one of them."""
    own = F.xxhash64(docs["text"], docs["source"])
    # For rows with an id the second part is null and doesn't change the hash that orders them.
    named = docs.select(F.struct(docs["doc_id"].alias("id"), F.when(docs["doc_id"].isNull(), own).alias("text")).alias("doc_id"), "source", "text", own.alias("own"))
    plan = plan_mix(named, share, most, seed, mark=F.col("own")).groupBy(F.col("doc_id.id").alias("_mix_doc_id"), F.col("mark").alias("_mix_text"))
    plan = plan.agg(F.max("positions").alias("positions")).select("_mix_doc_id", "_mix_text", F.explode("positions").alias("_mix_position"))
    mixed = docs.join(plan, docs["doc_id"].eqNullSafe(F.col("_mix_doc_id")) & (own == F.col("_mix_text")))
    order = ["_mix_position", "_mix_doc_id", "_mix_text"]
    mixed = mixed.repartitionByRange(*order).sortWithinPartitions(*order).drop("_mix_doc_id", "_mix_text")
    return mixed.withColumnRenamed("_mix_position", position) if position else mixed.drop("_mix_position")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: 150% of their words, at most two readings each, by first position."""
    plan = write_scratch(plan_mix(documents(spark, data_dir)), "mix")
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    return plan.withColumn("position", first).repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id")
