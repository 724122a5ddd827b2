"""What several text operators share: input tables, scratch tables and row selection."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.session import stage_path
from flowguard.sources.tables import load_table

#: The white space that separates words: blank and the control characters tab to carriage return.
#: ``bytes.split()`` without arguments splits at the same characters.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")


def write_scratch(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back: costly columns are computed
    once, and a lost executor rereads the files instead of recomputing them."""
    spark = df.sparkSession
    path = stage_path(spark, "text", name, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(doc_id, folds: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``. A null id has fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def keep_documents(docs: DataFrame, kept: DataFrame, mark: Column) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``mark`` are the two columns of ``kept``, one row for each
    pair; rows with a null id always stay. ``mark`` tells texts apart that share an id. The columns of
    ``docs`` stay as they are, whatever their names."""
    wanted = kept.toDF("_kept_id", "_kept_mark").distinct()
    known = docs.filter(docs["doc_id"].isNotNull()).withColumn("_mark", mark)
    known = known.join(wanted, (F.col("_kept_id") == known["doc_id"]) & (F.col("_kept_mark") == F.col("_mark")), "left_semi")
    return known.dropDuplicates(["doc_id", "_mark"]).drop("_mark").unionAll(docs.filter(docs["doc_id"].isNull()))


def whole_vectors(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """``vec_id`` and ``x``: entries of ``embedding`` times ``scale``, rounded down, plus ``offset``. Rows
    whose vector is null or has null or non-finite entries are left out; shorter vectors are filled up
    with zeros."""
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.coalesce(sound, F.lit(False)))
    width = rows.agg(F.max(F.size("embedding"))).first()[0] or 0
    filled = F.slice(F.concat("embedding", F.array_repeat(F.lit(0.0), width)), 1, max(width, 1))
    return rows.select("vec_id", F.transform(filled, lambda v: F.floor(v.cast("double") * scale) + offset).alias("x"))
