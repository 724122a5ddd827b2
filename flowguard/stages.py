"""Materialized stages: a stage is written once per stage folder and reread by later jobs, which
cuts lineage (a lost executor recomputes from the stage, not from the raw log)."""

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from flowguard.session import stage_path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def list_children(spark: SparkSession, path: str):
    """Names of the entries directly below ``path`` (empty when it does not exist)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def data_version(spark: SparkSession, data_dir: str) -> str:
    """A key of a data folder and what lies in it: names, sizes and times of all its files. Stages
    and models are stored under it, so they follow their input when a table is replaced."""
    root, fs = _fs(spark, data_dir.rstrip("/"))
    found, files = [str(root)], fs.listFiles(root, True)
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.md5("\n".join(sorted(found)).encode()).hexdigest()[:16]


_LOCKS: dict[str, threading.Lock] = {}


def build_lock(path: str) -> threading.Lock:
    """Held by the thread that writes ``path``, so that others wait for it and then read what it wrote."""
    return _LOCKS.setdefault(path, threading.Lock())


def cached_stage(spark: SparkSession, name: str, data_dir: str, build, partition_by=()) -> DataFrame:
    """Read stage ``name`` of ``data_dir`` if a complete copy for its present files exists, else
    build and write it."""
    key = data_version(spark, data_dir)
    path = stage_path(spark, "cache", name, key)
    with build_lock(path):
        if not path_exists(spark, f"{path}/_SUCCESS"):
            df = build()
            w = df.write.mode("overwrite")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.parquet(path)
    return spark.read.parquet(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the calling job wrote itself, under a name of its own."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
