"""Session-level helpers: where stage tables and checkpoints live."""

import tempfile

from pyspark.sql import SparkSession


def stage_root(spark: SparkSession) -> str:
    """The shared folder for stage tables, checkpoints and stream state.

    It is the checkpoint folder the cluster configures (``spark.checkpoint.dir``). Only a local
    session without one gets a fresh private folder, so tests and local runs work unchanged."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowguard-"))
        else:
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def stage_path(spark: SparkSession, *parts: str) -> str:
    """A path below the stage root, e.g. stage_path(spark, "harmonized", "unsw")."""
    return "/".join([stage_root(spark), "stages", *parts])


_SHIPPED = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (``addPyFile`` of a zip of it), once per
    Spark context; jobs that run Python on executors call it before planning."""
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="flowguard-pkg-"), "flowguard.zip")
    with zipfile.ZipFile(target, "w") as z:
        for base, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    sc.addPyFile(target)
    _SHIPPED.add(key)
