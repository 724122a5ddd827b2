"""Flow logs as the public datasets ship them: CSV files in a fixed column order.

All files are read with the declared columns of their family. Quoted values may hold commas, quotes
and line breaks, so a file can't be cut: each is read by one task, and large logs should come as
several files, whose names give their order."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.schema import KDD_FEATURES, KDD_STRING_FEATURES, TON_COLUMNS, UNSW_COLUMNS

_RATES = set(KDD_FEATURES[24:31] + KDD_FEATURES[33:])
_KDD = [(c, "string" if c in KDD_STRING_FEATURES else "double" if c in _RATES else "bigint") for c in KDD_FEATURES] + [("label", "string")]
_TON_TYPES = {"ts": "timestamp", "duration": "double", "label": "int"} | dict.fromkeys(
    ["src_port", "dst_port", "src_bytes", "dst_bytes", "missed_bytes", "src_pkts", "src_ip_bytes", "dst_pkts", "dst_ip_bytes",
     "dns_qclass", "dns_qtype", "dns_rcode", "http_status_code"], "bigint")

#: The column that holds a whole record whose number of fields is wrong.
MALFORMED = "malformed_record"


class Layout(NamedTuple):
    """Columns (name, type) in file order, and whether the first line of a file is a header. Names in
    a header are ignored; the position counts."""
    columns: list
    header: bool


LAYOUTS = {
    "unsw": Layout(UNSW_COLUMNS, False),
    "nsl": Layout(_KDD + [("difficulty", "bigint")], False),
    "kdd": Layout(_KDD, True),
    "ton": Layout([(c, _TON_TYPES.get(c, "string")) for c in TON_COLUMNS], True),
}


def read_lines(spark: SparkSession, family: str, files: dict, line_end: str = "\n") -> DataFrame:
    """The records of a family's ``files`` (source name to file or folder, in order) as text, with
    their place: ``_source`` and ``_file`` in order, and ``_line``, which rises within a file. The
    ``line_end`` is given, since a guess would take it from a line break inside the first value."""
    layout = LAYOUTS[family]
    schema = ", ".join(f"`{c}` string" for c in [*(c for c, _ in layout.columns), MALFORMED])
    reader = (spark.read.schema(schema).option("header", layout.header).option("multiLine", True).option("lineSep", line_end).option("escape", '"')
              .option("columnNameOfCorruptRecord", MALFORMED))
    return reduce(DataFrame.unionAll, [
        reader.csv(path).select("*", F.lit(k).alias("_source"), F.lit(name).alias("source_file"), F.col("_metadata.file_path").alias("_file"),
                                F.monotonically_increasing_id().alias("_line")) for k, (name, path) in enumerate(files.items())])


def number_records(family: str, lines: DataFrame) -> DataFrame:
    """Typed records with ``flow_id``, their number from 0 through all files and lines. ``lines`` are
    those of :func:`read_lines`, written and read back. Empty fields become null."""
    files = lines.groupBy("_source", "_file").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_source", "_file")  # one row per file
    files = files.withColumn("_before", F.sum("_n").over(before) - F.col("_n")).drop("_n")
    typed = [F.nullif(F.col(c), F.lit("")).try_cast(t).alias(c) for c, t in LAYOUTS[family].columns]
    return lines.join(files, ["_source", "_file"]).select((F.col("_before") + F.col("_line") - F.col("_first")).alias("flow_id"), "source_file", *typed, MALFORMED)
