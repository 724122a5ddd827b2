"""Exact search for the largest inner products, column by column.

Candidates lie in groups, each in vertical layout: one array per block of dimensions. A query adds
up its products block by block. The mass of what is still missing, on both sides, bounds the final
score (Cauchy-Schwarz), so candidates that can't reach the best scores known drop out early, and only
the survivors are carried into the next block."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowguard.llm.common import whole_vectors, write_scratch
from flowguard.session import ship_package
from flowguard.sources.tables import load_table

#: Dimensions that are added up between two prunings.
BLOCK = 8
#: Candidates of one group at most, and the fewest that are worth a task of their own.
GROUP, SMALL_GROUP, SMALL_TABLE_TASKS = 131_072, 2_048, 16


class VerticalGroup:
    """Candidates by columns: strongest dimensions first, in blocks, with the mass behind each block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        largest = float(np.abs(vectors).max(initial=0)) ** 2 * vectors.shape[1]
        self.number = np.float64 if largest < 2**52 else np.int64  # floats add such whole numbers exactly, and faster
        self.ids, self.order = ids, np.argsort(-np.square(vectors.astype(float)).sum(axis=0), kind="stable")
        self.rows = np.ascontiguousarray(vectors[:, self.order].astype(self.number))
        cuts = range(0, len(self.order), BLOCK)
        self.blocks = [np.ascontiguousarray(self.rows[:, a:a + BLOCK].T) for a in cuts]
        self.mass = [self._mass(self.rows[:, a + BLOCK:]) for a in cuts]

    @staticmethod
    def _mass(rest: np.ndarray) -> np.ndarray:
        """Length of each row, a little more than rounding could take away."""
        return np.sqrt(np.square(rest.astype(float)).sum(axis=-1)) * (1 + 1e-9)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates, ties to the smaller id; none has the query's id."""
        query = query[self.order].astype(self.number)
        alive = np.flatnonzero(self.ids != query_id)
        sums, least = np.zeros(len(alive), self.number), -np.inf
        for i, block in enumerate(self.blocks):
            at = i * BLOCK
            sums = sums + query[at:at + BLOCK] @ (block if len(alive) == len(self.ids) else block[:, alive])
            if len(alive) <= k:
                continue
            leaders = alive[np.argpartition(sums, -k)[-k:]]  # k candidates whose final scores nothing outside the best may miss
            least = max(least, float((self.rows[leaders] @ query).min()))
            keep = sums + self.mass[i][alive] * self._mass(query[at + BLOCK:]) >= least
            alive, sums = alive[keep], sums[keep]
        order = np.lexsort((self.ids[alive], -sums))[:k]
        return self.ids[alive[order]], sums[order].astype(np.int64)


def _search(k: int):
    """Reads rows sorted by group, candidates before queries, and answers the queries as they come."""

    def run(batches):
        group, ids, vectors, index = None, [], [], None
        for batch in batches:
            if not len(batch):
                continue
            groups, query, vec_ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("group", "is_query", "vec_id"))
            values = batch["x"].flatten().to_numpy().reshape(len(batch), -1)
            found = {"query_id": [], "query_print": [], "vec_id": [], "score": []}
            starts = np.flatnonzero(np.concatenate([[True], (groups[1:] != groups[:-1]) | (query[1:] != query[:-1])]))
            for a, b in zip(starts, [*starts[1:], len(batch)]):
                if groups[a] != group:
                    group, ids, vectors, index = groups[a], [], [], None
                if not query[a]:
                    ids.append(vec_ids[a:b].copy())
                    vectors.append(values[a:b].copy())
                    continue
                if ids and index is None:
                    index, ids, vectors = VerticalGroup(np.concatenate(ids), np.concatenate(vectors)), [], []
                for i in range(a, b) if index else ():
                    near, scores = index.best(vec_ids[i], values[i], k)
                    for name, value in (("query_id", np.full(len(near), vec_ids[i])), ("query_print", np.full(len(near), batch["query_print"][i].as_py())),
                                        ("vec_id", near), ("score", scores)):
                        found[name].append(value)
            yield pa.RecordBatch.from_pydict({name: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64) for name, parts in found.items()})

    return run


def largest_products(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``x``, an array of whole numbers without nulls; shorter arrays
    count as filled up with zeros. Candidates with the query's own id don't count, and ties go to the
    smaller id. Repeated candidates count each; a repeated query is answered once. Without other
    candidates a query has no rows.

    Each query visits every group of candidates once. A group is read into one task, the queries
    stream past it."""
    ship_package(candidates.sparkSession)
    size = candidates.agg(F.count("*").alias("rows"), F.max(F.size("x")).alias("width")).first()
    width = max(size["width"] or 0, 1)
    groups = max(-(-size["rows"] // GROUP), min(SMALL_TABLE_TASKS, -(-size["rows"] // SMALL_GROUP)), 1)
    filled = F.slice(F.concat("x", F.array_repeat(F.lit(0).cast("long"), width)), 1, width).alias("x")
    held = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), F.lit(False).alias("is_query"),
                             F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("query_print"), filled)
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id"), filled).distinct().select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True), "vec_id", F.xxhash64("x"), "x")
    found = (held.unionAll(asked).repartition(groups, "group").sortWithinPartitions("group", "is_query")
             .mapInArrow(_search(k), "query_id long, query_print long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id", "query_print").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every one whose id is divisible by 50, on
    components rounded down to 1/256."""
    rows = whole_vectors(load_table(spark, data_dir, "embeddings"), 256).filter("vec_id is not null")
    rows = write_scratch(rows, "whole-vectors")
    return largest_products(rows.filter("vec_id % 50 = 0"), rows)
