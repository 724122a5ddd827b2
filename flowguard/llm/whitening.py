"""Whitening of vectors: components from a divide and conquer on the spectrum of their covariance.

The covariance is summed up in whole numbers, so nothing is lost however far the vectors lie from
zero. Its matrix is small (dimensions squared) and is split on the driver: the polar factor of the
shifted matrix has eigenvalues 1 above the shift and -1 below, which gives a projector on each side.
Both invariant subspaces are split again until single components are left. The polar factor comes
from the QDWH iteration (dynamically weighted Halley steps by QR)."""

from fractions import Fraction
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import whole_vectors, write_scratch
from flowguard.session import ship_package
from flowguard.sources.tables import load_table

EPS = np.finfo(float).eps
#: Rows whose products are added up in 64-bit numbers before they go into longer ones.
ROWS = 4096


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix."""
    n, eye = len(a), np.eye(len(a))
    x, low = a / np.linalg.norm(a), EPS  # singular values lie in [low, 1]; smaller ones count as low
    while True:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        parts, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, eye]))
        new = q / r * x + (p - q / r) / np.sqrt(r) * parts[:n] @ parts[n:].T
        new, low = (new + new.T) / 2, min(1.0, low * (p + q * square) / (1 + r * square))
        if np.linalg.norm(new - x) <= 1e-15 * n or (1 - low < 10 * EPS and np.linalg.norm(new - x) < np.cbrt(5 * EPS)):
            return new
        x = new


def spectral_split(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and unit eigenvectors (columns) of a symmetric matrix, largest first."""
    scale, values, bases = max(np.linalg.norm(a), np.finfo(float).tiny), [], []
    random = np.random.default_rng(0)
    open_ = [(a, np.eye(len(a)))]
    while open_:
        part, basis = open_.pop()
        n, shift = len(part), np.trace(part) / len(part)
        if n == 1 or np.linalg.norm(part - shift * np.eye(n)) <= 4 * EPS * scale:  # one component, or equal eigenvalues
            values += [shift] * n
            bases.append(basis)
            continue
        # the mean of the eigenvalues has some on either side; one that lies right on it asks for a nudge
        spread, step = np.linalg.norm(part - shift * np.eye(n)) / sqrt(n), 0.0
        while True:
            above = (polar_factor(part - (shift + step) * np.eye(n)) + np.eye(n)) / 2
            rank = round(np.trace(above))
            if 0 < rank < n and np.linalg.norm(above @ above - above) < 1e-10 * n:
                break
            step = random.uniform(-0.5, 0.5) * spread
        upper = above @ np.linalg.qr(above @ random.normal(size=(n, rank)))[0]
        turned, _ = np.linalg.qr(upper, mode="complete")
        for side in (turned[:, :rank], turned[:, rank:]):
            inner = side.T @ part @ side
            open_.append(((inner + inner.T) / 2, basis @ side))
    order = np.argsort(-np.array(values), kind="stable")
    return np.array(values)[order], np.hstack(bases)[:, order]


def _products(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact sums of the products of the centred vectors, as Python numbers."""
    found = np.zeros((len(centre),) * 2, object)
    for a in range(0, len(vectors), ROWS):
        y = vectors[a:a + ROWS] - centre
        largest = int(np.abs(y).max(initial=0))
        if largest**2 * ROWS < 2**53:  # floats add such whole numbers exactly, and faster
            found += (y.T.astype(float) @ y.astype(float)).astype(np.int64).astype(object)
        else:
            found += y.T.astype(object) @ y.astype(object)
    return found


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(len(batch), -1)


class Whitening:
    """Mean, components and eigenvalues of a list of whole-numbered vectors.

    ``count`` and ``sums`` are those of the list; ``centre`` is the mean, rounded down."""

    def __init__(self, count: int, sums: list[int], products: np.ndarray, centre: np.ndarray, most: int):
        self.count, self.sums, self.centre = count, sums, centre
        self.left = [s - count * int(c) for s, c in zip(sums, centre)]  # sums of the centred vectors
        n, exact = len(sums), np.zeros((len(sums),) * 2)
        for i in range(n):
            for j in range(i + 1):
                exact[i, j] = exact[j, i] = Fraction(count * int(products[i, j]) - self.left[i] * self.left[j], count * count)
        values, vectors = spectral_split(exact)
        kept = int((values[:most] > n * EPS * max(values[0], 0)).sum())
        self.rest = np.array([x / count for x in self.left])
        self.scaled = vectors[:, :kept] / np.sqrt(values[:kept])
        self.explained = values[:kept] / np.trace(exact)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates on the components, each with variance 1 over the list."""
        return ((vectors - self.centre) - self.rest) @ self.scaled

    def deviation(self, vectors: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (count * x - sum) squared, exact; None beyond 64 bits."""
        y, left = vectors - self.centre, np.array(self.left, object)
        largest = self.count * (int(np.abs(y).max(initial=0)) + 1)
        number = np.int64 if largest**2 * max(len(left), 1) < 2**63 else object
        found = np.square(y.astype(number) * self.count - left.astype(number)).sum(axis=1).tolist()
        return [x if x < 2**63 else None for x in found]


def fit_whitening(vectors: DataFrame, most: int = 16) -> Whitening | None:
    """Fit on each distinct vector of ``vectors`` (``x``, an array of whole numbers) once; None if
    there are none. Tasks add up their rows, and Spark adds up the tasks: the driver gets one matrix."""
    ship_package(vectors.sparkSession)
    total = vectors.agg(F.count("*").alias("rows"), F.max(F.size("x")).alias("width")).first()
    if not total["rows"] or not total["width"]:
        return None
    width = total["width"]
    means = vectors.agg(*[F.sum(F.col("x")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)]).first()
    sums = [int(s) for s in means]
    centre = np.array([s // total["rows"] for s in sums], np.int64)

    def run(batches):
        found = np.zeros((width, width), object)
        for batch in batches:
            found += _products(_matrix(batch), centre)
        cells = np.flatnonzero(np.tri(width, dtype=bool))
        yield pa.RecordBatch.from_pydict({"cell": pa.array(cells, pa.int32()), "value": [str(x) for x in found.ravel()[cells]]})

    cells = (vectors.select("x").mapInArrow(run, "cell int, value string").groupBy("cell")
             .agg(F.sum(F.col("value").cast("decimal(38,0)")).cast("string").alias("value")).collect())
    products = np.zeros(width * width, object)
    for row in cells:
        products[row["cell"]] = int(row["value"])
    return Whitening(total["rows"], sums, products.reshape(width, width), centre, most)


def identity_error(fit: Whitening, vectors: DataFrame) -> float:
    """Largest absolute entry of the covariance of the whitened ``vectors``, less the identity. The
    vectors are those of the fit, whose whitened mean is zero."""
    size = fit.scaled.shape[1]

    def run(batches):
        products, sums = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            white = fit.apply(_matrix(batch))
            products, sums = products + white.T @ white, sums + white.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(size * size + size), pa.int32()), "value": np.concatenate([products.ravel(), sums])})

    rows = vectors.select("x").mapInArrow(run, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    found = np.zeros(size * size + size)
    for row in rows:
        found[row["cell"]] = row["value"] / fit.count
    mean = found[size * size:]
    return float(np.abs(found[:size * size].reshape(size, size) - np.outer(mean, mean) - np.eye(size)).max(initial=0))


def whiten(rows: DataFrame, most: int = 16) -> DataFrame:
    """Every row of ``rows`` (``vec_id, x``) on the first ``most`` components, one row for each:
    ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Each distinct vector counts once in the fit, so repeated vectors don't weigh more. Directions
    without variance give no component; without any variance the result is empty."""
    distinct = write_scratch(rows.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, most)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None or not fit.scaled.shape[1]:
        return rows.sparkSession.createDataFrame([], schema)
    error, size = identity_error(fit, distinct), fit.scaled.shape[1]

    def run(batches):
        for batch in batches:
            x = _matrix(batch)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), size))), "component": pa.array(np.tile(np.arange(1, size + 1), len(x)), pa.int32()),
                "n": pa.array(np.full(len(x) * size, fit.count), pa.int64()),
                "deviation": pa.array(fit.deviation(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), size))),
                "whitened": fit.apply(x).ravel(), "explained": np.tile(fit.explained, len(x)), "identity_error": np.full(len(x) * size, error)})

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings, rounded down to 1/64, on their 16 strongest components."""
    return whiten(write_scratch(whole_vectors(load_table(spark, data_dir, "embeddings"), 64, 1_000_000), "whole-vectors"))
