"""Small dense networks trained by parameter averaging (Zinkevich et al. 2010).

Each epoch broadcasts the weights; every partition runs mini-batch Adam over its rows in
``mapInPandas`` and returns its weights and row count. Executors average them by row count, a few
partitions at a time, so the driver gets one set of weights per epoch. Three one-class detectors are
built on it: an autoencoder, a variational autoencoder (reconstruction score only) and Deep SVDD; and
two classifiers, a perceptron and a convolutional network over windows of flows."""

import pickle

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowguard.session import ship_package


def _init(sizes, rng, bias=True):
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        params.append(rng.normal(0, np.sqrt(2.0 / a), (a, b)))
        params.append(np.zeros(b) if bias else None)
    return params


def _mlp_forward(params, x, acts):
    hs = [x]
    h = x
    for i, act in enumerate(acts):
        w, b = params[2 * i], params[2 * i + 1]
        z = h @ w + (b if b is not None else 0.0)
        h = np.maximum(z, 0) if act == "relu" else z
        hs.append(h)
    return hs


def _mlp_backward(params, hs, acts, grad_out):
    grads = [None] * len(params)
    g = grad_out
    for i in range(len(acts) - 1, -1, -1):
        if acts[i] == "relu":
            g = g * (hs[i + 1] > 0)
        grads[2 * i] = hs[i].T @ g
        if params[2 * i + 1] is not None:
            grads[2 * i + 1] = g.sum(axis=0)
        g = g @ params[2 * i].T
    return grads, g


class AutoEncoder:
    """F-32-16-8-16-32-F, ReLU except the bottleneck and output; MSE loss and score."""

    def __init__(self, n_features, seed=42, sizes=(32, 16, 8, 16, 32)):
        rng = np.random.default_rng(seed)
        dims = [n_features, *sizes, n_features]
        self.acts = ["relu", "relu", "linear", "relu", "relu", "linear"][:len(dims) - 1]
        self.params = _init(dims, rng)

    def loss_grad(self, x, rng):
        hs = _mlp_forward(self.params, x, self.acts)
        diff = hs[-1] - x
        grads, _ = _mlp_backward(self.params, hs, self.acts, 2 * diff / diff.size)
        return float((diff ** 2).mean()), grads

    def score(self, x, keys=None):
        return ((_mlp_forward(self.params, x, self.acts)[-1] - x) ** 2).mean(axis=1)


def row_noise(keys, seed: int, size: int) -> np.ndarray:
    """``size`` standard normal draws for each row, which depend on its key and the seed alone."""
    state = np.asarray(keys).astype(np.int64).view(np.uint64)[:, None] * np.uint64(2 * size) + np.arange(2 * size, dtype=np.uint64)
    state = (state ^ np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
    for shift in (30, 27, 31):
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
    u = ((state >> np.uint64(11)) + np.uint64(1)) / 2.0**53
    return np.sqrt(-2 * np.log(u[:, :size])) * np.cos(2 * np.pi * u[:, size:])


class VariationalAutoEncoder:
    """F-32-(mean, log variance of ``latent``)-32-F; loss is summed squared error plus KL;
    the score is the reconstruction MSE of the mean code (no KL term)."""

    def __init__(self, n_features, seed=42, hidden=32, latent=8):
        rng = np.random.default_rng(seed)
        self.noise_size = latent
        self.enc = _init([n_features, hidden], rng)
        self.mu = _init([hidden, latent], rng)
        self.lv = _init([hidden, latent], rng)
        self.dec = _init([latent, hidden, n_features], rng)
        self.params = self.enc + self.mu + self.lv + self.dec

    def _split(self):
        p = self.params
        return p[0:2], p[2:4], p[4:6], p[6:10]

    def loss_grad(self, x, rng, eps):
        enc, mu_p, lv_p, dec = self._split()
        he = _mlp_forward(enc, x, ["relu"])
        h = he[-1]
        mu = h @ mu_p[0] + mu_p[1]
        lv = h @ lv_p[0] + lv_p[1]
        z = mu + np.exp(0.5 * lv) * eps
        hd = _mlp_forward(dec, z, ["relu", "linear"])
        diff = hd[-1] - x
        n = len(x)
        loss = ((diff ** 2).sum() - 0.5 * (1 + lv - mu ** 2 - np.exp(lv)).sum()) / n
        g_dec, g_z = _mlp_backward(dec, hd, ["relu", "linear"], 2 * diff / n)
        g_mu = g_z + mu / n
        g_lv = g_z * 0.5 * np.exp(0.5 * lv) * eps + 0.5 * (np.exp(lv) - 1) / n
        g_h = g_mu @ mu_p[0].T + g_lv @ lv_p[0].T
        grads_mu = [h.T @ g_mu, g_mu.sum(axis=0)]
        grads_lv = [h.T @ g_lv, g_lv.sum(axis=0)]
        g_enc, _ = _mlp_backward(enc, he, ["relu"], g_h)
        return float(loss), g_enc + grads_mu + grads_lv + g_dec

    def score(self, x, keys=None):
        enc, mu_p, _, dec = self._split()
        h = _mlp_forward(enc, x, ["relu"])[-1]
        out = _mlp_forward(dec, h @ mu_p[0] + mu_p[1], ["relu", "linear"])[-1]
        return ((out - x) ** 2).mean(axis=1)


class DeepSVDD:
    """F-32-16 without biases; loss and score are squared distance to a fixed centre, the mean
    output of the untrained network over the training rows."""

    def __init__(self, n_features, seed=42, sizes=(32, 16)):
        rng = np.random.default_rng(seed)
        self.acts = ["relu", "linear"]
        self.params = _init([n_features, *sizes], rng, bias=False)
        self.center = None

    def embed(self, x):
        return _mlp_forward(self.params, x, self.acts)[-1]

    def loss_grad(self, x, rng):
        hs = _mlp_forward(self.params, x, self.acts)
        diff = hs[-1] - self.center
        grads, _ = _mlp_backward(self.params, hs, self.acts, 2 * diff / len(x))
        return float((diff ** 2).sum(axis=1).mean()), grads

    def score(self, x, keys=None):
        return ((self.embed(x) - self.center) ** 2).sum(axis=1)


class Perceptron:
    """Classifier with ReLU hidden layers and two softmax outputs, trained by cross-entropy. The score is
    the softmax probability of the attack class; missing features count as 0."""

    def __init__(self, features, hidden=(64, 32), seed=42):
        self.features = tuple(features)
        self.acts = ["relu"] * len(hidden) + ["linear"]
        self.params = _init([len(self.features), *hidden, 2], np.random.default_rng(seed))

    def _probabilities(self, x):
        hs = _mlp_forward(self.params, x, self.acts)
        e = np.exp(hs[-1] - hs[-1].max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True), hs

    def losses(self, x, y):
        """The cross-entropy of each row."""
        return -np.log(np.clip(self._probabilities(x)[0][np.arange(len(x)), y], 1e-12, None))

    def loss_grad(self, x, rng, y):
        p, hs = self._probabilities(x)
        g = p.copy()
        g[np.arange(len(x)), y] -= 1.0
        return float(-np.log(np.clip(p[np.arange(len(x)), y], 1e-12, None)).mean()), _mlp_backward(self.params, hs, self.acts, g / len(x))[0]

    def score(self, x, keys=None):
        return self._probabilities(x)[0][:, 1]

    def scores(self, x):
        """The scores of columns: ``x`` holds one row per feature."""
        return self.score(np.nan_to_num(x.T))


def _conv_cols(x, k):
    """(batch, time, channels) to (batch, time, k * channels): the zero-padded time neighbourhood
    of every step, so a same-length convolution is one matrix product."""
    pad = k // 2
    xp = np.pad(x, ((0, 0), (pad, pad), (0, 0)))
    t = x.shape[1]
    return np.concatenate([xp[:, j:j + t, :] for j in range(k)], axis=2)


def _conv_cols_back(g, k, channels):
    """Gradient of ``_conv_cols``: add each neighbourhood slice back onto its time step."""
    pad = k // 2
    b, t, _ = g.shape
    gp = np.zeros((b, t + 2 * pad, channels))
    for j in range(k):
        gp[:, j:j + t, :] += g[:, :, j * channels:(j + 1) * channels]
    return gp[:, pad:pad + t, :]


class SequenceCNN:
    """Classifier of flow windows (``steps`` flows of ``channels`` features, flattened oldest
    first): two same-length ReLU convolutions over time (32 and 64 filters, kernel 3), mean over
    time, a 64-32 ReLU layer with dropout, and two softmax outputs trained by cross-entropy. The
    score is the softmax probability of the attack class."""

    def __init__(self, steps, channels, seed=42, filters=(32, 64), kernel=3, hidden=32, dropout=0.3):
        rng = np.random.default_rng(seed)
        self.steps, self.channels, self.kernel, self.dropout = steps, channels, kernel, dropout
        c1, c2 = filters
        self.params = (_init([kernel * channels, c1], rng) + _init([kernel * c1, c2], rng)
                       + _init([c2, hidden, 2], rng))

    def _forward(self, x, rng=None):
        p, k = self.params, self.kernel
        x = x.reshape(len(x), self.steps, self.channels)
        cols1 = _conv_cols(x, k)
        h1 = np.maximum(cols1 @ p[0] + p[1], 0)
        cols2 = _conv_cols(h1, k)
        h2 = np.maximum(cols2 @ p[2] + p[3], 0)
        pooled = h2.mean(axis=1)
        h3 = np.maximum(pooled @ p[4] + p[5], 0)
        mask = None
        if rng is not None and self.dropout > 0:
            mask = (rng.random(h3.shape) >= self.dropout) / (1.0 - self.dropout)
            h3 = h3 * mask
        logits = h3 @ p[6] + p[7]
        z = logits - logits.max(axis=1, keepdims=True)
        prob = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        return prob, (cols1, h1, cols2, h2, pooled, h3, mask)

    def loss_grad(self, x, rng, y):
        p, k = self.params, self.kernel
        prob, (cols1, h1, cols2, h2, pooled, h3, mask) = self._forward(x, rng)
        n = len(x)
        y = y.astype(int)
        loss = -np.log(np.clip(prob[np.arange(n), y], 1e-12, None)).mean()
        g = prob.copy()
        g[np.arange(n), y] -= 1.0
        g /= n
        g6, g7 = h3.T @ g, g.sum(axis=0)
        g = g @ p[6].T
        if mask is not None:
            g = g * mask
        g = g * (h3 > 0)
        g4, g5 = pooled.T @ g, g.sum(axis=0)
        g = g @ p[4].T
        g = np.repeat(g[:, None, :] / self.steps, self.steps, axis=1) * (h2 > 0)
        g2, g3 = cols2.reshape(-1, cols2.shape[2]).T @ g.reshape(-1, g.shape[2]), g.sum(axis=(0, 1))
        g = _conv_cols_back(g @ p[2].T, k, h1.shape[2]) * (h1 > 0)
        g0, g1 = cols1.reshape(-1, cols1.shape[2]).T @ g.reshape(-1, g.shape[2]), g.sum(axis=(0, 1))
        return float(loss), [g0, g1, g2, g3, g4, g5, g6, g7]

    def score(self, x, keys=None):
        return self._forward(x)[0][:, 1]


def _adam_epoch(model, moments, x, rng, rate, batch, y=None):
    """One pass over ``x``; ``y`` is what else the loss takes for each row. ``moments`` (first and second moments, steps so far) carry over from the
    last epoch; returns them as they are after this one."""
    m, v, step = [list(k) for k in moments[:2]] + [moments[2]]
    order = rng.permutation(len(x))
    for s in range(0, len(x), batch):
        idx = order[s:s + batch]
        _, grads = model.loss_grad(x[idx], rng) if y is None else model.loss_grad(x[idx], rng, y[idx])
        step += 1
        for i, g in enumerate(grads):
            if g is None:
                continue
            m[i] = 0.9 * m[i] + 0.1 * g
            v[i] = 0.999 * v[i] + 0.001 * g * g
            mh = m[i] / (1 - 0.9 ** step)
            vh = v[i] / (1 - 0.999 ** step)
            model.params[i] = model.params[i] - rate * mh / (np.sqrt(vh) + 1e-8)
    return m, v, step


RESULT = "part bigint, n bigint, held bigint, loss double, weights binary"
#: Sets of weights that one task averages.
FAN_IN = 32


def _average(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row for several: means of weights and moments by row count, sums of counts and losses."""
    pdf = pdf.sort_values("part")
    counts, total = pdf["n"].to_numpy(), max(pdf["n"].sum(), 1)
    sets = [pickle.loads(w) for w in pdf["weights"]]
    means = [[None if k[0] is None else sum(n * w for n, w in zip(counts, k)) / total for k in zip(*[s[i] for s in sets])] for i in range(3)]
    return pd.DataFrame({"part": [pdf["part"].iloc[0]], "n": [pdf["n"].sum()], "held": [pdf["held"].sum()], "loss": [pdf["loss"].sum()],
                         "weights": [pickle.dumps((*means, max(s[3] for s in sets)))]})


def _collect_average(results: DataFrame, parts: int):
    """The average of all tasks' results, or None without any."""
    while parts > 1:
        parts = -(-parts // FAN_IN)
        results = results.withColumn("part", F.floor(F.col("part") / FAN_IN)).groupBy("part").applyInPandas(_average, RESULT)
    found = results.collect()  # one row; a limit would end the Python worker, and the next epoch would start a new one
    return found[0] if found else None


def train_averaged(model, df: DataFrame, features, epochs=30, rate=1e-3, batch=256, seed=42, key="flow_id",
                   part_rows=20_000, label=None, patience=None, held_out=0.1, least_gain=1e-4):
    """Parameter-averaged training; returns the model with averaged weights. Every ``part_rows`` rows
    are trained on by themselves in an epoch, whatever the cluster, so a seed gives the same model. With ``label`` the
    model is supervised and its loss also takes the batch's labels.

    With ``patience`` a share ``held_out`` of the rows (by a hash of ``key``) is not trained on. Training stops
    once their mean loss hasn't fallen by ``least_gain`` for ``patience`` epochs, and the model gets the weights
    of the lowest loss. Without held-out rows, as in tiny tables, all epochs run."""
    spark = df.sparkSession
    ship_package(spark)
    feats = list(features)
    extra = [F.col(label).cast("int").alias(label)] if label else []
    held = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1000)) < int(1000 * held_out) if patience else F.lit(False)
    data = df.select(key, *extra, *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in feats], held.alias("_held"))
    parts = max(1, round(data.count() / part_rows))

    def pack(batches):
        """The rows of a partition by key, as arrays, so that no epoch has to sort and convert them again."""
        rows = list(batches)
        if rows:
            pdf = pa.Table.from_batches(rows).to_pandas().sort_values(key, ignore_index=True)
            arrays = pdf[key].to_numpy(), pdf["_held"].to_numpy(dtype=bool), pdf[label].to_numpy() if label else None, pdf[feats].to_numpy(dtype=float)
            yield pa.RecordBatch.from_pydict({"rows": [pickle.dumps(arrays)]})

    data = data.repartition(parts, key).mapInArrow(pack, "rows binary").cache()
    if getattr(model, "center", "absent") is None:
        # the centre: mean output of the untrained network, one aggregate over the rows
        init = spark.sparkContext.broadcast(model)

        def centre(batches):
            m = init.value
            for pdf in batches:
                for packed in pdf["rows"]:
                    e = m.embed(pickle.loads(packed)[3])
                    yield pd.DataFrame({"n": [len(e)], "s": [pickle.dumps(e.sum(axis=0))]})

        sums = data.mapInPandas(centre, "n bigint, s binary").collect()
        total = sum(r["n"] for r in sums)
        model.center = sum(pickle.loads(r["s"]) for r in sums) / max(total, 1)

    zeros = [None if p is None else np.zeros_like(p) for p in model.params]
    moments = (zeros, zeros, 0)
    best, best_loss, waited = None, np.inf, 0
    for epoch in range(epochs + 1 if patience else epochs):  # a pass also measures the weights of the one before
        current = spark.sparkContext.broadcast((model, moments))

        def run(batches, epoch=epoch):
            m, before = pickle.loads(pickle.dumps(current.value))
            found = [packed for pdf in batches for packed in pdf["rows"]]
            if not found:
                return
            keys, kept, y, x = pickle.loads(found[0])
            loss = float(m.losses(x[kept], y[kept]).sum()) if kept.any() else 0.0
            n_kept = int(kept.sum())
            if n_kept:
                keys, x, y = keys[~kept], x[~kept], y[~kept]
            if hasattr(m, "noise_size"):
                y = row_noise(keys, seed * 100_003 + epoch, m.noise_size)
            first = int(keys[0]) if len(keys) else 0
            rng = np.random.default_rng([seed, epoch, first & 0x7FFFFFFF])
            after = _adam_epoch(m, before, x, rng, rate, batch, y)
            yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "n": [len(x)], "held": [n_kept], "loss": [loss],
                                "weights": [pickle.dumps((m.params, *after))]})

        result = _collect_average(data.mapInPandas(run, RESULT), parts)
        current.unpersist()
        if result is None or result["n"] == 0:
            break
        if result["held"]:
            loss = result["loss"] / result["held"]
            waited = 0 if loss < best_loss - least_gain else waited + 1
            if loss < best_loss:
                best, best_loss = model.params, loss
            if waited >= patience or epoch == epochs:
                break
        elif epoch == epochs:
            break
        params, first, second, steps = pickle.loads(result["weights"])
        model.params, moments = params, (first, second, steps)
    if best is not None:
        model.params = best
    data.unpersist()
    return model


def score_frame(model, df: DataFrame, features, name="score") -> DataFrame:
    """Add the model's anomaly score, in Arrow batches with a broadcast model."""
    ship_package(df.sparkSession)
    b = df.sparkSession.sparkContext.broadcast(model)
    feats = list(features)

    def run(batches):
        m = b.value
        for pdf in batches:
            x = pdf[feats].fillna(0.0).to_numpy(dtype=float)
            pdf[name] = m.score(x) if len(pdf) else np.zeros(0)
            yield pdf

    schema = T.StructType(list(df.schema.fields) + [T.StructField(name, T.DoubleType())])
    return df.mapInPandas(run, schema)
