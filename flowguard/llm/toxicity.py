"""Toxicity by compression: is a passage shorter with a dictionary of toxic or of ordinary text?

Two zstandard dictionaries are trained. Each word is a window; repeated a dozen times, so that the
compressor works at all, it is compressed with both. A word that only the toxic dictionary knows
comes out several bytes shorter there. The largest differences in a text, calibrated on labelled
texts, give its score."""

from collections import defaultdict
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import documents, fold
from flowguard.llm.regression import fit_logistic, logistic
from flowguard.session import ship_package
from flowguard.sources.tables import load_table

#: Labelled texts of each class that the model is fitted on at most, chosen by a hash of their id.
TRAINING_TEXTS = 4000
#: Words of one sample for the dictionaries of ordinary text. Longer texts give several samples.
SAMPLE_WORDS = 400
REPEATS = 12
LEVEL = 7
#: Words whose difference a worker remembers.
REMEMBERED = 1_000_000


class ToxicityModel(NamedTuple):
    """Contents of both dictionaries and the coefficients of the calibration."""
    toxic: bytes
    ordinary: bytes
    beta: tuple


class _Differences(dict):
    """Bytes that each word saves with the toxic dictionary, compared with the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = map(self.compressor, (toxic, ordinary))

    @staticmethod
    def compressor(content: bytes):
        if len(content) < 8:  # nothing to learn from: plain compression
            return zstandard.ZstdCompressor(level=LEVEL)
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_dict_id=False)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        window = (b" " + word) * REPEATS + b" "
        self[word] = saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
        return saved


@cache
def _differences(toxic: bytes, ordinary: bytes) -> _Differences:
    return _Differences(toxic, ordinary)


def _words(text: str) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").lower().split()


def _starts(word: bytes) -> list[bytes]:
    """The beginnings of a word that are long enough to be told from others; the last has a blank."""
    word += b" "
    return [word[:k] for k in range(min(5, len(word)), min(len(word), 16) + 1)]


def _features(differences: _Differences, texts) -> np.ndarray:
    """The two largest savings among the distinct words of each text, and the logarithm of its length,
    which raises both by chance."""
    rows = []
    for text in texts:
        words = _words(text or "")
        first = second = 0
        for saved in map(differences.__getitem__, set(words)):
            if saved > second:
                first, second = max(first, saved), min(first, saved)
        rows.append((first, second, np.log1p(len(words))))
    return np.array(rows, float).reshape(-1, 3)


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """Content of a trained dictionary; too few samples to train on are the dictionary themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[:size]


def fit_toxicity(toxic: list[str], ordinary: list[str], toxic_share: float) -> ToxicityModel:
    """Fit on labelled texts. Two thirds train the dictionaries, the others calibrate the score.

    The toxic dictionary is trained on what ordinary texts lack: beginnings of words that follow
    several different words in toxic texts, so that passages which are merely copied don't count."""
    ordinary_words = [_words(t) for k, t in enumerate(ordinary) if k % 3]
    seen = {start for words in ordinary_words for word in set(words) for start in _starts(word)}
    before = defaultdict(set)
    for words in (_words(t) for k, t in enumerate(toxic) if k % 3):
        for last, word in zip([b"", *words], words):
            for start in _starts(word):
                if start not in seen:
                    before[start].add(last)
    least = max(4, len(toxic) // 300)
    telling = [b" " + w for w, last in sorted(before.items()) if len(last) >= least for _ in range(min(len(last), 50))]
    telling = b"".join(telling[i] for i in np.random.default_rng(0).permutation(len(telling)))
    joined = [b" ".join(w[i:i + SAMPLE_WORDS]) for w in ordinary_words for i in range(0, len(w), SAMPLE_WORDS)]
    common = _dictionary(joined[::2], 16384)
    content = (_dictionary([telling[i:i + 256] for i in range(0, len(telling), 256)], 4096) + common, _dictionary(joined[1::2], 4096) + common)
    check = toxic[::3], ordinary[::3]
    x = _features(_differences(*content), [*check[0], *check[1]])
    y = np.repeat([1.0, 0.0], [len(c) for c in check])
    weight = np.repeat([toxic_share / max(len(check[0]), 1), (1 - toxic_share) / max(len(check[1]), 1)], [len(c) for c in check]) * len(y)
    return ToxicityModel(*content, tuple(fit_logistic(x, y, weight)))


def train_toxicity(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_TEXTS) -> ToxicityModel:
    """Fit on at most ``limit`` labelled texts of each class (``labels``: ``doc_id``, ``toxic``).

    Ids are chosen from the labels first, so only the chosen texts leave the executors. Rows with a
    null label or text are not used."""
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    chosen = [marked.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for k in (0, 1)]
    rows = (docs.select("doc_id", "text").dropna().join(F.broadcast(chosen[0].unionAll(chosen[1])), "doc_id")
            .select("toxic", "doc_id", "text").toPandas().sort_values("doc_id"))
    toxic, ordinary = (rows.loc[rows["toxic"] == k, "text"].tolist() for k in (1, 0))
    return fit_toxicity(toxic, ordinary, counts.get(1, 0) / max(sum(counts.values()), 1))


def predict_toxicity(spark: SparkSession, model: ToxicityModel):
    """A function from a text column to the probability (0 to 1) that the text is toxic. Null counts
    as empty; an empty text has the score of a text in which nothing is found."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        toxic, ordinary, beta = shared.value
        x = _features(_differences(toxic, ordinary), texts)
        return pd.Series(logistic(x @ np.array(beta[:-1]) + beta[-1]))

    return predict


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. One fold in five is held out of the training and marked."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 5) == 0
    labels = load_table(spark, data_dir, "labels").filter(~held_out)
    score = predict_toxicity(spark, train_toxicity(docs, labels))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
