"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowguard.llm.common import documents, fold
from flowguard.session import ship_package

#: Hashed n-grams share 2**BUCKET_BITS counters per language.
BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS
#: Code points that numpy handles at once; longer batches and texts are cut here to bound memory.
SLICE = 1_000_000
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    """``weights`` has a row for each n-gram bucket and one of zeros for what is no n-gram, and a
    column for each language: log probabilities less their mean over the languages."""
    languages: list
    priors: np.ndarray
    weights: np.ndarray


@cache
def _letters() -> np.ndarray:
    """The lower-case letter of each code point below 0x20000, and 0 for what is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else 0 for c in map(chr, range(0x20000))], np.uint32)


def _slices(texts):
    """(positions, pieces): consecutive texts of at most SLICE code points together. A longer text
    comes in several pieces under the same position."""
    at, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(len(text), 1), SLICE):
            piece = text[start:start + SLICE]
            if size and size + len(piece) > SLICE:
                yield at, pieces
                at, pieces, size = [], [], 0
            at.append(i)
            pieces.append(piece)
            size += len(piece) + 1
    if at:
        yield at, pieces


def _ngrams(pieces):
    """Bucket numbers of all 1-, 2- and 3-grams, one row per order and one column per code point,
    and the column where each piece starts. Word borders count as a character, n-grams across
    words don't exist: their place has the number BUCKETS."""
    codes = np.frombuffer("".join(["\n" + p for p in pieces]).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(p) + 1 for p in pieces])[:-1]])
    table = _letters()
    x = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], codes)
    x = np.concatenate([x, np.zeros(2, np.uint32)])
    a, b, c = x[:-2], x[1:-1], x[2:]
    shift = np.uint32(32 - BUCKET_BITS)
    one = a * np.uint32(2654435761)
    two = (one ^ b) * np.uint32(2246822519)
    three = (two ^ c) * np.uint32(3266489917)
    grams = np.stack([one >> shift, (two + np.uint32(0x9E3779B9)) >> shift, three >> shift]).astype(np.int32)
    grams[0, a == 0] = BUCKETS
    grams[1, (a | b) == 0] = BUCKETS
    grams[2, (b == 0) | ((a | c) == 0)] = BUCKETS
    return grams, starts, a != 0


def _count(batches):
    """Sum the n-gram counts of a task by language; emit one row for each bucket in use."""
    counts, docs = {}, {}
    for batch in batches:
        frame = batch.to_pandas()
        for language, texts in frame.groupby("lang")["text"]:
            total = counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
            docs[language] = docs.get(language, 0) + len(texts)
            for _, pieces in _slices(texts):
                total += np.bincount(_ngrams(pieces)[0].ravel(), minlength=BUCKETS + 1)
    for language, total in counts.items():
        total[BUCKETS] = docs[language]  # the last row carries the number of documents
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"lang": [language] * len(used), "bucket": used.astype(np.int32), "n": total[used]})


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from all rows of ``labelled`` (``text``, ``lang``) where neither is null.

    The driver gets one number per language and bucket, whatever the size of the corpus. Without
    labelled rows the model has no language and calls every text undetermined."""
    ship_package(labelled.sparkSession)
    rows = (labelled.select("text", "lang").dropna()
            .mapInArrow(_count, "lang string, bucket int, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((BUCKETS + 1, len(languages)))
    counts[rows["bucket"].to_numpy(int), np.searchsorted(np.array(languages, object), rows["lang"].to_numpy(object))] = rows["n"]
    if not languages:
        return LanguageModel([], np.zeros(0), np.zeros((BUCKETS + 1, 0), np.float32))
    docs, counts = counts[-1], counts[:-1] + 0.5
    weights = np.log(counts / counts.sum(axis=0))
    weights -= weights.mean(axis=1, keepdims=True)
    return LanguageModel(languages, np.log(docs / docs.sum()), np.vstack([weights, np.zeros(len(languages))]).astype(np.float32))


def score_texts(model: LanguageModel, texts) -> pd.DataFrame:
    """Language and posterior probability of each text; None counts as empty."""
    texts = [t or "" for t in texts]
    sums = np.zeros((len(texts), len(model.languages)))
    lettered = np.zeros(len(texts), bool)
    for at, pieces in _slices(texts):
        grams, starts, letters = _ngrams(pieces)
        np.logical_or.at(lettered, at, np.logical_or.reduceat(letters, starts))
        for order in grams:
            np.add.at(sums, at, np.add.reduceat(model.weights[order], starts, axis=0))
    if not model.languages:
        return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))})
    sums += model.priors
    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
    best = odds.argmax(axis=1)
    names = np.array(model.languages, object)[best]
    return pd.DataFrame({"lang": np.where(lettered, names, UNDETERMINED), "score": np.where(lettered, 1 / odds.sum(axis=1), 0.0)})


def predict_language(spark: SparkSession, model: LanguageModel):
    """A function from a text column to ``struct<lang: string, score: double>``.

    Texts without a letter, null and empty ones included, are undetermined (``und``) with score 0.
    The score is the posterior probability of the named language."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return score_texts(shared.value, texts)

    return predict


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document. One fold in four is held out of the training and marked."""
    docs = documents(spark, data_dir)
    held_out = fold(F.col("doc_id"), 4) == 2
    predict = predict_language(spark, train_language_model(docs.filter(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
